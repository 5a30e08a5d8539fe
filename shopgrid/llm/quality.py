"""Quality rules whose limits follow each language and source instead of fixed cut-offs.

Every document gets counts of words, symbols, repeated lines and repeated passages. A fixed base
rule rejects fragments and texts that mostly repeat themselves. The rest is judged against its
own kind: quantile sketches per (language, source) give each ratio an upper and lower fence, and
a document outside a fence is rejected. Sketches merge, so small groups fall back on the sketch
of their language, and that on the sketch of the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import documents, let, stored, whole_text, words

SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Ratios judged by their group, with the least distance that a fence keeps from the quartiles.
# Groups whose documents barely differ would otherwise reject every small deviation. That of repeated
# words has to stay well below the base rule's limit, or their fence would never reject anything.
SLACK = {"word_length": 1.5, "symbols_per_word": 0.2, "repeated_lines": 0.25, "repeated_words": 0.1}
FENCE = 3.0
MIN_GROUP = 200


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at these ascending positions."""
    return F.aggregate(
        F.transform(
            starts,
            lambda p, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - F.get(starts, i - 1))),
        ),
        F.lit(0),
        lambda total, n: total + n,
    )


def repeated_words(ws: Column) -> Column:
    """Words that lie in a window of eight words found at least twice in the text."""

    def of_repeats(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda o: F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(
                            o,
                            lambda x, k: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        return let(starts, _covered)

    def joined(hashes: Column, apart: int) -> Column:
        """One hash for each pair of neighbours ``apart`` places from one another."""
        n = F.size(hashes) - apart
        return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, apart + 1, n), lambda a, b: F.xxhash64(a, b))

    # Hashes of one word, of two, of four, of eight.
    single = F.transform(ws, lambda word: F.xxhash64(word))
    windows = let(single, lambda h: let(joined(h, 1), lambda h: let(joined(h, 2), lambda h: joined(h, 4))))
    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), of_repeats(h)).otherwise(0))
    return F.when(F.size(ws) > WINDOW, found).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules use. A null text counts as empty."""
    full = whole_text(text)
    of_words = let(
        words(full),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).alias("n_repeat_words"),
        ),
    )
    counts = docs.select(
        *[F.col(c) for c in docs.columns if c != text],
        of_words.alias("_words"),
        F.regexp_count(full, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        repeated_lines(full).alias("n_dup_lines"),
        F.size(F.split(full, "\n")).cast("long").alias("n_lines"),
    )
    return stored(counts, "text-counts").select("*", "_words.*").drop("_words")


def _ratios() -> dict[str, Column]:
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_words": F.col("n_repeat_words") / per_word,
    }


def fences(counts: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Lower and upper fence of each ratio per (lang, source), from merged quantile sketches.

    Documents failing the base rule take no part. A group with fewer than ``MIN_GROUP`` documents
    takes the fences of its language, and a small language those of the corpus.
    """
    ratios = _ratios()
    groups = (
        counts.where(~F.col("base_failed"))
        .groupBy(lang, source)
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(name) for name, r in ratios.items()])
    )

    def merged(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in ratios]
        )

    def limits(df: DataFrame, level: str) -> DataFrame:
        quartile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
        return df.select(
            *[c for c in (lang, source) if c in df.columns],
            F.when(F.col("n") >= (0 if level == "all" else MIN_GROUP), F.struct(*[
                F.struct(
                    (quartile(name, 0.25) - margin).alias("low"), (quartile(name, 0.75) + margin).alias("high")
                ).alias(name)
                for name in ratios
                for margin in [
                    F.greatest(FENCE * (quartile(name, 0.75) - quartile(name, 0.25)), F.lit(SLACK[name]))
                ]
            ])).alias(level),
        )

    by_lang = merged(groups, lang)
    own = limits(groups, "own").withColumnsRenamed({lang: "_lang", source: "_source"})
    of_lang = limits(by_lang, "of_lang").withColumnRenamed(lang, "_lang")
    in_group = F.col(lang).eqNullSafe(F.col("_lang"))
    return (
        counts.select(lang, source)
        .distinct()
        .join(own, in_group & F.col(source).eqNullSafe(F.col("_source")), "left")
        .drop("_lang", "_source")
        .join(of_lang, in_group, "left")
        .join(F.broadcast(limits(merged(by_lang), "all")), F.lit(True), "left")
        .select(lang, source, F.coalesce("own", "of_lang", "all").alias("fence"))
    )


def apply_rules(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Counts and verdict (``base_failed``, ``kept``) of each document; its text is left out.

    Every row gets a verdict: null and empty texts fail the base rule, repeated rows get equal
    verdicts, and a null language or source is a group of its own. An empty table gives an empty
    result.
    """
    few = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    counts = text_counts(docs, text).withColumn("base_failed", few)
    limits = fences(counts, lang, source).select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.col("fence").alias("_fence")
    )
    inside = reduce(
        lambda a, b: a & b,
        [r.between(F.col("_fence")[name]["low"], F.col("_fence")[name]["high"]) for name, r in _ratios().items()],
    )
    return (
        counts.join(
            limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left"
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .drop("_lang", "_source", "_fence", "n_lines")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", "source")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
