"""Fixed phrases of two to four words, counted inside distinct chunks of text.

Texts are parsed into overlapping chunks: a piece between punctuation marks, cut further where a window
of three words has a certain hash. As the cuts depend on the words alone, repeated passages give
the same chunks, so the dictionary of distinct chunks holds each once, with its frequency. Neighbouring
chunks share the three words of the window; a phrase belongs to the chunk in which it starts before
that window, so it is counted once.

Phrases are counted in two passes over the dictionary. The first adds up frequencies by hash, which
can only be too high, and keeps one bit for each hash that is frequent. The second counts exactly those
phrases whose words and word pairs all have their bit. The bits have a fixed size; with more frequent
pairs than they can tell apart, more rare phrases are counted in vain, and none is lost.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgrid.llm.text import documents, slices, stored

MAX_WORDS = 4
OVERLAP = MAX_WORDS - 1
WHOLE_WORDS = 12  # pieces up to this length are not cut
CUT_EVERY = 8  # one window in so many is a cut
MIN_COUNT = 30
TOP = 2000
SPREAD = 64  # parts in which a language's best phrases are looked for first
FILTER_BITS = 1 << 27
BLOCK_BITS = 1 << 15
BUFFER_CHUNKS = 1 << 17  # distinct chunks that a task adds up at a time; Spark adds up the rest
BUFFER_WORDS = 1 << 19  # likewise words

# Lowercases A to Z and turns the marks between pieces into line feeds.
READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


def parse(text: str | None, whole_words: int = WHOLE_WORDS, cut_every: int = CUT_EVERY) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, with the number of words at which a phrase of the chunk may start."""
    for piece in (text or "").encode("utf-8", "replace").translate(READ).split(b"\n"):
        words = piece.split()
        start = 0
        if len(words) > whole_words:
            for k in range(1, len(words) - OVERLAP):
                if zlib.crc32(b" ".join(words[k : k + OVERLAP])) % cut_every == 0:
                    yield b" ".join(words[start : k + OVERLAP]), k - start
                    start = k
        if words:
            yield b" ".join(words[start:]), len(words) - start


def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, starts, n) from (lang, text). The table in memory is bounded, so chunks may come again."""
    found: Counter = Counter()

    def counted() -> pa.RecordBatch:
        languages, chunks, starts = zip(*found) if found else ((), (), ())
        columns = {
            "lang": pa.array(languages, pa.string()),
            "chunk": pa.array(chunks, pa.binary()).cast(pa.string()),
            "starts": pa.array(starts, pa.int32()),
            "n": pa.array(found.values(), pa.int64()),
        }
        return pa.record_batch(columns)

    for languages, texts in chain.from_iterable(slices(batch.columns) for batch in batches):
        for language, text in zip(languages, texts):
            found.update((language, *chunk) for chunk in parse(text))
            if len(found) >= BUFFER_CHUNKS:
                yield counted()
                found.clear()
    yield counted()


def chunk_dictionary(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, chunk, starts, n): the distinct chunks of each language and how often they occur."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = texts.mapInArrow(count_chunks, "lang string, chunk string, starts int, n long")
    return stored(chunks.groupBy("lang", "chunk", "starts").agg(F.sum("n").alias("n")), "phrase-chunks")


class Words:
    """The words of many chunks in a row, as numbers."""

    def __init__(self, chunks: pa.Table) -> None:
        split = pc.split_pattern(chunks["chunk"].combine_chunks(), " ")
        lengths = pc.list_value_length(split).to_numpy()
        offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.left = np.repeat(lengths, lengths) - offset  # words from here to the chunk's end
        self.starts = offset < np.repeat(chunks["starts"].to_numpy(), lengths)
        self.n = np.repeat(chunks["n"].to_numpy(), lengths)
        languages = chunks["lang"].combine_chunks().dictionary_encode()
        self.languages = languages.dictionary
        self.language = np.repeat(languages.indices.to_numpy(), lengths)
        words = split.flatten().dictionary_encode()
        self.distinct, self.words = words.dictionary, words.indices.to_numpy()
        self.codes = self.words.astype(np.int64) * len(self.languages) + self.language
        self.hashes = self._hashed(self.distinct)[self.words] ^ self._hashed(self.languages)[self.language]

    @staticmethod
    def _hashed(strings: pa.Array) -> np.ndarray:
        return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)

    def phrases(self, places: np.ndarray, length: int) -> pa.Array:
        """The ``length`` words from each place on, joined by spaces."""
        return pc.binary_join_element_wise(*[self.distinct.take(pa.array(self.words[places + k])) for k in range(length)], " ")

    def pair_hashes(self) -> np.ndarray:
        """Hashes of each word with the next one; the last of a chunk has none."""
        mixed = self.hashes * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed[:-1] += self.hashes[1:]
        return mixed * np.uint64(0xBF58476D1CE4E5B9) ^ np.uint64(1)


def _buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of several batches at a time, so that repeats are added up before they leave the task."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += (pc.sum(pc.binary_length(batch["chunk"])).as_py() or 0) // 6
        if size > BUFFER_WORDS:
            yield Words(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if any(map(len, waiting)):
        yield Words(pa.Table.from_batches(waiting))


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each first stands, and the sum of its ``n``."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[first], order[first], np.add.reduceat(n[order], first)


def _frequent_bits(chunks: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each hash of a word or word pair that may be frequent: 16 MB, whatever the corpus."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _buffered(batches):
            pairs = words.starts & (words.left > 1)
            for hashes, mask in ((words.hashes, words.starts), (words.pair_hashes(), pairs)):
                if mask.any():
                    keys, _, n = _sums(hashes[mask].view("i8"), words.n[mask])
                    yield pa.record_batch({"hash": pa.array(keys), "n": pa.array(n)})

    bit = F.pmod("hash", F.lit(FILTER_BITS))
    blocks = (
        chunks.mapInArrow(read, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
        .groupBy(F.expr(f"pmod(hash, {FILTER_BITS}) div {BLOCK_BITS}").alias("block"))
        .agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(BLOCK_BITS))).alias("bits"))
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = row["block"] * BLOCK_BITS // 8
        bits[at : at + BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def frequent_phrases(chunks: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, words, a): every phrase of one to four words that occurs ``min_count`` times."""
    shared = chunks.sparkSession.sparkContext.broadcast(_frequent_bits(chunks, min_count))

    def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64(FILTER_BITS - 1)
        return (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _buffered(batches):
            known = may_be_frequent(words.hashes)
            pairs = np.flatnonzero(known & (words.left > 1) & may_be_frequent(words.pair_hashes()))
            joined = np.zeros(len(known), bool)
            joined[pairs] = True
            at, codes = np.flatnonzero(known), words.codes
            codes = codes[at]
            for length in range(1, MAX_WORDS + 1):
                if length > 1:  # keep phrases that go on with a frequent pair, numbered by their start and next word
                    longer = joined[at + length - 2]
                    at = at[longer]
                    _, codes = np.unique(codes[longer], return_inverse=True)
                    codes = codes * (words.codes.max() + 1 if len(at) else 1) + words.codes[at + length - 1]
                own = words.starts[at]
                if not own.any():
                    continue
                _, first, n = _sums(codes[own], words.n[at[own]])
                places = at[own][first]
                yield pa.record_batch(
                    {
                        "lang": words.languages.take(pa.array(words.language[places])),
                        "phrase": words.phrases(places, length),
                        "words": pa.array(np.full(len(n), length, np.int32)),
                        "a": pa.array(n),
                    }
                )

    counted = chunks.mapInArrow(read, "lang string, phrase string, words int, a long")
    return stored(
        counted.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), "phrases"
    )


def _part(first: int | str, length: int | str) -> str:
    return f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')"


def score_phrases(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of several words, at the cut that scores lowest.

    A phrase inside a longer one that occurs at least 80% as often is left out. Products are
    decimals of 38 digits, so no count overflows.
    """
    candidates = phrases.where("words > 1")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr(_part(1, "k")).alias("first"), F.expr(_part("k + 1", "words - k")).alias("rest")
    )
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    inner = "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> {})))"
    inside = (
        candidates.where("words > 2")
        .select("lang", "a", F.explode(F.expr(inner.format(_part("i", "k")))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    mostly_inside = F.expr("longer is not null and cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * 80")
    return scored.join(inside, ["lang", "phrase"], "left").where(~mostly_inside).drop("longer")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language. A missing
    language is ``und``; a missing text is empty; repeated rows all count. Other columns are not
    read. A table without frequent phrases gives no rows.
    """
    chunks = chunk_dictionary(docs, text, lang)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    ranked = (
        score_phrases(frequent_phrases(chunks, min_count))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
        .where(F.col("rank") <= top)
    )
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("n")).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most fixed phrases of each language over all documents."""
    return mine_phrases(documents(spark, tables_dir))
