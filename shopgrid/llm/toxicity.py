"""Toxicity scores from gradient-boosted trees over a few dense text features.

The features are densities, not words: how much of the text is abusive vocabulary, how close that
vocabulary stands to a second-person pronoun, and how much is capitals, punctuation or disguised
spelling. The vocabulary has a fixed English core and grows from the labelled texts, as whole words
and as word stems, by how strongly a term depends on the label. Isotonic regression turns tree
scores into probabilities.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import documents, stored

# English insults that need no evidence from labels.
INSULTS = (
    "clown", "disgusting", "dumb", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "vermin", "worthless",
)
SECOND_PERSON = frozenset({"du", "dein", "dich", "dir", "te", "toi", "ton", "tu", "u", "ur", "usted", "vous", "you", "your"})
PLAIN = str.maketrans("013457@$!", "oieastasi")  # figures and signs that stand for letters
EDGES = ".,;:!?\"'()[]{}#*$%&|<>-_/\\"
STEM = 5
NEAR = 5  # words between a pronoun and an insult

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 5_000
MIN_EVIDENCE = 24.0  # likelihood ratio that a term must reach; 10.8 is already significant for one term

FEATURES = (
    "words_hit", "share_hit", "stems_hit", "share_stems", "near_you", "capitals", "punctuation", "disguised", "log_words",
)


def terms(text: str | None) -> tuple[list[str], int]:
    """Lower-case words without edge punctuation, and how many hide letters behind figures or signs."""
    out, disguised = [], 0
    for word in (text or "").lower().split():
        word = word.strip(EDGES)
        if not word.isalpha() and any(c.isalpha() for c in word):
            plain = word.translate(PLAIN).replace(".", "").replace("*", "").replace("-", "")
            disguised += plain != word
            word = plain
        if word:
            out.append(word)
    return out, disguised


def features(text: str | None, lexicon: frozenset[str], stems: frozenset[str]) -> list[float]:
    ws, disguised = terms(text)
    hits = [i for i, w in enumerate(ws) if w in lexicon]
    stem_hits = sum(len(w) >= STEM and w[:STEM] in stems for w in ws)
    near = 0
    for i in hits:
        near += any(w in SECOND_PERSON for w in ws[max(0, i - NEAR) : i + NEAR + 1])
    n, chars = max(1, len(ws)), max(1, len(text or ""))
    capitals = len(re.findall(r"\b[^\W\d_a-z]{2,}\b", text or "")) / n
    marks = len(re.findall(r"[!?*#$%&]", text or "")) / chars
    return [
        float(len(hits)), len(hits) / n, float(stem_hits), stem_hits / n, near / n, capitals, marks, disguised / n,
        float(np.log1p(len(ws))),
    ]


def learn_terms(labelled: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word stems that depend on the label, at most ``MAX_TERMS``; needs (text, toxic)."""

    def distinct_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                ws = set(terms(text)[0])
                rows += [(w, False, toxic) for w in ws]
                rows += [(s, True, toxic) for s in {w[:STEM] for w in ws if len(w) >= STEM}]
            yield pd.DataFrame(rows, columns=["term", "stem", "toxic"])

    n_docs, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n_docs:
        return frozenset(INSULTS), frozenset()
    rate = n_toxic / n_docs
    n, hits = F.col("n"), F.col("hits")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    found = (
        labelled.select("text", "toxic")
        .mapInPandas(distinct_terms, "term string, stem boolean, toxic int")
        .groupBy("term", "stem")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
        .where(hits > 2 * rate * n)
        .withColumn("evidence", 2 * (part(hits, rate * n) + part(n - hits, (1 - rate) * n)))
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term", "stem")
        .limit(MAX_TERMS)
        .collect()
    )
    return (
        frozenset(INSULTS) | {row["term"] for row in found if not row["stem"]},
        frozenset(row["term"] for row in found if row["stem"]),
    )


def feature_column(text: str, lexicon: frozenset[str], stems: frozenset[str]) -> Column:
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t, lexicon, stems) for t in texts])

    return array_to_vector(F.pandas_udf(compute, "array<double>")(F.col(text)))


class ToxicityModel:
    """A trained vocabulary, tree ensemble and calibration; ``score`` adds a probability to rows."""

    def __init__(self, lexicon, stems, trees: GBTClassificationModel | None, calibration) -> None:
        self.lexicon, self.stems, self.trees, self.calibration = lexicon, stems, trees, calibration

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``docs`` with a probability from 0 to 1; null texts score as empty ones do."""
        vector = feature_column(text, self.lexicon, self.stems)
        if self.trees is None:  # nothing to learn from: any hit of the fixed vocabulary counts
            hit = F.get(vector_to_array(vector), F.lit(FEATURES.index("words_hit")))
            return docs.withColumn(score, F.when(hit > 0, 0.9).otherwise(0.1))
        raw = self.trees.transform(docs.select(*docs.columns, vector.alias("_features")))
        margin = F.get(vector_to_array(F.col("_raw")), F.lit(1))
        # Isotonic calibration is a line through fixed points; it reads from a short array.
        points = sorted(zip(self.calibration[0], self.calibration[1]))
        value = F.lit(float(points[0][1]))
        xs, ys = [float(x) for x, _ in points], [float(y) for _, y in points]
        for (x0, y0), (x1, y1) in zip(zip(xs, ys), zip(xs[1:], ys[1:])):
            slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
            value = F.when(F.col("_margin") >= x0, F.least(F.lit(y0) + slope * (F.col("_margin") - x0), F.lit(y1))).otherwise(value)
        value = F.when(F.col("_margin") >= xs[-1], ys[-1]).otherwise(value)
        return (
            raw.withColumn("_margin", margin)
            # A share of the margin keeps an order among texts on one step of the calibration.
            .withColumn(score, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * value + 0.02 / (1 + F.exp(-2 * F.col("_margin"))))))
            .select(*docs.columns, score)
        )


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from (key, text, toxic); a fifth of the rows, by key, serves the calibration alone."""
    rows = stored(labelled.where(F.col("toxic").isin(0, 1)).select("key", "text", F.col("toxic").cast("int")), "toxicity-rows")
    fold = F.pmod(F.xxhash64("key"), F.lit(5))
    fitting, held = rows.where(fold != 0), rows.where(fold == 0)
    lexicon, stems = learn_terms(fitting)
    classes = lambda df: {row["toxic"] for row in df.select("toxic").distinct().collect()}
    if classes(fitting) != {0, 1} or classes(held) != {0, 1}:
        return ToxicityModel(lexicon, stems, None, None)
    vectors = lambda df: df.select(F.col("toxic").cast("double").alias("label"), feature_column("text", lexicon, stems).alias("_features"))
    learner = GBTClassifier(featuresCol="_features", predictionCol="_prediction", maxDepth=3, maxIter=12, stepSize=0.3, seed=7)
    trees = learner.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(vectors(fitting))
    margins = trees.transform(vectors(held)).select("label", F.get(vector_to_array(F.col("_raw")), F.lit(1)).alias("margin"))
    fitted = IsotonicRegression(featuresCol="vector").fit(VectorAssembler(inputCols=["margin"], outputCol="vector").transform(margins))
    return ToxicityModel(lexicon, stems, trees, (fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that never serve training: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most ``MAX_TRAINING_ROWS`` labelled documents outside the held-out fifth.

    The rows are the first by a hash of their ids, so reruns choose the same ones.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(MAX_TRAINING_ROWS)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return train(texts.select(F.col("doc_id").alias("key"), "text", "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the ``labels`` table."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(posixpath.join(tables_dir, "labels.parquet"))
    return (
        train_on_labels(docs, labels)
        .score(docs)
        .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )
