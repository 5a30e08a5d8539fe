"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def frame(spark: SparkSession, texts: list, lang="en", source="a") -> DataFrame:
    """Documents numbered from 0; a text may be a tuple (doc_id, text, lang, source)."""
    rows = [t if isinstance(t, tuple) else (i, t, lang, source) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, la, so, len(t or ""), "x") for i, t, la, so in rows], SCHEMA)


def prose(words: int, seed: int) -> str:
    """Invented words from a seeded generator."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeimnorst", k=rng.randint(2, 9))) for _ in range(words))


ODD = [None, "", "   \n\t ", "one", "é ß 漢字 🙂", "no\x1cbreak\x85here\xa0now", "x" * 20_000, "a b c d e " * 3_000]
