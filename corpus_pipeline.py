"""From raw documents to token ids, in stages that each read what the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.mixing import take
from shopgrid.llm.pieces import encode_documents
from shopgrid.llm.pseudonyms import hide_personal_data
from shopgrid.llm.shingle_join import keep_one
from shopgrid.llm.text import documents, stored
from shopgrid.llm.toxicity import train_on_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    labels = spark.read.parquet(posixpath.join(tables_dir, "labels.parquet"))
    return train_on_labels(docs, labels).score(docs, score="_toxicity").where(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by shingle similarity."""
    return keep_one(docs)


def hide_persons(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data replaced by pseudonyms; ``CORPUS_KEY`` holds the secret key."""
    hidden = hide_personal_data(docs, os.environ.get("CORPUS_KEY", "corpus"))
    return hidden.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; some are left out and some repeat."""
    return take(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_persons),
    ("source_mix", mix_sources),
    ("token_pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
