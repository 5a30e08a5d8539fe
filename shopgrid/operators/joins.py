"""Join helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A lookup side is broadcast only while it has at most this many rows and bytes.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 << 20
# Rows that one task groups or sorts by a key that is nearly unique.
ROWS_PER_TASK = 1_000_000
FIELD_BYTES = 16  # a value in a row, without the characters of text


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small enough to broadcast, by its rows and the length of its text.

    One aggregate, computed where the rows are; a single row reaches the driver.
    """
    text = [F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)) for f in df.schema if f.dataType == StringType()]
    rows, *lengths = df.agg(F.count("*"), *text).first()
    return rows <= max_rows and rows * FIELD_BYTES * len(df.columns) + sum(lengths) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side whose size is checked first; otherwise a shuffle join."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks that group or sort so many rows: at least one for each core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def dealt_by_key(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt to tasks by ``keys``, with as many tasks as its rows need.

    For groupings that leave nearly every row a group of its own: combining such rows before the
    shuffle saves nothing, and tasks sized by compressed bytes hold ever more groups as the input
    grows. Groupings by these keys, or by more, then run where the rows are.
    """
    return df.repartition(tasks_for(df.sparkSession, df.count(), rows_per_task), *keys)
