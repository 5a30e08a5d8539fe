"""Word splitting and small expression helpers shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.storage import stored as stored

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 500  # texts that are Python objects at a time


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))


def whole_text(text: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for an empty one."""
    return F.array_remove(F.split(text, SPACES), "")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    Spark computes an expression anew wherever a lambda mentions it; a lambda's own variable
    holds its result.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """The columns of a batch a few rows at a time, so that Python copies of long texts don't pile up."""
    for start in range(0, len(columns[0]), SLICE_ROWS):
        yield [column.slice(start, SLICE_ROWS).to_pylist() for column in columns]
