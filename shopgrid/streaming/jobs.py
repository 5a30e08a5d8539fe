"""Streaming jobs over the sales table: each takes (spark, tables_dir) and returns a DataFrame.

The sales table is read as a file stream and taken to the end with the available-now trigger;
the job then returns the stored result. Each run keeps its tables and checkpoints in a new
folder under the session's storage root.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopgrid.plans.panel_jobs import MONTHLY_ROLLUP_SQL
from shopgrid.plans.quality_jobs import QUARANTINE_SALES_SQL, VALIDATE_SALES_SQL
from shopgrid.sources.tables import SALES, SALES_COLUMNS, SALES_SCHEMA, table_path
from shopgrid.storage import new_run_dir
from shopgrid.streaming.dedup import start_dedup, start_quarantine, stored_lines
from shopgrid.streaming.feed import run_to_end, sales_stream
from shopgrid.streaming.rollup import current_totals, start_monthly_rollup
from shopgrid.streaming.validation import current_counts, start_validation_counts


def streaming_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units per cell, upserted as lines stream in."""
    run = new_run_dir(spark, "streaming_monthly_rollup")
    stream = sales_stream(spark, table_path(tables_dir, SALES))
    totals = posixpath.join(run, "totals")
    run_to_end(start_monthly_rollup(stream, totals, posixpath.join(run, "checkpoint")))
    return current_totals(spark, totals)


def streaming_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with exact repeats removed, appended to a stored table."""
    run = new_run_dir(spark, "streaming_dedup")
    stream = sales_stream(spark, table_path(tables_dir, SALES))
    out = posixpath.join(run, "distinct_lines")
    run_to_end(start_dedup(stream, out, posixpath.join(run, "checkpoint")))
    return stored_lines(spark, out).select(*SALES_COLUMNS)


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing lines with their reason; passing lines go to the clean table beside it."""
    run = new_run_dir(spark, "streaming_quarantine")
    stream = sales_stream(spark, table_path(tables_dir, SALES))
    quarantine = posixpath.join(run, "quarantine")
    clean = posixpath.join(run, "clean")
    for query in start_quarantine(stream, quarantine, clean, posixpath.join(run, "checkpoint")):
        run_to_end(query)
    schema = T.StructType([*SALES_SCHEMA.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(quarantine)


def streaming_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the sales contract, kept as lines stream in."""
    run = new_run_dir(spark, "streaming_validation_counts")
    stream = sales_stream(spark, table_path(tables_dir, SALES))
    counts = posixpath.join(run, "counts")
    for query in start_validation_counts(stream, counts, posixpath.join(run, "checkpoint")):
        run_to_end(query)
    return current_counts(spark, counts)


# Reference SQL (DuckDB dialect, tables registered as views under their names). After the whole
# table has streamed through, each job's result equals its batch counterpart.

STREAMING_MONTHLY_ROLLUP_SQL = MONTHLY_ROLLUP_SQL
STREAMING_DEDUP_SQL = "SELECT DISTINCT * FROM daily_sales"
STREAMING_QUARANTINE_SQL = QUARANTINE_SALES_SQL
STREAMING_VALIDATION_COUNTS_SQL = (
    f"SELECT * FROM ({VALIDATE_SALES_SQL}) WHERE rule IN ('range', 'non_negative', 'missing', 'duplicate')"
)
