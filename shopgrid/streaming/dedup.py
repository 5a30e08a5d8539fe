"""Exact-repeat removal and contract routing for the streaming sales feed.

Repeats are found by comparing each batch with the stored lines of the arrival dates it touches,
so the result depends neither on the order in which files arrive nor on how they fall into
batches, and nothing is held in executor memory between batches. A batch writes to a folder of its
own, which a replay after a restart replaces.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopgrid.operators.validate import quarantine_reason
from shopgrid.sources.tables import SALES_SCHEMA
from shopgrid.storage import table_exists

BATCH = "batch_id"
ARRIVAL_DATE = "arrival_date"
STORED_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields, T.StructField(BATCH, T.LongType()), T.StructField(ARRIVAL_DATE, T.DateType())]
)


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """The distinct lines stored so far, with their batch and arrival date."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(path)


def store_new_lines(batch: DataFrame, batch_id: int, path: str, arrival: str = "recorded_at") -> None:
    """Store the batch's lines that equal no line of an earlier batch, each once.

    All columns are compared, null equal to null and NaN to NaN. Equal lines share their arrival
    date, so only the partitions of the batch's dates are read.
    """
    columns = SALES_SCHEMA.fieldNames()
    date = F.to_date(arrival)
    dates = [row[0] for row in batch.select(date).distinct().collect()]
    earlier = stored_lines(batch.sparkSession, path).where((F.col(BATCH) < batch_id) & F.col(ARRIVAL_DATE).isin(dates))
    fresh = batch.select(*columns).subtract(earlier.select(*columns)) if dates else batch.select(*columns)
    (
        fresh.withColumn(ARRIVAL_DATE, date)
        .write.mode("overwrite")
        .partitionBy(ARRIVAL_DATE)
        .parquet(posixpath.join(path, f"{BATCH}={batch_id}"))
    )


def _file_sink(df: DataFrame, path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_dedup(stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Appends the distinct lines to the Parquet table at ``path``; read it with ``stored_lines``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: store_new_lines(batch, batch_id, path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine(
    stream: DataFrame,
    quarantine_path: str,
    clean_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Routes failing lines, with their first broken rule, to quarantine and the rest to the clean table.

    Two queries over the same source, each with its own checkpoint, so each table is written
    exactly once per line.
    """
    tagged = stream.withColumn("reason", quarantine_reason(stream))
    failing = tagged.where(F.col("reason").isNotNull())
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    return (
        _file_sink(failing, quarantine_path, f"{checkpoint_dir}/quarantine", available_now),
        _file_sink(passing, clean_path, f"{checkpoint_dir}/clean", available_now),
    )
