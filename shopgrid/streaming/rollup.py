"""Monthly totals kept current while sales lines stream in.

The stream itself is stateless: each micro-batch is rolled up to partial sums per (period,
shop, item) and merged into a Parquet table partitioned by period. Only the periods the batch
touches are read, summed with the batch and rewritten, so a late line simply restates its own
month and nothing is held in executor memory between batches: the stored table is the state.

Every rewritten partition records the id of the batch it last applied. Spark replays an
unfinished batch with the same id and the same input after a restart, and the merge skips the
partitions that already carry that id, so no line is counted twice and none is lost. Batch ids mean
something only within one checkpoint, so the table also names it, and a stream with another
checkpoint is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopgrid.contract import CELL_KEYS, PERIOD, TARGET
from shopgrid.operators.panel import monthly_rollup
from shopgrid.storage import materialize, overwrite_partitions, table_exists

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField(PERIOD, T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField(TARGET, T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("checkpoint", T.StringType()),
    ]
)


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, checkpoint: str = "") -> None:
    """Adds one micro-batch's monthly sums to the stored totals, partition by partition.

    Raises ``ValueError`` when a partition was filled by a stream with another checkpoint.
    """
    spark = batch.sparkSession
    delta = materialize(monthly_rollup(batch))
    touched = [r[PERIOD] for r in delta.select(PERIOD).distinct().collect()]
    if not touched:
        return
    stored = None
    if table_exists(spark, table_path):
        stored = spark.read.schema(TOTALS_SCHEMA).parquet(table_path).where(F.col(PERIOD).isin(touched))
        marks = stored.groupBy(PERIOD).agg(
            F.max("batch_id").alias("last"), F.collect_set("checkpoint").alias("checkpoints")
        )
        applied = {}
        for r in marks.collect():
            if r["checkpoints"] != [checkpoint]:
                raise ValueError(f"{table_path} belongs to the stream with checkpoint {r['checkpoints']}, not {checkpoint!r}")
            applied[r[PERIOD]] = r["last"]
        touched = [p for p in touched if applied.get(p, -1) < batch_id]
        if not touched:
            return
    fresh = delta.where(F.col(PERIOD).isin(touched))
    if stored is not None:
        fresh = stored.where(F.col(PERIOD).isin(touched)).select(*CELL_KEYS, TARGET).unionByName(fresh)
    merged = (
        fresh.groupBy(*CELL_KEYS)
        .agg(F.sum(TARGET).alias(TARGET))
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .withColumn("checkpoint", F.lit(checkpoint))
    )
    merged = materialize(merged)
    overwrite_partitions(merged, table_path, (PERIOD,), rows=merged.count())


def start_monthly_rollup(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the roll-up; with ``available_now`` it stops after taking all current input."""
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, table_path, checkpoint_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored totals as (period, shop, item, units)."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(table_path).select(*CELL_KEYS, TARGET)
