"""Running counts of sales contract violations over the streaming feed.

Per-line rules (range, non_negative, missing) are counted batch by batch. Repeats need memory of
earlier lines, so a second query stores the distinct lines and counts those each batch adds;
repeats are then all lines minus first copies.

Each batch's counts are written to the partition of its batch id, replacing whatever a stopped
attempt of the same batch left there. Spark replays a batch with the same input after a restart,
so the stored counts never lose or double a line, and the running totals are sums over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgrid.contract import SALES_CONTRACT, Contract
from shopgrid.operators.validate import value_report
from shopgrid.storage import overwrite_partitions
from shopgrid.streaming.dedup import BATCH, store_new_lines, stored_lines

LINE_RULES = ("range", "non_negative", "missing")


def _store_batch(counts: DataFrame, path: str, batch_id: int) -> None:
    overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ("batch_id",))


def _line_counts(batch: DataFrame, contract: Contract) -> DataFrame:
    rows = batch.agg(F.count("*").alias("violations")).select(
        F.lit("rows").alias("rule"), F.lit(None).cast("string").alias("column_name"), "violations"
    )
    return value_report(batch, contract, LINE_RULES).unionByName(rows)


def _first_copies(batch: DataFrame) -> DataFrame:
    return batch.agg(F.count("*").alias("violations")).select(
        F.lit("first").alias("rule"), F.lit(None).cast("string").alias("column_name"), "violations"
    )


def start_validation_counts(
    stream: DataFrame,
    counts_dir: str,
    checkpoint_dir: str,
    contract: Contract = SALES_CONTRACT,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the per-line counting query and the first-copy counting query."""

    def lines_batch(batch: DataFrame, batch_id: int) -> None:
        _store_batch(_line_counts(batch, contract), f"{counts_dir}/lines", batch_id)

    def firsts_batch(batch: DataFrame, batch_id: int) -> None:
        lines_path = f"{counts_dir}/distinct_lines"
        store_new_lines(batch, batch_id, lines_path)
        added = stored_lines(batch.sparkSession, lines_path).where(F.col(BATCH) == batch_id)
        _store_batch(_first_copies(added), f"{counts_dir}/first_copies", batch_id)

    lines = stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/lines").foreachBatch(lines_batch)
    firsts = (
        stream.writeStream
        .option("checkpointLocation", f"{checkpoint_dir}/first_copies")
        .foreachBatch(firsts_batch)
    )
    if available_now:
        lines = lines.trigger(availableNow=True)
        firsts = firsts.trigger(availableNow=True)
    return lines.start(), firsts.start()


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """(rule, column_name, violations) so far: line rules summed over batches, plus repeats."""
    schema = "rule string, column_name string, violations bigint, batch_id bigint"
    lines = spark.read.schema(schema).parquet(f"{counts_dir}/lines")
    firsts = spark.read.schema(schema).parquet(f"{counts_dir}/first_copies")
    per_rule = lines.where(F.col("rule") != "rows").groupBy("rule", "column_name").agg(
        F.sum("violations").cast("bigint").alias("violations")
    )
    totals = (
        lines.where(F.col("rule") == "rows")
        .select(F.col("violations").alias("n"))
        .unionByName(firsts.select((-F.col("violations")).alias("n")))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("duplicate").alias("rule"), F.lit(None).cast("string").alias("column_name"), "violations")
    )
    return per_rule.unionByName(totals)
