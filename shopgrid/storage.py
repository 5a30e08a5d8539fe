"""Where jobs keep the tables they store, and how they write them.

Stored tables live under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names shared storage that every executor can reach. A local session without that setting
gets a fresh private folder; a cluster session without it is refused, since a machine-local
folder would not survive the loss of that machine.
"""

from __future__ import annotations

import math
import posixpath
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task sorts by partition and writes.
ROWS_PER_WRITE = 500_000


def storage_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a private local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopgrid-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of a job, under the storage root."""
    return posixpath.join(storage_root(spark), "shopgrid", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write the frame to the checkpoint folder and continue from the stored copy.

    Cuts the lineage, so a lost executor re-reads the stored copy instead of recomputing the
    whole plan, and so later jobs over the same intermediate result do not redo its work.
    """
    storage_root(df.sparkSession)
    # A reliable checkpoint writes the data in a second job; caching first means that job reads
    # the cached partitions instead of running the whole plan again.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read to shared storage, and continue from there.

    As Parquet, so that each of them reads only the columns and rows it uses.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _balanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Groups rows by the partition columns before a partitioned write.

    Without it every task writes a file into every partition it meets (tasks x partitions small
    files). The rebalance hint lets adaptive execution cut the output into evenly sized tasks by
    partition value, splitting a partition that is too large rather than sending it to one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the whole table at ``path``."""
    writer = _balanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], rows: int | None = None) -> None:
    """Replace only the partitions that ``df`` has rows for; other partitions stay as they are.

    With the number of ``rows`` of a stored ``df``, each task gets a range of the partitions with a
    bounded number of rows. Tasks sized by compressed bytes would sort ever more rows as the table
    grows, most of all when some columns are the same in every row.

    A rerun with the same rows writes the same partitions again, so the stored table ends the
    same whether or not an earlier attempt stopped half way.
    """
    if rows is None:
        dealt = _balanced(df, partition_by)
    else:
        within = F.xxhash64(*[c for c in df.columns if c not in partition_by])
        dealt = df.repartitionByRange(max(1, math.ceil(rows / ROWS_PER_WRITE)), *partition_by, within)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
