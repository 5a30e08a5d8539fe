"""Dense integer codes for key values, in ascending native order.

A code is the value's 0-based rank among the distinct values. Ranking with a window that has no
partition clause would pull every distinct value into one task, so the distinct values are range
partitioned instead: range partitions are ordered, so a value's rank is the number of values in
earlier partitions (one count per partition, summed on the driver) plus its rank inside its own
partition. The dictionary is stored once, so the partition layout it was numbered from is fixed
even if an executor is lost later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.operators.joins import broadcast_if_small
from shopgrid.storage import materialize


def build_dictionaries(
    sources: dict[str, tuple[DataFrame, str]],
    codes: dict[str, str] | None = None,
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """Dense codes for several value sets of one type, in one pass.

    ``sources`` maps a set name to (frame, column). Each set is coded on its own, 0 to k-1 in
    ascending order of its distinct non-null values; the result maps the set name to a frame of
    (column, code), with the code column named by ``codes`` (default ``code``). All sets share
    one range partitioning on (set, value), one stored copy and one count per partition and set.
    """
    if not sources:
        raise ValueError("no value sets to code")
    spark = next(iter(sources.values()))[0].sparkSession
    types = {frame.schema[column].dataType.simpleString() for frame, column in sources.values()}
    if len(types) != 1:
        raise ValueError(f"value sets of one pass must share a type, got {sorted(types)}")
    values = None
    for name, (frame, column) in sources.items():
        part = frame.select(F.lit(name).alias("_set"), F.col(column).alias("_value")).where(F.col("_value").isNotNull())
        values = part if values is None else values.unionByName(part)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        values.distinct()
        .repartitionByRange(n, F.col("_set").asc(), F.col("_value").asc())
        .withColumn("_part", F.spark_partition_id())
    )
    counts = sorted(
        (r["_part"], r["_set"], r["n"])
        for r in ranged.groupBy("_part", "_set").agg(F.count("*").alias("n")).collect()
    )
    running: dict[str, int] = {}
    starts = []
    for part, name, count in counts:
        starts.append((part, name, running.get(name, 0)))
        running[name] = running.get(name, 0) + count
    offsets = spark.createDataFrame(
        starts,
        T.StructType(
            [
                T.StructField("_part", T.IntegerType()),
                T.StructField("_set", T.StringType()),
                T.StructField("_start", T.LongType()),
            ]
        ),
    )
    within = Window.partitionBy("_part", "_set").orderBy(F.col("_value").asc())
    coded = ranged.join(F.broadcast(offsets), ["_part", "_set"]).withColumn(
        "_code", (F.col("_start") + F.row_number().over(within) - 1).cast("int")
    )
    codes = codes or {}
    return {
        name: coded.where(F.col("_set") == name).select(
            F.col("_value").alias(column), F.col("_code").alias(codes.get(name, "code"))
        )
        for name, (_, column) in sources.items()
    }


def build_dictionary(
    values: DataFrame, column: str, code: str = "code", partitions: int | None = None
) -> DataFrame:
    """Distinct non-null values of ``column`` with their dense code, as (column, code)."""
    return build_dictionaries({column: (values, column)}, {column: code}, partitions)[column]


def apply_dictionary(
    df: DataFrame, dictionary: DataFrame, column: str, code: str = "code", replace: bool = False
) -> DataFrame:
    """Looks codes up by value; null and unseen values get a null code.

    With ``replace`` the value column is replaced by its code, keeping its position.
    """
    coded = df.join(broadcast_if_small(dictionary.select(column, code)), column, "left")
    if not replace:
        return coded.select(*df.columns, code)
    return coded.select(*[F.col(code).alias(column) if c == column else F.col(c) for c in df.columns])


def label_encode(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Replaces ``column`` by dense codes learned from the frame itself."""
    dictionary = build_dictionary(df, column, "_code", partitions)
    return apply_dictionary(df, dictionary, column, "_code", replace=True)
