"""How far new values have moved from past ones, against stored summaries of the past.

A summary is a quantile sketch of fixed size per entity and column; sketches merge, so a later month is
added without reading earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.functions.columns import masked

# Shares read from a sketch of this size are off by about 0.1%.
SKETCH_SIZE = 4096
POINTS = 500


def _values(df: DataFrame, entity: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per value that is neither null nor NaN: entity, column_name, value."""
    named = [F.struct(F.lit(c).alias("column_name"), masked(c).cast("double").alias("value")) for c in columns]
    return df.select(entity, F.inline(F.array(*named))).where(F.col("value").isNotNull())


def summarize_values(df: DataFrame, entity: str, columns: tuple[str, ...]) -> DataFrame:
    """(entity, column_name, n, sketch): the distribution of each column's values per entity."""
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE))
    return _values(df, entity, columns).groupBy(entity, "column_name").agg(F.count("*").alias("n"), sketch.alias("sketch"))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """One summary from those of several spans of time."""
    keys = [c for c in summaries[0].columns if c not in ("n", "sketch")]
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    return reduce(DataFrame.unionByName, summaries).groupBy(*keys).agg(F.sum("n").alias("n"), merged)


def value_drift(df: DataFrame, past: DataFrame, entity: str, columns: tuple[str, ...]) -> DataFrame:
    """Largest gap between the cumulative shares of past and new values, per entity and column.

    ``past`` is a summary; its distribution is taken as ``POINTS`` evenly spread quantiles. Both shares
    jump only at their own values, so the gap is largest at one of them. Values are grouped first: a
    window holds an entity's distinct values only. Without past or new values there is no row.
    """
    keys = [entity, "column_name"]
    ranks = F.lit([(k + 0.5) / POINTS for k in range(POINTS)])
    quantiles = past.select(
        *keys,
        F.col("n").alias("past_values"),
        F.lit(0).cast("long").alias("new_values"),
        F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value"),
        F.lit(1).alias("point"),
    )
    new = _values(df, entity, columns).groupBy(*keys, "value").agg(F.count("*").alias("new_values"))
    new = new.select(*keys, F.lit(0).cast("long").alias("past_values"), "new_values", "value", F.lit(0).alias("point"))
    everything = Window.partitionBy(*keys)
    up_to = everything.orderBy("value")
    steps = (
        quantiles.unionByName(new)
        .groupBy(*keys, "value")
        .agg(F.max("past_values").alias("past_values"), F.sum("new_values").alias("n"), F.sum("point").alias("points"))
        .withColumn("past_share", F.sum("points").over(up_to) / POINTS)
        .withColumn("new_values", F.sum("n").over(everything))
        .withColumn("until", F.sum("n").over(up_to))
    )
    gap = F.max(F.abs(F.col("past_share") - F.try_divide("until", "new_values"))).alias("gap")
    compared = steps.groupBy(*keys).agg(F.max("past_values").alias("past_values"), F.max("new_values").alias("new_values"), gap)
    return compared.where((F.col("past_values") > 0) & (F.col("new_values") > 0))
