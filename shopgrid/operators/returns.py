"""Matching returned sales lines with the sales that they take back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.contract import ITEM, PRICE, SHOP, UNITS
from shopgrid.functions.columns import masked
from shopgrid.operators.joins import broadcast_if_small


def match_returns(sales: DataFrame) -> DataFrame:
    """Each return with the last earlier sale of as many units that no other return has taken.

    Sales and returns of one shop, item and number of units pair up like brackets. A running sum of +1 for a
    sale and -1 for a return gives the depth; a return with no sale left does not lower it. On one
    depth a return directly follows the sale that it takes back. Lines without units are neither.
    Sales that no return can match are dropped before the shuffle.
    """
    units = masked(UNITS)
    returned = F.col("_units") < 0
    keys = [SHOP, ITEM, "_size"]
    lines = sales.where(units != 0).select(
        SHOP, ITEM, "sale_date", "recorded_at", F.col(PRICE).alias("_price"), units.alias("_units"), F.abs(units).alias("_size")
    )
    wanted = broadcast_if_small(lines.where(returned).select(*keys).distinct())
    same = [F.col(f"lines.{k}").eqNullSafe(F.col(f"wanted.{k}")) for k in keys]
    lines = lines.alias("lines").join(wanted.alias("wanted"), same, "left_semi")

    # Returns come after sales of the same moment, dearest first.
    order: list[Column] = [
        F.col("sale_date").asc_nulls_first(),
        F.col("recorded_at").asc_nulls_first(),
        returned.asc(),
        F.when(~returned, F.col("_price")).asc_nulls_first(),
        F.when(returned, F.col("_price")).desc_nulls_last(),
    ]
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(returned, -1).otherwise(1)
    numbered = lines.withColumn("_sum", F.sum(step).over(so_far)).withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    in_order = Window.partitionBy(*keys).orderBy("_place")
    lowest = F.least(F.lit(0), F.min("_sum").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    depth = F.col("_sum") - F.col("_lowest") + F.when(returned, 1).otherwise(0)
    nested = numbered.withColumn("_lowest", lowest).withColumn("_depth", depth)
    before = Window.partitionBy(*keys, "_depth").orderBy("_place")
    sale = F.struct(returned.alias("returned"), "sale_date", "_price")
    matched = nested.withColumn("_sale", F.lag(sale).over(before)).where(returned)
    taken = ~F.col("_sale.returned")
    return matched.select(
        SHOP,
        ITEM,
        F.col("_units").alias("units"),
        F.col("sale_date").alias("returned_on"),
        F.col("_price").alias("returned_price"),
        F.when(taken, F.col("_sale.sale_date")).alias("sold_on"),
        F.when(taken, F.col("_sale._price")).alias("sold_price"),
    )
