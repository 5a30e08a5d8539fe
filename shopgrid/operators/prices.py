"""Prices over time: what was known when a month began, periods of one price level, and how demand
goes with price."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.contract import CELL_KEYS, ITEM, PERIOD, PRICE, SALES_RANGES, SHOP, TARGET, UNITS
from shopgrid.functions.columns import masked, sum_present
from shopgrid.operators.joins import broadcast_if_small
from shopgrid.operators.panel import active_sides, plan_grid, with_keys

FIRST_YEAR = 2021  # period 0 is January of this year
CATEGORY = "item_category_id"


def valid_price(valid: tuple[float, float] = SALES_RANGES[PRICE]) -> Column:
    return masked(PRICE).between(*valid)


def panel_prices(sales: DataFrame, valid: tuple[float, float] = SALES_RANGES[PRICE]) -> DataFrame:
    """The price known for each panel cell when its month began.

    That is the latest valid price of the shop and item recorded by then, else of the item in any shop.
    Only the latest line of each pair and month of arrival matters, so those are all that is moved. They and
    the cells are laid out by item; a running maximum over a pair's months then finds each cell's
    price without moving the panel or joining on a range.
    """
    # A line counts from the first month that begins after its arrival.
    known_from = (F.year("recorded_at") - FIRST_YEAR) * 12 + F.month("recorded_at")
    latest = F.max(F.struct("sale_date", "recorded_at", F.col(PRICE).alias("price"))).alias("seen")
    known = with_keys(sales.where(valid_price(valid)), (SHOP, ITEM))
    pairs = known.groupBy(SHOP, ITEM, known_from.alias(PERIOD)).agg(latest)

    shops, items = active_sides(sales)
    plan = plan_grid(shops, items)
    nothing = F.lit(None).cast(pairs.schema["seen"].dataType)
    to_month = lambda *keys: Window.partitionBy(*keys).orderBy(PERIOD).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_item = (
        items.select(PERIOD, ITEM, F.lit(True).alias("cell"), nothing.alias("seen"))
        .unionByName(pairs.select(PERIOD, ITEM, F.lit(False).alias("cell"), "seen"))
        .withColumn("item_seen", F.max("seen").over(to_month(ITEM)))
        .where("cell")
        .select(PERIOD, ITEM, "item_seen")
    )
    side = F.broadcast(shops) if plan.broadcast_shops else shops
    cells = by_item.repartition(plan.tasks, ITEM).join(side, PERIOD)
    rows = cells.select(*CELL_KEYS, F.lit(True).alias("cell"), "item_seen", nothing.alias("seen")).unionByName(
        pairs.repartition(plan.tasks, ITEM).select(*CELL_KEYS, F.lit(False).alias("cell"), nothing.alias("item_seen"), "seen")
    )
    found = F.coalesce("pair_seen", "item_seen")
    return (
        rows.withColumn("pair_seen", F.max("seen").over(to_month(ITEM, SHOP)))
        .where("cell")
        .select(
            *CELL_KEYS,
            found["price"].alias("price"),
            found["sale_date"].alias("priced_on"),
            F.when(F.col("pair_seen").isNotNull(), "pair").when(F.col("item_seen").isNotNull(), "item").alias("source"),
        )
    )


def price_runs(prices: list[int]) -> list[tuple[int, int, int]]:
    """The cheapest division of a series into runs of one price, as (first, last, price).

    A run costs the differences from its median, plus a fifth of the whole series' median. Among equal
    costs the fewest runs win, then the earliest start of the second run, of the third, and so on.
    """
    per_run = sorted(prices)[(len(prices) - 1) // 2]
    # Best division of what starts at each place: (cost in fifths, runs, start of the next run, price).
    best: list[tuple[int, int, int, int]] = [(0, 0, 0, 0)] * (len(prices) + 1)
    for start in reversed(range(len(prices))):
        ordered: list[int] = []
        choices = []
        for end in range(start, len(prices)):
            insort(ordered, prices[end])
            middle = ordered[(len(ordered) - 1) // 2]
            apart = sum(ordered[(len(ordered) + 1) // 2 :]) - sum(ordered[: len(ordered) // 2])
            after = best[end + 1]
            choices.append((5 * apart + per_run + after[0], after[1] + 1, end + 1, middle))
        best[start] = min(choices)
    runs, start = [], 0
    while start < len(prices):
        _, _, after, price = best[start]
        runs.append((start, after - 1, price))
        start = after
    return runs


def price_periods(sales: DataFrame, valid: tuple[float, float] = SALES_RANGES[PRICE]) -> DataFrame:
    """Each item's price history as periods of one price level.

    Monthly medians are computed by Spark; what reaches Python is one short series per item.
    """
    cents = (F.col(PRICE).cast("decimal(20,2)") * 100).cast("long")
    monthly = (
        with_keys(sales.where(valid_price(valid)).select(PERIOD, ITEM, cents.alias("cents")), (PERIOD, ITEM))
        .groupBy(ITEM, PERIOD)
        .agg(F.expr("percentile_disc(0.5) within group (order by cents)").cast("long").alias("cents"))
    )
    series = monthly.groupBy(ITEM).agg(F.array_sort(F.collect_list(F.struct(PERIOD, "cents"))).alias("months"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (item, months[first][PERIOD], months[last][PERIOD], last - first + 1, price / 100)
                for item, months in zip(batch[ITEM], batch["months"])
                for first, last, price in price_runs([m["cents"] for m in months])
            ]
            yield pd.DataFrame(rows, columns=[ITEM, "first_period", "last_period", "months", "price"])

    return series.mapInPandas(divide, f"{ITEM} long, first_period int, last_period int, months long, price double")


def demand_correlations(sales: DataFrame, items: DataFrame, valid: tuple[float, float] = SALES_RANGES[PRICE]) -> DataFrame:
    """Correlation of monthly units with price and with revenue, per category and over all cells.

    Cells are shop, item and month with a priced line. A side whose values are all alike has no correlation.
    """
    priced = valid_price(valid)
    cells = (
        with_keys(sales)
        .groupBy(*CELL_KEYS)
        .agg(
            sum_present(UNITS).alias("units"),
            F.avg(F.when(priced, F.col(PRICE))).alias("price"),
            sum_present(F.when(priced, F.col(PRICE) * F.col(UNITS))).alias("revenue"),
        )
        .where(F.col("price").isNotNull())
        .join(broadcast_if_small(items.select(ITEM, CATEGORY)), ITEM, "left")
    )

    def varies(column: str) -> Column:
        low, high = F.min(column), F.max(column)
        return high - low > 1e-9 * F.greatest(F.abs(low), F.abs(high))

    def correlation(column: str) -> Column:
        spread = F.stddev_pop(column) * F.stddev_pop("units")
        return F.when(varies("units") & varies(column), F.try_divide(F.covar_pop(column, "units"), spread))

    measures = [
        F.count("*").alias("cells"),
        correlation("price").alias("price_correlation"),
        correlation("revenue").alias("revenue_correlation"),
    ]
    everything = cells.agg(*measures).where("cells > 0").withColumn(CATEGORY, F.lit(None).cast("int"))
    return cells.where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY).agg(*measures).unionByName(everything)
