"""What the sales history says about demand: its pattern, its gaps, prices, restated months, and the
past averages that features and first forecasts are made of.

Averages over the dense panel are computed from monthly totals and the numbers of active shops and
items: an unsold cell adds nothing to a sum, so only the cell counts need the grid's shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.contract import CELL_KEYS, ITEM, PERIOD, PRICE, SALES_RANGES, SCORING_PERIOD, SHOP, TARGET, TARGET_RANGE, UNITS
from shopgrid.functions.columns import clip, masked, sum_present
from shopgrid.operators.joins import broadcast_if_small, dealt_by_key
from shopgrid.operators.panel import clip_target, fill_missing, grid_with_measures, monthly_rollup, scoring_rows, with_keys
from shopgrid.storage import materialize

CATEGORY = "item_category_id"

# Limits between steady and sporadic demand, and between even and uneven amounts, as used in
# inventory planning.
SPORADIC_INTERVAL = 1.32
UNEVEN_VARIATION = 0.49
TOLERANCE = 1e-9


def demand_classes(sales: DataFrame) -> DataFrame:
    """Each shop and item pair's demand as smooth, erratic, intermittent or lumpy.

    A demand month has a total above 0. The interval is the average number of periods from one
    demand month to the next, up to the feed's last period; the variation is the variance of the
    demand months' totals over their squared mean. A pair's lines meet in one task, which both
    groupings then use.
    """
    last = sales.agg(F.max(PERIOD)).first()[0]
    lines = dealt_by_key(with_keys(sales.select(*CELL_KEYS, UNITS)), SHOP, ITEM)
    per_pair = (
        monthly_rollup(lines)
        .where(F.col(TARGET) > 0)
        .groupBy(SHOP, ITEM)
        .agg(
            F.count("*").alias("demand_months"),
            F.min(PERIOD).alias("_first"),
            (F.var_pop(TARGET) / F.pow(F.avg(TARGET), F.lit(2.0))).alias("size_variation"),
        )
        .withColumn("demand_interval", (F.lit(last) - F.col("_first") + 1) / F.col("demand_months"))
    )
    even = F.col("size_variation") < UNEVEN_VARIATION - TOLERANCE
    steady = F.col("demand_interval") < SPORADIC_INTERVAL
    kind = (
        F.when(steady & even, "smooth").when(steady, "erratic").when(even, "intermittent").otherwise("lumpy")
    )
    return per_pair.select(
        SHOP, ITEM, "demand_months", "demand_interval", "size_variation", kind.alias("demand_class")
    )


def shop_sales_gaps(sales: DataFrame) -> DataFrame:
    """Runs of days without a line between a shop's first and last selling day.

    ``chain_days`` counts the days of the gap on which another shop sold. Days are numbered over
    the whole chain's selling days, a set as small as the calendar, so that count is a difference
    of two numbers.
    """
    days = with_keys(sales.select(SHOP, "sale_date"), (SHOP, "sale_date")).distinct()
    numbered = days.select("sale_date").distinct().withColumn("_n", F.row_number().over(Window.orderBy("sale_date")))
    by_day = Window.partitionBy(SHOP).orderBy("sale_date")
    return (
        days.join(F.broadcast(numbered), "sale_date")
        .withColumn("_next", F.lead("sale_date").over(by_day))
        .withColumn("_next_n", F.lead("_n").over(by_day))
        .where(F.date_diff("_next", "sale_date") > 1)
        .select(
            SHOP,
            F.date_add("sale_date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.date_diff("_next", "sale_date") - 1).cast("bigint").alias("days"),
            (F.col("_next_n") - F.col("_n") - 1).cast("bigint").alias("chain_days"),
        )
    )


def scoring_prices(sales: DataFrame, scoring: DataFrame, valid: tuple[float, float] = SALES_RANGES[PRICE]) -> DataFrame:
    """Latest valid price of each requested pair, else of its item in any shop, else null.

    The latest line has the largest sale date, then arrival time, then price. Each pair keeps one
    line before the shuffle, and the items are taken from the pairs.
    """
    latest = F.max(F.struct("sale_date", "recorded_at", F.col(PRICE).alias("price")))
    pairs = sales.where(masked(PRICE).between(*valid) & F.col(ITEM).isNotNull()).groupBy(SHOP, ITEM).agg(latest.alias("_pair"))
    items = pairs.groupBy(ITEM).agg(F.max("_pair").alias("_item"))
    found = F.coalesce("_pair", "_item")
    return (
        scoring.select("ID", SHOP, ITEM)
        .join(pairs, [SHOP, ITEM], "left")
        .join(items, ITEM, "left")
        .select(
            "ID",
            SHOP,
            ITEM,
            found["price"].alias("price"),
            found["sale_date"].alias("priced_on"),
            F.when(F.col("_pair").isNotNull(), "pair").when(F.col("_item").isNotNull(), "item").alias("source"),
        )
    )


def restated_cells(sales: DataFrame, built_at: dt.datetime) -> DataFrame:
    """Panel cells that lines recorded from ``built_at`` on have added or changed.

    Both states of the panel come from one roll-up and one grid: a cell existed before when its
    shop and its item each had an earlier line in the period.
    """
    early = F.coalesce(F.col("recorded_at") < F.lit(built_at).cast("timestamp_ntz"), F.lit(False))
    totals = materialize(
        with_keys(sales)
        .groupBy(*CELL_KEYS)
        .agg(
            sum_present(F.when(early, F.col(UNITS))).alias("_old"),
            sum_present(UNITS).alias("_new"),
            F.bool_or(early).alias("_early"),
        )
    )
    shops = totals.groupBy(PERIOD, SHOP).agg(F.bool_or("_early").alias("_old_shop"))
    items = totals.groupBy(PERIOD, ITEM).agg(F.bool_or("_early").alias("_old_item"))
    grid = grid_with_measures(
        totals, [totals.drop("_early")], [(shops, [PERIOD, SHOP])], [(items, [PERIOD, ITEM])]
    )
    units = lambda c: clip(F.coalesce(F.col(c), F.lit(0.0)), *TARGET_RANGE)
    return (
        grid.select(
            *CELL_KEYS,
            F.when(F.col("_old_shop") & F.col("_old_item"), units("_old")).alias("old_units"),
            units("_new").alias("new_units"),
        )
        .where(F.col("old_units").isNull() | (F.abs(F.col("new_units") - F.col("old_units")) > TOLERANCE))
    )


def _mean(total: Column, cells: Column) -> Column:
    return F.try_divide(total, cells)


def _earlier_means(sums: DataFrame, entity: str, name: str) -> DataFrame:
    """(period, entity, mean of all earlier periods) from one (_sum, _cells) row per period and entity."""
    earlier = Window.partitionBy(entity).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    mean = _mean(F.sum("_sum").over(earlier), F.sum("_cells").over(earlier))
    return sums.select(PERIOD, entity, mean.alias(name))


def target_mean_features(
    sales: DataFrame, scoring: DataFrame, items: DataFrame, scoring_period: int = SCORING_PERIOD
) -> DataFrame:
    """The panel with its scoring rows, and each row's average demand in earlier periods.

    ``item_mean``, ``shop_mean`` and ``category_mean`` average the clipped target over all cells,
    sold or not, of earlier periods only; null without any. The averages are attached to the grid's
    sides before it is generated.
    """
    totals = materialize(clip_target(monthly_rollup(sales)))
    requests = scoring_rows(scoring, scoring_period)

    def sums(entity: str) -> DataFrame:
        return totals.groupBy(PERIOD, entity).agg(F.sum(TARGET).alias("_sum"))

    def with_cells(entity: str, other: str) -> DataFrame:
        """Sums per period and entity, their numbers of cells, and empty rows for the scoring period."""
        cells = sums(other).groupBy(PERIOD).agg(F.count("*").alias("_cells"))
        asked = requests.where(F.col(entity).isNotNull()).select(PERIOD, entity, F.lit(0.0).alias("_sum"), F.lit(0).cast("bigint").alias("_cells"))
        known = sums(entity).join(F.broadcast(cells), PERIOD)
        return known.unionByName(asked).groupBy(PERIOD, entity).agg(F.sum("_sum").alias("_sum"), F.sum("_cells").alias("_cells"))

    shop_means = _earlier_means(with_cells(SHOP, ITEM), SHOP, "shop_mean")
    per_item = with_cells(ITEM, SHOP).join(broadcast_if_small(items.select(ITEM, CATEGORY)), ITEM, "left")
    per_category = (
        per_item.where(F.col(CATEGORY).isNotNull())
        .groupBy(PERIOD, CATEGORY)
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cells").alias("_cells"))
    )
    item_means = materialize(
        per_item.select(PERIOD, ITEM, CATEGORY)
        .join(_earlier_means(per_item, ITEM, "item_mean"), [PERIOD, ITEM])
        .join(_earlier_means(per_category, CATEGORY, "category_mean"), [PERIOD, CATEGORY], "left")
        .select(PERIOD, ITEM, CATEGORY, "item_mean", "category_mean")
    )
    panel = grid_with_measures(totals, [totals], [(shop_means, [PERIOD, SHOP])], [(item_means, [PERIOD, ITEM])])
    asked = requests.join(broadcast_if_small(shop_means), [PERIOD, SHOP], "left").join(item_means, [PERIOD, ITEM], "left")
    columns = [*CELL_KEYS, CATEGORY, TARGET, "item_mean", "shop_mean", "category_mean"]
    return fill_missing(panel).select(*columns).unionByName(asked.select(*columns))


def cold_start_forecast(sales: DataFrame, scoring: DataFrame, items: DataFrame) -> DataFrame:
    """First forecasts for requested items that never sold, from earlier launches.

    An item is launched in its first period, unless that is the feed's first. A request takes the
    mean first-month demand of launches in its shop and category, else of its category, else of
    all, else 0; unsold cells count as 0 and ``basis`` names the group.
    """
    categories = broadcast_if_small(items.select(ITEM, CATEGORY))
    seen = materialize(sales.where(F.col(ITEM).isNotNull()).groupBy(ITEM).agg(F.min(PERIOD).alias(PERIOD)))
    feed_start = sales.agg(F.min(PERIOD)).first()[0]
    launches = seen.where(F.col(PERIOD) > F.lit(feed_start)).join(categories, ITEM, "left")
    totals = materialize(clip_target(monthly_rollup(sales)))
    sold = totals.join(launches, [PERIOD, ITEM])
    launched = sold.select(PERIOD, ITEM, CATEGORY).distinct().groupBy(PERIOD, CATEGORY).agg(F.count("*").alias("_cells"))
    cells = totals.select(PERIOD, SHOP).distinct().join(launched, PERIOD)
    per_shop = materialize(
        sold.select(SHOP, CATEGORY, F.col(TARGET).alias("_sum"), F.lit(0).cast("bigint").alias("_cells"))
        .unionByName(cells.select(SHOP, CATEGORY, F.lit(0.0).alias("_sum"), "_cells"))
        .groupBy(SHOP, CATEGORY)
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cells").alias("_cells"))
    )
    mean = _mean(F.sum("_sum"), F.sum("_cells"))
    overall = per_shop.agg(mean).first()[0]
    return (
        scoring.select("ID", SHOP, ITEM)
        .join(seen, ITEM, "left_anti")
        .join(categories, ITEM, "left")
        .join(per_shop.groupBy(SHOP, CATEGORY).agg(mean.alias("_shop_category")), [SHOP, CATEGORY], "left")
        .join(per_shop.groupBy(CATEGORY).agg(mean.alias("_category")), CATEGORY, "left")
        .select(
            "ID",
            SHOP,
            ITEM,
            F.coalesce("_shop_category", "_category", F.lit(overall).cast("double"), F.lit(0.0)).alias(TARGET),
            F.when(F.col("_shop_category").isNotNull(), "shop_category")
            .when(F.col("_category").isNotNull(), "category")
            .otherwise("none" if overall is None else "all")
            .alias("basis"),
        )
    )
