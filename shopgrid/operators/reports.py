"""Monthly reports over the sales feed: revenue, categories, cities, activity spans, coverage,
late and re-sent lines, and the panel audit.

Reports that look attributes up in a dimension aggregate the sales lines first, to one row per
(period, key): the dimension join then meets one row per key instead of every line, and a hot
shop or item is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgrid.contract import ITEM, PERIOD, PRICE, SHOP, TARGET, TARGET_RANGE, UNITS
from shopgrid.functions.columns import clip, masked, missing
from shopgrid.functions.text import city_of
from shopgrid.operators.joins import broadcast_if_small, is_small, tasks_for
from shopgrid.operators.panel import dense_monthly_panel, monthly_rollup, with_keys


def _revenue() -> Column:
    return masked(PRICE) * masked(UNITS)


def _line_measures() -> list[Column]:
    """lines, units and revenue of a group of sales lines (0 when nothing is present)."""
    return [
        F.count("*").alias("lines"),
        F.coalesce(F.sum(masked(UNITS)), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("revenue"),
    ]


def _rolled_measures() -> list[Column]:
    """Re-aggregation of already summed lines, units and revenue."""
    return [
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    ]


def count_periods(sales: DataFrame, period: str = PERIOD) -> DataFrame:
    """Distinct non-null periods, with the first and the last; gaps are not filled."""
    return sales.agg(
        F.count_distinct(period).alias("periods"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
    )


def monthly_shop_revenue(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per (period, shop)."""
    return with_keys(sales, (PERIOD, SHOP)).groupBy(PERIOD, SHOP).agg(*_line_measures())


def monthly_category_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Lines, units and revenue per (period, item category); unknown items form the null category."""
    per_item = sales.where(F.col(PERIOD).isNotNull()).groupBy(PERIOD, ITEM).agg(*_line_measures())
    catalog = broadcast_if_small(items.select(ITEM, "item_category_id"))
    return (
        per_item.join(catalog, ITEM, "left")
        .groupBy(PERIOD, "item_category_id")
        .agg(*_rolled_measures())
    )


def monthly_city_sales(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Lines, units and revenue per (period, city); shops missing from the directory form the null city."""
    per_shop = sales.where(F.col(PERIOD).isNotNull()).groupBy(PERIOD, SHOP).agg(*_line_measures())
    cities = broadcast_if_small(shops.select(SHOP, city_of("shop_name").alias("city")))
    return per_shop.join(cities, SHOP, "left").groupBy(PERIOD, "city").agg(*_rolled_measures())


def monthly_item_totals(sales: DataFrame) -> DataFrame:
    """Per (period, item): shops that sold it, lines and units, unclipped.

    Two aggregation levels replace a distinct count: first per (period, item, shop), then per
    (period, item), so no expand step multiplies the rows.
    """
    per_shop = (
        with_keys(sales, (PERIOD, ITEM))
        .groupBy(PERIOD, ITEM, SHOP)
        .agg(F.count("*").alias("lines"), F.sum(masked(UNITS)).alias("units"))
    )
    return per_shop.groupBy(PERIOD, ITEM).agg(
        F.count(SHOP).alias("shops"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
    )


def activity_span(sales: DataFrame, entity: str) -> DataFrame:
    """First and last period, active periods and lines per entity id."""
    per_period = (
        sales.where(F.col(entity).isNotNull()).groupBy(entity, PERIOD).agg(F.count("*").alias("lines"))
    )
    return per_period.groupBy(entity).agg(
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count(PERIOD).alias("active_periods"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def scoring_coverage(sales: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per scoring request: has its shop, its item, and the pair any sales line?

    Seen shops and items are small distinct sets of the feed. For the pairs, when the requests pass
    the broadcast size check the feed is first cut to them by a broadcast semi-join, so only lines
    of requested pairs reach the distinct step. Otherwise lines and requests are dealt to tasks by
    pair, as many as their rows need, and reduced and joined there; seen items meet the requests in
    as many tasks.
    """
    shops = sales.select(SHOP).where(F.col(SHOP).isNotNull()).distinct().withColumn("shop_seen", F.lit(True))
    items = sales.select(ITEM).where(F.col(ITEM).isNotNull()).distinct().withColumn("item_seen", F.lit(True))
    requests = scoring.select("ID", SHOP, ITEM)
    lines = with_keys(sales.select(SHOP, ITEM), (SHOP, ITEM))
    if is_small(requests):
        requested = with_keys(requests.select(SHOP, ITEM), (SHOP, ITEM)).distinct()
        pairs = lines.join(F.broadcast(requested), [SHOP, ITEM], "left_semi").distinct()
        with_items = requests.join(items, ITEM, "left")
    else:
        tasks = tasks_for(sales.sparkSession, lines.count() + requests.count())
        pairs = lines.repartition(tasks, SHOP, ITEM).distinct()
        with_items = requests.repartition(tasks, ITEM).join(items.repartition(tasks, ITEM), ITEM, "left")
        with_items = with_items.repartition(tasks, SHOP, ITEM)
    return (
        with_items.join(pairs.withColumn("pair_seen", F.lit(True)), [SHOP, ITEM], "left")
        .join(shops, SHOP, "left")
        .select(
            "ID",
            SHOP,
            ITEM,
            F.coalesce("shop_seen", F.lit(False)).alias("shop_seen"),
            F.coalesce("item_seen", F.lit(False)).alias("item_seen"),
            F.coalesce("pair_seen", F.lit(False)).alias("pair_seen"),
        )
    )


def scoring_coverage_summary(coverage: DataFrame) -> DataFrame:
    """Requests with a seen pair, with a seen item only, with an unseen item; items never sold."""
    per_item = coverage.groupBy(ITEM).agg(
        F.count("*").alias("requests"),
        F.count_if("pair_seen").alias("pair_seen"),
        F.count_if(F.col("item_seen") & ~F.col("pair_seen")).alias("item_seen_only"),
        F.count_if(~F.col("item_seen")).alias("item_unseen"),
        F.bool_or("item_seen").alias("seen"),
    )
    return per_item.agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("pair_seen"), F.lit(0)).cast("bigint").alias("pair_seen"),
        F.coalesce(F.sum("item_seen_only"), F.lit(0)).cast("bigint").alias("item_seen_only"),
        F.coalesce(F.sum("item_unseen"), F.lit(0)).cast("bigint").alias("item_unseen"),
        F.count(ITEM).alias("items"),
        F.count_if(F.col(ITEM).isNotNull() & ~F.col("seen")).alias("items_unseen"),
    )


def late_rows_report(sales: DataFrame) -> DataFrame:
    """Per period: lines, lines recorded after their sale month closed, their units, last arrival."""
    month_closed = F.add_months(F.trunc("sale_date", "month"), 1).cast("timestamp_ntz")
    late = F.col("recorded_at") >= month_closed
    return (
        sales.where(F.col(PERIOD).isNotNull())
        .groupBy(PERIOD)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.coalesce(F.sum(F.when(late, masked(UNITS))), F.lit(0.0)).alias("late_units"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )


def resent_lines(sales: DataFrame, arrival: str = "recorded_at") -> DataFrame:
    """Per period: lines, distinct lines, distinct sales ignoring arrival time, and the differences.

    Each grouping reads the one before it: lines, then sales, then periods.
    """
    columns = sales.columns
    lines = sales.where(F.col(PERIOD).isNotNull()).groupBy(*columns).agg(F.count("*").alias("_rows"))
    per_sale = lines.groupBy(*[c for c in columns if c != arrival]).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_lines")
    )
    return (
        per_sale.groupBy(PERIOD)
        .agg(
            F.sum("_rows").alias("lines"),
            F.sum("_lines").alias("distinct_lines"),
            F.count("*").alias("distinct_sales"),
        )
        .withColumn("exact_repeats", F.col("lines") - F.col("distinct_lines"))
        .withColumn("resent_lines", F.col("distinct_lines") - F.col("distinct_sales"))
    )


def panel_audit(sales: DataFrame) -> DataFrame:
    """Per period: cells, non-zero cells, unclipped and clipped totals of the dense panel."""
    raw = dense_monthly_panel(sales, clip_range=None)
    return raw.groupBy(PERIOD).agg(
        F.count("*").alias("cells"),
        F.count_if(F.col(TARGET) != 0).alias("nonzero_cells"),
        F.sum(TARGET).alias("raw_units"),
        F.sum(clip(TARGET, *TARGET_RANGE)).alias("clipped_units"),
    )


def approx_distinct_items_by_shop(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct items per (period, shop), in one pass.

    A DataSketches HyperLogLog sketch per group (about 0.8% standard error at the default, fixed
    memory); small groups stay in its list mode and are practically exact.
    """
    return (
        with_keys(sales, (PERIOD, SHOP))
        .groupBy(PERIOD, SHOP)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(ITEM, lg_k)).cast("double").alias("approx_items"))
    )


def naive_forecast(sales: DataFrame, scoring: DataFrame, last_period: int = 33) -> DataFrame:
    """Per request: the pair's clipped monthly total in ``last_period``, 0 when it has none."""
    last = monthly_rollup(sales.where(F.col(PERIOD) == last_period)).select(SHOP, ITEM, TARGET)
    return scoring.select("ID", SHOP, ITEM).join(last, [SHOP, ITEM], "left").select(
        "ID", F.coalesce(clip(TARGET, *TARGET_RANGE), F.lit(0.0)).alias(TARGET)
    )


def missing_counts(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, missing) for every column, in one aggregate."""
    fields = df.schema.fields
    entries = F.array(
        *[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(*[F.count_if(missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)]).select(
        F.inline(entries)
    )


def duplicate_counts(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, rows, surplus_rows): rows minus distinct rows, null equal to null, NaN to NaN."""
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return grouped.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def monthly_overview(sales: DataFrame) -> DataFrame:
    """Per period: lines, units, revenue, active shops, active items and sold cells.

    Lines are first reduced to one row per (period, shop, item), so the distinct counts run over
    sold cells rather than over every line.
    """
    cells = (
        sales.where(F.col(PERIOD).isNotNull())
        .groupBy(PERIOD, SHOP, ITEM)
        .agg(*_line_measures())
    )
    return cells.groupBy(PERIOD).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct(SHOP).alias("shops"),
        F.count_distinct(ITEM).alias("items"),
        F.count_if(F.col(SHOP).isNotNull() & F.col(ITEM).isNotNull()).alias("sold_cells"),
    )


# A price more than this many times the item's median price in the month counts as an outlier.
PRICE_OUTLIER_FACTOR = 10.0


def item_price_profile(sales: DataFrame, outlier_factor: float = PRICE_OUTLIER_FACTOR) -> DataFrame:
    """Per (period, item): lines, priced lines, price range, median and outlying prices.

    A priced line has a price that is present and above 0. Outliers are priced lines above
    ``outlier_factor`` times the (lower) median, which flags the six-figure typing errors of the
    feed. Lines are first reduced to a price histogram per (period, item), so a hot item with
    millions of lines contributes only its distinct prices; the median is read off its running count.
    """
    histogram = (
        with_keys(sales, (PERIOD, ITEM))
        .select(PERIOD, ITEM, masked(PRICE).alias("_price"))
        .groupBy(PERIOD, ITEM, "_price")
        .agg(F.count("*").alias("_n"))
    )
    # A null price fails the comparison, so unpriced lines count for ``lines`` alone.
    priced = F.when(F.col("_price") > 0, F.col("_n"))
    group = Window.partitionBy(PERIOD, ITEM)
    halves = histogram.withColumn("_half", F.sum(priced).over(group) / 2).withColumn(
        "_upto", F.sum(priced).over(group.orderBy("_price"))
    )
    reached = (F.col("_price") > 0) & (F.col("_upto") >= F.col("_half"))
    medians = halves.withColumn("median_price", F.min(F.when(reached, F.col("_price"))).over(group))
    outlier = F.col("_price") > F.col("median_price") * F.lit(outlier_factor)
    return medians.groupBy(PERIOD, ITEM).agg(
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(priced), F.lit(0)).alias("priced_lines"),
        F.min(F.when(F.col("_price") > 0, F.col("_price"))).alias("min_price"),
        F.max(F.when(F.col("_price") > 0, F.col("_price"))).alias("max_price"),
        F.first("median_price").alias("median_price"),
        F.coalesce(F.sum(F.when(outlier, F.col("_n"))), F.lit(0)).alias("outlier_lines"),
    )


def shop_alias_activity(sales: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Selling spans of shops listed under more than one id, and the months they share.

    One row per shop id whose alias group has several ids, with its first and last selling
    period, active periods and lines. ``shared_periods`` counts the periods in which both this id
    and its canonical id sold: few shared periods mean the shop moved to a new id (a reopening),
    many mean the shop is listed twice. It is null for the canonical id itself.
    """
    spans = activity_span(sales, SHOP)
    groups = alias_map.groupBy("canonical_shop_id").agg(F.count("*").alias("_ids"))
    members = alias_map.join(groups.where(F.col("_ids") > 1), "canonical_shop_id").select(SHOP, "canonical_shop_id")
    active = with_keys(sales.select(SHOP, PERIOD), (SHOP, PERIOD)).distinct()
    canonical_active = active.select(F.col(SHOP).alias("canonical_shop_id"), PERIOD)
    shared = (
        members.where(F.col(SHOP) != F.col("canonical_shop_id"))
        .join(active, SHOP)
        .join(canonical_active, ["canonical_shop_id", PERIOD])
        .groupBy(SHOP)
        .agg(F.count("*").alias("_shared"))
    )
    return (
        members.join(spans, SHOP, "left")
        .join(shared, SHOP, "left")
        .select(
            SHOP,
            "canonical_shop_id",
            "first_period",
            "last_period",
            F.coalesce("active_periods", F.lit(0)).alias("active_periods"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.when(F.col(SHOP) == F.col("canonical_shop_id"), F.lit(None))
            .otherwise(F.coalesce("_shared", F.lit(0)))
            .cast("bigint")
            .alias("shared_periods"),
        )
    )
