"""Reporting jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgrid.contract import ITEM, SHOP
from shopgrid.operators import reports as R
from shopgrid.operators.dimensions import shop_alias_map
from shopgrid.plans.dimension_jobs import SHOP_ALIAS_MAP_SQL
from shopgrid.sources.tables import ITEMS, SALES, SCORING, SHOPS, read_table


def monthly_shop_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per shop per month."""
    return R.monthly_shop_revenue(read_table(spark, tables_dir, SALES))


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per item category per month."""
    return R.monthly_category_sales(read_table(spark, tables_dir, SALES), read_table(spark, tables_dir, ITEMS))


def monthly_city_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per city per month."""
    return R.monthly_city_sales(read_table(spark, tables_dir, SALES), read_table(spark, tables_dir, SHOPS))


def monthly_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and selling shops per item per month."""
    return R.monthly_item_totals(read_table(spark, tables_dir, SALES))


def shop_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last selling month of each shop, active months and lines."""
    return R.activity_span(read_table(spark, tables_dir, SALES), SHOP)


def item_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last selling month of each item, active months and lines."""
    return R.activity_span(read_table(spark, tables_dir, SALES), ITEM)


def scoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring request, whether shop, item and pair have sales history."""
    return R.scoring_coverage(read_table(spark, tables_dir, SALES), read_table(spark, tables_dir, SCORING))


def scoring_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the scoring set has sales history."""
    return R.scoring_coverage_summary(scoring_coverage(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and units that arrived after their month closed, per month."""
    return R.late_rows_report(read_table(spark, tables_dir, SALES))


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and re-sent lines per month."""
    return R.resent_lines(read_table(spark, tables_dir, SALES))


def approx_distinct_items_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct items per shop per month."""
    return R.approx_distinct_items_by_shop(read_table(spark, tables_dir, SALES))


def naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last month's clipped units of each scoring pair, as the baseline forecast."""
    return R.naive_forecast(read_table(spark, tables_dir, SALES), read_table(spark, tables_dir, SCORING))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_UNITS = "CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END"
_REVENUE = (
    "CASE WHEN isnan(item_price) OR isnan(item_cnt_day) THEN NULL ELSE item_price * item_cnt_day END"
)
_MEASURES = (
    f"count(*) AS lines, coalesce(sum({_UNITS}), 0.0) AS units, coalesce(sum({_REVENUE}), 0.0) AS revenue"
)

MONTHLY_SHOP_REVENUE_SQL = f"""
SELECT date_block_num, shop_id, {_MEASURES} FROM daily_sales
WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL GROUP BY date_block_num, shop_id
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
SELECT s.date_block_num, c.item_category_id, {_MEASURES}
FROM daily_sales s LEFT JOIN item_catalog c ON s.item_id = c.item_id
WHERE s.date_block_num IS NOT NULL GROUP BY s.date_block_num, c.item_category_id
"""

MONTHLY_CITY_SALES_SQL = f"""
SELECT s.date_block_num, regexp_extract(ltrim(d.shop_name, ' '), '^!?([^ ]*)', 1) AS city, {_MEASURES}
FROM daily_sales s LEFT JOIN shop_directory d ON s.shop_id = d.shop_id
WHERE s.date_block_num IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_ITEM_TOTALS_SQL = f"""
SELECT date_block_num, item_id, count(DISTINCT shop_id) AS shops, count(*) AS lines,
       coalesce(sum({_UNITS}), 0.0) AS units
FROM daily_sales WHERE date_block_num IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2
"""

SHOP_ACTIVITY_SPAN_SQL = """
SELECT shop_id, min(date_block_num) AS first_period, max(date_block_num) AS last_period,
       count(DISTINCT date_block_num) AS active_periods, count(*) AS lines
FROM daily_sales WHERE shop_id IS NOT NULL GROUP BY shop_id
"""

ITEM_ACTIVITY_SPAN_SQL = """
SELECT item_id, min(date_block_num) AS first_period, max(date_block_num) AS last_period,
       count(DISTINCT date_block_num) AS active_periods, count(*) AS lines
FROM daily_sales WHERE item_id IS NOT NULL GROUP BY item_id
"""

SCORING_COVERAGE_SQL = """
SELECT t.ID, t.shop_id, t.item_id,
       t.shop_id IN (SELECT shop_id FROM daily_sales WHERE shop_id IS NOT NULL) AND t.shop_id IS NOT NULL AS shop_seen,
       t.item_id IN (SELECT item_id FROM daily_sales WHERE item_id IS NOT NULL) AND t.item_id IS NOT NULL AS item_seen,
       EXISTS (SELECT 1 FROM daily_sales s WHERE s.shop_id = t.shop_id AND s.item_id = t.item_id) AS pair_seen
FROM scoring_set t
"""

SCORING_COVERAGE_SUMMARY_SQL = f"""
WITH c AS ({SCORING_COVERAGE_SQL})
SELECT count(*) AS requests, count(*) FILTER (WHERE pair_seen) AS pair_seen,
       count(*) FILTER (WHERE item_seen AND NOT pair_seen) AS item_seen_only,
       count(*) FILTER (WHERE NOT item_seen) AS item_unseen,
       count(DISTINCT item_id) AS items,
       count(DISTINCT item_id) FILTER (WHERE NOT item_seen) AS items_unseen
FROM c
"""

LATE_ROWS_REPORT_SQL = f"""
SELECT date_block_num, count(*) AS lines,
       count(*) FILTER (WHERE recorded_at >= date_trunc('month', sale_date) + INTERVAL 1 MONTH) AS late_lines,
       coalesce(sum({_UNITS}) FILTER (WHERE recorded_at >= date_trunc('month', sale_date) + INTERVAL 1 MONTH), 0.0)
           AS late_units,
       max(recorded_at) AS last_recorded_at
FROM daily_sales WHERE date_block_num IS NOT NULL GROUP BY date_block_num
"""

RESENT_LINES_SQL = """
WITH l AS (SELECT date_block_num, count(*) AS lines FROM daily_sales
           WHERE date_block_num IS NOT NULL GROUP BY 1),
d AS (SELECT date_block_num, count(*) AS distinct_lines FROM (SELECT DISTINCT * FROM daily_sales
      WHERE date_block_num IS NOT NULL) GROUP BY 1),
s AS (SELECT date_block_num, count(*) AS distinct_sales FROM (SELECT DISTINCT sale_date, date_block_num,
      shop_id, item_id, item_price, item_cnt_day FROM daily_sales WHERE date_block_num IS NOT NULL) GROUP BY 1)
SELECT date_block_num, lines, distinct_lines, distinct_sales, lines - distinct_lines AS exact_repeats,
       distinct_lines - distinct_sales AS resent_lines
FROM l JOIN d USING (date_block_num) JOIN s USING (date_block_num)
"""

NAIVE_FORECAST_SQL = f"""
WITH t AS (SELECT shop_id, item_id, coalesce(sum({_UNITS}), 0.0) AS c FROM daily_sales
           WHERE date_block_num = 33 GROUP BY 1, 2)
SELECT s.ID, coalesce(least(greatest(t.c, 0.0), 20.0), 0.0) AS item_cnt_month
FROM scoring_set s LEFT JOIN t ON s.shop_id = t.shop_id AND s.item_id = t.item_id
"""


def monthly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units, revenue, active shops and items and sold cells per month."""
    return R.monthly_overview(read_table(spark, tables_dir, SALES))


def item_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price range, median and outlying prices per item per month."""
    return R.item_price_profile(read_table(spark, tables_dir, SALES))


MONTHLY_OVERVIEW_SQL = f"""
SELECT date_block_num, count(*) AS lines, coalesce(sum({_UNITS}), 0.0) AS units,
       coalesce(sum({_REVENUE}), 0.0) AS revenue, count(DISTINCT shop_id) AS shops,
       count(DISTINCT item_id) AS items,
       count(DISTINCT CASE WHEN shop_id IS NOT NULL AND item_id IS NOT NULL THEN (shop_id, item_id) END)
           AS sold_cells
FROM daily_sales WHERE date_block_num IS NOT NULL GROUP BY date_block_num
"""


def shop_alias_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling spans of shops listed under several ids, and whether each id handed over to the canonical one."""
    aliases = shop_alias_map(read_table(spark, tables_dir, SHOPS))
    return R.shop_alias_activity(read_table(spark, tables_dir, SALES), aliases)


SHOP_ALIAS_ACTIVITY_SQL = f"""
WITH a AS (SELECT m.shop_id, m.canonical_shop_id FROM ({SHOP_ALIAS_MAP_SQL}) m
           WHERE m.canonical_shop_id IN (SELECT canonical_shop_id FROM ({SHOP_ALIAS_MAP_SQL})
                                         GROUP BY canonical_shop_id HAVING count(*) > 1)),
s AS (SELECT shop_id, min(date_block_num) AS first_period, max(date_block_num) AS last_period,
             count(DISTINCT date_block_num) AS active_periods, count(*) AS lines
      FROM daily_sales WHERE shop_id IS NOT NULL GROUP BY shop_id),
p AS (SELECT DISTINCT shop_id, date_block_num FROM daily_sales
      WHERE shop_id IS NOT NULL AND date_block_num IS NOT NULL)
SELECT a.shop_id, a.canonical_shop_id, s.first_period, s.last_period, coalesce(s.active_periods, 0) AS active_periods,
       CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
       CASE WHEN a.shop_id = a.canonical_shop_id THEN NULL
            ELSE (SELECT count(*) FROM p x JOIN p y ON x.date_block_num = y.date_block_num
                  WHERE x.shop_id = a.shop_id AND y.shop_id = a.canonical_shop_id) END AS shared_periods
FROM a LEFT JOIN s ON a.shop_id = s.shop_id
"""
