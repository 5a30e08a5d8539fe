"""Price and returns jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgrid.operators import prices, returns
from shopgrid.plans.panel_jobs import PERIOD_GRID_SQL
from shopgrid.sources.tables import ITEMS, SALES, read_table, read_tables


def panel_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price known for each panel cell when its month began."""
    return prices.panel_prices(read_table(spark, tables_dir, SALES))


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's price history as periods of one price level."""
    return prices.price_periods(read_table(spark, tables_dir, SALES))


def demand_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of monthly units with price and revenue, per category and overall."""
    return prices.demand_correlations(*read_tables(spark, tables_dir, SALES, ITEMS))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each returned line with the sale that it takes back."""
    return returns.match_returns(read_table(spark, tables_dir, SALES))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

PANEL_PRICES_SQL = f"""
WITH g AS ({PERIOD_GRID_SQL}),
k AS (SELECT shop_id, item_id, item_price, sale_date, recorded_at,
             date_diff('month', DATE '2021-01-01', date_trunc('month', recorded_at)) + 1 AS known_from
      FROM daily_sales WHERE item_price BETWEEN 0.07 AND 42980.0 AND NOT isnan(item_price) AND shop_id IS NOT NULL),
e AS (SELECT shop_id, item_id, known_from, max({{'d': sale_date, 'r': recorded_at, 'p': item_price}}) AS v FROM k GROUP BY ALL),
a AS (SELECT date_block_num, g.shop_id, g.item_id, max(v) AS v FROM g JOIN e
      ON g.shop_id = e.shop_id AND g.item_id = e.item_id AND known_from <= date_block_num GROUP BY ALL),
b AS (SELECT date_block_num, h.item_id, max(v) AS v FROM (SELECT DISTINCT date_block_num, item_id FROM g) h JOIN e
      ON h.item_id = e.item_id AND known_from <= date_block_num GROUP BY ALL)
SELECT date_block_num, shop_id, item_id, coalesce(a.v, b.v).p AS price, coalesce(a.v, b.v).d AS priced_on,
       CASE WHEN a.v IS NOT NULL THEN 'pair' WHEN b.v IS NOT NULL THEN 'item' END AS source
FROM g LEFT JOIN a USING (date_block_num, shop_id, item_id) LEFT JOIN b USING (date_block_num, item_id)
"""

DEMAND_CORRELATIONS_SQL = """
WITH c AS (SELECT date_block_num, shop_id, item_id,
                  coalesce(sum(item_cnt_day) FILTER (NOT isnan(item_cnt_day)), 0) AS u,
                  avg(item_price) FILTER (NOT isnan(item_price) AND item_price BETWEEN 0.07 AND 42980.0) AS p,
                  coalesce(sum(item_price * item_cnt_day) FILTER (NOT isnan(item_price) AND item_price BETWEEN 0.07 AND 42980.0 AND NOT isnan(item_cnt_day)), 0) AS r
           FROM daily_sales WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
           GROUP BY ALL HAVING p IS NOT NULL),
k AS (SELECT c.*, item_category_id FROM c LEFT JOIN item_catalog USING (item_id)),
s AS (SELECT item_category_id, false AS every, * EXCLUDE item_category_id FROM k WHERE item_category_id IS NOT NULL
      UNION ALL SELECT NULL, true, * EXCLUDE item_category_id FROM k)
SELECT item_category_id, count(*) AS cells,
       CASE WHEN count(*) > 1 AND max(u) - min(u) > 1e-9 * greatest(abs(max(u)), abs(min(u)))
                 AND max(p) - min(p) > 1e-9 * max(p) THEN corr(p, u) END AS price_correlation,
       CASE WHEN count(*) > 1 AND max(u) - min(u) > 1e-9 * greatest(abs(max(u)), abs(min(u)))
                 AND max(r) - min(r) > 1e-9 * greatest(abs(max(r)), abs(min(r))) THEN corr(r, u) END AS revenue_correlation
FROM s GROUP BY item_category_id, every
"""
