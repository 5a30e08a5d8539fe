"""Demand jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopgrid.operators import demand, reconcile
from shopgrid.plans.panel_jobs import APPEND_SCORING_ROWS_SQL, DENSE_MONTHLY_PANEL_SQL, MONTHLY_ROLLUP_SQL
from shopgrid.sources.tables import ITEMS, SALES, SCORING, read_table, read_tables

# When the last month of history had closed and the panel was built.
PANEL_BUILT_AT = dt.datetime(2023, 11, 1)


def demand_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy demand per shop and item."""
    return demand.demand_classes(read_table(spark, tables_dir, SALES))


def shop_sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a trading shop delivered no lines."""
    return demand.shop_sales_gaps(read_table(spark, tables_dir, SALES))


def scoring_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known price of each scoring request."""
    return demand.scoring_prices(*read_tables(spark, tables_dir, SALES, SCORING))


def restated_panel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel cells changed by lines that arrived after the panel was built."""
    return demand.restated_cells(read_table(spark, tables_dir, SALES), PANEL_BUILT_AT)


def target_mean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average past demand of each panel row's item, shop and category."""
    return demand.target_mean_features(*read_tables(spark, tables_dir, SALES, SCORING, ITEMS))


def cold_start_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for requested items without history."""
    return demand.cold_start_forecast(*read_tables(spark, tables_dir, SALES, SCORING, ITEMS))


def reconciled_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of all requests that add up to the expected totals of shops and categories."""
    return reconcile.reconciled_forecast(*read_tables(spark, tables_dir, SALES, SCORING, ITEMS))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

DEMAND_CLASSES_SQL = f"""
WITH d AS (SELECT shop_id, item_id, count(*) AS demand_months,
                  ((SELECT max(date_block_num) FROM daily_sales) - min(date_block_num) + 1) / count(*) AS demand_interval,
                  var_pop(item_cnt_month) / avg(item_cnt_month) ** 2 AS size_variation
           FROM ({MONTHLY_ROLLUP_SQL}) WHERE item_cnt_month > 0 GROUP BY shop_id, item_id)
SELECT *, CASE WHEN demand_interval < 1.32::DOUBLE
               THEN CASE WHEN size_variation < 0.49::DOUBLE - 1e-9 THEN 'smooth' ELSE 'erratic' END
               ELSE CASE WHEN size_variation < 0.49::DOUBLE - 1e-9 THEN 'intermittent' ELSE 'lumpy' END END AS demand_class
FROM d
"""

SHOP_SALES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT shop_id, sale_date FROM daily_sales WHERE shop_id IS NOT NULL AND sale_date IS NOT NULL),
n AS (SELECT *, lead(sale_date) OVER (PARTITION BY shop_id ORDER BY sale_date) AS next_date FROM d)
SELECT shop_id, CAST(sale_date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - sale_date - 1 AS BIGINT) AS days,
       (SELECT count(DISTINCT o.sale_date) FROM d o
        WHERE o.sale_date > n.sale_date AND o.sale_date < n.next_date) AS chain_days
FROM n WHERE next_date - sale_date > 1
"""

SCORING_PRICES_SQL = """
WITH p AS (SELECT * FROM daily_sales WHERE item_price BETWEEN 0.07 AND 42980.0 AND NOT isnan(item_price) AND item_id IS NOT NULL),
a AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY shop_id, item_id
      ORDER BY sale_date DESC NULLS LAST, recorded_at DESC NULLS LAST, item_price DESC) = 1),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY item_id
      ORDER BY sale_date DESC NULLS LAST, recorded_at DESC NULLS LAST, item_price DESC) = 1)
SELECT s.ID, s.shop_id, s.item_id,
       CASE WHEN a.item_id IS NOT NULL THEN a.item_price ELSE b.item_price END AS price,
       CASE WHEN a.item_id IS NOT NULL THEN a.sale_date ELSE b.sale_date END AS priced_on,
       CASE WHEN a.item_id IS NOT NULL THEN 'pair' WHEN b.item_id IS NOT NULL THEN 'item' END AS source
FROM scoring_set s LEFT JOIN a ON s.shop_id = a.shop_id AND s.item_id = a.item_id
LEFT JOIN b ON s.item_id = b.item_id
"""

_EARLIER_LINES = "(SELECT * FROM daily_sales WHERE recorded_at < TIMESTAMP '2023-11-01')"

RESTATED_PANEL_CELLS_SQL = f"""
WITH o AS ({DENSE_MONTHLY_PANEL_SQL.replace("daily_sales", _EARLIER_LINES)}), n AS ({DENSE_MONTHLY_PANEL_SQL})
SELECT n.date_block_num, n.shop_id, n.item_id, o.item_cnt_month AS old_units, n.item_cnt_month AS new_units
FROM n LEFT JOIN o USING (date_block_num, shop_id, item_id)
WHERE o.item_cnt_month IS NULL OR abs(n.item_cnt_month - o.item_cnt_month) > 1e-9
"""


def _earlier_mean_sql(key: str) -> str:
    return f"""SELECT k.{key}, k.date_block_num, sum(m.s) / sum(m.n) AS mean
FROM (SELECT DISTINCT {key}, date_block_num FROM r) k JOIN
     (SELECT {key}, date_block_num, sum(item_cnt_month) AS s, count(*) AS n FROM r
      WHERE date_block_num < 34 GROUP BY ALL) m
ON k.{key} = m.{key} AND m.date_block_num < k.date_block_num GROUP BY ALL"""


TARGET_MEAN_FEATURES_SQL = f"""
WITH r AS (SELECT p.*, c.item_category_id FROM ({APPEND_SCORING_ROWS_SQL}) p LEFT JOIN item_catalog c USING (item_id)),
i AS ({_earlier_mean_sql("item_id")}), s AS ({_earlier_mean_sql("shop_id")}), c AS ({_earlier_mean_sql("item_category_id")})
SELECT r.date_block_num, r.shop_id, r.item_id, r.item_category_id, r.item_cnt_month,
       i.mean AS item_mean, s.mean AS shop_mean, c.mean AS category_mean
FROM r LEFT JOIN i USING (item_id, date_block_num) LEFT JOIN s USING (shop_id, date_block_num)
LEFT JOIN c USING (item_category_id, date_block_num)
"""

COLD_START_FORECAST_SQL = f"""
WITH f AS (SELECT item_id, min(date_block_num) AS date_block_num FROM daily_sales WHERE item_id IS NOT NULL GROUP BY 1),
l AS (SELECT p.shop_id, c.item_category_id, p.item_cnt_month AS v
      FROM ({DENSE_MONTHLY_PANEL_SQL}) p JOIN f USING (item_id, date_block_num) LEFT JOIN item_catalog c USING (item_id)
      WHERE p.date_block_num > (SELECT min(date_block_num) FROM daily_sales)),
a AS (SELECT shop_id, item_category_id, avg(v) AS v FROM l GROUP BY ALL),
b AS (SELECT item_category_id, avg(v) AS v FROM l GROUP BY ALL)
SELECT s.ID, s.shop_id, s.item_id, coalesce(a.v, b.v, (SELECT avg(v) FROM l), 0.0) AS item_cnt_month,
       CASE WHEN a.v IS NOT NULL THEN 'shop_category' WHEN b.v IS NOT NULL THEN 'category'
            WHEN (SELECT count(*) FROM l) > 0 THEN 'all' ELSE 'none' END AS basis
FROM scoring_set s LEFT JOIN item_catalog c ON s.item_id = c.item_id
LEFT JOIN a ON s.shop_id = a.shop_id AND c.item_category_id = a.item_category_id
LEFT JOIN b ON c.item_category_id = b.item_category_id
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.item_id = s.item_id)
"""
