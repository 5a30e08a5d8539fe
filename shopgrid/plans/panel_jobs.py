"""Panel jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgrid.operators import panel as P
from shopgrid.operators import reports as R
from shopgrid.sources.tables import SALES, SCORING, read_table
from shopgrid.storage import materialize

# Span of periods kept by the period filter job: the last four months of history.
FILTER_FIRST_PERIOD = 30
FILTER_LAST_PERIOD = 33


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES)


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines of periods 30 to 33, all columns unchanged."""
    return P.filter_period(_sales(spark, tables_dir), FILTER_FIRST_PERIOD, FILTER_LAST_PERIOD)


def derive_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales line with its revenue, price times units."""
    return P.derive_revenue(_sales(spark, tables_dir))


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per (period, shop, item), unclipped."""
    return P.monthly_rollup(_sales(spark, tables_dir))


def count_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct periods with the first and the last."""
    return R.count_periods(_sales(spark, tables_dir))


def active_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops and items with a line in each period."""
    return P.active_entities(_sales(spark, tables_dir))


def period_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active shops x active items, period by period.

    The feed is reduced to its distinct sold cells and stored once; sizing and both grid sides
    then read that small set instead of the feed.
    """
    cells = P.with_keys(_sales(spark, tables_dir).select(*P.CELL_KEYS)).distinct()
    return P.period_grid(materialize(cells))


def attach_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells with their unclipped monthly units; null for cells without lines."""
    return P.cells_with_totals(_sales(spark, tables_dir)).select(*P.CELL_KEYS, P.TARGET)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells with unclipped monthly units, 0 for unsold cells."""
    return P.fill_missing(P.cells_with_totals(_sales(spark, tables_dir))).select(*P.CELL_KEYS, P.TARGET)


def clip_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells with monthly units clamped into [0, 20]; unsold cells stay null."""
    return P.clip_target(P.cells_with_totals(_sales(spark, tables_dir))).select(*P.CELL_KEYS, P.TARGET)


def dense_monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense, clipped month x shop x item panel."""
    return P.dense_monthly_panel(_sales(spark, tables_dir))


def append_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense panel with the scoring pairs appended as period 34."""
    panel = P.dense_monthly_panel(_sales(spark, tables_dir))
    return P.append_scoring_rows(panel, read_table(spark, tables_dir, SCORING))


def sort_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense panel in ascending (period, shop, item) order."""
    return P.sort_panel(P.dense_monthly_panel(_sales(spark, tables_dir)))


def grid_size_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active shops, items, grid rows and sold cells per period."""
    return P.grid_size_by_period(_sales(spark, tables_dir))


def approx_grid_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimates of the grid size per period."""
    return P.approx_grid_size(_sales(spark, tables_dir))


def panel_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells, sold cells and totals before and after clipping, per period."""
    return R.panel_audit(_sales(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables registered as views under their names). Each constant
# states what the job of the same name returns; tests compare the job with it.

# Units of a line with NaN treated as missing.
_UNITS = "CASE WHEN isnan(item_cnt_day) THEN NULL ELSE item_cnt_day END"
_KEYED = (
    "SELECT * FROM daily_sales WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL "
    "AND item_id IS NOT NULL"
)

FILTER_PERIOD_SQL = "SELECT * FROM daily_sales WHERE date_block_num BETWEEN 30 AND 33"

DERIVE_REVENUE_SQL = """
SELECT *, CASE WHEN isnan(item_price) OR isnan(item_cnt_day) THEN NULL
               ELSE item_price * item_cnt_day END AS revenue
FROM daily_sales
"""

MONTHLY_ROLLUP_SQL = f"""
SELECT date_block_num, shop_id, item_id, coalesce(sum({_UNITS}), 0.0) AS item_cnt_month
FROM ({_KEYED}) GROUP BY date_block_num, shop_id, item_id
"""

COUNT_PERIODS_SQL = """
SELECT count(DISTINCT date_block_num) AS periods, min(date_block_num) AS first_period,
       max(date_block_num) AS last_period
FROM daily_sales
"""

ACTIVE_ENTITIES_SQL = """
SELECT DISTINCT date_block_num, 'shop' AS entity, shop_id AS entity_id FROM daily_sales
WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL
UNION
SELECT DISTINCT date_block_num, 'item' AS entity, item_id AS entity_id FROM daily_sales
WHERE date_block_num IS NOT NULL AND item_id IS NOT NULL
"""

PERIOD_GRID_SQL = f"""
WITH k AS ({_KEYED}),
s AS (SELECT DISTINCT date_block_num, shop_id FROM k),
i AS (SELECT DISTINCT date_block_num, item_id FROM k)
SELECT s.date_block_num, s.shop_id, i.item_id FROM s JOIN i ON s.date_block_num = i.date_block_num
"""

ATTACH_TARGET_SQL = f"""
WITH g AS ({PERIOD_GRID_SQL}), t AS ({MONTHLY_ROLLUP_SQL})
SELECT g.date_block_num, g.shop_id, g.item_id, t.item_cnt_month
FROM g LEFT JOIN t USING (date_block_num, shop_id, item_id)
"""

FILL_MISSING_SQL = f"""
SELECT date_block_num, shop_id, item_id, coalesce(item_cnt_month, 0.0) AS item_cnt_month
FROM ({ATTACH_TARGET_SQL})
"""

CLIP_TARGET_SQL = f"""
SELECT date_block_num, shop_id, item_id,
       CASE WHEN item_cnt_month IS NULL THEN NULL
            ELSE least(greatest(item_cnt_month, 0.0), 20.0) END AS item_cnt_month
FROM ({ATTACH_TARGET_SQL})
"""

DENSE_MONTHLY_PANEL_SQL = f"""
SELECT date_block_num, shop_id, item_id,
       least(greatest(coalesce(item_cnt_month, 0.0), 0.0), 20.0) AS item_cnt_month
FROM ({ATTACH_TARGET_SQL})
"""

APPEND_SCORING_ROWS_SQL = f"""
{DENSE_MONTHLY_PANEL_SQL}
UNION ALL
SELECT 34 AS date_block_num, shop_id, item_id, 0.0 AS item_cnt_month FROM scoring_set
"""

SORT_PANEL_SQL = f"{DENSE_MONTHLY_PANEL_SQL} ORDER BY date_block_num, shop_id, item_id"

GRID_SIZE_BY_PERIOD_SQL = """
SELECT date_block_num, count(DISTINCT shop_id) AS active_shops, count(DISTINCT item_id) AS active_items,
       count(DISTINCT shop_id) * count(DISTINCT item_id) AS grid_rows,
       count(DISTINCT CASE WHEN shop_id IS NOT NULL AND item_id IS NOT NULL
                           THEN (shop_id, item_id) END) AS sold_cells
FROM daily_sales WHERE date_block_num IS NOT NULL GROUP BY date_block_num
"""

PANEL_AUDIT_SQL = f"""
SELECT date_block_num, count(*) AS cells,
       count(*) FILTER (WHERE coalesce(item_cnt_month, 0.0) <> 0) AS nonzero_cells,
       sum(coalesce(item_cnt_month, 0.0)) AS raw_units,
       sum(least(greatest(coalesce(item_cnt_month, 0.0), 0.0), 20.0)) AS clipped_units
FROM ({ATTACH_TARGET_SQL}) GROUP BY date_block_num
"""


def tag_scoring_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests stamped with the forecast period, request id kept."""
    scoring = read_table(spark, tables_dir, SCORING)
    return P.tag_period(scoring).select("ID", P.SHOP, P.ITEM, P.PERIOD)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests as panel keys: stamped with the forecast period, request id dropped."""
    scoring = P.tag_period(read_table(spark, tables_dir, SCORING))
    return scoring.drop("ID").select(P.PERIOD, P.SHOP, P.ITEM)


TAG_SCORING_PERIOD_SQL = "SELECT ID, shop_id, item_id, 34 AS date_block_num FROM scoring_set"
DROP_COLUMNS_SQL = "SELECT 34 AS date_block_num, shop_id, item_id FROM scoring_set"


# What readers of the sales lines outside the panel call these columns.
CONSUMER_NAMES = {"date_block_num": "period", "item_price": "unit_price", "item_cnt_day": "units"}


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines under the column names that their consumers expect."""
    return P.rename_columns(read_table(spark, tables_dir, SALES), CONSUMER_NAMES)


RENAME_COLUMNS_SQL = """
SELECT sale_date, date_block_num AS period, shop_id, item_id, item_price AS unit_price, item_cnt_day AS units, recorded_at
FROM daily_sales
"""
