"""Dimension and encoding jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.contract import ITEM, PERIOD, SHOP
from shopgrid.operators import dimensions as D
from shopgrid.operators import panel as P
from shopgrid.operators.encode import apply_dictionary, build_dictionary
from shopgrid.operators.joins import broadcast_if_small
from shopgrid.sources.tables import CATEGORIES, ITEMS, SALES, SCORING, SHOPS, read_table
from shopgrid.storage import new_run_dir, write_table


def derive_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and city code of each shop."""
    return D.derive_city(read_table(spark, tables_dir, SHOPS))


def split_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and minor part of each category name, with their codes."""
    return D.split_category(read_table(spark, tables_dir, CATEGORIES))


def shop_alias_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical id of each shop, merging shops listed twice."""
    return D.shop_alias_map(read_table(spark, tables_dir, SHOPS))


def merge_shop_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units per (period, shop, item) after merging shop aliases.

    Lines are rolled up first, shop ids are then mapped on the much smaller totals, and cells
    that now share a canonical shop are summed again.
    """
    sales = read_table(spark, tables_dir, SALES)
    aliases = D.shop_alias_map(read_table(spark, tables_dir, SHOPS))
    merged = D.merge_shop_aliases(P.monthly_rollup(sales), aliases)
    return merged.groupBy(*P.CELL_KEYS).agg(F.sum(P.TARGET).alias(P.TARGET))


def _appended(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = P.dense_monthly_panel(read_table(spark, tables_dir, SALES))
    return P.append_scoring_rows(panel, read_table(spark, tables_dir, SCORING))


def enrich_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel with scoring rows and each row's shop name."""
    return D.enrich(_appended(spark, tables_dir), read_table(spark, tables_dir, SHOPS), SHOP, ["shop_name"])


def enrich_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel with scoring rows and each row's item name and category key."""
    items = read_table(spark, tables_dir, ITEMS)
    return D.enrich(_appended(spark, tables_dir), items, ITEM, ["item_name", "item_category_id"])


def enrich_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel with scoring rows, the item's category key and that category's name.

    The catalog is joined to the categories first, both small, so the panel meets one lookup.
    """
    items = read_table(spark, tables_dir, ITEMS).select(ITEM, "item_category_id")
    categories = read_table(spark, tables_dir, CATEGORIES).select("item_category_id", "item_category_name")
    item_attributes = items.join(broadcast_if_small(categories), "item_category_id", "left").select(
        ITEM, "item_category_id", "item_category_name"
    )
    return D.enrich(_appended(spark, tables_dir), item_attributes, ITEM)


def _history_and_scoring_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = read_table(spark, tables_dir, SALES).where(F.col(PERIOD).isNotNull()).select(SHOP)
    return sales.unionByName(read_table(spark, tables_dir, SCORING).select(SHOP))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop code dictionary over history and scoring shops, stored for reuse."""
    dictionary = build_dictionary(_history_and_scoring_shops(spark, tables_dir), SHOP, "shop_code")
    path = posixpath.join(new_run_dir(spark, "label_encode"), "shop_codes")
    write_table(dictionary, path)
    return spark.read.parquet(path)


def encode_with_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests with the shop code learned on history; unseen shops get none."""
    history = read_table(spark, tables_dir, SALES)
    dictionary = build_dictionary(history, SHOP, "shop_code")
    scoring = read_table(spark, tables_dir, SCORING).select("ID", SHOP, ITEM)
    return apply_dictionary(scoring, dictionary, SHOP, "shop_code")


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeated keys of the three dimension tables."""
    checks = [
        D.dimension_key_check(SHOPS, read_table(spark, tables_dir, SHOPS), SHOP),
        D.dimension_key_check(ITEMS, read_table(spark, tables_dir, ITEMS), ITEM),
        D.dimension_key_check(CATEGORIES, read_table(spark, tables_dir, CATEGORIES), "item_category_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that find no dimension row, per reference column."""
    sales = read_table(spark, tables_dir, SALES)
    scoring = read_table(spark, tables_dir, SCORING)
    shops = read_table(spark, tables_dir, SHOPS)
    items = read_table(spark, tables_dir, ITEMS)
    categories = read_table(spark, tables_dir, CATEGORIES)
    parts = [
        D.unmatched_keys("daily_sales.shop_id", sales, SHOP, shops, SHOP),
        D.unmatched_keys("daily_sales.item_id", sales, ITEM, items, ITEM),
        D.unmatched_keys("scoring_set.shop_id", scoring, SHOP, shops, SHOP),
        D.unmatched_keys("scoring_set.item_id", scoring, ITEM, items, ITEM),
        D.unmatched_keys("item_catalog.item_category_id", items, "item_category_id", categories, "item_category_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_CITY = "regexp_extract(ltrim(shop_name, ' '), '^!?([^ ]*)', 1)"

DERIVE_CITY_SQL = f"""
WITH c AS (SELECT shop_id, {_CITY} AS city FROM shop_directory),
d AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS city_id
      FROM (SELECT DISTINCT city FROM c WHERE city IS NOT NULL))
SELECT c.shop_id, c.city, d.city_id FROM c LEFT JOIN d USING (city)
"""

SPLIT_CATEGORY_SQL = """
WITH p AS (
  SELECT item_category_id,
         CASE WHEN position(' - ' IN item_category_name) > 0
              THEN trim(substr(item_category_name, 1, position(' - ' IN item_category_name) - 1))
              ELSE trim(item_category_name) END AS main_category,
         CASE WHEN position(' - ' IN item_category_name) > 0
              THEN trim(substr(item_category_name, position(' - ' IN item_category_name) + 3))
              ELSE trim(item_category_name) END AS minor_category
  FROM item_categories),
m AS (SELECT main_category, CAST(row_number() OVER (ORDER BY main_category) - 1 AS INTEGER) AS main_category_id
      FROM (SELECT DISTINCT main_category FROM p WHERE main_category IS NOT NULL)),
n AS (SELECT minor_category, CAST(row_number() OVER (ORDER BY minor_category) - 1 AS INTEGER) AS minor_category_id
      FROM (SELECT DISTINCT minor_category FROM p WHERE minor_category IS NOT NULL))
SELECT p.item_category_id, p.main_category, p.minor_category, m.main_category_id, n.minor_category_id
FROM p LEFT JOIN m USING (main_category) LEFT JOIN n USING (minor_category)
"""

SHOP_ALIAS_MAP_SQL = """
WITH n AS (SELECT shop_id, regexp_replace(lower(shop_name), '[^\\p{L}\\p{Nd}]', '', 'g') AS norm
           FROM shop_directory)
SELECT shop_id, coalesce(max(shop_id) OVER (PARTITION BY norm), shop_id) AS canonical_shop_id FROM n
"""

MERGE_SHOP_ALIASES_SQL = f"""
WITH a AS ({SHOP_ALIAS_MAP_SQL})
SELECT s.date_block_num, coalesce(a.canonical_shop_id, s.shop_id) AS shop_id, s.item_id,
       coalesce(sum(CASE WHEN isnan(s.item_cnt_day) THEN NULL ELSE s.item_cnt_day END), 0.0) AS item_cnt_month
FROM daily_sales s LEFT JOIN a ON s.shop_id = a.shop_id
WHERE s.date_block_num IS NOT NULL AND s.shop_id IS NOT NULL AND s.item_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def _appended_sql() -> str:
    from shopgrid.plans.panel_jobs import APPEND_SCORING_ROWS_SQL

    return APPEND_SCORING_ROWS_SQL


ENRICH_SHOPS_SQL = f"""
SELECT p.*, d.shop_name FROM ({_appended_sql()}) p LEFT JOIN shop_directory d ON p.shop_id = d.shop_id
"""

ENRICH_ITEMS_SQL = f"""
SELECT p.*, c.item_name, c.item_category_id
FROM ({_appended_sql()}) p LEFT JOIN item_catalog c ON p.item_id = c.item_id
"""

ENRICH_CATEGORIES_SQL = f"""
SELECT p.*, c.item_category_id, k.item_category_name
FROM ({_appended_sql()}) p LEFT JOIN item_catalog c ON p.item_id = c.item_id
LEFT JOIN item_categories k ON c.item_category_id = k.item_category_id
"""

LABEL_ENCODE_SQL = """
SELECT shop_id, CAST(row_number() OVER (ORDER BY shop_id) - 1 AS INTEGER) AS shop_code
FROM (SELECT shop_id FROM daily_sales WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL
      UNION SELECT shop_id FROM scoring_set WHERE shop_id IS NOT NULL)
"""

ENCODE_WITH_DICTIONARY_SQL = """
WITH d AS (SELECT shop_id, CAST(row_number() OVER (ORDER BY shop_id) - 1 AS INTEGER) AS shop_code
           FROM (SELECT DISTINCT shop_id FROM daily_sales WHERE shop_id IS NOT NULL))
SELECT s.ID, s.shop_id, s.item_id, d.shop_code FROM scoring_set s LEFT JOIN d ON s.shop_id = d.shop_id
"""


def _key_check_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys
FROM {table}"""


DIMENSION_KEY_CHECK_SQL = " UNION ALL ".join(
    [
        _key_check_sql("shop_directory", "shop_id"),
        _key_check_sql("item_catalog", "item_id"),
        _key_check_sql("item_categories", "item_category_id"),
    ]
)


def _unmatched_sql(reference: str, table: str, column: str, target: str, key: str) -> str:
    miss = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)"
    return f"""
SELECT '{reference}' AS reference, count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {miss}) AS unmatched_rows,
       count(DISTINCT {column}) FILTER (WHERE {miss}) AS distinct_unmatched
FROM {table}"""


UNMATCHED_KEYS_SQL = " UNION ALL ".join(
    [
        _unmatched_sql("daily_sales.shop_id", "daily_sales", "shop_id", "shop_directory", "shop_id"),
        _unmatched_sql("daily_sales.item_id", "daily_sales", "item_id", "item_catalog", "item_id"),
        _unmatched_sql("scoring_set.shop_id", "scoring_set", "shop_id", "shop_directory", "shop_id"),
        _unmatched_sql("scoring_set.item_id", "scoring_set", "item_id", "item_catalog", "item_id"),
        _unmatched_sql(
            "item_catalog.item_category_id", "item_catalog", "item_category_id", "item_categories", "item_category_id"
        ),
    ]
)


def flat_item_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with category names and parts, those without a category under a named unknown one."""
    return D.flat_item_dimension(read_table(spark, tables_dir, ITEMS), read_table(spark, tables_dir, CATEGORIES))


FLAT_ITEM_DIMENSION_SQL = """
WITH c AS (SELECT item_category_id, item_category_name FROM item_categories UNION ALL SELECT NULL, 'Unknown')
SELECT i.item_id, i.item_name, i.item_category_id, c.item_category_name,
       trim(CASE WHEN position(' - ' IN c.item_category_name) > 0
                 THEN substr(c.item_category_name, 1, position(' - ' IN c.item_category_name) - 1)
                 ELSE c.item_category_name END) AS main_category,
       trim(CASE WHEN position(' - ' IN c.item_category_name) > 0
                 THEN substr(c.item_category_name, position(' - ' IN c.item_category_name) + 3)
                 ELSE c.item_category_name END) AS minor_category
FROM item_catalog i LEFT JOIN c ON i.item_category_id IS NOT DISTINCT FROM c.item_category_id
"""
