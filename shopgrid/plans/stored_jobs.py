"""Jobs that maintain stored tables: the training panel, period refreshes, monthly totals, ingest.

Stored tables are Parquet, partitioned by period. Every write replaces whole partitions
(dynamic partition overwrite), so rerunning a job after a stop rewrites the same partitions with
the same rows and leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.contract import (
    CELL_KEYS,
    FIRST_PERIOD,
    ITEM,
    LAST_HISTORY_PERIOD,
    PERIOD,
    SALES_CONTRACT,
    SHOP,
    TARGET,
    Contract,
)
from shopgrid.operators import dimensions as D
from shopgrid.operators import panel as P
from shopgrid.operators import profile as T_
from shopgrid.operators import validate as V
from shopgrid.operators.encode import apply_dictionary, build_dictionaries, build_dictionary
from shopgrid.operators.joins import broadcast_if_small
from shopgrid.sources.csv import read_csv
from shopgrid.sources.tables import CATEGORIES, ITEMS, SALES, SCHEMAS, SCORING, SHOPS, TABLES, read_table
from shopgrid.storage import (
    materialize,
    new_run_dir,
    overwrite_partitions,
    table_exists,
    write_table,
)

TRAINING_COLUMNS = [
    "date_block_num",
    "shop_id",
    "item_cnt_month",
    "item_id",
    "city_id",
    "item_category_id",
    "main_category_id",
    "minor_category_id",
]
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("item_cnt_month", T.DoubleType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("item_category_id", T.IntegerType()),
        T.StructField("main_category_id", T.IntegerType()),
        T.StructField("minor_category_id", T.IntegerType()),
    ]
)
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_cnt_month", T.DoubleType()),
    ]
)
TOTALS_SCHEMA = T.StructType([*PANEL_SCHEMA.fields, T.StructField("loaded_before", T.TimestampNTZType())])

# The stored monthly totals are first published from lines recorded before this instant.
UPSERT_CUTOFF = dt.datetime(2023, 6, 1)
# The panel period rebuilt by the refresh job.
REFRESH_PERIOD = LAST_HISTORY_PERIOD


def attribute_tables(shops: DataFrame, items: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shop_id, city_id) and (item_id, item_category_id, main_category_id, minor_category_id).

    Items are joined to their category codes first; both are dimension-sized.
    """
    with_city = D.city_names(shops)
    parts = D.category_parts(categories)
    # The three small dictionaries share one pass.
    dictionaries = build_dictionaries(
        {"city": (with_city, "city"), "main": (parts, "main_category"), "minor": (parts, "minor_category")},
        {"city": "city_id", "main": "main_category_id", "minor": "minor_category_id"},
    )
    cities = apply_dictionary(with_city, dictionaries["city"], "city", "city_id").select(SHOP, "city_id")
    codes = D.code_category_parts(parts, dictionaries["main"], dictionaries["minor"]).select(
        "item_category_id", "main_category_id", "minor_category_id"
    )
    item_attributes = (
        items.select(ITEM, "item_category_id")
        .join(broadcast_if_small(codes), "item_category_id", "left")
        .select(ITEM, "item_category_id", "main_category_id", "minor_category_id")
    )
    return cities, item_attributes


def build_training_panel(
    sales: DataFrame,
    scoring: DataFrame,
    shops: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    out_dir: str,
    contract: Contract = SALES_CONTRACT,
    strict: bool = False,
) -> DataFrame:
    """The end-to-end job: validate, densify, append scoring rows, enrich, encode, store.

    Writes under ``out_dir``: ``validation`` (the sales report), ``shop_codes`` (the shop code
    dictionary) and ``panel`` (partitioned by period). In strict mode a failing contract rule
    stops the job before anything is built.
    """
    spark = sales.sparkSession
    if strict:
        V.check_schema(sales, contract)
    # The report has one row per rule and column: computed once, checked, then stored.
    report = V.validation_report(sales, contract).collect()
    if strict:
        V.raise_first_failure(report)
    write_table(spark.createDataFrame(report, V.REPORT_SCHEMA), posixpath.join(out_dir, "validation"))

    totals = history_totals(sales)
    codes_path = posixpath.join(out_dir, "shop_codes")
    write_table(build_dictionary(totals.select(SHOP).unionByName(scoring.select(SHOP)), SHOP, "shop_code"), codes_path)
    codes = spark.read.parquet(codes_path)

    panel_path = posixpath.join(out_dir, "panel")
    write_table(training_columns(totals, scoring, shops, items, categories, codes), panel_path, (PERIOD,))
    return spark.read.schema(TRAINING_SCHEMA).parquet(panel_path).select(*TRAINING_COLUMNS)


def training_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded month x shop x item training panel with the month to forecast appended, stored."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    return build_training_panel(
        tables[SALES],
        tables[SCORING],
        tables[SHOPS],
        tables[ITEMS],
        tables[CATEGORIES],
        new_run_dir(spark, "training_panel"),
    )


def history_totals(sales: DataFrame) -> DataFrame:
    """Stored monthly totals of the history periods."""
    return materialize(P.monthly_rollup(P.filter_period(sales, FIRST_PERIOD, LAST_HISTORY_PERIOD)))


def training_columns(
    totals: DataFrame,
    scoring: DataFrame,
    shops: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    shop_codes: DataFrame | None = None,
) -> DataFrame:
    """The panel with scoring rows and attributes, projected to the eight training columns.

    City, category and shop codes are looked up on the grid's shop and item sides before the grid
    is generated, and on the scoring requests separately, so no lookup runs at panel size. With
    ``shop_codes``, which must hold every shop of both, the codes take the place of the shop ids.
    """
    shop_attributes, item_attributes = attribute_tables(shops, items, categories)
    if shop_codes is not None:
        shop_attributes = shop_codes.join(broadcast_if_small(shop_attributes), SHOP, "left")
    cells = P.grid_with_totals(totals, shop_attributes=shop_attributes, item_attributes=item_attributes)
    panel = P.clip_target(P.fill_missing(cells))
    requests = D.enrich(D.enrich(P.scoring_rows(scoring), shop_attributes, SHOP), item_attributes, ITEM)
    rows = panel.unionByName(requests)
    if shop_codes is not None:
        rows = rows.withColumn(SHOP, F.col("shop_code"))
    return P.select_features(rows, TRAINING_COLUMNS)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight training columns of the panel with scoring rows, before shop ids are encoded."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    return training_columns(history_totals(tables[SALES]), tables[SCORING], tables[SHOPS], tables[ITEMS], tables[CATEGORIES])


def store_panel(sales: DataFrame, panel_path: str) -> None:
    """Writes the dense panel partitioned by period, in place of any earlier table."""
    write_table(P.dense_monthly_panel(sales), panel_path, (PERIOD,))


def refresh_panel_period(sales: DataFrame, panel_path: str, period: int) -> DataFrame:
    """Rebuilds one period of a stored panel from that period's lines alone.

    A period's grid and totals depend only on its own lines, so the filter goes straight to the
    sales scan and only that period's folder is replaced; the others are not touched. A period
    whose lines are all gone ends without cells.
    """
    cells = P.dense_monthly_panel(P.filter_period(sales, period)).drop(PERIOD)
    write_table(cells, posixpath.join(panel_path, f"{PERIOD}={period}"))
    spark = sales.sparkSession
    stored = spark.read.schema(PANEL_SCHEMA).parquet(panel_path).select(*PANEL_SCHEMA.fieldNames())
    return stored.where(F.col(PERIOD) == period)


def panel_period_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the full panel, then rebuilds the partition of the last history period."""
    sales = read_table(spark, tables_dir, SALES)
    panel_path = posixpath.join(new_run_dir(spark, "panel_period_refresh"), "panel")
    store_panel(sales, panel_path)
    return refresh_panel_period(sales, panel_path, REFRESH_PERIOD)


def publish_totals(sales: DataFrame, path: str, loaded_before: dt.datetime) -> None:
    """Stores monthly totals of the lines recorded before ``loaded_before``.

    Each row carries ``loaded_before``, the arrival instant up to which its partition's totals
    are complete; later merges read it to know which lines are new to each partition.
    """
    lines = sales.where(F.col("recorded_at") < F.lit(loaded_before))
    totals = P.monthly_rollup(lines).withColumn("loaded_before", F.lit(loaded_before).cast("timestamp_ntz"))
    overwrite_partitions(totals, path, (PERIOD,))


def merge_new_lines(sales: DataFrame, path: str, loaded_before: dt.datetime | None = None) -> DataFrame:
    """Merges lines that arrived since each partition's mark into the stored monthly totals.

    A touched cell gets old total plus the new lines' units, a new cell is inserted, and every
    other cell of a touched partition keeps its total. Only touched partitions are rewritten, each
    with the new mark. A rerun after a stop skips partitions already carrying the new mark, so no
    line is counted twice.
    """
    spark = sales.sparkSession
    if loaded_before is None:
        last = sales.agg(F.max("recorded_at")).collect()[0][0]
        loaded_before = (last or dt.datetime.min) + dt.timedelta(microseconds=1)
    if table_exists(spark, path):
        stored = spark.read.schema(TOTALS_SCHEMA).parquet(path)
    else:
        stored = spark.createDataFrame([], TOTALS_SCHEMA)
    marks = stored.groupBy(PERIOD).agg(F.max("loaded_before").alias("_mark"))
    new_lines = sales.join(F.broadcast(marks), PERIOD, "left").where(
        (F.col("_mark").isNull() | (F.col("recorded_at") >= F.col("_mark")))
        & (F.col("recorded_at") < F.lit(loaded_before))
    )
    delta = materialize(P.monthly_rollup(new_lines))
    touched = [r[PERIOD] for r in delta.select(PERIOD).distinct().collect()]
    if touched:
        old = stored.where(F.col(PERIOD).isin(touched)).select(*CELL_KEYS, TARGET)
        merged = (
            old.unionByName(delta)
            .groupBy(*CELL_KEYS)
            .agg(F.sum(TARGET).alias(TARGET))
            .withColumn("loaded_before", F.lit(loaded_before).cast("timestamp_ntz"))
        )
        merged = materialize(merged)
        overwrite_partitions(merged, path, (PERIOD,), rows=merged.count())
    if not table_exists(spark, path):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(path).select(*TOTALS_SCHEMA.fieldNames())


def monthly_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes totals of lines recorded before 2023-06-01, then merges every later line."""
    sales = read_table(spark, tables_dir, SALES)
    path = posixpath.join(new_run_dir(spark, "monthly_totals_upsert"), "totals")
    publish_totals(sales, path, UPSERT_CUTOFF)
    return merge_new_lines(sales, path).select(*CELL_KEYS, TARGET)


def ingest_sources(
    spark: SparkSession, sources: dict[str, str], out_dir: str, null_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """Loads delimited source files with their declared schemas, narrows types and stores them.

    ``sources`` maps table names (``daily_sales``, ``scoring_set``, ``shop_directory``,
    ``item_catalog``, ``item_categories``) to file paths. Each table is written as Parquet under
    ``out_dir``; the sales table is partitioned by period. Returns the narrowing report, with
    column names in lower case.
    """
    report = []
    for name, path in sources.items():
        # Without text no field holds a line break, so large files such as the feed are split among tasks.
        has_text = any(isinstance(f.dataType, T.StringType) for f in SCHEMAS[name])
        df = read_csv(spark, path, SCHEMAS[name], null_tokens, line_breaks=has_text)
        narrowed, plan = T_.narrow_table(df)
        partition = (PERIOD,) if name == SALES else ()
        write_table(narrowed, posixpath.join(out_dir, name), partition)
        report += [(name, p.column_name.lower(), p.old_type, p.new_type, p.bytes_before, p.bytes_after) for p in plan]
    return spark.createDataFrame(
        report,
        "table_name string, column_name string, old_type string, new_type string, "
        "bytes_before bigint, bytes_after bigint",
    )


def load_undeclared_sources(
    spark: SparkSession, sources: dict[str, str], out_dir: str, null_tokens: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Stores delimited files as tables with the types found in their values, and reports them.

    ``sources`` maps table names to file paths; ``null_tokens`` maps column names to texts that
    mean missing. One row per column: its type, records, missing values and characters of text.
    """
    reports = []
    for name, path in sources.items():
        stored = posixpath.join(out_dir, name)
        write_table(read_csv(spark, path, null_tokens=null_tokens), stored)
        reports.append(T_.column_summary(name, spark.read.parquet(stored)))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB dialect, tables registered as views under their names).


def _panel_sql_over(source: str) -> str:
    from shopgrid.plans.panel_jobs import DENSE_MONTHLY_PANEL_SQL

    return DENSE_MONTHLY_PANEL_SQL.replace("FROM daily_sales", f"FROM {source}")


def _training_panel_sql(encoded: bool = True) -> str:
    from shopgrid.plans.dimension_jobs import DERIVE_CITY_SQL, SPLIT_CATEGORY_SQL

    return f"""
WITH history AS (SELECT * FROM daily_sales WHERE date_block_num BETWEEN 0 AND 33),
appended AS ({_panel_sql_over("history")}
             UNION ALL
             SELECT 34 AS date_block_num, shop_id, item_id, 0.0 AS item_cnt_month FROM scoring_set),
cities AS ({DERIVE_CITY_SQL}),
codes AS ({SPLIT_CATEGORY_SQL}),
shop_codes AS (SELECT shop_id, CAST(row_number() OVER (ORDER BY shop_id) - 1 AS INTEGER) AS code
               FROM (SELECT DISTINCT shop_id FROM appended WHERE shop_id IS NOT NULL))
SELECT a.date_block_num, {"d.code" if encoded else "a.shop_id"} AS shop_id, a.item_cnt_month, a.item_id, c.city_id, i.item_category_id,
       k.main_category_id, k.minor_category_id
FROM appended a
LEFT JOIN shop_codes d ON a.shop_id = d.shop_id
LEFT JOIN cities c ON a.shop_id = c.shop_id
LEFT JOIN item_catalog i ON a.item_id = i.item_id
LEFT JOIN codes k ON i.item_category_id = k.item_category_id
"""


TRAINING_PANEL_SQL = _training_panel_sql()
SELECT_FEATURES_SQL = _training_panel_sql(encoded=False)

PANEL_PERIOD_REFRESH_SQL = _panel_sql_over("(SELECT * FROM daily_sales WHERE date_block_num = 33)")


def _rollup_sql() -> str:
    from shopgrid.plans.panel_jobs import MONTHLY_ROLLUP_SQL

    return MONTHLY_ROLLUP_SQL


MONTHLY_TOTALS_UPSERT_SQL = _rollup_sql()
