"""Loading the retail tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES = "daily_sales"
SCORING = "scoring_set"
SHOPS = "shop_directory"
ITEMS = "item_catalog"
CATEGORIES = "item_categories"

TABLES = (SALES, SCORING, SHOPS, ITEMS, CATEGORIES)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_cnt_day", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)
SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)

SCHEMAS: dict[str, T.StructType] = {
    SALES: SALES_SCHEMA,
    SCORING: T.StructType(
        [
            T.StructField("ID", T.LongType()),
            T.StructField("shop_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
        ]
    ),
    SHOPS: T.StructType(
        [T.StructField("shop_id", T.LongType()), T.StructField("shop_name", T.StringType())]
    ),
    ITEMS: T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("item_name", T.StringType()),
            T.StructField("item_category_id", T.IntegerType()),
        ]
    ),
    CATEGORIES: T.StructType(
        [
            T.StructField("item_category_id", T.IntegerType()),
            T.StructField("item_category_name", T.StringType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; Parquet carries its own schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in (names or TABLES)]
