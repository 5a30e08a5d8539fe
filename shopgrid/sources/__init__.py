"""Sources: the Parquet table folder and the delimited-text reader."""

from shopgrid.sources.csv import read_csv
from shopgrid.sources.tables import (
    CATEGORIES,
    ITEMS,
    SALES,
    SALES_COLUMNS,
    SALES_SCHEMA,
    SCHEMAS,
    SCORING,
    SHOPS,
    TABLES,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "CATEGORIES",
    "ITEMS",
    "SALES",
    "SALES_COLUMNS",
    "SALES_SCHEMA",
    "SCHEMAS",
    "SCORING",
    "SHOPS",
    "TABLES",
    "read_csv",
    "read_table",
    "read_tables",
    "table_path",
]
