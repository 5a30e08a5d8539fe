"""Data quality jobs: profiles, contract checks, quarantine and type narrowing.

Each takes (spark, tables_dir) and returns a DataFrame. Jobs that keep a result for later runs
write it under the session's storage root and return the stored copy.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.contract import LAST_HISTORY_PERIOD, PERIOD, SALES_CONTRACT, SALES_TYPES, Contract
from shopgrid.operators import profile as T
from shopgrid.operators import reports as R
from shopgrid.operators import validate as V
from shopgrid.sources.tables import SALES, SCHEMAS, TABLES, read_table
from shopgrid.storage import new_run_dir, write_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max of each numeric sales column, skipping missing values."""
    return T.column_bounds(read_table(spark, tables_dir, SALES))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each declared sales column is present."""
    rows = V.required_columns(read_table(spark, tables_dir, SALES), list(SALES_TYPES))
    return spark.createDataFrame(rows, "column_name string, present boolean")


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored against declared type of each declared sales column."""
    rows = V.column_types(read_table(spark, tables_dir, SALES), SALES_TYPES)
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, matches boolean"
    )


def check_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the declared inclusive ranges, per ranged column."""
    report = V.value_report(read_table(spark, tables_dir, SALES), SALES_CONTRACT, ("range",))
    bounds = spark.createDataFrame(
        [(c, float(lo), float(hi)) for c, (lo, hi) in (SALES_CONTRACT.value_ranges or {}).items()],
        "column_name string, lower double, upper double",
    )
    return bounds.join(report.drop("rule"), "column_name").select("column_name", "lower", "upper", "violations")


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative values per numeric sales column."""
    contract = Contract(check_non_negative=True)
    report = V.value_report(read_table(spark, tables_dir, SALES), contract, ("non_negative",))
    return report.select("column_name", "violations")


def check_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each of the five tables."""
    return _union([R.duplicate_counts(t, read_table(spark, tables_dir, t)) for t in TABLES])


def check_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or NaN values per column of the five tables."""
    return _union([R.missing_counts(t, read_table(spark, tables_dir, t)) for t in TABLES])


def infer_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types and value ranges learned from the five tables, stored for later validation runs."""
    learned = _union([V.contract_table(t, read_table(spark, tables_dir, t)) for t in TABLES])
    path = posixpath.join(new_run_dir(spark, "infer_contract"), "contract")
    write_table(learned, path)
    return spark.read.parquet(path)


def validate_new_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest month of sales checked against bounds learned from the earlier months."""
    sales = read_table(spark, tables_dir, SALES)
    earlier = sales.where(F.col(PERIOD).between(0, LAST_HISTORY_PERIOD - 1))
    newest = sales.where(F.col(PERIOD) == LAST_HISTORY_PERIOD)
    contract = V.learned_contract(earlier, Contract(column_types={}, value_ranges=None, check_non_negative=True))
    return V.validation_report(newest, contract, ("range", "non_negative", "missing", "duplicate"))


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed checked against the declared sales contract, as a report."""
    return V.validation_report(read_table(spark, tables_dir, SALES), SALES_CONTRACT)


def quarantine_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines breaking a row rule, with the first rule broken, written to their own table."""
    path = posixpath.join(new_run_dir(spark, "quarantine_sales"), "quarantine")
    write_table(V.quarantine(read_table(spark, tables_dir, SALES)), path)
    return spark.read.parquet(path)


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines passing every row rule, repeats once, written partitioned by period."""
    sales = read_table(spark, tables_dir, SALES)
    path = posixpath.join(new_run_dir(spark, "clean_sales"), "clean")
    write_table(V.clean(sales), path, (PERIOD,))
    return spark.read.schema(sales.schema).parquet(path).select(*sales.columns)


def narrow_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest lossless type per numeric column of the five tables; tables rewritten with them.

    Column names are reported in lower case.
    """
    out_dir = new_run_dir(spark, "narrow_table")
    reports = []
    for name in TABLES:
        narrowed, plan = T.narrow_table(read_table(spark, tables_dir, name))
        write_table(narrowed, posixpath.join(out_dir, name))
        reports += [(name, p.column_name.lower(), p.old_type, p.new_type, p.bytes_before, p.bytes_after) for p in plan]
    return spark.createDataFrame(
        reports,
        "table_name string, column_name string, old_type string, new_type string, "
        "bytes_before bigint, bytes_after bigint",
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_SALES_NUMERIC = ("date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day")
_SALES_FLOATING = ("item_price", "item_cnt_day")
_SALES_ALL = ("sale_date", *_SALES_NUMERIC, "recorded_at")
# Sales contract ranges, inclusive, as stated in ``shopgrid.contract``.
_SALES_RANGES = (
    ("date_block_num", 0, 33),
    ("shop_id", 0, 59),
    ("item_id", 0, 22169),
    ("item_price", 0.07, 42980.0),
    ("item_cnt_day", 0, 669),
)


def _present_sql(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in _SALES_FLOATING else c


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _SALES_FLOATING else f"{c} IS NULL"


def _outside_sql(c: str, lo: float | str, hi: float | str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    lo, hi = (x if isinstance(x, str) else repr(float(x)) for x in (lo, hi))
    return f"(NOT {_missing_sql(c)} AND ({v} < {lo} OR {v} > {hi}))"


COLUMN_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({_present_sql(c)}) AS DOUBLE) AS min_value, "
    f"CAST(max({_present_sql(c)}) AS DOUBLE) AS max_value FROM daily_sales"
    for c in _SALES_NUMERIC
)

CHECK_VALUE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({lo} AS DOUBLE) AS lower, CAST({hi} AS DOUBLE) AS upper, "
    f"count(*) FILTER (WHERE {_outside_sql(c, lo, hi)}) AS violations FROM daily_sales"
    for c, lo, hi in _SALES_RANGES
)

CHECK_NON_NEGATIVE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS violations FROM daily_sales"
    for c in _SALES_NUMERIC
)

_TABLE_COLUMNS = {
    "daily_sales": _SALES_ALL,
    "scoring_set": ("ID", "shop_id", "item_id"),
    "shop_directory": ("shop_id", "shop_name"),
    "item_catalog": ("item_id", "item_name", "item_category_id"),
    "item_categories": ("item_category_id", "item_category_name"),
}

CHECK_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus_rows"
    for t in _TABLE_COLUMNS
)

CHECK_MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
    for c in cols
)


def _duplicates_sql(source: str) -> str:
    return (
        f"SELECT 'duplicate' AS rule, CAST(NULL AS VARCHAR) AS column_name, "
        f"(SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS violations"
    )


def _rules_sql(source: str, ranges: list[tuple]) -> str:
    parts = [
        f"SELECT 'range' AS rule, '{c}' AS column_name, count(*) FILTER (WHERE {_outside_sql(c, lo, hi)}) "
        f"AS violations FROM {source}"
        for c, lo, hi in ranges
    ]
    parts += [
        f"SELECT 'non_negative', '{c}', count(*) FILTER (WHERE {c} < 0) FROM {source}" for c in _SALES_NUMERIC
    ]
    parts += [f"SELECT 'missing', '{c}', count(*) FILTER (WHERE {_missing_sql(c)}) FROM {source}" for c in _SALES_ALL]
    parts.append(_duplicates_sql(source))
    return " UNION ALL ".join(parts)


VALIDATE_SALES_SQL = (
    " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, '{c}' AS column_name, CAST(0 AS BIGINT) AS violations"
        for rule in ("required", "type")
        for c in _SALES_NUMERIC
    )
    + " UNION ALL "
    + _rules_sql("daily_sales", list(_SALES_RANGES))
)

_NEWEST = "(SELECT * FROM daily_sales WHERE date_block_num = 33)"
_EARLIER = "(SELECT * FROM daily_sales WHERE date_block_num BETWEEN 0 AND 32)"
VALIDATE_NEW_MONTH_SQL = _rules_sql(
    _NEWEST,
    [
        (
            c,
            f"(SELECT CAST(min({_present_sql(c)}) AS DOUBLE) FROM {_EARLIER})",
            f"(SELECT CAST(max({_present_sql(c)}) AS DOUBLE) FROM {_EARLIER})",
        )
        for c in _SALES_NUMERIC
    ],
)

_REASON = f"""
CASE WHEN {' OR '.join(_missing_sql(c) for c in _SALES_NUMERIC)} THEN 'missing'
     WHEN {' OR '.join(_outside_sql(c, lo, hi) for c, lo, hi in _SALES_RANGES if c not in ('shop_id', 'item_id'))}
          THEN 'range'
     WHEN shop_id < 0 OR item_id < 0 THEN 'non_negative' END
"""

QUARANTINE_SALES_SQL = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM daily_sales) WHERE reason IS NOT NULL"

CLEAN_SALES_SQL = f"SELECT DISTINCT * EXCLUDE (reason) FROM (SELECT *, {_REASON} AS reason FROM daily_sales) WHERE reason IS NULL"

# Spark SQL type name of each DuckDB column type found in the tables.
_SPARK_TYPE = """CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
    WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' END"""
_DECLARED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS expected_type, {i} AS pos" for i, (c, t) in enumerate(
        [("date_block_num", "int"), ("shop_id", "bigint"), ("item_id", "bigint"), ("item_price", "double"),
         ("item_cnt_day", "double")]
    )
)
_STORED = f"""SELECT column_name, {_SPARK_TYPE} AS actual_type FROM information_schema.columns
    WHERE table_name = 'daily_sales'"""

CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT d.column_name, EXISTS (SELECT 1 FROM ({_STORED}) s WHERE lower(s.column_name) = lower(d.column_name))
       AS present
FROM ({_DECLARED}) d
"""

CHECK_COLUMN_TYPES_SQL = f"""
SELECT d.column_name, d.expected_type, s.actual_type, coalesce(s.actual_type = d.expected_type, false) AS matches
FROM ({_DECLARED}) d LEFT JOIN ({_STORED}) s ON lower(s.column_name) = lower(d.column_name)
"""


def _contract_rows_sql(table: str, columns: tuple[str, ...], numeric: tuple[str, ...]) -> str:
    parts = []
    for c in columns:
        bounds = (
            f"(SELECT CAST(min({_present_sql(c)}) AS DOUBLE) FROM {table}) AS min_value, "
            f"(SELECT CAST(max({_present_sql(c)}) AS DOUBLE) FROM {table}) AS max_value"
            if c in numeric
            else "CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"(SELECT {_SPARK_TYPE} FROM information_schema.columns WHERE table_name = '{table}' "
            f"AND column_name = '{c}') AS data_type, {bounds}"
        )
    return " UNION ALL ".join(parts)


_NUMERIC = {
    "daily_sales": _SALES_NUMERIC,
    "scoring_set": ("ID", "shop_id", "item_id"),
    "shop_directory": ("shop_id",),
    "item_catalog": ("item_id", "item_category_id"),
    "item_categories": ("item_category_id",),
}

INFER_CONTRACT_SQL = " UNION ALL ".join(_contract_rows_sql(t, cols, _NUMERIC[t]) for t, cols in _TABLE_COLUMNS.items())


def _narrowing_report(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    rows = []
    for name in TABLES:
        plan = T.narrowing_plan(read_table(spark, tables_dir, name))
        rows += [
            (name, p.column_name.lower(), p.old_type, p.new_type, p.bytes_before, p.bytes_after)
            for p in plan
            if p.old_type in kinds
        ]
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, old_type string, new_type string, "
        "bytes_before bigint, bytes_after bigint",
    )


def narrow_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest integer type of each integer column of the five tables, with storage sizes."""
    return _narrowing_report(spark, tables_dir, ("tinyint", "smallint", "int", "bigint"))


def narrow_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """float or double for each floating column of the five tables, with storage sizes."""
    return _narrowing_report(spark, tables_dir, ("float", "double"))


def validate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table against its declared schema: columns, types, negative numbers, missing values, repeats."""
    parts = []
    for name in TABLES:
        df = read_table(spark, tables_dir, name)
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields}
        contract = Contract(column_types=declared, value_ranges={}, check_non_negative=True)
        report = V.validation_report(df, contract, ("required", "type", "non_negative", "missing", "duplicate"))
        parts.append(report.select(F.lit(name).alias("table_name"), "rule", "column_name", "violations"))
    return _union(parts)


_SCHEMA_COLUMNS = {
    "daily_sales": (_SALES_ALL, _SALES_NUMERIC),
    "scoring_set": (("ID", "shop_id", "item_id"), ("ID", "shop_id", "item_id")),
    "shop_directory": (("shop_id", "shop_name"), ("shop_id",)),
    "item_catalog": (("item_id", "item_name", "item_category_id"), ("item_id", "item_category_id")),
    "item_categories": (("item_category_id", "item_category_name"), ("item_category_id",)),
}


def _table_rules_sql(table: str) -> str:
    columns, numeric = _SCHEMA_COLUMNS[table]
    parts = [f"SELECT '{table}' AS table_name, '{r}' AS rule, '{c}' AS column_name, CAST(0 AS BIGINT) AS violations"
             for r in ("required", "type") for c in columns]
    parts += [f"SELECT '{table}', 'non_negative', '{c}', count(*) FILTER (WHERE {c} < 0) FROM {table}" for c in numeric]
    parts += [f"SELECT '{table}', 'missing', '{c}', count(*) FILTER (WHERE {_missing_sql(c)}) FROM {table}"
              for c in columns]
    parts.append(
        f"SELECT '{table}', 'duplicate', NULL, (SELECT count(*) FROM {table}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    )
    return " UNION ALL ".join(parts)


VALIDATE_TABLE_SQL = " UNION ALL ".join(_table_rules_sql(t) for t in _SCHEMA_COLUMNS)

# Byte width of each narrowable Spark SQL type.
_WIDTH = "CASE {t} WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4 WHEN 'bigint' THEN 8 " \
         "WHEN 'float' THEN 4 WHEN 'double' THEN 8 END"


def _narrow_column_sql(table: str, column: str) -> str:
    stored = (
        f"(SELECT {_SPARK_TYPE} FROM information_schema.columns "
        f"WHERE table_name = '{table}' AND column_name = '{column}')"
    )
    present = f"NOT ({column} IS NULL OR (typeof({column}) IN ('FLOAT', 'DOUBLE') AND isnan({column})))"
    inexact = (
        f"{present} AND (isinf(CAST({column} AS DOUBLE)) OR "
        f"TRY_CAST(TRY_CAST({column} AS FLOAT) AS DOUBLE) IS DISTINCT FROM CAST({column} AS DOUBLE))"
    )
    return f"""
SELECT '{table}' AS table_name, lower('{column}') AS column_name, old_type,
       CASE WHEN old_type IN ('float', 'double') THEN
                CASE WHEN present > 0 AND inexact = 0 THEN 'float' ELSE 'double' END
            WHEN old_type = 'tinyint' OR lo IS NULL THEN old_type
            WHEN lo > -128 AND hi < 127 THEN 'tinyint'
            WHEN lo > -32768 AND hi < 32767 THEN 'smallint'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int'
            ELSE 'bigint' END AS new_type,
       n AS rows
FROM (SELECT {stored} AS old_type, count(*) AS n,
             min(CASE WHEN {present} THEN {column} END) AS lo, max(CASE WHEN {present} THEN {column} END) AS hi,
             count(*) FILTER (WHERE {present}) AS present, count(*) FILTER (WHERE {inexact}) AS inexact
      FROM {table})"""


def _narrowing_sql(kinds: tuple[str, ...]) -> str:
    parts = " UNION ALL ".join(_narrow_column_sql(t, c) for t, (_, numeric) in _SCHEMA_COLUMNS.items() for c in numeric)
    kinds_sql = ", ".join(f"'{k}'" for k in kinds)
    return f"""
SELECT table_name, column_name, old_type, new_type,
       CAST(rows * ({_WIDTH.format(t="old_type")}) AS BIGINT) AS bytes_before,
       CAST(rows * ({_WIDTH.format(t="new_type")}) AS BIGINT) AS bytes_after
FROM ({parts}) WHERE old_type IN ({kinds_sql})"""


NARROW_TABLE_SQL = _narrowing_sql(("tinyint", "smallint", "int", "bigint", "float", "double"))
NARROW_INTEGERS_SQL = _narrowing_sql(("tinyint", "smallint", "int", "bigint"))
NARROW_FLOATS_SQL = _narrowing_sql(("float", "double"))


def range_narrowing_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed stored with measures narrowed by range alone, and the precision that costs."""
    narrowed, report = T.narrow_floats_by_range(read_table(spark, tables_dir, SALES))
    write_table(narrowed, posixpath.join(new_run_dir(spark, "range_narrowing"), SALES))
    return report


def _range_loss_sql(column: str) -> str:
    largest = "340282346638528859811704183484516925440::DOUBLE"
    return f"""SELECT '{column}' AS column_name, CASE WHEN fits THEN 'float' ELSE 'double' END AS new_type,
       CASE WHEN fits THEN changed ELSE 0 END AS changed_values, CASE WHEN fits THEN error ELSE 0.0 END AS max_error
FROM (SELECT coalesce(min(v) > -{largest} AND max(v) < {largest}, false) AS fits,
             count(*) FILTER (WHERE TRY_CAST(v AS FLOAT)::DOUBLE <> v) AS changed,
             max(abs(v - TRY_CAST(v AS FLOAT)::DOUBLE)) AS error
      FROM (SELECT {column} AS v FROM daily_sales WHERE NOT isnan({column})))"""


RANGE_NARROWING_LOSS_SQL = f"{_range_loss_sql('item_price')} UNION ALL {_range_loss_sql('item_cnt_day')}"
