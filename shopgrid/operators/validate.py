"""Data-contract checks: required columns, exact types, ranges, signs, missing values, repeats.

Schema rules read only the schema. All value rules share one job: the table is grouped by all of
its columns (a partial aggregate first, so repeated rows collapse before the shuffle), which gives
the surplus copies directly, and every per-column count is a weighted sum over those groups.
Spark's grouping treats null as equal to null and NaN as equal to NaN, which is the rule for
repeated rows.

``validation_report`` returns a table of (rule, column_name, violations); ``validate`` in strict
mode raises at the first failing rule, in the order required/type (column by column), range,
non_negative, missing, duplicate, and otherwise returns the input unchanged.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.contract import ROW_NON_NEGATIVE, ROW_RANGES, Contract
from shopgrid.functions.columns import is_numeric, missing
from shopgrid.operators.profile import TYPE_WIDTH, column_bounds

RULES = ("required", "type", "range", "non_negative", "missing", "duplicate")
REPORT_SCHEMA = "rule string, column_name string, violations bigint"


def _fields(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name: f for f in df.schema.fields}


def _find(df: DataFrame, name: str) -> T.StructField | None:
    """Field by name, compared without regard to case as Spark resolves names."""
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    return None


def required_columns(df: DataFrame, declared: list[str]) -> list[tuple[str, bool]]:
    """(column, present) per declared column; extra columns pass. Reads the schema only."""
    return [(c, _find(df, c) is not None) for c in declared]


def column_types(df: DataFrame, declared: dict[str, str]) -> list[tuple[str, str, str | None, bool]]:
    """(column, expected, actual, matches) per declared column; actual is None when absent."""
    out = []
    for c, expected in declared.items():
        f = _find(df, c)
        actual = f.dataType.simpleString() if f is not None else None
        out.append((c, expected, actual, actual == expected))
    return out


def out_of_range(c: str, dtype: T.DataType, lo: float | None, hi: float | None) -> Column:
    """Present value outside the inclusive bounds, compared in double precision; null bounds allow any."""
    v = F.col(c).cast("double")
    return ~missing(c, dtype) & ((v < F.lit(lo).cast("double")) | (v > F.lit(hi).cast("double")))


def negative(c: str) -> Column:
    return F.col(c) < F.lit(0)


def _value_counts(
    df: DataFrame, contract: Contract, rules: tuple[str, ...], n: Column
) -> list[tuple[str, str | None, Column]]:
    """(rule, column, count expression over rows that each stand for ``n`` input rows)."""
    fields = _fields(df)
    exprs: list[tuple[str, str | None, Column]] = []

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    if "range" in rules:
        for c, (lo, hi) in (contract.value_ranges or {}).items():
            f = _find(df, c)
            if f is not None:
                exprs.append(("range", f.name, weighted(out_of_range(f.name, f.dataType, lo, hi))))
    if "non_negative" in rules and contract.non_negative_enabled:
        for name, f in fields.items():
            if is_numeric(f.dataType):
                exprs.append(("non_negative", name, weighted(negative(name))))
    if "missing" in rules and contract.check_missing:
        for name, f in fields.items():
            exprs.append(("missing", name, weighted(missing(name, f.dataType))))
    if "duplicate" in rules and contract.check_duplicates:
        exprs.append(("duplicate", None, F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint")))
    return exprs


def value_report(df: DataFrame, contract: Contract, rules: tuple[str, ...] = RULES) -> DataFrame:
    """Rows for the value rules, computed in one grouped aggregate."""
    spark = df.sparkSession
    grouping = "duplicate" in rules and contract.check_duplicates
    exprs = _value_counts(df, contract, rules, F.col("_n") if grouping else F.lit(1))
    if not exprs:
        return spark.createDataFrame([], REPORT_SCHEMA)
    # Only the repeat count needs whole rows grouped; the other rules aggregate without a shuffle.
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_n")) if grouping else df
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, (rule, col, _) in enumerate(exprs)
        ]
    )
    return grouped.agg(*[e.alias(f"_v{i}") for i, (_, _, e) in enumerate(exprs)]).select(F.inline(entries))


def schema_report(df: DataFrame, contract: Contract) -> DataFrame:
    """'required' and 'type' rows, 1 for a failure and 0 otherwise; no job runs."""
    rows = []
    declared = contract.column_types or {}
    for c, present in required_columns(df, list(declared)):
        rows.append(("required", c, 0 if present else 1))
    for c, _, _, matches in column_types(df, declared):
        rows.append(("type", c, 0 if matches else 1))
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def validation_report(df: DataFrame, contract: Contract, rules: tuple[str, ...] = RULES) -> DataFrame:
    """Every enabled rule's violations, rows with 0 violations kept."""
    report = value_report(df, contract, rules)
    if "required" in rules or "type" in rules:
        schema_rows = schema_report(df, contract).where(F.col("rule").isin(*rules))
        report = schema_rows.unionByName(report)
    return report


def check_schema(df: DataFrame, contract: Contract) -> None:
    """Raises at the first declared column that is absent (``ValueError``) or of another type
    (``TypeError``), column by column; reads the schema only."""
    for c, expected in (contract.column_types or {}).items():
        f = _find(df, c)
        if f is None:
            raise ValueError(f"column {c!r} is missing")
        if f.dataType.simpleString() != expected:
            raise TypeError(f"column {c!r} has type {f.dataType.simpleString()}, expected {expected}")
    for c in contract.value_ranges or {}:
        if _find(df, c) is None:
            raise ValueError(f"column {c!r} is missing")


def raise_first_failure(rows: list) -> None:
    """Raises ``ValueError`` for the first failing value rule of report rows, in the order
    range, non_negative, missing, duplicate."""
    found = {(r["rule"], r["column_name"]): r["violations"] for r in rows}
    for rule in ("range", "non_negative", "missing", "duplicate"):
        failing = sorted(str(c) for (r, c), v in found.items() if r == rule and v > 0)
        if failing:
            detail = "whole rows" if rule == "duplicate" else ", ".join(failing)
            raise ValueError(f"rule {rule!r} fails for {detail}")


def validate(df: DataFrame, contract: Contract, strict: bool = False) -> DataFrame:
    """Strict mode raises on the first failing rule and returns ``df``; else returns the report.

    Column presence and type are checked column by column before any job runs; a missing
    column raises ``ValueError`` and a type mismatch ``TypeError``. Value rules raise
    ``ValueError`` in the order range, non_negative, missing, duplicate.
    """
    if not strict:
        return validation_report(df, contract)
    check_schema(df, contract)
    # Only repeats need whole rows compared, so that waits until the other rules have passed.
    for rules in (("range", "non_negative", "missing"), ("duplicate",)):
        raise_first_failure(value_report(df, contract, rules).collect())
    return df


def learned_contract(df: DataFrame, base: Contract | None = None) -> Contract:
    """Fill a contract's unset parts from data: exact types, and bounds of numeric columns.

    ``None`` means learn, ``{}`` means skip; parts already given are kept as they are, so
    fitting twice keeps what was learned first. A numeric column without values gets null bounds.
    """
    base = base or Contract(column_types=None, value_ranges=None)
    types = base.column_types
    if types is None:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ranges = base.value_ranges
    if ranges is None:
        ranges = {r["column_name"]: (r["min_value"], r["max_value"]) for r in column_bounds(df).collect()}
    return replace(base, column_types=types, value_ranges=ranges)


def contract_table(table_name: str, df: DataFrame) -> DataFrame:
    """A learned contract as rows (table_name, column_name, data_type, min_value, max_value)."""
    types = df.sparkSession.createDataFrame(
        [(table_name, f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, data_type string, _pos int",
    )
    bounds = column_bounds(df)
    return (
        types.join(F.broadcast(bounds), "column_name", "left")
        .orderBy("_pos")
        .select("table_name", "column_name", "data_type", "min_value", "max_value")
    )


def contract_from_table(rows: DataFrame, table_name: str) -> Contract:
    """Reads back a stored contract (small: one row per column) as a ``Contract``."""
    picked = rows.where(F.col("table_name") == table_name).collect()
    return Contract(
        column_types={r["column_name"]: r["data_type"] for r in picked},
        value_ranges={
            r["column_name"]: (r["min_value"], r["max_value"]) for r in picked if r["data_type"] in TYPE_WIDTH
        },
    )


def quarantine_reason(
    df: DataFrame,
    required: tuple[str, ...] = ("date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"),
    ranges: dict[str, tuple[float, float]] = ROW_RANGES,
    non_negative: tuple[str, ...] = ROW_NON_NEGATIVE,
) -> Column:
    """The first row rule a line breaks ('missing', 'range', 'non_negative'), or null."""
    fields = _fields(df)
    any_missing = F.lit(False)
    for c in required:
        any_missing = any_missing | missing(c, fields[c].dataType)
    any_range = F.lit(False)
    for c, (lo, hi) in ranges.items():
        any_range = any_range | out_of_range(c, fields[c].dataType, lo, hi)
    any_negative = F.lit(False)
    for c in non_negative:
        any_negative = any_negative | negative(c)
    return (
        F.when(any_missing, F.lit("missing"))
        .when(any_range, F.lit("range"))
        .when(any_negative, F.lit("non_negative"))
    )


def quarantine(df: DataFrame) -> DataFrame:
    """Lines breaking a row rule, unchanged, with the first rule they break; repeats kept."""
    return df.withColumn("reason", quarantine_reason(df)).where(F.col("reason").isNotNull())


def clean(df: DataFrame) -> DataFrame:
    """Lines breaking no row rule, each distinct line once (null equals null, NaN equals NaN)."""
    return df.where(quarantine_reason(df).isNull()).distinct()
