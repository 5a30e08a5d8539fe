"""Column profiles and value-driven type narrowing.

Every profile is a single aggregate over the table: one row comes back to the driver however
large the table is, and all columns share the one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopgrid.functions.columns import is_floating, is_integral, is_numeric, masked, missing

# Integer types from narrowest to widest with their limits.
INTEGER_TYPES: tuple[tuple[str, int, int], ...] = (
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
)
MAX_FLOAT = (2 - 2**-23) * 2.0**127  # largest finite 32-bit floating number
# Storage width in bytes of each narrowable type.
TYPE_WIDTH: dict[str, int] = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8}


def _present(c: str, dtype: T.DataType) -> Column:
    return masked(c) if is_floating(dtype) else F.col(c)


def column_bounds(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, min_value, max_value) per numeric column, skipping null and NaN.

    One aggregate computes every bound; ``inline`` then turns the single result row into one
    row per column without another job.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    columns = columns if columns is not None else [c for c, t in dtypes.items() if is_numeric(t)]
    aggs = []
    for i, c in enumerate(columns):
        v = _present(c, dtypes[c])
        aggs += [F.min(v).cast("double").alias(f"_min{i}"), F.max(v).cast("double").alias(f"_max{i}")]
    if not columns:
        schema = "column_name string, min_value double, max_value double"
        return df.sparkSession.createDataFrame([], schema)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_min{i}").alias("min_value"),
                F.col(f"_max{i}").alias("max_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


@dataclass(frozen=True)
class NarrowedColumn:
    column_name: str
    old_type: str
    new_type: str
    bytes_before: int
    bytes_after: int


def choose_integer_type(old_type: str, lo: float | None, hi: float | None) -> str:
    """First integer type whose limits strictly enclose [lo, hi]; tinyint and all-null columns keep."""
    if old_type == "tinyint" or lo is None or hi is None:
        return old_type
    for name, tmin, tmax in INTEGER_TYPES:
        if lo > tmin and hi < tmax:
            return name
    return "bigint"


def choose_float_type(present: int, inexact: int) -> str:
    """float when some value is present and every present value is finite and exact in 32 bits."""
    return "float" if present > 0 and inexact == 0 else "double"


def narrowing_plan(df: DataFrame) -> list[NarrowedColumn]:
    """Profile every numeric column in one aggregate and choose its narrowest lossless type.

    Bounds are computed exactly (integers stay integers), and a floating column is checked value
    by value: a value counts as inexact when it is infinite or changes when rounded to 32 bits.
    """
    fields = [f for f in df.schema.fields if is_numeric(f.dataType)]
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = f.name
        if is_integral(f.dataType):
            aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        else:
            present = ~missing(c, f.dataType)
            as_float = F.col(c).cast("float").cast("double")
            inexact = present & ((F.abs(F.col(c)) == F.lit(float("inf"))) | ~as_float.eqNullSafe(F.col(c)))
            aggs += [F.count_if(present).alias(f"_present{i}"), F.count_if(inexact).alias(f"_inexact{i}")]
    row = df.agg(*aggs).collect()[0]
    rows = int(row["_rows"])
    plan = []
    for i, f in enumerate(fields):
        c, old = f.name, f.dataType.simpleString()
        if is_integral(f.dataType):
            new = choose_integer_type(old, row[f"_min{i}"], row[f"_max{i}"])
        else:
            new = choose_float_type(row[f"_present{i}"], row[f"_inexact{i}"])
        plan.append(NarrowedColumn(c, old, new, rows * TYPE_WIDTH[old], rows * TYPE_WIDTH[new]))
    return plan


def apply_narrowing(df: DataFrame, plan: list[NarrowedColumn]) -> DataFrame:
    """Cast each profiled column to its chosen type, keeping the column order."""
    new_types = {p.column_name: p.new_type for p in plan if p.new_type != p.old_type}
    return df.select(*[F.col(c).cast(new_types[c]).alias(c) if c in new_types else F.col(c) for c in df.columns])


def narrow_table(df: DataFrame) -> tuple[DataFrame, list[NarrowedColumn]]:
    """The table with narrowed numeric types, and the per-column report."""
    plan = narrowing_plan(df)
    return apply_narrowing(df, plan), plan


def narrow_floats_by_range(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Floating columns stored in 32 bits wherever their range fits, and what precision that costs.

    Unlike ``narrow_table`` this may round values. The report has one row per floating column:
    the chosen type, the values that rounding changes and the largest change.
    """
    columns = [f.name for f in df.schema.fields if is_floating(f.dataType)]
    aggs = []
    for i, c in enumerate(columns):
        value = masked(c).cast("double")
        error = F.abs(value - value.cast("float").cast("double"))
        aggs += [
            F.coalesce((F.min(value) > -MAX_FLOAT) & (F.max(value) < MAX_FLOAT), F.lit(False)).alias(f"_fits{i}"),
            F.count_if(error > 0).alias(f"_changed{i}"),
            F.max(error).alias(f"_error{i}"),
        ]
    row = df.agg(F.count("*").alias("_rows"), *aggs).first()
    fits = {c: row[f"_fits{i}"] for i, c in enumerate(columns)}
    report = df.sparkSession.createDataFrame(
        [
            (c, "float", row[f"_changed{i}"], row[f"_error{i}"]) if fits[c] else (c, "double", 0, 0.0)
            for i, c in enumerate(columns)
        ],
        "column_name string, new_type string, changed_values bigint, max_error double",
    )
    narrowed = df.select(*[F.col(c).cast("float").alias(c) if fits.get(c) else F.col(c) for c in df.columns])
    return narrowed, report


def column_summary(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, data_type, rows, missing, text_length) per column, in one aggregate.

    ``text_length`` totals the characters of a text column and is null for other types.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        length = F.sum(F.length(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")
        aggs += [F.count_if(missing(f.name, f.dataType)).alias(f"_missing{i}"), length.alias(f"_length{i}")]
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_missing{i}").alias("missing"),
            F.col(f"_length{i}").alias("text_length"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
