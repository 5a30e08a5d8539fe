"""Null/NaN-aware column expressions.

Spark keeps a floating NaN as an ordinary value: it sorts above every number, so it becomes the
``max`` of a column and breaks sums. Throughout the library a NaN in a floating column counts as a
missing value, exactly like null. These helpers keep that rule in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_numeric(dtype: T.DataType) -> bool:
    """Integer or floating; decimals, dates, timestamps and strings are not profiled."""
    return is_integral(dtype) or is_floating(dtype)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def missing(col: str | Column, dtype: T.DataType | None = None) -> Column:
    """True when the value is null, or NaN for a floating column."""
    c = _as_column(col)
    if dtype is not None and not is_floating(dtype):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def masked(col: str | Column) -> Column:
    """The value with NaN turned into null, for floating columns."""
    c = _as_column(col)
    return F.when(~F.isnan(c), c)


def sum_present(col: str | Column) -> Column:
    """Sum of the values that are neither null nor NaN; 0 when there are none."""
    return F.coalesce(F.sum(masked(col)), F.lit(0.0))


def clip(col: str | Column, lower: float, upper: float) -> Column:
    """Clamp into [lower, upper]; a missing value stays missing.

    ``least(greatest(c, lo), hi)`` would turn null into ``lo`` and NaN into ``hi``, so the
    missing case is handled first.
    """
    c = _as_column(col)
    return (
        F.when(c.isNull() | F.isnan(c), c)
        .when(c < F.lit(lower), F.lit(lower))
        .when(c > F.lit(upper), F.lit(upper))
        .otherwise(c)
    )
