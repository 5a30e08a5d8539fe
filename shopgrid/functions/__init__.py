"""Column expressions shared by the operators."""

from shopgrid.functions.columns import (
    clip,
    is_floating,
    is_integral,
    is_numeric,
    masked,
    missing,
    numeric_columns,
    sum_present,
)
from shopgrid.functions.text import city_of, normalized_shop_name, split_category_name

__all__ = [
    "clip",
    "is_floating",
    "is_integral",
    "is_numeric",
    "masked",
    "missing",
    "numeric_columns",
    "sum_present",
    "city_of",
    "normalized_shop_name",
    "split_category_name",
]
