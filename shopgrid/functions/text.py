"""Rules that read attributes out of the free-text dimension names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the main and the minor part of a category name, as in "Games - PC".
CATEGORY_SEPARATOR = " - "


def city_of(shop_name: str | Column) -> Column:
    """City of a shop: the first word of its name, after leading spaces and one leading '!'.

    Franchise shops carry a leading '!'. Case is kept; a null name gives a null city.
    """
    name = F.col(shop_name) if isinstance(shop_name, str) else shop_name
    return F.regexp_extract(F.ltrim(name), r"^!?([^ ]*)", 1)


def split_category_name(category_name: str | Column) -> tuple[Column, Column]:
    """(main, minor) parts of a category name, split at the first separator and trimmed.

    A name without the separator is both its own main and minor part.
    """
    name = F.col(category_name) if isinstance(category_name, str) else category_name
    parts = F.split(name, CATEGORY_SEPARATOR, 2)
    main = F.trim(F.get(parts, 0))
    minor = F.trim(F.coalesce(F.get(parts, 1), name))
    return main, minor


def normalized_shop_name(shop_name: str | Column) -> Column:
    """Lower-case name with everything but letters and decimal digits removed.

    Two directory rows naming the same shop differ only in case, spacing, quote style or a
    replacement character, so they normalise to the same text.
    """
    name = F.col(shop_name) if isinstance(shop_name, str) else shop_name
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
