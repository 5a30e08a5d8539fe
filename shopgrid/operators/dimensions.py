"""Dimension attributes: cities from shop names, category parts, shop aliases and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.contract import SHOP
from shopgrid.functions.text import city_of, normalized_shop_name, split_category_name
from shopgrid.operators.encode import apply_dictionary, build_dictionaries, build_dictionary
from shopgrid.operators.joins import broadcast_if_small


def city_names(shops: DataFrame, name: str = "shop_name", key: str = SHOP) -> DataFrame:
    """(shop_id, city): the first word of each shop name."""
    return shops.select(key, city_of(name).alias("city"))


def category_parts(
    categories: DataFrame, name: str = "item_category_name", key: str = "item_category_id"
) -> DataFrame:
    """(key, main_category, minor_category): each category name split at its first separator."""
    main, minor = split_category_name(name)
    return categories.select(key, main.alias("main_category"), minor.alias("minor_category"))


def derive_city(shops: DataFrame, name: str = "shop_name", key: str = SHOP) -> DataFrame:
    """(shop_id, city, city_id): first word of the name and its code among all cities."""
    with_city = city_names(shops, name, key)
    dictionary = build_dictionary(with_city, "city", "city_id")
    return apply_dictionary(with_city, dictionary, "city", "city_id")


def code_category_parts(parts: DataFrame, mains: DataFrame, minors: DataFrame, key: str = "item_category_id") -> DataFrame:
    coded = apply_dictionary(parts, mains, "main_category", "main_category_id")
    coded = apply_dictionary(coded, minors, "minor_category", "minor_category_id")
    return coded.select(key, "main_category", "minor_category", "main_category_id", "minor_category_id")


def split_category(categories: DataFrame, name: str = "item_category_name", key: str = "item_category_id") -> DataFrame:
    """(key, main_category, minor_category, main_category_id, minor_category_id)."""
    parts = category_parts(categories, name, key)
    dictionaries = build_dictionaries(
        {"main": (parts, "main_category"), "minor": (parts, "minor_category")},
        {"main": "main_category_id", "minor": "minor_category_id"},
    )
    return code_category_parts(parts, dictionaries["main"], dictionaries["minor"], key)


def shop_alias_map(shops: DataFrame, name: str = "shop_name", key: str = SHOP) -> DataFrame:
    """(shop_id, canonical_shop_id): shops whose normalised names are equal map to the largest id."""
    normed = shops.select(key, normalized_shop_name(name).alias("_norm"))
    canon = normed.where(F.col("_norm").isNotNull()).groupBy("_norm").agg(F.max(key).alias("canonical_shop_id"))
    return (
        normed.join(canon, "_norm", "left")
        .select(key, F.coalesce("canonical_shop_id", key).alias("canonical_shop_id"))
    )


def merge_shop_aliases(totals: DataFrame, alias_map: DataFrame, key: str = SHOP) -> DataFrame:
    """Rows with each shop id replaced by its canonical id; ids not in the map stay.

    Meant for monthly totals rather than raw lines: after the roll-up a shop contributes one row
    per sold cell, so the lookup join does not meet a hot shop's lines one by one.
    """
    mapping = broadcast_if_small(alias_map.select(key, "canonical_shop_id").distinct())
    return (
        totals.join(mapping, key, "left")
        .withColumn(key, F.coalesce("canonical_shop_id", key))
        .select(*totals.columns)
    )


def enrich(
    df: DataFrame, dimension: DataFrame, key: str, columns: list[str] | None = None, null_safe: bool = False
) -> DataFrame:
    """Left lookup of dimension columns by ``key``; unmatched rows keep null attributes.

    A null key matches nothing, or with ``null_safe`` the dimension's row with a null key. Repeated dimension keys multiply rows, so check them with
    ``dimension_key_check`` first. Attribute names already in ``df`` are refused rather than
    suffixed.
    """
    columns = columns or [c for c in dimension.columns if c != key]
    clash = [c for c in columns if c in df.columns]
    if clash:
        raise ValueError(f"lookup would duplicate columns: {clash}")
    side = broadcast_if_small(dimension.select(F.col(key).alias("_key"), *columns))
    matches = F.col(key).eqNullSafe(F.col("_key")) if null_safe else F.col(key) == F.col("_key")
    return df.join(side, matches, "left").select(*df.columns, *columns)


def flat_item_dimension(items: DataFrame, categories: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Items with their category's name and parts; items without a category fall under ``unknown``.

    An item whose category id is in no row keeps null names.
    """
    key, name = "item_category_id", "item_category_name"
    stand_in = categories.sparkSession.createDataFrame([(None, unknown)], categories.select(key, name).schema)
    named = categories.select(key, name).unionByName(stand_in)
    main, minor = split_category_name(name)
    parts = named.withColumn("main_category", main).withColumn("minor_category", minor)
    return enrich(items.select("item_id", "item_name", key), parts, key, null_safe=True)


def dimension_key_check(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, null keys, distinct keys and keys held by more than one row, for one table."""
    per_key = df.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    )


def unmatched_keys(reference: str, facts: DataFrame, column: str, target: DataFrame, target_key: str) -> DataFrame:
    """Null references, references with no target row, and distinct unmatched values.

    The references are grouped first, so only distinct values meet the target keys.
    """
    refs = facts.groupBy(column).agg(F.count("*").alias("n"))
    keys = target.select(F.col(target_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    matched = refs.join(keys, refs[column] == keys["_key"], "left")
    unmatched = F.col(column).isNotNull() & F.col("_key").isNull()
    return matched.agg(
        F.lit(reference).alias("reference"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(unmatched).alias("distinct_unmatched"),
    )
