"""Cities, category parts, shop aliases, lookups and dense codes on hand-made rows."""

from __future__ import annotations

import pytest

from shopgrid.operators import dimensions as D
from shopgrid.operators.encode import apply_dictionary, build_dictionary, label_encode


def test_city_is_first_word_after_one_bang(spark):
    # Made-up shop names for the test.
    shops = spark.createDataFrame(
        [(1, '  !Oslo Mall "A"'), (2, "Bergen"), (3, "oslo x"), (4, None)], "shop_id bigint, shop_name string"
    )
    got = {r.shop_id: (r.city, r.city_id) for r in D.derive_city(shops).collect()}
    assert got == {1: ("Oslo", 1), 2: ("Bergen", 0), 3: ("oslo", 2), 4: (None, None)}


def test_category_split_at_first_separator(spark):
    cats = spark.createDataFrame(
        [(0, "Film - Blu-Ray"), (1, "Batteries"), (2, "Games  - PC - Digital ")], "item_category_id int, item_category_name string"
    )
    got = {r.item_category_id: tuple(r)[1:] for r in D.split_category(cats).collect()}
    assert got[0] == ("Film", "Blu-Ray", 1, 1)
    assert got[1] == ("Batteries", "Batteries", 0, 0)
    assert got[2] == ("Games", "PC - Digital", 2, 2)


def test_aliases_merge_to_largest_id(spark):
    # Made-up shop names for the test.
    shops = spark.createDataFrame(
        [(4, "Bex 39m?"), (9, "Bex 39m²"), (5, '"Lux" Mall'), (6, "«LUX» mall "), (7, "Other")],
        "shop_id bigint, shop_name string",
    )
    mapping = D.shop_alias_map(shops)
    got = {r.shop_id: r.canonical_shop_id for r in mapping.collect()}
    assert got == {4: 9, 9: 9, 5: 6, 6: 6, 7: 7}
    again = mapping.select("canonical_shop_id").withColumnRenamed("canonical_shop_id", "shop_id")
    assert {r.shop_id for r in again.collect()} == {9, 6, 7}


def test_codes_keep_numeric_order(spark):
    df = spark.createDataFrame([(0, 10), (1, 2), (2, 1), (3, None), (4, 2)], "row int, k bigint")
    assert [r.k for r in label_encode(df, "k").orderBy("row").collect()] == [2, 1, 0, None, 1]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_codes_are_dense_across_partitions(spark, partitions):
    df = spark.range(0, 500).selectExpr("id * 7 % 1009 as k")
    codes = build_dictionary(df, "k", "code", partitions).orderBy("k").collect()
    assert [r.code for r in codes] == list(range(len(codes)))


def test_unseen_values_get_no_code(spark):
    dictionary = build_dictionary(spark.createDataFrame([(5,), (8,)], "k bigint"), "k", "code")
    probe = spark.createDataFrame([(0, 8), (1, 6), (2, None)], "row int, k bigint")
    coded = apply_dictionary(probe, dictionary, "k", "code").orderBy("row")
    assert [r.code for r in coded.collect()] == [1, None, None]


def test_lookup_keeps_unmatched_rows_and_refuses_clashes(spark):
    facts = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 3.0)], "shop_id bigint, v double")
    dim = spark.createDataFrame([(1, "a")], "shop_id bigint, shop_name string")
    got = {r.v: (r.shop_id, r.shop_name) for r in D.enrich(facts, dim, "shop_id").collect()}
    assert got == {1.0: (1, "a"), 2.0: (2, None), 3.0: (None, None)}
    with pytest.raises(ValueError):
        D.enrich(facts, dim.withColumnRenamed("shop_name", "v"), "shop_id")


def test_key_check_counts_null_and_repeated_keys(spark):
    dim = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    r = D.dimension_key_check("t", dim, "k").collect()[0]
    assert (r.rows, r.null_keys, r.distinct_keys, r.repeated_keys) == (4, 1, 2, 1)


@pytest.mark.parametrize("partitions", [1, 5, 32])
def test_several_sets_are_coded_separately_in_one_pass(spark, partitions):
    from shopgrid.operators.encode import build_dictionaries

    # Made-up city and category words for the test.
    a = spark.createDataFrame([(w,) for w in ["Oslo", "Bergen", "Oslo", "Åsane", None, "bergen"]], "w string")
    b = spark.createDataFrame([(w,) for w in ["PC", "Console", "Bergen"]], "w string")
    got = build_dictionaries({"a": (a, "w"), "b": (b, "w")}, {"a": "a_code", "b": "b_code"}, partitions)
    assert sorted(tuple(r) for r in got["a"].collect()) == [("Bergen", 0), ("Oslo", 1), ("bergen", 2), ("Åsane", 3)]
    assert sorted(tuple(r) for r in got["b"].collect()) == [("Bergen", 0), ("Console", 1), ("PC", 2)]
    with pytest.raises(ValueError):
        build_dictionaries({"a": (a, "w"), "n": (spark.range(3), "id")})
