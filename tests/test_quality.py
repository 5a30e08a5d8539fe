"""Contract checks, quarantine rules and type narrowing on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shopgrid.contract import SALES_CONTRACT, Contract
from shopgrid.operators import profile as T
from shopgrid.operators import validate as V
from shopgrid.sources.tables import SALES_SCHEMA


def report(df, contract, rules=V.RULES):
    return {(r.rule, r.column_name): r.violations for r in V.validation_report(df, contract, rules).collect()}


def test_range_lets_missing_pass(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,), (float("nan"),), (11.0,)], "x double")
    got = report(df, Contract(column_types={}, value_ranges={"x": (0, 10)}), ("range",))
    assert got == {("range", "x"): 1}


def test_non_negative_skips_strings(spark):
    df = spark.createDataFrame([("a", -1), ("b", 0)], "s string, x int")
    got = report(df, Contract(column_types={}, value_ranges={"x": (-5, 5)}), ("non_negative",))
    assert got == {("non_negative", "x"): 1}


def test_repeats_count_null_equal_to_null(spark):
    df = spark.createDataFrame([(1, None)] * 3, "a int, b int")
    assert report(df, Contract(column_types={}, value_ranges={}), ("duplicate",)) == {("duplicate", None): 2}


def test_missing_counts_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1.0,)], "x double")
    assert report(df, Contract(column_types={}, value_ranges={}), ("missing",)) == {("missing", "x"): 2}


def test_schema_rules(spark):
    df = spark.createDataFrame([(1, 2, "extra")], "date_block_num bigint, shop_id bigint, note string")
    contract = Contract(column_types={"date_block_num": "int", "shop_id": "bigint", "item_id": "bigint"}, value_ranges={})
    got = report(df, contract, ("required", "type"))
    assert got[("required", "item_id")] == 1 and got[("required", "shop_id")] == 0
    assert got[("type", "date_block_num")] == 1 and got[("type", "shop_id")] == 0


def test_strict_mode_order_and_errors(spark):
    absent = spark.createDataFrame([(1,)], "shop_id bigint")
    with pytest.raises(ValueError):
        V.validate(absent, Contract(column_types={"item_id": "bigint"}, value_ranges={}), strict=True)
    wider = spark.createDataFrame([(1,)], "item_id bigint")
    with pytest.raises(TypeError):
        V.validate(wider, Contract(column_types={"item_id": "int"}, value_ranges={}), strict=True)
    bad = spark.createDataFrame([(-1.0,), (-1.0,)], "x double")
    with pytest.raises(ValueError, match="range"):
        V.validate(bad, Contract(column_types={}, value_ranges={"x": (0, 1)}), strict=True)
    with pytest.raises(ValueError, match="duplicate"):
        V.validate(bad, Contract(column_types={}, value_ranges={"x": (-1, 1)}, check_non_negative=False), strict=True)
    good = spark.createDataFrame([(1.0,)], "x double")
    assert V.validate(good, Contract(column_types={"x": "double"}, value_ranges={"x": (0, 1)}), strict=True) is good


def test_learned_contract_applies_to_new_rows(spark):
    learned = V.learned_contract(spark.createDataFrame([(1,), (5,)], "x int"))
    assert learned.value_ranges == {"x": (1.0, 5.0)} and learned.column_types == {"x": "int"}
    assert report(spark.createDataFrame([(6,)], "x int"), learned, ("range",)) == {("range", "x"): 1}
    skipped = V.learned_contract(spark.createDataFrame([(1,)], "x int"), Contract(column_types=None, value_ranges={}))
    assert skipped.value_ranges == {}


def test_table_passes_its_own_contract(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    learned = V.learned_contract(sales)
    got = report(sales, learned, ("type", "range"))
    assert all(v == 0 for v in got.values())


def test_quarantine_reason_order(spark):
    day, at = dt.date(2021, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        (day, 0, 1, 1, None, 1.0, at),  # missing price
        (day, 40, 1, 1, 1.0, 1.0, at),  # period out of range
        (day, 0, -1, 1, 1.0, 1.0, at),  # negative shop
        (day, 0, 1, 1, 1.0, -1.0, at),  # returned unit: out of range
        (day, 0, 1, 1, 1.0, 1.0, at),  # passes
        (day, 0, 1, 1, 1.0, 1.0, at),  # repeat of the line above
    ]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    assert [r.reason for r in V.quarantine(df).collect()] == ["missing", "range", "non_negative", "range"]
    assert V.clean(df).count() == 1


def test_integer_narrowing_limits_are_strict():
    assert T.choose_integer_type("bigint", -127, 126) == "tinyint"
    assert T.choose_integer_type("bigint", 0, 127) == "smallint"
    assert T.choose_integer_type("bigint", -128, 0) == "smallint"
    assert T.choose_integer_type("bigint", 0, 32767) == "int"
    assert T.choose_integer_type("bigint", 0, 2**31 - 1) == "bigint"
    assert T.choose_integer_type("tinyint", 0, 1) == "tinyint"
    assert T.choose_integer_type("int", None, None) == "int"


def test_float_narrowing_is_lossless(spark):
    df = spark.createDataFrame(
        [(0.5, 0.07, 1e39, None), (2.0, 0.07, 1.0, None)], "a double, b double, c double, d double"
    )
    narrowed, plan = T.narrow_table(df)
    assert {p.column_name: p.new_type for p in plan} == {"a": "float", "b": "double", "c": "double", "d": "double"}
    assert [tuple(r) for r in narrowed.select("a").collect()] == [(0.5,), (2.0,)]
    assert plan[0].bytes_before == 16 and plan[0].bytes_after == 8


def test_narrowing_changes_no_value(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    narrowed, plan = T.narrow_table(sales)
    assert {p.column_name: p.new_type for p in plan}["date_block_num"] == "tinyint"
    back = narrowed.select(*[narrowed[c].cast(sales.schema[c].dataType).alias(c) for c in sales.columns])
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0


def test_sales_contract_defaults():
    assert SALES_CONTRACT.non_negative_enabled
    assert SALES_CONTRACT.value_ranges["item_price"] == (0.07, 42980.0)


def test_integer_and_float_reports_split_the_table_report(spark, tiny_dir):
    from shopgrid.plans import quality_jobs as Q

    whole = {tuple(r) for r in Q.narrow_table(spark, tiny_dir).collect()}
    integers = {tuple(r) for r in Q.narrow_integers(spark, tiny_dir).collect()}
    floats = {tuple(r) for r in Q.narrow_floats(spark, tiny_dir).collect()}
    assert integers | floats == whole and not integers & floats
    assert {r[2] for r in floats} <= {"float", "double"}


def test_stored_contract_is_reused_by_a_later_check(spark, tiny_dir):
    from shopgrid.plans import quality_jobs as Q

    stored = Q.infer_contract(spark, tiny_dir)
    contract = V.contract_from_table(stored, "daily_sales")
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    assert contract.column_types["recorded_at"] == "timestamp_ntz"
    got = report(sales, contract, ("type", "range"))
    assert all(v == 0 for v in got.values())
    shifted = sales.withColumn("item_cnt_day", sales.item_cnt_day + 10_000)
    assert report(shifted, contract, ("range",))[("range", "item_cnt_day")] > 0
