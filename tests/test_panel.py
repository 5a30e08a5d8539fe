"""The period grid, the dense panel and the end-to-end training panel on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopgrid.operators import panel as P
from shopgrid.plans.stored_jobs import build_training_panel
from shopgrid.sources.tables import SCHEMAS, SALES, SALES_SCHEMA

DAY = dt.date(2021, 1, 1)
AT = dt.datetime(2021, 1, 2)


def sales_rows(spark, rows):
    """(period, shop, item, price, units) tuples as full sales lines."""
    full = [(DAY, p, s, i, price, units, AT) for p, s, i, price, units in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_grid_is_per_period_and_keeps_gaps(spark):
    sales = sales_rows(spark, [(3, 1, 10, 1.0, 1.0), (3, 2, 11, 1.0, 1.0), (7, 1, 12, 1.0, 1.0)])
    grid = {tuple(r) for r in P.period_grid(sales).collect()}
    assert grid == {(3, 1, 10), (3, 1, 11), (3, 2, 10), (3, 2, 11), (7, 1, 12)}


def test_grid_of_empty_input_is_empty(spark):
    assert P.period_grid(sales_rows(spark, [])).count() == 0


def test_block_join_equals_broadcast_join(spark):
    rows = [(p, s, i, 1.0, 1.0) for p in (0, 1) for s in range(5) for i in range(s, 9, 2)]
    sales = sales_rows(spark, rows)
    broadcast = {tuple(r) for r in P.period_grid(sales).collect()}
    blocked = {tuple(r) for r in P.period_grid(sales, broadcast_rows=0, rows_per_task=3).collect()}
    assert blocked == broadcast
    assert len(blocked) == 5 * 9 * 2


def test_rollup_drops_null_keys_and_sums_present_units(spark):
    sales = sales_rows(
        spark,
        [(0, 1, 10, 1.0, None), (0, 1, 10, 1.0, float("nan")), (0, None, 10, 1.0, 5.0), (0, 2, 10, 1.0, -1.0),
         (0, 2, 10, 1.0, 3.0)],
    )
    totals = {(r.shop_id, r.item_id): r.item_cnt_month for r in P.monthly_rollup(sales).collect()}
    assert totals == {(1, 10): 0.0, (2, 10): 2.0}


def test_clip_keeps_missing(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (20.0,), (21.0,), (None,)], "item_cnt_month double")
    assert [r[0] for r in P.clip_target(df).collect()] == [0.0, 0.0, 20.0, 20.0, None]


def test_fill_touches_only_the_measure(spark):
    df = spark.createDataFrame([(None, None, "x"), (float("nan"), 1, None)], "item_cnt_month double, k int, s string")
    assert [tuple(r) for r in P.fill_missing(df).collect()] == [(0.0, None, "x"), (0.0, 1, None)]


def test_clipping_follows_summing(spark):
    sales = sales_rows(spark, [(0, 1, 10, 1.0, 15.0), (0, 1, 10, 1.0, 12.0)])
    assert P.dense_monthly_panel(sales).collect()[0].item_cnt_month == 20.0


def _golden_inputs(spark):
    # Made-up shops, items and categories for the test.
    sales = sales_rows(
        spark,
        [(0, 2, 10, 100.0, 3.0), (0, 2, 10, 100.0, 19.0), (0, 10, 11, 50.0, 1.0), (1, 2, 11, 50.0, 2.0),
         (1, 2, 12, 5.5, 4.0)],
    )
    scoring = spark.createDataFrame([(0, 2, 10), (1, 7, 13)], SCHEMAS["scoring_set"])
    shops = spark.createDataFrame(
        [(2, 'Oslo Mall "North"'), (7, "!Bergen Quay, 5"), (10, "Oslo Centre")], SCHEMAS["shop_directory"]
    )
    items = spark.createDataFrame([(10, "a", 0), (11, "b", 1), (12, "c", 2)], SCHEMAS["item_catalog"])
    categories = spark.createDataFrame(
        [(0, "Games - PC"), (1, "Games - Console"), (2, "Batteries")], SCHEMAS["item_categories"]
    )
    return sales, scoring, shops, items, categories


def test_golden_training_panel(spark, tmp_path):
    sales, scoring, shops, items, categories = _golden_inputs(spark)
    out = build_training_panel(sales, scoring, shops, items, categories, str(tmp_path))
    got = sorted(tuple(r) for r in out.collect())
    expected = sorted(
        [
            (0, 0, 20.0, 10, 1, 0, 1, 2),
            (0, 0, 0.0, 11, 1, 1, 1, 1),
            (0, 2, 0.0, 10, 1, 0, 1, 2),
            (0, 2, 1.0, 11, 1, 1, 1, 1),
            (1, 0, 2.0, 11, 1, 1, 1, 1),
            (1, 0, 4.0, 12, 1, 2, 0, 0),
            (34, 0, 0.0, 10, 1, 0, 1, 2),
            (34, 1, 0.0, 13, 0, None, None, None),
        ]
    )
    assert got == expected
    codes = {r.shop_id: r.shop_code for r in spark.read.parquet(str(tmp_path / "shop_codes")).collect()}
    assert codes == {2: 0, 7: 1, 10: 2}
    report = spark.read.parquet(str(tmp_path / "validation"))
    assert report.where("rule = 'duplicate'").collect()[0].violations == 0


def test_training_panel_rerun_leaves_the_same_table(spark, tmp_path):
    inputs = _golden_inputs(spark)
    first = sorted(tuple(r) for r in build_training_panel(*inputs, str(tmp_path)).collect())
    second = sorted(tuple(r) for r in build_training_panel(*inputs, str(tmp_path)).collect())
    assert first == second


cells = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.integers(0, 4),
        st.integers(0, 6),
        st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 30, allow_nan=False)),
    ),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=cells)
def test_panel_laws(spark, rows):
    sales = sales_rows(spark, [(p, s, i, 1.0, u) for p, s, i, u in rows])
    raw = P.dense_monthly_panel(sales, clip_range=None).collect()
    keys = [(r.date_block_num, r.shop_id, r.item_id) for r in raw]
    assert len(keys) == len(set(keys))
    for p in {r[0] for r in rows}:
        shops = {s for q, s, _, _ in rows if q == p}
        items = {i for q, _, i, _ in rows if q == p}
        assert sum(1 for k in keys if k[0] == p) == len(shops) * len(items)
        units = sum(u for q, _, _, u in rows if q == p and u is not None and not math.isnan(u))
        assert math.isclose(sum(r.item_cnt_month for r in raw if r.date_block_num == p), units, abs_tol=1e-6)


def test_append_keeps_unseen_pairs(spark):
    sales = sales_rows(spark, [(0, 1, 10, 1.0, 1.0)])
    scoring = spark.createDataFrame([(5, 9, 99)], SCHEMAS["scoring_set"])
    rows = {tuple(r) for r in P.append_scoring_rows(P.dense_monthly_panel(sales), scoring).collect()}
    assert rows == {(0, 1, 10, 1.0), (34, 9, 99, 0.0)}


def test_period_filter_reaches_the_scan(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/{SALES}.parquet")
    plan = P.filter_period(sales, 30, 33)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date_block_num" in plan


def test_panel_plan_has_no_product_python_or_grid_shuffle(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/{SALES}.parquet")
    plan = P.dense_monthly_panel(sales)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    # The generated grid is aggregated where it is generated: no exchange on the full cell key.
    assert not re.search(r"hashpartitioning\(date_block_num#\d+, shop_id#\d+L?, item_id#\d+L?", plan)


def test_rename_checks_names(spark):
    import pytest

    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    assert P.rename_columns(df, {"b": "item_cnt_month"}).columns == ["a", "item_cnt_month"]
    with pytest.raises(KeyError):
        P.rename_columns(df, {"c": "d"})
    with pytest.raises(ValueError):
        P.rename_columns(df, {"b": "a"})
    with pytest.raises(KeyError):
        P.select_features(df, ["a", "missing"])


def test_side_attributes_match_lookups_after_the_grid(spark):
    rows = [(p, s, i, 1.0, float(s + i)) for p in (0, 1) for s in range(4) for i in range(s, 7, 2)]
    totals = P.monthly_rollup(sales_rows(spark, rows))
    shops = spark.createDataFrame([(s, 10 + s) for s in range(3)], "shop_id bigint, city_id int")
    items = spark.createDataFrame([(i, i % 3) for i in range(6)], "item_id bigint, item_category_id int")
    expected = sorted(
        tuple(r)
        for r in P.grid_with_totals(totals)
        .join(shops, "shop_id", "left")
        .join(items, "item_id", "left")
        .select("date_block_num", "shop_id", "item_id", "city_id", "item_category_id", "item_cnt_month")
        .collect()
    )
    for limit in (P.GRID_BROADCAST_ROWS, 0):
        got = P.grid_with_totals(totals, broadcast_rows=limit, rows_per_task=5, shop_attributes=shops, item_attributes=items)
        cols = ["date_block_num", "shop_id", "item_id", "city_id", "item_category_id", "item_cnt_month"]
        assert sorted(tuple(r) for r in got.select(*cols).collect()) == expected
