"""Stored tables: monthly totals merges, period refreshes and their reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopgrid.operators import panel as P
from shopgrid.plans.stored_jobs import (
    PANEL_SCHEMA,
    merge_new_lines,
    publish_totals,
    refresh_panel_period,
    store_panel,
)


def _totals(df):
    return {(r.date_block_num, r.shop_id, r.item_id): r.item_cnt_month for r in df.collect()}


def test_upsert_equals_rollup_and_rerun_counts_nothing_twice(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    path = str(tmp_path / "totals")
    publish_totals(sales, path, dt.datetime(2023, 6, 1))
    before = _totals(spark.read.parquet(path).select(*P.CELL_KEYS, P.TARGET))
    merged = _totals(merge_new_lines(sales, path).select(*P.CELL_KEYS, P.TARGET))
    again = _totals(merge_new_lines(sales, path).select(*P.CELL_KEYS, P.TARGET))
    expected = _totals(P.monthly_rollup(sales))
    assert merged == expected and again == expected
    assert before != expected


def test_refresh_replaces_only_its_period(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    path = str(tmp_path / "panel")
    store_panel(sales, path)
    before = spark.read.schema(PANEL_SCHEMA).parquet(path).where(F.col("date_block_num") != 33)
    kept = sorted(tuple(r) for r in before.collect())
    fewer = sales.where(~((F.col("date_block_num") == 33) & (F.col("shop_id") == 25)))
    refreshed = refresh_panel_period(fewer, path, 33)
    expected = P.dense_monthly_panel(fewer.where(F.col("date_block_num") == 33))
    assert sorted(tuple(r) for r in refreshed.collect()) == sorted(tuple(r) for r in expected.collect())
    after = spark.read.schema(PANEL_SCHEMA).parquet(path).where(F.col("date_block_num") != 33)
    assert sorted(tuple(r) for r in after.collect()) == kept


def test_merges_in_steps_equal_one_merge(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    path = str(tmp_path / "totals")
    publish_totals(sales, path, dt.datetime(2022, 1, 1))
    for mark in (dt.datetime(2022, 9, 1), dt.datetime(2023, 3, 1), None):
        merged = merge_new_lines(sales, path, mark)
    assert _totals(merged.select(*P.CELL_KEYS, P.TARGET)) == _totals(P.monthly_rollup(sales))
    marks = {r[0] for r in spark.read.parquet(path).select("loaded_before").distinct().collect()}
    assert len(marks) >= 1


def test_refresh_rerun_leaves_the_same_panel(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    path = str(tmp_path / "panel")
    store_panel(sales, path)
    refresh_panel_period(sales, path, 33)
    first = sorted(tuple(r) for r in spark.read.schema(PANEL_SCHEMA).parquet(path).collect())
    refresh_panel_period(sales, path, 33)
    again = sorted(tuple(r) for r in spark.read.schema(PANEL_SCHEMA).parquet(path).collect())
    assert first == again
    assert len(first) == P.dense_monthly_panel(sales).count()


def test_strict_training_panel_stops_on_a_dirty_feed(spark, tiny_dir, tmp_path):
    import pytest

    from shopgrid.plans.stored_jobs import build_training_panel

    names = ("daily_sales", "scoring_set", "shop_directory", "item_catalog", "item_categories")
    tables = [spark.read.parquet(f"{tiny_dir}/{n}.parquet") for n in names]
    with pytest.raises(ValueError, match="range"):
        build_training_panel(*tables, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_refresh_of_a_period_without_lines_removes_its_cells(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    path = str(tmp_path / "panel")
    store_panel(sales, path)
    others = spark.read.schema(PANEL_SCHEMA).parquet(path).where(F.col("date_block_num") != 33).count()
    assert refresh_panel_period(sales.where(F.col("date_block_num") != 33), path, 33).count() == 0
    assert spark.read.schema(PANEL_SCHEMA).parquet(path).count() == others
