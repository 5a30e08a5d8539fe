"""Reports without an exact SQL statement: sketches, price profiles and model features."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

from shopgrid.operators import reports as R
from shopgrid.plans import forecast_jobs, panel_jobs, report_jobs
from shopgrid.sources.tables import SALES_SCHEMA
from tests.frames import duckdb_frame


def test_sketched_grid_sizes_are_close(spark, small_dir):
    approx = panel_jobs.approx_grid_size(spark, small_dir).toPandas().set_index("date_block_num")
    exact = duckdb_frame(panel_jobs.GRID_SIZE_BY_PERIOD_SQL, small_dir).set_index("date_block_num")
    assert set(approx.index) == set(exact.index)
    for p in exact.index:
        assert abs(approx.loc[p, "approx_shops"] / exact.loc[p, "active_shops"] - 1) <= 0.03
        assert abs(approx.loc[p, "approx_items"] / exact.loc[p, "active_items"] - 1) <= 0.03
        assert abs(approx.loc[p, "approx_grid_rows"] / exact.loc[p, "grid_rows"] - 1) <= 0.07


def test_sketched_items_per_shop_are_close(spark, small_dir):
    approx = report_jobs.approx_distinct_items_by_shop(spark, small_dir).toPandas()
    exact = duckdb_frame(
        "SELECT date_block_num, shop_id, count(DISTINCT item_id) AS n FROM daily_sales "
        "WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2",
        small_dir,
    )
    both = approx.merge(exact, on=["date_block_num", "shop_id"])
    assert len(both) == len(exact) == len(approx)
    assert ((both.approx_items / both.n - 1).abs() <= 0.05).all()


def test_price_profile_matches_brute_force(spark):
    day, at = dt.date(2021, 1, 1), dt.datetime(2021, 1, 1)
    prices = [1.0, 2.0, 3.0, 250000.0, None, float("nan"), -1.0, 2.0]
    rows = [(day, 0, s, 7, p, 1.0, at) for s, p in enumerate(prices)] + [(day, 1, 0, 8, 5.0, 1.0, at)]
    got = {
        (r.date_block_num, r.item_id): (r.lines, r.priced_lines, r.min_price, r.max_price, r.median_price, r.outlier_lines)
        for r in R.item_price_profile(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    }
    valid = sorted(p for p in prices if p is not None and not math.isnan(p) and p > 0)
    median = valid[(len(valid) - 1) // 2]
    outliers = sum(1 for p in valid if p > 10 * median)
    assert got[(0, 7)] == (8, len(valid), min(valid), max(valid), median, outliers)
    assert got[(1, 8)] == (1, 1, 5.0, 5.0, 5.0, 0)


def test_features_use_only_earlier_months(spark, tiny_dir):
    features = forecast_jobs.forecast_features(spark, tiny_dir).toPandas()
    sales = pd.read_parquet(f"{tiny_dir}/daily_sales.parquet")
    sales = sales[sales.date_block_num <= 33]
    units = sales.item_cnt_day.where(~sales.item_cnt_day.isna(), 0.0)
    monthly = (
        sales.assign(u=units).groupby(["date_block_num", "shop_id", "item_id"]).u.sum().clip(0, 20).rename("m").reset_index()
    )
    prev = monthly.assign(date_block_num=monthly.date_block_num + 1)
    check = features.merge(prev, on=["date_block_num", "shop_id", "item_id"], how="left")
    assert (check.lag1 - check.m.fillna(0.0)).abs().max() < 1e-9
    same = features.merge(monthly, on=["date_block_num", "shop_id", "item_id"], how="left")
    assert (same.label - same.m.fillna(0.0)).abs().max() < 1e-9
    assert set(features.date_block_num) == set(range(34))


def test_coverage_is_the_same_on_both_pair_plans(spark, tiny_dir, monkeypatch):
    from shopgrid.operators import reports as reports_module

    first = sorted(tuple(r) for r in report_jobs.scoring_coverage(spark, tiny_dir).collect())
    monkeypatch.setattr(reports_module, "is_small", lambda df, max_rows=0: False)
    second = sorted(tuple(r) for r in report_jobs.scoring_coverage(spark, tiny_dir).collect())
    assert first == second


def test_requested_pairs_beyond_the_broadcast_limit_meet_lines_dealt_by_pair(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(R, "is_small", lambda df, max_rows=0: False)
    plan = report_jobs.scoring_coverage(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_many_requests_are_joined_in_tasks_counted_by_rows(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(R, "is_small", lambda df, max_rows=0: False)
    plan = report_jobs.scoring_coverage(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(shop_id#\d+L?, item_id#\d+L?, \d+\), ENSURE_REQUIREMENTS", plan)
