"""The forecasting jobs return one bounded prediction per request and beat last month's units."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopgrid.operators import forecast
from shopgrid.plans.forecast_jobs import forecast_holdout_evaluation, forecast_next_month


def test_every_request_gets_a_bounded_prediction(spark, tiny_dir):
    scoring = spark.read.parquet(f"{tiny_dir}/scoring_set.parquet")
    got = forecast_next_month(spark, tiny_dir).collect()
    assert sorted(r.ID for r in got) == sorted(r.ID for r in scoring.collect())
    assert all(r.item_cnt_month is not None and 0.0 <= r.item_cnt_month <= 20.0 for r in got)


def test_model_beats_last_month_on_held_out_month(spark, small_dir):
    r = forecast_holdout_evaluation(spark, small_dir).collect()[0]
    assert r.cells > 0
    assert r.rmse_model <= r.rmse_naive


def test_training_rows_aggregate_the_grid_where_it_is_generated(spark, tiny_dir):
    from pyspark.sql import functions as F

    from shopgrid.operators import forecast as M

    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet")
    items = spark.read.parquet(f"{tiny_dir}/item_catalog.parquet")
    totals = M.clipped_totals(sales.where(F.col("date_block_num") <= 33))
    rows = M.training_rows(totals, M.feature_tables(totals, items), 3, 33)
    lines = rows._jdf.queryExecution().executedPlan().treeString().splitlines()
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    above = lines[:union]
    last_aggregate = max(i for i, line in enumerate(above) if "HashAggregate" in line)
    first_aggregate = min(i for i, line in enumerate(above) if "HashAggregate" in line and "max(_cell" in line)
    assert not any("Exchange" in line for line in above[first_aggregate:last_aggregate + 1])


def test_model_is_least_squares_and_computes_its_rows_once(spark):
    rng = np.random.default_rng(7)
    values = rng.gamma(1.0, 3.0, (400, len(forecast.FEATURES)))
    values[:, 9] = 3.0  # a feature that never changes
    label = values @ np.linspace(-1, 1, values.shape[1]) + rng.normal(size=400) + 5
    names = [*forecast.FEATURES, "label"]
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    made = spark.createDataFrame(np.column_stack([values, label]).tolist(), ", ".join(f"{c} double" for c in names))
    model = forecast.fit(made.mapInArrow(counted, made.schema))
    assert computed.value == 400
    best, *_ = np.linalg.lstsq(np.column_stack([values, np.ones(400)]), label, rcond=None)
    expected = values @ best[:-1] + best[-1]
    got = [r.prediction for r in model.transform(made).select(F.col("prediction")).collect()]
    assert got == pytest.approx(expected.tolist(), abs=1e-6)


def test_sums_over_the_dense_panel_need_no_grid(spark, monkeypatch):
    # Sales made up for the test: two items sell in some shops and months only, one is listed twice.
    lines = [(p, s, i, float((7 * p + 3 * s + i) % 5)) for p in range(6) for s in range(4) for i in range(7) if (p * s + i) % 3]
    sales = spark.createDataFrame([*lines, (5, 9, 1, 30.0)], "date_block_num int, shop_id int, item_id int, item_cnt_day double")
    items = spark.createDataFrame([(i, i % 3) for i in [*range(6), 2]], "item_id int, item_category_id int")
    totals = forecast.clipped_totals(sales).persist()
    tables = forecast.feature_tables(totals, items)
    rows = np.array(forecast.training_rows(totals, tables, 1, 4).select(*forecast.FEATURES, "label").collect(), float)
    dense = np.column_stack([np.ones(len(rows)), rows])
    monkeypatch.setattr(forecast, "grid_with_measures", None)
    assert forecast.panel_products(totals, tables, 1, 4) == pytest.approx(dense.T @ dense)
    assert forecast.fit_periods(totals, tables, 4).stages[-1].coefficients.size == len(forecast.FEATURES)
