"""Demand jobs on small made-up sales, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from shopgrid.contract import Contract
from shopgrid.operators import demand, validate
from shopgrid.operators.demand import demand_classes
from shopgrid.operators.joins import dealt_by_key
from shopgrid.operators.reports import resent_lines
from shopgrid.sources.tables import ITEMS, SALES_SCHEMA, SCHEMAS, SCORING

NAN = float("nan")


def lines(spark, *rows):
    """Sales lines from (month, day, shop, item, price, units[, days until recorded])."""
    made = []
    for month, day, shop, item, price, units, *late in rows:
        sold = dt.date(2021 + month // 12, month % 12 + 1, day)
        at = dt.datetime.combine(sold, dt.time(12)) + dt.timedelta(days=late[0] if late else 0)
        made.append((sold, month, shop, item, price, units, at))
    return spark.createDataFrame(made, SALES_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_demand_classes(spark):
    steady = [(m, 1, 1, 1, 1.0, 2.0) for m in range(4)]
    uneven = [(0, 1, 1, 2, 1.0, 1.0), (1, 1, 1, 2, 1.0, 1.0), (2, 1, 1, 2, 1.0, 1.0), (3, 1, 1, 2, 1.0, 13.0)]
    returned = [(0, 1, 1, 3, 1.0, 5.0), (2, 1, 1, 3, 1.0, -5.0), (3, 1, 1, 4, 1.0, None)]
    got = {r.item_id: r for r in demand.demand_classes(lines(spark, *steady, *uneven, *returned)).collect()}
    assert {i: r.demand_class for i, r in got.items()} == {1: "smooth", 2: "erratic", 3: "intermittent"}
    assert (got[3].demand_months, got[3].demand_interval, got[3].size_variation) == (1, 4.0, 0.0)
    assert abs(got[2].size_variation - 27 / 16) < 1e-12


def test_gaps_between_selling_days(spark):
    sales = lines(spark, (0, 1, 1, 1, 1.0, 1.0), (0, 5, 1, 1, NAN, None), (0, 6, 1, 1, 1.0, 1.0), (0, 3, 2, 1, 1.0, 1.0), (0, 4, None, 1, 1.0, 1.0))
    assert rows(demand.shop_sales_gaps(sales)) == [(1, dt.date(2021, 1, 2), dt.date(2021, 1, 4), 3, 1)]


def test_latest_prices(spark):
    sales = lines(
        spark, (0, 1, 1, 1, 5.0, 1.0), (0, 2, 1, 1, 6.0, 1.0), (0, 2, 1, 1, 7.0, 1.0), (0, 3, 1, 1, NAN, 1.0),
        (0, 4, 1, 1, -1.0, 1.0), (0, 9, 2, 1, 9.0, 1.0), (0, 9, 2, 2, None, 1.0),
    )
    asked = spark.createDataFrame([(1, 1, 1), (2, 3, 1), (3, 2, 2)], SCHEMAS[SCORING])
    assert rows(demand.scoring_prices(sales, asked)) == [
        (1, 1, 1, 7.0, dt.date(2021, 1, 2), "pair"), (2, 3, 1, 9.0, dt.date(2021, 1, 9), "item"), (3, 2, 2, None, None, None),
    ]


def test_late_lines_restate_cells(spark):
    sales = lines(
        spark, (0, 1, 1, 1, 1.0, 3.0), (0, 1, 2, 2, 1.0, 30.0), (0, 2, 2, 2, 1.0, 5.0, 60),
        (0, 2, 1, 1, 1.0, 1.0, 60), (0, 2, 1, 3, 1.0, 2.0, 60),
    )
    assert rows(demand.restated_cells(sales, dt.datetime(2021, 2, 1))) == [
        (0, 1, 1, 3.0, 4.0), (0, 1, 3, None, 2.0), (0, 2, 3, None, 0.0),
    ]


def test_means_and_first_forecasts_use_earlier_cells(spark):
    sales = lines(spark, (0, 1, 1, 1, 1.0, 4.0), (0, 1, 2, 1, 1.0, 2.0), (1, 1, 1, 2, 1.0, 50.0), (1, 1, 2, 1, 1.0, 1.0))
    items = spark.createDataFrame([(1, "a", 5), (2, "b", 5), (3, "c", 5), (4, "d", None)], SCHEMAS[ITEMS])
    asked = spark.createDataFrame([(1, 1, 3), (2, 9, 3), (3, 1, 4), (4, 1, 1)], SCHEMAS[SCORING])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in demand.target_mean_features(sales, asked, items, 2).collect()}
    assert got[(0, 1, 1)] == (5, 4.0, None, None, None)
    assert got[(1, 1, 2)] == (5, 20.0, None, 4.0, 3.0)
    assert got[(2, 1, 1)] == (5, 0.0, 7 / 4, 8.0, 27 / 6)
    assert got[(2, 9, 3)] == (5, 0.0, None, None, 27 / 6)
    # Item 2 is the only launch: 20 units (clipped) in shop 1 and none in shop 2.
    assert rows(demand.cold_start_forecast(sales, asked, items)) == [
        (1, 1, 3, 20.0, "shop_category"), (2, 9, 3, 10.0, "category"), (3, 1, 4, 10.0, "all"),
    ]


def test_a_column_without_values_keeps_its_range_rule(spark):
    earlier = lines(spark, (0, 1, 1, 1, None, 1.0), (0, 2, 1, 1, NAN, 3.0))
    contract = validate.learned_contract(earlier, Contract(column_types={}, value_ranges=None))
    report = validate.validation_report(lines(spark, (1, 1, 1, 1, 9.0, 4.0)), contract, ("range",))
    assert {r.column_name: r.violations for r in report.collect()} == {
        "date_block_num": 1, "shop_id": 0, "item_id": 0, "item_price": 0, "item_cnt_day": 1,
    }


def test_repeats_and_resent_lines(spark):
    line = (0, 1, 1, 1, NAN, None)
    sales = lines(spark, line, line, (*line, 3), (0, 1, 1, 2, 1.0, 1.0))
    assert rows(resent_lines(sales)) == [(0, 4, 3, 2, 1, 1)]


def test_demand_classes_deal_lines_once_to_as_many_tasks_as_they_need(spark):
    assert dealt_by_key(spark.range(100), "id", rows_per_task=9).rdd.getNumPartitions() == 12
    plan = demand_classes(lines(spark, (0, 1, 1, 1, 1.0, 3.0)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
