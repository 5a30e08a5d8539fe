"""Forecasts that add up, and titles with typing errors, on small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopgrid.operators.reconcile import reconciled_forecast
from shopgrid.operators.reports import naive_forecast
from shopgrid.operators.titles import match_titles
from shopgrid.sources.tables import ITEMS, SALES, SCHEMAS, SCORING, read_tables
from tests.test_demand import lines, rows


def test_forecasts_add_up_to_shops_and_categories(spark, tiny_dir):
    sales, scoring, items = read_tables(spark, tiny_dir, SALES, SCORING, ITEMS)
    got = reconciled_forecast(sales, scoring, items).cache()
    assert got.count() == scoring.count() and got.where("item_cnt_month < 0 or item_cnt_month is null").count() == 0
    last = naive_forecast(sales, scoring).withColumnRenamed("item_cnt_month", "last")
    both = got.join(last, "ID").join(items, "item_id", "left")
    for key in ("shop_id", "item_category_id"):
        for r in both.groupBy(key).agg(F.sum("item_cnt_month").alias("sum"), F.sum("last").alias("total")).collect():
            assert abs(r["sum"] - r["total"]) <= 1e-6 * r["total"]


def test_each_request_keeps_its_share(spark):
    sales = lines(
        spark, (32, 1, 1, 1, 1.0, 3.0), (33, 1, 1, 1, 1.0, 1.0), (33, 1, 1, 2, 1.0, 4.0), (33, 1, 2, 1, 1.0, 5.0), (32, 1, 2, 3, 1.0, 7.0), (9, 1, 1, 3, 1.0, 9.0)
    )
    items = spark.createDataFrame([(1, "a", 5), (2, "b", 5)], SCHEMAS[ITEMS])
    asked = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 3), (5, 1, 3), (6, 9, 9)], SCHEMAS[SCORING])
    got = {r[0]: r[3] for r in rows(reconciled_forecast(sales, asked, items))}
    # Shop 1 sold 5 last month; its two items are known with 4 and 4 units. Item 3 sold nothing last month.
    assert {k: round(v, 5) for k, v in got.items()} == {1: 2.5, 2: 2.5, 3: 5.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert {r[3] for r in rows(reconciled_forecast(sales.limit(0), asked, items))} == {0.0}


def test_titles_match_within_two_errors(spark):
    rng = random.Random(4)
    made = lambda n: "".join(rng.choices("abя ", k=n))
    known = [(k, made(rng.randint(0, 9))) for k in range(150)]
    typed = [(k, made(rng.randint(0, 9))) for k in range(150)] + [(900, None)]
    frame = lambda name, data: spark.createDataFrame(data, f"{name} long, title string")
    pairs = frame("typed_id", typed).crossJoin(frame("item_id", known).withColumnRenamed("title", "known"))
    near = pairs.withColumn("d", F.levenshtein("title", "known")).where("d <= 2")
    expected = near.groupBy("typed_id").agg(F.min(F.struct("d", "item_id")).alias("m")).select("typed_id", "m.item_id", "m.d")
    assert rows(match_titles(frame("typed_id", typed), frame("item_id", known))) == rows(expected)


def test_title_parts_are_never_gathered_in_one_place(spark):
    titles = spark.range(50).selectExpr("id as item_id", "concat('title ', id) as title")
    matched = match_titles(titles.withColumnRenamed("item_id", "typed_id"), titles)
    assert matched.count() == 50
    assert "Broadcast" not in matched._jdf.queryExecution().executedPlan().toString()
