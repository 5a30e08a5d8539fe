"""Streaming jobs: results do not depend on batch boundaries, and restarts lose or repeat nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopgrid.operators import panel as P
from shopgrid.operators import validate as V
from shopgrid import storage
from shopgrid.contract import SALES_CONTRACT
from shopgrid.sources.tables import SALES_SCHEMA
from shopgrid.streaming.dedup import start_dedup, start_quarantine, stored_lines
from shopgrid.streaming.feed import run_to_end, sales_stream
from shopgrid.streaming.rollup import current_totals, merge_batch, start_monthly_rollup
from shopgrid.streaming.validation import current_counts, start_validation_counts


def _lines(spark):
    """Lines over three arrival days, with repeats, a re-sent line, a late line and faults."""
    base = dt.datetime(2021, 2, 1)
    rows = []
    for day in range(3):
        at = base + dt.timedelta(days=day)
        rows += [
            (dt.date(2021, 2, 1), 1, 1, 10, 2.0, 1.0, at),
            (dt.date(2021, 2, 1), 1, 1, 10, 2.0, 1.0, at),  # exact repeat
            (dt.date(2021, 2, 2), 1, 2, 11, 3.0, float(day + 1), at),
            (dt.date(2021, 1, 5), 0, 2, 10, 1.0, 4.0, at),  # late line for a closed month
            (dt.date(2021, 2, 3), 1, 3, 12, None, 2.0, at),  # missing price
            (dt.date(2021, 2, 3), 1, -4, 12, 1.0, 2.0, at),  # negative shop
        ]
    rows.append((dt.date(2021, 2, 1), 1, 1, 10, 2.0, 1.0, base + dt.timedelta(days=3)))  # re-sent later
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _write_by_day(lines, folder, days):
    for day in days:
        part = lines.where(F.dayofmonth("recorded_at") == day + 1)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/day{day}")


@pytest.fixture
def feed(spark, tmp_path):
    lines = _lines(spark)
    folder = str(tmp_path / "feed")
    return lines, folder


def _stream(spark, folder):
    return sales_stream(spark, f"{folder}/day*/*.parquet", max_files_per_trigger=1)


def test_rollup_restart_and_batches(spark, feed, tmp_path):
    lines, folder = feed
    table, checkpoint = str(tmp_path / "totals"), str(tmp_path / "ck")
    _write_by_day(lines, folder, [0, 1])
    run_to_end(start_monthly_rollup(_stream(spark, folder), table, checkpoint))
    _write_by_day(lines, folder, [2, 3])
    run_to_end(start_monthly_rollup(_stream(spark, folder), table, checkpoint))
    got = {(r.date_block_num, r.shop_id, r.item_id): r.item_cnt_month for r in current_totals(spark, table).collect()}
    expected = {(r.date_block_num, r.shop_id, r.item_id): r.item_cnt_month for r in P.monthly_rollup(lines).collect()}
    assert got == expected


def test_dedup_restart_writes_no_row_twice(spark, feed, tmp_path):
    lines, folder = feed
    out, checkpoint = str(tmp_path / "distinct"), str(tmp_path / "ck")
    _write_by_day(lines, folder, [0, 1])
    run_to_end(start_dedup(_stream(spark, folder), out, checkpoint))
    run_to_end(start_dedup(_stream(spark, folder), out, checkpoint))
    _write_by_day(lines, folder, [2, 3])
    run_to_end(start_dedup(_stream(spark, folder), out, checkpoint))
    got = stored_lines(spark, out).select(*lines.columns)
    assert got.count() == lines.distinct().count()
    assert got.exceptAll(lines.distinct()).count() == 0


def test_repeats_are_found_in_any_file_order(spark, feed, tmp_path):
    """One file per batch, the latest arrivals first, some files delivered twice, with a restart."""
    lines, folder = feed
    out, counts, checkpoint = str(tmp_path / "distinct"), str(tmp_path / "counts"), str(tmp_path / "ck")
    delivered = None
    for k, day in enumerate([3, 1, 2, 0, 1]):
        part = lines.where(F.dayofmonth("recorded_at") == day + 1)
        part.coalesce(1).write.parquet(f"{folder}/day{k}")
        delivered = part if delivered is None else delivered.unionByName(part)
        run_to_end(start_dedup(_stream(spark, folder), out, f"{checkpoint}/dedup"))
        for query in start_validation_counts(_stream(spark, folder), counts, f"{checkpoint}/counts"):
            run_to_end(query)
    got = stored_lines(spark, out).select(*lines.columns)
    assert got.count() == delivered.distinct().count()
    assert got.exceptAll(delivered.distinct()).count() == 0
    repeats = {r.rule: r.violations for r in current_counts(spark, counts).collect()}["duplicate"]
    assert repeats == delivered.count() - delivered.distinct().count()


def test_quarantine_routes_every_line_once(spark, feed, tmp_path):
    lines, folder = feed
    _write_by_day(lines, folder, [0, 1, 2, 3])
    q, c = str(tmp_path / "q"), str(tmp_path / "c")
    for _ in range(2):
        for query in start_quarantine(_stream(spark, folder), q, c, str(tmp_path / "ck")):
            run_to_end(query)
    quarantined = spark.read.parquet(q)
    assert quarantined.count() == V.quarantine(lines).count()
    assert spark.read.parquet(c).count() + quarantined.count() == lines.count()
    assert {r.reason for r in quarantined.collect()} == {"missing", "non_negative"}


def test_validation_counts_match_batch_report(spark, feed, tmp_path):
    lines, folder = feed
    counts, checkpoint = str(tmp_path / "counts"), str(tmp_path / "ck")
    _write_by_day(lines, folder, [0, 1])
    for query in start_validation_counts(_stream(spark, folder), counts, checkpoint):
        run_to_end(query)
    _write_by_day(lines, folder, [2, 3])
    for query in start_validation_counts(_stream(spark, folder), counts, checkpoint):
        run_to_end(query)
    got = {(r.rule, r.column_name): r.violations for r in current_counts(spark, counts).collect()}
    rules = ("range", "non_negative", "missing", "duplicate")
    expected = {(r.rule, r.column_name): r.violations for r in V.validation_report(lines, SALES_CONTRACT, rules).collect()}
    assert got == expected
    assert got[("duplicate", None)] == 3


def test_replayed_batch_is_not_counted_twice(spark, feed, tmp_path):
    lines, _ = feed
    table = str(tmp_path / "totals")
    first = lines.where(F.dayofmonth("recorded_at") <= 2)
    second = lines.where(F.dayofmonth("recorded_at") > 2)
    merge_batch(first, 0, table)
    merge_batch(second, 1, table)
    merge_batch(second, 1, table)  # the same batch again, as after a restart
    got = {(r.date_block_num, r.shop_id, r.item_id): r.item_cnt_month for r in current_totals(spark, table).collect()}
    expected = {(r.date_block_num, r.shop_id, r.item_id): r.item_cnt_month for r in P.monthly_rollup(lines).collect()}
    assert got == expected


def test_totals_refuse_another_checkpoint(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/daily_sales.parquet").where("date_block_num = 3")
    path = str(tmp_path / "totals")
    merge_batch(sales, 5, path, "first")
    with pytest.raises(ValueError, match="belongs to the stream"):
        merge_batch(sales, 0, path, "second")
    before = sorted(tuple(r) for r in current_totals(spark, path).collect())
    merge_batch(sales, 5, path, "first")
    assert sorted(tuple(r) for r in current_totals(spark, path).collect()) == before


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_WRITE", 100)
    at = dt.datetime(2021, 2, 1)
    lines = spark.createDataFrame([(dt.date(2021, 2, 1), 1, 1, item, 2.0, 1.0, at) for item in range(1000)], SALES_SCHEMA)
    table = str(tmp_path / "totals")
    merge_batch(lines, 0, table)
    sizes = [r["count"] for r in current_totals(spark, table).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 200
