"""Jobs that follow sales through time, against plain or exhaustive versions on small made-up lines."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from shopgrid.contract import PRICE, SHOP, UNITS
from shopgrid.operators import drift, prices
from shopgrid.operators.panel import dense_monthly_panel, monthly_rollup, period_grid
from shopgrid.operators.returns import match_returns
from shopgrid.operators.sampling import sampled_cells
from tests.test_demand import NAN, lines, rows


def some_lines(seed, n, months=3, shops=4, items=5, late=70):
    rng = random.Random(seed)
    units = [1.0, 1.0, 2.0, 30.0, -1.0, -2.0, None, NAN, 0.0]
    price = [5.0, 6.5, NAN, None, -1.0]
    return [
        (rng.randrange(months), rng.randint(1, 28), rng.randrange(shops), rng.randrange(items), rng.choice(price), rng.choice(units), rng.choice([0, 0, 0, late * rng.random()]))
        for _ in range(n)
    ]


def test_a_cell_stays_in_the_sample_whatever_else_is_sold(spark):
    diagonal = lambda n: spark.createDataFrame([(0, k, k, 1.0) for k in range(n)], "date_block_num int, shop_id long, item_id long, item_cnt_month double")
    small, large = (sampled_cells(diagonal(n), 0.2).where("weight > 1") for n in (30, 60))
    inside = large.where("shop_id < 30 and item_id < 30")
    assert rows(small) == rows(inside) and small.count() > 100
    assert sampled_cells(diagonal(5), 1.0).count() == period_grid(diagonal(5)).count()


def test_drift_is_near_the_exact_gap(spark):
    rng = random.Random(2)
    price = lambda scale: rng.choice([NAN, None, 5.0, round(rng.lognormvariate(3, 1) * scale, 2)])
    past = [(0, 1, shop, 1, price(1), float(rng.choice([1, 1, 1, 2, -1]))) for shop in (1, 2) for _ in range(3000)]
    new = [(1, 1, shop, 1, price(shop), 1.0) for shop in (1, 2, 3) for _ in range(300)]
    halves = [drift.summarize_values(lines(spark, *past[k::2]), SHOP, (PRICE, UNITS)) for k in (0, 1)]
    got = drift.value_drift(lines(spark, *new), drift.merge_summaries(*halves), SHOP, (PRICE, UNITS)).collect()
    assert {(r.shop_id, r.column_name) for r in got} == {(s, c) for s in (1, 2) for c in (PRICE, UNITS)}
    for r in got:
        at = 4 if r.column_name == PRICE else 5
        old, fresh = ([v[at] for v in part if v[2] == r.shop_id and v[at] is not None and v[at] == v[at]] for part in (past, new))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        assert (r.past_values, r.new_values) == (len(old), len(fresh))
        assert abs(r.gap - max(abs(share(old, x) - share(fresh, x)) for x in {*old, *fresh})) < 0.01


def test_returns_take_the_last_free_sale(spark):
    sales = lines(spark, *some_lines(3, 600, months=2, shops=2, items=2))
    order = lambda r: (r.sale_date, r.recorded_at, r.item_cnt_day < 0)
    free, expected = defaultdict(list), Counter()

    def by_price(r):
        value = (0, 0) if r.item_price is None else (2, 0) if r.item_price != r.item_price else (1, r.item_price)
        return value if r.item_cnt_day > 0 else (-value[0], -value[1])

    shown = lambda price: str(price)
    for r in sorted((r for r in sales.collect() if r.item_cnt_day and r.item_cnt_day == r.item_cnt_day), key=lambda r: (*order(r), by_price(r))):
        sold = free[r.shop_id, r.item_id, abs(r.item_cnt_day)]
        if r.item_cnt_day > 0:
            sold.append((r.sale_date, shown(r.item_price)))
        else:
            expected[(r.shop_id, r.item_id, r.item_cnt_day, r.sale_date, shown(r.item_price), *(sold.pop() if sold else (None, "None")))] += 1
    got = Counter((r.shop_id, r.item_id, r.units, r.returned_on, shown(r.returned_price), r.sold_on, shown(r.sold_price)) for r in match_returns(sales).collect())
    assert got == expected and any(key[5] is None for key in got)


def test_prices_known_when_a_month_begins(spark):
    sales = lines(
        spark, (0, 5, 1, 1, 10.0, 1.0), (0, 9, 1, 1, 11.0, 1.0, 40), (1, 1, 1, 1, 12.0, 1.0), (1, 1, 2, 1, NAN, 1.0),
        (2, 1, 1, 1, None, 1.0), (2, 1, 2, 1, -1.0, 1.0), (2, 1, 2, 2, 3.0, 1.0),
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in prices.panel_prices(sales).collect()}
    nothing = (None, None, None)
    assert got == {
        (0, 1, 1): nothing, (1, 1, 1): (10.0, dt.date(2021, 1, 5), "pair"), (1, 2, 1): (10.0, dt.date(2021, 1, 5), "item"),
        (2, 1, 1): (12.0, dt.date(2021, 2, 1), "pair"), (2, 2, 1): (12.0, dt.date(2021, 2, 1), "item"), (2, 1, 2): nothing, (2, 2, 2): nothing,
    }


def _runs_by_trying_all(series):
    middle = lambda values: sorted(values)[(len(values) - 1) // 2]
    options = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(series)), k) for k in range(len(series))):
        runs = list(itertools.pairwise([0, *cuts, len(series)]))
        cost = sum(5 * abs(v - middle(series[a:b])) for a, b in runs for v in series[a:b]) + len(runs) * middle(series)
        options.append((cost, len(runs), cuts, [(a, b - 1, middle(series[a:b])) for a, b in runs]))
    return min(options)[3]


@pytest.mark.parametrize("seed", range(60))
def test_price_runs_are_the_cheapest(seed):
    rng = random.Random(seed)
    series = [rng.choice([100, 100, 120, 150, 7]) for _ in range(rng.randint(1, 9))]
    assert prices.price_runs(series) == _runs_by_trying_all(series)


def test_price_periods_skip_months_without_a_price(spark):
    sales = lines(
        spark, *[(m, 1, 1, 1, 10.0, 1.0) for m in (0, 1, 5)], (5, 2, 1, 1, 10.004, 1.0), (6, 1, 1, 1, 90.0, 1.0), (7, 1, 1, 1, 90.0, 1.0),
        (3, 1, 1, 1, NAN, 1.0), (0, 1, 1, 2, None, 1.0),
    )
    assert rows(prices.price_periods(sales)) == [(1, 0, 5, 3, 10.0), (1, 6, 7, 2, 90.0)]
