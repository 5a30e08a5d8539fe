"""Forecasts that add up to the expected totals of each shop and each category."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.contract import ITEM, LAST_HISTORY_PERIOD, PERIOD, SHOP, TARGET
from shopgrid.operators.joins import broadcast_if_small
from shopgrid.operators.panel import clip_target, filter_period, monthly_rollup

CATEGORY = "item_category_id"
MONTHS = 12
TOLERANCE = 1e-6
MAX_ROUNDS = 1_000_000
# Pairs of shop and category; their sums are scaled in memory, whatever the number of items or requests.
MAX_PAIRS = 10_000_000


def _scale(rows: np.ndarray, columns: np.ndarray, base: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Multiplies a matrix's rows and columns in turn until they add up to those of ``target``.

    The matrices are lists of cells (row, column, value). A row or column without base stays 0.
    """
    wanted_rows, wanted_columns = np.bincount(rows, target), np.bincount(columns, target)

    def fitted(values: np.ndarray, keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        sums = np.bincount(keys, values, len(wanted))
        return values * np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)[keys]

    def reached(values: np.ndarray) -> bool:
        pairs = ((rows, wanted_rows), (columns, wanted_columns))
        return all(
            np.all((np.abs(np.bincount(keys, values, len(wanted)) - wanted) <= TOLERANCE / 10 * wanted) | (np.bincount(keys, base, len(wanted)) == 0))
            for keys, wanted in pairs
        )

    values = base
    for done in range(MAX_ROUNDS):
        values = fitted(fitted(values, rows, wanted_rows), columns, wanted_columns)
        if done % 10 == 0 and reached(values):
            return values
    raise ValueError("the totals of shops and categories can't be met together")


def reconciled_forecast(
    sales: DataFrame, scoring: DataFrame, items: DataFrame, last_period: int = LAST_HISTORY_PERIOD, months: int = MONTHS
) -> DataFrame:
    """One forecast per request, so that they add up to last month's units of each shop and category.

    It starts from the pair's mean over the last ``months``, and multiplies the requests of a shop, then of a
    category, by one factor until all totals are met. All requests of one shop and category
    share their factor, so the factors come from the sums per shop and category alone. Items without
    a category form one of their own.
    """
    spark = sales.sparkSession
    totals = clip_target(monthly_rollup(filter_period(sales, last_period - months + 1, last_period)))
    known = totals.groupBy(SHOP, ITEM).agg(
        (F.sum(TARGET) / months).alias("base"), F.sum(F.when(F.col(PERIOD) == last_period, F.col(TARGET))).alias("last")
    )
    requests = (
        scoring.select("ID", SHOP, ITEM)
        .join(known, [SHOP, ITEM], "left")
        .join(broadcast_if_small(items.select(ITEM, CATEGORY)), ITEM, "left")
        .fillna(0.0, ["base", "last"])
    )
    sums = requests.groupBy(SHOP, CATEGORY).agg(F.sum("base").alias("base"), F.sum("last").alias("last"))
    pairs = sums.where("base > 0").limit(MAX_PAIRS + 1).toPandas()
    if len(pairs) > MAX_PAIRS:
        raise ValueError(f"more than {MAX_PAIRS} pairs of shop and category")
    factors = []
    if len(pairs):
        # A missing category or shop is a group like any other.
        rows, columns = (pairs[key].astype("Int64").factorize(use_na_sentinel=False)[0] for key in (SHOP, CATEGORY))
        base = pairs["base"].to_numpy()
        factor = _scale(rows, columns, base, pairs["last"].to_numpy()) / base
        ids = (pairs[key].astype("Int64").astype(object).where(pairs[key].notna(), None) for key in (SHOP, CATEGORY))
        factors = list(zip(*ids, factor.tolist()))
    found = F.broadcast(spark.createDataFrame(factors, "shop long, category int, factor double"))
    same = F.col(SHOP).eqNullSafe(F.col("shop")) & F.col(CATEGORY).eqNullSafe(F.col("category"))
    scaled = F.coalesce(F.col("base") * F.col("factor"), F.lit(0.0)).alias(TARGET)
    return requests.join(found, same, "left").select("ID", SHOP, ITEM, scaled)
