"""A weighted sample of the training panel: every sold cell, and a share of the unsold ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrid.contract import CELL_KEYS, TARGET
from shopgrid.operators.panel import clip_target, period_grid

UNSOLD_SHARE = 0.05
HASH_STEPS = 1 << 32


def falls_in_sample(keys: tuple[str, ...], share: float, seed: int = 0) -> Column:
    """True for ``share`` of all keys, by their hash: the same keys on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(HASH_STEPS)) < F.lit(int(share * HASH_STEPS))


def sampled_cells(totals: DataFrame, unsold_share: float = UNSOLD_SHARE) -> DataFrame:
    """Panel cells with ``weight``: sold ones with 1, sampled unsold ones with the inverse of their share.

    ``totals`` has one row per sold cell. The hash test is part of the join that pairs shops with items,
    so a pair that fails it never becomes a row: what is moved and stored follows the sample's size.
    """
    pairs = period_grid(totals).where(falls_in_sample(CELL_KEYS, unsold_share))
    unsold = pairs.join(totals, list(CELL_KEYS), "left_anti").withColumns(
        {TARGET: F.lit(0.0), "weight": F.lit(1 / unsold_share)}
    )
    sold = clip_target(totals).withColumn("weight", F.lit(1.0))
    return sold.select(*CELL_KEYS, TARGET, "weight").unionByName(unsold.select(*CELL_KEYS, TARGET, "weight"))
