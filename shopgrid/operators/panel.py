"""Monthly roll-up, the active-entity grid and the dense month x shop x item panel.

The panel has one row per (period, shop, item) where the shop and the item each have at least
one sales line in that period, including cells that sold nothing. Its size is the sum over
periods of active shops times active items, which is far larger than its inputs, so the grid is
built with an explicit plan: the per-period shop side is broadcast when a size check allows and
the item side is spread over enough tasks for the expected output; beyond the broadcast limit both
sides are hashed into blocks and joined block against block. Monthly totals (and any other
per-cell measures) reach the grid through a union with the same hash partitioning, so the grid is
aggregated where it is generated and never crosses the network.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.contract import (
    CELL_KEYS,
    ITEM,
    PERIOD,
    PRICE,
    SCORING_PERIOD,
    SHOP,
    TARGET,
    TARGET_RANGE,
    UNITS,
)
from shopgrid.functions.columns import clip, masked, missing, sum_present
from shopgrid.operators.joins import broadcast_if_small
from shopgrid.storage import materialize

# The shop side of the grid is broadcast while it has at most this many (period, shop) rows.
GRID_BROADCAST_ROWS = 1_000_000
# Grid rows one task is expected to generate.
GRID_ROWS_PER_TASK = 2_000_000


def filter_period(sales: DataFrame, first: int, last: int | None = None, period: str = PERIOD) -> DataFrame:
    """Rows whose period lies in [first, last]; a null period is dropped.

    The predicate is on a stored column, so it reaches the Parquet scan as a pushed filter and,
    on a table partitioned by period, prunes partitions.
    """
    last = first if last is None else last
    return sales.where(F.col(period).between(first, last))


def derive_revenue(sales: DataFrame, price: str = PRICE, units: str = UNITS, name: str = "revenue") -> DataFrame:
    """Adds price x units per line; null when either factor is null or NaN."""
    return sales.withColumn(name, masked(price) * masked(units))


def with_keys(df: DataFrame, keys: tuple[str, ...] = CELL_KEYS) -> DataFrame:
    """Rows whose key columns are all non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def monthly_rollup(
    sales: DataFrame, keys: tuple[str, ...] = CELL_KEYS, units: str = UNITS, name: str = TARGET
) -> DataFrame:
    """Sum of daily units per (period, shop, item); null keys dropped, 0 when no unit is present.

    A partial aggregate runs before the shuffle, so a hot shop or item is combined map-side and
    only one row per key and task crosses the network.
    """
    return with_keys(sales.select(*keys, units), keys).groupBy(*keys).agg(sum_present(units).alias(name))


def active_sides(
    df: DataFrame, period: str = PERIOD, shop: str = SHOP, item: str = ITEM
) -> tuple[DataFrame, DataFrame]:
    """Distinct (period, shop) and (period, item) of rows whose three keys are all present."""
    keyed = with_keys(df.select(period, shop, item), (period, shop, item))
    return keyed.select(period, shop).distinct(), keyed.select(period, item).distinct()


def active_entities(sales: DataFrame, period: str = PERIOD, shop: str = SHOP, item: str = ITEM) -> DataFrame:
    """One row per (period, entity, entity_id): the shops and the items with a line in the period."""
    base = sales.where(F.col(period).isNotNull())
    shops = base.where(F.col(shop).isNotNull()).select(
        period, F.lit("shop").alias("entity"), F.col(shop).cast("bigint").alias("entity_id")
    )
    items = base.where(F.col(item).isNotNull()).select(
        period, F.lit("item").alias("entity"), F.col(item).cast("bigint").alias("entity_id")
    )
    return shops.unionByName(items).distinct()


def grid_size_by_period(sales: DataFrame, period: str = PERIOD, shop: str = SHOP, item: str = ITEM) -> DataFrame:
    """Active shops, active items, grid rows and sold cells per period, without building the grid."""
    cells = sales.select(period, shop, item).where(F.col(period).isNotNull()).distinct()
    return (
        cells.groupBy(period)
        .agg(
            F.count_distinct(shop).alias("active_shops"),
            F.count_distinct(item).alias("active_items"),
            F.count_if(F.col(shop).isNotNull() & F.col(item).isNotNull()).alias("sold_cells"),
        )
        .withColumn("grid_rows", F.col("active_shops") * F.col("active_items"))
        .select(period, "active_shops", "active_items", "grid_rows", "sold_cells")
    )


def approx_grid_size(
    sales: DataFrame, period: str = PERIOD, shop: str = SHOP, item: str = ITEM, lg_k: int = 16
) -> DataFrame:
    """Sketch estimates of active shops, items and grid rows per period, in one pass.

    Each task keeps one HyperLogLog sketch (Apache DataSketches, ``2**lg_k`` buckets, about
    0.4% standard error at the default) per period and column, so memory does not grow with the
    number of distinct ids the way an exact distinct count does. Small sets stay in the sketch's
    list mode, which keeps each id's coupon and is practically exact.
    """
    return (
        sales.where(F.col(period).isNotNull())
        .groupBy(period)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(shop, lg_k)).cast("double").alias("approx_shops"),
            F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).cast("double").alias("approx_items"),
        )
        .withColumn("approx_grid_rows", F.col("approx_shops") * F.col("approx_items"))
    )


@dataclass(frozen=True)
class GridPlan:
    """Sizes measured before building the grid, and the strategy chosen from them."""

    shop_rows: int
    grid_rows: int
    tasks: int
    broadcast_shops: bool


def plan_grid(
    shops: DataFrame,
    items: DataFrame,
    period: str = PERIOD,
    broadcast_rows: int = GRID_BROADCAST_ROWS,
    rows_per_task: int = GRID_ROWS_PER_TASK,
) -> GridPlan:
    """Count both sides per period (one small aggregate, one row per period to the driver)."""
    per_period = (
        shops.groupBy(period)
        .agg(F.count("*").alias("s"))
        .join(items.groupBy(period).agg(F.count("*").alias("i")), period)
        .agg(F.sum("s").alias("s"), F.sum(F.col("s") * F.col("i")).alias("g"))
        .collect()[0]
    )
    shop_rows = int(per_period["s"] or 0)
    grid_rows = int(per_period["g"] or 0)
    # At least one task per core, more when the grid is large.
    floor = shops.sparkSession.sparkContext.defaultParallelism
    tasks = max(floor, math.ceil(grid_rows / rows_per_task))
    return GridPlan(shop_rows, grid_rows, tasks, shop_rows <= broadcast_rows)


def _grid_plan(cells: DataFrame, period: str, shop: str, item: str, broadcast_rows: int, rows_per_task: int):
    shops, items = active_sides(cells, period, shop, item)
    return shops, items, plan_grid(shops, items, period, broadcast_rows, rows_per_task)


def _blocked_grid(shops: DataFrame, items: DataFrame, tasks: int, period: str, shop: str, item: str) -> DataFrame:
    """Both sides hashed into blocks and repeated once per block of the other side.

    Columns other than the keys ride along with their side.
    """
    shop_blocks = max(1, math.isqrt(tasks))
    item_blocks = max(1, math.ceil(tasks / shop_blocks))
    shop_side = shops.withColumn("_sb", F.pmod(F.xxhash64(shop), F.lit(shop_blocks))).withColumn(
        "_ib", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1)))
    )
    item_side = items.withColumn("_ib", F.pmod(F.xxhash64(item), F.lit(item_blocks))).withColumn(
        "_sb", F.explode(F.sequence(F.lit(0), F.lit(shop_blocks - 1)))
    )
    extra = [c for c in shops.columns if c not in (period, shop)] + [c for c in items.columns if c not in (period, item)]
    return item_side.join(shop_side, [period, "_sb", "_ib"]).select(period, shop, item, *extra)


def period_grid(
    cells: DataFrame,
    period: str = PERIOD,
    shop: str = SHOP,
    item: str = ITEM,
    broadcast_rows: int = GRID_BROADCAST_ROWS,
    rows_per_task: int = GRID_ROWS_PER_TASK,
) -> DataFrame:
    """Every active shop paired with every active item, period by period.

    An equi-join on the period, never a global product: an item unsold in a period has no
    cell in it. Joining on the period alone would send a whole period to one task, so:

    * while the (period, shop) side is within ``broadcast_rows`` it is broadcast and the item side
      is hash-partitioned into enough tasks that each generates about ``rows_per_task`` rows;
    * beyond that both sides are hashed into blocks, each side is repeated once per block of the
      other, and the join runs on (period, shop block, item block), so every task gets one block
      pair of one period.
    """
    shops, items, plan = _grid_plan(cells, period, shop, item, broadcast_rows, rows_per_task)
    if plan.broadcast_shops:
        spread = items.repartition(plan.tasks, period, item)
        return spread.join(F.broadcast(shops), period).select(period, shop, item)
    return _blocked_grid(shops, items, plan.tasks, period, shop, item)


def grid_with_measures(
    sizing: DataFrame,
    measures: list[DataFrame],
    shop_lookups: list[tuple[DataFrame, list[str]]] = (),
    item_lookups: list[tuple[DataFrame, list[str]]] = (),
    period: str = PERIOD,
    shop: str = SHOP,
    item: str = ITEM,
    broadcast_rows: int = GRID_BROADCAST_ROWS,
    rows_per_task: int = GRID_ROWS_PER_TASK,
) -> DataFrame:
    """The period grid of ``sizing`` with cell measures and side attributes attached.

    ``measures`` are tables keyed by (period, shop, item) with unique keys; their columns are
    null for cells they have no row for, and their rows outside the grid are dropped.
    ``shop_lookups`` and ``item_lookups`` are (table, join columns) pairs left-joined in order to
    the grid's (period, shop) and (period, item) sides before the grid is generated, so no lookup
    runs at grid size.

    With a broadcast shop side, the generated grid and every measure table are hash-partitioned
    on (period, item) into the same number of tasks and combined by a union and a grouping on the
    cell. The grouping's clustering is already satisfied, so the grid, the largest data set of the
    job, is aggregated in the task that generated it and never shuffled. Beyond the broadcast
    limit the block grid is left-joined to each measure table.
    """
    shops, items, plan = _grid_plan(sizing, period, shop, item, broadcast_rows, rows_per_task)
    for table, on in shop_lookups:
        shops = shops.join(broadcast_if_small(table), on, "left")
    for table, on in item_lookups:
        items = items.join(table, on, "left")
    keys = [period, shop, item]
    if not plan.broadcast_shops:
        grid = _blocked_grid(shops, items, plan.tasks, period, shop, item)
        for table in measures:
            grid = grid.join(table, keys, "left")
        return grid
    attributes = [c for c in shops.columns if c not in keys] + [c for c in items.columns if c not in keys]
    types = {f.name: f.dataType for f in [*shops.schema.fields, *items.schema.fields]}
    for table in measures:
        types.update({f.name: f.dataType for f in table.schema.fields if f.name not in keys})
    values = attributes + [c for table in measures for c in table.columns if c not in keys]

    def nulls_except(present: list[str]) -> list:
        return [F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in values]

    grid = (
        items.repartition(plan.tasks, period, item)
        .join(F.broadcast(shops), period)
        .select(*keys, F.lit(True).alias("_cell"), *nulls_except(attributes))
    )
    parts = [grid] + [
        table.repartition(plan.tasks, period, item).select(
            *keys, F.lit(None).cast("boolean").alias("_cell"), *nulls_except(table.columns)
        )
        for table in measures
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    # Every value of a cell comes from exactly one input row, so max picks it and skips the nulls.
    return (
        combined.groupBy(*keys)
        .agg(F.max("_cell").alias("_cell"), *[F.max(c).alias(c) for c in values])
        .where(F.col("_cell"))
        .drop("_cell")
    )


def grid_with_totals(
    totals: DataFrame,
    measures: tuple[str, ...] = (TARGET,),
    period: str = PERIOD,
    shop: str = SHOP,
    item: str = ITEM,
    broadcast_rows: int = GRID_BROADCAST_ROWS,
    rows_per_task: int = GRID_ROWS_PER_TASK,
    shop_attributes: DataFrame | None = None,
    item_attributes: DataFrame | None = None,
) -> DataFrame:
    """The period grid of ``totals`` (one row per sold cell) with their measures; null where unsold.

    ``shop_attributes`` (keyed by shop) and ``item_attributes`` (keyed by item) are looked up on
    the grid's sides before it is generated; keys are expected to be unique in them.
    """
    keys = [period, shop, item]
    return grid_with_measures(
        totals,
        [totals.select(*keys, *measures)],
        [(shop_attributes, [shop])] if shop_attributes is not None else [],
        [(item_attributes, [item])] if item_attributes is not None else [],
        period,
        shop,
        item,
        broadcast_rows,
        rows_per_task,
    )


def attach_target(grid: DataFrame, totals: DataFrame, keys: tuple[str, ...] = CELL_KEYS) -> DataFrame:
    """Left join of the monthly totals onto the grid; cells without sales get a null target."""
    return grid.join(totals, list(keys), "left")


def fill_missing(df: DataFrame, columns: tuple[str, ...] = (TARGET,), value: float = 0.0) -> DataFrame:
    """Replace null and NaN by ``value`` in the given measure columns only."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.when(missing(c, dtypes[c]), F.lit(value)).otherwise(F.col(c)) for c in columns}
    )


def clip_target(
    df: DataFrame, column: str = TARGET, lower: float = TARGET_RANGE[0], upper: float = TARGET_RANGE[1]
) -> DataFrame:
    """Clamp a monthly measure into [lower, upper], after summing; missing stays missing."""
    return df.withColumn(column, clip(column, lower, upper))


def cells_with_totals(sales: DataFrame) -> DataFrame:
    """Grid cells with their unclipped monthly units; null for cells without lines.

    The monthly totals are stored once: they feed the grid sizing job, both grid sides and the
    target, so the sales lines are read and shuffled exactly once.
    """
    totals = materialize(monthly_rollup(sales))
    return grid_with_totals(totals)


def dense_monthly_panel(sales: DataFrame, clip_range: tuple[float, float] | None = TARGET_RANGE) -> DataFrame:
    """Grid cells with their monthly units, 0 for unsold cells, clipped after summing."""
    panel = fill_missing(cells_with_totals(sales))
    if clip_range is not None:
        panel = clip_target(panel, TARGET, *clip_range)
    return panel.select(PERIOD, SHOP, ITEM, TARGET)


def tag_period(df: DataFrame, period_value: int = SCORING_PERIOD, period: str = PERIOD) -> DataFrame:
    """Stamps every row with ``period_value``, by default the period after history."""
    return df.withColumn(period, F.lit(period_value).cast("int"))


def scoring_rows(scoring: DataFrame, period_value: int = SCORING_PERIOD, fill: float = 0.0) -> DataFrame:
    """Scoring pairs as panel rows: the forecast period, shop, item and a ``fill`` target; no id."""
    return scoring.select(
        F.lit(period_value).cast("int").alias(PERIOD),
        F.col(SHOP).cast("bigint").alias(SHOP),
        F.col(ITEM).cast("bigint").alias(ITEM),
        F.lit(fill).cast("double").alias(TARGET),
    )


def append_scoring_rows(
    panel: DataFrame, scoring: DataFrame, period_value: int = SCORING_PERIOD, fill: float = 0.0
) -> DataFrame:
    """Scoring pairs stamped with the forecast period and a 0 target, appended by column name.

    The request id is dropped; pairs, shops and items unseen in history are appended all the same.
    """
    return panel.unionByName(scoring_rows(scoring, period_value, fill), allowMissingColumns=True)


def sort_panel(panel: DataFrame, keys: tuple[str, ...] = CELL_KEYS) -> DataFrame:
    """Ascending order on the keys, nulls last: a range shuffle, so only on request."""
    return panel.orderBy(*[F.asc_nulls_last(k) for k in keys])


def rename_columns(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Renames columns by an old -> new mapping; fails on an absent old name or a clash."""
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise KeyError(f"columns not in table: {absent}")
    kept = [c for c in df.columns if c not in names]
    clash = [n for n in names.values() if n in kept]
    if clash:
        raise ValueError(f"new names already used: {clash}")
    return df.withColumnsRenamed(names)


def select_features(df: DataFrame, names: list[str]) -> DataFrame:
    """Ordered projection that fails on an absent name."""
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise KeyError(f"columns not in table: {absent}")
    return df.select(*names)
