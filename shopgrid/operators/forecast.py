"""Next-month unit forecasts from the monthly panel.

Features of a cell (period p, shop, item) use only periods before p:

* the pair's clipped units in p-1, p-2 and p-3 (0 when it sold nothing);
* the item's units, selling shops and lines across all shops in p-1;
* the shop's units and sold items in p-1, and its category's units per item in p-1;
* how long ago the item first sold (-1 when it never sold before p);
* how many of the three lag months the history covers, as the first months have none before them;
* derived ratios and indicators: the item's units per selling shop,
  the shop's units per sold item, whether the item is new, whether the pair sold in p-1.

Every feature table is an aggregate of the sparse monthly totals keyed by the period it is used
in. For panel rows, item-level features are looked up on the grid's (period, item) side and
shop-level ones on its (period, shop) side before the grid is generated, and the pair lags and
the target are attached to the cells by the grid's co-partitioned union, so building the
rows shuffles nothing of panel size. Scoring requests, which are few, take the same
features by plain joins.

The model is a Spark ML linear regression solved by normal equations, which need only the sums of
the feature cross-products over all panel cells. Every feature belongs to the item, the shop or the
pair, and those of the pair are 0 unless it sold lately. So the sums over the dense panel follow
exactly from its two sides and the cells with recent sales, and training generates no grid. The
estimator itself gets a few weighted rows with the same means and covariances, as it would read
its rows several times. Tree ensembles tried on the hold-out month had about 5% lower error but
took ten times as long and many passes over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.contract import ITEM, PERIOD, SHOP, TARGET_RANGE, UNITS
from shopgrid.functions.columns import clip, masked
from shopgrid.operators.joins import broadcast_if_small, tasks_for
from shopgrid.operators.panel import active_sides, grid_with_measures, with_keys
from shopgrid.storage import stored

LAGS = (1, 2, 3)
FEATURES = [
    "lag1",
    "lag2",
    "lag3",
    "item_units_lag1",
    "item_shops_lag1",
    "item_lines_lag1",
    "shop_units_lag1",
    "shop_items_lag1",
    "category_units_per_item_lag1",
    "item_age",
    "months_before",
    "item_mean_lag1",
    "shop_mean_lag1",
    "new_item",
    "sold_lag1",
    "lag1_squared",
]
SHOP_FEATURES = ("shop_units_lag1", "shop_items_lag1", "shop_mean_lag1")
PAIR_FEATURES = ("lag1", "lag2", "lag3", "sold_lag1", "lag1_squared")
ITEM_FEATURES = tuple(f for f in FEATURES if f not in SHOP_FEATURES + PAIR_FEATURES)
FIRST_TRAIN_PERIOD = 0


def clipped_totals(sales: DataFrame) -> DataFrame:
    """Clipped monthly units per (period, shop, item), with the lines behind them."""
    cells = with_keys(sales.select(PERIOD, SHOP, ITEM, UNITS)).groupBy(PERIOD, SHOP, ITEM)
    return cells.agg(
        clip(F.coalesce(F.sum(masked(UNITS)), F.lit(0.0)), *TARGET_RANGE).alias("units"),
        F.count("*").alias("lines"),
    )


def _shifted(df: DataFrame, by: int | Column) -> DataFrame:
    return df.withColumn(PERIOD, F.col(PERIOD) + by)


def _later_uses(totals: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    """Each total once for every period that uses it, ``_lag`` months later."""
    later = F.explode(F.array(*[F.lit(k) for k in lags])).alias("_lag")
    return totals.select(PERIOD, SHOP, ITEM, "units", later).withColumn(PERIOD, F.col(PERIOD) + F.col("_lag"))


def _units_by_lag(uses: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    """One row per cell with the pair's units of ``k`` months before as ``lag<k>``."""
    units = [F.sum(F.when(F.col("_lag") == k, F.col("units"))).alias(f"lag{k}") for k in lags]
    return uses.groupBy(PERIOD, SHOP, ITEM).agg(*units)


def feature_tables(totals: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The lag aggregates keyed by the period in which they are used."""
    pair = _units_by_lag(_later_uses(totals, LAGS), LAGS)
    item = _shifted(
        totals.groupBy(PERIOD, ITEM).agg(
            F.sum("units").alias("item_units_lag1"),
            F.count("*").alias("item_shops_lag1"),
            F.sum("lines").alias("item_lines_lag1"),
        ),
        1,
    )
    shop = _shifted(
        totals.groupBy(PERIOD, SHOP).agg(
            F.sum("units").alias("shop_units_lag1"), F.count("*").alias("shop_items_lag1")
        ),
        1,
    )
    catalog = broadcast_if_small(items.select(ITEM, "item_category_id"))
    category = _shifted(
        totals.groupBy(PERIOD, ITEM)
        .agg(F.sum("units").alias("u"))
        .join(catalog, ITEM, "left")
        .groupBy(PERIOD, "item_category_id")
        .agg((F.sum("u") / F.count("*")).alias("category_units_per_item_lag1")),
        1,
    )
    item_first = totals.groupBy(ITEM).agg(F.min(PERIOD).alias("_item_first"))
    return {
        "pair": pair,
        "item": item,
        "shop": shop,
        "category": category,
        "catalog": catalog,
        "item_first": item_first,
    }


def _age(first: str) -> Column:
    return F.when(F.col(first) < F.col(PERIOD), F.col(PERIOD) - F.col(first)).otherwise(F.lit(-1))


def _finish(rows: DataFrame) -> DataFrame:
    """Absent history becomes 0 (or -1 for the age); the derived features are added."""
    out = rows.withColumn("item_age", _age("_item_first"))
    base = [f for f in FEATURES if f in out.columns]
    out = out.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in base})
    derived = {
        "months_before": F.least(F.col(PERIOD), F.lit(len(LAGS))).cast("double"),
        "item_mean_lag1": _ratio("item_units_lag1", "item_shops_lag1"),
        "shop_mean_lag1": _ratio("shop_units_lag1", "shop_items_lag1"),
        "new_item": (F.col("item_age") < 0).cast("double"),
        "sold_lag1": (F.col("lag1") > 0).cast("double"),
        "lag1_squared": F.col("lag1") * F.col("lag1"),
    }
    return out.withColumns(derived).drop("_item_first")


def with_features(cells: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Cells (period, shop, item, ...) with every feature, by joins; for small sets of cells."""
    joined = (
        cells.join(tables["pair"], [PERIOD, SHOP, ITEM], "left")
        .join(tables["item"], [PERIOD, ITEM], "left")
        .join(tables["shop"], [PERIOD, SHOP], "left")
        .join(tables["catalog"], ITEM, "left")
        .join(tables["category"], [PERIOD, "item_category_id"], "left")
        .join(tables["item_first"], ITEM, "left")
    )
    return _finish(joined)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def _lookups(tables: dict[str, DataFrame], first: int, last: int) -> tuple[list, list]:
    """Feature tables of the (period, shop) and (period, item) sides, with their join columns."""
    used = {name: table.where(F.col(PERIOD).between(first, last)) for name, table in tables.items() if PERIOD in table.columns}
    of_items = [
        (used["item"], [PERIOD, ITEM]),
        (tables["catalog"], [ITEM]),
        (used["category"], [PERIOD, "item_category_id"]),
        (tables["item_first"], [ITEM]),
    ]
    return [(used["shop"], [PERIOD, SHOP])], of_items


def training_rows(totals: DataFrame, tables: dict[str, DataFrame], first: int, last: int) -> DataFrame:
    """Dense panel cells of periods first..last with their clipped target and every feature.

    Sizing, sides and target come from the totals of the span; the pair lags are restricted to
    the span before they meet the grid.
    """
    span = totals.where(F.col(PERIOD).between(first, last))
    label = span.select(PERIOD, SHOP, ITEM, F.col("units").alias("label"))
    lags = tables["pair"].where(F.col(PERIOD).between(first, last))
    of_shops, of_items = _lookups(tables, first, last)
    rows = grid_with_measures(span, [label, lags], shop_lookups=of_shops, item_lookups=of_items)
    return _finish(rows.withColumn("label", F.coalesce("label", F.lit(0.0))))


def cross_products(rows: DataFrame, period: str | None = None) -> dict[int, np.ndarray]:
    """Sums of the products of every two columns and a leading column of ones, in one pass.

    One matrix for each value of ``period``, a column of few values; by default one for all rows, under 0.
    """
    values = [c for c in rows.columns if c != period]
    size = len(values) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            group, *columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            table = np.column_stack([np.ones(batch.num_rows), *columns])
            for g in np.unique(group).tolist():
                part = table[group == g]
                totals[g] = totals.get(g, 0.0) + part.T @ part
        for g, total in totals.items():
            yield pa.record_batch(
                {"group": pa.repeat(pa.scalar(g, pa.int32()), size * size), "place": pa.array(range(size * size), pa.int32()), "value": pa.array(total.ravel())}
            )

    group = F.lit(0) if period is None else F.col(period)
    grouped = rows.select(group.cast("int").alias("group"), *[F.col(c).cast("double") for c in values])
    sums = grouped.mapInArrow(products, "group int, place int, value double").groupBy("group", "place").agg(F.sum("value").alias("value"))
    totals = {}
    for g, place, value in sums.collect():
        totals.setdefault(g, np.zeros(size * size))[place] = value
    return {g: total.reshape(size, size) for g, total in totals.items()}


def _total(rows: DataFrame) -> np.ndarray:
    """Cross-products of the features and the label over all rows."""
    columns = [*FEATURES, "label"]
    return cross_products(rows.select(*columns)).get(0, np.zeros((len(columns) + 1,) * 2))


def _finished(rows: DataFrame) -> DataFrame:
    """``_finish`` for rows that have the columns of one side of the grid, or of the pairs, alone."""
    absent = [c for c in [*FEATURES, "_item_first"] if c not in rows.columns]
    return _finish(rows.withColumns({c: F.lit(None).cast("double") for c in absent}))


def _pair_products(cells: DataFrame, shops: DataFrame, items: DataFrame) -> dict[tuple[str, str], float]:
    """Sums of the products of every pair feature, and of the label, with every column, over all cells.

    The cells are first summed by item, so that only these sums meet the features of the items.
    """
    of_pair = [*PAIR_FEATURES, "label"]
    within = [(x, y) for n, x in enumerate(of_pair) for y in (*SHOP_FEATURES, *of_pair[n:])]
    by_item = (
        cells.join(broadcast_if_small(shops), [PERIOD, SHOP])
        .groupBy(PERIOD, ITEM)
        .agg(*[F.sum(x).alias(x) for x in of_pair], *[F.sum(F.col(x) * F.col(y)).alias(f"{x}*{y}") for x, y in within])
        .join(items, [PERIOD, ITEM])
    )
    sums = {(x, "ones"): F.sum(x) for x in of_pair}
    sums |= {(x, y): F.sum(f"{x}*{y}") for x, y in within}
    sums |= {(x, y): F.sum(F.col(x) * F.col(y)) for x in of_pair for y in ITEM_FEATURES}
    return dict(zip(sums, by_item.agg(*[s.alias(f"s{n}") for n, s in enumerate(sums.values())]).first()))


def panel_products(totals: DataFrame, tables: dict[str, DataFrame], first: int, last: int) -> np.ndarray:
    """The cross-products over all ``training_rows`` of the same arguments, without their grid.

    In a period every shop meets every item, so products of side features follow from the sums of
    each side. Products with a pair feature or the label are 0 except in cells with a total in the
    same month or the lag months before, and only those cells are built.
    """
    span = totals.where(F.col(PERIOD).between(first, last))
    sides = []
    for side, key, lookups, features in zip(active_sides(span), (SHOP, ITEM), _lookups(tables, first, last), (SHOP_FEATURES, ITEM_FEATURES)):
        for table, on in lookups:
            side = side.join(table, on, "left")
        # One row each, as in the panel, even if the catalog lists an item twice.
        values = [F.max(c).alias(c) for c in side.columns if c not in (PERIOD, key)]
        side = _finished(side.groupBy(PERIOD, key).agg(*values))
        sides.append(stored(side.select(PERIOD, key, *features), "panel-side"))
    shops, items = sides

    lags = (0, *LAGS)
    uses = _later_uses(totals, lags).where(F.col(PERIOD).between(first, last))
    # Dealt by period and item, the rows are grouped by cell and by item without another shuffle.
    dealt = uses.repartition(tasks_for(totals.sparkSession, len(lags) * totals.count()), PERIOD, ITEM)
    cells = _finished(_units_by_lag(dealt, lags)).withColumn("label", F.coalesce("lag0", F.lit(0.0)))
    place = {c: n for n, c in enumerate(["ones", *FEATURES, "label"])}
    total = np.zeros((len(place), len(place)))
    for (x, y), value in _pair_products(cells.select(PERIOD, SHOP, ITEM, *PAIR_FEATURES, "label"), shops, items).items():
        total[place[x], place[y]] = total[place[y], place[x]] = value or 0.0

    of_shop = [place[c] for c in SHOP_FEATURES]
    of_item = [place[c] for c in ("ones", *ITEM_FEATURES)]
    by_item = cross_products(items.select(PERIOD, *ITEM_FEATURES), PERIOD)
    for period, by_shop in cross_products(shops.select(PERIOD, *SHOP_FEATURES), PERIOD).items():
        shop_sums, item_sums = by_shop[0], by_item[period][0]
        between = np.outer(shop_sums[1:], item_sums)
        total[np.ix_(of_item, of_item)] += shop_sums[0] * by_item[period]
        total[np.ix_(of_shop, of_shop)] += item_sums[0] * by_shop[1:, 1:]
        total[np.ix_(of_shop, of_item)] += between
        total[np.ix_(of_item, of_shop)] += between.T
    return total


def condensed(spark: SparkSession, total: np.ndarray) -> DataFrame:
    """A few rows with a ``weight`` that have the total weight, means and covariances behind ``total``.

    Least squares depends on its rows through these alone, so they give the same model as the rows
    whose cross-products ``total`` holds.
    """
    columns = [*FEATURES, "label"]
    count = total[0, 0]
    if not count:
        raise ValueError("no rows to train on")
    means, squares = total[0, 1:] / count, total[1:, 1:] / count
    covariances = squares - np.outer(means, means)
    variances = np.diag(covariances)
    spread = np.sqrt(np.where(variances > 1e-12 * np.diag(squares), variances, 0.0))  # 0 for a constant column
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    sizes, directions = np.linalg.eigh(covariances * np.outer(scale, scale))
    steps = np.sqrt(len(columns) * np.maximum(sizes, 0.0)) * directions * spread[:, None]
    points = np.concatenate([means + steps.T, means - steps.T])
    rows = [(*point, float(count) / len(points)) for point in points.tolist()]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "weight"]))


def fit(train: DataFrame) -> PipelineModel:
    """Least-squares linear model on the feature columns; ``train`` is computed once."""
    return _solved(train.sparkSession, _total(train))


def _solved(spark: SparkSession, total: np.ndarray) -> PipelineModel:
    """The least-squares model of the rows with these cross-products."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", solver="normal")
    return Pipeline(stages=[assembler, regression]).fit(condensed(spark, total))


def predict(model: PipelineModel, cells: DataFrame) -> DataFrame:
    """Adds ``prediction`` clipped into the target range."""
    scored = model.transform(cells)
    lo, hi = TARGET_RANGE
    return scored.withColumn("prediction", F.least(F.greatest(F.col("prediction"), F.lit(lo)), F.lit(hi))).drop(
        "features"
    )


def fit_periods(totals: DataFrame, tables: dict[str, DataFrame], last_train_period: int) -> PipelineModel:
    """Model trained on panel cells of periods FIRST_TRAIN_PERIOD..last_train_period.

    Features only look back, so ``totals`` and ``tables`` may cover later periods too: the
    training rows use neither their labels nor their lines.
    """
    return _solved(totals.sparkSession, panel_products(totals, tables, FIRST_TRAIN_PERIOD, last_train_period))


def train_model(sales: DataFrame, items: DataFrame, last_train_period: int) -> tuple[PipelineModel, dict]:
    """Model trained on panel cells of periods FIRST_TRAIN_PERIOD..last_train_period."""
    history = sales.where(F.col(PERIOD) <= last_train_period)
    totals = stored(clipped_totals(history), "monthly-totals")
    tables = feature_tables(totals, items)
    return fit_periods(totals, tables, last_train_period), tables


def rmse(actual: str, predicted: str) -> Column:
    """Root mean squared error, as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2)))

