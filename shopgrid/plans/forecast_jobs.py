"""Forecasting jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.contract import ITEM, LAST_HISTORY_PERIOD, PERIOD, SCORING_PERIOD, SHOP, TARGET
from shopgrid.operators import forecast as M
from shopgrid.sources.tables import ITEMS, SALES, SCORING, read_table
from shopgrid.storage import new_run_dir, stored


def forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each scoring request in the month after history, from a stored, reloaded model."""
    sales = read_table(spark, tables_dir, SALES)
    items = read_table(spark, tables_dir, ITEMS)
    model, tables = M.train_model(sales, items, LAST_HISTORY_PERIOD)
    model_path = posixpath.join(new_run_dir(spark, "forecast_next_month"), "model")
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    requests = read_table(spark, tables_dir, SCORING).select(
        "ID", SHOP, ITEM, F.lit(SCORING_PERIOD).cast("int").alias(PERIOD)
    )
    scored = M.predict(reloaded, M.with_features(requests, tables))
    return scored.select("ID", F.coalesce("prediction", F.lit(0.0)).alias(TARGET))


def forecast_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains without the last history month, predicts its panel cells, compares with last month.

    One stored roll-up and one set of feature tables serve both sides: the training rows cover
    periods before the held-out month, and every feature of a month comes from earlier months.
    """
    sales = read_table(spark, tables_dir, SALES)
    items = read_table(spark, tables_dir, ITEMS)
    holdout = LAST_HISTORY_PERIOD
    totals = stored(M.clipped_totals(sales.where(F.col(PERIOD) <= holdout)), "monthly-totals")
    tables = M.feature_tables(totals, items)
    model = M.fit_periods(totals, tables, holdout - 1)
    scored = M.predict(model, M.training_rows(totals, tables, holdout, holdout))
    return scored.agg(
        F.count("*").alias("cells"),
        M.rmse("label", "prediction").alias("rmse_model"),
        M.rmse("label", "lag1").alias("rmse_naive"),
    )


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows: every panel cell of the training months with its target and lag features."""
    sales = read_table(spark, tables_dir, SALES)
    items = read_table(spark, tables_dir, ITEMS)
    history = sales.where(F.col(PERIOD) <= LAST_HISTORY_PERIOD)
    totals = stored(M.clipped_totals(history), "monthly-totals")
    rows = M.training_rows(totals, M.feature_tables(totals, items), M.FIRST_TRAIN_PERIOD, LAST_HISTORY_PERIOD)
    return rows.select(PERIOD, SHOP, ITEM, "label", *M.FEATURES)
