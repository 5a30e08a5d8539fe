"""shopgrid: monthly sales panels for retail forecasting, built as Spark DataFrame plans.

The package turns a raw daily sales feed, a set of (shop, item) pairs to forecast and three
dimension tables into a validated, dense month x shop x item panel with encoded keys.

Subpackages
-----------
functions  Column expressions shared by every operator (missing-value masks, clipping, name rules).
sources    Table loading and the delimited-text reader.
operators  DataFrame -> DataFrame building blocks: profiling, validation, roll-ups, the period
           grid, dimension lookups, encodings, reports and the forecasting model.
plans      Whole jobs over a folder of tables: one function per job, taking (spark, tables_dir).
streaming  Structured Streaming versions of the roll-up, deduplication and validation jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
