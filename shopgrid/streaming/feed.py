"""The sales feed as a stream, and the stored tables the streaming jobs keep."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopgrid.sources.tables import SALES_SCHEMA


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines arriving as Parquet files: ``source`` names a folder, or one file or a glob.

    Each new file is read once; the stream's checkpoint remembers which files were taken, so a
    restarted query continues where it stopped.
    """
    reader = spark.readStream.schema(SALES_SCHEMA)
    folder, name = posixpath.split(source)
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        # The file source takes a plain path as its partition root, which must be a folder; a
        # one-name glob selects the same file with its folder as the root.
        source = posixpath.join(folder, "{" + name + "}")
        reader = reader.option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(query: StreamingQuery) -> None:
    """Waits until a query started with the available-now trigger has taken all input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
