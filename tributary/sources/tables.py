"""Named Parquet tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Projection and filters written on the result reach the Parquet scan, so
    callers select only the columns they need and let Catalyst prune the rest.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
