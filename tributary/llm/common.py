"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a work table in the shared checkpoint folder and read it back.

    What follows reads the table instead of repeating the work, also after an
    executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_places(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``row``: where each row stands in the Parquet files of ``df``.

    Spark reads files in any order, but a table written in order keeps it in its
    file names and rows. A frame that is not read straight from files is saved first.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if not plan.getClass().getSimpleName().startswith("LogicalRelation"):
        df = saved(df, "ordered")
    return df.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls in the fold kept out of training (null ids: never)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def running_start(df: DataFrame, group: str, size: str, order: Sequence[str], rows_per_task: int = 500_000) -> DataFrame:
    """Add ``run_start``: the total ``size`` of the rows before this one in its group.

    The order within a group is by hash bucket, then ``order``. A group of any
    size is spread over buckets: sizes are summed per bucket, the few bucket
    totals are accumulated, and each bucket numbers its own rows.
    """
    buckets = max(1, -(-df.count() // rows_per_task) * 8)
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    totals = rows.groupBy(group, "_bucket").agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(offsets, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn("run_start", F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_inside", "_group", "_at", "_offset")
    )
