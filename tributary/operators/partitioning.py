"""Set union and data placement: hash partitioning, rebalancing, parallelism."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate two frames of one schema; duplicates are kept."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        raise ValueError("union needs frames with the same column names and types")
    return a.unionByName(b)


def partition_by_hash(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Put equal keys in one partition."""
    if not keys:
        raise ValueError("partition_by_hash needs at least one key")
    return df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)


def rebalance(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over partitions, removing skew.

    Without a number, the partitions get the session's advisory size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so there are more of
    them where there is more data.
    """
    return df.repartition(num_partitions) if num_partitions else df.hint("rebalance")


def partitions_for(df: DataFrame, rows_per_partition: int) -> int:
    """How many partitions hold the rows of ``df`` at ``rows_per_partition`` each (at least one)."""
    return max(1, -(-df.count() // rows_per_partition))


def set_parallelism(df: DataFrame, n: int) -> DataFrame:
    """Use ``n`` partitions: merge without a shuffle when reducing, shuffle when growing."""
    current = df.rdd.getNumPartitions()
    return df.coalesce(n) if n <= current else df.repartition(n)


def count_per_partition(df: DataFrame) -> DataFrame:
    """``(partition, count)`` for every partition, empty ones included.

    The counts come from one aggregation; empty partitions, which produce no
    group, are filled in from the partition numbers.
    """
    n = df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    all_parts = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return all_parts.join(counts, "partition", "left").select(
        "partition", F.coalesce("count", F.lit(0)).alias("count")
    )
