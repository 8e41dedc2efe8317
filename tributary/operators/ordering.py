"""Sorting, ranking and limits.

A total order is never obtained by funnelling data into one partition:
``orderBy`` range-partitions and stays distributed, and a top-k is planned as
``TakeOrderedAndProject`` (a per-partition top-k, then a merge of k rows each)
or, per group, as a window group limit applied before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASCENDING = "ascending"
DESCENDING = "descending"
NONE = "none"
ANY = "any"


def _ordered(field: str | Column, order: str = ASCENDING) -> Column:
    col = F.col(field) if isinstance(field, str) else field
    return col.desc() if order == DESCENDING else col.asc()


def first(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order`` when one is given."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    The limit runs as a distributed top-k; numbering happens on the k
    surviving rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_top_k(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered from 1.

    ``row_number`` with a ``<= k`` filter is planned with a window group
    limit on both sides of the shuffle, so a huge group sends at most k rows
    per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def group_first(df: DataFrame, keys: Sequence[str | Column], n: int) -> DataFrame:
    """Any ``n`` rows of every group (the group keys serve as the order)."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return group_top_k(df, key_cols, key_cols, n, "_pos").drop("_pos")


def sort_group(
    df: DataFrame, keys: Sequence[str], fields: Sequence[tuple[str, str]], num_partitions: int | None = None
) -> DataFrame:
    """Rows clustered by group and ordered inside each group.

    Equal keys land in one partition; inside a partition rows are sorted by
    the keys, then by each ``(field, order)``. Orders ``none`` and ``any``
    leave that field's direction free.
    """
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    within = [F.col(k).asc() for k in keys] + [
        _ordered(f, o) for f, o in fields if o in (ASCENDING, DESCENDING)
    ]
    return parts.sortWithinPartitions(*within)


def sort_partition(df: DataFrame, field: str, order: str = ASCENDING) -> DataFrame:
    """Sort inside each partition, leaving the partitioning as it is."""
    return df.sortWithinPartitions(_ordered(field, order))


def global_sort(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """A total order across partitions, by range partitioning."""
    return df.orderBy(*[_ordered(f, o) for f, o in fields])


def zip_with_index(df: DataFrame, index_col: str = "id", order: Sequence[Column] | None = None) -> DataFrame:
    """Consecutive ids from 0: in partition order, or under ``order``.

    Two passes instead of a window without partitions (which would move
    every row into one task): the data is materialized with a reliable
    checkpoint, rows are counted per partition, and each row's id is its
    partition's offset plus its place in the partition. Only one count per
    partition reaches the offsets table, which is broadcast.
    """
    from tributary.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    if order:
        # A per-row tiebreak lets range partitioning split a long run of equal
        # keys (for example many copies of one row) across partitions.
        source = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")
    else:
        source = df
    tagged = (
        source.withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, F.col("_offset") + local)
        .drop("_part", "_mono", "_offset")
    )
