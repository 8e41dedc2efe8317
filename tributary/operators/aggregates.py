"""Grouping and aggregation.

Native aggregates (sum, min, max, count, max over a struct) are combined on
the map side before any shuffle, so a hot key costs one partial row per map
task. Python reducers are the fallback and are organised in two phases (per
partition, then per key) wherever the reducer allows it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce as _fold

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.grouped import apply_to_groups, joined
from tributary.operators.ordering import zip_with_index

SUM, MIN, MAX = "sum", "min", "max"
_AGGS = {SUM: F.sum, MIN: F.min, MAX: F.max}


def group_by(df: DataFrame, *keys: str | int | Column):
    """Group on names, positions or computed key expressions."""
    cols = [df.columns[k] if isinstance(k, int) else k for k in keys]
    return df.groupBy(*cols)


def aggregate(
    df: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[tuple[str, str]],
    carry_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Several sum/min/max aggregates per group in one pass.

    Each ``(function, field)`` gets its own column ``<function>_<field>``.
    Other columns are carried from a single row of the group: the first
    under ``carry_order`` when given (via ``min_by`` over a struct), any row
    otherwise.
    """
    agg_cols = [_AGGS[fn](field).alias(f"{fn}_{field}") for fn, field in aggs]
    key_names = {k for k in keys if isinstance(k, str)}
    carried = [c for c in df.columns if c not in key_names and c not in {f for _, f in aggs}]
    if carried:
        row = F.struct(*carried)
        if carry_order:
            agg_cols.append(F.min_by(row, F.struct(*carry_order)).alias("_carried"))
        else:
            agg_cols.append(F.first(row).alias("_carried"))
    grouped = df.groupBy(*keys).agg(*agg_cols) if keys else df.agg(*agg_cols)
    if carried:
        grouped = grouped.select("*", *[F.col(f"_carried.{c}").alias(c) for c in carried]).drop("_carried")
    return grouped


def global_aggregate(df: DataFrame, aggs: Sequence[tuple[str, str]]) -> DataFrame:
    """The same aggregates over the whole frame; empty input gives no row."""
    cols = [_AGGS[fn](field).alias(f"{fn}_{field}") for fn, field in aggs]
    return df.agg(F.count(F.lit(1)).alias("_n"), *cols).where(F.col("_n") > 0).drop("_n")


def count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def distinct_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key: any row, or the first under ``order``."""
    if not order:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def max_by(df: DataFrame, field: str, ties: Sequence[Column] = ()) -> DataFrame:
    """The whole row with the largest ``field`` (ties broken by ``ties``); empty input gives no row."""
    return df.orderBy(F.desc(field), *ties).limit(1)


def collect_chunks(df: DataFrame, key: str, value: str, size: int = 1000) -> DataFrame:
    """``<key>, chunk, <value>s``: the sorted values of every key, in lists of ``size`` numbered from 0.

    The rows get one total order, so the values of a key spread over tasks
    however many they are, and no list grows with its key.
    """
    placed = zip_with_index(df.select(key, value), "_at", [F.col(key), F.col(value)])
    first = placed.groupBy(F.col(key).alias("_key")).agg(F.min("_at").alias("_first"))
    chunk = F.floor((F.col("_at") - F.col("_first")) / size)
    numbered = placed.join(first, F.col(key).eqNullSafe(F.col("_key"))).withColumn("chunk", chunk)
    return numbered.groupBy(key, "chunk").agg(F.array_sort(F.collect_list(value)).alias(f"{value}s"))


def group_reduce(
    df: DataFrame, keys: Sequence[str], fn: Callable[[dict, dict], dict], schema: T.StructType | str, held_groups: int = 100_000
) -> DataFrame:
    """Fold each group pairwise with a Python reducer ``fn(a, b) -> row``.

    Two phases, like a combiner: every task first folds its own rows per key,
    then the partial rows are shuffled by key and folded again as they arrive.
    A task that holds ``held_groups`` keys passes their partial rows on and
    starts anew, so memory does not grow with the number of keys, and a key
    with a third of the data is shuffled as a few rows per task.
    """
    key_list = list(keys)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = tuple(None if pd.isna(row[c]) else row[c] for c in key_list)
                acc[k] = fn(acc[k], row) if k in acc else row
                if len(acc) >= held_groups:
                    yield pd.DataFrame(list(acc.values()), columns=pdf.columns)
                    acc = {}
        if acc:
            yield pd.DataFrame(list(acc.values()), columns=pdf.columns)

    def per_group(_key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folded = None
        for pdf in batches:
            folded = _fold(fn, pdf.to_dict("records") if folded is None else [folded, *pdf.to_dict("records")])
        yield pd.DataFrame([folded], columns=pdf.columns)

    return df.mapInPandas(per_task, schema).groupBy(*key_list).applyInPandas(per_group, schema)


def global_reduce(df: DataFrame, fn: Callable[[dict, dict], dict], schema: T.StructType | str) -> DataFrame:
    """Fold the whole frame; empty input gives no row.

    Each partition folds its rows; the per-partition results (one row each)
    are then folded by a single small task.
    """

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        columns = None
        for pdf in batches:
            columns = pdf.columns
            for row in pdf.to_dict("records"):
                acc = row if acc is None else fn(acc, row)
        if acc is not None:
            yield pd.DataFrame([acc], columns=columns)

    partial = df.mapInPandas(per_partition, schema)
    return partial.repartition(1).mapInPandas(per_partition, schema)


def reduce_group(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Run ``fn`` over each whole group (a pandas frame), emitting any rows.

    With ``combine`` (the reducer is combinable), each Arrow batch is
    first reduced with ``combine``, group by group, so only partial
    results are shuffled. A ``fn`` typed as
    ``(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]``
    receives each group as a stream of Arrow batches and never holds it
    whole; a ``fn`` taking one frame holds its group in memory. Either may
    take the key first. Small groups share batches on their way to Python and back.
    """
    source = df
    if combine is not None:
        key_list = list(keys)

        def pre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                parts = [combine(g) for _, g in pdf.groupby(key_list, sort=False, dropna=False)]
                if parts:
                    yield pd.concat(parts, ignore_index=True)

        source = df.mapInPandas(pre, df.schema)
    signature = inspect.signature(fn)
    streams, with_key = "Iterator" in str(signature.return_annotation), len(signature.parameters) > 1

    def whole(key: tuple, parts: Iterator[list[pd.DataFrame]]) -> Iterable[pd.DataFrame]:
        frames = (part[0] for part in parts)
        group = frames if streams else joined(list(frames))
        result = fn(key, group) if with_key else fn(group)
        return result if streams else [result]

    return apply_to_groups([source], keys, whole, schema)


def reduce_group_all(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    fan_in: int = 1024,
) -> DataFrame:
    """The whole frame as one group; without ``combine`` it is one task by definition.

    With ``combine``, every task reduces its rows to one partial result as it
    reads, ``fan_in`` such results are merged at a time, and only the merged
    ones meet in the last task. So no task holds more than ``fan_in`` results
    for up to ``fan_in`` squared tasks.
    """

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            if len(pdf):
                held = combine(pdf if held is None else pd.concat([held, combine(pdf)], ignore_index=True))
        if held is not None:
            yield held

    def merged_group(_key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from merged(pdf[names] for pdf in batches)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [pdf for pdf in batches if len(pdf)]
        if frames:
            yield fn(pd.concat(frames, ignore_index=True))

    source, names = df, df.columns
    if combine is not None:
        parts = df.mapInPandas(merged, df.schema).withColumn("_group", F.floor(F.spark_partition_id() / fan_in))
        source = parts.groupBy("_group").applyInPandas(merged_group, df.schema)
    return source.repartition(1).mapInPandas(final, schema)
