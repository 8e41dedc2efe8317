"""Python callables as Spark functions, for logic that column expressions
cannot state. All of them move data in Arrow batches; none runs per row
through pickled tuples.

* ``scalar``: one value per row (``pandas_udf`` over Series).
* ``table``: any number of rows per input row (a Python UDTF).
* ``aggregate``: one value per group (grouped-aggregate ``pandas_udf``).
* ``aggregate_in_parts``: the same from partial results that are merged, for groups of any size.
* ``co_group``: see ``tributary.operators.joins.co_group_apply``.
* ``with_context``: per-task setup, side data and the partition number.
* ``with_side_tables``: small named tables that the function reads in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import checkpoint_root


def scalar(fn: Callable[..., pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A vectorized scalar function: ``fn`` maps pandas Series to a Series."""
    return F.pandas_udf(fn, return_type)


def table(handler: type, return_type: T.StructType | str):
    """A table function: ``handler.eval(*values)`` yields output tuples.

    Use with ``df.lateralJoin(fn(F.col("x").outer()))`` to apply it per row.
    """
    return F.udtf(handler, returnType=return_type)


def aggregate(fn: Callable[..., object], return_type: T.DataType | str) -> Callable[..., Column]:
    """A grouped aggregate: ``fn`` maps the group's Series to one value.

    The group is materialized in one task; prefer built-in aggregates for
    groups without a size bound. ``fn`` without type hints is treated as a
    grouped aggregate too.
    """
    if getattr(fn, "__annotations__", None):
        return F.pandas_udf(fn, return_type)
    import warnings

    from pyspark.sql.pandas.functions import PandasUDFType

    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FutureWarning)
        warnings.simplefilter("ignore", UserWarning)
        return F.pandas_udf(fn, return_type, PandasUDFType.GROUPED_AGG)


def aggregate_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    partial: Callable[[pd.DataFrame], dict],
    merge: Callable[[pd.DataFrame], dict],
    schema: T.StructType | str,
    held_groups: int = 100_000,
) -> DataFrame:
    """One row per group: the keys and the state that ``partial`` and ``merge`` return.

    ``partial`` sees a group's rows of one Arrow batch, ``merge`` some of its
    states. Tasks merge as they read and pass on what they hold beyond
    ``held_groups`` groups, so a hot group is shuffled as a few states per task.
    """
    names = list(keys)

    def by_group(rows: pd.DataFrame, fn: Callable[[pd.DataFrame], dict]) -> pd.DataFrame:
        found = [dict(zip(names, key, strict=True)) | fn(g) for key, g in rows.groupby(names, sort=False, dropna=False)]
        return pd.DataFrame(found).astype(dict.fromkeys(names, object))  # as Spark hands keys over

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            if len(batch):
                new = by_group(batch, partial)
                held = by_group(pd.concat([held, new], ignore_index=True), merge) if len(held) else new
            if len(held) > held_groups:
                yield held
                held = pd.DataFrame()
        if len(held):
            yield held

    return df.mapInPandas(fold, schema).groupBy(*names).applyInPandas(lambda states: by_group(states, merge), schema)


def with_context(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[pd.DataFrame, object, int], pd.DataFrame],
    schema: T.StructType | str,
    side: object | None = None,
) -> DataFrame:
    """Run ``fn(batch, state, partition)`` over each partition's batches.

    ``setup()`` runs once per task; ``side`` (any picklable value) is shipped
    once per executor as a broadcast variable and handed to ``setup`` through
    the state as ``(state, side)`` when given.
    """
    shared = df.sparkSession.sparkContext.broadcast(side) if side is not None else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        if shared is not None:
            state = (state, shared.value)
        partition = TaskContext.get().partitionId()
        for batch in batches:
            yield fn(batch, state, partition)

    return df.mapInPandas(run, schema)


def arrow_bytes(df: DataFrame) -> int:
    """The size of the rows of ``df`` in memory, measured in the tasks that hold them."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([sum(b.nbytes for b in batches)], pa.int64())], ["bytes"])

    return df.mapInArrow(measure, "bytes long").agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]


def with_side_tables(
    df: DataFrame,
    sides: Mapping[str, DataFrame],
    fn: Callable[[pd.DataFrame, Mapping[str, pd.DataFrame]], pd.DataFrame],
    schema: T.StructType | str,
    most_bytes: int = 64 << 20,
) -> DataFrame:
    """Run ``fn(batch, tables)`` over the batches of ``df``; ``tables`` has every side table whole, by its name.

    Side tables are computed once, measured, and then sent once to each
    executor. If together they take more than ``most_bytes``, nothing is
    collected and a ``ValueError`` names their sizes: such tables belong in a join.
    """
    checkpoint_root(df.sparkSession)
    held = {name: side.checkpoint(eager=True) for name, side in sides.items()}
    sizes = {name: arrow_bytes(side) for name, side in held.items()}
    if sum(sizes.values()) > most_bytes:
        raise ValueError(f"side tables take {sizes} bytes, more than {most_bytes} together; join them instead")
    shared = df.sparkSession.sparkContext.broadcast({name: side.toPandas() for name, side in held.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch, shared.value)

    return df.mapInPandas(run, schema)
