"""Pandas functions over whole groups, with many groups in one batch.

Handing groups to Python one by one costs far more than most functions do, once
there are millions of small ones. Here the rows come sorted by group in batches
of the usual size, are cut into groups there, and leave in larger frames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pandas gives these another type where a value is null, which must not reach the other groups of a batch.
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _with_nulls(values: pd.Series, null: np.ndarray) -> pd.Series:
    values = values.astype(object if values.dtype == bool else float)
    values[null] = None
    return values


def _together(frames: Iterable[pd.DataFrame], rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """The frames joined to larger ones, as long as their columns have equal types."""
    held, kind, size = [], None, 0
    for frame in frames:
        if not len(frame):
            continue
        own = (tuple(frame.columns), tuple(frame.dtypes))
        if held and (own != kind or size >= rows):
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
        held.append(frame)
        kind, size = own, size + len(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def apply_to_groups(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    fn: Callable[[tuple, Iterator[list[pd.DataFrame]]], Iterable[pd.DataFrame]],
    schema: T.StructType | str,
) -> DataFrame:
    """``fn(key, parts)`` for every key found in any of ``sides``.

    Each part holds one frame for each side, which may be empty. A group that
    lies in several batches comes in several parts, so it is never held whole here.
    """
    key_names = [f"_key{n}" for n in range(len(keys))]
    columns = [side.columns for side in sides]
    names = [[f"_{i}_{n}" for n in range(len(c))] for i, c in enumerate(columns)]
    tagged = [
        side.select(*[F.col(k) for k in keys], "*").toDF(*key_names, *own).withColumn("_side", F.lit(i))
        for i, (side, own) in enumerate(zip(sides, names, strict=True))
    ]
    # Python work counts here, not bytes: a fixed number keeps Spark from joining partitions that look small.
    tasks = int(sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).repartition(tasks, *key_names)
    whole = {f.name: f.dataType for f in rows.schema if isinstance(f.dataType, _WHOLE) and f.name != "_side"}
    place = F.row_number().over(Window.partitionBy(*key_names).orderBy("_side"))
    filled = {c: F.coalesce(c, F.lit(0).cast(kind)) for c, kind in whole.items()}
    sorted_rows = rows.withColumn("_first", place == 1).select(
        "_side", "_first", *[filled.get(c, F.col(c)).alias(c) for c in rows.columns if c != "_side"],
        *[F.col(c).isNull().alias(f"{c}_null") for c in whole],
    )

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, tuple, list[pd.DataFrame]]]:
        number = 0
        for pdf in batches:
            if not len(pdf):
                continue
            first, side = pdf["_first"].to_numpy(bool), pdf["_side"].to_numpy()
            null = {c: pdf[f"{c}_null"].to_numpy(bool) for c in whole}
            key_values = [pdf[k].array for k in key_names]
            frames = [pdf[own].set_axis(c, axis=1) for own, c in zip(names, columns, strict=True)]
            # By side, the columns in which this batch has nulls of that side.
            gaps = [[(n, null[c]) for n, c in enumerate(own) if c in null and null[c][side == i].any()] for i, own in enumerate(names)]
            starts = np.union1d([0], np.flatnonzero(first)).astype(int)
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(pdf)], strict=True):
                number += bool(first[a])
                key = tuple(float("nan") if k in null and null[k][a] else v[a] for k, v in zip(key_names, key_values, strict=True))
                cuts = [a, b] if len(names) == 1 else (a + np.searchsorted(side[a:b], range(len(names) + 1))).tolist()
                part = []
                for i, frame in enumerate(frames):
                    low, high = cuts[i], cuts[i + 1]
                    piece = frame.iloc[low:high].reset_index(drop=True)
                    for n, gap in gaps[i]:
                        if gap[low:high].any():
                            piece.isetitem(n, _with_nulls(piece.iloc[:, n], gap[low:high]))
                    part.append(piece)
                yield number, key, part

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def results() -> Iterator[pd.DataFrame]:
            for _, group in groupby(parts(batches), key=lambda p: p[0]):
                _, key, part = next(group)
                yield from fn(key, chain([part], (more for _, _, more in group)))

        yield from _together(results())

    return sorted_rows.mapInPandas(run, schema)


def joined(frames: Sequence[pd.DataFrame]) -> pd.DataFrame:
    """The parts of a group as one frame."""
    filled = [f for f in frames if len(f)] or frames[:1]
    return filled[0] if len(filled) == 1 else pd.concat(filled, ignore_index=True)
