"""Element-wise transforms: map, flat map, filter, project, per-partition map.

Each takes column expressions first; Python callables are the fallback and
run vectorized through Arrow (see ``tributary.operators.udfs``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Exactly one output row per input row, with the given output columns."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def flat_map(df: DataFrame, generator: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Zero or more rows per input row from an array (of structs) column.

    Arrays of structs become one column per struct field (``inline``);
    arrays of scalars become a ``value`` column (``explode``).
    """
    gen_type = df.select(generator.alias("_g")).schema["_g"].dataType
    if isinstance(gen_type, T.ArrayType) and isinstance(gen_type.elementType, T.StructType):
        return df.select(*keep, F.inline(generator))
    return df.select(*keep, F.explode(generator).alias("value"))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which the condition is true (null counts as false)."""
    return df.where(condition)


def project(df: DataFrame, *fields: int | str) -> DataFrame:
    """Pick, reorder or repeat fields by position or by name."""
    cols = []
    for i, f in enumerate(fields):
        name = df.columns[f] if isinstance(f, int) else f
        cols.append(F.col(name).alias(name if fields.count(f) == 1 else f"{name}_{i}"))
    return df.select(*cols)


def map_partition(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType | str,
) -> DataFrame:
    """One call per partition over Arrow batches, emitting any number of rows."""
    return df.mapInPandas(fn, schema)
