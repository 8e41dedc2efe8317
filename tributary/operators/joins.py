"""Joins: equi-joins on names, positions or computed keys, size hints, semi,
anti, containment and co-group.

Size hints never broadcast blindly: ``join_with_tiny`` broadcasts only when
the hinted side is measured below the broadcast threshold, and otherwise
leaves the choice to adaptive execution.
"""

from __future__ import annotations

import inspect
import re

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.grouped import apply_to_groups, joined

Key = str | int | Column


def _key(df: DataFrame, key: Key) -> Column:
    if isinstance(key, Column):
        return key
    name = df.columns[key] if isinstance(key, int) else key
    return df[name]


def _condition(left: DataFrame, right: DataFrame, left_keys: Sequence[Key], right_keys: Sequence[Key]) -> Column:
    if len(left_keys) != len(right_keys) or not left_keys:
        raise ValueError("join needs the same positive number of keys on both sides")
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = _key(left, lk) == _key(right, rk)
        cond = term if cond is None else cond & term
    return cond


def join(left: DataFrame, right: DataFrame, left_keys: Sequence[Key], right_keys: Sequence[Key]) -> DataFrame:
    """Inner equi-join yielding ``(left, right)`` struct pairs. Null keys never match."""
    l, r = left.alias("l"), right.alias("r")
    cond = _condition(l, r, left_keys, right_keys)
    return l.join(r, cond, "inner").select(
        F.struct(*[l[c] for c in left.columns]).alias("left"),
        F.struct(*[r[c] for c in right.columns]).alias("right"),
    )


def join_using(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[Key],
    right_keys: Sequence[Key],
    fn: Callable[[DataFrame, DataFrame], Sequence[Column]],
) -> DataFrame:
    """One computed row per matching pair; ``fn`` gets the aliased sides."""
    l, r = left.alias("l"), right.alias("r")
    return l.join(r, _condition(l, r, left_keys, right_keys), "inner").select(*fn(l, r))


def join_project(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[Key],
    right_keys: Sequence[Key],
    fields: Sequence[tuple[str, int | str | None]],
) -> DataFrame:
    """Output fields from either side in call order: ``("first", f)`` or
    ``("second", f)``; a field of ``None`` selects that whole side."""
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, _condition(l, r, left_keys, right_keys), "inner")
    cols = []
    for i, (side, field) in enumerate(fields):
        frame, src = (l, left) if side == "first" else (r, right)
        if field is None:
            cols.extend(frame[c].alias(f"{side}_{c}") for c in src.columns)
        else:
            name = src.columns[field] if isinstance(field, int) else field
            cols.append(frame[name].alias(f"{side}_{name}"))
    return joined.select(*cols)


def measured_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, in bytes.

    The estimate is an upper bound for scans, filters, projections and
    aggregates. Plans that can multiply rows (joins, generators) count as too
    large to measure.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if re.search(r"\b(Join|Generate|Expand)\b", plan.toString()):
        return 1 << 62
    try:
        return int(str(plan.stats().sizeInBytes()))
    except ValueError:  # joins multiply estimates, up to more digits than Python reads as a number
        return 2**62


def broadcast_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(value).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """The frame with a broadcast hint when its measured size is under the threshold."""
    return F.broadcast(df) if 0 <= measured_bytes(df) <= broadcast_threshold(df) else df


def join_with_tiny(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Join hinting that ``right`` is small: broadcast it if it measures small."""
    return join(left, broadcast_if_small(right), left_keys, right_keys)


def join_with_huge(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Join hinting that ``right`` is large: broadcast ``left`` if it measures small."""
    return join(broadcast_if_small(left), right, left_keys, right_keys)


def self_join(
    df: DataFrame, keys: Sequence[str], extra: Callable[[Callable[[str], Column], Callable[[str], Column]], Column]
) -> DataFrame:
    """Equi-join of a frame with itself plus a residual condition.

    ``extra(a, b)`` receives two accessors that name a column of the left and
    of the right copy, e.g. ``lambda a, b: a("x") < b("x")``.
    """
    left, right = df.alias("a"), df.alias("b")

    def a(c: str) -> Column:
        return F.col(f"a.{c}")

    def b(c: str) -> Column:
        return F.col(f"b.{c}")

    cond = None
    for k in keys:
        term = a(k) == b(k)
        cond = term if cond is None else cond & term
    cond = cond & extra(a, b)
    return left.join(right, cond, "inner").select(
        F.struct(*[a(c).alias(c) for c in df.columns]).alias("left"),
        F.struct(*[b(c).alias(c) for c in df.columns]).alias("right"),
    )


def _distinct_keys(right: DataFrame, right_keys: Sequence[Key]) -> tuple[DataFrame, list[str]]:
    """The right side reduced to its distinct join keys.

    A semi or anti join only asks whether a key exists, so duplicates on the
    right are dropped first; the map-side partial aggregate collapses a hot
    key to one row per task before the shuffle.
    """
    names = [f"_key{i}" for i in range(len(right_keys))]
    keys = right.select(*[_key(right, k).alias(n) for k, n in zip(right_keys, names)]).distinct()
    return keys, names


def semi_join(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Left rows that have a match, each once."""
    keys, names = _distinct_keys(right, right_keys)
    return left.join(keys, _condition(left, keys, left_keys, names), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, left_keys, right_keys) -> DataFrame:
    """Left rows without a match; repeated left rows stay repeated."""
    keys, names = _distinct_keys(right, right_keys)
    return left.join(keys, _condition(left, keys, left_keys, names), "left_anti")


def cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product of ``(left, right)`` pairs.

    The output has |left| x |right| rows; use it only where one side has a
    known small bound, as the hints below make explicit.
    """
    l, r = left.alias("l"), right.alias("r")
    return l.crossJoin(r).select(
        F.struct(*[l[c] for c in left.columns]).alias("left"),
        F.struct(*[r[c] for c in right.columns]).alias("right"),
    )


def cross_with_tiny(left: DataFrame, right: DataFrame) -> DataFrame:
    return cross(left, broadcast_if_small(right))


def cross_with_huge(left: DataFrame, right: DataFrame) -> DataFrame:
    return cross(broadcast_if_small(left), right)


def cross_using(left: DataFrame, right: DataFrame, fn: Callable[[DataFrame, DataFrame], Sequence[Column]]) -> DataFrame:
    l, r = left.alias("l"), right.alias("r")
    return l.crossJoin(r).select(*fn(l, r))


def containment_join(
    sets: DataFrame, baskets: DataFrame, set_col: str = "items", basket_key: str = "basket_id", item_col: str = "item"
) -> DataFrame:
    """Pairs ``(set, basket)`` where the basket holds every item of the set.

    Sets are indexed by their rarest item, so a basket meets only sets it may
    hold. Those pairs are then checked item by item against the (basket, item)
    rows, and qualify when all distinct items match. No basket is ever gathered
    whole, so a huge one spreads over many tasks. ``baskets`` is long: one
    ``(basket_id, item)`` row per item; repeats do not matter. A repeated set
    counts once; an empty set, or one with a null, is in no basket.
    """
    held = baskets.select(F.col(basket_key).alias("_basket"), F.col(item_col).alias("_item")).where("_item is not null").distinct()
    members = sets.select(F.col(set_col).alias("_set")).distinct().select("_set", F.explode(F.array_distinct("_set")).alias("_item"))
    known = members.join(held.groupBy("_item").count(), "_item", "left")
    index = known.groupBy("_set").agg(F.min_by("_item", F.struct(F.coalesce("count", F.lit(0)), "_item")).alias("_item"))
    possible = index.join(held, "_item").select("_set", "_basket", F.explode(F.array_distinct("_set")).alias("_item"))
    found = possible.join(held, ["_basket", "_item"]).groupBy("_set", "_basket").agg(F.count(F.lit(1)).alias("_hits"))
    whole = F.col("_hits") == F.size(F.array_distinct("_set"))
    return found.where(whole).select(F.col("_set").alias(set_col), F.col("_basket").alias(basket_key))


def co_group(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_aggs: Sequence[Column],
    right_aggs: Sequence[Column],
) -> DataFrame:
    """One row per key found on either side, with aggregates of both groups.

    Both sides are reduced per key first (partial aggregates on the map side)
    and then aligned with a full outer join; a side without the key has null
    aggregates. Null keys are grouped on each side and paired null-safely.
    """
    names = [f"key{i}" for i in range(len(left_keys))]
    lg = left.groupBy(*[F.col(k).alias(n) for k, n in zip(left_keys, names)]).agg(*left_aggs)
    rg = right.groupBy(*[F.col(k).alias(n) for k, n in zip(right_keys, names)]).agg(*right_aggs)
    l, r = lg.alias("l"), rg.alias("r")
    cond = None
    for n in names:
        term = l[n].eqNullSafe(r[n])
        cond = term if cond is None else cond & term
    joined = l.join(r, cond, "full_outer")
    keys = [F.coalesce(l[n], r[n]).alias(n) for n in names]
    rest = [l[c] for c in lg.columns if c not in names] + [r[c] for c in rg.columns if c not in names]
    return joined.select(*keys, *rest)


def co_group_apply(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Arbitrary pandas code over the two groups of each key; a side without
    the key arrives as an empty frame. Each group is held in memory, so reduce
    each side per key with native aggregates first when a key can be large."""
    with_key = len(inspect.signature(fn).parameters) > 2

    def both(key: tuple, parts: Iterator[list[pd.DataFrame]]) -> list[pd.DataFrame]:
        groups = [joined(frames) for frames in zip(*parts, strict=True)]
        return [fn(key, *groups) if with_key else fn(*groups)]

    return apply_to_groups([left, right], keys, both, schema)
