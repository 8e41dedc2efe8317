"""Hard-negative mining: for each positive of an anchor, the best negatives in a window of scores below it.

The upper limits of an anchor's positives split the scores into disjoint
slots. Every block of rows keeps the best negatives of each slot, and so does
every later combination. A window then takes its negatives from its own slot
and those below it, so overlapping windows share one search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import saved


def best_in_slots(scores: np.ndarray, limits: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(row, slot, column, score)`` of the ``k`` best columns in every slot of every row, for columns in order of preference.

    ``limits`` (rows x slots) falls from left to right; slot s holds the scores
    up to ``limits[:, s]`` and above ``limits[:, s + 1]``. The smallest value
    of the type means no score, or no such slot.
    """
    none = _lowest(scores.dtype)
    rows, slots = np.arange(len(scores)), limits.shape[1]
    for s in range(slots):
        below = limits[:, s + 1] if s + 1 < slots else np.full(len(scores), none)
        inside = np.where((scores <= limits[:, s, None]) & (scores > below[:, None]), scores, none)
        for _ in range(k):
            column = inside.argmax(axis=1)
            found = inside[rows, column]
            there = found > none
            if not there.any():
                break
            yield rows[there], np.full(there.sum(), s), column[there], found[there]
            inside[rows, column] = none


def _lowest(kind: np.dtype) -> float | int:
    return -np.inf if kind.kind == "f" else np.iinfo(kind).min


def _vectors(table: pa.Table) -> np.ndarray:
    return table["_codes"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _against_blocks(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, block_rows: int, anchor_rows: int) -> DataFrame:
    """``anchor, slot, id, score``: each anchor's ``k`` best rows in every slot of its ``limits``, of its own label or of others.

    Anchors and rows meet in pairs of blocks of bounded size.
    """
    n, asking = rows.count(), anchors.count()
    blocks, parts = max(1, -(-n // block_rows)), max(1, -(-asking // anchor_rows))
    own = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dims = F.size("_codes").alias("_dims")
    asked = anchors.select("_id", "_label", "_codes", "limits", dims, own("_id", parts).alias("_part"), every(blocks).alias("_block"))
    offered = rows.select("_id", "_label", "_codes", dims, own("_id", blocks).alias("_block"), every(parts).alias("_part"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and offered.num_rows:
            offered = offered.sort_by("_id")  # equal scores go to the smaller id
            ids, names, theirs = (x.to_numpy() for x in (offered["_id"], asked["_id"], offered["_label"]))
            vectors, queries, labels = _vectors(offered), _vectors(asked), asked["_label"].to_numpy()
            # Sums below 2 ** 53 are exact as doubles, which multiply much faster than integers.
            if float(max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))) ** 2 * max(vectors.shape[1], 1) < 2**52:
                vectors, queries = vectors.astype(float), queries.astype(float)
            held = asked["limits"].to_pylist()
            limits = np.full((len(held), max(map(len, held))), _lowest(vectors.dtype), vectors.dtype)
            for row, own_limits in zip(limits, held, strict=True):
                row[: len(own_limits)] = own_limits
            for i in range(0, len(names), 256):
                scores = queries[i : i + 256] @ vectors.T
                scores[((labels[i : i + 256, None] == theirs) != same_label) | (names[i : i + 256, None] == ids)] = _lowest(scores.dtype)
                found += [(names[i + row], slot, ids[column], score) for row, slot, column, score in best_in_slots(scores, limits[i : i + 256], k)]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0)] * 4
        return pa.table({c: pa.array(x.astype(np.int64)) for c, x in zip(("anchor", "slot", "id", "score"), columns, strict=True)})

    keys = ("_dims", "_block", "_part")
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, "anchor long, slot long, id long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank")


def percent_of(score: Column, percent: int) -> Column:
    """``floor(percent * score / 100)`` of an integer, without a product that could overflow."""
    rest = F.pmod(score, F.lit(100))
    return percent * F.call_function("div", score - rest, F.lit(100)) + F.call_function("div", percent * rest, F.lit(100))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    key: str = "vec_id", label: str = "label", codes: str = "codes", block_rows: int = 8192, anchor_rows: int = 2048,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for integer vectors ``codes``.

    An anchor's positives are its ``positives`` best other rows of the same
    label. Each gets the first ``negatives`` rows of other labels that score
    from ``low`` to ``high`` percent of it; equal scores go to the smaller id.
    Rows with a null id, label or vector take no part, an id with several rows
    counts once (the smallest label and vector), and only vectors of equal
    length are compared. An empty table gives no rows.
    """
    whole = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(codes).isNotNull())
    one = whole.groupBy(F.col(key).cast("long").alias("_id")).agg(F.min(F.struct(F.col(label).cast("long").alias("_label"), F.col(codes).alias("_codes"))).alias("_row"), F.max(is_anchor).alias("_asks"))
    rows = saved(one.select("_id", "_row.*", "_asks"), "labelled-vectors")
    anchors = rows.where("_asks").drop("_asks")
    anywhere = F.array(F.lit(2**63 - 1))
    near = _against_blocks(anchors.withColumn("limits", anywhere), rows, positives, True, block_rows, anchor_rows)
    limits = (percent_of(F.col("score"), high).alias("upper"), (-percent_of(-F.col("score"), low)).alias("lower"))
    pairs = saved(near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("own"), *limits), "positives")
    windows = pairs.groupBy("anchor").agg(F.sort_array(F.collect_set("upper"), asc=False).alias("limits"))
    limited = saved(anchors.join(windows, F.col("_id") == F.col("anchor")).drop("anchor"), "windows")
    slots = _against_blocks(limited, rows, negatives, False, block_rows, anchor_rows)

    # From the best score down, the rows within a window's limit are those of its own slot and all below.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id")))
    merged = slots.groupBy(F.col("anchor").alias("_anchor")).agg(ranked.alias("found"))
    first = F.slice(F.filter("found", lambda x: -x["down"] <= F.col("upper")), 1, negatives)
    inside = F.filter(first, lambda x: -x["down"] >= F.col("lower"))
    return pairs.join(merged, F.col("anchor") == F.col("_anchor")).select("anchor", "positive", "own", F.posexplode(inside).alias("at", "it")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), (F.col("at") + 1).alias("rank"), F.col("it.id").alias("negative_id"),
        F.col("own").alias("positive_score"), (-F.col("it.down")).alias("negative_score"),
    )
