"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every block of vectors keeps one sorted list per dimension. A query reads the
lists from its favourable ends in step, scores what it meets, and stops when
no vector still unseen can reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SortedLists:
    """The vectors of one block with a sorted list for every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Sums below 2 ** 53 are exact as doubles, which multiply much faster than integers.
        safe = float(np.abs(vectors).max(initial=0)) ** 2 * max(vectors.shape[1], 1) < 2**52
        self.vectors = vectors.astype(np.float64) if safe else vectors
        self.order = np.argsort(self.vectors, axis=0)
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, k: int, own: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``own``; ties go to the smaller id."""
        n = len(self.ids)
        query = query.astype(self.vectors.dtype)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        scores, seen, depth = np.zeros(n, query.dtype), self.ids == own, 0
        found = np.zeros(0, np.int64)
        while depth < n:
            ahead = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[n - ahead : n - depth, up]] = True
            met[self.order[depth:ahead, down]] = True
            if 4 * ahead >= n or not len(up) + len(down):
                met[:], ahead = True, n  # most vectors have been met; the rest cost less to score than to look up
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ query
            seen |= met
            found = np.concatenate([found, new])
            found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
            depth, step = ahead, step * 8
            if depth < n and len(found) == k:
                bound = query[up] @ self.values[n - depth, up] + query[down] @ self.values[depth - 1, down]
                if scores[found[-1]] > bound:
                    break
        return self.ids[found], scores[found]


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as a double; null if a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", codes: str = "codes",
    block_rows: int = 8192, query_rows: int = 4096,
) -> DataFrame:
    """``query_id, rank, <key>, score``: the k best inner products of every query against all other rows.

    Queries and candidates meet in blocks of bounded size, and each pair of
    blocks returns k rows per query. Rows with a null id or vector take no
    part; only vectors of equal length are compared; an id with several
    vectors counts once, with its smallest vector.
    """
    rows = vectors.where(F.col(codes).isNotNull() & F.col(key).isNotNull())
    rows = rows.groupBy(F.col(key).cast("long").alias("_id")).agg(F.min(codes).alias("_codes"), F.max(is_query).alias("_asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("_asks")).first()
    blocks, query_blocks = max(1, -(-n // block_rows)), max(1, -(-asking // query_rows))
    own = lambda parts: F.pmod(F.xxhash64("_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dims = F.size("_codes").alias("_dims")
    candidates = rows.select("_id", "_codes", dims, own(blocks).alias("_block"), every(query_blocks).alias("_part"))
    queries = rows.where("_asks").select("_id", "_codes", dims, every(blocks).alias("_block"), own(query_blocks).alias("_part"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["_id"].to_numpy()
        return ids, table["_codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if asked.num_rows and block.num_rows:
            lists = SortedLists(*matrix(block))
            hits = [(q, *lists.top(v, k, q)) for q, v in zip(*matrix(asked), strict=True)]
            out = [np.repeat([h[0] for h in hits], [len(h[1]) for h in hits]), *(np.concatenate([h[i] for h in hits]) for i in (1, 2))]
        return pa.table({c: np.asarray(x, np.int64) for c, x in zip(("query_id", key, "score"), out, strict=True)})

    keys = ("_dims", "_block", "_part")
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, f"query_id long, `{key}` long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
