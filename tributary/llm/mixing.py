"""Interleaving sources at target weights by proportionate-fair scheduling.

A source's documents are cut into blocks of equal size. Each block gets a
release time and a deadline from the source's weight, and the slots of one
period go to the released block with the earliest deadline. At every point of
the order a source is then less than one block away from its exact share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import running_start


def period(shares: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """``(source, block, slot)`` for one period of ``sum(shares)`` slots.

    Block k of a source with share a is released at floor(k * total / a) and
    due at ceil((k + 1) * total / a).
    """
    total = sum(shares.values())
    blocks = sorted((k * total // a, -(-(k + 1) * total // a), s, k) for s, a in shares.items() for k in range(a))
    ready: list[tuple[int, str, int]] = []
    slots, nxt = [], 0
    for slot in range(total):
        while nxt < total and blocks[nxt][0] <= slot:
            _, due, source, k = blocks[nxt]
            heapq.heappush(ready, (due, source, k))
            nxt += 1
        _, source, k = heapq.heappop(ready)
        slots.append((source, k, slot))
    return slots


def smoothed_weights(sizes: Mapping[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weights in proportion to ``size ** exponent``: large sources lead, small ones stay visible."""
    return {s: max(n, 1) ** exponent for s, n in sizes.items()}


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = 100_000, resolution: int = 1000,
    key: str = "doc_id",
) -> DataFrame:
    """Add the schedule columns to every document; ordering by ``slot, place`` gives the mix.

    ``block`` is the document's block in its source, ``release`` and ``deadline``
    bound its slot, ``slot`` is when it runs and ``place`` orders the documents
    of a block. No document is dropped or repeated: a source that runs out
    leaves its later slots empty and the others keep their proportions.

    ``weights`` names the share of each source in characters; sources it does
    not name get its smallest weight. By default shares follow
    ``smoothed_weights``. They are rounded to about one in ``resolution``. Null
    and empty source names are one source; null texts have no characters.
    Sources are a configured list: one row for each reaches the driver.
    """
    names = ("block", "release", "deadline", "slot", "place")
    sized = docs.drop(*names).withColumn("_source", F.coalesce("source", F.lit("")))
    sized = sized.withColumn("_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    sizes = {r[0]: r[1] for r in sized.groupBy("_source").agg(F.sum("_chars")).collect()}
    given = weights or smoothed_weights(sizes)
    least = min(given.values(), default=1.0)
    wanted = {s: given.get(s, least) for s in sizes}
    shares = {s: max(1, round(resolution * w / sum(wanted.values()))) for s, w in wanted.items()} or {"": 1}
    total = sum(shares.values())
    slots = docs.sparkSession.createDataFrame(
        period(shares), "_name string, _k long, _slot long"
    )
    placed = running_start(sized.withColumn("_tie", F.xxhash64("text")), "_source", "_chars", [key, "_tie"])
    placed = placed.withColumn("block", F.floor(F.col("run_start") / block_chars))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    placed = placed.withColumn("_of", share[F.col("_source")].cast("long"))
    # The period has about `resolution` rows, so it is small enough to broadcast at any input size.
    return placed.join(
        F.broadcast(slots), (F.col("_source") == F.col("_name")) & (F.col("block") % F.col("_of") == F.col("_k"))
    ).select(
        *[c for c in docs.columns if c not in names],
        "block",
        F.floor(F.col("block") * total / F.col("_of")).alias("release"),
        F.ceil((F.col("block") + 1) * total / F.col("_of")).alias("deadline"),
        (F.floor(F.col("block") / F.col("_of")) * total + F.col("_slot")).alias("slot"),
        F.col("run_start").alias("place"),
    )
