"""N-gram Jaccard join with signature trees.

Documents that share the smallest shingles under some permutation meet in a
group. Each group is a tree: a node holds the combined token bitmap and the
range of set sizes of the documents below it. Walking the tree against itself
drops every pair of nodes whose documents cannot overlap enough; what is left
is compared on full sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved
from tributary.llm.near_duplicates import compared, dealt_blocks, mixed_buckets, named, shingle_sets, signatures, with_components

#: With 17 permutations, a pair at a similarity of 0.9 never meets once in 10 ** 12 times.
PERMUTATIONS, FIRST = 17, 3
_DRAWN = np.random.default_rng(31).integers(0, 2**63, (2, PERMUTATIONS), np.uint64)
_FACTORS, _SHIFTS = (_DRAWN[0] << np.uint64(1)) | np.uint64(1), _DRAWN[1]


def smallest_pairs(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit hash per permutation: of the two shingles that come first in it."""
    least = np.full((PERMUTATIONS, 2), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):  # bounded memory for very long texts
        ordered = _FACTORS[:, None] * shingles[i : i + 4096] + _SHIFTS[:, None]
        least = np.partition(np.concatenate([least, ordered], axis=1), 1, axis=1)[:, :2]
    least.sort(axis=1)
    mixed = np.arange(PERMUTATIONS, dtype=np.uint64)
    for column in least.T:
        mixed = (mixed ^ column) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    return mixed


@dataclass(slots=True)
class Node:
    """Documents with the union of their bitmaps and the range of their set sizes.

    ``spare`` is the most tokens that one of them has beyond its set bits.
    ``member`` is any of its documents once links join them all.
    """

    bits: int
    spare: int
    low: int
    high: int
    member: int | None = None
    parts: list[Node] = field(default_factory=list)


def signature_tree(order: Sequence[int], sets: Sequence[np.ndarray], fan_out: int = 8) -> Node:
    """A tree over the sets at the positions ``order``, which also says which of them lie together."""
    tokens = sum(len(sets[i]) for i in order)
    width = max(64, 1 << (16 * tokens // len(order)).bit_length())
    nodes = []
    for i in order:
        bits = np.zeros(width, np.uint8)
        bits[(sets[i].view(np.uint64) >> np.uint64(7)) & np.uint64(width - 1)] = 1
        nodes.append(Node(int.from_bytes(np.packbits(bits).tobytes()), len(sets[i]) - int(bits.sum()), len(sets[i]), len(sets[i]), i))
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        nodes = []
        for parts in groups:
            bits = 0
            for p in parts:
                bits |= p.bits
            nodes.append(Node(bits, max(p.spare for p in parts), min(p.low for p in parts), max(p.high for p in parts), None, parts))
    return nodes[0]


def tree_links(components: np.ndarray, sets: Sequence[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions with at least ``percent`` in a hundred of their union in common, enough to join all that have links.

    Pairs of one component, and pairs that links found here join already, are not compared.
    """
    parent = list(range(len(sets)))
    first: dict[int, int] = {}
    for i, name in enumerate(components.tolist()):
        parent[i] = first.setdefault(name, i)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def member(node: Node) -> int | None:
        if node.member is None:
            names = [p.member for p in node.parts]
            if None not in names and len({root(n) for n in names}) == 1:
                node.member = names[0]
        return node.member

    order = sorted(range(len(sets)), key=lambda i: (parent[i], len(sets[i])))
    top = signature_tree(order, sets)
    found, waiting = [], [(top, top)]
    while waiting:
        x, y = waiting.pop()
        a, b = member(x), member(y)
        if a is not None and b is not None and root(a) == root(b):
            continue
        if x is y:  # each part on its own comes first, so that joined parts are soon skipped
            waiting += [(p, q) for i, p in enumerate(x.parts) for q in x.parts[i + 1 :]]
            waiting += [(p, p) for p in x.parts]
            continue
        least = max(x.low, y.low)
        most = min(x.high, y.high, (x.bits & y.bits).bit_count() + min(x.spare, y.spare))
        if 100 * most < percent * least or (100 + percent) * most < percent * (x.low + y.low):
            continue
        if x.parts and (not y.parts or x.high >= y.high):
            waiting += [(p, y) for p in x.parts]
        elif y.parts:
            waiting += [(x, p) for p in y.parts]
        else:
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if (100 + percent) * shared >= percent * (x.low + y.low):
                found.append((a, b))
                parent[root(a)] = root(b)
    return found


def first_meetings(groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` whose document meets one of another component there and in no earlier permutation.

    ``groups`` is ``bucket, block, permutation, doc, component, bands``; the
    bands name a document's buckets in all permutations. So each pair is
    compared once, and full sets go only where they are needed.
    """

    def needed(rows: pa.Table) -> pa.Table:
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)[:, : rows["permutation"][0].as_py()]
        components = rows["component"].to_numpy()
        keep = np.zeros(len(rows), bool)
        for i in range(0, len(rows), 256):
            new = components[i : i + 256, None] != components
            for column in bands.T:
                new &= column[i : i + 256, None] != column
            keep[i : i + 256] = new.any(axis=1)
        return rows.select(["bucket", "block", "doc", "component"]).filter(pa.array(keep))

    schema = groups.select("bucket", "block", "doc", "component").schema
    return groups.groupBy("bucket", "block").applyInArrow(needed, schema)


def jaccard_components(docs: DataFrame, width: int = 3, percent: int = 90, key: str = "doc_id", block_rows: int = 1024) -> DataFrame:
    """``<key>, n_shingles, component_id`` for every document; ids are integers.

    Documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` (90 or more) in a hundred of their union; ``component_id``
    is the smallest id that links reach. Documents without words, null texts
    included, are linked with nothing. Rows with equal sets are one document to
    the trees, and repeated rows of an id count once. An empty table gives no rows.

    Groups of a few permutations come first. A large group is dealt over trees
    that all hold its first document. The other groups follow where they still
    hold several components, for the documents that have not met before.
    """
    signed = saved(signatures(docs, width, key, smallest_pairs), "signatures")
    sets_of = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"))
    filed = sets_of.where("doc is not null").select("doc", F.posexplode("bands").alias("permutation", "bucket"))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("doc").alias("leader")).where("size > 1")
    filed = saved(filed.join(shared, "bucket"), "buckets")
    met = saved(sets_of.select("doc", "bands").join(filed.select("doc").distinct(), "doc"), "met")
    texts = docs.select(F.col(key).cast("long").alias("doc"), "text").join(met.select("doc"), "doc")
    sets = saved(shingle_sets(texts, width).dropDuplicates(["doc"]), "shingle-sets")

    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    block = F.when(F.col("doc") == F.col("leader"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.hash("doc"), blocks)))
    groups = filed.where(F.col("permutation") < FIRST).select("bucket", "doc", F.col("doc").alias("component"), F.explode(block).alias("block"))
    links = saved(compared(groups.join(sets, "doc"), tree_links, percent), "links")

    open_groups = filed.where((F.col("permutation") >= FIRST) | (F.col("size") > block_rows))
    placed = open_groups.join(named(met, links), F.col("doc") == F.col("node")).select("bucket", "permutation", "doc", "component")
    placed = saved(placed, "placed")
    met_again = dealt_blocks(placed, mixed_buckets(placed, block_rows, block_rows // 2)).join(met, "doc")
    more = saved(compared(first_meetings(met_again).join(sets, "doc"), tree_links, percent), "links")
    return with_components(signed, sets_of, named(met, links.union(more)), key).drop("kept")
