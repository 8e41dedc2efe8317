"""Near-duplicate detection with min-max hashing.

Each hash function orders a document's shingles once and gives two signature
values, the smallest and the largest. Bands of the signature propose pairs,
links are confirmed on the full shingle sets, and linked documents form
components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved
from tributary.llm.components import connected_components

FUNCTIONS, BAND_FUNCTIONS = 64, 2
_DRAWN = np.random.default_rng(20).integers(0, 2**63, (2, FUNCTIONS), np.uint64)
FACTORS, SHIFTS = (_DRAWN[0] << np.uint64(1)) | np.uint64(1), _DRAWN[1]


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    A-Z count as a-z; words are runs of characters other than ASCII blanks. A
    text with fewer than ``width`` words is one shingle, a text without words
    has none.
    """

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(self.known) > 100_000:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
        hashes = np.array([self.known[w] for w in words], np.uint64)
        n = max(len(hashes) - self.width + 1, min(len(hashes), 1))
        joined = np.full(n, len(hashes) if len(hashes) < self.width else self.width, np.uint64)
        for i in range(min(self.width, len(hashes))):
            joined = (joined ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(31)
        return np.unique(joined)


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band: the smallest and largest shingle under ``BAND_FUNCTIONS`` functions."""
    low, high = np.full(FUNCTIONS, 2**64 - 1, np.uint64), np.zeros(FUNCTIONS, np.uint64)
    for i in range(0, len(shingles), 4096):  # bounded memory for very long texts
        ordered = FACTORS[:, None] * shingles[i : i + 4096] + SHIFTS[:, None]
        low, high = np.minimum(low, ordered.min(axis=1)), np.maximum(high, ordered.max(axis=1))
    bands = np.arange(FUNCTIONS // BAND_FUNCTIONS, dtype=np.uint64)
    for value in (low.reshape(-1, BAND_FUNCTIONS), high.reshape(-1, BAND_FUNCTIONS)):
        for column in value.T:
            bands = (bands ^ column) * np.uint64(0xD6E8FEB86659FD93)
            bands ^= bands >> np.uint64(32)
    return bands


def signatures(docs: DataFrame, width: int, key: str, bands_of: Callable[[np.ndarray], np.ndarray] = min_max_bands) -> DataFrame:
    """``doc, n_shingles, set_id, bands`` per document; ``set_id`` is equal for equal shingle sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(width)
        for batch in batches:
            sets = (shingle(text.as_py()) for text in batch.column(1))
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands_of(s).view(np.int64) if len(s) else []) for s in sets]
            sizes, names, bands = zip(*rows, strict=True) if rows else ([], [], [])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "set_id", "bands"])

    return docs.select(F.col(key).cast("long").alias("doc"), "text").mapInArrow(sign, "doc long, n_shingles long, set_id binary, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc, shingles``: the full set of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(width)
        for batch in batches:
            sets = pa.array([shingle(text.as_py()).view(np.int64) for text in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc", "shingles"])

    return docs.select("doc", "text").mapInArrow(cut, "doc long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets share at least ``percent`` in a hundred of their union."""
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_a"))
    two = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b")).cast("long")
    # Sets too different in size cannot reach the share, whatever they hold.
    near = 100 * F.least(F.size("_a"), F.size("_b")) >= percent * F.greatest(F.size("_a"), F.size("_b"))
    return (
        pairs.join(one, "a").join(two, "b").where(near)
        .where(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b")
    )


def links_between(components: np.ndarray, sets: Sequence[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that link different components: one for each row outside the largest and component it meets.

    Shared shingles are counted by multiplying 0/1 matrices, some columns at a time.
    """
    names, sizes = np.unique(components, return_counts=True)
    outside = np.flatnonzero(components != names[sizes.argmax()])
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[holders[column] > 1], column[holders[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, (_, column) = owner[order], np.unique(column[order], return_inverse=True)
    columns = int(column.max(initial=-1)) + 1
    shared, step = np.zeros((len(outside), len(sets)), np.float32), max(1, min(columns, 8_000_000 // len(sets)))
    for first in range(0, columns, step):
        low, high = np.searchsorted(column, (first, first + step))
        held = np.zeros((len(sets), step), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        shared += held[outside] @ held.T
    linked = 100 * shared >= percent * (lengths[outside, None] + lengths - shared)
    linked &= components[outside, None] != components
    found = []
    for i, row in zip(outside, linked, strict=True):
        others = np.flatnonzero(row)
        found += [(int(i), int(j)) for j in others[np.unique(components[others], return_index=True)[1]]]
    return found


def mixed_buckets(placed: DataFrame, block_rows: int, other_rows: int) -> DataFrame:
    """``bucket, main, blocks, other_blocks`` of every bucket with several components.

    ``main`` is the largest one. It fills ``blocks`` of about ``block_rows``
    documents, and all others fill ``other_blocks`` of about ``other_rows``.
    """
    parts = placed.groupBy("bucket", "component").count()
    found = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("_most"), F.sum("count").alias("_all"), F.count("*").alias("_parts")
    )
    return found.where("_parts > 1").select(
        "bucket", "main", F.ceil(F.col("_most") / block_rows).cast("int").alias("blocks"),
        F.ceil((F.col("_all") - F.col("_most")) / other_rows).cast("int").alias("other_blocks"),
    )


def linkable(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``placed`` whose documents may have a link to another component.

    Two linked documents share at least ``percent`` in a hundred of either's
    shingles. So a document with fewer shingles that also occur in another
    component has no such link, whatever the others hold.
    """
    held = placed.select("doc", "component").distinct().join(sets, "doc")
    single = held.select("doc", "component", F.size("shingles").alias("_size"), F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high")
    near = single.join(common.select("shingle"), "shingle").groupBy("doc", "_size").count().where(100 * F.col("count") >= percent * F.col("_size"))
    return placed.join(near.select("doc"), "doc", "left_semi")


def dealt_blocks(placed: DataFrame, main: DataFrame) -> DataFrame:
    """The rows of ``placed`` (``bucket, doc, component``) in groups (``bucket, block``) where all documents of different components meet.

    The largest component of a bucket is dealt over blocks, and so are the
    documents outside it (see ``mixed_buckets``). Every block of these meets
    every other block of the bucket in a group of its own, so no group grows
    with the bucket.
    """

    def all_of(column: str, group: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(column) - 1), group)

    own = F.pmod(F.hash("doc"), F.when(F.col("component") == F.col("main"), F.col("blocks")).otherwise(F.col("other_blocks")))
    # A group is a block of the outside and one of the largest component (numbered from 0) or another of the outside (from -1 down).
    to_main = all_of("blocks", lambda k: F.struct(own.alias("one"), k.alias("two")))
    to_others = F.filter(
        all_of("other_blocks", lambda k: F.struct(F.least(own, k).alias("one"), (-1 - F.greatest(own, k)).alias("two"))), lambda g: g["one"] != -1 - g["two"]
    )
    from_main = all_of("other_blocks", lambda k: F.struct(k.alias("one"), own.alias("two")))
    return placed.join(main, "bucket").select(
        *placed.columns, F.explode(F.when(F.col("component") == F.col("main"), from_main).otherwise(F.concat(to_main, to_others))).alias("block")
    )


def compared(groups: DataFrame, compare: Callable[[np.ndarray, Sequence[np.ndarray], int], list[tuple[int, int]]], percent: int) -> DataFrame:
    """The links ``a, b`` that ``compare`` finds among the components and sets of every group (``bucket, block``)."""

    def links(rows: pa.Table) -> pa.Table:
        docs, shingles = rows["doc"].to_numpy(), rows["shingles"].combine_chunks()
        values, ends = shingles.flatten().to_numpy(), np.cumsum([len(x) for x in shingles])
        found = compare(rows["component"].to_numpy(), np.split(values, ends[:-1]), percent)
        return pa.table({c: pa.array([docs[f[i]] for f in found], pa.int64()) for i, c in enumerate("ab")})

    held = groups.select("bucket", "block", "doc", "component", "shingles")
    return held.groupBy("bucket", "block").applyInArrow(links, "a long, b long")


def remaining_links(placed: DataFrame, sets: DataFrame, percent: int, block_rows: int = 2048, other_rows: int = 1024) -> DataFrame:
    """Links ``a, b`` between documents of one bucket and different components, by comparing all such pairs.

    ``placed`` is ``bucket, doc, component``. Where the documents outside a
    bucket's largest component fill several blocks, those that cannot have a
    link are left out first.
    """
    placed = saved(placed, "placed")
    main = saved(mixed_buckets(placed, block_rows, other_rows), "mixed-buckets")
    crowded = main.where("other_blocks > 1").select("bucket")
    if not crowded.isEmpty():
        left = saved(linkable(placed.join(crowded, "bucket", "left_semi"), sets, percent), "linkable")
        placed = placed.join(main.where("other_blocks = 1").select("bucket"), "bucket", "left_semi").unionByName(left.select(*placed.columns))
        main = mixed_buckets(placed, block_rows, other_rows)
    return compared(dealt_blocks(placed, main).join(sets, "doc"), links_between, percent)


def named(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` of every row of ``docs`` (``doc``); without links a document is its own component."""
    joined = connected_components(links)
    return docs.select("doc").join(joined, F.col("doc") == F.col("node"), "left").select(
        F.col("doc").alias("node"), F.coalesce("component", "doc").alias("component")
    )


def with_components(signed: DataFrame, sets_of: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``<key>, n_shingles, component_id, kept`` of every signed document, from the names of one document for each set."""
    group = sets_of.select("set_id", "doc").join(names, F.col("doc") == F.col("node"), "left")
    group = group.select(F.col("set_id").alias("_set"), F.coalesce("component", "doc").alias("component_id"))
    return signed.join(group, F.col("set_id") == F.col("_set"), "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """``<key>, n_shingles, component_id, kept`` for every document; ids are integers.

    Documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` in a hundred of their union; ``component_id`` is the
    smallest id that links reach, and that document is kept. Documents without
    words are linked with nothing. Repeated rows of an id count as one document.

    Documents with equal sets are one candidate. In every bucket, the candidate
    that meets the most others leads, and the rest are compared with it. Where
    that leaves a bucket with several components, all pairs between them
    follow: a pair goes untested only if its documents are joined already.
    """
    signed = saved(signatures(docs, width, key), "signatures")
    sets_of = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"))
    filed = sets_of.where("doc is not null").select("doc", F.explode("bands").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    filed = saved(filed.join(shared, "bucket"), "buckets")
    met = filed.groupBy("doc").agg(F.sum("size").alias("met"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), "text").join(met.select("doc"), "doc")
    sets = saved(shingle_sets(texts, width).dropDuplicates(["doc"]), "shingle-sets")

    leaders = filed.join(met, "doc").groupBy("bucket").agg(F.max_by("doc", F.struct("met", "doc")).alias("leader"))
    pairs = filed.join(leaders, "bucket").where("doc <> leader")
    pairs = pairs.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()
    links = saved(confirmed(pairs, sets, percent), "links")

    placed = filed.join(named(met, links), F.col("doc") == F.col("node")).select("bucket", "doc", "component")
    names = named(met, links.union(saved(remaining_links(placed, sets, percent), "links")))
    return with_components(signed, sets_of, names, key)
