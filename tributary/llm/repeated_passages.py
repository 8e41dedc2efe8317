"""Exact removal of long passages that occur more than once, by sorting suffixes.

A passage of ``length`` bytes always contains an anchor: a position chosen by
the bytes around it alone, so equal passages have equal anchors. Only suffixes
that start at anchors seen twice are sorted. Tasks exchange them as sorted,
front-coded runs, and loser trees merge the runs and yield the common prefix of
neighbours; together with the common text before the anchors it gives every
repeated passage to the byte. Around the few anchors that are too common for one
task, the hashes of all passages are counted instead.

Anchors among words, chosen in the same way, also tell which documents share a
passage of so many words, whatever its length in bytes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved
from tributary.llm.suffix_merge import Entry, common_prefix, front_coded, merged

GRAM = 32
WORD_GRAM = 16
_BYTE_HASHES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` (a power of two) hashed units from each position on (fewer at the end of ``units``)."""
    h, width = units.copy(), 1
    factor = _FACTOR
    while width < gram:
        h[:-width] = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % 2**64, 2 * width
    h ^= h >> np.uint64(29)
    return h * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)


def sliding(data: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` (minimum or maximum) of the ``width`` values from each position on."""
    padded = np.full(-(-(len(data) + width) // width) * width, fill, np.uint64)
    padded[: len(data)] = data
    blocks = padded.reshape(-1, width)
    forward = best.accumulate(blocks, axis=1).reshape(-1)
    backward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return best(backward[: len(data)], forward[width - 1 : width - 1 + len(data)])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the number of words of each text. ASCII blanks part words."""
    data = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    letters, first = data[inside], np.cumsum(inside)[starts] - 1
    sizes = np.diff(np.append(first, len(letters)))
    powers = np.multiply.accumulate(np.full(sizes.max(), _FACTOR, np.uint64))
    h = np.add.reduceat(_BYTE_HASHES[letters] * powers[np.arange(len(letters)) - np.repeat(first, sizes)], first)
    # Mixed, so that letters moved from one word to the next do not give the same gram.
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32)), np.bincount(owner, minlength=len(texts))


def anchors(units: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, position, gram hash)`` of every anchor.

    ``units`` are the hashed bytes or words of all texts, ``sizes`` their number
    in each text. An anchor holds the smallest gram hash among all grams of some
    ``length`` units of its text.
    """
    width = length - gram + 1
    if not len(units):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = gram_hashes(units, gram)
    ends = np.repeat(np.cumsum(sizes), sizes)
    smallest = sliding(grams, width, np.minimum, 2**64 - 1)
    smallest[np.arange(len(units)) + length > ends] = 0  # no passage starts so close to the end of its text
    covering = sliding(smallest[::-1], width, np.maximum, 0)[::-1]
    found = np.flatnonzero(covering == grams)
    owner = np.searchsorted(np.cumsum(sizes), found, side="right")
    return owner, found - (np.cumsum(sizes) - sizes)[owner], grams[found]


def longest_reach(entries: Sequence[tuple[bytes, bytes]], shared: Sequence[int], length: int) -> list[int]:
    """For each entry, the longest first part it shares with another one that makes up ``length`` with the second part.

    ``entries`` are sorted by first part; ``shared[i]`` is the prefix that
    entries i - 1 and i have in common. Neighbours are joined from the longest
    common prefix down, so two entries of joined sets share exactly the current
    length; second parts are looked up in sorted lists. 0: there is no such entry.
    """
    n = len(entries)
    reach, parent = [0] * n, list(range(n))
    members = [[(e[1], i)] for i, e in enumerate(entries)]
    waiting = [[(e[1], i)] for i, e in enumerate(entries)]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for at in sorted(range(1, n), key=lambda i: -shared[i]):
        a, b = root(at - 1), root(at)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        part, need = shared[at], length - shared[at]
        for second, i in members[b]:
            place = bisect_left(members[a], (second, i))
            near = members[a][max(place - 1, 0) : place + 1]
            if not any(common_prefix(second, s) >= need for s, _ in near):
                continue
            reach[i] = reach[i] or part
            left = waiting[a]
            place = bisect_left(left, (second, i))
            low, high = place, place
            while low and common_prefix(second, left[low - 1][0]) >= need:
                low -= 1
            while high < len(left) and common_prefix(second, left[high][0]) >= need:
                high += 1
            for _, j in left[low:high]:
                reach[j] = part
            del left[low:high]
        for item in members[b]:
            insort(members[a], item)
        for item in waiting[b]:
            if not reach[item[1]]:
                insort(waiting[a], item)
        members[b], waiting[b], parent[b] = [], [], a
    return reach


def repeated_around(group: Sequence[tuple[int, Entry]], length: int) -> Iterator[tuple[tuple[int, int], int, int]]:
    """``(owner, bytes before, bytes after)`` of every anchor that lies in a repeated passage.

    ``group`` is a sorted stretch of entries with a common gram.
    """
    owners: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    for _, (suffix, before, found) in group:
        owners.setdefault((suffix, before), []).extend(found)
    entries = sorted(owners)
    if len(entries) == 1:
        after, before = [0], [0]
    else:
        after = longest_reach(entries, [0, *(common_prefix(a[0], b[0]) for a, b in zip(entries, entries[1:], strict=False))], length)
        turned = sorted((b, a, i) for i, (a, b) in enumerate(entries))
        shared = [0, *(common_prefix(a[0], b[0]) for a, b in zip(turned, turned[1:], strict=False))]
        before = [0] * len(entries)
        for (_, _, i), reached in zip(turned, longest_reach([t[:2] for t in turned], shared, length), strict=True):
            before[i] = reached
    for i, entry in enumerate(entries):
        places = owners[entry]
        if len(places) > 1 and len(entry[0]) + len(entry[1]) >= length:
            before[i], after[i] = len(entry[1]), len(entry[0])
        if after[i]:
            yield from ((place, before[i], after[i]) for place in places)


def _chunks(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[list[tuple]]:
    """Rows with their text (column 1) as bytes, about ``most`` bytes at a time."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i) for i in range(batch.num_columns)), strict=True):
            values = [v.as_py() for v in row]
            values[1] = (values[1] or "").encode("utf-8", "surrogatepass")
            rows.append(tuple(values))
            size += len(values[1])
            if size > most:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def repeated_windows(suspects: DataFrame, length: int) -> DataFrame:
    """``doc, start, end`` of every repeated passage of ``length`` bytes that holds a common anchor.

    Passages are told apart by 128-bit hashes. Counts are combined before they are
    exchanged, so a passage that many documents hold is not gathered in one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches, 200_000):
            out = []
            for doc, text, places in rows:
                starts = set()
                for p in places:
                    if p["common"]:
                        starts.update(range(max(0, p["place"] + GRAM - length), min(p["place"], len(text) - length) + 1))
                out += [(doc, i, hashlib.blake2b(text[i : i + length], digest_size=16).digest()) for i in starts]
            columns = list(zip(*out, strict=True)) or [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc", "start", "window"])

    windows = saved(suspects.where(F.exists("at", lambda p: p["common"])).mapInArrow(cut, "doc long, start long, window binary"), "windows")
    # Saved, so that the join is between plain shuffles and a very common passage can be split over tasks.
    twice = saved(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return windows.join(twice, "window").select("doc", "start", (F.col("start") + length).alias("end")).distinct()


def repeated_spans(
    docs: DataFrame, length: int = 400, anchors_per_task: int = 20_000, most_merged: int = 50_000, words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with ``at``, which is null where no passage can repeat, and ``doc, spans`` with the repeated passages.

    Spans are sorted ``[start, end)`` byte ranges that may overlap. ``docs`` has
    an integer column ``doc``, ``text`` and any others but ``at`` and ``shares``; rows with an
    equal ``doc`` have equal texts and repeat each other. Anchors that occur more than
    ``most_merged`` times are left to ``repeated_windows``.

    ``shares`` is true where another row holds the same ``words`` words in a row. It may be
    true for fewer words, from ``WORD_GRAM`` on. Without ``words`` it is never true.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            texts, ids = [r[1] for r in rows], np.array([r[0] for r in rows], np.int64)
            sizes = np.array([len(t) for t in texts], np.int64)
            owner, place, gram = anchors(_BYTE_HASHES[np.frombuffer(b"".join(texts), np.uint8)], sizes, length, GRAM)
            if words:
                sharing, _, phrase = anchors(*word_hashes(texts), words, WORD_GRAM)
                # Once for each text, so that a phrase counted twice lies in two texts.
                once = np.unique(np.rec.fromarrays([sharing, phrase], names="owner,gram"))
                owner, gram = np.concatenate([owner, once.owner]), np.concatenate([gram, once.gram])
                place = np.concatenate([place, np.full(len(once), -1)])
            ids = ids[owner]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(place), pa.array(gram.view(np.int64))], ["doc", "place", "gram"])

    found = saved(docs.select("doc", "text").mapInArrow(find, "doc long, place long, gram long"), "anchors")
    twice = saved(found.groupBy("gram").count().where("count > 1").select("gram", (F.col("count") > most_merged).alias("common")), "repeated-anchors")
    of_bytes = F.col("place") >= 0
    hits = found.join(twice, "gram").groupBy("doc").agg(
        F.collect_set(F.when(of_bytes, F.struct("place", "gram", "common"))).alias("at"), F.bool_or(~of_bytes).alias("shares")
    )
    at = hits.withColumn("at", F.when(F.size("at") > 0, F.col("at")))
    texts = saved(docs.join(at, "doc", "left"), "texts")
    suspects = texts.where("at is not null").select("doc", "text", "at")
    common = F.size(F.filter("at", lambda p: p["common"]))
    total, many = suspects.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in (F.size("at"), common)]).first()
    buckets = max(1, -(-(total - many) // anchors_per_task))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            entries: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int]]]] = {}
            for doc, text, places in rows:
                for p in places:
                    if p["common"]:
                        continue
                    i = p["place"]
                    bucket = entries.setdefault(p["gram"] % buckets, {})
                    bucket.setdefault((text[i : i + length], text[max(0, i - length) : i][::-1]), []).append((doc, i))
            runs = {b: front_coded((*k, e[k]) for k in sorted(e)) for b, e in entries.items()}
            yield pa.RecordBatch.from_arrays([pa.array(list(runs), pa.int64()), pa.array(list(runs.values()), pa.binary())], ["bucket", "run"])

    def merge(runs: pa.Table) -> pa.Table:
        rows, group = [], []

        def close() -> None:
            if len(group) > 1 or group and len(group[0][1][2]) > 1:
                rows.extend((doc, i - b, i + a) for (doc, i), b, a in repeated_around(group, length))
            group.clear()

        for shared, entry in merged(runs["run"].to_pylist()):
            if shared < GRAM:
                close()
            group.append((shared, entry))
        close()
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("doc", "start", "end"), columns, strict=True)})

    runs = suspects.mapInArrow(sort, "bucket long, run binary")
    parts = runs.groupBy("bucket").applyInArrow(merge, "doc long, start long, end long")
    if many:
        parts = parts.union(repeated_windows(suspects, length))
    return texts, parts.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _cut_out(text: bytes, ranges: Sequence[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the sorted byte ranges, and how many separate runs were removed."""
    kept, at, runs = [], 0, 0
    for start, end in ranges:
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, spans, strict=True):
        whole = text.encode("utf-8", "surrogatepass")
        kept, runs = _cut_out(whole, [(r["start"], r["end"]) for r in (ranges if ranges is not None else [])])
        rows.append((len(whole) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256", "kept_text"])


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", keep: Sequence[str] = (), words: int | None = None) -> DataFrame:
    """``<key>, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` and the columns ``keep`` of every document.

    Removed is every byte covered by ``length`` bytes that also start at
    another place, in the same document or another one. ``kept_text`` is what
    remains, without a character that was cut in half. Null texts count as
    empty and stay null. Every row is a document of its own, also where ids
    repeat. An empty table gives no rows.

    With ``words``, a last column ``shares_passage`` tells whether another document
    holds the same ``words`` words in a row. Such a passage can be shorter than
    ``length`` bytes and then stays. Passages of fewer words may count from
    ``WORD_GRAM`` on.
    """
    rows = docs.select(F.xxhash64(key, "text").alias("doc"), "text", F.struct(F.col(key).alias("_key"), *keep).alias("row"))
    texts, spans = repeated_spans(rows, length, words=words)
    columns = [F.col("row._key").alias(key), *[F.col("row")[c].alias(c) for c in keep]]
    body = F.coalesce("text", F.lit(""))
    size, none = F.octet_length(body).cast("long").alias("n_bytes"), F.lit(0).cast("long")
    whole = [none.alias("n_removed"), none.alias("n_spans"), F.sha2(body.cast("binary"), 256).alias("kept_sha256"), F.col("text").alias("kept_text")]
    shares = [F.coalesce("shares", F.lit(False)).alias("shares_passage")] if words else []
    suspects = texts.where("at is not null").join(spans, "doc", "left")
    # Called non-deterministic so that no filter or field access repeats the work.
    without_spans = F.pandas_udf(_without_spans, "n_removed long, n_spans long, kept_sha256 string, kept_text string").asNondeterministic()
    cut = suspects.select(*columns, size, without_spans("text", "spans").alias("_left"), *[c.alias("_shares") for c in shares])
    cut = cut.select("*", "_left.*", *[F.col("_shares").alias("shares_passage") for _ in shares]).drop("_left", "_shares")
    return texts.where("at is null").select(*columns, size, *whole, *shares).union(cut)
