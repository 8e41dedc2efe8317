"""Packing tokenized documents into fixed-length sequences by best-two-fit.

Only lengths matter for packing, so it works on how many pieces have each
length: a table of at most ``capacity`` rows, whatever the corpus size. The
resulting bin patterns are then dealt to the pieces by their rank among the
pieces of equal length. Documents whose order matters are packed in stretches
of that order, each on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.common import running_start, saved, with_row_places

PIECES = "piece int, start long, length long, ids_crc32 long"


def _stem(word: str) -> tuple[str, str]:
    """The part of a word that needs encoding of its own, and a full stop or comma that the tokenizer splits off anyway."""
    body, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
    if not body.lower().isalpha():  # a letter such as İ becomes one with a mark that joins the punctuation
        return word, ""
    return body.lower() if body.isascii() else body, mark


@cache
def token_encoder(path: str, cache_words: int = 1_000_000):
    """A function from text to its token ids as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins across it, so ids are kept
    per run of characters between blanks and each run is encoded once. A Python
    process keeps its encoder, so later tasks know the words of earlier ones.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks run side by side already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = {w: _stem(w) for w in set(words).difference(known)}
        if new:
            if len(known) > cache_words:
                known.clear()
                new = {w: _stem(w) for w in set(words)}
            parts = [p for p in {p for pair in new.values() for p in pair} if p not in known]
            for part, found in zip(parts, tokenizer.encode_batch(parts, add_special_tokens=False), strict=True):
                known[part] = np.asarray(found.ids, "<u4").tobytes()
            known.update({w: known[body] + known[mark] for w, (body, mark) in new.items()})
        return b"".join([known[w] for w in words])

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id") -> DataFrame:
    """One row per piece: the whole document with its end id 0, or cuts of ``capacity`` ids if it is longer."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + b"\0\0\0\0"
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [key, "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(cut, f"`{key}` {kind}, {PIECES}")


def bin_patterns(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """``(bins, lengths)``: how many sequences to fill with pieces of these lengths.

    A bin takes the longest piece left, then always the longest that fits. Then
    its smallest piece gives way to two pieces left over, if some pair fills
    the widened gap further. The filling is repeated while the supply lasts.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    while left.any():
        fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the longest piece left of at most each size
        free, filling = capacity, []
        while free and (best := int(fits[free])):
            filling.append(best)
            free -= best
            left[best] -= 1
            if not left[best]:
                fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))
        smallest = filling[-1]
        if free and smallest > 1:
            room = free + smallest
            first = sizes[1:room][left[1:room] > 0]
            second = fits[np.minimum(room - first, first)]
            second = np.where((second == first) & (left[first] < 2), fits[first - 1], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                pair = int(both.argmax())
                left[smallest] += 1
                filling[-1:] = [int(first[pair]), int(second[pair])]
                left[filling[-2]] -= 1
                left[filling[-1]] -= 1
        used = np.bincount(filling, minlength=capacity + 1)
        again = int((left[used > 0] // used[used > 0]).min())
        left -= again * used
        yield again + 1, filling


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of at most ``capacity`` tokens.

    An empty table gives an empty result. Equal rows are separate pieces.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    taken: dict[int, int] = dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    for bins, filling in bin_patterns(counts, capacity):
        offset = 0
        for length in filling:
            slots.append((length, taken[length], taken[length] + bins, sequence - taken[length], offset))
            taken[length] += bins
            offset += length
        sequence += bins
    columns = "_length long, _from long, _to long, _shift long, offset long"
    ranked = running_start(pieces.withColumn("_one", F.lit(1).cast("long")), "length", "_one", [key, "piece", "start"])
    # Each pattern uses up a length but for less than one filling, so the slots number some thousands at any input size.
    placed = F.broadcast(pieces.sparkSession.createDataFrame(slots, columns))
    here = (F.col("length") == F.col("_length")) & (F.col("run_start") >= F.col("_from")) & (F.col("run_start") < F.col("_to"))
    return ranked.join(placed, here).select(*pieces.columns, (F.col("run_start") + F.col("_shift")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """Tokenize every document and pack the pieces; null texts are empty documents of one end id."""
    return pack(saved(token_pieces(docs, tokenizer, capacity, key), "pieces"), capacity, key)


def fill_stretch(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of every piece of one stretch; sequences are numbered by their first piece."""
    waiting = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    sequence, offset, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for bins, filling in bin_patterns({n: len(at) for n, at in waiting.items()}, capacity):
        used = 0
        for length in filling:
            taken, waiting[length] = waiting[length][:bins], waiting[length][bins:]
            sequence[taken], offset[taken] = np.arange(count, count + bins), used
            used += length
        count += bins
    first = np.full(count, len(lengths))
    np.minimum.at(first, sequence, np.arange(len(lengths)))
    return np.argsort(np.argsort(first))[sequence], offset


def pack_in_order(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", stretch_tokens: int = 2_000_000, chunk_rows: int = 2048
) -> DataFrame:
    """Like ``pack_documents``, with the sequences in the order of the documents.

    The order is cut into stretches of about ``stretch_tokens``, which are packed
    separately and numbered one after the other. So every stretch of sequences
    holds the documents, and the sources, of one stretch of the order. One row
    for every ``chunk_rows`` documents reaches the driver.
    """
    placed = with_row_places(docs.select(key, "text"))
    named = placed.select(F.struct(F.col(key).alias("key"), "file", "row").alias("at"), "text")
    pieces = saved(
        token_pieces(named, tokenizer, capacity, "at").select(
            F.col("at.key").alias(key), "piece", "start", "length", "ids_crc32", F.col("at.file").alias("_file"), F.col("at.row").alias("_row")
        ), "pieces",
    )
    chunk = F.floor(F.col("_row") / chunk_rows)
    sizes = pieces.groupBy("_file", chunk.alias("_chunk")).agg(F.sum("length").alias("n")).collect()
    stretches, stretch, tokens = [], 0, 0
    for n, r in enumerate(sorted(sizes, key=lambda r: (len(r["_file"]), r["_file"], r["_chunk"]))):  # part 100000 follows part 99999
        stretches.append((r["_file"], r["_chunk"], n, stretch))
        tokens += r["n"]
        if tokens >= stretch_tokens:
            stretch, tokens = stretch + 1, 0
    numbered = pieces.sparkSession.createDataFrame(stretches, "_in string, _part long, _nth long, _stretch long")
    dealt = pieces.join(F.broadcast(numbered), (F.col("_file") == F.col("_in")) & (chunk == F.col("_part"))).select(
        "_stretch", "_nth", "_row", key, *[c for c in pieces.columns if c not in (key, "_file", "_row")]
    )

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("_nth", "_row", "piece")])
        sequence, offset = fill_stretch(rows["length"].to_numpy(), capacity)
        return rows.drop_columns(["_nth", "_row"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = StructType([f for f in dealt.schema if f.name not in ("_nth", "_row")]).add("sequence_id", "long").add("offset", "long")
    packed = saved(dealt.groupBy("_stretch").applyInArrow(fill, schema), "stretches")
    before, starts = 0, []
    for r in sorted(packed.groupBy("_stretch").agg(F.max("sequence_id").alias("last")).collect()):
        starts.append((r["_stretch"], before))
        before += r["last"] + 1
    offsets = pieces.sparkSession.createDataFrame(starts, "_of long, _before long")
    return packed.join(F.broadcast(offsets), F.col("_stretch") == F.col("_of")).select(
        *[c for c in packed.columns if c not in ("_stretch", "sequence_id", "offset")],
        (F.col("sequence_id") + F.col("_before")).alias("sequence_id"), "offset",
    )
