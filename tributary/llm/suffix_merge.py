"""Sorted runs of suffixes: front coding, and merging without re-comparing known prefixes."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

_HEAD = struct.Struct("<HHHHI")
_OWNER = struct.Struct("<qI")

#: ``(suffix, before, owners)``: text from an anchor on, the text before it read backwards, and where this occurs.
Entry = tuple[bytes, bytes, list[tuple[int, int]]]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, given that the first ``known`` bytes agree."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    return n - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


def front_coded(run: Iterable[Entry]) -> bytes:
    """A sorted run, each entry stored as what differs from the one before it."""
    parts, last, last_before = [], b"", b""
    for suffix, before, owners in run:
        same, same_before = common_prefix(last, suffix), common_prefix(last_before, before)
        parts += [_HEAD.pack(same, len(suffix) - same, same_before, len(before) - same_before, len(owners)), suffix[same:], before[same_before:]]
        parts += [_OWNER.pack(*owner) for owner in owners]
        last, last_before = suffix, before
    return b"".join(parts)


def decoded(data: bytes) -> Iterator[tuple[int, Entry]]:
    """The entries of a front-coded run, each with the prefix length it shares with the one before it."""
    at, suffix, before = 0, b"", b""
    while at < len(data):
        same, rest, same_before, rest_before, n = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        suffix = suffix[:same] + data[at : at + rest]
        at += rest
        before = before[:same_before] + data[at : at + rest_before]
        at += rest_before
        yield same, (suffix, before, [_OWNER.unpack_from(data, at + i * _OWNER.size) for i in range(n)])
        at += n * _OWNER.size


def merged(runs: Sequence[bytes]) -> Iterator[tuple[int, Entry]]:
    """All entries of the runs in suffix order, each with the prefix length it shares with the one before it.

    A loser tree holds the runs' next entries. Each keeps the length of the
    prefix it shares with the last entry given out: of two entries the one that
    shares more comes first, and only entries that share equally much are
    compared, from that length on.
    """
    streams = [decoded(r) for r in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[Entry | None] = [None] * size
    shared = [-1] * size  # -1: the run has ended
    losers = [0] * size

    def advance(i: int) -> None:
        shared[i], heads[i] = next(streams[i], (-1, None)) if i < len(streams) else (-1, None)

    def play(i: int, j: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        if shared[i] < 0:
            return i, j
        a, b = heads[i][0], heads[j][0]
        both = common_prefix(a, b, shared[i])
        first, second = (i, j) if a[both : both + 1] <= b[both : both + 1] else (j, i)
        shared[second] = both
        return first, second

    for i in range(size):
        advance(i)
    winners = list(range(size)) * 2
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while shared[best] >= 0:
        yield shared[best], heads[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
