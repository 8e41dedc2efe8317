"""How far the word use of each source lies from that of the others.

The counts of a language form a matrix of groups and terms. Each task holds
some of its columns as a K-squared quadtree: quadrants without any count are
priced at once from their width, and leaves that hold counts are compared for
several groups at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import saved

#: ASCII letters (as a-z) and all bytes of other characters make terms; the rest separates them.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_counts(docs: DataFrame, held_terms: int = 500_000) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it, in parts to be summed.

    Every group also has one row with a null term, so groups without terms are
    not lost. Tasks pass on what they hold beyond ``held_terms`` terms.
    """

    def table(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        sizes = [len(n) for n, _ in groups.values()]
        columns = [np.repeat(np.array([g[i] for g in groups], object), sizes) for i in (0, 1)]
        terms = pa.array([t for n, _ in groups.values() for t in n], pa.binary()).cast(pa.string())
        counts = [[c for n, _ in groups.values() for c in n.values()], [d[t] for n, d in groups.values() for t in n]]
        found = [*(pa.array(c, pa.string()) for c in columns), terms, *(pa.array(c, pa.int64()) for c in counts)]
        return pa.RecordBatch.from_arrays(found, ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n, held = groups.setdefault((lang, source), (Counter({None: 0}), Counter()))
                words = text.encode().translate(_TERM_BYTES).split()
                n.update(words)
                held.update(set(words))
            if sum(len(n) for n, _ in groups.values()) > held_terms:
                yield table(groups)
                groups = {}
        if groups:
            yield table(groups)

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(part: Column, whole: Column) -> Column:
    """``1 + floor(10**9 * part / whole)`` for ``part <= whole``, by exact long division of integers."""
    div = lambda a: F.call_function("div", a, whole)
    result, rest = div(part), part % whole
    for _ in range(3):
        result, rest = result * 1000 + div(rest * 1000), rest * 1000 % whole
    return result + 1


class CountTree:
    """A K-squared tree (K = 2) over leaves of ``ROWS`` groups and ``TERMS`` terms.

    ``held[level]`` has the quadrants with a count in them; a quadrant of one
    level covers four of the level below. ``absent`` is each group's share of
    a term that it does not have.
    """

    ROWS, TERMS = 4, 64

    def __init__(self, row: np.ndarray, term: np.ndarray, shares: np.ndarray, absent: np.ndarray):
        self.absent = absent
        self.terms = int(term.max(initial=-1)) + 1
        if self.terms:  # terms with the same few groups lie together, so that the other groups' quadrants stay empty
            first = np.full(self.terms, len(absent))
            np.minimum.at(first, term, row)
            place = np.empty(self.terms, np.int64)
            place[np.lexsort((first, -np.bincount(term)))] = np.arange(self.terms)
            term = place[term]
        self.leaves: dict[tuple[int, int], np.ndarray] = {}
        at = np.stack([row // self.ROWS, term // self.TERMS])
        order = np.lexsort(at)
        starts = np.flatnonzero(np.diff(at[:, order], axis=1, prepend=-1).any(axis=0))
        for part in np.split(order, starts[1:]) if len(order) else []:
            i, c = (int(x) for x in at[:, part[0]])
            leaf = self._absent(i, self._width(0, c))
            leaf[row[part] - i * self.ROWS, term[part] - c * self.TERMS] = shares[part]
            self.leaves[i, c] = leaf
        self.held = [set(self.leaves)]
        while max((max(q) for q in self.held[-1]), default=0) or (1 << len(self.held) - 1) * self.ROWS < len(absent):
            self.held.append({(i // 2, c // 2) for i, c in self.held[-1]})

    def _width(self, level: int, c: int) -> int:
        """How many terms column ``c`` of quadrants covers."""
        size = self.TERMS << level
        return min(self.terms, (c + 1) * size) - c * size

    def _rows(self, level: int, i: int) -> slice:
        size = self.ROWS << level
        return slice(i * size, (i + 1) * size)

    def _absent(self, i: int, width: int) -> np.ndarray:
        return np.repeat(self.absent[self._rows(0, i), None], width, axis=1)

    def distances(self, first: int, last: int) -> np.ndarray:
        """The summed difference of shares between the groups from ``first`` (a multiple of ``ROWS``) to before ``last`` and all groups."""
        groups = len(self.absent)
        last = min(last, groups)
        total = np.zeros((max(last - first, 0), groups), np.int64)
        waiting = [(len(self.held) - 1, 0, 0, 0)]
        while waiting:
            level, i, j, c = waiting.pop()
            one, two, width = self._rows(level, i), self._rows(level, j), self._width(level, c)
            if width <= 0 or one.start >= last or one.stop <= first or two.start >= groups:
                continue
            inside = first <= one.start and min(one.stop, groups) <= last
            if inside and (i, c) not in self.held[level] and (j, c) not in self.held[level]:
                apart = width * np.abs(self.absent[one, None] - self.absent[two])
            elif level:
                waiting += [(level - 1, 2 * i + a, 2 * j + b, 2 * c + d) for a in (0, 1) for b in (0, 1) for d in (0, 1)]
                continue
            else:
                a, b = (self.leaves[k, c] if (k, c) in self.leaves else self._absent(k, width) for k in (i, j))
                apart = np.abs(a[:, None] - b).sum(axis=2)[: last - one.start]
            total[one.start - first : one.start - first + len(apart), two] += apart
        return total


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, cells_per_task: int = 400_000, band: int = 512) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources differ most, and by which terms.

    Each language keeps the terms that at least ``least_docs`` of its documents
    hold. A group (language and source) gives every kept term a smoothed share
    in thousand-millionths. Part ``pair`` has the summed difference of shares
    to every other source of the language, part ``term`` the ``top`` terms that
    the group has oftener than its language does.

    Null columns count as empty strings, repeated rows as further documents.
    Groups without terms take part; without kept terms all pairs differ by 0.
    An empty table gives no rows.
    """
    counts = saved(term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("held"), F.count("*").alias("cells"))
    terms = saved(terms.where(F.col("held") >= least_docs), "kept-terms")
    kept = counts.join(terms.select("lang", "term", "lang_n"), ["lang", "term"])
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"), F.sum("cells").alias("cells"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    whole = lambda total: F.greatest(F.col(total) + 5 * F.col("terms"), F.lit(1))
    groups = saved(
        groups.withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(5), whole("total"))).otherwise(0))
        .withColumn("blocks", F.ceil(F.greatest("cells", F.lit(1)) / cells_per_task).cast("int"))
        .withColumn("bands", F.ceil(F.count("*").over(Window.partitionBy("lang")) / band).cast("int")),
        "source-groups",
    )
    priced = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n") + 5, whole("total")))

    above = priced.select("lang", "source", F.col("term").alias("item"), (F.col("p") - share(F.col("lang_n") + 5, whole("lang_total"))).alias("value"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    by_term = ranked(above.where("value > 0")).where(F.col("rank") <= top)

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own_block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    cells = priced.select("lang", "source", "term", "p", own_block.alias("block"), numbers("bands").alias("band"))
    rows = groups.select("lang", "source", "absent", "bands", numbers("blocks").alias("block")).select("*", numbers("bands").alias("band"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table, cells: pa.Table) -> pa.Table:
        rows = rows.sort_by("source")
        names, first = rows["source"].combine_chunks(), key[2].as_py() * band
        row = pc.index_in(cells["source"], value_set=names).to_numpy()
        term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        apart = CountTree(row, term, cells["p"].to_numpy(), rows["absent"].to_numpy()).distances(first, first + band)
        one, two = np.indices(apart.shape).reshape(2, -1)
        found = [pa.array(np.full(len(one), key[0].as_py(), object), pa.string()), names.take(pa.array(one + first)), names.take(pa.array(two)), pa.array(apart.reshape(-1))]
        return pa.table(found, names=["lang", "source", "item", "value"])

    keys = ("lang", "block", "band")
    parts = rows.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInArrow(compare, "lang string, source string, item string, value long")
    by_pair = ranked(parts.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return by_pair.withColumn("part", F.lit("pair")).select(*columns).union(by_term.withColumn("part", F.lit("term")).select(*columns))
