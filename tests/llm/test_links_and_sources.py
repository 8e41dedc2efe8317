"""Hard negatives, the n-gram join and source divergence against brute force.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tributary.llm import signature_trees
from tributary.llm.hard_negatives import best_in_slots, hard_negatives
from tributary.llm.signature_trees import jaccard_components, smallest_pairs, tree_links
from tributary.llm.source_divergence import CountTree, share, source_divergence, term_counts

VECTORS = "vec_id long, label int, codes array<long>, note string"


def negatives_by_force(rows, anchors, low=50, high=95):
    found = []
    for a, label, codes in rows:
        if a % anchors:
            continue
        score = {i: sum(x * y for x, y in zip(codes, v, strict=True)) for i, _, v in rows}
        ranked = sorted((i for i, _, _ in rows if i != a), key=lambda i: (-score[i], i))
        other = {i for i, name, _ in rows if name != label}
        for p in [i for i in ranked if i not in other][:5]:
            window = [i for i in ranked if i in other and low * score[p] <= 100 * score[i] <= high * score[p]]
            found += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(window[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [4, 2**28])
def test_hard_negatives_match_brute_force(spark, size):
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 5, (90, 3)) * size  # few values, so many scores are equal; large ones need integers
    rows = [(i, int(rng.integers(3)) if i % 4 else 0, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3, *rows[3][1:], "again"), (200, None, [1, 1, 1], None), (205, 1, None, None), (None, 1, [9, 9, 9], None), (210, 1, [7, 7], "short")]
    frame = spark.createDataFrame([(*r, None) for r in rows] + odd, VECTORS).repartition(4)
    got = hard_negatives(frame, F.col("vec_id") % 5 == 0, block_rows=20, anchor_rows=4)
    want = negatives_by_force(rows, 5)
    assert rows_of(got) == want and len(want) > 50
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_slots_hold_the_best_columns_between_two_limits():
    scores = np.array([[9.0, 5, 7, 7, 1, -np.inf]])
    found = [tuple(int(x[0]) for x in f) for f in best_in_slots(scores, np.array([[8.0, 5, -np.inf]]), 1)]
    assert found == [(0, 0, 2, 7), (0, 1, 1, 5)]


def components_by_force(texts, width=3, percent=90):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}
    name = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {d: low if n == high else n for d, n in name.items()}
    return sorted((d, len(sets[d]), name[d]) for d in sets)


def test_jaccard_components_match_brute_force(spark):
    """Families of near copies on both sides of the limit, one of them larger than a tree may hold."""
    rng, texts = random.Random(6), {}
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    for family, members in enumerate((60, 12, 5, 2, 1, 1)):
        base = [word() for _ in range(150)]
        for i in range(members):
            words = list(base)
            for _ in range(rng.choice((0, 1, 2, 4))):
                words[rng.randrange(150)] = word()
            texts[family * 100 + i] = " ".join(words)
    texts |= {900: None, 901: "", 902: " \n", 903: "one", 904: "ONE", 905: "one two", 906: texts[0] + " " + texts[0], 907: " ".join(word() for _ in range(9000))}
    rows = [(d, t, "x", 1) for d, t in texts.items()] + [(0, texts[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string, size int").repartition(3)
    want = components_by_force(texts)
    got = jaccard_components(docs, block_rows=16).distinct()
    assert rows_of(got) == want
    assert 10 < len({n for _, _, n in want}) < 60
    assert jaccard_components(docs.limit(0)).count() == 0


def test_trees_find_links_without_comparing_all_pairs(monkeypatch):
    rng, compared = np.random.default_rng(2), []
    bases = [np.unique(rng.integers(0, 2**60, 200)) for _ in range(40)]
    sets = [np.sort(np.concatenate([b[:195], rng.integers(0, 2**60, 5)])) for b in bases for _ in range(5)]
    overlap = np.intersect1d
    monkeypatch.setattr(signature_trees.np, "intersect1d", lambda *a, **k: compared.append(1) or overlap(*a, **k))
    found = tree_links(np.arange(200), sets, 90)
    assert len(found) == 160 and all(a // 5 == b // 5 for a, b in found)
    assert len(compared) < 400  # of 19,900 pairs
    assert tree_links(np.array([7, 7, 7]), sets[:3], 90) == []


def test_similar_sets_share_their_smallest_shingles():
    one = np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert (smallest_pairs(one) == smallest_pairs(one[::-1])).all()
    assert 8 < (smallest_pairs(one) == smallest_pairs(one[:930])).sum() <= 17


def divergence_by_force(rows, least, top):
    term = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    counts, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in [[x or "" for x in r] for r in rows]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text)]
        counts[lang, source].update(words)
        held[lang].update(set(words))
    out = []
    for lang, docs in held.items():
        kept = [t for t, n in docs.items() if n >= least]
        groups = {s: c for (name, s), c in counts.items() if name == lang}
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        whole, own = shares(sum(groups.values(), collections.Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in own.items() if o != s)
            above = sorted((whole[t] - p[t], t.encode(), t) for t in kept if groups[s][t] and p[t] > whole[t])[:top]
            out += [(lang, s, part, item, -v, k) for part, found in (("pair", pairs), ("term", above)) for k, (v, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_divergence_matches_brute_force(spark):
    rng = random.Random(9)
    words = ["the", "The", "é", "Éa", "naïve", "x1y", "中文", "a-b", *("w" + "".join(rng.choices("abc", k=3)) for _ in range(90))]
    rows = [(rng.choice(("en", "de")), f"s{min(int(rng.expovariate(0.3)), 11)}", " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(400)]
    rows += [("en", "empty", None), (None, None, "the the"), ("xx", "a", "rare"), ("xx", "b", "12 34"), rows[0]]
    docs = spark.createDataFrame([(*r, "t", 5) for r in rows], "lang string, source string, text string, term string, n int").repartition(4)
    got = source_divergence(docs, least_docs=20, top=7, cells_per_task=100, band=8)
    want = divergence_by_force(rows, 20, 7)
    assert rows_of(got) == want
    assert {r[4] for r in want if r[0] == "xx"} == {0} and len(want) > 250
    assert source_divergence(docs.limit(0)).count() == 0


def test_term_counts_are_passed_on_in_parts(spark):
    docs = spark.createDataFrame([("en", "a", f"w{chr(97 + i % 26)} x x") for i in range(60)], "lang string, source string, text string").coalesce(1)
    parts = term_counts(docs, held_terms=1)
    assert {r.term: (r.n, r.held) for r in parts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("docs").alias("held")).collect()}["x"] == (120, 60)


def test_shares_are_exact_for_large_counts(spark):
    pairs = [(5, 7), (7, 7), (10**15 - 1, 10**15 + 3), (123456789012345, 987654321098765), (0, 9)]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", share(F.col("a"), F.col("b")).alias("p")).collect()
    assert all(r.p == 1 + 10**9 * r.a // r.b for r in got)


def test_empty_quadrants_are_priced_like_full_ones():
    rng = np.random.default_rng(4)
    counts = np.where(rng.random((37, 700)) < 0.02, rng.integers(1, 99, (37, 700)), 0)
    counts[0] += 1
    absent = rng.integers(1, 9, 37)
    matrix = np.where(counts > 0, counts + 10, absent[:, None])
    row, term = np.nonzero(counts)
    tree = CountTree(row, term, matrix[row, term], absent)
    want = np.abs(matrix[:, None] - matrix).sum(axis=2)
    assert (np.concatenate([tree.distances(i, i + 8) for i in range(0, 37, 8)]) == want).all()
