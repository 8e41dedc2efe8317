from __future__ import annotations

import collections
import itertools

import duckdb
import numpy as np
import pytest

from tests.conftest import rows_of
from tributary.plans import itemsets as M

BASKET_SCHEMA = "basket_id long, item int"
SMALL = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2], 4: [1, 3], 5: [2, 3, 4], 6: [5]}


def _rows(baskets):
    return [(b, i) for b, items in baskets.items() for i in items]


def brute_force(rows, support, max_size=None):
    """Frequent itemsets by enumerating every subset of every basket."""
    baskets = collections.defaultdict(set)
    singles = collections.Counter()
    for b, i in rows:
        if i is not None:
            baskets[b].add(i)
            singles[i] += 1
    n = len(baskets)
    t = n * support
    result = {(i,): c for i, c in singles.items() if c >= t}
    size = 2
    while max_size is None or size <= max_size:
        counts = collections.Counter()
        for items in baskets.values():
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
        level = {c: v for c, v in counts.items() if v >= t}
        if not level:
            break
        result.update(level)
        size += 1
    return result, n


def test_reports_match_the_worked_example(spark, tables):
    base = tables(basket_lines=(_rows(SMALL), BASKET_SCHEMA))
    lines = M.apriori_mining(spark, base, support=0.3).collect()
    sets = [r.line for r in sorted(lines, key=lambda r: (r.report, r.level, r.line)) if r.report == "itemsets"]
    assert sets == [
        "[1] from  k-1 list $ with frequence 4",
        "[2] from  k-1 list $ with frequence 4",
        "[3] from  k-1 list $ with frequence 4",
        "[1, 2] from  k-1 list [1] with frequence 3",
        "[1, 3] from  k-1 list [1] with frequence 3",
        "[2, 3] from  k-1 list [2] with frequence 3",
        "[1, 2, 3] from  k-1 list [1, 2] with frequence 2",
    ]
    rules = sorted(r.line for r in lines if r.report == "rules")
    assert rules == [
        "[1, 2] -> 3 with confidence 0.6666666666666666",
        "[1] -> 2 with confidence 0.75",
        "[1] -> 3 with confidence 0.75",
        "[2] -> 3 with confidence 0.75",
    ]
    capped = M.frequent_itemsets(spark, base, support=0.3, max_size=2)
    assert max(r.level for r in capped.collect()) == 2


def test_repeated_rows_count_for_single_items(spark, tables):
    base = tables(basket_lines=([(1, 7), (1, 7), (2, 8), (3, 8), (3, None)], BASKET_SCHEMA))
    got = {tuple(r["items"]): r["frequency"] for r in M.frequent_itemsets(spark, base, support=0.5).collect()}
    assert got == {(7,): 2, (8,): 2}
    lines = spark.read.parquet(f"{base}/basket_lines.parquet")
    distinct = M.mine(lines, 0.5, distinct_items=True).itemsets.collect()
    assert {tuple(r["items"]): r["frequency"] for r in distinct} == {(8,): 2}


def test_pruning_marks_infrequent_subsets(spark, tables):
    # [1,2] and [1,3] are frequent, [2,3] is not: candidate [1,2,3] is pruned.
    rows = _rows({1: [1, 2], 2: [1, 2], 3: [1, 3], 4: [1, 3], 5: [2], 6: [3]})
    base = tables(basket_lines=(rows, BASKET_SCHEMA))
    cands = {tuple(r["items"]): r["kept"] for r in M.candidate_pruning(spark, base, support=0.3).collect()}
    assert cands[(1, 2, 3)] is False
    freqs = {tuple(r["items"]): r["frequency"] for r in M.candidate_frequencies(spark, base, support=0.3).collect()}
    assert freqs[(1, 2, 3)] == 0 and freqs[(1, 2)] == 2 and freqs[(2, 3)] == 0


def test_empty_input_gives_nothing(spark, tables):
    base = tables(basket_lines=([(1, None)], BASKET_SCHEMA))
    assert M.frequent_itemsets(spark, base).count() == 0
    assert M.association_rules(spark, base).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_matches_brute_force_at_any_partitioning(spark, data_dir, partitions):
    base = f"{data_dir}/sf0.01"
    rows = duckdb.connect().execute(f"SELECT basket_id, item FROM '{base}/basket_lines.parquet'").fetchall()
    want, n = brute_force(rows, 0.05)
    lines = spark.read.parquet(f"{base}/basket_lines.parquet").repartition(partitions)
    result = M.mine(lines, 0.05)
    got = {tuple(r["items"]): r["frequency"] for r in result.itemsets.collect()}
    assert result.n == n and got == want
    rules = M.rules_from(result.itemsets, result.n).collect()
    assert len(rules) == sum(1 for s in want if len(s) >= 2)
    for r in rules:
        s = tuple(r.antecedent) + (r.consequent,)
        assert r.confidence == (want[s] / n) / (want[tuple(r.antecedent)] / n)


def test_item_pairs_and_histogram(spark, tables):
    rows = _rows(SMALL) + [(1, 1), (7, None)]
    base = tables(basket_lines=(rows, BASKET_SCHEMA))
    pairs = {(r.item_a, r.item_b): r.baskets for r in M.item_pair_counts(spark, base).collect()}
    assert pairs[(1, 2)] == 3 and pairs[(2, 4)] == 1 and (1, 5) not in pairs
    hist = rows_of(M.basket_size_histogram(spark, base))
    assert hist == [(0, 1), (1, 1), (2, 2), (3, 3)]


def test_approximate_itemsets_within_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = duckdb.connect().execute(f"SELECT basket_id, item FROM '{base}/basket_lines.parquet'").fetchall()
    exact, n = brute_force(rows, 0.04, max_size=3)
    got = {tuple(r["items"]): r["support"] for r in M.approx_frequent_itemsets(spark, base).collect()}
    for s, f in exact.items():
        if f / n >= 0.055:
            assert s in got
    for s, est in got.items():
        assert exact.get(s, 0) / n >= 0.045
        assert abs(est - exact[s] / n) <= 0.005


def test_sampled_itemsets_within_error(spark, tmp_path):
    # Made-up baskets: item i is in a share of 1 in i + 1, and basket 0 repeats item 90 without end.
    random = np.random.default_rng(8)
    rows = [(b, i) for i in range(1, 12) for b in np.flatnonzero(random.random(40_000) < 1 / (i + 1)).tolist()] + [(0, 90)] * 3000
    spark.createDataFrame(rows, BASKET_SCHEMA).write.parquet(f"{tmp_path}/basket_lines.parquet")
    exact, n = {(90,): 3000}, len({b for b, _ in rows})
    held = collections.defaultdict(set)
    for b, i in rows:
        held[b].add(i)
    for items in held.values():
        for size in (1, 2, 3):
            for s in itertools.combinations(sorted(items), size):
                if s != (90,):
                    exact[s] = exact.get(s, 0) + 1
    got = {tuple(r["items"]): r["support"] for r in M.approx_frequent_itemsets(spark, str(tmp_path), sample_baskets=25_000).collect()}
    assert {s for s, f in exact.items() if f / n >= 0.055} <= set(got)
    assert all(exact[s] / n >= 0.045 and abs(est - exact[s] / n) <= 0.005 for s, est in got.items())
    assert any(est != exact[s] / n for s, est in got.items())


def test_hot_basket_matches_brute_force(spark):
    # One basket holds a third of the rows, mostly repeats of six items.
    hot = [(0, i % 6 + 1) for i in range(600)]
    rest = [(b, (b * 7 + j) % 9 + 1) for b in range(1, 301) for j in range(4)]
    rows = hot + rest
    want, n = brute_force(rows, 0.1)
    result = M.mine(spark.createDataFrame(rows, BASKET_SCHEMA).repartition(8), 0.1)
    got = {tuple(r["items"]): r["frequency"] for r in result.itemsets.collect()}
    assert result.n == n
    assert got == want


def test_single_steps_and_reports_agree_with_the_worked_example(spark, tables):
    base = tables(basket_lines=(_rows(SMALL), BASKET_SCHEMA))
    generated = {(tuple(r["items"]), r.level) for r in M.candidate_generation(spark, base, 0.3).collect()}
    assert generated == {((1, 2), 2), ((1, 3), 2), ((2, 3), 2), ((1, 2, 3), 3)}
    counted = {tuple(r["items"]): r.frequency for r in M.support_count(spark, base, 0.3).collect()}
    assert counted == {(1, 2): 3, (1, 3): 3, (2, 3): 3, (1, 2, 3): 2}
    reports = M.apriori_mining(spark, base, 0.3).collect()
    for report, written in (("itemsets", M.itemset_report), ("rules", M.rule_report)):
        assert rows_of(written(spark, base, 0.3)) == sorted((r.line,) for r in reports if r.report == report)


def test_pruned_candidates_are_counted_only_on_request(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 3), (4, 1), (4, 3), (5, 1), (5, 2), (5, 3)], BASKET_SCHEMA)
    pruned = lambda **how: [(r["items"], r.frequency) for r in M.mine(lines, 0.4, **how).candidates.where("not kept").collect()]
    assert pruned() == [([1, 2, 3], None)]
    assert pruned(count_pruned=True) == [([1, 2, 3], 1)]


def test_baskets_beyond_a_bitmap_continue_in_another_chunk(spark):
    items = spark.range(40_000).selectExpr("id AS basket_id", "1 AS item")
    places = M.basket_places(items, 100)  # far more baskets than announced, all in one chunk
    assert places.select("chunk", "place").distinct().count() == 40_000
    assert places.agg({"place": "max"}).first()[0] < 32_768
