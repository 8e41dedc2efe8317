"""Generated inputs at 1, 3 and 8 input partitions, checked against brute force.

Inputs are small and irregular on purpose: repeated rows, null items,
self-loops, edges stored in both directions, and long runs of equal keys.
"""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_graph import EDGE_SCHEMA, brute_triangles
from tests.test_itemsets import BASKET_SCHEMA, brute_force
from tributary.operators import ordering as O
from tributary.plans import graph as G
from tributary.plans import itemsets as M
from tributary.plans import orders as Q

SETTINGS = settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
PARTITIONS = st.sampled_from([1, 3, 8])


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(1, 10), st.none() | st.integers(1, 6)), max_size=40),
    support=st.sampled_from([0.1, 0.25, 0.5]),
    partitions=PARTITIONS,
)
def test_mining_matches_brute_force(spark, rows, support, partitions):
    lines = spark.createDataFrame(rows, BASKET_SCHEMA).repartition(partitions)
    want, n = brute_force(rows, support)
    result = M.mine(lines, support)
    got = {tuple(r["items"]): r["frequency"] for r in result.itemsets.collect()}
    assert result.n == n
    assert got == want


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), max_size=40), partitions=PARTITIONS)
def test_triangles_match_brute_force(spark, edges, partitions):
    frame = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(partitions)
    want, _ = brute_triangles(edges)
    got = [tuple(r) for r in G.enumerate_triangles(G.canonical(frame)).collect()]
    assert len(got) == len(want)
    assert set(got) == want


@SETTINGS
@given(values=st.lists(st.integers(0, 3), max_size=60), partitions=PARTITIONS)
def test_zip_with_index_numbers_in_order(spark, values, partitions):
    frame = spark.createDataFrame(list(enumerate(values)), "id long, v int").repartition(partitions)
    by_value_then_id = O.zip_with_index(frame, "pos", [F.col("v"), F.col("id")]).collect()
    expected = {row_id: pos for pos, (row_id, _) in enumerate(sorted(enumerate(values), key=lambda r: (r[1], r[0])))}
    assert {r.id: r.pos for r in by_value_then_id} == expected
    # Ordered by the value alone, ties may take any order, but positions stay
    # consecutive and follow the value.
    by_value = sorted((r.pos, r.v) for r in O.zip_with_index(frame, "pos", [F.col("v")]).collect())
    assert [p for p, _ in by_value] == list(range(len(values)))
    assert [v for _, v in by_value] == sorted(values)


ORDERS = "o_orderkey long, o_orderstatus string"
LINES = "l_orderkey long, l_extendedprice double, l_shipdate string"
SHIP_DATES = [None, "1994-12-31", "1995-01-01", "1995-01-02", "1995-06-30", "1995-12-31", "1996-01-01"]


@SETTINGS
@given(
    orders=st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["F", "O", "f", None])), max_size=12),
    lines=st.lists(
        st.tuples(st.integers(1, 6), st.integers(1, 100_000).map(lambda c: c / 100), st.sampled_from(SHIP_DATES)),
        max_size=25,
    ),
    partitions=PARTITIONS,
)
def test_order_totals_match_pairwise_sums(spark, orders, lines, partitions):
    o = spark.createDataFrame(orders, ORDERS).repartition(partitions)
    li = spark.createDataFrame(lines, LINES).repartition(partitions)
    got = {r.orderkey: r.total_price for r in Q.order_prices(o, li, "F", "1995-01-01", "1995-12-31").collect()}
    want: dict[int, float] = {}
    for (ok, status), (lk, price, ship) in itertools.product(orders, lines):
        if status == "F" and ok == lk and ship is not None and "1995-01-01" < ship <= "1995-12-31":
            want[ok] = want.get(ok, 0) + round(price * 100)
    assert got == {k: cents / 100 for k, cents in want.items()}
