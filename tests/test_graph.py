from __future__ import annotations

import collections
import itertools

import duckdb
import numpy as np

from tests.conftest import rows_of
from tributary.plans import graph as G

EDGE_SCHEMA = "src long, dst long"
# Vertices 4 and 5 tie in degree, and the triangle (10, 4, 6) is named from its largest id.
SMALL = [(2, 8), (2, 9), (3, 7), (3, 8), (4, 5), (4, 6), (4, 10), (5, 6), (5, 7), (6, 9), (6, 10), (8, 9)]


def brute_triangles(edges):
    nbrs = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    deg = {v: len(n) for v, n in nbrs.items()}
    out = set()
    for a, b, c in itertools.combinations(sorted(nbrs), 3):
        if b in nbrs[a] and c in nbrs[a] and c in nbrs[b]:
            apex = min((a, b, c), key=lambda v: (deg[v], v))
            lo, hi = sorted(v for v in (a, b, c) if v != apex)
            out.add((apex, lo, hi))
    return out, deg


def test_worked_example(spark, tables):
    base = tables(graph_edges=(SMALL, EDGE_SCHEMA))
    assert set(rows_of(G.triangles(spark, base))) == {(2, 8, 9), (4, 5, 6), (10, 4, 6)}
    assert rows_of(G.vertex_degrees(spark, base)) == [(2, 2), (3, 2), (4, 3), (5, 3), (6, 4), (7, 2), (8, 3), (9, 3), (10, 2)]
    assert set(rows_of(G.graph_triads(spark, base))) == {(2, 8, 9), (3, 7, 8), (4, 5, 6), (10, 4, 6)}
    noisy = tables(graph_edges=(SMALL + [(9, 2), (3, 3), (8, 9), (6, 4)], EDGE_SCHEMA))
    assert rows_of(G.triangles(spark, noisy)) == rows_of(G.triangles(spark, base))
    assert rows_of(G.canonical_edges(spark, noisy)) == sorted(SMALL)


def test_matches_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    edges = duckdb.connect().execute(f"SELECT src, dst FROM '{base}/graph_edges.parquet'").fetchall()
    want, deg = brute_triangles(edges)
    got = rows_of(G.triangles(spark, base))
    assert len(got) == len(want) and set(got) == want
    per_vertex = {r.vertex: r for r in G.vertex_triangle_counts(spark, base).collect()}
    assert sum(r.triangles for r in per_vertex.values()) == 3 * len(want)
    for v, r in per_vertex.items():
        assert r.degree == deg[v]
        if r.degree < 2:
            assert r.clustering is None
        else:
            assert 0.0 <= r.clustering <= 1.0
    approx = G.approx_triangle_count(spark, base).first().triangles
    assert approx == float(len(want))


def test_sampled_triangle_count_is_close(spark, tmp_path):
    # Made-up graph: 600 vertices, each pair joined with probability 0.15.
    random = np.random.default_rng(4)
    edges = [(a, b) for a in range(600) for b in np.flatnonzero(random.random(a) < 0.15).tolist()]
    spark.createDataFrame(edges, EDGE_SCHEMA).write.parquet(f"{tmp_path}/graph_edges.parquet")
    exact = G.triangles(spark, str(tmp_path)).count()
    assert exact > 50_000
    for seed in (1, 2, 3):
        estimate = G.approx_triangle_count(spark, str(tmp_path), closed_wedges=2000, seed=seed).first().triangles
        assert estimate != exact and abs(estimate - exact) <= 0.1 * exact


def test_no_triangles_gives_zero(spark, tables):
    base = tables(graph_edges=([(1, 2), (2, 3)], EDGE_SCHEMA))
    assert G.approx_triangle_count(spark, base).first().triangles == 0.0
    assert rows_of(G.top_degree_vertices(spark, base)) == [(1, 2, 2), (2, 1, 1), (3, 3, 1)]


def test_hub_vertex_matches_brute_force(spark):
    # A hub joined to every vertex of a ring: each ring edge closes one triangle.
    ring = [(v, v % 200 + 1) for v in range(1, 201)]
    spokes = [(0, v) for v in range(1, 201)]
    edges = ring + spokes + [(v, 0) for v in range(1, 201, 7)]
    want, _ = brute_triangles(edges)
    frame = spark.createDataFrame(edges, EDGE_SCHEMA).repartition(8)
    got = [tuple(r) for r in G.enumerate_triangles(G.canonical(frame)).collect()]
    assert len(want) == 200
    assert len(got) == len(want) and set(got) == want


def components_by_force(edges):
    name = {v: v for e in edges for v in e}

    def root(v):
        while name[v] != v:
            name[v] = v = name[name[v]]
        return v

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        name[high] = low
    return sorted((v, root(v)) for v in name)


def cores_by_force(edges):
    """Peels vertices of the smallest degree, one at a time."""
    near = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for n in near.pop(v):
            near[n].discard(v)
    return sorted(core.items())


def test_components_and_cores_match_brute_force(spark, tables):
    rng = np.random.default_rng(12)
    chain = [(i + 1000, i + 1001) for i in range(0, 40)]
    hub = [(5000, i) for i in range(5001, 5080)] + [(5001, 5002), (5002, 5003), (5001, 5003)]
    dense = [(int(a), int(b)) for a, b in rng.integers(0, 60, (400, 2))]
    edges = chain + hub + dense + [(7, 7), (9000, 9000), (1005, 1004)]
    base = tables(graph_edges=(edges, EDGE_SCHEMA))
    assert rows_of(G.connected_components(spark, base)) == components_by_force(edges)
    assert rows_of(G.core_numbers(spark, base)) == cores_by_force(edges)
    empty = tables(graph_edges=([], EDGE_SCHEMA))
    assert G.connected_components(spark, empty).count() == G.core_numbers(spark, empty).count() == 0


def test_components_and_cores_of_the_sample_graph(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_dir}/{folder}"
        edges = [tuple(r) for r in spark.read.parquet(f"{base}/graph_edges.parquet").select("src", "dst").collect()]
        assert rows_of(G.connected_components(spark, base)) == components_by_force(edges)
        assert rows_of(G.core_numbers(spark, base)) == cores_by_force(edges)
