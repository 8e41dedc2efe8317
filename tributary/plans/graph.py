"""Undirected graphs: edge cleaning, degrees, triangles, components and cores.

Input is ``graph_edges(src, dst)``: repeated edges, both directions and
self-loops occur. The clean graph has one edge ``{u, v}`` per distinct pair of
different vertices, stored as ``u < v``.

Triangles are enumerated once each by orienting every edge from its end with
the smaller ``(degree, id)`` to the other end (Schank and Wagner; Chiba and
Nishizeki). Every vertex then has at most ``sqrt(2m)`` out-neighbours, so a hub
vertex, which would otherwise produce a quadratic number of wedges, is almost
never the apex: wedge generation stays near ``O(m^1.5)`` in total and bounded
per apex. The clean edge list is materialized once with a reliable
checkpoint, since degrees, orientation and the closing test all read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.ordering import ranked_top
from tributary.session import checkpoint_root
from tributary.sources.tables import read_table


def symmetrize(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge in both directions."""
    both = F.array(
        F.struct(F.col(src).alias(src), F.col(dst).alias(dst)),
        F.struct(F.col(dst).alias(src), F.col(src).alias(dst)),
    )
    return edges.select(F.inline(both))


def canonical(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(u, v)`` with ``u < v``, one row per distinct edge, self-loops dropped."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .distinct()
    )


def degrees(clean: DataFrame) -> DataFrame:
    """``(vertex, degree)``: distinct neighbours of every vertex of a clean edge list."""
    ends = clean.select(F.explode(F.array("u", "v")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def edge_degrees(clean: DataFrame, deg: DataFrame) -> DataFrame:
    """``(u, deg_u, v, deg_v)`` for every clean edge."""
    du = deg.select(F.col("vertex").alias("u"), F.col("degree").alias("deg_u"))
    dv = deg.select(F.col("vertex").alias("v"), F.col("degree").alias("deg_v"))
    return clean.join(du, "u").join(dv, "v").select("u", "deg_u", "v", "deg_v")


def orient_by_degree(with_degrees: DataFrame) -> DataFrame:
    """``(src, dst)``: each edge points away from its end with the smaller
    ``(degree, id)``."""
    u_first = (F.col("deg_u") < F.col("deg_v")) | ((F.col("deg_u") == F.col("deg_v")) & (F.col("u") < F.col("v")))
    return with_degrees.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
    )


def triads(oriented: DataFrame) -> DataFrame:
    """``(apex, lo, hi)`` for every pair of out-neighbours of a vertex, ``lo < hi`` by id."""
    a = oriented.select(F.col("src").alias("apex"), F.col("dst").alias("lo"))
    b = oriented.select(F.col("src").alias("apex"), F.col("dst").alias("hi"))
    return a.join(b, "apex").where(F.col("lo") < F.col("hi"))


def enumerate_triangles(clean: DataFrame) -> DataFrame:
    """``(apex, lo, hi)`` once per triangle of a clean edge list."""
    deg = degrees(clean)
    oriented = orient_by_degree(edge_degrees(clean, deg))
    closing = clean.select(F.col("u").alias("lo"), F.col("v").alias("hi"))
    return triads(oriented).join(closing, ["lo", "hi"], "left_semi").select("apex", "lo", "hi")


def _clean_edges(spark: SparkSession, base: str) -> DataFrame:
    checkpoint_root(spark)
    return canonical(read_table(spark, base, "graph_edges")).checkpoint(eager=True)


def canonical_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct undirected edges, smaller id first, without self-loops."""
    return canonical(read_table(spark, base, "graph_edges"))


_EDGES_CTE = """
WITH e AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM graph_edges WHERE src <> dst),
d AS (SELECT x AS vertex, COUNT(*) AS degree FROM (SELECT u AS x FROM e UNION ALL SELECT v FROM e) GROUP BY x)
"""

CANONICAL_EDGES_SQL = _EDGES_CTE + "SELECT u, v FROM e"


def vertex_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Distinct neighbours of every vertex on at least one edge."""
    return degrees(canonical_edges(spark, base))


VERTEX_DEGREES_SQL = _EDGES_CTE + "SELECT vertex, degree FROM d"


def triangles(spark: SparkSession, base: str) -> DataFrame:
    """Every triangle once, named from its lowest ``(degree, id)`` vertex."""
    return enumerate_triangles(_clean_edges(spark, base))


def triangles_job(spark: SparkSession, edges_path: str, output_path: str) -> None:
    """Read a Parquet edge list and write one ``(apex, lo, hi)`` line per triangle."""
    from tributary.sinks.text import WriteMode, write_text

    clean = canonical(spark.read.parquet(edges_path))
    write_text(enumerate_triangles(clean), output_path, WriteMode.OVERWRITE)


_TRIANGLES_CTE = _EDGES_CTE + """
, t AS (SELECT e1.u AS a, e1.v AS b, e2.v AS c
        FROM e e1 JOIN e e2 ON e1.u = e2.u AND e1.v < e2.v
        JOIN e e3 ON e3.u = e1.v AND e3.v = e2.v),
td AS (SELECT a, b, c, da.degree AS da, db.degree AS db, dc.degree AS dc
       FROM t JOIN d da ON da.vertex = a JOIN d db ON db.vertex = b JOIN d dc ON dc.vertex = c),
tri AS (
  SELECT CASE WHEN (da < db OR (da = db AND a < b)) AND (da < dc OR (da = dc AND a < c)) THEN a
              WHEN (db < dc OR (db = dc AND b < c)) THEN b ELSE c END AS apex, a, b, c FROM td)
"""

TRIANGLES_SQL = _TRIANGLES_CTE + """
SELECT apex, CASE WHEN apex = a THEN b ELSE a END AS lo, CASE WHEN apex = c THEN b ELSE c END AS hi FROM tri
"""


def vertex_triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex: degree, triangles through it and local clustering coefficient."""
    clean = _clean_edges(spark, base)
    deg = degrees(clean)
    per_vertex = (
        enumerate_triangles(clean)
        .select(F.explode(F.array("apex", "lo", "hi")).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    joined = deg.join(per_vertex, "vertex", "left").select(
        "vertex", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return joined.withColumn(
        "clustering", F.when(F.col("degree") >= 2, F.col("triangles") / pairs).otherwise(F.lit(None).cast("double"))
    )


VERTEX_TRIANGLE_COUNTS_SQL = _TRIANGLES_CTE + """
, per AS (SELECT x AS vertex, COUNT(*) AS n FROM (SELECT a AS x FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY x)
SELECT d.vertex, d.degree, COALESCE(per.n, 0) AS triangles,
       CASE WHEN d.degree >= 2 THEN COALESCE(per.n, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM d LEFT JOIN per ON per.vertex = d.vertex
"""


def top_degree_vertices(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the most distinct neighbours, ranked."""
    deg = vertex_degrees(spark, base)
    return ranked_top(deg, [F.desc("degree"), F.asc("vertex")], k).select("rank", "vertex", "degree")


TOP_DEGREE_VERTICES_SQL = _EDGES_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY degree DESC, vertex) AS INTEGER) AS rank, vertex, degree
FROM d ORDER BY degree DESC, vertex LIMIT 10
"""


def sampled_wedges(ranked: DataFrame, rate: float, seed: int) -> DataFrame:
    """``(lo, hi)`` for a share ``rate`` of the pairs of out-neighbours; every pair once at rate 1.

    ``ranked`` is ``src, dst, place`` with the out-edges of a vertex numbered
    from 0. The edge at place j makes j pairs with the edges before it, and
    draws as many of them as its share asks for, without listing the others.
    """
    if rate >= 1:
        picks = F.sequence(F.lit(0), F.col("place") - 1)
    else:
        chance = F.pmod(F.xxhash64("src", "dst", F.lit(seed)), F.lit(2**40)) / F.lit(float(2**40))
        drawn = F.floor(F.col("place") * F.lit(rate) + chance)
        numbers = F.when(drawn > 0, F.sequence(F.lit(1).cast("long"), drawn)).otherwise(F.array().cast("array<bigint>"))
        picks = F.transform(numbers, lambda i: F.pmod(F.xxhash64("src", "dst", i, F.lit(seed)), F.col("place")).cast("int"))
    one = ranked.where("place > 0").select("src", F.col("dst").alias("_one"), F.explode(picks).alias("place"))
    return one.join(ranked, ["src", "place"]).select(F.least("_one", "dst").alias("lo"), F.greatest("_one", "dst").alias("hi"))


def approx_triangle_count(spark: SparkSession, base: str, closed_wedges: int = 4000, seed: int = 29) -> DataFrame:
    """Estimated number of triangles, from a sample of wedges of the degree-oriented graph.

    Every triangle closes exactly one such wedge, so the closed wedges of the
    sample divided by its rate estimate the triangles. The sample grows until
    it holds ``closed_wedges`` closed ones, which puts the standard error near
    ``1 / sqrt(closed_wedges)``, or until it is the whole graph.
    """
    clean = _clean_edges(spark, base)
    place = F.row_number().over(Window.partitionBy("src").orderBy("dst")) - 1
    ranked = orient_by_degree(edge_degrees(clean, degrees(clean))).withColumn("place", place).checkpoint(eager=True)
    closing = clean.select(F.col("u").alias("lo"), F.col("v").alias("hi"))
    wedges = ranked.agg(F.sum("place")).first()[0] or 0
    rate = min(1.0, 10 * closed_wedges / max(wedges, 1))
    while True:
        closed = sampled_wedges(ranked, rate, seed).join(closing, ["lo", "hi"], "left_semi").count()
        if closed >= closed_wedges or rate >= 1:
            return spark.range(1).select(F.lit(closed / rate).alias("triangles"))
        rate = min(1.0, rate * max(2.0, 1.5 * closed_wedges / max(closed, 1)))


# ---------------------------------------------------------------------------
# The enumeration steps one at a time.


def symmetrize_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every stored edge in both directions."""
    return symmetrize(read_table(spark, base, "graph_edges"))


SYMMETRIZE_EDGES_SQL = "SELECT src, dst FROM graph_edges UNION ALL SELECT dst AS src, src AS dst FROM graph_edges"


def edge_degrees_of_graph(spark: SparkSession, base: str) -> DataFrame:
    """``(u, deg_u, v, deg_v)`` for every clean edge."""
    clean = _clean_edges(spark, base)
    return edge_degrees(clean, degrees(clean))


EDGE_DEGREES_SQL = _EDGES_CTE + """
SELECT e.u, du.degree AS deg_u, e.v, dv.degree AS deg_v FROM e JOIN d du ON du.vertex = e.u JOIN d dv ON dv.vertex = e.v
"""


def oriented_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every clean edge pointing away from its lower ``(degree, id)`` end."""
    clean = _clean_edges(spark, base)
    return orient_by_degree(edge_degrees(clean, degrees(clean)))


_ORIENTED_CTE = _EDGES_CTE + """
, o AS (SELECT CASE WHEN du.degree < dv.degree OR (du.degree = dv.degree AND e.u < e.v) THEN e.u ELSE e.v END AS src,
               CASE WHEN du.degree < dv.degree OR (du.degree = dv.degree AND e.u < e.v) THEN e.v ELSE e.u END AS dst
        FROM e JOIN d du ON du.vertex = e.u JOIN d dv ON dv.vertex = e.v)
"""

ORIENTED_EDGES_SQL = _ORIENTED_CTE + "SELECT src, dst FROM o"


def graph_triads(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of out-neighbours of every vertex of the oriented graph."""
    clean = _clean_edges(spark, base)
    return triads(orient_by_degree(edge_degrees(clean, degrees(clean)))).select("apex", "lo", "hi")


TRIADS_SQL = _ORIENTED_CTE + """
SELECT a.src AS apex, a.dst AS lo, b.dst AS hi FROM o a JOIN o b ON a.src = b.src AND a.dst < b.dst
"""


# ---------------------------------------------------------------------------
# Reachability and density.


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number, and a sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components_of(edges: DataFrame) -> DataFrame:
    """``vertex, component`` of every vertex of ``edges`` (``src, dst``); a component is named by its smallest vertex.

    Alternating star contraction (Kiveris et al., SoCC 2014): each round links
    the larger neighbours of every vertex to its smallest neighbour, and then
    the smaller ones. The edges of a component become a star around its
    smallest vertex after a number of rounds that grows with the logarithm of
    the graph's size, so a long chain takes few of them.
    """
    checkpoint_root(edges.sparkSession)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    # Edges point from the larger vertex ``a`` to the smaller ``b``.
    links = canonical(edges).select(F.col("v").alias("a"), F.col("u").alias("b")).checkpoint(eager=True)
    before = None
    while before != (now := _fingerprint(links)):
        before = now
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("at")).agg(F.least("at", F.min("b")).alias("least"))
        large = both.join(nearest, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = large.checkpoint(eager=True)
        smallest = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
        small = large.join(smallest, F.col("a") == F.col("at"))
        ends = F.explode(F.array("a", "b")).alias("a")
        links = small.select(ends, F.col("least").alias("b")).where("a <> b").distinct().checkpoint(eager=True)
    return vertices.join(links, F.col("vertex") == F.col("a"), "left").select("vertex", F.coalesce("b", "vertex").alias("component"))


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """The smallest vertex that each vertex can reach; one without other neighbours is its own component."""
    return components_of(read_table(spark, base, "graph_edges"))


def core_numbers_of(clean: DataFrame) -> DataFrame:
    """``vertex, core`` for every vertex of a clean edge list (``u, v``).

    Every vertex starts with its degree as an upper limit and lowers it to the
    largest h for which h neighbours have a limit of at least h (Montresor et
    al., PODC 2011). What no longer changes is the core number. Neighbours are
    counted by their limit before they are exchanged, so a hub is a few rows.
    """
    both = clean.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))).checkpoint(eager=True)
    limits = both.groupBy(F.col("u").alias("vertex")).agg(F.count(F.lit(1)).alias("core")).checkpoint(eager=True)
    down = Window.partitionBy("u").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        met = both.join(limits, F.col("v") == F.col("vertex")).groupBy("u", "core").agg(F.count(F.lit(1)).alias("n"))
        reached = met.select("u", F.least("core", F.sum("n").over(down)).alias("h")).groupBy("u").agg(F.max("h").alias("h"))
        after = limits.join(reached, F.col("vertex") == F.col("u")).select("vertex", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("moved"))
        after = after.checkpoint(eager=True)
        limits = after.drop("moved")
        if after.where("moved").isEmpty():
            return limits


def core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """How deep every vertex lies in the densely connected core of the graph."""
    return core_numbers_of(_clean_edges(spark, base))
