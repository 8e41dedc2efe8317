from __future__ import annotations

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tributary.operators import aggregates as A
from tributary.operators import joins as J
from tributary.operators import ordering as O
from tributary.operators import partitioning as P
from tributary.operators import udfs as U
from tributary.operators.iteration import DeltaLog, iterate_delta


def test_zip_with_index_is_consecutive(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("v"))
    got = O.zip_with_index(df, "pos", [F.col("v")]).collect()
    assert sorted(r.pos for r in got) == list(range(1000))
    assert all(r.pos == r.v for r in got)


def test_group_top_k_and_first(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    top = rows_of(O.group_top_k(df, ["k"], [F.desc("v")], 2), "k", "v", "rank")
    assert top == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]
    counts = {r.k: r["count"] for r in O.group_first(df, ["k"], 2).groupBy("k").count().collect()}
    assert counts == {"a": 2, "b": 1}


def test_aggregates_and_reducers(spark):
    df = spark.createDataFrame([("x", 1, "p"), ("x", 4, "q"), ("y", 2, "r"), (None, 3, "s")], "k string, v long, tag string")
    out = rows_of(A.aggregate(df, ["k"], [("sum", "v"), ("max", "v")], carry_order=[F.col("v")]))
    assert out == [("x", 5, 4, "p"), ("y", 2, 2, "r"), (None, 3, 3, "s")]
    folded = rows_of(A.group_reduce(df.select("k", "v"), ["k"], lambda a, b: {"k": a["k"], "v": a["v"] + b["v"]}, "k string, v long"))
    assert folded == [("x", 5), ("y", 2), (None, 3)]
    total = A.global_reduce(df.select("v").repartition(3), lambda a, b: {"v": a["v"] + b["v"]}, "v long").collect()
    assert [r.v for r in total] == [10]
    empty = df.where(F.lit(False)).select("v")
    assert A.global_reduce(empty, lambda a, b: a, "v long").count() == 0
    assert A.global_aggregate(empty, [("sum", "v")]).count() == 0


def test_reduce_group_with_combiner(spark):
    df = spark.range(0, 100, 1, 4).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "v": [pdf["v"].sum()]})

    got = rows_of(A.reduce_group(df, ["k"], total, "k long, v long", combine=total))
    assert got == [(0, sum(range(0, 100, 3))), (1, sum(range(1, 100, 3))), (2, sum(range(2, 100, 3)))]


def test_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (2, "b2")], "k long, l string")
    right = spark.createDataFrame([(2, "x"), (3, "y"), (None, "m")], "k long, r string")
    assert rows_of(J.join(left, right, ["k"], ["k"]).select("left.l", "right.r")) == [("b", "x"), ("b2", "x")]
    assert rows_of(J.anti_join(left, right, ["k"], ["k"]), "l") == [("a",), ("n",)]
    assert rows_of(J.semi_join(left, right, [0], [0]), "l") == [("b",), ("b2",)]
    grouped = J.co_group(left, right, ["k"], ["k"], [F.count(F.lit(1)).alias("nl")], [F.count(F.lit(1)).alias("nr")])
    assert rows_of(grouped) == [(1, 1, None), (2, 2, 1), (3, None, 1), (None, 1, 1)]


def test_containment_join(spark):
    sets = spark.createDataFrame([([1, 2],), ([2, 5],)], "items array<int>")
    baskets = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 2), (2, 5), (2, 1), (3, 5)], "basket_id long, item int")
    got = rows_of(J.containment_join(sets, baskets))
    assert got == [([1, 2], 1), ([1, 2], 2), ([2, 5], 2)]


def test_containment_join_reads_only_baskets_with_the_rarest_item(spark):
    rows = [(b, i) for b in range(200) for i in (1, 2)] + [(7, 3), (8, 3), (9, 4)]
    baskets = spark.createDataFrame(rows, "basket_id long, item int")
    sets = spark.createDataFrame([([1, 2, 3],), ([1, 2, 3],), ([3, 3],), ([1, 9],), ([1, None],), ([],)], "items array<int>")
    assert rows_of(J.containment_join(sets, baskets)) == [([1, 2, 3], 7), ([1, 2, 3], 8), ([3, 3], 7), ([3, 3], 8)]


def test_iterate_delta_reaches_fixpoint(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 6)], "src long, dst long")
    start = spark.createDataFrame([(1, 0)], "vertex long, hops int")

    def step(frontier, reached, round_no):
        nxt = frontier.join(edges, frontier.vertex == edges.src).select(F.col("dst").alias("vertex")).distinct()
        return nxt.join(reached.select("vertex"), "vertex", "left_anti").select("vertex", F.lit(round_no).alias("hops"))

    assert rows_of(iterate_delta(start, start, ["vertex"], step, 10)) == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_a_long_path_is_followed_to_its_end_with_small_writes(spark, monkeypatch):
    edges = spark.range(1, 60).selectExpr("id AS src", "id + 1 AS dst")
    start = spark.createDataFrame([(1, 0)], "vertex long, hops int")
    written = []
    latest = DeltaLog._latest

    def counted(self, runs):
        written.append(sum(n for _, n in runs))
        return latest(self, runs)

    def step(frontier, reached, round_no):
        return frontier.join(edges, frontier.vertex == edges.src).select(F.col("dst").alias("vertex"), F.lit(round_no).alias("hops"))

    monkeypatch.setattr(DeltaLog, "current", lambda self: latest(self, self.runs))  # reading is not writing
    monkeypatch.setattr(DeltaLog, "_latest", counted)
    got = rows_of(iterate_delta(start, start, ["vertex"], step))
    assert got == [(i + 1, i) for i in range(60)]
    assert sum(written) < 60 * 8  # rewriting the whole set each round would take 1,800 rows


def test_later_rows_replace_earlier_ones_of_their_key(spark):
    log = DeltaLog(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string"), ["k"])
    assert log.append(spark.createDataFrame([(2, "B")], "k long, v string")) == 1
    assert log.append(spark.createDataFrame([(2, None), (None, "C"), (3, "d")], "k long, v string")) == 3
    assert log.append(spark.createDataFrame([], "k long, v string")) == 0
    assert rows_of(log.current()) == [(1, "a"), (2, None), (3, "d"), (None, "C")]


def test_partitioning(spark):
    df = spark.range(0, 100).select((F.col("id") % 5).alias("k"))
    placed = P.partition_by_hash(df, ["k"], 3).withColumn("p", F.spark_partition_id())
    assert all(r.n == 1 for r in placed.groupBy("k").agg(F.countDistinct("p").alias("n")).collect())
    with pytest.raises(ValueError):
        P.partition_by_hash(df, [])
    counts = P.count_per_partition(spark.range(0, 3, 1, 6))
    assert counts.count() == 6 and counts.agg(F.sum("count")).first()[0] == 3
    assert P.set_parallelism(P.rebalance(df, 8), 2).rdd.getNumPartitions() == 2


def test_udfs(spark):
    df = spark.createDataFrame([(1.0,), (2.5,)], "x double")
    double = U.scalar(lambda s: s * 2, "double")
    assert rows_of(df.select(double("x"))) == [(2.0,), (5.0,)]

    class Repeat:
        def eval(self, x: float):
            for i in range(int(x)):
                yield (i,)

    rep = U.table(Repeat, "i int")
    assert df.lateralJoin(rep(F.col("x").outer())).count() == 3
    spread = U.aggregate(lambda s: float(s.max() - s.min()), "double")
    assert df.agg(spread("x")).first()[0] == 1.5
    tagged = U.with_context(
        df, lambda: "t", lambda b, state, part: pd.DataFrame({"x": b["x"], "tag": [state[1]] * len(b)}), "x double, tag string", side="s"
    )
    assert rows_of(tagged, "tag") == [("s",), ("s",)]


def test_delta_and_next_work_set_may_differ(spark):
    # Every number reached is recorded, but only even ones lead on.
    start = spark.createDataFrame([(0, 0)], "n int, round int")

    def step(work, reached, round_no):
        found = work.selectExpr("explode(array(n + 1, n + 2)) AS n", f"{round_no} AS round")
        return found, found.where("n % 2 = 0 AND n < 6")

    assert rows_of(iterate_delta(start, start, ["n"], step)) == [(0, 0), (1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3)]


def test_small_tables_are_broadcast_and_large_or_multiplied_ones_are_not(spark, data_dir):
    from tributary.operators.joins import broadcast_if_small

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    hinted = lambda df: "broadcast" in broadcast_if_small(df)._jdf.queryExecution().logical().toString().lower()
    nation = spark.read.parquet(f"{data_dir}/sf0.1/nation.parquet")
    assert hinted(nation)
    assert not hinted(spark.read.parquet(f"{data_dir}/sf0.1/line_records.parquet"))
    assert not hinted(nation.selectExpr("explode(sequence(1, 1000000))"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_aggregate_in_parts_merges_states_of_several_tasks(spark):
    rows = [("a", i) for i in range(500)] + [("b", 7), (None, 1), (None, 5)]
    frame = spark.createDataFrame(rows, "k string, x long").repartition(5)
    totals = U.aggregate_in_parts(
        frame, ["k"], lambda g: {"n": len(g), "task": TaskContext.get().partitionId(), "tasks": 1},
        lambda s: {"n": s["n"].sum(), "task": s["task"].iloc[0], "tasks": s["task"].nunique()}, "k string, n long, task long, tasks long",
    ).collect()
    assert {r.k: r.n for r in totals} == {"a": 500, "b": 1, None: 2}
    assert next(r.tasks for r in totals if r.k == "a") == 5


def test_group_reduce_with_more_keys_than_a_task_holds(spark):
    df = spark.range(0, 900, 1, 3).select((F.col("id") % 50).alias("k"), F.lit(1).cast("long").alias("n"))
    add = lambda a, b: {"k": a["k"], "n": a["n"] + b["n"]}
    assert rows_of(A.group_reduce(df, ["k"], add, "k long, n long", held_groups=7)) == [(k, 18) for k in range(50)]


def test_reduce_group_all_merges_a_few_results_at_a_time(spark):
    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        assert len(pdf) <= 300, "a task was given more results than it may hold"
        return pd.DataFrame({"n": [pdf["n"].sum()]})

    def last(pdf: pd.DataFrame) -> pd.DataFrame:
        assert len(pdf) <= 4
        return total(pdf)

    df = spark.range(0, 4000, 1, 16).select(F.lit(1).cast("long").alias("n"))
    assert rows_of(A.reduce_group_all(df, last, "n long", combine=total, fan_in=4)) == [(4000,)]
    assert A.reduce_group_all(df.where("n = 2"), last, "n long", combine=total).count() == 0


def test_a_function_reads_named_side_tables(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v long")
    names = spark.createDataFrame([("a", "first"), ("b", "second")], "k string, name string")
    factors = spark.createDataFrame([(10,)], "factor long")

    def label(batch: pd.DataFrame, sides) -> pd.DataFrame:
        name = batch["k"].map(sides["names"].set_index("k")["name"])
        return pd.DataFrame({"name": name, "v": batch["v"] * sides["factors"]["factor"].iloc[0]})

    sides = {"names": names, "factors": factors}
    assert rows_of(U.with_side_tables(df, sides, label, "name string, v long")) == [("first", 10), ("second", 20), (None, 30)]
    with pytest.raises(ValueError, match="join them instead"):
        U.with_side_tables(df, sides, label, "name string, v long", most_bytes=20)


def test_values_of_a_large_key_are_collected_in_chunks(spark):
    df = spark.range(0, 250).selectExpr("IF(id < 230, 1, id) AS k", "CAST(id * 7 % 250 AS int) AS v")
    got = A.collect_chunks(df, "k", "v", size=100).collect()
    of_one = {r.chunk: r.vs for r in got if r.k == 1}
    assert [len(of_one[i]) for i in range(3)] == [100, 100, 30]
    assert sum((of_one[i] for i in range(3)), []) == sorted(i * 7 % 250 for i in range(230))
    assert len(got) == 23 and all(r.chunk == 0 for r in got if r.k != 1)


def test_rebalanced_partitions_grow_with_the_data(spark):
    def parts(rows: int) -> int:
        df = spark.range(0, rows, 1, 1).select(F.xxhash64("id").alias("v"), F.xxhash64("id", F.lit(1)).alias("w"))
        return len(P.rebalance(df).groupBy(F.spark_partition_id()).agg(F.max("v"), F.max("w")).collect())

    assert parts(1000) == 1 < parts(600_000)
    df = spark.range(400_000)
    assert P.partitions_for(df, 150_000) == 3 and P.partitions_for(df.where("id < 0"), 10) == 1
