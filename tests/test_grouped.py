from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from tests.conftest import rows_of
from tributary.operators import aggregates as A
from tributary.operators import joins as J

BIG = 2**60 + 1


def test_small_groups_share_batches(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS k", "id AS v")
    total = lambda g: pd.DataFrame({"k": [g["k"].iloc[0]], "v": [g["v"].sum()]})
    grouped = A.reduce_group(df, ["k"], total, "k long, v long")
    assert "FlatMapGroups" not in grouped._jdf.queryExecution().toString()
    assert rows_of(grouped) == [(k, 3 * k + 3000) for k in range(1000)]


def test_a_null_changes_no_other_group_of_its_batch(spark):
    df = spark.createDataFrame([(1, BIG, True), (2, None, None), (2, 5, False), (None, BIG, True)], "k long, v long, b boolean").coalesce(1)

    def types(key: tuple, g: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [key[0]], "v": [g["v"].max()], "kinds": [f"{g['v'].dtype} {g['b'].dtype} {list(g.index)}"]})

    assert set(map(tuple, A.reduce_group(df, ["k"], types, "k long, v long, kinds string").collect())) == {
        (1, BIG, "int64 bool [0]"), (2, 5, "float64 object [0, 1]"), (None, BIG, "int64 bool [0]")
    }


def test_a_group_streams_over_several_batches(spark):
    def sizes(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = [len(p) for p in parts]
        yield pd.DataFrame({"k": [key[0]], "n": [sum(lengths)], "parts": [len(lengths)]})

    df = spark.range(25_000).selectExpr("CAST(id >= 24000 AS int) AS k")
    got = rows_of(A.reduce_group(df, ["k"], sizes, "k int, n long, parts long"))
    assert [r[:2] for r in got] == [(0, 24_000), (1, 1000)] and got[0][2] >= 3


def test_co_group_pairs_both_sides_and_nulls(spark):
    left = spark.createDataFrame([(1, BIG), (1, 2), (None, 3)], "k long, v long")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, w string")

    def both(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [key[0]], "v": [int(a["v"].sum())], "w": ["".join(b["w"])]})

    got = J.co_group_apply(left, right, ["k"], both, "k long, v long, w string").collect()
    assert set(map(tuple, got)) == {(1, BIG + 2, "a"), (2, 0, "b"), (None, 3, "c")}
