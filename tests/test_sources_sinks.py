from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tributary.plans.storage import read_tbl, write_tbl
from tributary.sinks.text import WriteMode, multi_sink, write_csv, write_text
from tributary.sources.text import from_elements, generate_sequence, read_csv, read_csv_masked, read_delimited, read_text


def test_tbl_round_trip_with_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "a b"), (2, None, None), (3, 1e7, "")], "k long, x double, s string")
    write_tbl(df, str(tmp_path / "t"))
    lines = sorted(r.value for r in read_text(spark, str(tmp_path / "t")).collect())
    assert lines == ["1|2.5|a b|", "2|||", "3|1.0E7||"]
    back = read_tbl(spark, str(tmp_path / "t"), "k long, x double, s string")
    # An empty string field reads back as null.
    assert rows_of(back) == [(1, 2.5, "a b"), (2, None, None), (3, 1e7, None)]


def test_strict_reads_fail(spark, tmp_path):
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.txt").write_text("1|x|\n2|\n")
    with pytest.raises(Exception, match="malformed line"):
        read_tbl(spark, str(tmp_path / "bad"), "k long, s string").collect()
    (tmp_path / "conv").mkdir()
    (tmp_path / "conv" / "part.txt").write_text("1,2\nx,3\n")
    with pytest.raises(Exception, match="does not convert"):
        read_csv(spark, str(tmp_path / "conv"), "a long, b long").collect()


def test_masked_read(spark, tmp_path):
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "part.txt").write_text("1|x|F|9|\n2|y||8|\n")
    got = read_csv_masked(spark, str(tmp_path / "m"), "1010", "k long, status string")
    assert rows_of(got) == [(1, "F"), (2, None)]
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "part.txt").write_text("1|x\n")
    with pytest.raises(Exception, match="malformed line"):
        read_csv_masked(spark, str(tmp_path / "short"), "1010", "k long, status string").collect()
    (tmp_path / "one_short").mkdir()
    (tmp_path / "one_short" / "part.txt").write_text("1|x|F|\n")
    with pytest.raises(Exception, match="malformed line"):
        read_csv_masked(spark, str(tmp_path / "one_short"), "1010", "k long, status string").collect()


def test_custom_delimiters(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "part.txt").write_text("1;;a##2;;b##")
    got = read_delimited(spark, str(tmp_path / "d"), "k int, s string", field_delimiter=";;", line_delimiter="##")
    assert rows_of(got) == [(1, "a"), (2, "b")]


def test_text_rendering_and_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, None, True, [1, 2])], "a long, b string, c boolean, d array<int>")
    path = str(tmp_path / "txt")
    write_text(df, path)
    assert [r.value for r in read_text(spark, path).collect()] == ["(1, None, True, [1, 2])"]
    with pytest.raises(Exception):
        write_text(df, path, WriteMode.NO_OVERWRITE)
    write_text(df.select("a"), path, WriteMode.OVERWRITE)
    assert [r.value for r in read_text(spark, path).collect()] == ["1"]
    with pytest.raises(Exception, match="holds the delimiter"):
        write_csv(spark.createDataFrame([("a|b",)], "s string"), str(tmp_path / "c"), field_delimiter="|")


def test_literals_and_multi_sink(spark, tmp_path):
    assert rows_of(generate_sequence(spark, 3, 5)) == [(3,), (4,), (5,)]
    assert rows_of(from_elements(spark, ["x", "y"])) == [("x",), ("y",)]
    df = spark.range(0, 10)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    multi_sink(df, [lambda d: write_text(d.where(F.col("id") < 3), a), lambda d: write_text(d.where(F.col("id") >= 3), b)])
    assert read_text(spark, a).count() + read_text(spark, b).count() == 10
