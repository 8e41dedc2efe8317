from __future__ import annotations

import collections

import duckdb
from pyspark.sql import functions as F
from tributary.functions.text import tokenize
from tributary.plans import corpus as C


def test_tokenize_whitespace_and_case(spark):
    # Made-up lines: separators from the whitespace set, a zero-width space
    # inside a word, and a Greek final sigma.
    lines = ["Hello, world HELLO", "​zw​sp a\x1cb", "ΟΔΟΣ ΚΑΙ", "   ", "", "x　 y\u0085z"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.w for r in df.select(tokenize(F.col("line")).alias("w")).collect()]
    assert got == [s.lower().split() for s in lines]


def test_word_counts_match_python(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = duckdb.connect().execute(f"SELECT source, line FROM '{base}/corpus_lines.parquet'").fetchall()
    want = collections.Counter(w for _, line in rows for w in line.lower().split())
    got = {r.word: r["count"] for r in C.word_count(spark, base).collect()}
    assert got == dict(want)
    by_source = collections.Counter((s, w) for s, line in rows for w in line.lower().split())
    got_src = {(r.source, r.word): r["count"] for r in C.word_count_by_source(spark, base).collect()}
    assert got_src == dict(by_source)
    top = C.top_words_per_source(spark, base).collect()
    for r in top:
        ranked = sorted(((-c, w) for (s, w), c in by_source.items() if s == r.source))
        assert (-r["count"], r.word) == ranked[r["rank"] - 1]


DOCS = "url string, contents string"
RANKS = "rank long, url string, avg_duration int"
VISITS = (
    "source_ip string, url string, visit_date string, ad_revenue double, user_agent string, "
    "country_code string, language_code string, search_word string, duration int"
)


def visit(url, date, revenue=1.0, country="FR", word="w"):
    return ("10.0.0.1", url, date, revenue, "ua", country, "fr-FR", word, 10)
