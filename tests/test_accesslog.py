from __future__ import annotations

import datetime

import duckdb
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tributary.functions.accesslog import parse_log_line, request_url
from tributary.plans import access_log as A

LOG_SCHEMA = "line_id long, server string, ingest_ts timestamp, line string"
T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)

# Made-up log lines for the tests, including deliberately malformed ones.
GOOD = '10.0.0.1 - alice [01/Mar/2026:23:30:00 -0400] "GET /a b?x=1 HTTP/1.1" 404 512 "http://ref.test/" "agent/1.0"'
PLAIN = 'h2 - - [01/Mar/2026:10:00:00 +0000] "POST /b HTTP/1.0" 200 -'
BAD_DATE = 'h3 - - [31/Feb/2026:10:00:00 +0000] "GET /c HTTP/1.1" 200 5'
LOWER = 'h4 - - [01/Mar/2026:10:00:00 +0000] "get /d http/1.1" 200 5'
NO_PROTO = 'h5 - - [01/Mar/2026:10:00:00 +0000] "GET /e" 400 0'
SECOND = 'h6 - - [01/Mar/2026:10:00:00 +0000] "GET /f HTTP/1.1" 302 0 "GET /index.html HTTP/1.1"'
LOWER_MONTH = 'h7 - - [01/mar/2026:10:00:00 +0000] "GET /g HTTP/1.1" 200 5'


def test_request_url_rules(spark):
    # Made-up lines covering the first-match rule.
    lines = [
        ('h - - [01/Jul/1995:00:00:01 -0400] "GET /a?x=1 HTTP/1.0" 200 1', "/a?x=1"),
        ('h "POST /a b HTTP/1.0" 200', "/a b"),
        ('h "GET /x HTTP/1.0" "GET /y HTTP/1.0"', "/x"),
        ('h "GET /nov" 200', ""),
        ("junk", ""),
        ('h "GET /A HTTP/1.0"', "/A"),
        ("", ""),
    ]
    df = spark.createDataFrame(lines, "line string, want string")
    got = df.select(request_url(F.col("line")).alias("url"), "want").collect()
    assert all(r.url == r.want for r in got)


def test_parse_log_line(spark):
    df = spark.createDataFrame([(s,) for s in [GOOD, PLAIN, BAD_DATE, LOWER, NO_PROTO, SECOND, LOWER_MONTH, ""]], "line string")
    recs = df.select("line", parse_log_line(F.col("line")).alias("r")).collect()
    by_line = {r.line: r.r for r in recs}
    good = by_line[GOOD]
    assert good.host == "10.0.0.1" and good.user == "alice" and good.url == "/a b?x=1"
    assert good.status == 404 and good.bytes == 512 and good.referrer == "http://ref.test/" and good.agent == "agent/1.0"
    # 23:30 at -0400 is 03:30 UTC the next day.
    assert good.event_ts == datetime.datetime(2026, 3, 2, 3, 30)
    plain = by_line[PLAIN]
    assert plain.user is None and plain.bytes is None and plain.referrer is None and plain.agent is None
    for bad in [BAD_DATE, LOWER, NO_PROTO, SECOND, LOWER_MONTH, ""]:
        assert by_line[bad] is None, bad


def test_ingest_dedupes_and_quarantines(spark, tables, tmp_path):
    rows = [(1, "web-01", T0, GOOD), (1, "web-01", T0, GOOD), (2, "web-02", T0, PLAIN), (3, "web-02", T0, BAD_DATE), (3, "web-02", T0, BAD_DATE)]
    base = tables(access_log=(rows, LOG_SCHEMA))
    typed = A.access_log_ingest(spark, base)
    assert rows_of(typed, "line_id") == [(1,), (2,)]
    log = spark.read.parquet(f"{base}/access_log.parquet")
    counts = A.ingest_job(spark, log, str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    assert counts == {"parsed": 2, "quarantined": 1, "repeated": 2}
    assert rows_of(spark.read.parquet(str(tmp_path / "quarantine")), "line_id") == [(3,)]


def test_reports_on_small_log(spark, tables):
    rows = [(1, "web-01", T0, GOOD), (2, "web-02", T0, PLAIN), (4, "web-02", T0, PLAIN.replace("/b", "/z"))]
    base = tables(access_log=(rows, LOG_SCHEMA))
    assert rows_of(A.url_hits_by_day(spark, base)) == [
        (datetime.date(2026, 3, 1), "/b", 1), (datetime.date(2026, 3, 1), "/z", 1), (datetime.date(2026, 3, 2), "/a b?x=1", 1)
    ]
    classes = {(r.status_class, r.requests, r.bytes) for r in A.hits_by_status_class(spark, base).collect()}
    assert classes == {("client error", 1, 512), ("success", 2, None)}
    grid = A.daily_hits_gapfill(spark, base)
    assert grid.count() == 2 * 28
    assert grid.agg(F.sum("requests")).first()[0] == 3
    late = A.late_arrivals(spark, base).collect()
    # GOOD happened at 03:30 UTC on the 2nd and was collected at 12:00: 8.5 hours late;
    # the other two happened a day earlier.
    assert sorted((r.line_id, r.delay_seconds) for r in late) == [(1, 30600), (2, 93600), (4, 93600)]


def test_line_numbers_are_consecutive(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = A.access_log_line_numbers(spark, base)
    con = duckdb.connect()
    want = con.execute(
        f"SELECT ROW_NUMBER() OVER (ORDER BY ingest_ts, line_id) - 1, line_id FROM '{base}/access_log.parquet'"
    ).fetchall()
    assert rows_of(got, "pos", "line_id") == sorted(want)


def test_sample_lines_per_server(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    sample = A.sample_lines_per_server(spark, base)
    per_server = {r.server: r["count"] for r in sample.groupBy("server").count().collect()}
    totals = {r.server: r["count"] for r in spark.read.parquet(f"{base}/access_log.parquet").groupBy("server").count().collect()}
    assert per_server == {s: min(5, n) for s, n in totals.items()}


def test_approximate_reports_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {r.url: r.hits for r in A.url_count(spark, base).collect()}
    ranked = sorted(exact.values(), reverse=True)
    top = A.approx_top_urls(spark, base).collect()
    assert len(top) == min(20, len(exact))
    kth, next_ = ranked[19], ranked[20]
    for r in top:
        assert abs(r.hits - exact[r.url]) <= 0.01 * exact[r.url]
        assert exact[r.url] >= 0.99 * kth
    returned = {r.url for r in top}
    assert all(u in returned for u, h in exact.items() if h > 1.01 * next_)

    recs = A.access_log_ingest(spark, base).withColumn("day", F.to_date("event_ts"))
    hosts = {r.day: r.n for r in recs.groupBy("day").agg(F.countDistinct("host").alias("n")).collect()}
    for r in A.approx_distinct_hosts_per_day(spark, base).collect():
        assert abs(r.hosts - hosts[r.day]) <= 0.05 * hosts[r.day]


def test_bytes_percentiles_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    recs = A.with_status_class(spark, A.access_log_ingest(spark, base)).where(F.col("bytes").isNotNull())
    values = {}
    for r in recs.select("status_class", "bytes").collect():
        values.setdefault(r.status_class, []).append(r.bytes)
    for r in A.approx_bytes_percentiles(spark, base).collect():
        data = sorted(values[r.status_class])
        n = len(data)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in data
            lo = sum(1 for x in data if x < v) / n
            hi = sum(1 for x in data if x <= v) / n
            assert hi >= q - 0.01 and lo <= q + 0.01


def test_top_urls_where_none_stands_out(spark):
    urls = spark.range(20_000).selectExpr("concat('/', id) AS url").repartition(4)
    assert [r.hits for r in A.top_urls_bounded(urls, capacity=256).collect()] == [1.0] * 20


def test_a_byte_count_beyond_any_integer_is_a_line_that_does_not_parse(spark):
    from tributary.functions.accesslog import parse_log_lines

    line = 'h - - [01/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 '
    lines = spark.createDataFrame([(line + "9" * 23,), (line + "12",), (line + "-",)], "line string")
    assert [r.rec and (r.rec.bytes, r.rec.status) for r in parse_log_lines(lines).collect()] == [None, (12, 200), (None, 200)]
