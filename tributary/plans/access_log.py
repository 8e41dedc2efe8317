"""Access-log analysis: URL counts, typed ingest with quarantine, and reports
over the parsed, de-duplicated request records.

Input is ``access_log(line_id, server, ingest_ts, line)``: one row per
delivered record; a record delivered twice arrives as two identical rows with
one ``line_id``. Two readings of a line exist (see
``tributary.functions.accesslog``): the loose first-request match used by the
URL counter, which counts every delivered row, and the strict parse used by
the ingest, which keeps one row per ``line_id``.

Scale notes. The log is the largest input. Every report reads only the
columns it needs, de-duplicates on ``line_id`` with a map-side partial
aggregate, and aggregates with partial aggregation, so a hot URL or a crawler
host holding a large share of the rows costs one partial row per map task.
Distinct counts are computed in two aggregation levels rather than with a
distinct aggregate, which would duplicate every row.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.accesslog import LOG_LINE_PATTERN, parse_log_lines, request_url, utc_day
from tributary.operators.ordering import group_first, group_top_k, ranked_top, zip_with_index
from tributary.session import checkpoint_root
from tributary.sources.tables import read_table

RECORD_COLUMNS = [
    "line_id", "server", "ingest_ts", "host", "user", "event_ts", "method", "url",
    "protocol", "status", "bytes", "referrer", "agent",
]

# ---------------------------------------------------------------------------
# URL counter: every delivered row, loose first-request match.


def request_urls(log: DataFrame, line_col: str = "line") -> DataFrame:
    """``url`` of every line holding a quoted request; other lines give nothing.

    The one-element ``explode`` keeps the filter above the projection, so the
    pattern runs once per line.
    """
    return log.select(F.explode(F.array(request_url(F.col(line_col)))).alias("url")).where(F.col("url") != "")


def count_urls(log: DataFrame, line_col: str = "line") -> DataFrame:
    """``(url, hits)`` over every row, most hits first, then by url."""
    counts = request_urls(log, line_col).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return counts.orderBy(F.desc("hits"), F.asc("url"))


def url_count(spark: SparkSession, base: str) -> DataFrame:
    """Requests per URL target over the raw log, most requested first."""
    return count_urls(read_table(spark, base, "access_log"))


URL_COUNT_SQL = r"""
SELECT url, COUNT(*) AS hits FROM (
  SELECT regexp_extract(line, '"[A-Za-z0-9_]+[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+?)[\t\n\x0B\f\r ]+HTTP', 1) AS url
  FROM access_log) WHERE url <> '' GROUP BY url
"""


def url_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read a log as plain text lines and write ``(url,hits)`` lines, most hits
    first, refusing to overwrite an existing output."""
    from tributary.sinks.text import WriteMode
    from tributary.sources.text import read_text

    counts = count_urls(read_text(spark, input_path), line_col="value")
    lines = counts.select(F.concat(F.lit("("), F.col("url"), F.lit(","), F.col("hits").cast("string"), F.lit(")")))
    lines.write.mode(WriteMode.NO_OVERWRITE.value).text(output_path)


# ---------------------------------------------------------------------------
# Strict ingest: one typed row per line_id that parses, quarantine for the rest.


def deduplicated(log: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows sharing a line_id are copies of one record.

    Copies are identical rows, so a whole-row distinct removes them. It plans
    as a hash aggregate on the row itself, combined on the map side; a
    de-duplication on ``line_id`` alone would carry the other columns in
    ``first()`` buffers of variable width and fall back to a sort aggregate.
    """
    return log.distinct()


def parse_records(log: DataFrame) -> DataFrame:
    """The log with a ``rec`` struct, null where the line does not parse.

    Parsing happens before any shuffle, in the scan's tasks: copies of a
    record parse identically, so de-duplication can then move only the
    fields a report needs instead of the raw line.
    """
    return parse_log_lines(log)


def typed_records(parsed: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per parsed ``line_id`` with ``fields`` (all record columns by default)."""
    wanted = RECORD_COLUMNS if fields is None else ["line_id", *[c for c in fields if c != "line_id"]]
    stored = {"line_id", "server", "ingest_ts"}
    cols = [F.col(c) if c in stored else F.col(f"rec.{c}").alias(c) for c in wanted]
    return parsed.where(F.col("rec").isNotNull()).select(*cols).distinct()


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """One row per ``line_id`` whose line does not parse, as stored."""
    return parsed.where(F.col("rec").isNull()).select("line_id", "server", "ingest_ts", "line").distinct()


def records(log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Typed request records: lines that parse, one per ``line_id``.

    ``fields`` names the record columns a report needs; only those (with the
    line id) are shuffled for the de-duplication.
    """
    raw = ["line_id", "line", *[c for c in ("server", "ingest_ts") if fields is None or c in fields]]
    return typed_records(parse_records(log.select(*raw)), fields)


def access_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed request rows from the raw log (repeats dropped, unparsed lines left out)."""
    return records(read_table(spark, base, "access_log"))


def ingest_job(spark: SparkSession, log: DataFrame, typed_path: str, quarantine_path: str) -> dict[str, int]:
    """Write typed rows and quarantined lines as Parquet tables; report counts.

    Both outputs replace earlier content. Counts come from the written
    tables: ``parsed`` and ``quarantined`` rows, and ``repeated`` deliveries
    dropped (rows minus distinct line ids).
    """
    parsed = parse_records(log)
    typed_records(parsed).write.mode("overwrite").parquet(typed_path)
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    n_parsed = spark.read.parquet(typed_path).count()
    n_quarantined = spark.read.parquet(quarantine_path).count()
    delivered = log.count()
    return {
        "parsed": n_parsed,
        "quarantined": n_quarantined,
        "repeated": delivered - n_parsed - n_quarantined,
    }


_SQL_GROUP_NAMES = "['host', 'ident', 'usr', 'stamp', 'method', 'url', 'protocol', 'status', 'bytes', 'qref', 'qagent']"

RECORDS_CTE = f"""
WITH raw AS (SELECT DISTINCT line_id, server, ingest_ts, line FROM access_log),
m AS (
  SELECT line_id, server, ingest_ts, regexp_extract(line, '{LOG_LINE_PATTERN}', {_SQL_GROUP_NAMES}) AS g
  FROM raw WHERE regexp_matches(line, '{LOG_LINE_PATTERN}')
),
t AS (SELECT *, try_strptime(g.stamp, '%d/%b/%Y:%H:%M:%S %z') AS event_ts FROM m),
records AS (
  SELECT line_id, server, ingest_ts,
         g.host AS host,
         NULLIF(g.usr, '-') AS "user",
         event_ts,
         g.method AS method,
         g.url AS url,
         g.protocol AS protocol,
         CAST(g.status AS INTEGER) AS status,
         CAST(NULLIF(g.bytes, '-') AS BIGINT) AS bytes,
         CASE WHEN length(g.qref) >= 2 THEN substr(g.qref, 2, length(g.qref) - 2) END AS referrer,
         CASE WHEN length(g.qagent) >= 2 THEN substr(g.qagent, 2, length(g.qagent) - 2) END AS agent,
         CAST(timezone('UTC', event_ts) AS DATE) AS day
  FROM t WHERE event_ts IS NOT NULL
)
"""

ACCESS_LOG_INGEST_SQL = RECORDS_CTE + """
SELECT line_id, server, ingest_ts, host, "user", event_ts, method, url, protocol, status, bytes, referrer, agent
FROM records
"""

# ---------------------------------------------------------------------------
# Reports over the typed records.


def _with_day(recs: DataFrame) -> DataFrame:
    return recs.withColumn("day", utc_day(F.col("event_ts")))


def hits_by_day(recs: DataFrame) -> DataFrame:
    return _with_day(recs).groupBy("day", "url").agg(F.count(F.lit(1)).alias("hits"))


def _records(spark: SparkSession, base: str, fields: list[str]) -> DataFrame:
    return records(read_table(spark, base, "access_log"), fields)


def url_hits_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Requests per URL and UTC day of the request."""
    return hits_by_day(_records(spark, base, ["event_ts", "url"]))


URL_HITS_BY_DAY_SQL = RECORDS_CTE + "SELECT day, url, COUNT(*) AS hits FROM records GROUP BY day, url"


def top_urls_per_day(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` most requested URLs of each day, ranked."""
    ranked = group_top_k(hits_by_day(_records(spark, base, ["event_ts", "url"])), ["day"], [F.desc("hits"), F.asc("url")], k)
    return ranked.select("day", "rank", "url", "hits")


TOP_URLS_PER_DAY_SQL = RECORDS_CTE + """
SELECT day, rank, url, hits FROM (
  SELECT day, url, hits, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY hits DESC, url) AS INTEGER) AS rank
  FROM (SELECT day, url, COUNT(*) AS hits FROM records GROUP BY day, url))
WHERE rank <= 3
"""

# The status classes by leading digit of the status code; other codes are 'other'.
STATUS_CLASSES = [
    (1, "informational"),
    (2, "success"),
    (3, "redirection"),
    (4, "client error"),
    (5, "server error"),
]


def with_status_class(spark: SparkSession, recs: DataFrame) -> DataFrame:
    """Add ``status_class`` from the fixed class table (five rows, broadcast)."""
    classes = spark.createDataFrame(STATUS_CLASSES, "_class_digit int, _class_name string")
    joined = recs.withColumn("_class_digit", (F.col("status") / 100).cast("int")).join(
        F.broadcast(classes), "_class_digit", "left"
    )
    return joined.withColumn("status_class", F.coalesce("_class_name", F.lit("other"))).drop(
        "_class_digit", "_class_name"
    )


def hits_by_status_class(spark: SparkSession, base: str) -> DataFrame:
    """Requests and bytes served per UTC day and status class."""
    recs = with_status_class(spark, _with_day(_records(spark, base, ["event_ts", "status", "bytes"])))
    return recs.groupBy("day", "status_class").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )


_STATUS_CLASS_SQL = """CASE CAST(status / 100 AS INTEGER) WHEN 1 THEN 'informational' WHEN 2 THEN 'success'
  WHEN 3 THEN 'redirection' WHEN 4 THEN 'client error' WHEN 5 THEN 'server error' ELSE 'other' END"""

HITS_BY_STATUS_CLASS_SQL = RECORDS_CTE + f"""
SELECT day, {_STATUS_CLASS_SQL} AS status_class, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM records GROUP BY 1, 2
"""


def daily_hits_gapfill(
    spark: SparkSession, base: str, first_day: str = "2026-03-01", last_day: str = "2026-03-28"
) -> DataFrame:
    """Requests per server for every day of the period, zero for quiet days.

    The calendar is generated per server row with ``sequence`` and
    ``explode``: the grid grows with servers times days, never with the log.
    """
    log = read_table(spark, base, "access_log")
    start, end = datetime.date.fromisoformat(first_day), datetime.date.fromisoformat(last_day)
    counts = (
        _with_day(records(log, ["server", "event_ts"]))
        .where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        .groupBy("server", "day")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    grid = log.select("server").distinct().select(
        "server", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return grid.join(counts, ["server", "day"], "left").select(
        "server", "day", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


DAILY_HITS_GAPFILL_SQL = RECORDS_CTE + """
, grid AS (
  SELECT s.server, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT server FROM access_log) s,
       (SELECT unnest(generate_series(DATE '2026-03-01', DATE '2026-03-28', INTERVAL 1 DAY)) AS day) d)
SELECT g.server, g.day, COUNT(r.line_id) AS requests
FROM grid g LEFT JOIN records r ON r.server = g.server AND r.day = g.day
GROUP BY g.server, g.day
"""


def access_log_line_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive positions from 0 for every delivered row, by collection time then line id."""
    log = read_table(spark, base, "access_log").select("line_id", "ingest_ts")
    numbered = zip_with_index(log, "pos", [F.asc("ingest_ts"), F.asc("line_id")])
    return numbered.select("pos", "line_id", "ingest_ts")


ACCESS_LOG_LINE_NUMBERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY ingest_ts, line_id) - 1 AS pos, line_id, ingest_ts FROM access_log
"""


def late_arrivals(spark: SparkSession, base: str, delay_seconds: int = 3600) -> DataFrame:
    """Records collected more than ``delay_seconds`` after their event time."""
    recs = _records(spark, base, ["server", "ingest_ts", "event_ts"])
    lag = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    return recs.where(lag > F.lit(delay_seconds * 1_000_000)).select(
        "line_id", "server", "event_ts", "ingest_ts", F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )


LATE_ARRIVALS_SQL = RECORDS_CTE + """
SELECT line_id, server, event_ts, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM records WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000
"""


def host_request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per client host: requests, distinct URLs, error responses, first and last request."""
    recs = _records(spark, base, ["host", "url", "status", "event_ts"])
    per_url = recs.groupBy("host", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("status") >= 400).cast("int")).alias("e"),
        F.min("event_ts").alias("lo"),
        F.max("event_ts").alias("hi"),
    )
    return per_url.groupBy("host").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("e").cast("bigint").alias("errors"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


HOST_REQUEST_COUNTS_SQL = RECORDS_CTE + """
SELECT host, COUNT(*) AS requests, COUNT(DISTINCT url) AS urls,
       CAST(SUM(CASE WHEN status >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors,
       MIN(event_ts) AS first_seen, MAX(event_ts) AS last_seen
FROM records GROUP BY host
"""


def sample_lines_per_server(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Up to ``n`` raw rows of every server, chosen freely."""
    log = read_table(spark, base, "access_log")
    return group_first(log, ["server"], n).select("line_id", "server", "ingest_ts", "line")


# ---------------------------------------------------------------------------
# Approximate reports from bounded state.


def approx_distinct_hosts_per_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client hosts per UTC day (HyperLogLog++, ``rsd`` relative error)."""
    recs = _with_day(_records(spark, base, ["host", "event_ts"]))
    return recs.groupBy("day").agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))


def approx_bytes_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per status class.

    ``percentile_approx`` keeps a bounded quantile summary per group, with
    rank error at most ``1 / accuracy``, and returns values of the data.
    """
    recs = with_status_class(spark, _records(spark, base, ["status", "bytes"])).where(F.col("bytes").isNotNull())
    q = recs.groupBy("status_class").agg(
        F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "status_class",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def _heavy_hitter_summary(capacity: int):
    """Per-partition Misra-Gries summary of a ``url`` column in bounded memory.

    After each batch the summary keeps at most ``capacity`` counters: when it
    grows past that, the (capacity+1)-th largest count is subtracted from all
    counters and non-positive ones are dropped. Any url holding more than
    1/(capacity+1) of a partition's rows survives in that partition's summary.
    A last row without url holds the total subtracted.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, lost = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = batch["url"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary, lost = summary[summary > cut] - cut, lost + int(cut)
        if len(summary):
            yield pd.DataFrame({"url": summary.index.astype(str), "estimate": summary.values.astype("int64")})
        if lost:
            yield pd.DataFrame({"url": [None], "estimate": [lost]})

    return summarize


def top_urls_bounded(urls: DataFrame, k: int = 20, capacity: int = 4096) -> DataFrame:
    """The ``k`` most frequent urls from bounded-memory summaries.

    Phase 1 builds a Misra-Gries summary per partition and merges them by url;
    phase 2 counts the best ``capacity`` candidates exactly. No other url can
    have more hits than the summaries subtracted plus the best estimate left
    out. If the k-th candidate does not exceed that, the summaries are repeated
    once with eight times the counters. If no url stands out then either, all
    urls are counted, spread over the cluster.
    """
    checkpoint_root(urls.sparkSession)
    best = [F.desc("hits"), F.asc("url")]
    for counters in (capacity, 8 * capacity):
        summaries = urls.mapInPandas(_heavy_hitter_summary(counters), "url string, estimate long").checkpoint()
        merged = summaries.where("url is not null").groupBy("url").agg(F.sum("estimate").alias("estimate"))
        ranked = merged.orderBy(F.desc("estimate"), F.asc("url"))
        left_out = ranked.offset(counters).limit(1).collect()
        unseen = summaries.where("url is null").agg(F.coalesce(F.sum("estimate"), F.lit(0))).first()[0]
        unseen += left_out[0]["estimate"] if left_out else 0
        candidates = urls.join(ranked.limit(counters).select("url"), "url", "left_semi")
        top = _url_hits(candidates).orderBy(*best).limit(k).checkpoint()
        found = [r["hits"] for r in top.select("hits").collect()]
        if not unseen or (len(found) == k and min(found) > unseen):
            return top.orderBy(*best)
    return _url_hits(urls).orderBy(*best).limit(k)


def _url_hits(urls: DataFrame) -> DataFrame:
    return urls.groupBy("url").agg(F.count(F.lit(1)).cast("double").alias("hits"))


def approx_top_urls(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs of the raw log, from bounded-memory summaries."""
    return top_urls_bounded(request_urls(read_table(spark, base, "access_log")), k)
