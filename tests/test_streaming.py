from __future__ import annotations

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tributary.plans import access_log as A
from tributary.streaming import access_log as S


def _land(log, folder, parts):
    for p in parts:
        log.where(F.col("chunk") == p).drop("chunk").coalesce(1).write.mode("append").parquet(folder)


def test_counts_survive_a_restart(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{base}/access_log.parquet")
    chunked = log.withColumn("chunk", F.ntile(4).over(Window.orderBy("ingest_ts", "line_id")))
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    typed, quarantine, ckpt2 = str(tmp_path / "typed"), str(tmp_path / "q"), str(tmp_path / "ckpt2")
    _land(chunked, landing, [1, 2])
    S.url_count_stream(S.read_log_stream(spark, landing, 1), out, ckpt).awaitTermination()
    S.ingest_stream(S.read_log_stream(spark, landing, 1), typed, quarantine, ckpt2).awaitTermination()
    _land(chunked, landing, [3, 4])
    S.url_count_stream(S.read_log_stream(spark, landing, 1), out, ckpt).awaitTermination()
    S.ingest_stream(S.read_log_stream(spark, landing, 1), typed, quarantine, ckpt2).awaitTermination()
    assert rows_of(S.current_url_counts(spark, out)) == rows_of(A.url_count(spark, base))
    assert rows_of(S.read_ingested(spark, typed)) == rows_of(A.access_log_ingest(spark, base))


def _log_row(line_id, minute, second, url):
    # Made-up log line in the combined format, for the test only.
    line = f'10.0.0.{line_id % 250} - - [01/Mar/2026:10:{minute:02d}:{second:02d} +0000] "GET {url} HTTP/1.1" 200 512'
    return (line_id, "web-01", datetime.datetime(2026, 3, 1, 10, minute, second), line)


def test_watermark_finalises_minutes_and_drops_late_records(spark, tmp_path):
    schema = "line_id long, server string, ingest_ts timestamp, line string"
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    first = [_log_row(1, 0, 5, "/a"), _log_row(2, 0, 40, "/a"), _log_row(3, 30, 0, "/b")]
    # Second delivery: a copy of record 3, a record 25 minutes behind the
    # latest event seen (past the 10-minute allowance), and a new minute.
    second = [_log_row(3, 30, 0, "/b"), _log_row(4, 5, 0, "/a"), _log_row(5, 45, 0, "/c")]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        S.hits_per_minute_watermarked(S.read_log_stream(spark, landing), out, ckpt).awaitTermination()
    got = rows_of(S.finalized_minute_hits(spark, out))
    # The watermark ends at 10:35, so 10:45 is still open; 10:05 arrived too late.
    assert got == [
        (datetime.datetime(2026, 3, 1, 10, 0), "/a", 2),
        (datetime.datetime(2026, 3, 1, 10, 30), "/b", 1),
    ]


def test_lateness_follows_every_earlier_batch_of_the_same_run(spark, tmp_path):
    schema = "line_id long, server string, ingest_ts timestamp, line string"
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    deliveries = [
        [_log_row(1, 20, 30, "/a")],
        # The watermark is 10:10:30 now: minute 10:10 is still open, even for its first seconds, and 10:09 is not.
        [_log_row(2, 10, 5, "/a"), _log_row(3, 9, 59, "/a"), _log_row(1, 20, 30, "/a")],
        [_log_row(4, 50, 0, "/b")],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    S.hits_per_minute_watermarked(S.read_log_stream(spark, landing, 1), out, ckpt).awaitTermination()
    assert rows_of(S.finalized_minute_hits(spark, out)) == [
        (datetime.datetime(2026, 3, 1, 10, 10), "/a", 1),
        (datetime.datetime(2026, 3, 1, 10, 20), "/a", 1),
    ]


def test_watermarked_hits_keep_their_state_in_the_given_partitions(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    schema = "line_id long, server string, ingest_ts timestamp, line string"
    spark.createDataFrame([_log_row(1, 0, 5, "/a"), _log_row(2, 30, 0, "/b")], schema).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = S.hits_per_minute_watermarked(S.read_log_stream(spark, landing), out, ckpt, state_partitions=3)
    query.awaitTermination()
    assert {s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
    assert rows_of(S.finalized_minute_hits(spark, out)) == [(datetime.datetime(2026, 3, 1, 10, 0), "/a", 1)]


def test_running_counts_are_merged_into_one_table(spark, tmp_path):
    schema = "line_id long, server string, ingest_ts timestamp, line string"
    landing, ckpt, out = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    for i, url in enumerate(["/a", "/b", "/a", "/c", "/a"]):
        spark.createDataFrame([_log_row(i, i, 0, url)], schema).coalesce(1).write.mode("append").parquet(landing)
        S.url_count_stream(S.read_log_stream(spark, landing), out, ckpt, merge_every=2).awaitTermination()
    assert rows_of(S.current_url_counts(spark, out)) == [("/a", 3), ("/b", 1), ("/c", 1)]
    stored = spark.read.parquet(out)
    merged = stored.where("content = 'table'").groupBy("batch_id").count()
    assert rows_of(merged) == [(1, 2), (3, 3)]
    # A table left half-written by a failed try of batch 3 does not enter the next try.
    again = S.latest_values(spark, out, ["url"], ["hits"], merging=3)
    assert rows_of(again) == [("/a", 3), ("/b", 1), ("/c", 1)]
