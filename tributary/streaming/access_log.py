"""Streaming access-log jobs: running URL counts, typed ingest with
quarantine, and per-minute hits with or without a lateness allowance.

Every job reads the log as an unbounded file stream and writes through
``foreachBatch`` into a folder per micro-batch (``batch_id=<n>``), replacing
that folder if the batch runs again. Together with the checkpoint of source
offsets and state, a batch replayed after a failure or restart rewrites the
same rows instead of adding them twice, so each output is exactly-once.

Running counts are stored as the changes of every batch, and every few batches
as the whole current table, so a reader needs the last table and the changes
after it. Earlier folders are no longer read and may be deleted.

Repeated deliveries of a record may arrive days apart, so de-duplication on
``line_id`` keeps one state entry per record ever seen (no watermark can
bound it without dropping records). State goes to the RocksDB state store,
which keeps it on local disk and in the checkpoint rather than in the JVM
heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.accesslog import parse_log_lines, request_url
from tributary.plans.access_log import RECORD_COLUMNS
from tributary.session import apply_unset

RAW_LOG_SCHEMA = "line_id bigint, server string, ingest_ts timestamp, line string"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    Batches then save what they changed, not the whole store, unless the session says otherwise.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    apply_unset(spark, {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"})


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a stream that starts inside the block; the stream keeps them."""
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log records as an unbounded stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def _table_writer(output: str, keys: list[str], merge_every: int) -> Callable[[DataFrame, int], None]:
    """Writes changed rows, and with every ``merge_every``-th batch the whole table with its changes applied."""

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{output}/content=changes/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            values = [c for c in changes.columns if c not in keys]
            table = latest_values(changes.sparkSession, output, keys, values, batch_id)
            table.write.mode("overwrite").parquet(f"{output}/content=table/batch_id={batch_id}")

    return write


def _start(
    frame: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str, available_now: bool
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_values(
    spark: SparkSession, output: str, keys: list[str], values: list[str], merging: int | None = None
) -> DataFrame:
    """The current table of running counts: the last whole table with all later changes applied.

    ``merging`` names the batch whose table is about to be written; a table
    left by an earlier try of that batch is not read.
    """
    stored = spark.read.parquet(output)
    whole = F.col("content") == "table"
    if merging is not None:
        stored = stored.where(~whole | (F.col("batch_id") < merging))
    last = stored.where(whole).agg(F.max("batch_id")).first()[0]
    if last is not None:
        stored = stored.where((whole & (F.col("batch_id") == last)) | (F.col("batch_id") > last))
    best = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def url_count_stream(
    log: DataFrame, output: str, checkpoint: str, available_now: bool = True, merge_every: int = 20
) -> StreamingQuery:
    """Running ``(url, hits)`` over every delivered row, as url_count counts them."""
    use_rocksdb_state(log.sparkSession)
    urls = log.select(request_url(F.col("line")).alias("url")).where(F.col("url") != "")
    counts = urls.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return _start(counts, _table_writer(output, ["url"], merge_every), checkpoint, "update", available_now)


def current_url_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_values(spark, output, ["url"], ["hits"])


def ingest_stream(
    log: DataFrame, typed_output: str, quarantine_output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse records as they arrive: typed rows to one table, unparsed lines
    to a quarantine table, one row per ``line_id`` across the whole stream."""
    use_rocksdb_state(log.sparkSession)
    parsed = parse_log_lines(log.dropDuplicates(["line_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = batch.persist()
        try:
            stored.where(F.col("rec").isNotNull()).select(
                "line_id", "server", "ingest_ts", *[F.col(f"rec.{c}").alias(c) for c in RECORD_COLUMNS[3:]]
            ).write.mode("overwrite").parquet(f"{typed_output}/batch_id={batch_id}")
            stored.where(F.col("rec").isNull()).select("line_id", "server", "ingest_ts", "line").write.mode(
                "overwrite"
            ).parquet(f"{quarantine_output}/batch_id={batch_id}")
        finally:
            stored.unpersist()

    writer = parsed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, typed_output: str) -> DataFrame:
    return spark.read.parquet(typed_output).select(*RECORD_COLUMNS)


def _parsed_records(log: DataFrame) -> DataFrame:
    parsed = parse_log_lines(log).where(F.col("rec").isNotNull())
    return parsed.select("line_id", F.col("rec.event_ts").alias("event_ts"), F.col("rec.url").alias("url"))


def hits_per_minute_stream(
    log: DataFrame, output: str, checkpoint: str, available_now: bool = True, merge_every: int = 20
) -> StreamingQuery:
    """Per-minute hits per url of parsed, de-duplicated records; late records,
    however late, update their own minute."""
    use_rocksdb_state(log.sparkSession)
    recs = _parsed_records(log).dropDuplicates(["line_id"])
    counts = recs.groupBy(F.window("event_ts", "1 minute").alias("w"), "url").agg(F.count(F.lit(1)).alias("hits"))
    rows = counts.select(F.col("w.start").alias("window_start"), "url", "hits")
    return _start(rows, _table_writer(output, ["window_start", "url"], merge_every), checkpoint, "update", available_now)


def current_minute_hits(spark: SparkSession, output: str) -> DataFrame:
    return latest_values(spark, output, ["window_start", "url"], ["hits"])


def hits_per_minute_watermarked(
    log: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-minute hits per url, each minute written once it is final.

    The watermark lies ``lateness`` behind the latest event time of all earlier
    batches. A minute is final when the watermark passes its end. Records of
    final minutes are dropped, and so is the state of those minutes. A repeated
    delivery falls into the same minute, so repeats are sought only there.

    Every batch opens and saves the state of all ``state_partitions`` (by default
    the session's shuffle partitions), so a log that comes in many small batches
    wants few. The number holds as long as the checkpoint.
    """
    spark = log.sparkSession
    use_rocksdb_state(spark)
    minutes = _parsed_records(log).withWatermark("event_ts", lateness).select(
        F.window("event_ts", "1 minute").alias("w"), "line_id", "url"
    )
    counts = minutes.dropDuplicates(["w", "line_id"]).groupBy("w", "url").agg(F.count(F.lit(1)).alias("hits"))
    rows = counts.select(F.col("w.start").alias("window_start"), "url", "hits")
    # With separate watermarks for each operator, late records would be judged by the watermark of one batch before.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _settings(spark, settings):
        return _start(rows, _batch_writer(output), checkpoint, "append", available_now)


def finalized_minute_hits(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("window_start", "url", "hits")
