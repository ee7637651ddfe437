"""The feed's streaming jobs.

Every job reads the topic as a stream (a Kafka subscription in production,
the topic dump's files for replays and tests), keeps its progress in a
checkpoint folder under the session's checkpoint root, and can be stopped
and restarted at any point.  The ``*_job`` functions run one job until the
available input is consumed (``availableNow``) and return its result table
as a batch DataFrame; ``start_*`` functions start long-running queries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS, now_millis
from hotfeed.functions.timeutil import utc_floor
from hotfeed.operators.decode import decode
from hotfeed.operators.enrich import enrich
from hotfeed.operators.upsert import OVERWRITTEN, RESULT_COLUMNS, records_to_rows
from hotfeed.operators.upsert_state import arrivals_state, merge_state, visible
from hotfeed.session import checkpoint_root
from hotfeed.sources import fs, topic
from hotfeed.streaming.tables import DeltaLogTable, VersionedTable


#: What identifies a record of the log; a record delivered again repeats it.
POSITION = ("topic", "partition", "offset")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's checkpoint and tables under the checkpoint root."""
    return fs.join(checkpoint_root(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def _run(writer, checkpoint: str, available_now: bool = True, interval: str = "2 seconds"):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def _source(spark: SparkSession, source, max_files_per_trigger: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return topic.file_stream(spark, source, max_files_per_trigger)


# -- the continuous ingest job -------------------------------------------------

def decoded_once(raw: DataFrame) -> DataFrame:
    """Decoded messages to keep for several uses: only rejected ones hold their text, which is most of a message."""
    decoded = decode(raw, keep=("partition", "offset", "_now"))
    return decoded.withColumn("value_text", F.when(~F.col("is_valid"), F.col("value_text")))


class IngestSink:
    """foreachBatch body of the ingest job: quarantine plus keyed upsert.

    Each micro-batch of raw messages is decoded once (the decoded batch is
    persisted for its two uses), rejected messages go to ``<base>/rejected/batch=<id>``, and
    the batch's enriched valid records, reduced to one row per id, are
    written as a delta of the result table in ``<base>/results``, which is
    compacted every ``compact_every`` batches.
    """

    def __init__(self, base: str, now_ms: int | None = DEFAULT_NOW_MS, compact_every: int = 32):
        self.base = base
        self.now_ms = now_ms
        self.results = DeltaLogTable(fs.join(base, "results"),
                                     lambda rows: merge_state(rows, ["id"], ["title"], OVERWRITTEN),
                                     compact_every)
        self.rejected_path = fs.join(base, "rejected")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds raw messages: partition, offset, value and the batch clock ``_now``."""
        raw = batch.select("partition", "offset", "value", "_now")
        decoded = decoded_once(raw).persist()
        try:
            (decoded.where(~F.col("is_valid")).select("partition", "offset", "value_text", "reason")
             .write.mode("overwrite").parquet(fs.join(self.rejected_path, f"batch={batch_id:012d}")))
            valid = decoded.where(F.col("is_valid")).drop("is_valid", "reason", "value_text")
            records = records_to_rows(enrich(valid, F.col("_now")))
            self.results.write_batch(arrivals_state(records, ["id"], ["title"], OVERWRITTEN), batch_id)
        finally:
            decoded.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        t = self.results.state(spark)
        if t is None:
            return spark.createDataFrame([], "id string, rank_num int, title string, hot_count bigint, "
                                             "sentiment_score int, sentiment_label string, event_time bigint")
        return visible(t).select(*RESULT_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejected_path)


def start_ingest(spark: SparkSession, source, base: str, now_ms: int | None = DEFAULT_NOW_MS,
                 tap: bool = False, tap_label: str = topic.RAW_TAP_LABEL, available_now: bool = True,
                 max_files_per_trigger: int | None = None, compact_every: int = 32,
                 interval: str = "2 seconds"):
    """Start the ingest job; returns (sink, queries).

    ``tap`` adds the labelled console print of every raw message; it is a
    separate query, so it changes no other output.
    """
    src = _source(spark, source, max_files_per_trigger)
    # The clock is resolved in the streaming plan: Spark fixes current time
    # per micro-batch and logs it, so a replayed batch sees the same value.
    raw = src.select("partition", "offset", "value", now_millis(now_ms).alias("_now"))
    sink = IngestSink(base, now_ms, compact_every)
    queries = [_run(raw.writeStream.foreachBatch(sink), fs.join(base, "_checkpoint"), available_now, interval)]
    if tap:
        lines = topic.raw_tap_lines(src, tap_label).select("line")
        queries.append(_run(lines.writeStream.format("console").option("truncate", "false"),
                            fs.join(base, "_tap_checkpoint"), available_now, interval))
    return sink, queries


def stream_ingest_upsert(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                         tap: bool = False) -> DataFrame:
    """Run the ingest job over the whole topic dump; return the result table."""
    base = job_folder(spark, "ingest")
    sink, queries = start_ingest(spark, folder, base, now_ms, tap=tap)
    _finish(*queries)
    return sink.table(spark)


# -- monitors on Spark's own streaming state ---------------------------------------

def _complete_to_table(df: DataFrame, base: str, available_now: bool = True):
    table = VersionedTable(fs.join(base, "table"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    q = _run(df.writeStream.outputMode("complete").foreachBatch(write), fs.join(base, "_checkpoint"),
             available_now)
    return table, q


def _updates_to_table(df: DataFrame, base: str, key: list[str], version: str, available_now: bool = True):
    """Keep the newest row per key of a stream in update mode; ``version`` grows with every update of a key.

    A micro-batch writes only the rows it changed.
    """
    values = [c for c in df.columns if c not in key]
    table = DeltaLogTable(fs.join(base, "table"), lambda rows: rows.groupBy(*key).agg(
        F.max_by(F.struct(*values), version).alias("_newest")).select(*key, "_newest.*"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    q = _run(df.writeStream.outputMode("update").foreachBatch(write), fs.join(base, "_checkpoint"), available_now)
    return table, q


def _rows_or_none(spark: SparkSession, table: DataFrame | None, schema: str) -> DataFrame:
    """The table, or no rows where no batch was written."""
    return spark.createDataFrame([], schema) if table is None else table


def _append_to_parquet(df: DataFrame, base: str, available_now: bool = True):
    path = fs.join(base, "table")
    q = _run(df.writeStream.format("parquet").option("path", path), fs.join(base, "_checkpoint"),
             available_now)
    return path, q


class RejectSink:
    """foreachBatch body of the reject monitor: quarantine plus running counts.

    Each micro-batch is decoded once, on its way into
    ``<base>/quarantine/batch=<id>``; its counts are read back from there and
    added to the table in ``<base>/counts``.
    """

    def __init__(self, base: str):
        self.quarantine_path = fs.join(base, "quarantine")
        self.counts = DeltaLogTable(fs.join(base, "counts"), lambda rows: rows.groupBy("reason").agg(
            F.sum("messages").alias("messages")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = fs.join(self.quarantine_path, f"batch={batch_id:012d}")
        decode(batch, keep=("partition", "offset")).where(~F.col("is_valid")) \
            .select("partition", "offset", "value_text", "reason").write.mode("overwrite").parquet(path)
        rejected = batch.sparkSession.read.parquet(path)
        self.counts.write_batch(rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("messages")), batch_id)


def stream_reject_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of quarantined messages per reason; also writes the quarantine."""
    base = job_folder(spark, "reject-counts")
    src = _source(spark, folder, max_files_per_trigger).select("partition", "offset", "value")
    sink = RejectSink(base)
    _finish(_run(src.writeStream.foreachBatch(sink), fs.join(base, "_checkpoint")))
    return _rows_or_none(spark, sink.counts.state(spark), "reason string, messages bigint")


def stream_label_counts(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running records and popularity per sentiment label, each log position once."""
    base = job_folder(spark, "label-counts")
    src = _source(spark, folder, max_files_per_trigger).select(*POSITION, "value")
    rec = enrich(decode(src, keep=POSITION).where(F.col("is_valid")), now_ms, keep=POSITION)
    once = rec.select(*POSITION, "sentiment_label", "hot_count").dropDuplicates([*POSITION])
    counts = once.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("records"),
                                                F.try_sum("hot_count").cast("bigint").alias("hot_count_sum"))
    table, q = _complete_to_table(counts, base)
    _finish(q)
    return table.latest(spark).select("sentiment_label", "records", "hot_count_sum")


def stream_dedup_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each log position emitted the first time it is seen, with all its columns."""
    base = job_folder(spark, "dedup")
    src = _source(spark, folder, max_files_per_trigger)
    path, q = _append_to_parquet(src.dropDuplicates([*POSITION]), base)
    _finish(q)
    return spark.read.parquet(path).select(*topic.MESSAGE_COLUMNS)


def stream_source_values(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """What the streaming source emits: partition, offset and the UTF-8 value of every record."""
    base = job_folder(spark, "source-values")
    src = _source(spark, folder, max_files_per_trigger)
    path, q = _append_to_parquet(topic.source_values(src), base)
    _finish(q)
    return spark.read.parquet(path).select("partition", "offset", "value")


def stream_latest_per_title(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyed state per title: its latest rank, popularity and label, and its record count."""
    base = job_folder(spark, "latest-per-title")
    src = _source(spark, folder, max_files_per_trigger).select(*POSITION, "value")
    d = decode(src, keep=POSITION).where(F.col("is_valid") & F.col("title").isNotNull())
    rec = enrich(d, now_ms, keep=POSITION)
    once = rec.select(*POSITION, "title", "rank", "hot_count", "sentiment_label").dropDuplicates([*POSITION])
    state = once.groupBy("title").agg(
        F.max_by(F.struct("rank", "hot_count", "sentiment_label", F.col("partition").alias("last_partition"),
                          F.col("offset").alias("last_offset")), F.struct("offset", "partition")).alias("_l"),
        F.count(F.lit(1)).alias("records"))
    table, q = _updates_to_table(state.select("title", "_l.*", "records"), base, ["title"], "records")
    _finish(q)
    return _rows_or_none(spark, table.state(spark), "title string, rank int, hot_count bigint, sentiment_label string, "
                                                    "last_partition int, last_offset bigint, records bigint")


def start_topic_trend(spark: SparkSession, source, base: str, now_ms: int | None = DEFAULT_NOW_MS, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Keep the hourly rank and popularity of every title in ``base``; returns (table, query).

    Late records correct the hour of their own timestamp, however late they
    come, so the state holds every hour and log position seen.
    """
    src = _source(spark, source, max_files_per_trigger).select(*POSITION, "timestamp", "value")
    at = (*POSITION, "timestamp")
    rec = enrich(decode(src, keep=at).where(F.col("is_valid") & F.col("title").isNotNull()), now_millis(now_ms), keep=at)
    once = rec.select(*at, "title", "rank", "hot_count").dropDuplicates([*POSITION])
    trend = once.groupBy("title", utc_floor("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.min(F.when(F.col("rank") >= 1, F.col("rank"))).alias("best_rank"),
        F.max("hot_count").alias("peak_hot_count"),
        F.max_by("hot_count", F.struct("timestamp", "partition", "offset")).alias("last_hot_count"))
    return _updates_to_table(trend, base, ["title", "hour_start"], "records", available_now)


def topic_trend_hourly(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each title's records, best rank, peak and last popularity per UTC hour, kept up to date by a stream."""
    table, q = start_topic_trend(spark, folder, job_folder(spark, "topic-trend"), now_ms,
                                 max_files_per_trigger=max_files_per_trigger)
    _finish(q)
    return _rows_or_none(spark, table.state(spark), "title string, hour_start timestamp, records bigint, best_rank int, "
                                                    "peak_hot_count bigint, last_hot_count bigint")


def watermark_window_counts(spark: SparkSession, folder: str, delay: str = "10 minutes",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute counts of valid records by record time, dropping rows later than the watermark.

    Each log position counts once.  A window's count is updated until the
    watermark (latest record time seen minus ``delay``) has passed its end;
    records arriving after that are dropped.  Windows that are still open
    when the input ends are in the result with their count so far.  Columns:
    window_start, window_end, records.
    """
    base = job_folder(spark, "watermark-windows")
    src = _source(spark, folder, max_files_per_trigger).select(*POSITION, "timestamp", "value")
    d = decode(src.withWatermark("timestamp", delay), keep=(*POSITION, "timestamp")).where(F.col("is_valid"))
    once = d.select(*POSITION, "timestamp").dropDuplicatesWithinWatermark([*POSITION])
    counts = once.groupBy(F.window("timestamp", "1 minute")).agg(F.count(F.lit(1)).alias("records"))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "records")
    table, q = _updates_to_table(out, base, ["window_start", "window_end"], "records")
    _finish(q)
    return _rows_or_none(spark, table.state(spark), "window_start timestamp, window_end timestamp, records bigint")
