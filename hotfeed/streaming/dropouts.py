"""Alert when a topic vanishes from the list straight out of its top.

The state keeps, per title, its stretches of records without a silence, each
with its first time and its last record.  Stretches join in any order, so late
and repeated records, restarts and replayed batches all lead to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.operators.decode import decode
from hotfeed.operators.series import time_bucket
from hotfeed.sources import fs
from hotfeed.streaming.jobs import POSITION, _finish, _run, _source, job_folder
from hotfeed.streaming.tables import DeltaLogTable, VersionedTable

ALERTS = "title string, last_seen timestamp, last_rank int, returned_at timestamp"
BUCKET_SECONDS = 6 * 3600


def stretches(parts: DataFrame, key: list[str], silence_seconds: int) -> DataFrame:
    """Join stretches (first, last) of a key that are at most ``silence_seconds`` apart; ``last`` begins with its time."""
    in_time = Window.partitionBy(*key).orderBy("first", "last")
    ended = F.max("last.timestamp").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros(ended) > silence_seconds * 1_000_000
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_stretch", F.sum("_new").over(in_time))
    return numbered.groupBy(*key, "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_stretch")


class DropoutSink:
    """foreachBatch body: adds a batch of raw messages to the stretches and rewrites the alerts.

    A batch is reduced per title and time bucket first, which splits a hot
    title over tasks.  ``<base>/alerts`` holds one version per batch, each
    with all alerts that stand then.
    """

    def __init__(self, base: str, silence_seconds: int = 1800, top: int = 10):
        self.silence, self.top = silence_seconds, top
        self.stretches = DeltaLogTable(fs.join(base, "stretches"), lambda rows: stretches(rows, ["title"], silence_seconds))
        self.clock = DeltaLogTable(fs.join(base, "clock"), lambda rows: rows.agg(F.max("latest").alias("latest")))
        self.alerts = VersionedTable(fs.join(base, "alerts"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        items = decode(batch, keep=(*POSITION, "timestamp")).where(F.col("is_valid") & F.col("title").isNotNull())
        parts = items.select("title", time_bucket("timestamp", BUCKET_SECONDS).alias("bucket"), F.col("timestamp").alias("first"),
                             F.struct("timestamp", "partition", "offset", "rank").alias("last"))
        parts = stretches(parts, ["title", "bucket"], self.silence).drop("bucket")
        self.stretches.write_batch(stretches(parts, ["title"], self.silence), batch_id)
        self.clock.write_batch(batch.agg(F.max("timestamp").alias("latest")), batch_id)
        self.alerts.write(self.standing(batch.sparkSession, batch_id), batch_id)

    def standing(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Alerts as of a batch: topics silent now, and those that were and came back."""
        now = self.clock.state(spark, upto=batch_id).select("latest").scalar()
        known = self.stretches.state(spark, upto=batch_id)
        back = known.withColumn("returned_at", F.lead("first").over(Window.partitionBy("title").orderBy("first")))
        silent = F.unix_micros(now) - F.unix_micros("last.timestamp") > self.silence * 1_000_000
        return back.where(F.col("last.rank").between(1, self.top) & (F.col("returned_at").isNotNull() | silent)).select(
            "title", F.col("last.timestamp").alias("last_seen"), F.col("last.rank").alias("last_rank"), "returned_at")


def start_dropout_watch(spark: SparkSession, source, base: str, silence_seconds: int = 1800, top: int = 10, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Watch the topic for titles that fall silent within the first ``top`` ranks; returns (sink, query)."""
    src = _source(spark, source, max_files_per_trigger).select(*POSITION, "timestamp", "value")
    sink = DropoutSink(base, silence_seconds, top)
    return sink, _run(src.writeStream.foreachBatch(sink), fs.join(base, "_checkpoint"), available_now)


def top_ten_dropouts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topics last seen in the top ten and then silent for over 30 minutes.

    Columns: title, last_seen, last_rank, returned_at (null while the silence lasts).
    """
    sink, query = start_dropout_watch(spark, folder, job_folder(spark, "dropouts"), max_files_per_trigger=max_files_per_trigger)
    _finish(query)
    alerts = sink.alerts.latest(spark)
    return spark.createDataFrame([], ALERTS) if alerts is None else alerts
