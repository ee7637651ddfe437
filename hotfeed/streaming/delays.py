"""How long messages wait until consumer groups have committed past them.

Two streams, the topic and the groups' commit log, are each kept as a small
table: the places and times of the records, and the earliest time of each
committed offset.  Both can be added to in any order and as often as wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.functions.timeutil import utc_floor
from hotfeed.sources import fs
from hotfeed.sources.tables import GROUP_OFFSETS, single_path_glob, table_path
from hotfeed.sources.topic import FILES_PER_BATCH
from hotfeed.streaming.jobs import POSITION, _finish, _run, _source, job_folder
from hotfeed.streaming.tables import DeltaLogTable, VersionedTable

COMMITS = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"
OFFSET_BUCKET = 4096
PLACE = ["topic", "partition"]


def commit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the commit log's files."""
    path = table_path(source, GROUP_OFFSETS)
    return spark.readStream.schema(COMMITS).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH) \
        .parquet(single_path_glob(path) if fs.is_file(spark, path) else path)


def hourly_delays(records: DataFrame, commits: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Delay of records (topic, partition, offset, timestamp) per group and hour.

    The committed offsets of a group cut a partition into ranges; all records
    of a range are first covered at the same time.  Ranges and records meet
    by buckets of ``bucket_width`` offsets, so no task holds a partition.
    """
    group = ["group_id", *PLACE]
    ranges = commits.groupBy(*group, "committed_offset").agg(F.min("committed_at").alias("at"))
    by_offset = Window.partitionBy(*group).orderBy("committed_offset")
    ranges = ranges.select(*group, F.coalesce(F.lag("committed_offset").over(by_offset), F.lit(0)).alias("low"), F.col("committed_offset").alias("high"),
                           F.min("at").over(by_offset.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("covered_at")).where("low < high")
    bucket = lambda c: F.floor(F.col(c) / bucket_width) if isinstance(c, str) else F.floor(c / bucket_width)
    ranges = ranges.withColumn("bucket", F.explode(F.sequence(bucket("low"), bucket(F.col("high") - 1))))
    asked = records.join(commits.select(*group).distinct(), PLACE).withColumn("bucket", bucket("offset"))
    r, c = asked.alias("r"), ranges.alias("c")
    same = [F.col(f"r.{k}") == F.col(f"c.{k}") for k in (*group, "bucket")]
    met = r.join(c, [*same, F.col("r.offset") >= F.col("c.low"), F.col("r.offset") < F.col("c.high")], "left")
    delay = (F.unix_micros("c.covered_at") - F.unix_micros("r.timestamp")) / 1_000_000
    return met.groupBy("r.group_id", utc_floor("r.timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("c.covered_at").isNull()).alias("waiting"),
        F.avg(delay).alias("mean_delay_s"), F.max(delay).alias("max_delay_s"))


class DelayTable:
    """Hourly delays in ``<base>/hourly``, written anew after every batch of either stream."""

    def __init__(self, base: str):
        self.records = DeltaLogTable(fs.join(base, "records"), lambda rows: rows.dropDuplicates([*POSITION]))
        self.commits = DeltaLogTable(fs.join(base, "commits"), lambda rows: rows.groupBy("group_id", *PLACE, "committed_offset").agg(
            F.min("committed_at").alias("committed_at")))
        self.hourly = VersionedTable(fs.join(base, "hourly"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch that holds records, commits or both."""
        self.records.write_batch(batch.where("group_id IS NULL").select(*POSITION, "timestamp").dropDuplicates([*POSITION]), batch_id)
        self.commits.write_batch(self.commits.merge(batch.where("group_id IS NOT NULL")), batch_id)
        spark = batch.sparkSession
        self.hourly.write(hourly_delays(self.records.state(spark, upto=batch_id), self.commits.state(spark, upto=batch_id)), batch_id)


def start_delay_watch(spark: SparkSession, source: str, base: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep hourly delays up to date while messages and commits arrive; returns (table, query)."""
    records = _source(spark, source, max_files_per_trigger).select(*POSITION, "timestamp")
    both = records.unionByName(commit_stream(spark, source, max_files_per_trigger), allowMissingColumns=True)
    table = DelayTable(base)
    return table, _run(both.writeStream.foreachBatch(table.add), fs.join(base, "_checkpoint"), available_now)


def commit_delay_hourly(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per consumer group and UTC hour: how long its messages waited for a commit.

    Columns: group_id, hour_start, records, waiting (not covered yet),
    mean_delay_s and max_delay_s (of the others; negative where clocks disagree).
    """
    table, query = start_delay_watch(spark, folder, job_folder(spark, "commit-delays"), max_files_per_trigger=max_files_per_trigger)
    _finish(query)
    hourly = table.hourly.latest(spark)
    return hourly if hourly is not None else spark.createDataFrame(
        [], "group_id string, hour_start timestamp, records bigint, waiting bigint, mean_delay_s double, max_delay_s double")
