"""Reports on the message log itself: positions, copies, gaps, lag, sizes.

These read the topic dump's Kafka columns and the consumer groups' commit
log.  None of them decodes payload JSON except where it says so.  Every
query that must see each log position once removes repeats after it has
projected to the columns it needs, so the exchange carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.text import utf8_text
from hotfeed.functions.timeutil import utc_floor
from hotfeed.operators.decode import decode
from hotfeed.operators.series import series_lag, series_running_max, value_bucket
from hotfeed.plans.core import valid_records
from hotfeed.sources import topic
from hotfeed.sources.tables import GROUP_OFFSETS, MESSAGE_COLUMNS, read_table

# Reference SQL (DuckDB, tables as views under their names) stating what
# the log reports return, used to test the Spark plans.
PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM topic_messages GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM l WHERE "offset" - prev > 1
"""

LATE_ARRIVALS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts FROM p)
SELECT topic, "partition", "offset", "timestamp" AS ts,
       CAST(floor((epoch_us(high_ts) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM h WHERE (epoch_us(high_ts) - epoch_us("timestamp")) / 1000 > 600000
"""

MESSAGE_SIZE_STATS_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
           FROM topic_messages)
SELECT "partition", date_trunc('hour', "timestamp") AS hour_start, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes, max(coalesce(octet_length(value), 0)) AS max_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM p GROUP BY ALL
"""

LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at, count(*) AS commits
FROM group_offsets GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = """
WITH pos AS (SELECT group_id, topic, "partition",
                    arg_max(committed_offset, (committed_at, committed_offset)) AS position
             FROM group_offsets GROUP BY ALL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
SELECT pos.group_id, pos.topic, pos."partition", pos.position,
       (SELECT max("offset") + 1 FROM o WHERE o.topic = pos.topic AND o."partition" = pos."partition") AS end_offset,
       greatest(coalesce((SELECT max("offset") + 1 FROM o WHERE o.topic = pos.topic
                           AND o."partition" = pos."partition") - pos.position, 0), 0) AS lag_offsets,
       (SELECT count(*) FROM o WHERE o.topic = pos.topic AND o."partition" = pos."partition"
                                 AND o."offset" >= pos.position) AS pending_records
FROM pos
"""

# Offsets per bucket when a partition's series is split for ordered scans.
OFFSET_BUCKET = 1 << 16
LATE_THRESHOLD_MS = 600_000


def topic_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's partition, offset, key and value as UTF-8 text."""
    return topic.record_scan(topic.messages(spark, folder, ("partition", "offset", "key", "value")))


def raw_tap_lines(spark: SparkSession, folder: str, label: str = topic.RAW_TAP_LABEL) -> DataFrame:
    """The raw console tap's line for every record, bad payloads included."""
    return topic.raw_tap_lines(topic.messages(spark, folder, ("partition", "offset", "value")), label)


def dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """The log with each (topic, partition, offset) once; producer retries stay."""
    return topic.distinct_positions(topic.messages(spark, folder, MESSAGE_COLUMNS))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: one payload written at several offsets of a partition.

    First pass: group narrow rows (partition, 64-bit payload hash, offset)
    to find hash groups with two or more distinct offsets; that exchange
    never carries payloads.  Second pass: only rows of those candidate
    groups are grouped by their exact bytes, so hash collisions cannot merge
    different payloads.
    """
    msgs = topic.messages(spark, folder, ("partition", "offset", "value")).where(F.col("value").isNotNull())
    hashed = msgs.withColumn("_h", F.xxhash64("value"))
    candidates = (hashed.groupBy("partition", "_h").agg(F.count_distinct("offset").alias("_n"))
                  .where(F.col("_n") >= 2).select("partition", "_h"))
    rows = hashed.join(candidates, ["partition", "_h"], "left_semi")
    groups = (rows.groupBy("partition", "value")
              .agg(F.count_distinct("offset").alias("copies"),
                   F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
              .where(F.col("copies") >= 2))
    return groups.select("partition", "value", utf8_text("value").alias("value_text"),
                         "copies", "first_offset", "last_offset")


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct offsets, offset range, missing positions, time range."""
    m = topic.messages(spark, folder, ("topic", "partition", "offset", "timestamp"))
    agg = m.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))
    return agg.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                      "min_ts", "max_ts")


def offset_gaps(spark: SparkSession, folder: str, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Every run of missing offsets strictly inside a partition's offset range."""
    pos = topic.messages(spark, folder, ("topic", "partition", "offset")).distinct()
    lagged = series_lag(pos, ["topic", "partition"], ["offset"], value_bucket("offset", bucket_width), ["offset"])
    gaps = lagged.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("gap_size"))


def late_arrivals(spark: SparkSession, folder: str, threshold_ms: int = LATE_THRESHOLD_MS,
                  bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Records logged after records created more than ``threshold_ms`` later.

    high_ts is the largest create time among earlier offsets of the same
    partition; lateness is how far the record's own time lies behind it.
    """
    pos = topic.distinct_positions(topic.messages(spark, folder, ("topic", "partition", "offset", "timestamp")))
    with_high = series_running_max(pos, ["topic", "partition"], ["offset"], value_bucket("offset", bucket_width),
                                   "timestamp", "high_ts")
    lateness = (F.unix_micros("high_ts") - F.unix_micros("timestamp")).cast("bigint")
    late = with_high.withColumn("lateness_ms", F.floor(lateness / 1000).cast("bigint"))
    return late.where(F.col("lateness_ms") > threshold_ms).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "lateness_ms")


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly payload volume per partition: records, bytes, largest payload, null values."""
    m = topic.messages(spark, folder, ("topic", "partition", "offset", "timestamp", "value"))
    sized = m.select("topic", "partition", "offset", "timestamp",
                     F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("_bytes"),
                     F.col("value").isNull().alias("_null"))
    d = topic.distinct_positions(sized)
    return (d.groupBy("partition", utc_floor("timestamp", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes"),
                 F.max("_bytes").alias("max_bytes"), F.count_if("_null").alias("null_values")))


# -- consumer groups ----------------------------------------------------------

def latest_commits_of(commits: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition (ties: greatest offset), with commit counts."""
    order = F.struct("committed_at", "committed_offset")
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by(F.struct("committed_offset", "committed_at"), order).alias("_l"),
                 F.count(F.lit(1)).alias("commits"))
            .select("group_id", "topic", "partition", "_l.committed_offset", "_l.committed_at", "commits"))


def latest_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Current position of each consumer group in each partition."""
    return latest_commits_of(read_table(spark, folder, GROUP_OFFSETS))


def consumer_lag(spark: SparkSession, folder: str, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """How far each group is behind the end of each partition.

    Offsets are counted once per partition and bucket of ``bucket_width``
    offsets.  A group's pending records are the counts of the buckets after
    its position plus the single offsets of the position's own bucket.
    """
    bucket = lambda c: F.floor(F.col(c) / bucket_width).alias("bucket")
    pos = latest_commits(spark, folder).select("group_id", "topic", "partition", F.col("committed_offset").alias("position"))
    offsets = topic.messages(spark, folder, ("topic", "partition", "offset")).distinct()
    counts = offsets.groupBy("topic", "partition", bucket("offset")).agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
    ends = counts.groupBy("topic", "partition").agg((F.max("last") + 1).alias("end_offset"))
    later = pos.join(counts, ["topic", "partition"]).where(F.col("bucket") > F.floor(F.col("position") / bucket_width)) \
               .select("group_id", "topic", "partition", "n")
    own = offsets.withColumn("bucket", bucket("offset")).join(pos.withColumn("bucket", bucket("position")), ["topic", "partition", "bucket"]) \
                 .where(F.col("offset") >= F.col("position")).select("group_id", "topic", "partition", F.lit(1).cast("bigint").alias("n"))
    pending = later.unionByName(own).groupBy("group_id", "topic", "partition").agg(F.sum("n").alias("pending_records"))
    out = (pos.join(ends, ["topic", "partition"], "left")
           .join(pending, ["group_id", "topic", "partition"], "left"))
    return out.select("group_id", "topic", "partition", "position", "end_offset",
                      F.greatest(F.coalesce(F.col("end_offset") - F.col("position"), F.lit(0)), F.lit(0))
                      .cast("bigint").alias("lag_offsets"),
                      F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records"))


def resume_positions(commits: DataFrame, group: str) -> DataFrame:
    """Start offset per topic partition for a restart of ``group``."""
    return (latest_commits_of(commits.where(F.col("group_id") == group))
            .select("topic", "partition", F.col("committed_offset").alias("start_offset")))


def source_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose producer key and payload source disagree."""
    v = valid_records(spark, folder, extra=("key",)).where(F.col("key").isNotNull())
    keyed = v.select("partition", "offset", utf8_text("key").alias("key_text"), "source")
    return keyed.where(F.col("source").isNull() | (F.col("source") != F.col("key_text")))


def reject_rate_by_key_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of undecodable messages per producer key.

    A crawler that starts sending truncated or malformed payloads shows up
    as a jump in its hourly reject rate.  Each log position counts once; a
    null key is one group.  Columns: key_text, hour_start, messages,
    rejected, reject_rate, and top_reason, the most frequent reject reason
    of the hour (ties go to the first name in alphabetical order; null when
    nothing was rejected).
    """
    m = topic.messages(spark, folder, ("topic", "partition", "offset", "timestamp", "key", "value"))
    d = decode(m, keep=("topic", "partition", "offset", "timestamp", "key"))
    pos = topic.distinct_positions(d.select("topic", "partition", "offset", "timestamp", "key", "reason"))
    per_reason = pos.groupBy(utf8_text("key").alias("key_text"), utc_floor("timestamp", 3600).alias("hour_start"),
                             "reason").agg(F.count(F.lit(1)).alias("n"))
    agg = per_reason.groupBy("key_text", "hour_start").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(0)).alias("rejected"),
        F.min_by("reason", F.when(F.col("reason").isNotNull(),
                                  F.struct((-F.col("n")).alias("neg_n"), F.col("reason")))).alias("top_reason"))
    return agg.select("key_text", "hour_start", F.col("messages").cast("bigint"),
                      F.col("rejected").cast("bigint"), (F.col("rejected") / F.col("messages")).alias("reject_rate"),
                      "top_reason")


def unknown_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload fields outside the item schema, and how many records carry each."""
    m = topic.messages(spark, folder, ("topic", "partition", "offset", "value"))
    d = decode(m, keep=("topic", "partition", "offset")).where(F.col("is_valid"))
    known = ["rank", "title", "hot_count", "first_crawled", "source"]
    names = F.array_distinct(F.json_object_keys(F.col("value_text")))
    extra = F.filter(names, lambda n: ~n.isin(known))
    fields = topic.distinct_positions(d.select("topic", "partition", "offset", extra.alias("_f")))
    return (fields.select(F.explode("_f").alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("messages")))
