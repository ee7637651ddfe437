"""The message log: scans of the topic, as a table or as a stream.

A topic record has Kafka's columns (key, value, topic, partition, offset,
timestamp, timestampType).  The same column set comes from three places:

* a Parquet dump of the topic (``topic_messages``), read in batch;
* the same dump read as a file stream, for replays and tests;
* a live Kafka subscription (``kafka_stream_options``), when the Kafka
  connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotfeed.functions.text import utf8_text
from hotfeed.sources import fs
from hotfeed.sources.tables import MESSAGE_COLUMNS, TOPIC_MESSAGES, read_table, single_path_glob, table_path

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

DEFAULT_TOPIC = "trend.hotlist"
FILES_PER_BATCH = 1000
OFFSETS_PER_BATCH = 100_000_000
RAW_TAP_LABEL = "【Kafka原始数据】"


def messages(spark: SparkSession, folder: str, columns=MESSAGE_COLUMNS) -> DataFrame:
    """The topic dump as a batch frame, repeats included."""
    return read_table(spark, folder, TOPIC_MESSAGES, columns)


def distinct_positions(df: DataFrame) -> DataFrame:
    """Keep each log position (topic, partition, offset) once.

    Rows repeating a position are copies of the same record, so any of them
    will do.  Call this after projecting to the columns a job needs, so the
    exchange carries narrow rows rather than payloads.
    """
    keys = [c for c in ("topic", "partition", "offset") if c in df.columns]
    return df.dropDuplicates(keys)


def record_scan(df: DataFrame) -> DataFrame:
    """Partition, offset, key and value of each record as UTF-8 text."""
    return df.select("partition", "offset", utf8_text("key").alias("key_text"),
                     utf8_text("value").alias("value_text"))


def raw_tap_lines(df: DataFrame, label: str = RAW_TAP_LABEL) -> DataFrame:
    """The console tap's lines: label, '> ', then the payload text or null."""
    text = F.coalesce(utf8_text("value"), F.lit("null"))
    return df.select("partition", "offset", F.concat(F.lit(label), F.lit("> "), text).alias("line"))


def source_values(df: DataFrame) -> DataFrame:
    """What the streaming source emits: partition, offset and the UTF-8 value."""
    return df.select("partition", "offset", utf8_text("value").alias("value"))


def file_stream(spark: SparkSession, folder_or_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic dump's Parquet files in Kafka's column layout.

    ``folder_or_path`` is either a folder holding ``topic_messages.parquet``
    or the dataset path itself (a file or a directory of files).  A
    micro-batch takes at most ``max_files_per_trigger`` files (default
    :data:`FILES_PER_BATCH`), so a backlog is worked off in steps.
    """
    path = folder_or_path
    candidate = table_path(folder_or_path, TOPIC_MESSAGES)
    if fs.exists(spark, candidate):
        path = candidate
    if fs.is_file(spark, path):
        path = single_path_glob(path)
    files = max_files_per_trigger or FILES_PER_BATCH
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files).parquet(path)


def kafka_stream_options(servers: str, topic: str = DEFAULT_TOPIC, group_prefix: str = "trend-sink",
                         starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of ``spark.readStream.format("kafka")`` for the feed's topic.

    The consumer group id is generated by Spark with the given prefix; the
    progress that matters lives in the query's checkpoint, so a restart
    resumes where the checkpoint left off rather than at the latest offset.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_prefix,
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(OFFSETS_PER_BATCH),
    }


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 group_prefix: str = "trend-sink", starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_stream_options(servers, topic, group_prefix, starting_offsets).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def kafka_batch_range(spark: SparkSession, servers: str, topic: str, starting: str, ending: str = "latest") -> DataFrame:
    """A bounded batch read of the topic between two offset specs (JSON or earliest/latest)."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("endingOffsets", ending)
            .load().select(*MESSAGE_COLUMNS))
