"""Jobs around the keyed result table: backfill, merge, audit, history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS, record_id
from hotfeed.functions.sentiment import LABELS, label_of_score, sentiment_score
from hotfeed.functions.timeutil import utc_day_of_millis
from hotfeed.operators.decode import decode
from hotfeed.operators.enrich import enrich
from hotfeed.operators.repair import recovered_items
from hotfeed.operators.series import series_row_number, value_bucket
from hotfeed.operators.upsert import OVERWRITTEN, RESULT_COLUMNS, keyed_upsert, merge_into, records_to_rows, upsert_by_id
from hotfeed.plans.core import enriched_records, merged_results, rejected_messages, valid_items_job
from hotfeed.plans.log_health import resume_positions
from hotfeed.session import checkpoint_root
from hotfeed.sinks.jdbc import DEFAULT_BATCH_SIZE, row_statement
from hotfeed.sources import fs, topic
from hotfeed.sources.tables import GROUP_OFFSETS, HOT_RESULTS, read_table
from hotfeed.streaming.tables import VersionedTable

HISTORY_OFFSET_BUCKET = 1 << 16


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint root for one run's tables."""
    return fs.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def decode_to(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Decode messages once: the quarantine goes to ``out_dir``/rejected, the decoded rows are returned.

    The decoded rows are written too, which cuts the lineage; only rejected
    ones keep their text.
    """
    decoded_path = fs.join(out_dir, "decoded")
    d = decode(messages.select("partition", "offset", "value"), keep=("partition", "offset"))
    d = d.withColumn("value_text", F.when(~F.col("is_valid"), F.col("value_text")))
    d.write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    (decoded.where(~F.col("is_valid")).select("partition", "offset", "value_text", "reason")
     .write.mode("overwrite").parquet(fs.join(out_dir, "rejected")))
    return decoded


def enriched_valid(decoded: DataFrame, now_ms: int) -> DataFrame:
    return enrich(decoded.where(F.col("is_valid")).drop("is_valid", "reason", "value_text"), now_ms)


def rejected_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of undecodable messages (position, raw text, reason) and return it."""
    path = run_folder(spark, "quarantine")
    rejected_messages(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def update_results(table: VersionedTable, records: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Apply records to the newest version of a result table and write the next version.

    Without a version yet, ``start`` (default: an empty table) is updated.
    Applying the same records again leaves the rows as they are.
    """
    spark = records.sparkSession
    versions = table._versions(spark)
    current = table.latest(spark) if versions else start
    rows = upsert_by_id(records) if current is None else merge_into(current, records)
    version = versions[-1] + 1 if versions else 0
    table.write(rows, version)
    return spark.read.parquet(table.version_path(version))


def merge_into_results_job(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, out_dir: str | None = None) -> DataFrame:
    """Apply the topic to the result table; returns the written table.

    ``out_dir`` (default: a new folder) receives the table's versions under
    ``results`` and the quarantine under ``rejected``; its first version
    starts from the existing ``hot_results``.
    """
    out_dir = out_dir or run_folder(spark, "merge")
    decoded = decode_to(spark, topic.messages(spark, folder, ("partition", "offset", "value")), out_dir)
    return update_results(VersionedTable(fs.join(out_dir, "results")), enriched_valid(decoded, now_ms),
                          read_table(spark, folder, HOT_RESULTS))


def resume_from_commit(spark: SparkSession, folder: str, group: str = "trend-sink", now_ms: int = DEFAULT_NOW_MS,
                       out_dir: str | None = None) -> DataFrame:
    """Process each partition from the group's committed position on; returns the written result table.

    Records before the position have no effect; a partition the group never
    committed is read from its first record.  New positions are written to
    ``out_dir``/positions after the results, so a stop between the two only
    repeats work, and a later run in the same folder starts where this one
    ended.
    """
    out_dir = out_dir or run_folder(spark, "resume")
    positions = fs.join(out_dir, "positions")
    starts = resume_positions(read_table(spark, folder, GROUP_OFFSETS), group)
    if fs.exists(spark, positions):
        starts = starts.unionByName(spark.read.parquet(positions))
    at = F.concat_ws("/", "topic", "partition")
    # One entry per partition of the topic: a single map, so payloads are filtered where they are read.
    known = starts.groupBy(at.alias("at")).agg(F.max("start_offset").alias("start")) \
                  .agg(F.map_from_entries(F.collect_list(F.struct("at", "start"))).alias("starts")).first()["starts"]
    start = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[at] if known else F.lit(None).cast("bigint")
    msgs = topic.messages(spark, folder, ("topic", "partition", "offset", "value"))
    pending = msgs.where(start.isNull() | (F.col("offset") >= start))
    ends = pending.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))
    decoded = decode_to(spark, pending, out_dir)
    table = update_results(VersionedTable(fs.join(out_dir, "results")), enriched_valid(decoded, now_ms))
    ends.write.mode("append").parquet(positions)
    return table


def backfill(spark: SparkSession, messages: DataFrame, out_dir: str, now_ms: int = DEFAULT_NOW_MS) -> dict:
    """Decode a topic dump once, write the result table and the quarantine.

    Returns the paths written and the row counts, which satisfy
    valid + rejected == input.
    """
    decoded = decode_to(spark, messages, out_dir)
    results_path = fs.join(out_dir, "results")
    upsert_by_id(enriched_valid(decoded, now_ms)).write.mode("overwrite").parquet(results_path)
    counts = decoded.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_valid").alias("v")).first()
    return {"decoded": fs.join(out_dir, "decoded"), "rejected": fs.join(out_dir, "rejected"), "results": results_path,
            "input_rows": counts["n"], "valid_rows": counts["v"], "rejected_rows": counts["n"] - counts["v"]}


def batch_backfill_upsert(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Backfill the whole topic dump into an empty result table; returns the table."""
    out = backfill(spark, topic.messages(spark, folder, ("partition", "offset", "value")),
                   run_folder(spark, "backfill"), now_ms)
    return spark.read.parquet(out["results"])


def quarantine_replay(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, out_dir: str | None = None) -> DataFrame:
    """Recover rejected messages with known producer faults and merge them where they belong in the log.

    ``out_dir`` (default: a new folder) receives the result table of all valid
    and recovered messages under ``results``, and the messages that stay
    unreadable, with their reasons, under ``quarantine``.  A recovered item
    takes its message's place in the log, so it never overwrites a newer one.
    Returns, per id with a recovered item, its row in the result table and the
    number of recovered items.
    """
    out_dir = out_dir or run_folder(spark, "replay")
    decoded = decode_to(spark, topic.messages(spark, folder, ("partition", "offset", "value")), out_dir)
    rejected = spark.read.parquet(fs.join(out_dir, "rejected")).dropDuplicates(["partition", "offset"])
    recovered_path = fs.join(out_dir, "recovered")
    place = ("partition", "offset", "place")
    enrich(recovered_items(rejected), now_ms, keep=place).write.mode("overwrite").parquet(recovered_path)
    recovered = spark.read.parquet(recovered_path)
    rejected.join(recovered, ["partition", "offset"], "left_anti").write.mode("overwrite").parquet(fs.join(out_dir, "quarantine"))
    arrivals = records_to_rows(enriched_valid(decoded, now_ms).withColumn("place", F.lit(0)).unionByName(recovered))
    results_path = fs.join(out_dir, "results")
    keyed_upsert(arrivals, ["id"], ["title"], OVERWRITTEN, seq=F.struct("offset", "partition", "place"),
                 columns=RESULT_COLUMNS).write.mode("overwrite").parquet(results_path)
    counts = recovered.groupBy("id").agg(F.count(F.lit(1)).alias("recovered"))
    return spark.read.parquet(results_path).join(counts, "id")


def sink_statements(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, batch_size: int = DEFAULT_BATCH_SIZE,
                    table: str = HOT_RESULTS, bucket_width: int = HISTORY_OFFSET_BUCKET) -> DataFrame:
    """Row-wise insert-or-update statements that bring a relational table up to date, for review or replay by a client.

    One row per valid record in arrival order (offset, then partition), cut
    into batches of ``batch_size``.  Columns: batch and slot (from 1), the
    statement, and the values bound to its question marks in their order.
    """
    checkpoint_root(spark)
    r = records_to_rows(enriched_records(spark, folder, now_ms)).checkpoint()
    # Buckets are numbered within wide ones, so that only one row for each of those meets in a task.
    r = r.withColumn("wide", value_bucket("offset", bucket_width ** 2))
    before = r.groupBy("wide").agg(F.count(F.lit(1)).alias("rows")).select(
        "wide", (F.sum("rows").over(Window.orderBy("wide")) - F.col("rows")).alias("before"))
    numbered = series_row_number(r, ["wide"], ["offset", "partition"], value_bucket("offset", bucket_width), out="n").join(before, "wide")
    at = F.col("before") + F.col("n") - 1
    return numbered.select((F.floor(at / batch_size) + 1).alias("batch"), (at % batch_size + 1).cast("int").alias("slot"),
                           F.lit(row_statement(table)).alias("statement"), *RESULT_COLUMNS)


def append_result_log(records: DataFrame, path: str) -> None:
    """Append enriched records to a date-partitioned Parquet folder.

    Rows already present at the same (partition, offset) are skipped, so a
    re-run batch adds nothing.  The check reads only the dt partitions the
    batch touches.
    """
    rows = records.withColumn("dt", utc_day_of_millis("event_time"))
    if fs.exists(records.sparkSession, path):
        checkpoint_root(records.sparkSession)
        rows = rows.checkpoint()
        days = [r["dt"] for r in rows.select("dt").distinct().collect()]
        written = records.sparkSession.read.parquet(path).select("dt", "partition", "offset")
        written = written.where(F.col("dt").isin([d for d in days if d]) | F.col("dt").isNull())
        same = F.equal_null(rows["dt"], written["dt"]) & (rows["partition"] == written["partition"]) & (rows["offset"] == written["offset"])
        rows = rows.join(written, same, "left_anti")
    rows.write.mode("append").partitionBy("dt").parquet(path)


def parquet_result_log(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Valid records appended to a date-partitioned folder, read back."""
    path = fs.join(run_folder(spark, "result-log"), "log")
    append_result_log(enriched_records(spark, folder, now_ms), path)
    back = spark.read.parquet(path)
    return back.select("partition", "offset", "id", "rank", "title", "hot_count", "sentiment_score",
                       "sentiment_label", "event_time", "dt")


def results_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the existing result table whose id or stored sentiment disagree with their title and rank."""
    r = read_table(spark, folder, HOT_RESULTS)
    expected_score = sentiment_score("title")
    label_ok = F.coalesce(F.col("sentiment_label") == label_of_score("sentiment_score"), F.lit(False)) & \
        F.col("sentiment_score").isin(-1, 0, 1) & F.col("sentiment_label").isin(list(LABELS))
    checked = r.select(
        "id",
        F.coalesce(F.col("id") == record_id("title", "rank_num"), F.lit(False)).alias("id_ok"),
        F.coalesce(F.col("sentiment_score") == expected_score, F.lit(False)).alias("score_ok"),
        label_ok.alias("label_ok"),
        F.coalesce(F.col("hot_count") >= 0, F.lit(False)).alias("count_ok"))
    return checked.where(~(F.col("id_ok") & F.col("score_ok") & F.col("label_ok") & F.col("count_ok")))


def change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per id of ``after``: inserted, updated or unchanged, and how many columns differ."""
    b = before.select(*[F.col(c).alias("b_" + c) for c in RESULT_COLUMNS])
    j = after.join(b, after["id"] == b["b_id"], "left")
    diffs = [(~F.col(c).eqNullSafe(F.col("b_" + c))).cast("int") for c in RESULT_COLUMNS]
    n = diffs[0]
    for d in diffs[1:]:
        n = n + d
    inserted = F.col("b_id").isNull()
    changed = F.when(inserted, F.lit(7)).otherwise(n).cast("int")
    return j.select("id", F.when(inserted, F.lit("inserted")).when(changed > 0, F.lit("updated"))
                    .otherwise(F.lit("unchanged")).alias("change"), changed.alias("changed_columns"))


def results_change_set(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """What merging the topic into the existing table inserts, updates or leaves unchanged."""
    before = read_table(spark, folder, HOT_RESULTS)
    after = merged_results(spark, folder, now_ms)
    return change_set(before, after)


def result_history_versions(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                            bucket_width: int = HISTORY_OFFSET_BUCKET) -> DataFrame:
    """Every row state the upsert wrote, in arrival order, with version numbers.

    Version numbers and the kept first title come from a bucketed running
    count (a hot id spans many offset buckets), so no step gathers a whole
    id in one task.
    """
    checkpoint_root(spark)
    r = enriched_records(spark, folder, now_ms).withColumnRenamed("rank", "rank_num").checkpoint()
    numbered = series_row_number(r, ["id"], ["offset", "partition"], value_bucket("offset", bucket_width),
                                 out="version", total="_n", first=["title"])
    return numbered.select("id", F.col("version").cast("int").alias("version"), "partition", "offset", F.col("first_title").alias("title"),
                           "rank_num", "hot_count", "sentiment_score", "sentiment_label", "event_time",
                           (F.col("version") == F.col("_n")).alias("is_current"))


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rank) pairs whose 32-bit id is shared with another pair."""
    pairs = (valid_items_job(spark, folder).select("title", "rank")
             .unionByName(read_table(spark, folder, HOT_RESULTS).select("title", F.col("rank_num").alias("rank")))
             .distinct())
    with_id = pairs.select(record_id("title", "rank").alias("id"), "title", "rank")
    shared = with_id.groupBy("id").agg(F.count(F.lit(1)).alias("pairs_for_id")).where(F.col("pairs_for_id") > 1)
    return with_id.join(shared, "id").select("id", "title", "rank", "pairs_for_id")
