import datetime as dt
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

import brute
from helpers import rows, table
from hotfeed.plans import core, results
from hotfeed.sources import topic
from hotfeed.streaming.jobs import decoded_once
from hotfeed.streaming import jobs

COLS = ("id", "rank_num", "title", "hot_count", "sentiment_score", "sentiment_label", "event_time")


@pytest.fixture(scope="module")
def split_dump(sf001, tmp_path_factory):
    """The topic dump cut into 6 files in an order unrelated to offsets."""
    t = pq.read_table(f"{sf001}/topic_messages.parquet")
    d = tmp_path_factory.mktemp("dump")
    n = t.num_rows
    cuts = [0, n // 7, n // 3, n // 2, 2 * n // 3, 5 * n // 6, n]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(t.slice(a, b - a), str(d / f"part-{i:02d}.parquet"))
    return str(d)


def test_ingest_equals_batch_across_batches_and_restart(spark, sf001, split_dump, tmp_path):
    batch = rows(core.upsert_by_id_job(spark, sf001), *COLS)
    files = sorted(os.listdir(split_dump))
    # first run sees half of the files, one per micro-batch
    live = tmp_path / "live"
    live.mkdir()
    for f in files[:3]:
        os.link(os.path.join(split_dump, f), live / f)
    base = str(tmp_path / "job")
    sink, qs = jobs.start_ingest(spark, str(live), base, max_files_per_trigger=1, compact_every=2)
    jobs._finish(*qs)
    # restart from the checkpoint after more files arrive
    for f in files[3:]:
        os.link(os.path.join(split_dump, f), live / f)
    sink, qs = jobs.start_ingest(spark, str(live), base, max_files_per_trigger=1, compact_every=2)
    jobs._finish(*qs)
    assert sink.results.snapshots._versions(spark)
    assert rows(sink.table(spark), *COLS) == batch
    rejected = sink.quarantine(spark)
    assert rejected.count() == results.rejected_messages_job(spark, sf001).count()
    # a batch delivered twice leaves the table as it was
    last = max(sink.results._deltas(spark))
    src = spark.read.parquet(*[os.path.join(split_dump, f) for f in files[-1:]])
    from pyspark.sql import functions as F
    again = src.select("partition", "offset", "value", F.lit(1796083200000).cast("bigint").alias("_now"))
    assert (last + 1) % 2 == 0  # the replayed batch also compacts
    sink(again, last)
    assert rows(sink.table(spark), *COLS) == batch
    assert rows(sink.results.state(spark, upto=last - 1).drop("_first_seq", "_last_seq")
                .select(*COLS)) != batch


def test_monitors_equal_batch(spark, sf001, split_dump):
    counts = rows(core.reject_reason_counts(spark, sf001))
    assert rows(jobs.stream_reject_counts(spark, split_dump, max_files_per_trigger=2)) == counts
    labels = rows(jobs.stream_label_counts(spark, split_dump, max_files_per_trigger=2))
    from pyspark.sql import functions as F
    rec = core.enriched_records(spark, sf001)
    want = rows(rec.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("records"),
                                                   F.sum("hot_count").alias("hot_count_sum")))
    assert labels == want
    dedup = jobs.stream_dedup_records(spark, split_dump, max_files_per_trigger=2)
    assert dedup.count() == spark.read.parquet(f"{sf001}/topic_messages.parquet") \
        .dropDuplicates(["topic", "partition", "offset"]).count()


def test_source_values(spark, sf001, split_dump):
    got = jobs.stream_source_values(spark, split_dump, max_files_per_trigger=2)
    want = [(m["partition"], m["offset"], None if m["value"] is None else m["value"].decode("utf-8", "replace"))
            for m in table(sf001, "topic_messages")]
    assert rows(got, "partition", "offset", "value") == sorted(want, key=repr)


def test_reject_monitor_fills_the_quarantine_once(spark, sf001, tmp_path):
    sink = jobs.RejectSink(str(tmp_path))
    batch = topic.messages(spark, sf001, ("partition", "offset", "value"))
    for _ in range(2):  # a batch delivered twice
        sink(batch, 0)
    want = rows(results.rejected_messages_job(spark, sf001), "partition", "offset", "reason")
    assert rows(spark.read.parquet(sink.quarantine_path), "partition", "offset", "reason") == want
    assert rows(sink.counts.state(spark), "reason", "messages") == rows(core.reject_reason_counts(spark, sf001))


def test_console_tap(sf0001, tmp_path):
    # The console belongs to the JVM, so the job runs in a process of its own.
    code = f"""
from hotfeed.session import local_session
from hotfeed.streaming import jobs
spark = local_session("2", shuffle_partitions=2, checkpoint_dir={str(tmp_path)!r})
jobs._finish(*jobs.start_ingest(spark, {sf0001!r}, {str(tmp_path / "job")!r}, tap=True, tap_label="tapped")[1])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    shown = min(20, len(table(sf0001, "topic_messages")))  # the console sink prints this many rows of a batch
    assert out.stdout.count("tapped> ") == shown


def test_single_file_glob(spark, sf001):
    df = topic.file_stream(spark, sf001)
    assert df.isStreaming


def test_topic_trend_across_batches_and_restart(spark, sf001, split_dump, tmp_path):
    want = {}
    for r in sorted(brute.valid_records(sf001), key=brute.series_key):
        if r["title"] is not None:
            n, best, peak, _ = want.get((r["title"], brute.utc_hour(r["ts"])), (0, None, 0, 0))
            best = min(x for x in (best, r["rank"]) if x is not None and x >= 1) if best or r["rank"] >= 1 else None
            want[r["title"], brute.utc_hour(r["ts"])] = (n + 1, best, max(peak, r["hc"]), r["hc"])
    live = tmp_path / "live"
    live.mkdir()
    files = sorted(os.listdir(split_dump))
    for some in (files[:2], files[2:]):
        for f in some:
            os.link(os.path.join(split_dump, f), live / f)
        table, q = jobs.start_topic_trend(spark, str(live), str(tmp_path / "job"), max_files_per_trigger=2)
        jobs._finish(q)
    got = {(r.title, r.hour_start.astimezone(dt.timezone.utc).replace(tzinfo=None)): tuple(r)[2:] for r in table.state(spark).collect()}
    assert got == want


def test_kept_messages_hold_only_rejected_texts(spark):
    rows = [(0, 1, bytearray(b'{"title": "made up for this test", "rank": 1}')), (0, 2, bytearray(b"no json, made up for this test"))]
    raw = spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr("*", "0L AS _now")
    kept = {r.offset: (r.is_valid, r.value_text) for r in decoded_once(raw).collect()}
    assert kept == {1: (True, None), 2: (False, "no json, made up for this test")}
