import collections
import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import pymodel
from helpers import close, table
from hotfeed.plans import core
from hotfeed.streaming import jobs

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def write_dump(folder, messages):
    """Write a small topic dump; messages are (partition, offset, minutes after T0, payload)."""
    os.makedirs(folder, exist_ok=True)
    cols = {"key": [], "value": [], "topic": [], "partition": [], "offset": [], "timestamp": [], "timestampType": []}
    for p, o, minutes, payload in messages:
        cols["key"].append(None)
        cols["value"].append(None if payload is None else
                             (payload if isinstance(payload, bytes) else json.dumps(payload).encode()))
        cols["topic"].append("trend.hotlist")
        cols["partition"].append(p)
        cols["offset"].append(o)
        cols["timestamp"].append(T0 + dt.timedelta(minutes=minutes))
        cols["timestampType"].append(0)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, "topic_messages.parquet"))


def test_watermark_counts_equal_batch(spark, sf001):
    # One batch holds the whole table, so no row is late.
    got = {r.window_start: r.records for r in jobs.watermark_window_counts(spark, sf001).collect()}
    recs = core.valid_records(spark, sf001, extra=("timestamp",))
    want = {r.m: r.n for r in recs.groupBy(F.window("timestamp", "1 minute").start.alias("m"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_watermark_drops_late_records(spark, tmp_path):
    # Made-up feed in four micro-batches: the last one brings a record from before the watermark,
    # which applies from the second batch after the one that moved it.
    item = {"rank": 1, "title": "t", "hot_count": "1"}
    for i, messages in enumerate([[(0, 0, 0, item), (0, 0, 0, item), (0, 1, 5, item)], [(0, 2, 60, item)], [(0, 6, 60, item)],
                                  [(0, 3, 1, item), (0, 4, 60, item), (0, 5, 61, b"not json")]]):
        write_dump(str(tmp_path / "made"), messages)
        os.makedirs(tmp_path / "feed", exist_ok=True)
        (tmp_path / "made" / "topic_messages.parquet").rename(tmp_path / "feed" / f"{i}.parquet")
        os.utime(tmp_path / "feed" / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    got = jobs.watermark_window_counts(spark, str(tmp_path / "feed"), max_files_per_trigger=1).collect()
    minutes = {(r.window_start - T0.replace(tzinfo=None)).total_seconds() / 60: r.records for r in got}
    assert minutes == {0: 1, 5: 1, 60: 3}
