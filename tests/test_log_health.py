import collections

import pytest

import brute
import pymodel
from helpers import rows, table
from hotfeed.plans import log_health, results


@pytest.fixture(scope="module")
def pos(sf001):
    return brute.positions(sf001)


def test_partition_summary_and_gaps(spark, sf001, pos):
    parts = collections.defaultdict(list)
    for m in pos:
        parts[(m["topic"], m["partition"])].append(m)
    got = {(r.topic, r.partition): r for r in log_health.partition_offset_summary(spark, sf001).collect()}
    gaps = []
    for k, ms in parts.items():
        offs = sorted(m["offset"] for m in ms)
        r = got[k]
        assert (r.records, r.min_offset, r.max_offset, r.missing) == (
            len(offs), offs[0], offs[-1], offs[-1] - offs[0] + 1 - len(offs))
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                gaps.append((k[0], k[1], a + 1, b - 1, b - a - 1))
    assert rows(log_health.offset_gaps(spark, sf001)) == sorted(gaps, key=repr)


def test_offset_gaps_small_buckets(spark, sf001):
    assert rows(log_health.offset_gaps(spark, sf001, bucket_width=7)) == rows(log_health.offset_gaps(spark, sf001))


def test_late_arrivals(spark, sf001, pos):
    parts = collections.defaultdict(list)
    for m in pos:
        parts[(m["topic"], m["partition"])].append(m)
    want = []
    for (t, p), ms in parts.items():
        ms.sort(key=lambda m: m["offset"])
        high = None
        for m in ms:
            if high is not None:
                late = (high - m["timestamp"]) // __import__("datetime").timedelta(milliseconds=1)
                if late > 600000:
                    want.append((t, p, m["offset"], late))
            high = m["timestamp"] if high is None else max(high, m["timestamp"])
    got = rows(log_health.late_arrivals(spark, sf001), "topic", "partition", "offset", "lateness_ms")
    assert got == sorted(want, key=repr)
    small = rows(log_health.late_arrivals(spark, sf001, bucket_width=5), "topic", "partition", "offset",
                 "lateness_ms")
    assert small == got


def test_duplicate_deliveries(spark, sf001, pos):
    groups = collections.defaultdict(set)
    for m in pos:
        if m["value"] is not None:
            groups[(m["partition"], m["value"])].add(m["offset"])
    want = sorted((p, v, len(o), min(o), max(o)) for (p, v), o in groups.items() if len(o) >= 2)
    got = sorted(tuple(r) for r in log_health.duplicate_deliveries(spark, sf001)
                 .select("partition", "value", "copies", "first_offset", "last_offset").collect())
    assert got == [(p, bytearray(v), n, a, b) for p, v, n, a, b in want] or got == want


def test_commits_lag_and_resume(spark, sf001, pos):
    commits = table(sf001, "group_offsets")
    latest = {}
    counts = collections.Counter()
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        counts[k] += 1
        if k not in latest or (c["committed_at"], c["committed_offset"]) > (
                latest[k]["committed_at"], latest[k]["committed_offset"]):
            latest[k] = c
    got = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.commits)
           for r in log_health.latest_commits(spark, sf001).collect()}
    assert got == {k: (c["committed_offset"], counts[k]) for k, c in latest.items()}
    offs = collections.defaultdict(set)
    for m in pos:
        offs[(m["topic"], m["partition"])].add(m["offset"])
    lag = {(r.group_id, r.topic, r.partition): (r.position, r.end_offset, r.lag_offsets, r.pending_records)
           for r in log_health.consumer_lag(spark, sf001).collect()}
    for (g, t, p), c in latest.items():
        position = c["committed_offset"]
        end = max(offs[(t, p)]) + 1
        assert lag[(g, t, p)] == (position, end, max(end - position, 0),
                                  sum(1 for o in offs[(t, p)] if o >= position))
    # resume: only records at or after trend-sink's position feed the table
    start = {(t, p): c["committed_offset"] for (g, t, p), c in latest.items() if g == "trend-sink"}
    arrivals = []
    for m in table(sf001, "topic_messages"):
        s = start.get((m["topic"], m["partition"]))
        if s is not None and m["offset"] < s:
            continue
        f, _ = pymodel.decode(m["value"])
        if f is not None:
            arrivals.append((m["offset"], m["partition"], f))
    arrivals.sort(key=lambda a: (a[0], a[1]))
    table_rows = {}
    for o, p, f in arrivals:
        i = pymodel.record_id(f["title"], f["rank"])
        first = table_rows[i][1] if i in table_rows else f["title"]
        table_rows[i] = (f["rank"], first, pymodel.clean_hot_count(f["hot_count"]))
    got = {r.id: (r.rank_num, r.title, r.hot_count) for r in results.resume_from_commit(spark, sf001).collect()}
    assert got == table_rows


def test_message_sizes_and_scan(spark, sf001, pos):
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in pos:
        k = (m["partition"], brute.utc_hour(m["timestamp"].replace(tzinfo=None)))
        n = len(m["value"]) if m["value"] is not None else 0
        a = agg[k]
        a[0] += 1
        a[1] += n
        a[2] = max(a[2], n)
        a[3] += m["value"] is None
    got = {(r.partition, r.hour_start): [r.records, r.bytes, r.max_bytes, r.null_values]
           for r in log_health.message_size_stats(spark, sf001).collect()}
    assert got == dict(agg)
    scan = log_health.topic_record_scan(spark, sf001)
    assert scan.count() == len(table(sf001, "topic_messages"))
    tap = log_health.raw_tap_lines(spark, sf001).where("line = '【Kafka原始数据】> null'").count()
    assert tap == sum(1 for m in table(sf001, "topic_messages") if m["value"] is None or m["value"] == b"null")


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_dedup_records_keeps_each_position_once(spark, request, name):
    folder = request.getfixturevalue(name)
    got = log_health.dedup_records(spark, folder).collect()
    value = lambda v: None if v is None else bytes(v)
    want = {(m["topic"], m["partition"], m["offset"]): value(m["value"]) for m in brute.positions(folder)}
    assert {(r.topic, r.partition, r.offset): value(r.value) for r in got} == want and len(got) == len(want)
