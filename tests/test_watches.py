import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from helpers import table
from hotfeed.streaming import delays, dropouts
from hotfeed.streaming.jobs import _finish

SILENCE = dt.timedelta(minutes=30)


def split(folder, out, names, parts=4):
    """Deal the rows of tables over several files, so that a stream takes them in several batches, out of order."""
    for name in names:
        t = pq.read_table(f"{folder}/{name}.parquet")
        (out / f"{name}.parquet").mkdir(parents=True)
        for i in range(parts):
            pq.write_table(t.take(list(range(i, t.num_rows, parts))), out / f"{name}.parquet" / f"{i}.parquet")
    return str(out)


def utc(t):
    return t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_dropouts(folder, messages=None):
    series = collections.defaultdict(list)
    for r in brute.valid_records(folder):
        if r["title"] is not None:
            series[r["title"]].append((r["ts"], r["partition"], r["offset"], r["rank"]))
    end, out = max(utc(m["timestamp"]) for m in brute.messages(folder)), set()
    for title, rs in series.items():
        rs.sort()
        for r, after in zip(rs, [*(x[0] for x in rs[1:]), None]):
            if 1 <= r[3] <= 10 and (after or end) - r[0] > SILENCE:
                out.add((title, r[0], r[3], after))
    return out


def alerts(df):
    return {(r.title, utc(r.last_seen), r.last_rank, utc(r.returned_at)) for r in df.collect()}


def test_dropouts(spark, folder, tmp_path):
    want = plain_dropouts(folder)
    assert want and alerts(dropouts.top_ten_dropouts(spark, folder)) == want
    cut = split(folder, tmp_path, ["topic_messages"])
    assert alerts(dropouts.top_ten_dropouts(spark, cut, max_files_per_trigger=1)) == want


def test_dropout_is_raised_and_withdrawn(spark, tmp_path):
    # Made up: a topic at rank 3 falls silent; a late record then shows that it was still listed.
    def batch(*rows):
        return spark.createDataFrame([("t", 0, o, dt.datetime(2026, 1, 1, 12, m), f'{{"title": "{title}", "rank": {rank}}}'.encode())
                                      for o, m, title, rank in rows], "topic string, partition int, offset long, timestamp timestamp, value binary")

    sink = dropouts.DropoutSink(str(tmp_path))
    state = lambda: [(r.title, r.last_seen.minute, r.last_rank, r.returned_at and r.returned_at.minute) for r in sink.alerts.latest(spark).collect()]
    sink(batch((0, 0, "A", 3), (1, 20, "B", 1)), 0)
    assert state() == []
    sink(batch((2, 35, "B", 1)), 1)
    assert state() == [("A", 0, 3, None)]
    sink(batch((2, 35, "B", 1)), 1)
    assert state() == [("A", 0, 3, None)]
    sink(batch((3, 50, "A", 40)), 2)
    assert state() == [("A", 0, 3, 50)]
    sink(batch((4, 25, "A", 5)), 3)
    assert state() == []


def test_commit_delays(spark, folder, tmp_path):
    ends = collections.defaultdict(list)
    for c in table(folder, "group_offsets"):
        ends[c["group_id"], c["topic"], c["partition"]].append((c["committed_offset"], utc(c["committed_at"])))
    found = collections.defaultdict(list)
    for m in brute.positions(folder):
        for (group, topic, partition), commits in ends.items():
            if (topic, partition) == (m["topic"], m["partition"]):
                ts = utc(m["timestamp"])
                covered = min((at for offset, at in commits if offset > m["offset"]), default=None)
                found[group, brute.utc_hour(ts)].append(covered and (covered - ts).total_seconds())
    want = {}
    for k, ds in found.items():
        known = [d for d in ds if d is not None]
        want[k] = (len(ds), len(ds) - len(known), *((pytest.approx(sum(known) / len(known)), pytest.approx(max(known))) if known else (None, None)))
    cut = split(folder, tmp_path, ["topic_messages", "group_offsets"], 3)
    for source, files in ((folder, None), (cut, 1)):
        got = delays.commit_delay_hourly(spark, source, files).collect()
        assert {(r.group_id, utc(r.hour_start)): tuple(r)[2:] for r in got} == want and want


def test_delay_watch_goes_on_after_a_stop(spark, sf0001, tmp_path):
    base, cut = str(tmp_path / "job"), split(sf0001, tmp_path / "in", ["topic_messages", "group_offsets"], 2)
    for _ in range(2):
        watch, query = delays.start_delay_watch(spark, cut, base, max_files_per_trigger=1)
        _finish(query)
    want = {tuple(r) for r in delays.commit_delay_hourly(spark, sf0001).collect()}
    assert {tuple(r)[:4] for r in watch.hourly.latest(spark).collect()} == {r[:4] for r in want}
