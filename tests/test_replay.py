import collections

import pytest

import brute
import pymodel
from helpers import rows
from hotfeed.operators.repair import recovered_items
from hotfeed.operators.upsert import RESULT_COLUMNS
from hotfeed.plans import results

# Payloads made up for the test, with the items (title, hot_count, rank) they should give.
PAYLOADS = {
    "{'title': 'a', 'rank': 3}": [("a", None, 3)],
    r"""{'title': 'it\'s "so" \\', "hot_count": 1.50}""": [("it's \"so\" \\", "1.50", 0)],
    """{"title": "it's", 'rank': NaN} 'rest""": [("it's", None, 0)],
    '{"title": "NaN", "x": [NaN, {"y": NaN}]}': [("NaN", None, 0)],
    ' [{"title": "a]}", "x": [{"y": 1}]}, {"hot_count": 1e3, "rank": 2}] [{"title": "no"}]': [("a]}", None, 0), (None, "1e3", 2)],
    "[{'title': 'b'}]": [("b", None, 0)],
    "[]": [], "[1]": [], "[null]": [], '["{}"]': [], '[{"title": "a"}, 5]': [], '[{"title": "a"}, {"rank": "x"}]': [],
    '[[{"title": "a"}]]': [], '[{"title": "a"}': [], '{"title": -NaN}': [], '{"title": Infinity}': [], "{'title': 'a\"}": [],
    r"""{"title": "it\'s"}""": [], '{"title": "a\x01b"}': [], "'": [], "": [], "NaN": [], None: [],
    "{'title': '" + "\\\\" * 50_000 + "'}": [("\\" * 50_000, None, 0)],
}


def test_recovered_forms(spark):
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(PAYLOADS)], "partition int, offset bigint, value_text string")
    got = collections.defaultdict(list)
    for r in sorted(recovered_items(df).collect(), key=lambda r: (r.offset, r.place)):
        got[r.offset].append((r.title, r.hot_count, r.rank))
    assert [got[i] for i in range(len(PAYLOADS))] == list(PAYLOADS.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_keeps_places_and_repeats(spark, request, which, tmp_path):
    folder, out = request.getfixturevalue(which), str(tmp_path / "out")
    got = rows(results.quarantine_replay(spark, folder, out_dir=out))
    recovered = spark.read.parquet(f"{out}/recovered").collect()
    places = {(r.partition, r.offset) for r in recovered}
    bad = {(m["partition"], m["offset"]) for m in brute.positions(folder) if pymodel.decode(m["value"])[0] is None}
    left = spark.read.parquet(f"{out}/quarantine")
    assert places <= bad and {(r.partition, r.offset) for r in left.collect()} == bad - places
    assert left.where("reason is null").count() == 0
    table = {}
    old = [((r["offset"], r["partition"], 0), r["id"], r["title"], (r["rank"], r["hc"], r["score"], r["label"], r["event_time"]))
           for r in brute.valid_records(folder)]
    new = [((r.offset, r.partition, r.place), r.id, r.title, (r["rank"], r.hot_count, r.sentiment_score, r.sentiment_label, r.event_time))
           for r in recovered]
    for _, key, title, last in sorted(old + new, key=lambda a: a[0]):
        table[key] = (table.get(key, (title,))[0], last)
    counts = collections.Counter(r.id for r in recovered)
    want = [(k, table[k][1][0], table[k][0], *table[k][1][1:], n) for k, n in counts.items()]
    assert got == sorted(want, key=repr)
    assert rows(results.quarantine_replay(spark, folder, out_dir=out)) == got


@pytest.mark.parametrize("size,width", [(50, 1 << 16), (7, 10)])
def test_sink_statements_in_arrival_order(spark, sf001, size, width):
    got = results.sink_statements(spark, sf001, batch_size=size, bucket_width=width).orderBy("batch", "slot").collect()
    recs = sorted(brute.valid_records(sf001), key=lambda r: (r["offset"], r["partition"]))
    assert [(r.batch, r.slot, r.id, r.title, r.hot_count) for r in got] == \
        [(i // size + 1, i % size + 1, r["id"], r["title"], r["hc"]) for i, r in enumerate(recs)]
    assert {r.statement for r in got} == {
        "INSERT INTO hot_results (id, rank_num, title, hot_count, sentiment_score, sentiment_label, event_time) "
        "VALUES (?, ?, ?, ?, ?, ?, ?) ON DUPLICATE KEY UPDATE rank_num=VALUES(rank_num), hot_count=VALUES(hot_count), "
        "sentiment_score=VALUES(sentiment_score), sentiment_label=VALUES(sentiment_label), event_time=VALUES(event_time)"}
    assert got[0].asDict().keys() == {"batch", "slot", "statement", *RESULT_COLUMNS}
