import collections
import datetime as dt
import math
import statistics

import pytest

import brute
from helpers import rows
from hotfeed.operators.series import series_median
from hotfeed.plans import hotlist

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed(request):
    folder = request.getfixturevalue(request.param)
    return folder, brute.valid_records(folder)


def _utc(rs):
    return [tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rs]


def test_hotlist_by_hour(spark, feed):
    folder, recs = feed
    recs = sorted((r for r in recs if r["title"] is not None and 1 <= r["rank"] <= 50), key=brute.series_key)
    want, shown = {}, {}
    for r in recs:
        shown[r["rank"]] = (r["title"], r["hc"], r["ts"])
        want[brute.utc_hour(r["ts"])] = dict(shown)
    want = [(h, k, *v) for h, by_rank in want.items() for k, v in by_rank.items()]
    assert want and sorted(_utc(rows(hotlist.hotlist_by_hour(spark, folder)))) == sorted(want)


@pytest.mark.parametrize("min_score", [0.5, 3])
def test_negative_surges(spark, feed, min_score):
    folder, recs = feed
    total, bad, titles = collections.Counter(), collections.Counter(), collections.defaultdict(collections.Counter)
    for r in recs:
        h = brute.utc_hour(r["ts"])
        total[h] += 1
        if r["label"] == "NEGATIVE":
            bad[h] += 1
            titles[h][r["title"]] += 1
    want = {}
    for h, n in total.items():
        m = sum(total[h - i * HOUR] for i in range(1, 25))
        p = (sum(bad[h - i * HOUR] for i in range(1, 25)) + 1) / (m + 2)
        score = (bad[h] - n * p) / math.sqrt(n * p * (1 - p))
        if m and score >= min_score:
            top = min(titles[h].items(), key=lambda t: (-t[1], t[0]))
            want[h] = (n, bad[h], pytest.approx(p), pytest.approx(score), *top)
    assert want or min_score == 3
    assert {r[0]: r[1:] for r in _utc(hotlist.negative_surges(spark, folder, min_score=min_score).collect())} == want


def test_source_coverage(spark, feed):
    folder, recs = feed
    seen = collections.defaultdict(dict)
    for r in recs:
        if r["title"] is not None and r["source"] is not None:
            at = seen[r["title"]]
            at[r["source"]] = min(at.get(r["source"], r["ts"]), r["ts"])
    want = {}
    for s in {s for at in seen.values() for s in at}:
        mine = [at for at in seen.values() if s in at]
        lags = [(at[s] - min(at.values())).total_seconds() for at in mine if len(at) > 1]
        want[s] = (len(mine), len(mine) - len(lags), lags.count(0), pytest.approx(statistics.median(lags)) if lags else None)
    assert want and {r[0]: tuple(r)[1:] for r in hotlist.source_coverage(spark, folder).collect()} == want


def test_median_of_few_and_repeated_values(spark):
    data = {"a": [5], "b": [1, 100], "c": [7] * 50 + [9, 1000], "d": [0, 0, 30, 31], "e": [-40, 2, 3]}
    df = spark.createDataFrame([(k, v) for k, vs in data.items() for v in vs], "k string, v bigint")
    assert dict(rows(series_median(df, "k", "v", 10))) == {k: statistics.median(vs) for k, vs in data.items()}
