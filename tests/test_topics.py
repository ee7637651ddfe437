import collections
import datetime as dt
import math
import random
import re

import pytest

import brute
import pymodel
from hotfeed.operators.overlap import overlapping
from hotfeed.plans import topics

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed(request):
    folder = request.getfixturevalue(request.param)
    times = collections.defaultdict(list)
    for r in brute.valid_records(folder):
        if r["title"] is not None:
            times[r["title"]].append(r["ts"])
    return folder, times


@pytest.mark.parametrize("quiet", [24, 1])
def test_topic_survival(spark, feed, quiet):
    folder, times = feed
    end = max(t for ts in times.values() for t in ts)
    lives = collections.defaultdict(list)
    for title, ts in times.items():
        lives[pymodel.label(title)].append(((max(ts) - min(ts)) // HOUR, max(ts) < end - quiet * HOUR))
    want = {}
    for label, group in lives.items():
        left = 1
        for h in sorted({h for h, over in group if over}):
            ended, risk = sum(x == (h, True) for x in group), sum(x[0] >= h for x in group)
            left *= 1 - ended / risk
            want[label, h] = (ended, risk, pytest.approx(left))
    assert want and {tuple(r)[:2]: tuple(r)[2:] for r in topics.topic_survival(spark, folder, quiet).collect()} == want


@pytest.mark.parametrize("shared, percent", [(6, 50), (2, 30), (1, 80)])
def test_topics_trending_together(spark, feed, shared, percent):
    folder, times = feed
    hours = {t: {brute.utc_hour(x) for x in ts} for t, ts in times.items()}
    names, want = sorted(hours), {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both, either = len(hours[a] & hours[b]), len(hours[a] | hours[b])
            if both >= shared and 100 * both >= percent * either:
                want[a, b] = (both, both / either)
    got = topics.topics_trending_together(spark, folder, shared, percent).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("block", [3, 50_000])
def test_overlapping_places_in_blocks(spark, block):
    draw = random.Random(5)
    sets = {f"n{i}": {0, *(draw.randrange(12) for _ in range(draw.randrange(1, 15)))} for i in range(60)}
    want = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= max(3, len(sets[a] | sets[b]) * 0.6)}
    members = spark.createDataFrame([(n, p) for n, ps in sets.items() for p in ps], "name string, place long")
    got = [(*sorted((r.name_x, r.name_y)), r.shared) for r in overlapping(members, 3, 60, block).collect()]
    assert want and sorted(got) == sorted((*k, n) for k, n in want.items())


def test_only_topics_that_run_together_leave_the_comparison(spark, sf001):
    plan = topics.topics_trending_together(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    compared, _, _ = plan.partition("FlatMapGroupsInArrow")
    assert compared != plan and "Exchange" not in compared and "Join" not in compared


@pytest.mark.parametrize("least, score", [(3, 3), (1, 0.5)])
def test_emerging_terms_daily(spark, feed, least, score):
    folder, times = feed
    ideograph = lambda c: re.match(r"[々-〇〡-〩〸-〺㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff]", c)
    new, terms = collections.Counter(), collections.defaultdict(collections.Counter)
    for t, ts in times.items():
        day = min(ts).date()
        new[day] += 1
        for term in set(pymodel.tokens(t)) | {t[i:i + 2] for i in range(len(t) - 1) if ideograph(t[i]) and ideograph(t[i + 1])}:
            terms[day][term] += 1
    want = {}
    for day, n in new.items():
        before = [day - dt.timedelta(days=i) for i in range(1, 8)]
        m = sum(new[d] for d in before)
        for term, k in terms[day].items():
            earlier = sum(terms[d][term] for d in before if d in terms)
            p = (earlier + 1) / (m + 2)
            s = (k - n * p) / math.sqrt(n * p * (1 - p))
            if m and k >= least and s >= score:
                want[day, term] = (k, earlier, pytest.approx(p), pytest.approx(s))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in topics.emerging_terms_daily(spark, folder, least, score).collect()} == want
    assert want or least == 3
