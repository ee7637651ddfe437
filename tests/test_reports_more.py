import collections
import datetime as dt
import json
import unicodedata

import pytest

import brute
import pymodel
from helpers import close, rows
from hotfeed.plans import approx, log_health, reports


@pytest.fixture(scope="module")
def recs(sf001):
    return brute.valid_records(sf001)


def test_unknown_fields(spark, sf001):
    counts = collections.Counter()
    for m in brute.positions(sf001):
        f, _ = pymodel.decode(m["value"])
        if f is None:
            continue
        obj, _ = json.JSONDecoder(object_pairs_hook=lambda p: p).raw_decode(
            m["value"].decode("utf-8", "replace").lstrip(" \t\r\n"))
        names = {k for k, _ in obj} - {"rank", "title", "hot_count", "first_crawled", "source"}
        counts.update(names)
    got = {r.field: r.messages for r in log_health.unknown_field_counts(spark, sf001).collect()}
    assert got == dict(counts)


def test_per_source_checks(spark, sf001, recs):
    by_src = collections.defaultdict(list)
    for r in recs:
        by_src[r["source"]].append(r)
    got = {r.source: tuple(r)[1:] for r in reports.rank_range_check(spark, sf001).collect()}
    assert got == {s: (len(g), sum(r["rank"] == 0 for r in g), sum(1 <= r["rank"] <= 50 for r in g),
                       sum(r["rank"] != 0 and not 1 <= r["rank"] <= 50 for r in g)) for s, g in by_src.items()}
    got = {r.source: tuple(r)[1:] for r in reports.event_time_fallback_counts(spark, sf001).collect()}
    assert got == {s: (len(g), sum(r["event_time"] == brute.NOW_MS for r in g),
                       sum(r["first_crawled"] >= 100_000_000_000 for r in g)) for s, g in by_src.items()}


def test_script_mix(spark, sf001, recs):
    days = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in recs:
        t = r["title"] or ""
        cjk = any(pymodel.is_ideograph(c) for c in t)
        latin = any(c.isascii() and c.isalpha() for c in t)
        d = days[brute.utc_day(r["ts"])]
        d[0] += 1
        d[1 + (0 if cjk and not latin else 1 if latin and not cjk else 2 if cjk and latin else 3)] += 1
    got = {r.day: list(r)[1:] for r in reports.script_mix_daily(spark, sf001).collect()}
    assert got == dict(days)


def test_key_mismatch(spark, sf001, recs):
    want = sorted((r["partition"], r["offset"], r["key"].decode("utf-8", "replace"), r["source"])
                  for r in recs if r["key"] is not None
                  and (r["source"] is None or r["source"] != r["key"].decode("utf-8", "replace")))
    assert rows(log_health.source_key_mismatch(spark, sf001)) == sorted(want, key=repr)


def test_title_variants(spark, data_root):
    folder = f"{data_root}/sf0.1"
    groups = collections.defaultdict(lambda: [set(), 0])
    for r in brute.valid_records(folder):
        if r["title"] is not None:
            g = groups[" ".join(unicodedata.normalize("NFKC", r["title"]).lower().split())]
            g[0].add(r["title"])
            g[1] += 1
    want = sorted((k, len(v), n) for k, (v, n) in groups.items() if len(v) >= 2)
    assert want and rows(approx.title_variants(spark, folder)) == want


def test_source_day_mix_and_tops(spark, sf001, recs):
    c = collections.Counter((brute.utc_day(r["ts"]), r["source"], r["label"]) for r in recs)
    tot = collections.Counter((brute.utc_day(r["ts"]), r["source"]) for r in recs)
    got = {(r.day, r.source, r.sentiment_label): (r.records, r.share)
           for r in reports.sentiment_by_source_day(spark, sf001).collect()}
    assert set(got) == set(c)
    assert all(got[k][0] == n and close(got[k][1], n / tot[k[:2]]) for k, n in c.items())
    first, top = {}, {}
    for r in recs:
        t = r["title"]
        if t is None:
            continue
        first[t] = min(first.get(t, r["ts"]), r["ts"])
        if r["rank"] == 1:
            top[t] = min(top.get(t, r["ts"]), r["ts"])
    want = sorted((t, first[t], top[t], int((top[t] - first[t]).total_seconds() // 1)) for t in top)
    got = rows(reports.time_to_top(spark, sf001))
    assert got == sorted(want, key=repr)
    neg = collections.defaultdict(int)
    for r in recs:
        if r["title"] is not None and r["label"] == "NEGATIVE":
            k = (brute.utc_day(r["ts"]), r["title"])
            neg[k] = max(neg[k], r["hc"])
    days = collections.defaultdict(list)
    for (d, t), m in neg.items():
        days[d].append((-m, t))
    want = sorted(((d, i + 1, t, -m) for d, lst in days.items() for i, (m, t) in enumerate(sorted(lst)[:5])),
                  key=repr)
    assert rows(reports.daily_top_negative(spark, sf001)) == want


def test_per_minute(spark, sf001, recs):
    agg = collections.defaultdict(lambda: [0, 0])
    for r in recs:
        a = agg[(r["ts"].replace(second=0, microsecond=0), r["label"])]
        a[0] += 1
        a[1] += r["hc"]
    got = {(r.window_start, r.sentiment_label): [r.records, r.hot_count_sum]
           for r in reports.sentiment_per_minute(spark, sf001).collect()}
    assert got == dict(agg)
    ends = reports.sentiment_per_minute(spark, sf001).selectExpr("window_end - window_start AS d").distinct()
    assert [r.d for r in ends.collect()] == [dt.timedelta(seconds=60)]


def test_reject_rate_by_key_hour(spark, sf001):
    agg = collections.defaultdict(lambda: [0, collections.Counter()])
    for m in brute.positions(sf001):
        _, reason = pymodel.decode(m["value"])
        key = None if m["key"] is None else m["key"].decode("utf-8", "replace")
        hour = brute.utc_hour(m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None))
        a = agg[(key, hour)]
        a[0] += 1
        if reason is not None:
            a[1][reason] += 1
    got = {(r.key_text, r.hour_start): r for r in log_health.reject_rate_by_key_hour(spark, sf001).collect()}
    assert set(got) == set(agg)
    for k, (n, reasons) in agg.items():
        r = got[k]
        rej = sum(reasons.values())
        top = min(reasons.items(), key=lambda kv: (-kv[1], kv[0]))[0] if reasons else None
        assert (r.messages, r.rejected, r.top_reason) == (n, rej, top)
        assert close(r.reject_rate, rej / n)


def test_rank_one_daily(spark, sf001, recs):
    agg = {}
    for r in recs:
        if r["title"] is None or r["rank"] != 1:
            continue
        k = (brute.utc_day(r["ts"]), r["title"])
        a = agg.setdefault(k, [0, r["ts"], r["ts"], set()])
        a[0] += 1
        a[1] = min(a[1], r["ts"])
        a[2] = max(a[2], r["ts"])
        a[3].add(r["source"])
    want = sorted(((d, t, n, a, b, len(s)) for (d, t), (n, a, b, s) in agg.items()), key=repr)
    assert want and rows(reports.rank_one_daily(spark, sf001)) == want
