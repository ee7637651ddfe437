import collections
import datetime as dt

import pytest

import brute
from helpers import close, rows
from hotfeed.plans import approx, reports


@pytest.fixture(scope="module")
def recs(sf001):
    return brute.valid_records(sf001)


def test_rank_moves(spark, sf001, recs):
    want = sorted((c["partition"], c["offset"], c["source"], c["title"], p["rank"], c["rank"])
                  for p, c in brute.lag_pairs([r for r in recs if r["title"] is not None],
                                              lambda r: (r["source"], r["title"]))
                  if p["rank"] != c["rank"])
    got = sorted(tuple(r) for r in reports.rank_moves(spark, sf001)
                 .select("partition", "offset", "source", "title", "prev_rank", "rank").collect())
    assert got == want


def test_hot_count_spikes(spark, sf001, recs):
    want = sorted((c["partition"], c["offset"], p["hc"], c["hc"])
                  for p, c in brute.lag_pairs([r for r in recs if r["title"] is not None], lambda r: r["title"])
                  if p["hc"] > 0 and c["hc"] >= 3 * p["hc"])
    got = sorted(tuple(r) for r in reports.hot_count_spikes(spark, sf001)
                 .select("partition", "offset", "prev_hot_count", "hot_count").collect())
    assert got == want


def test_sessions(spark, sf001, recs):
    by_title = collections.defaultdict(list)
    for r in recs:
        if r["title"] is not None:
            by_title[r["title"]].append(r)
    want = []
    for t, g in by_title.items():
        g.sort(key=brute.series_key)
        start, last, n = g[0]["ts"], g[0]["ts"], 1
        for r in g[1:]:
            if r["ts"] - last > dt.timedelta(minutes=30):
                want.append((t, start, last, n))
                start, n = r["ts"], 0
            last = r["ts"]
            n += 1
        want.append((t, start, last, n))
    got = rows(reports.session_runs_per_title(spark, sf001), "title", "session_start", "session_end", "records")
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_top_titles_per_hour(spark, sf001, recs):
    per = collections.defaultdict(lambda: [0, 0])
    for r in recs:
        if r["title"] is not None:
            k = (brute.utc_hour(r["ts"]), r["title"])
            per[k][0] = max(per[k][0], r["hc"])
            per[k][1] += 1
    hours = collections.defaultdict(list)
    for (h, t), (m, n) in per.items():
        hours[h].append((-m, -n, t))
    want = []
    for h, lst in hours.items():
        for i, (m, n, t) in enumerate(sorted(lst)[:10]):
            want.append((h, i + 1, t, -m, -n))
    got = rows(reports.top_titles_per_hour(spark, sf001), "hour_start", "pos", "title", "max_hot_count", "records")
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_sliding_share(spark, sf001, recs):
    counts = collections.Counter()
    pos = collections.Counter()
    for r in recs:
        m = r["ts"].replace(second=0, microsecond=0)
        for k in range(10):
            ws = m - dt.timedelta(minutes=k)
            counts[ws] += 1
            pos[ws] += r["label"] == "POSITIVE"
    got = {r.window_start: (r.records, r.positive, r.positive_share)
           for r in reports.sliding_positive_share(spark, sf001).collect()}
    assert set(got) == set(counts)
    for ws, n in counts.items():
        assert got[ws][0] == n and got[ws][1] == pos[ws] and close(got[ws][2], pos[ws] / n)


def test_token_and_bigram_counts(spark, sf001, recs):
    occ, rec = collections.Counter(), collections.Counter()
    for r in recs:
        if r["title"] is not None:
            toks = brute.pymodel.tokens(r["title"])
            occ.update(toks)
            rec.update(set(toks))
    got = {r.token: (r.occurrences, r.records) for r in reports.english_token_counts(spark, sf001).collect()}
    assert got == {t: (occ[t], rec[t]) for t in occ}
    bocc, brec = collections.Counter(), collections.Counter()
    for r in recs:
        t = r["title"]
        if t is None:
            continue
        grams = [t[i:i + 2] for i in range(len(t) - 1)
                 if brute.pymodel.is_ideograph(t[i]) and brute.pymodel.is_ideograph(t[i + 1])]
        bocc.update(grams)
        brec.update(set(grams))
    got = {r.bigram: (r.occurrences, r.records) for r in reports.cjk_bigram_counts(spark, sf001).collect()}
    assert got == {b: (bocc[b], brec[b]) for b in bocc}


def test_lexicon_word_hits(spark, sf001, recs):
    got = {r.word: (r.polarity, r.records, r.hits) for r in reports.lexicon_word_hits(spark, sf001).collect()}
    assert len(got) == 30
    for w in brute.pymodel.POS_EN + brute.pymodel.NEG_EN:
        hits = [brute.pymodel.tokens(r["title"]).count(w) for r in recs]
        assert got[w][1:] == (sum(h > 0 for h in hits), sum(hits)), w
    for w in brute.pymodel.POS_ZH + brute.pymodel.NEG_ZH:
        n = sum(1 for r in recs if r["title"] and w in r["title"])
        assert got[w][1:] == (n, n), w


def test_quantiles_and_heavy_hitters(spark, sf001, recs):
    by_day = collections.defaultdict(list)
    for r in recs:
        by_day[brute.utc_day(r["ts"])].append(r["hc"])
    for row in approx.hot_count_quantiles_approx(spark, sf001).collect():
        vals = sorted(by_day[row.day])
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            assert abs(sum(x <= v for x in vals) - q * n) <= 0.01 * n + 1
    n = len(recs)
    c = collections.Counter(r["title"] for r in recs if r["title"] is not None)
    got = {r.title: r.est_records for r in approx.heavy_hitter_titles_approx(spark, sf001).collect()}
    assert {t for t, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[t] >= 0.009 * n and abs(got[t] - c[t]) <= 0.001 * n for t in got)


def test_distinct_titles(spark, sf001, recs):
    exact = collections.defaultdict(set)
    for r in recs:
        if r["title"] is not None:
            exact[brute.utc_day(r["ts"])].add(r["title"])
    got = {r.day: r.distinct_titles for r in approx.distinct_titles_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(s)) <= 0.05 * len(s) for d, s in exact.items())


def test_daily_groupings(spark, sf001, recs):
    heat = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in recs:
        h = heat[brute.utc_hour(r["ts"])]
        h[0] += 1
        h[1] += r["hc"]
        h[2 + ["POSITIVE", "NEUTRAL", "NEGATIVE"].index(r["label"])] += r["hc"]
    got = {r[0]: list(r[1:]) for r in reports.heat_by_label_hour(spark, sf001).collect()}
    assert got == dict(heat)
    life = collections.defaultdict(list)
    for r in recs:
        if r["title"] is not None:
            life[r["title"]].append(r)
    got = {r.title: r for r in reports.topic_lifetime(spark, sf001).collect()}
    for t, g in life.items():
        ranks = [x["rank"] for x in g if x["rank"] >= 1]
        row = got[t]
        assert (row.records, row.best_rank, row.peak_hot_count, row.ranks_held) == (
            len(g), min(ranks) if ranks else None, max(x["hc"] for x in g), len(set(ranks)))


def feed_of(spark, folder, rows):
    """A topic dump of made-up messages (minute, title, popularity)."""
    import json

    df = spark.createDataFrame([(None, json.dumps({"rank": 1, "title": t, "hot_count": h}).encode(), "trend.hotlist", 0, i,
                                 dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m), 0) for i, (m, t, h) in enumerate(rows)],
                               "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    df.write.parquet(f"{folder}/topic_messages.parquet")
    return str(folder)


def test_heat_beyond_64_bits_is_null_for_its_sum_only(spark, tmp_path):
    most = str(2**63 - 1)
    folder = feed_of(spark, tmp_path, [(0, "good", most), (1, "good", most), (2, "bad", "7"), (70, "good", "5"), (130, "plain", most)])
    got = [tuple(r)[1:] for r in reports.heat_by_label_hour(spark, folder).orderBy("hour_start").collect()]
    assert got == [(3, None, None, 0, 7), (1, 5, 5, 0, 0), (1, 2**63 - 1, 0, 2**63 - 1, 0)]


def test_terms_of_a_very_long_title(spark, tmp_path):
    words = [f"w{i}" for i in range(20_000)]
    folder = feed_of(spark, tmp_path, [(0, " ".join(words * 2), "1"), (1, "w1 w1", "1")])
    got = {r.token: (r.occurrences, r.records) for r in reports.english_token_counts(spark, folder).collect()}
    assert got == {w: (2, 1) for w in words} | {"w1": (4, 2)}
