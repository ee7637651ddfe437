import collections

import pytest

import brute
import pymodel
from helpers import rows, table
from hotfeed.plans import core
from hotfeed.streaming import jobs


def valid_items(folder):
    out = []
    for m in table(folder, "topic_messages", ["partition", "offset", "value"]):
        f, _ = pymodel.decode(m["value"])
        if f is not None:
            out.append(dict(f, partition=m["partition"], offset=m["offset"]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_per_title_and_per_value_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    items = valid_items(folder)
    titles = {i["title"] for i in items}
    tok = {r.title: (r.pos_tokens, r.neg_tokens) for r in core.token_hits_job(spark, folder).collect()}
    sub = {r.title: (r.pos_substrings, r.neg_substrings) for r in core.substring_hits_job(spark, folder).collect()}
    score = {r.title: (r.pos_hits, r.neg_hits, r.sentiment_score)
             for r in core.sentiment_score_job(spark, folder).collect()}
    label = {r.title: r.sentiment_label for r in core.sentiment_label_job(spark, folder).collect()}
    assert set(tok) == set(sub) == set(score) == set(label) == titles
    for t in titles:
        toks = pymodel.tokens(t)
        pt = sum(toks.count(w) for w in pymodel.POS_EN)
        nt = sum(toks.count(w) for w in pymodel.NEG_EN)
        ps = sum(1 for w in pymodel.POS_ZH if t and w in t)
        ns = sum(1 for w in pymodel.NEG_ZH if t and w in t)
        assert tok[t] == (pt, nt) and sub[t] == (ps, ns), t
        assert score[t] == (pt + ps, nt + ns, pymodel.score(t)) and label[t] == pymodel.label(t), t
    pop = {r.hot_count_text: r.hot_count for r in core.popularity_clean_job(spark, folder).collect()}
    assert pop == {i["hot_count"]: pymodel.clean_hot_count(i["hot_count"]) for i in items}
    ids = {(r.title, r.rank): r.id for r in core.record_id_job(spark, folder).collect()}
    assert ids == {(i["title"], i["rank"]): pymodel.record_id(i["title"], i["rank"]) for i in items}
    ev = {r.first_crawled: r.event_time for r in core.event_time_resolve_job(spark, folder).collect()}
    assert ev == {i["first_crawled"]: pymodel.event_time(i["first_crawled"], brute.NOW_MS) for i in items}
    light = core.sentiment_result_job(spark, folder)
    assert light.count() == len(items)
    assert rows(light, "partition", "offset", "id", "score", "event_ts") == sorted(
        ((i["partition"], i["offset"], pymodel.record_id(i["title"], i["rank"]), pymodel.score(i["title"]),
          pymodel.event_time(i["first_crawled"], brute.NOW_MS)) for i in items), key=repr)


def test_stream_latest_per_title(spark, sf001):
    recs = [r for r in brute.valid_records(sf001) if r["title"] is not None]
    last, n = {}, collections.Counter()
    for r in sorted(recs, key=lambda r: (r["offset"], r["partition"])):
        last[r["title"]] = r
        n[r["title"]] += 1
    want = sorted((t, r["rank"], r["hc"], r["label"], r["partition"], r["offset"], n[t]) for t, r in last.items())
    got = rows(jobs.stream_latest_per_title(spark, sf001), "title", "rank", "hot_count", "sentiment_label",
               "last_partition", "last_offset", "records")
    assert got == sorted(want, key=repr)
