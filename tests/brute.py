"""Brute-force Python versions of the feed's reports over a data folder."""

from __future__ import annotations

import collections
import datetime as dt

import pymodel
from helpers import table

NOW_MS = 1796083200000


def messages(folder):
    return table(folder, "topic_messages")


def positions(folder):
    """One message per (topic, partition, offset)."""
    seen = {}
    for m in messages(folder):
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def valid_records(folder):
    """Decoded valid records, each position once, with timestamp and enrichment."""
    out = []
    for m in positions(folder):
        f, _ = pymodel.decode(m["value"])
        if f is None:
            continue
        r = dict(f)
        ts = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        r.update(partition=m["partition"], offset=m["offset"], ts=ts, key=m["key"])
        r["id"] = pymodel.record_id(r["title"], r["rank"])
        r["hc"] = pymodel.clean_hot_count(r["hot_count"])
        r["score"] = pymodel.score(r["title"])
        r["label"] = pymodel.label(r["title"])
        r["event_time"] = pymodel.event_time(r["first_crawled"], NOW_MS)
        out.append(r)
    return out


def series_key(r):
    return (r["ts"], r["partition"], r["offset"])


def lag_pairs(records, key):
    groups = collections.defaultdict(list)
    for r in records:
        groups[key(r)].append(r)
    for g in groups.values():
        g.sort(key=series_key)
        for prev, cur in zip(g, g[1:]):
            yield prev, cur


def utc_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def utc_day(ts):
    return ts.date()
