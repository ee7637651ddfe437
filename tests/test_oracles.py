"""Spark plans against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from hotfeed.plans import log_health, ratings

CASES = [
    ("partition_offset_summary", log_health.partition_offset_summary, log_health.PARTITION_OFFSET_SUMMARY_SQL),
    ("offset_gaps", log_health.offset_gaps, log_health.OFFSET_GAPS_SQL),
    ("late_arrivals", log_health.late_arrivals, log_health.LATE_ARRIVALS_SQL),
    ("message_size_stats", log_health.message_size_stats, log_health.MESSAGE_SIZE_STATS_SQL),
    ("latest_commits", log_health.latest_commits, log_health.LATEST_COMMITS_SQL),
    ("consumer_lag", log_health.consumer_lag, log_health.CONSUMER_LAG_SQL),
    ("majority_rating", ratings.majority_rating, ratings.MAJORITY_RATING_SQL),
    ("rater_agreement", ratings.rater_agreement, ratings.RATER_AGREEMENT_SQL),
]
TABLES = ("topic_messages", "group_offsets", "hot_results", "lexicon_entries", "title_ratings")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def run_duckdb(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    cols, want = run_duckdb(folder, sql)
    got = job(spark, folder).select(*cols).collect()
    norm = lambda rs: sorted((tuple(_norm(x) for x in r) for r in rs), key=repr)
    assert norm(got) == norm(want)
