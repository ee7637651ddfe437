import collections

import pytest

import brute
import pymodel
from helpers import rows, table
from hotfeed.plans import relabel
from hotfeed.plans.lexicon import score_with_lexicon
from hotfeed.plans.ratings import majority_rating

NAMES = {1: "POSITIVE", 0: "NEUTRAL", -1: "NEGATIVE"}


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def new_labels(spark, folder, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    scored = score_with_lexicon(df, spark.read.parquet(f"{folder}/lexicon_entries.parquet"))
    return {r.title: r.sentiment_score for r in scored.collect()}


def test_rescore_results(spark, folder, tmp_path):
    stored = table(folder, "hot_results")
    scores = new_labels(spark, folder, {r["title"] for r in stored})
    want = {r["id"]: r | {"sentiment_score": scores[r["title"]], "sentiment_label": NAMES[scores[r["title"]]]} for r in stored}
    got = relabel.rescore_results(spark, folder, str(tmp_path)).collect()
    assert {r.id: r.asDict() for r in got} == want and len(got) == len(stored)
    log = {r.id: (r.old_label, r.new_label) for r in spark.read.parquet(f"{tmp_path}/changes/v=000000000000").collect()}
    assert log == {r["id"]: (r["sentiment_label"], want[r["id"]]["sentiment_label"]) for r in stored if r != want[r["id"]]} and log
    again = relabel.rescore_results(spark, folder, str(tmp_path))
    assert {r.id: r.asDict() for r in again.collect()} == want
    assert spark.read.parquet(f"{tmp_path}/changes/v=000000000001").isEmpty()


def test_lexicon_switch_review(spark, folder):
    records = collections.Counter(r["title"] for r in brute.valid_records(folder) if r["title"] is not None)
    scores = new_labels(spark, folder, records)
    human = dict(rows(majority_rating(spark, folder), "title", "label"))
    want = {}
    for t, n in records.items():
        old, new = pymodel.label(t), NAMES[scores[t]]
        line = want.setdefault((old, new), [0] * 5)
        for i, x in enumerate((1, n, human.get(t) is not None, human.get(t) == old, human.get(t) == new)):
            line[i] += x
    assert {tuple(r)[:2]: list(r)[2:] for r in relabel.lexicon_switch_review(spark, folder).collect()} == want
