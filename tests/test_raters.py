import math

import pytest

from helpers import table
from hotfeed.plans import raters
from hotfeed.plans.ratings import usable_ratings

LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")


def plain_model(ratings, rounds=20):
    """The same learning over a list of (title, rater, label), one rating at a time."""
    titles = {}
    for t, who, said in ratings:
        titles.setdefault(t, []).append((who, said))
    p = {t: [sum(s == k for _, s in rs) / len(rs) for k in LABELS] for t, rs in titles.items()}
    for _ in range(rounds):
        prior = [sum(x[k] for x in p.values()) / len(p) for k in range(3)]
        said = {}
        for t, rs in titles.items():
            for who, s in rs:
                for k in range(3):
                    said[who, k, s] = said.get((who, k, s), 0) + p[t][k]
        chance = lambda who, k, s: (said.get((who, k, s), 0) + (4 if LABELS[k] == s else 1)) / (6 + sum(said.get((who, k, x), 0) for x in LABELS))
        for t, rs in titles.items():
            w = [prior[k] * math.prod(chance(who, k, s) for who, s in rs) for k in range(3)]
            p[t] = [x / sum(w) for x in w]
    return p, {(who, LABELS[k]): [chance(who, k, s) for s in LABELS] for who, k, _ in said}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_labels_and_raters_equal_the_plain_model(spark, request, name):
    folder = request.getfixturevalue(name)
    ratings = [(r["title"], r["rater"], (r["sentiment"] or "").strip().upper()) for r in table(folder, "title_ratings")]
    ratings = [r for r in ratings if r[2] in LABELS]
    p, rates = plain_model(ratings)
    got = {r.title: r for r in raters.rater_weighted_labels(spark, folder).collect()}
    assert got.keys() == p.keys()
    for t, want in p.items():
        r = got[t]
        assert [r.negative, r.neutral, r.positive] == pytest.approx(want, abs=1e-9)
        assert r.ratings == sum(x[0] == t for x in ratings)
        rounded = [round(x, 6) for x in want]
        assert r.label == LABELS[rounded.index(max(rounded))]
    if name == "sf001":
        found = {(r.rater, r.true_label): [r.negative, r.neutral, r.positive] for r in raters.rater_reliability(spark, folder).collect()}
        assert found.keys() == rates.keys() and all(found[k] == pytest.approx(rates[k]) for k in rates)


def test_a_careless_rater_is_outvoted(spark):
    # Made up: two careful raters agree on 30 titles; a third says POSITIVE every time and rates some alone with one of them.
    rows = [(f"t{i}", who, LABELS[i % 3]) for i in range(30) for who in ("ann", "bob")] + [(f"t{i}", "cy", "POSITIVE") for i in range(30)]
    rows += [("split", "ann", "NEGATIVE"), ("split", "cy", "POSITIVE")]
    titles, _ = raters.learn_labels(usable_ratings(spark.createDataFrame(rows, "title string, rater string, sentiment string")))
    r = titles.where("title = 'split'").first()
    assert r["NEGATIVE"] > 0.8


def test_no_ratings(spark):
    titles, rated = raters.learn_labels(spark.createDataFrame([], "title string, rater string, rated_label string"), rounds=2)
    assert titles.count() == rated.count() == 0


def test_titles_are_not_sent_to_every_task(spark):
    votes = spark.createDataFrame([("a", "ann", "POSITIVE", 1)], "title string, rater string, rated_label string, n long").localCheckpoint()
    titles = spark.createDataFrame([("a", 0.0, 0.0, 1.0)], "title string, NEGATIVE double, NEUTRAL double, POSITIVE double").localCheckpoint()
    said = raters.said_under(votes, titles)
    assert said.first()["POSITIVE_as_POSITIVE"] == 1
    assert "Broadcast" not in said._jdf.queryExecution().executedPlan().toString()


def test_votes_are_not_sent_to_every_task(spark):
    votes = spark.createDataFrame([("a", "ann", "POSITIVE", 2)], "title string, rater string, rated_label string, n long").localCheckpoint()
    rates = [f"{t}_as_{s}" for t in LABELS for s in LABELS]
    many = spark.createDataFrame([(who, *[0.5] * 9) for who in ("ann", "bob", "cy")], ["rater", *rates]).localCheckpoint()
    logs = raters.likelihoods(votes, many)
    assert logs.first()["POSITIVE"] == pytest.approx(2 * math.log(0.5))
    assert "BuildLeft" not in logs._jdf.queryExecution().executedPlan().toString()
