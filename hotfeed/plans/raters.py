"""True sentiment of rated titles, and how reliable each rater is, learned from each other.

Expectation maximisation: titles' labels are guessed from the ratings; the
guesses show how often each rater says what under each true label; these
rates weigh the ratings for the next guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from hotfeed.plans.ratings import usable_ratings
from hotfeed.plans.results import run_folder
from hotfeed.session import checkpoint_root
from hotfeed.sources import fs
from hotfeed.sources.tables import TITLE_RATINGS, read_table

LABELS = (NEGATIVE, NEUTRAL, POSITIVE)
RIGHT, WRONG = 4, 1  # ratings that every rater is taken to have given already, for each true label


def says(label: str):
    return F.when(F.col("rated_label") == label, F.col("n")).otherwise(0)


def said_under(votes: DataFrame, titles: DataFrame) -> DataFrame:
    """How many ratings of each rater say s where t is true (``t_as_s``), by the titles' present probabilities.

    Titles grow with the feed, so they are joined where they lie and never
    sent to every task.
    """
    known = titles.select("title", *LABELS).hint("merge")
    return votes.join(known, "title").groupBy("rater").agg(
        *(F.sum(says(s) * F.col(t)).alias(f"{t}_as_{s}") for t in LABELS for s in LABELS))


def likelihoods(votes: DataFrame, raters: DataFrame) -> DataFrame:
    """Ratings of each title, and for each label the logarithm of their chance if it is the true one.

    The outer join can send the raters to every task where they are few, but
    never the votes.
    """
    return votes.where("rater IS NOT NULL").join(raters, "rater", "left").groupBy("title").agg(F.sum("n").alias("ratings"), *(
        sum(F.sum(says(s) * F.ln(f"{t}_as_{s}")) for s in LABELS).alias(t) for t in LABELS))


def learn_labels(ratings: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Learn labels and raters from usable ratings (title, rater, rated_label).

    Returns two tables.  Titles: title, ratings, and for each label the
    probability that it is the true one.  Raters: rater and, for each true
    label t and label s, the chance ``t_as_s`` that the rater says s.

    Ratings are counted by title, rater and label before anything is
    shuffled, so repeats cost nothing, and sums per title and per rater are
    partly formed where the ratings lie.
    """
    checkpoint_root(ratings.sparkSession)
    votes = ratings.groupBy("title", "rater", "rated_label").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    titles = votes.groupBy("title").agg(F.sum("n").alias("ratings"), *((F.sum(says(k)) / F.sum("n")).alias(k) for k in LABELS)).checkpoint()
    raters = None
    for _ in range(rounds):
        prior = titles.agg(*(F.coalesce(F.avg(k), F.lit(0.0)).alias(k) for k in LABELS)).first()
        raters = said_under(votes, titles).select("rater", *(
            ((F.col(f"{t}_as_{s}") + (RIGHT if s == t else WRONG)) / (sum(F.col(f"{t}_as_{x}") for x in LABELS) + RIGHT + 2 * WRONG)).alias(f"{t}_as_{s}")
            for t in LABELS for s in LABELS)).checkpoint()
        logs = likelihoods(votes, raters)
        weights = {k: prior[k] * F.exp(F.col(k) - F.greatest(*LABELS)) for k in LABELS}
        titles = logs.select("title", "ratings", *((weights[k] / sum(weights.values())).alias(k) for k in LABELS)).checkpoint()
    return titles, raters


def _rated_titles(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Learn from all ratings and write both tables, ``titles`` and ``raters``, to ``out_dir``."""
    ratings = usable_ratings(read_table(spark, folder, TITLE_RATINGS, ("title", "rater", "sentiment")))
    paths = [fs.join(out_dir, name) for name in ("titles", "raters")]
    for df, path in zip(learn_labels(ratings), paths):
        df.write.mode("overwrite").parquet(path)
    return tuple(spark.read.parquet(p) for p in paths)


def rater_weighted_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Most likely true sentiment of each rated title, with the probability of every label.

    The raters' error rates are left in ``out_dir``/raters (default: a new folder).
    """
    titles, _ = _rated_titles(spark, folder, out_dir or run_folder(spark, "rated-titles"))
    best = F.greatest(*(F.round(k, 6) for k in LABELS))
    label = F.coalesce(*(F.when(F.round(k, 6) == best, k) for k in LABELS))  # the first of equals
    return titles.select("title", "ratings", *(F.col(k).alias(k.lower()) for k in LABELS), label.alias("label"))


def rater_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rater says what under each true label: rater, true_label, negative, neutral, positive."""
    _, raters = _rated_titles(spark, folder, run_folder(spark, "rated-titles"))
    rows = F.explode(F.array(*(F.struct(F.lit(t).alias("true_label"), *(F.col(f"{t}_as_{s}").alias(s.lower()) for s in LABELS)) for t in LABELS)))
    return raters.select("rater", rows.alias("r")).select("rater", "r.*")
