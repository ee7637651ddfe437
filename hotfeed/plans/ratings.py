"""Human ratings of titles: agreement, consensus, and learning from them.

Ratings are noisy labels: a title is often rated several times, by the same
or different raters, not always alike.  A usable rating is one whose
sentiment, trimmed and upper-cased, names POSITIVE, NEUTRAL or NEGATIVE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.sentiment import label_of_score, normalize_rated_label, sentiment_score
from hotfeed.sources.tables import TITLE_RATINGS, read_table


# Reference SQL (DuckDB, tables as views under their names) for the rating reports.
MAJORITY_RATING_SQL = """
WITH u AS (SELECT title, rater, upper(trim(sentiment)) AS l FROM title_ratings
           WHERE upper(trim(sentiment)) IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')),
v AS (SELECT title, l, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT title, sum(n) AS ratings, max(n) AS votes FROM v GROUP BY title)
SELECT r.title, r.ratings,
       CASE WHEN (SELECT count(*) FROM v WHERE v.title = r.title AND v.n = r.votes) = 1
            THEN (SELECT any_value(l) FROM v WHERE v.title = r.title AND v.n = r.votes) END AS label,
       r.votes, (SELECT count(DISTINCT rater) FROM u WHERE u.title = r.title) AS raters
FROM r
"""

RATER_AGREEMENT_SQL = """
WITH u AS (SELECT title, upper(trim(sentiment)) AS l FROM title_ratings
           WHERE upper(trim(sentiment)) IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')),
v AS (SELECT title, l, count(*) AS n FROM u GROUP BY ALL)
SELECT title, sum(n) AS ratings, sum(n) * (sum(n) - 1) // 2 AS total_pairs,
       sum(n * (n - 1) // 2) AS agreeing_pairs, sum(n * (n - 1) // 2) / (sum(n) * (sum(n) - 1) / 2) AS agreement
FROM v GROUP BY title HAVING sum(n) >= 2
"""


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a usable label, as ``rated_label``."""
    return ratings.withColumn("rated_label", normalize_rated_label("sentiment")) \
                  .where(F.col("rated_label").isNotNull())


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return usable_ratings(read_table(spark, folder, TITLE_RATINGS, ("title", "rater", "sentiment")))


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the lexicon's label against the human label."""
    r = _ratings(spark, folder)
    return (r.select(label_of_score(sentiment_score("title")).alias("lexicon_label"), "rated_label")
            .groupBy("lexicon_label", "rated_label").agg(F.count(F.lit(1)).alias("ratings")))


def label_votes(ratings: DataFrame) -> DataFrame:
    """Usable ratings per (title, label)."""
    return ratings.groupBy("title", "rated_label").agg(F.count(F.lit(1)).alias("n"))


def consensus(ratings: DataFrame) -> DataFrame:
    """Per title: ratings, the majority label (null on a tie), its votes, distinct raters.

    A title has at most three label rows, so collecting them per title is
    bounded whatever the number of ratings.
    """
    votes = label_votes(ratings).groupBy("title").agg(
        F.sum("n").alias("ratings"),
        F.sort_array(F.collect_list(F.struct(F.col("n"), F.col("rated_label"))), asc=False).alias("_v"))
    top, second = F.col("_v")[0], F.get(F.col("_v"), 1)
    tie = second.isNotNull() & (second["n"] == top["n"])
    raters = ratings.groupBy("title").agg(F.count_distinct("rater").alias("raters"))
    return votes.join(raters, "title").select(
        "title", F.col("ratings").cast("bigint").alias("ratings"),
        F.when(~tie, top["rated_label"]).alias("label"), top["n"].cast("bigint").alias("votes"), "raters")


def majority_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus human label per title by majority of usable ratings."""
    return consensus(_ratings(spark, folder))


def rater_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise agreement of the ratings of each title rated at least twice."""
    votes = label_votes(_ratings(spark, folder))
    per = votes.groupBy("title").agg(F.sum("n").alias("ratings"),
                                     F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("agreeing_pairs"))
    per = per.where(F.col("ratings") >= 2)
    total = F.col("ratings") * (F.col("ratings") - 1) / 2
    return per.select("title", F.col("ratings").cast("bigint").alias("ratings"),
                      total.cast("bigint").alias("total_pairs"),
                      F.col("agreeing_pairs").cast("bigint").alias("agreeing_pairs"),
                      (F.col("agreeing_pairs") / total).cast("double").alias("agreement"))
