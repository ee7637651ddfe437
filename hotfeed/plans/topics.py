"""Topics as a population: how long they last, which run together, and which words are new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.functions.sentiment import sentiment_label
from hotfeed.functions.text import english_tokens
from hotfeed.operators.overlap import overlapping
from hotfeed.plans.core import valid_records
from hotfeed.plans.reports import cjk_bigrams
from hotfeed.session import checkpoint_root

HOUR = 3600 * 1_000_000
DAY = 24 * HOUR


def _titled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Title and time (microseconds since 1970) of every valid record that has a title."""
    v = valid_records(spark, folder, extra=("timestamp",)).where(F.col("title").isNotNull())
    return v.select("title", F.unix_micros("timestamp").alias("at"))


def topic_survival(spark: SparkSession, folder: str, quiet_hours: int = 24) -> DataFrame:
    """Share of topics still listed after so many hours, per sentiment (Kaplan-Meier estimate).

    A topic's life runs from its first to its last record.  One seen in the
    last ``quiet_hours`` of the feed may still be running: it counts among
    those at risk up to its present age, but not as ended.
    Columns: sentiment_label, hours (with at least one end), ended, at_risk, survival.
    """
    checkpoint_root(spark)
    lives = _titled_records(spark, folder).groupBy("title").agg(F.min("at").alias("first"), F.max("at").alias("last")).checkpoint()
    over = F.col("last") < lives.select(F.max("last")).scalar() - quiet_hours * HOUR
    ages = lives.groupBy(sentiment_label("title").alias("sentiment_label"), F.floor((F.col("last") - F.col("first")) / HOUR).alias("hours")).agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(over).alias("ended"))
    # One row per label and hour of life from here on.
    by_age = Window.partitionBy("sentiment_label")
    ages = ages.withColumn("at_risk", F.sum("titles").over(by_age.orderBy(F.desc("hours")))).where("ended > 0")
    return ages.select("sentiment_label", "hours", "ended", "at_risk",
                       F.product(1 - F.col("ended") / F.col("at_risk")).over(by_age.orderBy("hours")).alias("survival"))


def topics_trending_together(spark: SparkSession, folder: str, min_shared: int = 6, min_percent: int = 50) -> DataFrame:
    """Pairs of topics that are listed in largely the same hours.

    Columns: title_a, title_b, shared_hours, jaccard.
    """
    checkpoint_root(spark)
    listed = _titled_records(spark, folder).select(F.col("title").alias("name"), F.floor(F.col("at") / HOUR).alias("place")).distinct().checkpoint()
    return overlapping(listed, min_shared, min_percent).select(
        F.least("name_x", "name_y").alias("title_a"), F.greatest("name_x", "name_y").alias("title_b"),
        F.col("shared").alias("shared_hours"), "jaccard")


def emerging_terms_daily(spark: SparkSession, folder: str, min_titles: int = 3, min_score: float = 3, base_days: int = 7) -> DataFrame:
    """Words and character pairs that suddenly appear in many new topics of a day.

    A topic is new on the UTC day of its first record and counts once,
    however often it is crawled.  The expected share of a term comes from the
    new topics of the ``base_days`` days before; the score is the distance
    from the expected number of topics in standard deviations.
    Columns: day, term, new_titles, earlier_titles, base_share, score.
    """
    checkpoint_root(spark)
    new = _titled_records(spark, folder).groupBy("title").agg(F.floor(F.min("at") / DAY).cast("int").alias("day")).checkpoint()
    # A window holds one row per day, of the feed or of one term.
    before = lambda w: w.orderBy("day").rangeBetween(-base_days, -1)
    days = new.groupBy("day").agg(F.count(F.lit(1)).alias("n")) \
              .withColumn("m", F.sum("n").over(before(Window.partitionBy(F.lit(1))))).where("m > 0")
    terms = F.array_distinct(F.concat(english_tokens("title"), cjk_bigrams()))
    counts = new.select("day", F.explode(terms).alias("term")).groupBy("day", "term").agg(F.count(F.lit(1)).alias("new_titles")) \
                .withColumn("earlier_titles", F.coalesce(F.sum("new_titles").over(before(Window.partitionBy("term"))), F.lit(0)))
    share, expected = F.col("base_share"), F.col("n") * F.col("base_share")
    scored = counts.where(F.col("new_titles") >= min_titles).join(days, "day") \
                   .withColumn("base_share", (F.col("earlier_titles") + 1) / (F.col("m") + 2)) \
                   .withColumn("score", (F.col("new_titles") - expected) / F.sqrt(expected * (1 - share)))
    return scored.where(F.col("score") >= min_score).select(
        F.date_from_unix_date("day").alias("day"), "term", "new_titles", "earlier_titles", "base_share", "score")
