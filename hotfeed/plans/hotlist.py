"""The hot list as a whole: what it showed each hour, when it turned negative, and who saw its topics first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS
from hotfeed.functions.sentiment import NEGATIVE
from hotfeed.functions.timeutil import utc_floor
from hotfeed.operators.series import series_median
from hotfeed.plans.core import enriched_records, valid_records
from hotfeed.session import checkpoint_root

LIST_LENGTH = 50
LAG_BUCKET_MICROS = 3600 * 1_000_000


def hotlist_by_hour(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                    length: int = LIST_LENGTH) -> DataFrame:
    """The hot list as it stood at the end of each UTC hour that has records.

    A rank shows the topic of its latest record so far, however old.
    Records are reduced to one per hour and rank before the ranks are carried
    forward, so that step handles hours, not records.
    Columns: hour_start, rank, title, hot_count, seen_at.
    """
    r = enriched_records(spark, folder, now_ms, extra=("timestamp",)).where(
        F.col("title").isNotNull() & F.col("rank").between(1, length))
    shown = F.struct("title", "hot_count", F.col("timestamp").alias("seen_at"))
    news = r.groupBy(utc_floor("timestamp", 3600).alias("hour_start"), "rank").agg(
        F.max_by(shown, F.struct("timestamp", "partition", "offset")).alias("shown"))
    hours = news.groupBy("hour_start").agg(F.map_from_entries(F.collect_list(F.struct("rank", "shown"))).alias("by_rank"))
    places = hours.select("hour_start", "by_rank", F.explode(F.sequence(F.lit(1), F.lit(length))).alias("rank"))
    so_far = Window.partitionBy("rank").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = places.select("hour_start", "rank", F.col("by_rank")[F.col("rank")].alias("shown")) \
        .withColumn("shown", F.last("shown", ignorenulls=True).over(so_far))
    return kept.where(F.col("shown").isNotNull()).select("hour_start", "rank", "shown.*")


def negative_surges(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, min_score: float = 3,
                    base_hours: int = 24) -> DataFrame:
    """UTC hours in which negative records take an unusually large share of the feed.

    The expected share comes from the ``base_hours`` clock hours before, with
    one negative and one other record added; hours with nothing before them
    are left out.  The score is the distance from the expected number of
    negative records in standard deviations.
    Columns: hour_start, records, negative, base_share, score, top_title (most
    negative records in the hour, then first by code points), top_records.
    """
    r = enriched_records(spark, folder, now_ms, extra=("timestamp",))
    per_title = r.groupBy(utc_floor("timestamp", 3600).alias("hour_start"), "title").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment_label") == NEGATIVE).alias("q"))
    checkpoint_root(spark)
    hours = per_title.groupBy("hour_start").agg(
        F.sum("n").alias("records"), F.sum("q").alias("negative"),
        F.min(F.when(F.col("q") > 0, F.struct((-F.col("q")).alias("less"), "title"))).alias("top")).checkpoint()
    before = hours.select(F.explode(F.sequence(F.lit(1), F.lit(base_hours))).alias("ahead"), "hour_start", "records", "negative") \
        .groupBy((F.col("hour_start") + F.make_interval(hours=F.col("ahead"))).alias("hour_start")) \
        .agg(((F.sum("negative") + 1) / (F.sum("records") + 2)).alias("base_share"))
    n, p = F.col("records"), F.col("base_share")
    scored = hours.join(before, "hour_start").withColumn("score", (F.col("negative") - n * p) / F.sqrt(n * p * (1 - p)))
    return scored.where(F.col("score") >= min_score).select(
        "hour_start", "records", "negative", "base_share", "score", F.col("top.title").alias("top_title"),
        (-F.col("top.less")).alias("top_records"))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawler source: how many titles it sees, sees alone and sees first, and how far it lags.

    A source's sighting of a title is its earliest record of it.  Lags are
    taken over titles that another source saw too.
    Columns: source, titles, only_here, first_here (ties count for each),
    median_lag_s (null without such titles).
    """
    v = valid_records(spark, folder, extra=("timestamp",)).where(F.col("title").isNotNull() & F.col("source").isNotNull())
    checkpoint_root(spark)
    # One row per source and title: a title's window holds no more rows than there are sources.
    title = Window.partitionBy("title")
    seen = v.groupBy("source", "title").agg(F.min(F.unix_micros("timestamp")).alias("at")).select(
        "source", (F.count(F.lit(1)).over(title) > 1).alias("shared"), (F.col("at") - F.min("at").over(title)).alias("lag")).checkpoint()
    counts = seen.groupBy("source").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(~F.col("shared")).alias("only_here"),
        F.count_if(F.col("shared") & (F.col("lag") == 0)).alias("first_here"))
    lags = series_median(seen.where("shared"), "source", "lag", LAG_BUCKET_MICROS)
    return counts.join(lags, "source", "left").select(
        "source", "titles", "only_here", "first_here", (F.col("median") / 1_000_000).alias("median_lag_s"))
