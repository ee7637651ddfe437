"""Which new topics will climb into the top of the list, learned from their first hour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS
from hotfeed.plans.core import enriched_records
from hotfeed.plans.learn import held_out
from hotfeed.session import checkpoint_root

TOP = 10


def first_hours(records: DataFrame, top: int = TOP) -> DataFrame:
    """Per title that stayed below the top in its first hour: first_seen, features of that hour, and ``rises``.

    ``rises`` tells whether the title is in the top later; it is null for
    held-out titles, of which nothing after the first hour is read.
    """
    starts = records.groupBy("title").agg(F.min("timestamp").alias("first_seen"))
    early = F.col("timestamp") <= F.col("first_seen") + F.expr("INTERVAL 60 MINUTES")
    when = F.struct("timestamp", "partition", "offset")

    def of_hour(value):
        return F.when(early, value)

    hours = records.join(starts, "title").where(early | ~held_out()).groupBy("title", "first_seen").agg(
        F.min(of_hour(F.col("rank"))).alias("best"), F.max_by("rank", of_hour(when)).alias("last"),
        F.min_by("rank", when).alias("first"), F.count(of_hour(F.lit(1))).alias("records"),
        F.max(of_hour(F.col("hot_count"))).alias("peak"), F.max(~early & (F.col("rank") <= top)).alias("_later"))
    over = {c: F.log(F.col(c) / top) for c in ("best", "last", "first")}  # 0 at the edge of the top
    return hours.where(F.col("best") > top).select(
        "title", "first_seen", over["best"].alias("best"), F.exp(-3 * over["best"]).alias("near"), over["last"].alias("last"),
        (over["first"] - over["last"]).alias("climb"), F.log1p("records").alias("records"), F.log1p("peak").alias("peak"),
        F.when(~held_out(), F.col("_later").cast("double")).alias("rises"))


def breakout_forecast(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Probability that a new title reaches the top ten after its first hour on the list.

    A logistic regression on ranks and popularity of the first hour.  Titles
    whose rank-0 record id ends in 0, 1 or 2 are held out of training, so the
    forecast can be judged on them.  Where the other titles all rise or all
    stay below, every title gets their smoothed share.
    Columns: title, first_seen, probability.
    """
    checkpoint_root(spark)
    r = enriched_records(spark, folder, now_ms, extra=("timestamp",)).where(F.col("title").isNotNull() & (F.col("rank") >= 1))
    hours = first_hours(r.select("title", "timestamp", "partition", "offset", "rank", "hot_count").checkpoint()).checkpoint()
    seen = hours.agg(F.count("rises").alias("n"), F.coalesce(F.sum("rises"), F.lit(0.0)).alias("rising")).first()
    if seen["rising"] in (0, seen["n"]):
        return hours.select("title", "first_seen", F.lit((seen["rising"] + 1) / (seen["n"] + 2)).alias("probability"))
    features = VectorAssembler(inputCols=["best", "near", "last", "climb", "records", "peak"], outputCol="features").transform(hours)
    model = LogisticRegression(labelCol="rises", regParam=0.001).fit(features.where(F.col("rises").isNotNull()))
    return model.transform(features).select("title", "first_seen", vector_to_array("probability")[1].alias("probability"))
