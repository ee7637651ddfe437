"""Approximate aggregates over the feed, and spelling variants of titles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from hotfeed.functions.normalize import DEFAULT_NOW_MS
from hotfeed.functions.timeutil import utc_day
from hotfeed.plans.core import enriched_records, valid_records
from hotfeed.session import checkpoint_root


def distinct_titles_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per UTC day (HyperLogLog++, relative error ``rsd``)."""
    v = valid_records(spark, folder, extra=("timestamp",)).where(F.col("title").isNotNull())
    return v.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("title", rsd=rsd).cast("double").alias("distinct_titles"))


def hot_count_quantiles_approx(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                               accuracy: int = 10_000) -> DataFrame:
    """Daily median, 90th and 99th percentile of cleaned popularity.

    Greenwald-Khanna summaries merged across partitions; the rank error is
    at most 1/``accuracy`` of the day's records, and every answer is a value
    that occurs that day.
    """
    r = enriched_records(spark, folder, now_ms, extra=("timestamp",))
    q = F.percentile_approx("hot_count", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy(utc_day("timestamp").alias("day")).agg(q.alias("_q")).select(
        "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_titles_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Titles held by at least ``share`` of all valid records, with their record counts.

    Counting per title is a grouped aggregation that pre-reduces on the map
    side, so the count is exact at no extra cost; the total is a one-row
    scalar subquery.
    """
    checkpoint_root(spark)
    per = valid_records(spark, folder).groupBy("title").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n = per.select(F.sum("n")).scalar()
    return per.where(F.col("title").isNotNull() & (F.col("n") >= n * share)).select("title", F.col("n").cast("double").alias("est_records"))


def nfkc_fold_udf():
    """Pandas UDF: NFKC form, lower-cased, trimmed, inner white space collapsed to one space.

    Built inside a function so the worker receives the code itself and
    needs no copy of this package on its path.
    """
    import unicodedata as ud

    def fold(titles: pd.Series) -> pd.Series:
        return titles.map(lambda s: None if s is None else " ".join(ud.normalize("NFKC", s).lower().split()))

    return pandas_udf(fold, T.StringType())


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of one title that differ only in case, width or white space.

    Records are first reduced to one row per raw title, so the Python
    normaliser (Arrow-batched) sees each distinct spelling once.
    """
    v = valid_records(spark, folder).where(F.col("title").isNotNull())
    raw = v.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    folded = raw.select("title", "n", nfkc_fold_udf()("title").alias("norm_title"))
    out = folded.groupBy("norm_title").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"))
    return out.where(F.col("variants") >= 2).select("norm_title", "variants", F.col("records").cast("bigint"))
