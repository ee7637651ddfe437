"""Changing the lexicon: what would change, and bringing stored results up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.sentiment import label_of_score, sentiment_label
from hotfeed.operators.upsert import RESULT_COLUMNS
from hotfeed.plans.core import valid_records
from hotfeed.plans.lexicon import score_with_lexicon
from hotfeed.plans.ratings import majority_rating
from hotfeed.plans.results import run_folder
from hotfeed.session import checkpoint_root
from hotfeed.sources import fs
from hotfeed.sources.tables import HOT_RESULTS, LEXICON_ENTRIES, read_table
from hotfeed.streaming.tables import VersionedTable


def rescored(results: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Result rows with score and label by ``lexicon``, and ``old_label``."""
    scores = score_with_lexicon(results, lexicon).select(F.col("title").alias("scored"), F.col("sentiment_score").alias("score"))
    joined = results.join(scores, F.equal_null("title", "scored")).withColumnRenamed("sentiment_label", "old_label")
    return joined.withColumn("changed", ~F.equal_null("sentiment_score", "score") | ~F.equal_null("old_label", label_of_score("score"))) \
                 .withColumn("sentiment_score", F.col("score")).withColumn("sentiment_label", label_of_score("score"))


def rescore_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score every stored result row again with the lexicon table; returns the new result table.

    ``out_dir`` (default: a new folder) receives a new version of the table
    under ``results``, starting from ``hot_results``, and under ``changes``
    the ids whose score or label changed in this run, with their old and new
    label.  A second run changes nothing and logs nothing.
    """
    out_dir = out_dir or run_folder(spark, "rescore")
    table = VersionedTable(fs.join(out_dir, "results"))
    versions = table._versions(spark)
    version = versions[-1] + 1 if versions else 0
    checkpoint_root(spark)
    new = rescored(table.latest(spark) if versions else read_table(spark, folder, HOT_RESULTS),
                   read_table(spark, folder, LEXICON_ENTRIES)).checkpoint()
    VersionedTable(fs.join(out_dir, "changes")).write(
        new.where("changed").select("id", "old_label", F.col("sentiment_label").alias("new_label")), version)
    table.write(new.select(*RESULT_COLUMNS), version)
    return spark.read.parquet(table.version_path(version))


def lexicon_switch_review(spark: SparkSession, folder: str) -> DataFrame:
    """What replacing the built-in lexicon by the lexicon table would change, and which of them human ratings support.

    One row per pair of labels that titles have by the built-in and by the
    new lexicon.  Columns: old_label, new_label, titles, records, judged
    (titles with a majority rating), old_right, new_right.
    """
    checkpoint_root(spark)
    titles = valid_records(spark, folder).where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    new = score_with_lexicon(titles, read_table(spark, folder, LEXICON_ENTRIES)).select("title", label_of_score("sentiment_score").alias("new_label"))
    human = majority_rating(spark, folder).select("title", F.col("label").alias("human"))
    labels = titles.join(new, "title").join(human, "title", "left").withColumn("old_label", sentiment_label("title"))
    return labels.groupBy("old_label", "new_label").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("records").alias("records"), F.count("human").alias("judged"),
        F.count_if(F.col("human") == F.col("old_label")).alias("old_right"),
        F.count_if(F.col("human") == F.col("new_label")).alias("new_right"))
