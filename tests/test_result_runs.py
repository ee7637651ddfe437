"""Repeated and interrupted runs of the jobs that write result tables, and values at the edge of their types."""

import shutil

from pyspark.sql import functions as F

from helpers import rows
from hotfeed.functions.sentiment import normalize_rated_label
from hotfeed.functions.timeutil import utc_day_of_millis
from hotfeed.plans import core, results


def test_merge_twice_changes_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = rows(results.merge_into_results_job(spark, sf0001, out_dir=out))
    assert first == rows(core.merged_results(spark, sf0001))
    assert rows(results.merge_into_results_job(spark, sf0001, out_dir=out)) == first
    assert spark.read.parquet(f"{out}/rejected").count() == core.rejected_messages(spark, sf0001).count() > 0


def test_resume_after_a_stop_between_results_and_positions(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = rows(results.resume_from_commit(spark, sf0001, out_dir=out))
    shutil.rmtree(f"{out}/positions")  # as if the run had ended before writing them
    assert rows(results.resume_from_commit(spark, sf0001, out_dir=out)) == first
    assert rows(results.resume_from_commit(spark, sf0001, out_dir=out)) == first
    assert spark.read.parquet(f"{out}/decoded").count() == 0  # nothing was left to process


def test_white_space_and_far_dates(spark):
    # Made up: ratings with a tab and an ideographic space, and a time given in microseconds.
    df = spark.createDataFrame([("positive\t", 0), ("　Neutral", 253402300799999), ("bad", 1793480400000000000)], "s string, ms long")
    got = df.select(normalize_rated_label("s"), F.date_format(utc_day_of_millis("ms"), "yyyy-MM-dd")).collect()
    assert [tuple(r) for r in got] == [("POSITIVE", "1970-01-01"), ("NEUTRAL", "9999-12-31"), (None, None)]
