"""Scoring titles with a user-supplied lexicon table.

A lexicon table has (word, polarity) rows.  Polarity is trimmed and
lower-cased and must be positive or negative; words are trimmed and
lower-cased; empty words are ignored and repeated entries count once.  A
word with an ideographic character is matched as a substring of the title
(once per word); any other word as a whole token (every occurrence).

The join plan needs no bound on the lexicon's size: titles are cut into
tokens and into the substrings whose lengths occur among the lexicon's
ideographic words, and both are equi-joined with the lexicon.  Adaptive
execution broadcasts the lexicon side when its measured size is under the
broadcast threshold and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.sentiment import score_of_hits
from hotfeed.functions.text import OUTER_SPACE, IDEOGRAPH_CLASS, english_tokens
from hotfeed.plans.core import valid_items_job
from hotfeed.sources.tables import LEXICON_ENTRIES, read_table


def clean_lexicon(entries: DataFrame) -> DataFrame:
    """Distinct (word, polarity, is_substring) rows of a raw lexicon table."""
    pol = F.lower(F.regexp_replace(F.col("polarity"), OUTER_SPACE, ""))
    word = F.lower(F.regexp_replace(F.col("word"), OUTER_SPACE, ""))
    clean = entries.select(word.alias("word"), pol.alias("polarity")) \
        .where(F.col("polarity").isin("positive", "negative") & (F.col("word") != "")).distinct()
    return clean.withColumn("is_substring", F.col("word").rlike(IDEOGRAPH_CLASS))


def score_with_lexicon(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """pos_hits, neg_hits and sentiment_score of each distinct title under ``lexicon``.

    One pass over the distinct titles: each title becomes one row per token
    (every occurrence) and one row per distinct substring whose length some
    ideographic word has (the lengths are a one-row scalar subquery), plus a
    placeholder row when it has neither.  A left join with the lexicon on
    (word, kind) and one aggregation per title give the hits.
    """
    lex = clean_lexicon(lexicon).select(
        "word", F.when(F.col("is_substring"), F.lit("sub")).otherwise(F.lit("token")).alias("kind"),
        (F.col("polarity") == "positive").cast("int").alias("pos"),
        (F.col("polarity") == "negative").cast("int").alias("neg"))
    lengths = lex.where(F.col("kind") == "sub").select(F.array_sort(F.collect_set(F.length("word")))).scalar()

    t = titles.select("title").distinct().withColumn("_lens", F.coalesce(lengths, F.array().cast("array<int>")))
    title = F.col("title")
    n = F.coalesce(F.length(title), F.lit(0))
    grams = F.array_distinct(F.flatten(F.transform(
        F.filter(F.col("_lens"), lambda k: k <= n),
        lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(title, i, k)))))
    pieces = F.concat(
        F.transform(english_tokens(title), lambda w: F.struct(w.alias("word"), F.lit("token").alias("kind"))),
        F.transform(grams, lambda g: F.struct(g.alias("word"), F.lit("sub").alias("kind"))))
    exploded = t.select("title", F.explode_outer(pieces).alias("_p")).select("title", "_p.word", "_p.kind")
    hits = exploded.join(lex, ["word", "kind"], "left").groupBy("title").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("int").alias("pos_hits"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("int").alias("neg_hits"))
    return hits.select("title", "pos_hits", "neg_hits", score_of_hits("pos_hits", "neg_hits").alias("sentiment_score"))


def custom_lexicon_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct title scored with the lexicon_entries table."""
    return score_with_lexicon(valid_items_job(spark, folder), read_table(spark, folder, LEXICON_ENTRIES))
