"""The feed's core jobs: scan, decode, score, enrich and upsert.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.  Jobs that need a clock use the pinned
``DEFAULT_NOW_MS`` so that reruns agree row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS, clean_hot_count, record_id, resolve_event_time
from hotfeed.functions.sentiment import (NEGATIVE_CHINESE, NEGATIVE_ENGLISH, POSITIVE_CHINESE,
                                         POSITIVE_ENGLISH, label_of_score, negative_hits, positive_hits,
                                         score_of_hits, substring_hits, token_hits)
from hotfeed.operators.decode import ITEM_FIELDS, decode, decode_items, valid_items
from hotfeed.operators.enrich import enrich, sentiment_results
from hotfeed.operators.upsert import merge_into, upsert_by_id, upsert_by_title_rank
from hotfeed.sources import topic
from hotfeed.sources.tables import HOT_RESULTS, read_table


# -- decoding -----------------------------------------------------------------

def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic row decoded: position, text, item fields, validity and reason."""
    msgs = topic.messages(spark, folder, ("partition", "offset", "value"))
    return decode(msgs, keep=("partition", "offset"))


def decode_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each message decoded into the item schema, with a validity flag."""
    return decode_items(topic.messages(spark, folder, ("partition", "offset", "value")))


def valid_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that decoded, repeats included."""
    return valid_items(decode_items_job(spark, folder))


def valid_records(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid items with each log position once (repeats of a record dropped).

    The repeat filter runs after decoding and projection, so its exchange
    carries narrow rows.  ``extra`` adds topic columns such as timestamp.
    """
    cols = ("topic", "partition", "offset", "value") + tuple(c for c in extra if c not in ("topic",))
    d = decode(topic.messages(spark, folder, cols), keep=tuple(c for c in cols if c != "value"))
    v = d.where(F.col("is_valid")).select(*[c for c in cols if c != "value"], *ITEM_FIELDS)
    return topic.distinct_positions(v).drop("topic")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable messages: position, raw text and reason."""
    d = decoded_messages(spark, folder)
    return d.where(~F.col("is_valid")).select("partition", "offset", "value_text", "reason")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages were rejected for each reason (repeats included)."""
    return (rejected_messages(spark, folder).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


# -- per-title scoring ----------------------------------------------------------

def _distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return valid_items_job(spark, folder).select("title").distinct()


def token_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """English lexicon words per distinct title, counted as whole tokens."""
    t = F.col("title")
    return _distinct_titles(spark, folder).select(
        "title", token_hits(t, POSITIVE_ENGLISH).alias("pos_tokens"),
        token_hits(t, NEGATIVE_ENGLISH).alias("neg_tokens"))


def substring_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chinese lexicon words per distinct title, each at most once."""
    t = F.col("title")
    return _distinct_titles(spark, folder).select(
        "title", substring_hits(t, POSITIVE_CHINESE).alias("pos_substrings"),
        substring_hits(t, NEGATIVE_CHINESE).alias("neg_substrings"))


def sentiment_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of both passes and the resulting score per distinct title."""
    t = F.col("title")
    hits = _distinct_titles(spark, folder).select(
        "title", positive_hits(t).alias("pos_hits"), negative_hits(t).alias("neg_hits"))
    return hits.select("title", "pos_hits", "neg_hits",
                       score_of_hits("pos_hits", "neg_hits").alias("sentiment_score"))


def sentiment_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """POSITIVE, NEUTRAL or NEGATIVE per distinct title."""
    t = F.col("title")
    return _distinct_titles(spark, folder).select(
        "title", label_of_score(score_of_hits(positive_hits(t), negative_hits(t))).alias("sentiment_label"))


def popularity_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct popularity text and its cleaned count."""
    return (valid_items_job(spark, folder).select(F.col("hot_count").alias("hot_count_text")).distinct()
            .select("hot_count_text", clean_hot_count(F.col("hot_count_text")).alias("hot_count")))


def record_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (title, rank) and its record id."""
    return (valid_items_job(spark, folder).select("title", "rank").distinct()
            .select("title", "rank", record_id(F.col("title"), F.col("rank")).alias("id")))


def event_time_resolve_job(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Each distinct first-crawled value and its resolved event time."""
    return (valid_items_job(spark, folder).select("first_crawled").distinct()
            .select("first_crawled", resolve_event_time(F.col("first_crawled"), now_ms).alias("event_time")))


# -- enrichment and upsert --------------------------------------------------------

def enrich_items_job(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """One processed record per valid message, repeats included."""
    return enrich(valid_items_job(spark, folder), now_ms)


def enriched_records(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Processed records with each log position once, plus ``extra`` item/topic columns."""
    v = valid_records(spark, folder, extra=tuple(c for c in extra if c not in ITEM_FIELDS))
    return enrich(v, now_ms, keep=("partition", "offset") + tuple(extra))


def sentiment_result_job(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """The light projection (id, score, label, event time) of each valid message."""
    return sentiment_results(valid_items_job(spark, folder), now_ms)


def upsert_by_id_job(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Result table built from every valid message, keyed by id."""
    return upsert_by_id(enrich_items_job(spark, folder, now_ms))


def upsert_by_title_rank_job(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Result table keyed by (title, rank_num) instead of the 32-bit id."""
    return upsert_by_title_rank(enrich_items_job(spark, folder, now_ms))


def merged_results(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """The existing result table as it will be after applying every valid message."""
    return merge_into(read_table(spark, folder, HOT_RESULTS), enrich_items_job(spark, folder, now_ms))
