"""Turn decoded items into processed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS, clean_hot_count, record_id, resolve_event_time
from hotfeed.functions.sentiment import (BUILTIN_LEXICON, Lexicon, label_of_score, negative_hits,
                                         positive_hits, score_of_hits)

RECORD_COLUMNS = ("id", "rank", "title", "hot_count", "sentiment_score", "sentiment_label", "event_time")


def enrich(items: DataFrame, now_ms=DEFAULT_NOW_MS,
           lexicon: Lexicon = BUILTIN_LEXICON, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One processed record per item.

    id is the record id of title and rank, hot_count the cleaned popularity,
    sentiment_score and sentiment_label the title's lexicon sentiment and
    event_time the resolved first-crawled time.  ``source`` is dropped.  The
    score is projected once and the label derived from it.
    """
    title = F.col("title")
    scored = items.select(
        *keep,
        record_id(title, F.col("rank")).alias("id"),
        "rank", "title",
        clean_hot_count(F.col("hot_count")).alias("hot_count"),
        score_of_hits(positive_hits(title, lexicon), negative_hits(title, lexicon)).alias("sentiment_score"),
        resolve_event_time(F.col("first_crawled"), now_ms).alias("event_time"),
    )
    return scored.select(*keep, "id", "rank", "title", "hot_count", "sentiment_score",
                         label_of_score("sentiment_score").alias("sentiment_label"), "event_time")


def sentiment_results(items: DataFrame, now_ms=DEFAULT_NOW_MS,
                      lexicon: Lexicon = BUILTIN_LEXICON, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The light projection: id, score, label and event time of each item."""
    title = F.col("title")
    scored = items.select(
        *keep,
        record_id(title, F.col("rank")).alias("id"),
        score_of_hits(positive_hits(title, lexicon), negative_hits(title, lexicon)).alias("score"),
        resolve_event_time(F.col("first_crawled"), now_ms).alias("event_ts"),
    )
    return scored.select(*keep, "id", "score", label_of_score("score").alias("label"), "event_ts")
