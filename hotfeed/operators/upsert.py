"""Keyed upsert: first title kept, other columns from the last arrival.

The result table of the feed is keyed by record id.  Inserting a new id
writes the whole row; a known id gets rank_num, hot_count, sentiment_score,
sentiment_label and event_time overwritten and keeps its title.  The last
arrival wins even when its event time is older.

In Spark the upsert of a set of arrivals is one aggregation by key:
``min_by`` of the first-kept columns and ``max_by`` of the overwritten ones,
both ordered by the arrival sequence.  Both are declarative aggregates with
partial aggregation, so a hot key (one topic can hold a tenth of the feed)
is pre-reduced on the map side and the exchange carries one row per key and
map task.  Records delivered twice at the same position carry the same
sequence and the same values, so they need no separate de-duplication, and
splitting the arrivals into batches (merging each into the previous result)
gives the same rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfeed.operators.upsert_state import seq_of

RESULT_COLUMNS = ("id", "rank_num", "title", "hot_count", "sentiment_score", "sentiment_label", "event_time")
OVERWRITTEN = ("rank_num", "hot_count", "sentiment_score", "sentiment_label", "event_time")
ARRIVAL_ORDER = ("offset", "partition")


def arrival_seq(order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Arrival order of processed records: offset, then partition."""
    return F.struct(*[F.col(c) for c in order])


def keyed_upsert(arrivals: DataFrame, key: Sequence[str], first: Sequence[str], last: Sequence[str],
                 seq: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Reduce arrivals to one row per key: ``first`` columns of the earliest
    arrival, ``last`` columns of the latest, by ``seq`` (default offset then
    partition)."""
    seq = seq if seq is not None else arrival_seq()
    aggs = [F.max_by(F.struct(*last), seq).alias("_last")]
    if first:
        aggs.insert(0, F.min_by(F.struct(*first), seq).alias("_first"))
    agg = arrivals.groupBy(*key).agg(*aggs)
    out = agg.select(*key, *(["_first.*"] if first else []), "_last.*")
    return out.select(*columns) if columns else out


def records_to_rows(records: DataFrame) -> DataFrame:
    """Processed records with the table's column names (rank is rank_num)."""
    return records.withColumnRenamed("rank", "rank_num")


def upsert_by_id(records: DataFrame) -> DataFrame:
    """Result table of a set of processed records, keyed by id."""
    return keyed_upsert(records_to_rows(records), ["id"], ["title"], OVERWRITTEN, columns=RESULT_COLUMNS)


def upsert_by_title_rank(records: DataFrame) -> DataFrame:
    """The upsert keyed by (title, rank_num), so colliding ids stay apart.

    Every column but the key comes from the pair's last arrival.
    """
    last = ("id", "hot_count", "sentiment_score", "sentiment_label", "event_time")
    return keyed_upsert(records_to_rows(records), ["title", "rank_num"], [], last,
                        columns=("title", "rank_num") + last)


def merge_into(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Apply processed records to an existing result table.

    Existing rows come before every record: an id already in the table keeps
    its title (also a null one); an id hit by records takes the other five
    columns from its last arrival; an id not hit keeps its row.  Nothing is
    deleted, and merging the same records again changes nothing.
    """
    old = existing.select(*RESULT_COLUMNS, seq_of(F.lit(0), F.lit(0), F.lit(0)).alias("_seq"))
    new = records_to_rows(records).select(
        *RESULT_COLUMNS, seq_of(F.lit(1), F.col("offset"), F.col("partition")).alias("_seq"))
    return keyed_upsert(old.unionByName(new), ["id"], ["title"], OVERWRITTEN,
                        seq=F.col("_seq"), columns=RESULT_COLUMNS)
