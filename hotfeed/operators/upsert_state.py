"""Sequence-aware merge of a keyed table, for incremental (micro-batch) upserts.

A table kept up to date batch by batch must give the same rows however the
arrivals are cut into batches, and when a batch is applied twice.  Arrival
order is a sequence (offset, then partition), not batch order: a later
batch can hold an earlier offset of another partition.  So the table keeps,
per key, the sequence of the arrival that gave its first-kept columns and
of the arrival that gave its overwritten columns, and a merge is the same
``min_by`` / ``max_by`` reduction over the old rows and the new arrivals.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_SEQ = "_first_seq"
LAST_SEQ = "_last_seq"


def seq_of(tier: Column, offset: Column, partition: Column) -> Column:
    """Arrival sequence; tier 0 ranks before every message (rows of an existing table)."""
    return F.struct(tier.cast("int").alias("tier"), offset.cast("bigint").alias("offset"),
                    partition.cast("int").alias("partition"))


def arrivals_state(records: DataFrame, key: Sequence[str], first: Sequence[str], last: Sequence[str],
                   tier: int = 1) -> DataFrame:
    """Reduce arrivals (with offset and partition) to table rows with their sequences."""
    seq = seq_of(F.lit(tier), F.col("offset"), F.col("partition"))
    rows = records.select(*key, *first, *last, seq.alias(FIRST_SEQ), seq.alias(LAST_SEQ))
    return merge_state(rows, key, first, last)


def merge_state(rows: DataFrame, key: Sequence[str], first: Sequence[str], last: Sequence[str]) -> DataFrame:
    """Reduce table rows that carry sequences to one row per key."""
    aggs = [F.max_by(F.struct(*last, F.col(LAST_SEQ)), F.col(LAST_SEQ)).alias("_l")]
    if first:
        aggs.insert(0, F.min_by(F.struct(*first, F.col(FIRST_SEQ)), F.col(FIRST_SEQ)).alias("_f"))
    else:
        aggs.insert(0, F.min(F.col(FIRST_SEQ)).alias("_fs"))
    g = rows.groupBy(*key).agg(*aggs)
    first_cols = ["_f.*"] if first else [F.col("_fs").alias(FIRST_SEQ)]
    return g.select(*key, *first_cols, "_l.*")


def table_with_seq(table: DataFrame) -> DataFrame:
    """An existing table (no sequences) as tier-0 state rows."""
    s = seq_of(F.lit(0), F.lit(0), F.lit(0))
    return table.withColumn(FIRST_SEQ, s).withColumn(LAST_SEQ, s)


def merge_batch(previous: DataFrame | None, batch_records: DataFrame, key: Sequence[str],
                first: Sequence[str], last: Sequence[str]) -> DataFrame:
    """The table after applying one batch of arrivals to ``previous`` (state rows or None)."""
    new = arrivals_state(batch_records, key, first, last)
    if previous is None:
        return new
    cols = new.columns
    return merge_state(previous.select(*cols).unionByName(new), key, first, last)


def visible(state: DataFrame) -> DataFrame:
    return state.drop(FIRST_SEQ, LAST_SEQ)
