"""Ordered operations over keyed series that stay safe under skew.

Window functions partitioned only by a key put every row of that key into
one task.  In this feed one topic can hold a tenth of all messages and one
log partition can hold a third of the log, so such a window does not scale.

These operators split each key's series into ordered buckets (a time slice
or an offset range), run the window inside each (key, bucket), and stitch
the buckets together with a small per-bucket summary: one row per key and
bucket, reduced with partial aggregation before it is shuffled.  The
summary's own window runs over buckets, whose number is bounded by the
series' span divided by the bucket width, not by the data volume.

The results equal an unbucketed window over the whole key; tests check that.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def _join_carry(inner: DataFrame, carry: DataFrame, key: list[str]) -> DataFrame:
    """Left join on key and bucket, treating null keys as equal (a null key is one series)."""
    renamed = carry.select(*[F.col(k).alias(f"_ck_{k}") for k in key + [_B]],
                           *[c for c in carry.columns if c not in key + [_B]])
    cond = [inner[k].eqNullSafe(renamed[f"_ck_{k}"]) for k in key + [_B]]
    return inner.join(renamed, cond, "left").drop(*[f"_ck_{k}" for k in key + [_B]])


def time_bucket(ts: str, seconds: int) -> Column:
    """Bucket of a timestamp column: whole multiples of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / (seconds * 1_000_000)).cast("bigint")


def value_bucket(col: str, width: int) -> Column:
    """Bucket of an integral column: ``col div width``."""
    return F.floor(F.col(col) / width).cast("bigint")


def series_lag(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
               values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` holding each value of the previous row of the key's series.

    The first row of a series gets nulls.  ``bucket`` must be non-decreasing
    along ``order`` within a key.  The per-bucket summary is taken from the
    windowed rows (the last row of each bucket), so the input is shuffled
    once and both branches read the same exchange.
    """
    key = list(key)
    w = Window.partitionBy(*key, _B).orderBy(*order)
    inner = (_with_bucket(df, bucket)
             .withColumn("_prev", F.lag(F.struct(*values)).over(w))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    last = inner.where("_is_last").select(*key, _B, F.struct(*values).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*key).orderBy(_B))) \
                .select(*key, _B, "_carry").where(F.col("_carry").isNotNull())
    joined = _join_carry(inner, carry, key)
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(*df.columns, *[prev[v].alias(prefix + v) for v in values])


def series_running_max(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                       value: str, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the key's series.

    With ``inclusive`` the row itself counts too.  Null when there is none.
    """
    key = list(key)
    w = Window.partitionBy(*key, _B).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    inner = (_with_bucket(df, bucket)
             .withColumn("_in", F.max(value).over(upto if inclusive else before))
             .withColumn("_bmax", F.max(value).over(upto))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    per_bucket = inner.where("_is_last").select(*key, _B, "_bmax")
    w2 = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bmax").over(w2)) \
                      .select(*key, _B, "_carry").where(F.col("_carry").isNotNull())
    joined = _join_carry(inner, carry, key)
    return joined.select(*df.columns, F.greatest(F.col("_in"), F.col("_carry")).alias(out))


def series_row_number(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                      out: str = "row_number", total: str | None = None,
                      first: Sequence[str] = (), first_prefix: str = "first_") -> DataFrame:
    """Add ``out``: 1 for the first row of the key's series, then 2, 3, ...

    With ``total`` also add the series' row count; with ``first`` add, as
    ``first_prefix + c``, the values of the series' first row.
    """
    key = list(key)
    w = Window.partitionBy(*key, _B).orderBy(*order)
    inner = (_with_bucket(df, bucket)
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_bfirst", F.first(F.struct(*first, F.lit(1).alias("_one"))).over(w))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    counts = inner.where("_is_last").select(*key, _B, F.col("_rn").alias("_n"), "_bfirst")
    by_bucket = Window.partitionBy(*key).orderBy(_B)
    carry = (counts
             .withColumn("_before", F.coalesce(F.sum("_n").over(
                 by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_kfirst", F.first("_bfirst").over(
                 by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    if total:
        carry = carry.withColumn("_total", F.sum("_n").over(Window.partitionBy(*key)))
    carry = carry.drop("_n", "_bfirst")
    joined = _join_carry(inner, carry, key)
    cols = [*df.columns, (F.col("_rn") + F.col("_before")).alias(out)]
    if total:
        cols.append(F.col("_total").cast("bigint").alias(total))
    cols += [F.col("_kfirst")[c].alias(first_prefix + c) for c in first]
    return joined.select(*cols)


def series_median(df: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """Exact median of an integral column per key: columns ``key`` and ``median`` (double).

    Equal values are counted first.  Counts per bucket of ``width`` then tell
    which buckets hold the middle, and only those are put in order.
    """
    values = df.groupBy(key, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn(_B, value_bucket("_v", width))
    upto = Window.partitionBy(key).orderBy(_B)
    buckets = values.groupBy(key, _B).agg(F.sum("_n").alias("_in")) \
        .withColumn("_upto", F.sum("_in").over(upto)).withColumn("_total", F.sum("_in").over(Window.partitionBy(key))) \
        .withColumn("_low", F.floor((F.col("_total") + 1) / 2)).withColumn("_high", F.floor(F.col("_total") / 2) + 1) \
        .where((F.col("_upto") >= F.col("_low")) & (F.col("_upto") - F.col("_in") < F.col("_high")))
    place = F.col("_upto") - F.col("_in") + F.sum("_n").over(Window.partitionBy(key, _B).orderBy("_v"))
    placed = values.join(buckets, [key, _B]).withColumn("_place", place)
    middle = [F.min(F.when(F.col("_place") >= F.col(p), F.col("_v"))) for p in ("_low", "_high")]
    return placed.groupBy(key).agg(((middle[0] + middle[1]) / 2).alias("median"))
