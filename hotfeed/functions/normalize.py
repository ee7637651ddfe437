"""Popularity, record id and event time of a decoded item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotfeed.functions.text import col_of

# Clock used when a record's first-crawled time is missing or not positive
# and the caller pins none: 2026-12-01 00:00 UTC in epoch milliseconds.
# Pinning the fallback clock makes a re-run or a replayed batch produce the
# same rows; pass ``now_ms=None`` to use the query's current time instead.
DEFAULT_NOW_MS = 1796083200000

_TWO_TO_32 = 4294967296


def clean_hot_count(text: Column | str) -> Column:
    """Popularity text to a non-negative bigint.

    Every character that is not an ASCII digit is deleted and the rest is
    read as a base-10 integer.  Units, signs and separators are not
    interpreted (``12.5万`` gives 125).  Null, no digits, or a value above the
    64-bit range give 0.
    """
    digits = F.regexp_replace(col_of(text), "[^0-9]", "")
    return F.coalesce(_try_bigint(digits), F.lit(0).cast("bigint"))


def _try_bigint(c: Column) -> Column:
    return F.when(c != F.lit(""), c).try_cast("bigint")


def record_key_text(title: Column | str, rank: Column | str) -> Column:
    """``title#rank``, a null title written as the four letters null."""
    return F.concat(F.coalesce(col_of(title), F.lit("null")), F.lit("#"), col_of(rank).cast("string"))


def record_id(title: Column | str, rank: Column | str) -> Column:
    """Lowercase unsigned hex of the 32-bit string hash of ``title#rank``.

    The hash is h = 31 * h + unit over the UTF-16 code units, modulo 2**32,
    which is exactly ``java.lang.String.hashCode``; Spark calls it through
    ``reflect`` so the work stays in the JVM.  ``reflect`` is treated as
    non-deterministic by the optimizer: project the id into a column before
    filtering or joining on it.
    """
    h = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"),
                        record_key_text(title, rank)).cast("bigint")
    return F.lower(F.hex(F.pmod(h, F.lit(_TWO_TO_32))))


def record_id_fold(title: Column | str, rank: Column | str) -> Column:
    """The same id as :func:`record_id` from a deterministic fold.

    It walks the UTF-16 code units with ``aggregate``; it is an order of
    magnitude slower than :func:`record_id` but deterministic, so it can
    appear in join conditions.
    """
    s = record_key_text(title, rank)
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit(".{4}"), 0)
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_TO_32)))
    return F.lower(F.hex(folded))


def now_millis(now_ms: int | Column | None) -> Column:
    """The fallback clock: a pinned value, a column, or (None) the query's current time."""
    if isinstance(now_ms, Column):
        return now_ms
    if now_ms is None:
        return F.unix_millis(F.current_timestamp())
    return F.lit(int(now_ms)).cast("bigint")


def resolve_event_time(first_crawled: Column | str, now_ms: int | Column | None = DEFAULT_NOW_MS) -> Column:
    """First-crawled epoch seconds to milliseconds, or the clock.

    Zero, negative and missing values take ``now_ms``; so does a product
    beyond the 64-bit range.  Units are not detected: a value already in
    milliseconds is multiplied again.
    """
    fc = col_of(first_crawled).cast("bigint")
    return F.coalesce(F.when(fc > 0, F.try_multiply(fc, F.lit(1000).cast("bigint"))), now_millis(now_ms))


def clock_fallback(first_crawled: Column | str) -> Column:
    """True when :func:`resolve_event_time` takes the clock for this value."""
    fc = col_of(first_crawled).cast("bigint")
    return F.coalesce(fc <= 0, F.lit(True)) | F.try_multiply(fc, F.lit(1000).cast("bigint")).isNull()
