"""Time bucketing that does not depend on the session time zone.

Reports place records by their UTC calendar day, hour or minute.  These
helpers compute the buckets from epoch microseconds, so the answer is the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotfeed.functions.text import col_of

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a whole multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / MICROS_PER_DAY).cast("int"))


LAST_DAY = 2_932_896  # 9999-12-31, in days since 1970-01-01


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, or null after the year 9999."""
    day = F.floor(col_of(ms) / 86_400_000)
    return F.date_from_unix_date(F.when(day <= LAST_DAY, day).try_cast("int"))
