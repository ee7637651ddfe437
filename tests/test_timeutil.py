import datetime as dt

from pyspark.sql import functions as F

from hotfeed.functions.timeutil import utc_day, utc_day_of_millis, utc_floor


def hour_of_day(col):
    """UTC hour of a timestamp, computed from epoch seconds."""
    return F.floor((F.unix_seconds(col) % 86400) / 3600).cast("int")


def test_buckets_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1793579619123,), (1793487600000,), (0,)], "ms bigint") \
              .selectExpr("ms", "timestamp_millis(ms) AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = df.select("ms", utc_day("ts").alias("d"), utc_day_of_millis("ms").alias("dm"),
                            hour_of_day(utc_floor("ts", 3600)).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in shifted:
        want = dt.datetime.fromtimestamp(r.ms / 1000, dt.timezone.utc)
        assert r.d == want.date() == r.dm
        assert r.h == want.hour
