"""The bucketed series operators equal plain windows, also with one very hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows
from hotfeed.operators.series import series_lag, series_row_number, series_running_max, value_bucket


def data(spark):
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randrange(40)}")
        out.append((key, rnd.randrange(10_000), i, rnd.randrange(-50, 50)))
    out += out[:20]  # repeated rows
    return spark.createDataFrame(out, "k string, t bigint, seq int, v int")


def test_lag_matches_window(spark):
    df = data(spark)
    got = series_lag(df, ["k"], ["t", "seq"], value_bucket("t", 97), ["v", "seq"])
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("seq").over(w).alias("prev_seq"))
    assert rows(got) == rows(want.select(*got.columns))


def test_running_max_matches_window(spark):
    df = data(spark)
    for inclusive in (False, True):
        got = series_running_max(df, ["k"], ["t", "seq"], value_bucket("t", 211), "v", "m", inclusive=inclusive)
        end = 0 if inclusive else -1
        w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, end)
        want = df.select("*", F.max("v").over(w).alias("m"))
        assert rows(got) == rows(want.select(*got.columns))


def test_row_number_matches_window(spark):
    df = data(spark).dropDuplicates()
    got = series_row_number(df, ["k"], ["t", "seq"], value_bucket("t", 50), out="n", total="total")
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select("*", F.row_number().over(w).alias("n"),
                     F.count(F.lit(1)).over(Window.partitionBy("k")).alias("total"))
    assert rows(got) == rows(want.select(*got.columns))
