from hypothesis import given, settings
from hypothesis import strategies as st

import pymodel
from hotfeed.functions import normalize as N


def test_hot_count_vectors(spark):
    cases = {None: 0, "": 0, "爆": 0, "１２３": 0, "1,234,567": 1234567, "12.5万": 125, "剧集 456789": 456789,
             "12:30 登顶": 1230, "-42": 42, "007": 7, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": 0, "9" * 25: 0, "热 123": 123, "123 热度": 123}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.h for r in df.select("t", N.clean_hot_count("t").alias("h")).collect()}
    assert got == cases


def test_record_id_vectors(spark):
    cases = [(None, 0, "c2588434"), ("", 0, "46d"), ("Aa", 1, "1efcae"), ("BB", 1, "1efcae"),
             ("😀 love", 3, "b246ccbf"), ("x", -1, "37158f"), ("很好", 1, "2cbd0623"), ("糟糕", 2, "3a9802c5")]
    df = spark.createDataFrame([(t, r) for t, r, _ in cases], "title string, rank int")
    out = df.select("title", "rank", N.record_id("title", "rank").alias("a"),
                    N.record_id_fold("title", "rank").alias("b")).collect()
    want = {(t, r): i for t, r, i in cases}
    for row in out:
        assert row.a == want[(row.title, row.rank)]
        assert row.b == row.a


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)),
                          st.integers(min_value=-2**31, max_value=2**31 - 1)), min_size=1, max_size=30))
def test_record_id_matches_plain_python(spark, pairs):
    pairs = [(t.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if t else t, r) for t, r in pairs]
    df = spark.createDataFrame(pairs, "title string, rank int")
    for row in df.select("title", "rank", N.record_id("title", "rank").alias("id")).collect():
        assert row.id == pymodel.record_id(row.title, row.rank)


def test_event_time(spark):
    now = 1796083200000
    cases = {1700000000: 1700000000000, 1700000000000: 1700000000000000, 0: now, -5: now, None: now,
             9223372036854776: now, 9223372036854775: 9223372036854775000}
    df = spark.createDataFrame([(k,) for k in cases], "fc bigint")
    got = {r.fc: r.e for r in df.select("fc", N.resolve_event_time("fc", now).alias("e")).collect()}
    assert got == cases
    fb = {r.fc: r.f for r in df.select("fc", N.clock_fallback("fc").alias("f")).collect()}
    assert fb == {k: v == now for k, v in cases.items()}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789999.,-万热 度爆１２")),
                                             max_size=40)), min_size=1, max_size=30))
def test_hot_count_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", N.clean_hot_count("t").alias("h")).collect():
        assert row.h == pymodel.clean_hot_count(row.t), row.t
