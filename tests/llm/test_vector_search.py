import numpy as np
import pytest
from pyspark.sql import functions as F

from hotfeed.llm import bitsliced, hardnegatives, onebit

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, queries, k, measure):
    """(query, rank) -> (vec_id, score) over all pairs."""
    out = {}
    for q, x in rows.items():
        if queries(q):
            scored = sorted((-measure(x, y), i) for i, y in rows.items() if i != q)[:k]
            out |= {(q, r): (i, -s) for r, (s, i) in enumerate(scored, 1)}
    return out


def integer(x, y):
    return int(np.floor(1024 * x).astype(int) @ np.floor(1024 * y).astype(int))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    m = rng.standard_normal((900, 24)).astype(np.float32) / 5
    m[100:400] = m[100]  # a vector that many ids share
    m[7] = 0
    return {int(i): v.astype(float) for i, v in enumerate(m)}


@pytest.fixture(scope="module")
def frame(spark, rows):
    odd = [(9001, None), (9002, []), (9003, [None] * 24), (9004, [float("nan")] * 24), (9005, [float("inf")] * 24)]
    again = [(i, rows[i].tolist()) for i in (0, 5, 10)]
    data = [(i, v.tolist()) for i, v in rows.items()] + odd + again
    return spark.createDataFrame(data, SCHEMA).withColumn("slot", F.lit("x"))


def found(df):
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in df.collect()}


def test_bit_sliced_search_equals_brute_force(frame, rows):
    got = bitsliced.top_inner_products(frame, F.col("vec_id") % 10 == 0, block_rows=170)
    assert found(got) == brute(rows, lambda i: i % 10 == 0, 10, integer)


def test_few_rows_give_all_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, -2.0]), (1, [3.0]), (2, [0.5, 1.0])], SCHEMA)
    assert found(bitsliced.top_inner_products(df, F.col("vec_id") == 0)) == {(0, 1): (1, 3 * 1024 ** 2), (0, 2): (2, -3 * 512 * 1024)}
    assert [(r.vec_id, r.score) for r in onebit.nearest_inner_products(df, F.col("vec_id") == 0).collect()] == [(1, 3.0), (2, -1.5)]


def test_large_components_are_exact(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [150000.0, 0.0]), (2, [200000.0, 5.0]), (3, [2.0**40, 1.0]), (4, [-1e9, 0.25])], "vec_id long, embedding array<double>")
    want = {(0, r): (i, x * 2**20) for r, (i, x) in enumerate([(3, 2**40), (2, 200000), (1, 150000), (4, -10**9)], 1)}
    assert found(bitsliced.top_inner_products(df, F.col("vec_id") == 0)) == want
    far = df.unionByName(spark.createDataFrame([(5, [0.0, 1e25])], df.schema))
    assert found(bitsliced.top_inner_products(far, F.col("vec_id") == 0)) == {k: v for k, v in want.items() if k[1] < 4} | {(0, 4): (5, 0), (0, 5): want[0, 4]}


def mined(rows, anchors, scale=256):
    """Hard negatives by going through all rows of each anchor."""
    q = {i: [int(np.floor(scale * float(x))) for x in v] for i, v, _ in rows}
    label, out = {i: c for i, _, c in rows}, set()
    for a in filter(anchors, q):
        order = sorted((-sum(x * y for x, y in zip(q[a], q[i])), i) for i in q if i != a)
        for s, p in [x for x in order if label[x[1]] == label[a]][:5]:
            fits = [(t, i) for t, i in order if label[i] != label[a] and 80 * -s <= 100 * -t <= 100 * -s]
            out |= {(a, p, r, i, -s, -t) for r, (t, i) in enumerate(fits[:5], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, rows):
    data = [(i, v.tolist(), i * i % 4) for i, v in rows.items()] + [(2000, [1e12] * 24, 0), (2001, [1e-3] * 3, 1)]
    odd = [(9001, None, 1), (9002, [0.5], None), (9003, [None] * 24, 1), (9004, [float("nan")] * 24, 1)]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label long").selectExpr("*", "1 AS score", "2 AS slot")
    got = hardnegatives.hard_negatives(df.drop("slot"), F.col("vec_id") % 10 == 0, block_rows=170).collect()
    want = mined(data, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 500
    assert hardnegatives.hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert bitsliced.top_inner_products(empty, F.col("vec_id") == 0).collect() == []
    assert onebit.nearest_inner_products(empty, F.col("vec_id") == 0).collect() == []


def test_one_bit_codes_find_the_nearest(frame, rows):
    got = found(onebit.nearest_inner_products(frame, F.col("vec_id") % 10 == 0, block_rows=300))
    rows = {i: v for i, v in rows.items() if v.any()}
    want = brute(rows, lambda i: i % 10 == 0, 20, lambda x, y: float((x * y).sum()))
    assert got.keys() == want.keys()
    pairs = lambda d: {(q, i) for (q, _), (i, _) in d.items()}
    assert len(pairs(got) & pairs(want)) >= 0.97 * len(want)
    assert all(abs(s - float((rows[q] * rows[i]).sum())) < 1e-12 for (q, _), (i, s) in got.items())


def test_recall_on_embeddings(spark, sf001):
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    want = brute(rows, lambda i: i % 20 == 0, 20, lambda x, y: float((x * y).sum()))
    got = found(onebit.nearest_embeddings(spark, sf001))
    assert len({(q, i) for (q, _), (i, _) in got.items()} & {(q, i) for (q, _), (i, _) in want.items()}) >= 0.95 * len(want)
    assert found(bitsliced.top_embeddings(spark, sf001)) == brute(rows, lambda i: i % 100 == 0, 10, integer)
