import random
import re

import numpy as np
import pytest

from hotfeed.llm import nearcopies


def brute(rows, words, percent=80):
    """doc_id -> (set size, smallest linked doc_id), comparing all pairs of full sets."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.fixture(scope="module")
def texts():
    # Made up: copies of three texts with more and more words changed, exact copies, and odd texts.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    out = []
    for base in range(3):
        words = [word() for _ in range(200)]
        for i in range(150):
            copy = list(words)
            for _ in range(i // 6):
                copy[rng.randrange(200)] = word()
            out.append(" ".join(copy))
    out += [out[3], out[3].upper(), out[3].replace(" ", "\n\t ")] + [" ".join(word() for _ in range(80)) for _ in range(60)]
    out += ["", None, " \n", "one", "ONE", "one two", "é É", "é É", "É é", "a b " * 30_000, "b a " * 30_000]
    ids = rng.sample(range(10_000), len(out))
    return list(zip(ids, out))


@pytest.mark.parametrize("words, most_shingles", [(2, 4_000_000), (5, 4_000_000), (2, 9_000)])
def test_equals_brute_force(spark, texts, words, most_shingles):
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS node", "3 AS component")
    assert found(nearcopies.near_duplicates(df, words, most_shingles=most_shingles)) == brute(texts, words)


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert found(nearcopies.document_near_duplicates(spark, sf001)) == brute(rows, 2)


def test_unrelated_texts_with_one_notice(spark):
    # Made up: 3,000 unrelated texts that end with the same 60 words, and a near copy of every hundredth.
    rng = np.random.default_rng(6)
    notice, texts = " ".join(f"n{i}" for i in range(60)), [rng.integers(0, 10**6, 40) for _ in range(3000)]
    for i in range(0, 3000, 100):
        copy = texts[i].copy()
        copy[3] = -1
        texts.append(copy)
    rows = [(i, " ".join(map(str, t.tolist())) + " " + notice) for i, t in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in nearcopies.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert got == {i: i if i < 3000 else (i - 3000) * 100 for i in range(3030)}


def test_very_long_texts(spark):
    # Made up: 24 unrelated texts of 600,000 words, and 8 copies with every fiftieth word changed.
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 10_000, 600_000) for _ in range(24)]
    for i in range(8):
        copy = texts[i].copy()
        copy[::50] = rng.integers(0, 10_000, len(copy[::50]))
        texts.append(copy)
    df = spark.createDataFrame([(i, " ".join(map(str, t.tolist()))) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in nearcopies.near_duplicates(df, 2).collect()}
    assert got == {i: i if i < 24 else i - 24 for i in range(32)}


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c"), (3, None)]
    got = nearcopies.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 3)]
    assert nearcopies.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
