import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hotfeed.llm import packing
from hotfeed.llm.common import tokenizer_file

# Made up: texts with odd white space, marks, cases and scripts.
TEXTS = ["", None, "That it's 3rd-rate, isn't IT?!", "ΣΟΦΟΣ Σ", "a\x1cb\x01c", "<|endoftext|> x <|startoftext|>", "été été",
         "日本語のテキスト 123 ٣", "İstanbul  ſs  x", "​zero‍width 👩‍👩‍👧", "word " * 30_000, "x" * 5000, "'s 'LL don't'", "\n\n\t"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def check(rows, texts, tokenizer, capacity):
    """Pieces are the tokenizer's ids, cut only where needed, and fill sequences without gaps or overlaps."""
    t = Tokenizer.from_file(tokenizer)
    want, got, places = Counter(), Counter(), defaultdict(list)
    for i, text in texts:
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, start in enumerate(range(0, len(ids), capacity)):
            cut = ids[start:start + capacity]
            want[i, k, start, len(cut), zlib.crc32(cut.tobytes())] += 1
    for r in rows:
        got[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        places[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for p in places.values():
        p.sort()
        assert [a for a, _ in p] == [0, *np.cumsum([n for _, n in p])[:-1]]
        assert sum(n for _, n in p) <= capacity
    return len(places), -(-sum(r.length for r in rows) // capacity)


def test_ids_and_places(spark, tokenizer):
    texts = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS part", "3 AS nth")
    check(packing.packed_documents(df, tokenizer, 64).collect(), texts, tokenizer, 64)


def test_documents_table(spark, sf001, tokenizer):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    used, least = check(packing.packed_corpus(spark, sf001).collect(), texts, tokenizer, 2048)
    assert used <= 1.01 * least


def test_no_documents(spark, tokenizer):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_sweeps_pack_like_single_documents(spark, tmp_path):
    """Hardly more sequences than best fit that takes documents one by one, longest first; one length may prevail."""
    random.seed(5)
    for capacity, low, high, n in ((7, 1, 7, 200), (300, 1, 300, 3000), (2048, 1, 5, 5000), (2048, 400, 1500, 2000)):
        lengths = [random.randint(low, high) for _ in range(n)] + [(low + high) // 3 + 1] * (n // 2)
        gaps: list[int] = []
        for size in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= size]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else capacity) - size)
        path = f"{tmp_path}/{capacity}-{low}"
        spark.createDataFrame([*enumerate(lengths)], "row long, length long").selectExpr("*", "row AS doc_id").write.parquet(path)
        places = defaultdict(list)
        for r in packing.pack(spark.read.parquet(path), capacity).collect():
            assert r.length == lengths[r.doc_id]
            places[r.sequence_id].append((r.offset, r.length))
        assert sum(map(len, places.values())) == len(lengths)
        for p in places.values():
            p.sort()
            assert [x for x, _ in p] == [0, *np.cumsum([k for _, k in p])[:-1]] and sum(k for _, k in p) <= capacity
        assert len(places) <= 1.01 * len(gaps) + 1


def test_sequences_hold_the_ids(spark, tokenizer):
    df = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    (row,) = packing.sequences(packing.packed_documents(df, tokenizer, 64, keep_ids=True)).collect()
    t = Tokenizer.from_file(tokenizer)
    assert np.frombuffer(row.ids, "<u4").tolist() == [*t.encode("one two three").ids, 0, *t.encode("four").ids, 0]
