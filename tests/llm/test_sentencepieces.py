import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from hotfeed.llm import sentencepieces
from hotfeed.llm.common import tokenizer_file

# Made up: texts with runs of spaces, other scripts, missing characters and no space at all.
TEXTS = ["", None, " ", "  two  spaces ", "tab\tline\n\n\nend", "日本語 текст ελληνικά", "👩‍👩‍👧 \x00\x01 ḁ̈", "a" * 3000, "token" * 2000, "ab" * 50_000,
         "https://example.com/a_b?c=d&e=%20", "    return x  # comment"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_ids_equal_the_library(spark, model, sf001):
    docs = [*enumerate(TEXTS), *((100 + r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect())]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS ids")
    result = sentencepieces.encoded(df, model)
    sp = SentencePieceProcessor(model_file=model)
    texts = dict(docs)
    for r in result.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == sp.encode(texts[r.doc_id] or "") and r.restored
    back = {r.doc_id: r.text for r in sentencepieces.decoded(result, model).collect()}
    assert back == {i: t or "" for i, t in docs}


def test_documents_have_their_ids(spark, model, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    sp = SentencePieceProcessor(model_file=model)
    for r in sentencepieces.encoded_documents(spark, sf0001).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == sp.encode(texts.pop(r.doc_id))
    assert not texts


def test_stream_without_words(model):
    """The window is cut and ids are given out in the middle of endless text, with the same result."""
    m, sp = sentencepieces.PieceModel(model), SentencePieceProcessor(model_file=model)
    rng = random.Random(8)
    text = "".join(rng.choices(["th", "er", "ing", "a", "on", "x", "tion", "é"], k=4000))
    taken = 0

    def stream():
        nonlocal taken
        for c in sentencepieces.SPACE + text:
            taken += 1
            yield c

    pieces = m.search(stream())
    first = next(pieces)
    assert taken < 10 * m.longest
    assert [first, *pieces] == [p for p in sp.encode(text, out_type=str)]


def test_no_documents(spark, model):
    assert sentencepieces.encoded(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
