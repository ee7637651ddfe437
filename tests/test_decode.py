import pytest
from pyspark.sql import functions as F

import pymodel
from helpers import table
from hotfeed.functions.normalize import clean_hot_count
from hotfeed.operators.decode import decode
from hotfeed.plans import core, results

# Payloads made up for the test, one per decoding rule.
CASES = [
    ('{"rank":1,"title":"很好","url":"http://t","hot_count":100,"first_crawled":1700000000,"source":"crawler-a"}',
     {"rank": 1, "title": "很好", "hot_count": "100", "first_crawled": 1700000000, "source": "crawler-a"}),
    ('{"title":true}', {"rank": 0, "title": "true", "hot_count": None, "first_crawled": 0, "source": None}),
    ('{}', {"rank": 0, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":null}', {"rank": 0, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"Rank":5,"hotCount":"9"}', {"rank": 0, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":1,"rank":2}', {"rank": 2, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":3} trailing', {"rank": 3, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":"3"}', {"rank": 3, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":3.9}', {"rank": 3, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":-7.9}', {"rank": -7, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"rank":""}', {"rank": 0, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
    ('{"first_crawled":"1700000000"}', {"rank": 0, "title": None, "hot_count": None, "first_crawled": 1700000000,
                                        "source": None}),
    ('{"first_crawled":1793480400.7}', {"rank": 0, "title": None, "hot_count": None, "first_crawled": 1793480400,
                                        "source": None}),
    ('{"hot_count":"12.5万","title":"{\\"a\\":1}"}', {"rank": 0, "title": '{"a":1}', "hot_count": "12.5万",
                                                     "first_crawled": 0, "source": None}),
    ('  \n{"rank":4}\n', {"rank": 4, "title": None, "hot_count": None, "first_crawled": 0, "source": None}),
]
REJECTS = [
    (None, "null_value"), ("", "blank"), ("   ", "blank"), ("\t\r\n", "blank"),
    ("{'rank':1}", "not_json"), ('{"rank":NaN}', "not_json"), ('{"rank":1', "not_json"), ("{rank:1}", "not_json"),
    ('{"rank":1 /*c*/}', "not_json"), ("﻿{}", "not_json"),
    ("null", "not_object"), ("[1]", "not_object"), ("42", "not_object"), ('"x"', "not_object"),
    ('{"rank":"abc"}', "bad_field"), ('{"rank":true}', "bad_field"), ('{"rank":3000000000}', "bad_field"),
    ('{"rank":"3.9"}', "bad_field"), ('{"title":{"a":1}}', "bad_field"), ('{"hot_count":[1]}', "bad_field"),
    ('{"source":{}}', "bad_field"), ('{"first_crawled":1e30}', "bad_field"),
]


def _decode_texts(spark, texts):
    rows = [(i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "offset bigint, value binary").withColumn("partition", F.lit(0))
    return {r.offset: r for r in decode(df, keep=("partition", "offset")).collect()}


def test_decoding_rules(spark):
    got = _decode_texts(spark, [c for c, _ in CASES])
    for i, (_, want) in enumerate(CASES):
        r = got[i]
        assert r.is_valid and r.reason is None, CASES[i][0]
        assert {k: r[k] for k in want} == want, CASES[i][0]


def test_reject_reasons(spark):
    got = _decode_texts(spark, [t for t, _ in REJECTS])
    for i, (text, reason) in enumerate(REJECTS):
        r = got[i]
        assert not r.is_valid and r.reason == reason, text
        assert r.rank is None and r.title is None


def test_invalid_utf8_replaced(spark):
    df = spark.createDataFrame([(0, 0, b'{"title":"ab\xff\xfecd"}'), (0, 1, b'{"title":"\xe4\xb8"}')],
                               "partition int, offset bigint, value binary")
    got = {r.offset: r.title for r in decode(df, keep=("partition", "offset")).collect()}
    assert got == {0: "ab��cd", 1: "�"}


def _compare_with_model(spark, folder):
    d = core.decoded_messages(spark, folder).select("partition", "offset", "rank", "title", "hot_count",
                                                     "first_crawled", "source", "is_valid", "reason").collect()
    expected = {}
    for r in table(folder, "topic_messages", ["partition", "offset", "value"]):
        expected.setdefault((r["partition"], r["offset"]), []).append(pymodel.decode(r["value"]))
    assert len(d) == sum(len(v) for v in expected.values())
    for r in d:
        fields = {k: r[k] for k in ("rank", "title", "hot_count", "first_crawled", "source")} if r.is_valid else None
        assert any(f == fields and reason == r.reason for f, reason in expected[(r.partition, r.offset)]), r


def test_whole_topic_matches_model_sf001(spark, sf001):
    _compare_with_model(spark, sf001)


def test_whole_topic_matches_model_odd(spark, odd):
    _compare_with_model(spark, odd)


def test_valid_plus_rejected_is_input(spark, sf001):
    n = spark.read.parquet(f"{sf001}/topic_messages.parquet").count()
    v = core.valid_items_job(spark, sf001).count()
    r = results.rejected_messages_job(spark, sf001).count()
    assert v + r == n and r > 0


def test_one_json_parse_in_plan(spark, sf001):
    plan = core.enrich_items_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Every payload is parsed once; the plain-text readings are for numbers in text fields and for rejected payloads.
    assert plan.count("from_json(StructField(rank,VariantType") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("written, count", [("1.50", 150), ("100.0", 1000), ("1e3", 13), ("1" * 40, 0), ("-12", 12), ("7", 7)])
def test_numbers_in_text_fields_keep_their_spelling(spark, written, count):
    # Made up: the same number in all text fields, beside strings and objects that hold digits and quotes.
    text = f'{{"debug":{{"a":[1,-2.0e1]}},"url":"x \\" 12","rank":3,"title":{written},"hot_count": {written} ,"source":"s 5"}} tail 1'
    df = spark.createDataFrame([(0, 1, text.encode())], "partition int, offset long, value binary")
    r = decode(df).withColumn("count", clean_hot_count(F.col("hot_count"))).first()
    assert (r.rank, r.title, r.hot_count, r.source, r["count"], r.is_valid) == (3, written, written, "s 5", count, True)


def test_repeated_names_inside_a_text_field(spark):
    df = spark.createDataFrame([(0, 1, b'{"title":{"a":1,"a":2}}')], "partition int, offset long, value binary")
    assert decode(df).first().reason == "bad_field"
