import zlib

import corpus_pipeline


def test_stages_on_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    schema, counts = docs.schema.simpleString(), [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.schema.simpleString() == schema
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert docs.where("text RLIKE '(?i)token = .[0-9a-f]{40}'").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == counts[3]


def test_documents_without_language_labels(spark):
    rows = [(1, "plain words"), (2, "слова"), (3, "12 + 3"), (4, ""), (5, None)]
    for label in ("null", "'und'"):
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", f"CAST({label} AS string) AS lang")
        assert sorted(r.doc_id for r in corpus_pipeline.with_known_language(spark, docs, "").collect()) == [1, 2]


def test_language_labels_are_corrected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").where("length(text) > 200")
    true = {r.doc_id: r.lang for r in docs.collect()}
    wrong = docs.selectExpr("doc_id", "text", "CASE doc_id % 10 WHEN 0 THEN NULL WHEN 1 THEN 'fr' ELSE lang END AS lang")
    got = {r.doc_id: r.lang for r in corpus_pipeline.with_known_language(spark, wrong, "").collect()}
    assert got.keys() == true.keys() and sum(got[i] == true[i] for i in true) >= 0.99 * len(true)


def test_run(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001).collect()
    assert len(got) > 100
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in got)
