from pyspark.sql import functions as F

from hotfeed.llm import language


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    got = language.document_languages(spark, folder).join(labels, "doc_id").toPandas()
    assert len(got) == labels.count() and got.score.between(0, 1).all()
    test = got[got.held_out & (got.text.str.len() > 20)]
    assert len(test) > 150 and (test.lang_pred == test.lang).mean() >= 0.97


def test_odd_texts(spark):
    # Made up: three scripts, and texts without any letter.
    rows = [(1, "the cat and the hat", "en"), (2, "la casa y el gato", "es"), (3, "кот и шляпа", "ru"), (4, None, "en"), (5, "ein Hut", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.language_prototypes(docs)
    assert list(prototypes) == ["en", "es", "ru"]
    texts = [("THE HAT", "en"), ("el gato", "es"), ("шляпа", "ru"), (None, "und"), ("", "und"), ("12 +-! 34", "und"), ("кот " * 500_000, "ru")]
    df = spark.createDataFrame(texts, "text string, want string").withColumn("lang", F.lit("x"))
    for r in df.select("want", language.language_of("text", prototypes).alias("p")).collect():
        assert r.p.lang == r.want and (r.p.score > 0) == (r.want != "und")
    none = language.language_prototypes(docs.where("false"))
    assert df.select(language.language_of("text", none).alias("p")).select("p.*").distinct().collect() == [("und", 0.0)]
