"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, folder).  All but the last return
the columns of ``documents``; ``folder`` holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm import language, nearcopies, packing, secrets
from hotfeed.llm.common import stored, table, tokenizer_file

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told (no text, or no letter in it); ``lang`` becomes the predicted language.

    This fills in missing labels and corrects wrong ones.  Where no document
    has a label to learn from, those with a letter stay as they are.
    """
    prototypes = language.language_prototypes(docs.where(F.col("lang") != language.UNDETERMINED))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Behind a generator, the prediction is made once for both the filter and the new label.
    found = docs.select("*", F.explode(F.array(language.language_of("text", prototypes)["lang"])).alias("_language"))
    return found.where(F.col("_language") != language.UNDETERMINED).withColumn("lang", F.col("_language")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = nearcopies.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def with_secrets_redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the values of credentials in texts; n_chars follows the new text."""
    clean = docs.withColumn("text", secrets.without_secrets("text", secrets.learn_formats(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of every document, with their ids and their place in sequences of 2048 tokens."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", with_known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", with_secrets_redacted),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = table(spark, folder, "documents", *COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
