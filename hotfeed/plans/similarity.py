"""Near-duplicate titles by character 3-gram Jaccard similarity.

Candidates come from MinHash signatures split into bands (locality-sensitive
hashing): two titles become a candidate pair when all rows of at least one
band agree.  With ``bands`` bands of ``rows`` rows, a pair of similarity s is
found with probability 1 - (1 - s**rows)**bands (0.988 at s = 0.8 with the
defaults), while dissimilar pairs rarely share a band.  Every candidate is
then verified with its exact Jaccard similarity, so reported pairs are
exact; only recall is probabilistic.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.plans.core import valid_items_job
from hotfeed.session import checkpoint_root


def shingles(title: str = "title", n: int = 3):
    """Distinct substrings of ``n`` consecutive code points (case as given)."""
    t = F.col(title)
    starts = F.sequence(F.lit(1), F.length(t) - n + 1)
    return F.when(F.length(t) >= n, F.array_distinct(F.transform(starts, lambda i: F.substring(t, i, n)))) \
            .otherwise(F.array().cast("array<string>"))


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def similar_pairs(titles: DataFrame, threshold: float = 0.8, bands: int = 24, rows: int = 8,
                  seed: int = 1) -> DataFrame:
    """Pairs (title_a < title_b) of distinct titles with shingle Jaccard >= threshold.

    Signatures come from Spark ML's MinHash over the hashed shingle set
    (``bands * rows`` hash functions, computed in the JVM); each band of
    ``rows`` values is hashed into a bucket, and titles sharing a bucket in
    any band are candidates.  Candidates are verified on the exact shingle
    sets, so a rare feature-hash collision cannot create a false pair.
    """
    t = titles.select("title").where(F.col("title").isNotNull()).distinct() \
              .withColumn("sh", shingles("title")).where(F.size("sh") > 0)
    tf = HashingTF(inputCol="sh", outputCol="features", numFeatures=1 << 22, binary=True)
    mh = MinHashLSH(inputCol="features", outputCol="mh", numHashTables=bands * rows, seed=seed)
    vec = tf.transform(t)
    signed = mh.fit(vec).transform(vec).select(
        "title", "sh", F.transform("mh", lambda v: vector_to_array(v)[0]).alias("sig"))
    # The signed titles feed the banding and both sides of the verification;
    # a checkpoint in the shared folder computes them once.
    checkpoint_root(titles.sparkSession)
    signed = signed.checkpoint(eager=True)
    banded = signed.select("title", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a = banded.select("band", "bucket", F.col("title").alias("title_a"))
    b = banded.select("band", "bucket", F.col("title").alias("title_b"))
    cand = a.join(b, ["band", "bucket"]).where(F.col("title_a") < F.col("title_b")) \
            .select("title_a", "title_b").distinct()
    sa = signed.select(F.col("title").alias("title_a"), F.col("sh").alias("sa"))
    sb = signed.select(F.col("title").alias("title_b"), F.col("sh").alias("sb"))
    scored = cand.join(sa, "title_a").join(sb, "title_b").select(
        "title_a", "title_b", jaccard(F.col("sa"), F.col("sb")).cast("double").alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold)


def near_duplicate_titles(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of near-identical distinct feed titles with their exact 3-gram Jaccard."""
    return similar_pairs(valid_items_job(spark, folder), threshold)
