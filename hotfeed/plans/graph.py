"""The English token co-occurrence graph of the feed's titles.

Nodes are the distinct English tokens of valid titles; two different tokens
are joined when they occur in the same title.  Both algorithms iterate with
DataFrame joins and aggregations and checkpoint each round's state to the
session's checkpoint folder, so the lineage stays short and a lost executor
costs one round, not the whole run.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.functions.text import english_tokens
from hotfeed.operators.components import connected_components
from hotfeed.plans.core import valid_records
from hotfeed.session import checkpoint_root

def title_token_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sets of distinct tokens, one row per set (``toks``)."""
    v = valid_records(spark, folder).where(F.col("title").isNotNull())
    return v.select(F.array_sort(F.array_distinct(english_tokens("title"))).alias("toks")) \
            .where(F.size("toks") > 0).distinct()


def token_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the token graph.

    Each title links its tokens to its smallest token (a star), which keeps
    the same connectivity as linking every pair without emitting all pairs.
    Columns: token, component (the smallest token of the component in
    code-point order), size.
    """
    checkpoint_root(spark)
    sets = title_token_sets(spark, folder).checkpoint()
    star = sets.select(F.col("toks")[0].alias("hub"), F.explode("toks").alias("token"))
    linked = connected_components(star).withColumnRenamed("node", "token")
    labels = star.select("token").distinct().join(linked, "token", "left") \
                 .select("token", F.coalesce("component", "token").alias("component"))
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, "component").select("token", "component", "size")


def token_pagerank(spark: SparkSession, folder: str, damping: float = 0.85, tol: float = 1e-7,
                   check_every: int = 8) -> DataFrame:
    """PageRank of tokens in the undirected co-occurrence graph.

    rank(v) = (1 - d) / N + d * (sum of rank(u) / deg(u) over neighbours u
    + D / N), with D the total rank of tokens without neighbours.

    Isolated tokens all take the same rank, so at the fixed point
    D = (1 - d) * n0 / (N - d * n0) for n0 isolated tokens.  With D known,
    each round is one join of the edges with the ranks and one aggregation,
    with no global sum; each edge carries 1 / deg(src), computed once.
    Every ``check_every`` rounds the ranks are checkpointed to the shared
    folder and the largest relative change since the last check is
    measured; iteration stops below ``tol`` (the remaining error is far
    below it, since each iteration shrinks the error by at least a factor ``damping``).
    """
    sets = title_token_sets(spark, folder)
    pairs = sets.select(F.explode("toks").alias("src"), "toks") \
                .select("src", F.explode("toks").alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    checkpoint_root(spark)
    pairs = pairs.checkpoint(eager=True)
    nodes = sets.select(F.explode("toks").alias("token")).distinct()
    deg = pairs.groupBy(F.col("src").alias("token")).agg(F.count(F.lit(1)).alias("deg"))
    counts = nodes.join(deg, "token", "left").agg(F.count(F.lit(1)).alias("n"),
                                                  F.count_if(F.col("deg").isNull()).alias("n0")).first()
    n, n0 = counts["n"], counts["n0"]
    dangling = (1 - damping) * n0 / (n - damping * n0)
    base = (1 - damping) / n + damping * dangling / n
    weighted = pairs.join(deg.withColumnRenamed("token", "src"), "src") \
                    .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint(eager=True)
    ranks = deg.select("token", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    last_checked = None
    for r in itertools.count(1):
        contrib = weighted.join(ranks.withColumnRenamed("token", "src"), "src")
        ranks_next = contrib.groupBy(F.col("dst").alias("token")).agg(
            (base + damping * F.sum(F.col("rank") * F.col("w"))).alias("rank"))
        if r % check_every:
            ranks = ranks_next
            continue
        ranks_next = ranks_next.checkpoint(eager=True)
        change = None
        if last_checked is not None:
            change = ranks_next.join(last_checked.select("token", F.col("rank").alias("old")), "token") \
                .select(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = last_checked = ranks_next
        if change is not None and change < tol:
            break
    isolated = nodes.join(deg, "token", "left_anti").select("token", F.lit(base).alias("rank"))
    return ranks.select("token", "rank").unionByName(isolated)
