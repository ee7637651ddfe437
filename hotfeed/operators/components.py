"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfeed.session import checkpoint_root


def _stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = edges.select(F.col("a").alias("v"), F.lit(1).alias("child"), F.lit(0).alias("hub")) \
                .unionByName(edges.select(F.col("b").alias("v"), F.lit(0).alias("child"), F.lit(1).alias("hub")))
    roles = ends.groupBy("v").agg(F.sum("child").alias("child"), F.max("hub").alias("hub"))
    return roles.where("child > 1 OR (child = 1 AND hub = 1)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: node, component (its smallest node).

    ``edges`` has two columns of one orderable type; order, repeats and loops
    do not matter, and rows with a null are ignored.  Large-star and
    small-star steps alternate until every component is a star around its
    smallest node, which takes a number of rounds that grows with the
    logarithm of the graph's diameter, not with the diameter.  Each round is
    checkpointed to the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    x, y = edges.columns
    e = edges.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    while not _stars(e):
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")) \
            .unionByName(e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
