"""Searching a set of query vectors against all vectors.

All vectors are dealt evenly into blocks of bounded size, one to a task, and
every query visits every block.  The work per visit is large compared with
the bytes moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotfeed.llm.common import stored


def usable(vectors: DataFrame, *also: str) -> DataFrame:
    """Rows (vec_id, embedding array<double>, further columns) that can take part in a search.

    Null or empty vectors and those with null or non-finite components do
    not; of rows repeating a vec_id, the smallest vector stands for all.
    """
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *also)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad) \
            .groupBy("vec_id").agg(F.min(F.struct("embedding", *also)).alias("v")).select("vec_id", "v.*")


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = flat
    return out


def quantised(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) as integers; Python's own, of any size, where 62 bits are too few."""
    floors = np.floor(values * scale)
    return floors.astype(np.int64) if np.abs(floors).max(initial=0) < 2.0**62 else np.array([[int(x) for x in r] for r in floors], object)


def inner_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: int64 while they stay below 2**53, Python's integers beyond."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(weights).max(initial=0)) * max(1, rows.shape[1]) < 2.0**53:
        return (rows.astype(np.float64) @ weights.T.astype(np.float64)).astype(np.int64)
    return rows.astype(object) @ weights.T.astype(object)


def visit(vectors: DataFrame, queries: DataFrame, index, answer, schema: str, block_rows: int) -> DataFrame:
    """Let every query visit every block of vectors.

    Both have vec_id and embedding, and may have more columns.
    ``index(members, matrix)`` prepares a block once from an Arrow table of
    its rows; ``answer(block, asking, matrix)`` returns columns for some
    queries, given as an Arrow batch, or None.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(1)).alias("width")).first()
    n, width = max(1, -(-size["n"] // block_rows)), size["width"]
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = vectors.withColumn("slot", slot).withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn("asks", F.lit(True)), allowMissingColumns=True)
    dealt = rows.repartitionById(n, "slot").sortWithinPartitions("asks", "vec_id").drop("slot")
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        members, block = [], None
        for batch in batches:
            cut = int(np.searchsorted(batch.column("asks").to_numpy(zero_copy_only=False), True))
            if cut:
                members.append(batch.slice(0, cut))
            if cut < batch.num_rows and members:
                if block is None:
                    table = pa.Table.from_batches(members)
                    block = index(table, matrix(table.column("embedding"), width))
                asking = batch.slice(cut)
                found = answer(block, asking, matrix(asking.column("embedding"), width))
                if found is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=names)

    return dealt.mapInArrow(run, schema)


def joined(found: list[tuple]) -> list[np.ndarray] | None:
    """Answers (query_id, vec_ids, scores) of several queries as three columns."""
    if not found:
        return None
    return [np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64),
            np.concatenate([ids for _, ids, _ in found]).astype(np.int64), np.concatenate([s for _, _, s in found])]


def best(found: DataFrame, k: int, key: str = "query_id") -> DataFrame:
    """The k highest scores of each query, with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query, k: int, index, nearest, block_rows: int, score_type: str) -> DataFrame:
    """The ``k`` best other vectors for each query: query_id, rank, vec_id, score.

    ``index(ids, matrix)`` prepares a block once, ``nearest(block, ids,
    matrix, k)`` yields (query_id, vec_ids, scores) with the block's best
    rows for each query.
    """
    v = stored(usable(vectors), "vectors")
    found = visit(v, v.where(is_query), lambda t, m: index(t.column("vec_id").to_numpy(), m),
                  lambda block, asking, m: joined([*nearest(block, asking.column("vec_id").to_numpy(), m, k)]),
                  f"query_id long, vec_id long, score {score_type}", block_rows)
    return best(found, k).select("query_id", "rank", "vec_id", "score")
