"""Approximate nearest neighbours with randomly rotated one-bit codes.

Every vector is rotated by one random orthogonal matrix and kept as the signs
of its components, packed into words, with two correction scalars: its norm
and the cosine between the rotated vector and its sign vector.  From these a
query estimates all inner products with a few popcounts, each with an error
bound.  Rows whose upper bound reaches the k-th best lower bound are reranked
on the original vectors.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm import vectors
from hotfeed.llm.common import table

PLANES = 4  # bits of a query component


@functools.lru_cache(maxsize=4)
def rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def words(bits: np.ndarray) -> np.ndarray:
    """Booleans (..., 64 * w) as words (..., w)."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(np.uint64)


class Codes:
    """One block: codes, correction scalars and the original vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, seed: int):
        self.ids, self.matrix, self.seed = ids, matrix, seed
        self.dims = -(-matrix.shape[1] // 64) * 64
        turned = np.pad(matrix, ((0, 0), (0, self.dims - matrix.shape[1]))) @ rotation(self.dims, seed)
        self.codes = words(turned > 0)
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int32)
        norm = np.sqrt((turned ** 2).sum(axis=1))
        cosine = np.maximum(np.abs(turned).sum(axis=1) / (norm * np.sqrt(self.dims)), 1e-6)
        self.scale = (norm / cosine).astype(np.float32)
        self.error = (norm * np.sqrt(np.maximum(1 - cosine ** 2, 0) / cosine ** 2 / (self.dims - 1))).astype(np.float32)

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products and standard errors, both (queries, rows)."""
        q = np.pad(queries, ((0, 0), (0, self.dims - queries.shape[1]))) @ rotation(self.dims, self.seed)
        low = q.min(axis=1, keepdims=True)
        step = np.maximum((q.max(axis=1, keepdims=True) - low) / (2 ** PLANES - 1), 1e-300)
        level = np.rint((q - low) / step).astype(np.uint8)
        weighed = np.zeros((len(q), len(self.ids)), np.int32)
        for b in range(PLANES):
            plane = words(level >> b & 1)
            for w in range(plane.shape[1]):
                weighed += np.bitwise_count(self.codes[None, :, w] & plane[:, None, w]).astype(np.int32) << b
        total = q.sum(axis=1, keepdims=True)
        dot = (2 * (low * self.ones + step * weighed) - total) / np.sqrt(self.dims)
        size = np.sqrt((q ** 2).sum(axis=1, keepdims=True))
        return (dot * self.scale).astype(np.float32), (size * self.error).astype(np.float32)


def nearest_inner_products(embeddings: DataFrame, is_query, k: int = 20, bound: float = 2.5, block_rows: int = 16384,
                           seed: int = 7) -> DataFrame:
    """The k rows with the largest inner product for every query row, found by one-bit codes.

    ``bound`` is the half-width of the error bounds in standard errors: a
    larger one reranks more rows and finds more of the true neighbours.
    Scores are inner products of the original vectors in double precision.
    Zero vectors take no part; for the rest see
    :func:`hotfeed.llm.vectors.usable`.
    Columns: query_id, rank, vec_id, score (double).
    """
    def nearest(block, ids, matrix, k):
        for at in range(0, len(ids), 64):
            some, queries = ids[at:at + 64], matrix[at:at + 64]
            guess, error = block.estimates(queries)
            own = some[:, None] == block.ids[None, :]
            low = np.where(own, -np.inf, guess - bound * error)
            high = np.where(own, -np.inf, guess + bound * error)
            cut = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(some), -np.finfo(np.float32).max)
            for q, x, h, c in zip(some, queries, high, np.maximum(cut, -np.finfo(np.float32).max)):
                rows = np.flatnonzero(h >= c)
                scores = (block.matrix[rows] * x).sum(axis=1)  # equal vectors get equal sums, wherever they stand
                best = np.lexsort((block.ids[rows], -scores))[:k]
                yield q, block.ids[rows[best]], scores[best]

    vectors_ = embeddings.where(F.exists("embedding", lambda x: x != 0))
    return vectors.search(vectors_, is_query, k, lambda ids, m: Codes(ids, m, seed), nearest, block_rows, "double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest embeddings by inner product for every twentieth embedding."""
    return nearest_inner_products(table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
