"""Exact top-k search by integer inner product with a bit-sliced index.

A block of vectors is kept as bitmaps: bit b of attribute d for all rows.  A
query adds the slices weighted by its own bits with carry-save bitmap
arithmetic, which leaves the scores of all rows as bitmaps as well.  The top
rows are selected from the most significant slice downward; the rows still
equal at the last slice are the ties at the boundary, and the smallest ids of
those fill the remaining places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm import vectors
from hotfeed.llm.common import table


def bitmap(rows: np.ndarray) -> np.ndarray:
    """Booleans (..., n) as words (..., ceil(n / 64))."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (rows.ndim - 1) + [(0, -packed.shape[-1] % 8)])).view(np.uint64)


def members(words: np.ndarray, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little")[:n])


class Block:
    """Slices of one block; ``slices[d, b]`` is bit b of attribute d above its minimum."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.low = self.values.min(axis=0)
        above = (self.values - self.low).T
        self.bits = max(1, int(above.max()).bit_length())
        self.slices = np.stack([bitmap((above >> b & 1).astype(bool)) for b in range(self.bits)], axis=1)
        self.all = bitmap(np.ones(len(ids), bool))

    def score_slices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the scores, least significant first, less a constant.

        An attribute with a negative weight is added as its complement, so
        all terms are positive.
        """
        negative = (weights < 0)[:, None, None]
        terms = (self.slices ^ np.where(negative, np.uint64(2**64 - 1), np.uint64(0))) & self.all
        size = np.abs(weights)
        levels = int(size.max()).bit_length() + self.bits
        carried: list[np.ndarray] = []
        out = []
        level = 0
        while level < levels or carried:
            rows = [terms[(size >> (level - b) & 1).astype(bool), b] for b in range(self.bits) if level >= b]
            m, carried = np.concatenate([*rows, *carried]) if rows or carried else terms[:0, 0], []
            while len(m) > 1:
                third = len(m) // 3
                if third:
                    a, b, c = m[:third], m[third:2 * third], m[2 * third:3 * third]
                    half = a ^ b
                    carried.append((a & b) | (half & c))
                    m = np.concatenate([half ^ c, m[3 * third:]])
                else:
                    carried.append((m[:1] & m[1:]))
                    m = m[:1] ^ m[1:]
            out.append(m[0] if len(m) else np.zeros_like(self.all))
            level += 1
        return out

    def top(self, query_id: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own."""
        n = len(self.ids)
        at = np.searchsorted(self.ids, query_id)
        equal = self.all.copy()
        if at < n and self.ids[at] == query_id:
            equal[at >> 6] &= ~np.uint64(1 << (int(at) & 63))
        above = np.zeros_like(equal)
        for s in reversed(self.score_slices(weights)):
            with_bit = above | (equal & s)
            count = int(np.bitwise_count(with_bit).sum())
            if count > k:
                equal = equal & s
            else:
                above, equal = with_bit, equal & ~s
                if count == k:
                    break
        found = members(above, n)
        if len(found) < k:
            found = np.concatenate([found, members(equal, n)[:k - len(found)]])
        return self.ids[found], vectors.inner_products(self.values[found], weights[None])[:, 0]


def top_inner_products(embeddings: DataFrame, is_query, k: int = 10, scale: int = 1024, block_rows: int = 8192) -> DataFrame:
    """The k highest integer inner products of every query row with the other rows.

    Components count as floor(scale * x), however large; a score beyond 64
    bits is an error.  Which rows take part, and what repeated ids mean, is as
    in :func:`hotfeed.llm.vectors.usable`; missing components count as 0.
    Columns: query_id, rank, vec_id, score (long).
    """
    def nearest(block, ids, matrix, k):
        for q, w in zip(ids, vectors.quantised(matrix, scale)):
            yield q, *block.top(int(q), w, k)

    return vectors.search(embeddings, is_query, k, lambda ids, m: Block(ids, vectors.quantised(m, scale)), nearest,
                          block_rows, "long")


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches by integer inner product for every hundredth embedding."""
    return top_inner_products(table(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)
