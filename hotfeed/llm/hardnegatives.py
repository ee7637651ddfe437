"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Every anchor visits all rows twice, in blocks: first for its positives, the
nearest rows of its own label, then, now that their scores are known, for the
rows of other labels just below each.  A block sends on only what can still be
among the first.  The pairs are shuffled and sorted by anchor, descending
score and id.  An iterator then goes through them once: a positive opens a
window at its score, and the negatives that follow fall into the open
windows, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotfeed.llm import vectors
from hotfeed.llm.common import stored

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
MINED_ARROW = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                         ("positive_score", pa.int64()), ("negative_score", pa.int64())])


def highest(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The k of ``rows`` with the highest scores, ties to those that come first."""
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
        rows = rows[scores[rows] >= least]
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, block_rows: int = 8192) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``embeddings`` has vec_id, embedding and label.  Components count as
    floor(scale * x), scores are inner products, ties go to the smaller
    vec_id.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; a positive's negatives are the first
    ``negatives`` rows of other labels that score at most as high as it, and
    at least ``percent`` % of that.  Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    Rows with a null label take no part, nor do those that
    :func:`hotfeed.llm.vectors.usable` leaves out.  A positive without such
    negatives, as all with a score below 0 are, has no rows.
    """
    v = stored(vectors.usable(embeddings.where("label IS NOT NULL"), "label"), "labelled-vectors")
    anchors = v.where(is_anchor)

    def index(members, matrix):
        return members.column("vec_id").to_numpy(), members.column("label").to_numpy(), vectors.quantised(matrix, scale)

    def scored(block, asking, matrix):
        """(place among those asking, its id and label, scores of the block's rows)."""
        ids, labels = asking.column("vec_id").to_numpy(), asking.column("label").to_numpy()
        for at in range(0, len(ids), 256):
            scores = vectors.inner_products(vectors.quantised(matrix[at:at + 256], scale), block[2])
            yield from zip(range(at, len(ids)), ids[at:at + 256], labels[at:at + 256], scores)

    def own_label(block, asking, matrix):
        ids, labels, _ = block
        found = []
        for _, anchor, label, scores in scored(block, asking, matrix):
            rows = highest(np.flatnonzero((labels == label) & (ids != anchor)), scores, positives)
            found.append((anchor, ids[rows], scores[rows]))
        return vectors.joined(found)

    def other_labels(block, asking, matrix):
        ids, labels, _ = block
        limits, found = asking.column("limits").to_pylist(), []
        for at, anchor, label, scores in scored(block, asking, matrix):
            others = np.flatnonzero((labels != label) & (100 * scores >= percent * min(limits[at])) & (scores <= max(limits[at])))
            rows = np.unique(np.concatenate([
                highest(others[(scores[others] <= p) & (100 * scores[others] >= percent * p)], scores, negatives) for p in limits[at]]))
            found.append((anchor, ids[rows], scores[rows]))
        return vectors.joined(found)

    pair = "anchor_id long, vec_id long, score long"
    near = stored(vectors.best(vectors.visit(v, anchors, index, own_label, pair, block_rows), positives, "anchor_id").drop("rank"), "positives")
    limits = near.groupBy("anchor_id").agg(F.collect_set("score").alias("limits"))
    asking = anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    below = vectors.visit(v, asking, index, other_labels, pair, block_rows)
    pairs = near.withColumn("negative", F.lit(False)).unionByName(below.withColumn("negative", F.lit(True)))

    def windows(batches):
        anchor, opened = None, []  # opened: positive, its score, negatives found
        for batch in batches:
            out = []
            for a, i, score, negative in zip(*(c.to_pylist() for c in batch.columns)):
                if a != anchor:
                    anchor, opened = a, []
                if not negative:
                    opened.append([i, score, 0])
                    continue
                for w in opened:
                    if w[2] < negatives and percent * w[1] <= 100 * score:
                        w[2] += 1
                        out.append((a, w[0], w[2], i, w[1], score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), MINED_ARROW)], schema=MINED_ARROW)

    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id") \
                .select("anchor_id", "vec_id", "score", "negative").mapInArrow(windows, MINED)
