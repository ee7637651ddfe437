"""Pairs of names that have most of their places in common, such as topics listed in the same hours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 1024  # names compared at once with as many others
CELLS = 16 << 20  # largest table of names by places


def overlapping(members: DataFrame, min_shared: int, min_percent: int, block: int = 50_000) -> DataFrame:
    """Pairs of names with at least so many places in common, and so many percent of the places of either.

    ``members`` has name and place (a whole number), each pair once.  Columns:
    name_x, name_y (in no particular order), shared, jaccard.

    Names that share enough places share one of their rarest: a place is rare
    if few names have it.  Each name goes only to as many of its rarest places
    as it can miss, plus one, and takes all its places along.  So pairs are
    compared in full where they meet, and only those that overlap leave the
    task.  A pair that meets at several places counts at the rarest.  Places
    with more than ``block`` names are compared in blocks.  No pair is lost.
    """
    crowd = members.groupBy("place").agg(F.count(F.lit(1)).alias("names"))
    sets = members.join(crowd, "place").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("names", "place"))).alias("places"))
    size = F.size("places")
    needed = F.greatest(F.lit(min_shared), F.ceil(size * min_percent / 100))  # places that any partner shares
    # One number for each place, the rarest first.
    order = F.transform("places", lambda p: F.shiftleft(p["names"], 33) + p["place"])
    rare = sets.where(size >= min_shared).select("name", size.alias("size"), order.alias("places"), F.explode(
        F.slice("places", F.lit(1), (size - needed + 1).cast("int"))).alias("at"))
    blocks = F.ceil(F.col("at.names") / block)
    rare = rare.select("name", "size", "places", (F.shiftleft("at.names", 33) + F.col("at.place")).alias("at"),
                       F.pmod(F.xxhash64("name"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    met = rare.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, first, second = (k.as_py() for k in key)
        group = pa.Table.from_batches(batches).sort_by([("block", "ascending"), ("size", "ascending")])
        names, size = group.column("name").combine_chunks(), group.column("size").to_numpy().astype(np.int64)
        places, at = np.unique(group.column("places").combine_chunks().flatten().to_numpy(), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(size)])
        rarer = np.searchsorted(places, here)
        step = max(1, min(TILE, CELLS // len(places)))

        def table(rows: slice) -> np.ndarray:
            found = np.zeros((rows.stop - rows.start, len(places)), np.float32)
            found[np.repeat(np.arange(len(found)), size[rows]), at[starts[rows.start]:starts[rows.stop]]] = 1
            return found

        tiles = lambda start, stop: [slice(i, min(i + step, stop)) for i in range(start, stop, step)]
        cut = int(np.searchsorted(group.column("block").to_numpy(), second)) if first < second else len(size)
        for left in tiles(0, cut):
            a = table(left)
            for right in tiles(left.start if first == second else cut, len(size)):
                if size[right.start] * min_percent > size[left.stop - 1] * 100:
                    break
                if size[right.stop - 1] * 100 < size[left.start] * min_percent:
                    continue
                b = table(right)
                shared = a[:, rarer:] @ b[:, rarer:].T
                both_sizes = np.add.outer(size[left].astype(np.float32), size[right].astype(np.float32))
                near = shared >= np.maximum(min_shared, both_sizes * np.float32(min_percent / (100 + min_percent)) - np.float32(0.5))
                if not near.any():
                    continue
                near &= a[:, :rarer] @ b[:, :rarer].T == 0
                x, y = np.nonzero(near)
                both, x, y = shared[x, y].astype(np.int64), x + left.start, y + right.start
                either = size[x] + size[y] - both
                kept = (both * 100 >= either * min_percent) & ((x < y) | (first < second))
                x, y, both, either = x[kept], y[kept], both[kept], either[kept]
                yield pa.record_batch([names.take(pa.array(x)), names.take(pa.array(y)), pa.array(both), pa.array(both / either)],
                                      names=["name_x", "name_y", "shared", "jaccard"])

    return met.groupBy("at", "first", "second").applyInArrow(compare, "name_x string, name_y string, shared long, jaccard double")
