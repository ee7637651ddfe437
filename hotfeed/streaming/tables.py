"""Tables that streaming jobs write: versioned snapshots keyed by batch id.

``foreachBatch`` is at-least-once: after a failure the last batch can run
again.  Each batch therefore writes a snapshot named by its batch id,
computed only from the snapshot of an earlier batch and the batch's own
rows, so a replay overwrites the same snapshot with the same rows.  A
snapshot is complete once Spark has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hotfeed.sources import fs

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    def __init__(self, path: str):
        self.path = path

    def _versions(self, spark: SparkSession) -> list[int]:
        out = []
        for name in fs.list_names(spark, self.path):
            m = _VERSION.match(name)
            if m and fs.exists(spark, fs.join(self.path, name, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return fs.join(self.path, f"v={version:012d}")

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self._versions(spark) if before is None or v < before]
        if not vs:
            return None
        return spark.read.parquet(self.version_path(vs[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))


_BATCH = re.compile(r"^batch=(\d+)$")


class DeltaLogTable:
    """A keyed table kept as per-batch deltas plus periodic snapshots.

    Each micro-batch writes only its own reduced rows (with their arrival
    sequences) to ``deltas/batch=<id>``; every ``compact_every`` batches the
    latest snapshot and the deltas after it are merged into a new snapshot.
    The current table is the latest snapshot merged with the deltas after
    it.  Because the merge orders rows by their arrival sequences, not by
    batch, deltas can be merged in any grouping, and a replayed batch
    rewrites the same delta.  Writes cost the batch's size, not the table's.
    """

    def __init__(self, path: str, merge, compact_every: int = 32):
        self.path = path
        self.merge = merge
        self.compact_every = compact_every
        self.snapshots = VersionedTable(fs.join(path, "snapshots"))
        self.deltas_path = fs.join(path, "deltas")

    def _deltas(self, spark: SparkSession) -> list[int]:
        out = []
        for name in fs.list_names(spark, self.deltas_path):
            m = _BATCH.match(name)
            if m and fs.exists(spark, fs.join(self.deltas_path, name, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def _delta_path(self, batch_id: int) -> str:
        return fs.join(self.deltas_path, f"batch={batch_id:012d}")

    def state(self, spark: SparkSession, upto: int | None = None,
              snapshot_before: int | None = None) -> DataFrame | None:
        """The merged table as of batch ``upto`` (default: every written batch).

        ``snapshot_before`` limits the snapshot used to those of earlier
        batches, so a compaction never reads the snapshot it rewrites.
        """
        versions = [v for v in self.snapshots._versions(spark)
                    if (upto is None or v <= upto) and (snapshot_before is None or v < snapshot_before)]
        snap = versions[-1] if versions else -1
        parts = [spark.read.parquet(self._delta_path(b)) for b in self._deltas(spark)
                 if b > snap and (upto is None or b <= upto)]
        if snap >= 0:
            parts.insert(0, spark.read.parquet(self.snapshots.version_path(snap)))
        if not parts:
            return None
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return self.merge(union)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._delta_path(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            merged = self.state(rows.sparkSession, upto=batch_id, snapshot_before=batch_id)
            self.snapshots.write(merged, batch_id)
