"""Pack tokenized documents into training sequences of bounded length.

Bulk-synchronous best fit.  In each sweep, documents and the gaps of open
sequences are sorted together by size across the cluster, and every document,
longest first, takes its successor: the smallest gap that holds it and that no
longer document has taken.  The gaps shrink, and the sweep repeats with what
is left and with the next shorter documents.  When no gap holds any of them, new
sequences are opened.

The successors follow from ranks alone.  Read from the largest size down, a
gap adds one to a level and a document takes one away; a document's
gap is the last one before it that rose to the level it falls from.  So matching
needs one sort and one shuffle by level, however many documents share a length.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.llm.common import stored, table, tokenizer_file
from hotfeed.llm.wordpieces import word_encoder

CAPACITY = 2048
BAND = 4  # a sweep takes documents down to this fraction of the longest one's length
PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token ids of every document (doc_id, text) plus ``end_id``, cut where longer than ``capacity``.

    Null text is empty, and repeated rows are cut as often.  Columns: doc_id,
    piece, start, length, ids_crc32 and optionally ids (binary, little-endian uint32).
    """
    schema = PIECE.append(pa.field("ids", pa.binary())) if keep_ids else PIECE

    def cut(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            at = 0
            while at < batch.num_rows:  # about a million characters at a time
                end, size = at, 0
                while end < batch.num_rows and size < 1 << 20:
                    size += len(batch.column(1)[end].as_py() or "") + 100
                    end += 1
                doc_ids = batch.column(0)[at:end].to_pylist()
                texts = [t or "" for t in batch.column(1)[at:end].to_pylist()]
                rows = []
                for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        data = ids[start:start + capacity].tobytes()
                        rows.append((doc_id, k, start, len(data) // 4, zlib.crc32(data), data)[:len(schema)])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                at = end

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def levels(batches):
    """Number the level of each row of a sorted part, as if the part began at level 0."""
    part, level = TaskContext.get().partitionId(), 0
    for batch in batches:
        document = batch.column("document").to_numpy(zero_copy_only=False)
        after = level + np.cumsum(np.where(document, -1, 1))
        level = int(after[-1]) if len(after) else level
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(after), part, np.int32)), pa.array(after + document)],
                                         names=["size", "document", "id", "part", "level"])


def sweep(documents: DataFrame, gaps: DataFrame, longest: int, most: int) -> DataFrame:
    """Give each document (row, length) the smallest free gap (sequence_id, free) that holds it, longest first.

    A gap with room for several documents of length ``longest`` counts as so
    many gaps, up to ``most``.  Columns: row, length, sequence_id (null where no gap was left).
    """
    many = F.greatest(F.lit(1), F.least(F.floor(F.col("free") / longest), F.lit(most))).cast("int")
    sizes = F.transform(F.sequence(F.lit(1), many), lambda k: F.when(k < many, longest).otherwise(F.col("free") - (many - 1) * longest).cast("long"))
    items = documents.select(F.col("length").alias("size"), F.lit(True).alias("document"), F.col("row").alias("id")).union(
        gaps.select(F.explode(sizes), F.lit(False), "sequence_id"))
    order = [F.desc("size"), F.asc("document"), F.asc("id")]
    ranked = stored(items.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        levels, "size long, document boolean, id long, part int, level long"), "ranked")
    ends = {r["part"]: r["n"] for r in ranked.groupBy("part").agg(F.sum(F.when(F.col("document"), -1).otherwise(1)).alias("n")).collect()}
    begins = np.cumsum([0, *(ends.get(p, 0) for p in range(max(ends)))]).tolist()  # one number for each task
    at = Window.partitionBy("level").orderBy(*order)  # a level is crossed at most twice for each size
    before = F.when(~F.lag("document").over(at), F.lag("id").over(at))
    matched = ranked.withColumn("level", F.col("level") + F.get(F.lit(begins), F.col("part"))).withColumn("sequence_id", before)
    return stored(matched.where("document").select(F.col("id").alias("row"), F.col("size").alias("length"), "sequence_id"), "matched")


def histogram(df: DataFrame, size: str) -> dict[int, int]:
    """How many rows have each size; sizes are at most the capacity."""
    return {r[size]: r["n"] for r in df.groupBy(size).agg(F.count(F.lit(1)).alias("n")).collect()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have length (1 to capacity) and row, a unique number.

    ``pieces`` is read in every sweep, so it should be a stored table.  Their
    number grows with the logarithm of ``capacity``, not with the pieces.
    """
    waiting = histogram(pieces, "length")  # documents that no sweep has taken up yet
    waiting.pop(capacity, 0)
    documents = pieces.select("row", "length")
    placed = [documents.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("row"))]  # full ones stand alone
    gaps = pieces.sparkSession.range(0).select(F.col("id").alias("sequence_id"), F.lit(capacity).cast("long").alias("free"))
    left, free, opened, top = {}, {}, 0, capacity
    rest = documents.limit(0)
    while waiting or left:
        longest = max([*waiting, *left])
        alone = longest > capacity // 2  # no two of these fit together
        above = capacity // 2 if alone else longest // BAND
        now = {n: waiting.pop(n) for n in [*waiting] if n > above}
        taken = rest.union(documents.where((F.col("length") > above) & (F.col("length") < top)))
        top = min(top, above + 1)
        count = sum(now.values()) + sum(left.values())
        least = min([*now, *left])
        fitting = sum(n for size, n in free.items() if size >= least)
        if not fitting:
            fitting = count if alone else -(-sum(size * n for part in (now, left) for size, n in part.items()) // capacity)
            gaps = gaps.union(pieces.sparkSession.range(opened, opened + fitting).select("id", F.lit(capacity).cast("long")))
            opened += fitting
        matched = sweep(taken, gaps.where(F.col("free") >= least), longest, -(-count // fitting))
        found, rest = matched.where("sequence_id IS NOT NULL"), matched.where("sequence_id IS NULL").select("row", "length")
        placed.append(found)
        left = histogram(rest, "length")
        if waiting or left:
            gaps = stored(gaps.union(found.select("sequence_id", -F.col("length"))).groupBy("sequence_id").agg(F.sum("free").alias("free"))
                          .where(F.col("free") >= min([*waiting, *left])), "gaps")
            free = histogram(gaps, "free")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row")
    places = functools.reduce(DataFrame.unionByName, placed).select(
        "row", "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset"))
    return pieces.join(places, "row").select(*[c for c in pieces.columns if c != "row"], "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents: one row per piece with its sequence and offset.

    Repeated rows are packed as often as they occur; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids).withColumn("row", F.monotonically_increasing_id())
    return pack(stored(pieces, "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """Join pieces that kept their ids into one row per sequence: sequence_id, length, ids, doc_ids, offsets."""
    p = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias("p"))
    return p.select("sequence_id", F.aggregate(F.col("p")["length"], F.lit(0).cast("long"), lambda a, b: a + b).alias("length"),
                    F.unhex(F.array_join(F.transform("p", lambda x: F.hex(x["ids"])), "")).alias("ids"),
                    F.col("p")["doc_id"].alias("doc_ids"), F.col("p")["offset"].alias("offsets"))


def packed_corpus(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_documents(table(spark, folder, "documents", "doc_id", "text"),
                            tokenizer_file("word_bpe_49k.json", tokenizer_folder))
