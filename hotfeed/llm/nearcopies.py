"""Near-duplicate documents with an LSH forest over MinHash signatures.

1. Each document becomes its set of distinct word shingles and a MinHash
   signature of it.  Documents with equal sets form one class at once.
2. The signatures are sorted in several orders (trees), each starting with
   other values.  In a tree, documents that share at least the first
   ``DEPTH`` values form a region; each is paired with its neighbours, which
   share the longest prefixes, and with the first document of the region at
   several depths, so that a crowded region is searched at the depth where it
   thins out.  The number of pairs grows with the documents, not with the
   square of a region.
3. Pairs whose signatures agree loosely join documents into groups.
4. Within each group the full sets are compared, so every link is exact.

Two documents of similarity 0.8 share no region with probability
(1 - 0.8**4)**20 = 0.00003.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm.common import stored, table
from hotfeed.llm.language import portions
from hotfeed.operators.components import connected_components

TREES, DEPTH, DEEPEST = 20, 4, 8
VALUES = TREES * DEPTH
BESIDE = 3  # neighbours before a document that it is paired with
LOOSE = 0.5  # estimated similarity that joins a group

rng = np.random.default_rng(2026)
LETTER = rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LETTER[65:91] = LETTER[97:123]  # A-Z count as a-z
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PLACE, WORD, COUNT = (rng.integers(1, 2**63, 3, np.uint64) * np.uint64(2) + np.uint64(1))
TURN = rng.integers(1, 2**31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
FLIP = rng.integers(0, 2**32, VALUES, np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def hashed_words(texts: list[str], between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in a row, and where each text's begin and end.

    ``between`` marks the bytes that separate words.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    inside = np.flatnonzero(~between[data])
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    size = np.diff(first, append=len(inside))
    powers = np.multiply.accumulate(np.full(int(size.max()), PLACE))
    letters = LETTER[data[inside]] * powers[np.arange(len(inside)) - np.repeat(first, size)]
    word = mixed(np.add.reduceat(letters, first) + size.astype(np.uint64))
    return word, np.searchsorted(inside[first], np.cumsum([0, *(len(r) + 1 for r in raw)]))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text.

    Words are separated by white space of ASCII; a text with fewer than
    ``words`` words is one shingle, one without words has none.
    """
    word, cuts = hashed_words(texts)
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        k = min(words, b - a)
        s = np.full(max(0, b - a - k + 1) if k else 0, np.uint64(k) * COUNT)
        for j in range(k):
            s = s * WORD + word[a + j:b - k + 1 + j]
        out.append(np.unique(mixed(s)))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (uint32) of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    low = (flat >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((low ^ f) * t, starts) for t, f in zip(TURN, FLIP)], axis=1)


SKETCH = "doc_id long, n long, set_a long, set_b long, signature binary, bits binary"
SKETCH_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                          ("signature", pa.binary()), ("bits", pa.binary())])


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, a 128-bit fingerprint of the set and the signature of each document."""
    def sketch(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for p in portions(texts):
                sets = shingle_sets(texts[p], words)
                full = [i for i, s in enumerate(sets) if len(s)]
                a, b = (np.array([s.sum(dtype=np.uint64) if f else mixed(s * COUNT).sum(dtype=np.uint64) for s in sets], np.uint64) for f in (1, 0))
                keys, bits = [None] * len(sets), [None] * len(sets)
                if full:
                    # The values of a large set are all small: without mixing, their high bits would be 0 in every long text.
                    values = mixed(signatures([sets[i] for i in full]).astype(np.uint64))
                    high = (values >> np.uint64(48)).astype(">u2")
                    high = np.concatenate([high, high[:, :DEEPEST - DEPTH]], axis=1)  # the last tree goes on with the first values
                    for i, k, low in zip(full, high, np.packbits(values >> np.uint64(7) & np.uint64(1), axis=1)):
                        keys[i], bits[i] = k.tobytes(), low.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(ids[p], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                                                  pa.array(keys, pa.binary()), pa.array(bits, pa.binary())], schema=SKETCH_ARROW)

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def neighbours(classes: DataFrame) -> DataFrame:
    """Pairs (x, y) of documents that stand close in some tree and whose signatures agree loosely."""
    tree = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.cast("byte").alias("tree"), F.substring("signature", t * (2 * DEPTH) + 1, F.lit(2 * DEEPEST)).alias("key"))))
    rows = classes.select("doc_id", "bits", tree.alias("t")).select("t.tree", "t.key", "doc_id", "bits")
    schema = pa.schema([("x", pa.int64()), ("y", pa.int64())])

    def walk(batches):
        kept = None  # rows that later ones may pair with: firsts of the open regions and the last few
        for batch in batches:
            n = batch.num_rows
            fixed = lambda name, width: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(n, width)
            here = [batch.column("tree").to_numpy(), fixed("key", 2 * DEEPEST), batch.column("doc_id").to_numpy(), fixed("bits", VALUES // 8)]
            if kept is not None:
                here = [np.concatenate(x) for x in zip(kept, here)]
            trees, keys, ids, bits = here
            n = len(ids)
            same = np.cumprod(keys[1:].view(np.uint16) == keys[:-1].view(np.uint16), axis=1).sum(axis=1) * (trees[1:] == trees[:-1])
            at = np.arange(n)
            firsts = [np.maximum.accumulate(np.where(np.concatenate([[True], same < d]), at, 0)) for d in (DEPTH, (DEPTH + DEEPEST) // 2, DEEPEST)]
            partners = np.stack([*firsts, *(np.maximum(at - back, firsts[0]) for back in range(1, BESIDE + 1))])
            i, j = np.broadcast_to(at, partners.shape)[partners != at], partners[partners != at]
            differ = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1)
            good = 1 - 2 * differ / VALUES >= LOOSE
            pairs = np.unique(np.stack([ids[i[good]], ids[j[good]]], axis=1), axis=0)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)
            last = np.unique([*(f[-1] for f in firsts), *at[-BESIDE:]])
            kept = [x[last] for x in here]

    return rows.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key").mapInArrow(walk, "x long, y long").distinct()


def spans(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices low[0], low[0] + 1, ... (size[0] of them), then those from low[1], and so on."""
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def linked(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links (document, smallest document) of sets that are similar, directly or through others.

    Two sets that share ``percent`` % of their shingles also share one of the
    rarest in each: as many as the set may lack, plus one.  Breadth first, a
    document taken up is compared, by full sets, with those not yet linked
    that hold one of its rarest among theirs.  What many unrelated texts
    share, such as a notice, is not rare and costs nothing.
    """
    order = np.argsort(ids, kind="stable")
    _, flat, count = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rarity = np.empty(len(count), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
    size = np.array([len(sets[i]) for i in order])
    starts, owner = np.cumsum(size) - size, np.repeat(np.arange(len(order)), size)
    flat = rarity[flat]
    flat = flat[np.lexsort((flat, owner))]  # each set from its rarest shingle on
    rare = size - -(-percent * size // 100) + 1
    place = spans(starts, rare)
    place = place[np.argsort(flat[place], kind="stable")]
    holders = owner[place]  # of each shingle that is rare for someone, in order of rarity
    low = np.searchsorted(flat[place], np.arange(len(count)))
    many = np.diff(low, append=len(place))
    marks, free, out = np.zeros(len(count), np.int32), np.ones(len(order), bool), []
    for root in range(len(order)):
        queue = [root] if free[root] else []
        free[root] = False
        while queue:
            u = queue.pop()
            own = flat[starts[u]:starts[u] + size[u]]
            held = own[:rare[u]][many[own[:rare[u]]] > 0]
            at = spans(low[held], many[held])
            open_ = free[holders[at]]
            others = holders[at[open_]]
            # Holders that are linked by now leave the lists.
            many[held] = np.bincount(np.repeat(np.arange(len(held)), many[held])[open_], minlength=len(held))
            holders[spans(low[held], many[held])] = others
            others = np.unique(others)
            others = others[100 * np.minimum(size[others], size[u]) >= percent * np.maximum(size[others], size[u])]
            if len(others):
                marks[own] = 1
                common = np.add.reduceat(marks[flat[spans(starts[others], size[others])]], np.cumsum(size[others]) - size[others])
                marks[own] = 0
                near = others[100 * common >= percent * (size[others] + size[u] - common)]
                free[near] = False
                queue += near.tolist()
                out += [(int(ids[order[v]]), int(ids[order[root]])) for v in near]
    return out


def exact_links(docs: DataFrame, groups: DataFrame, words: int, percent: int, most_shingles: int) -> DataFrame:
    """Links within groups, from the full shingle sets.

    ``groups`` has node, component and n.  A group with more shingles than
    ``most_shingles`` is cut into blocks, and every two blocks are compared
    in a task of their own, so none is too large and no link is lost.
    """
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n") / most_shingles).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = groups.join(parts, "component").withColumn("own", own).select(
        F.col("node").alias("doc_id"), F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(
            F.col("component"), F.least("own", j).alias("i"), F.greatest("own", j).alias("j")))).alias("cell"))
    rows = docs.select("doc_id", "text").join(cells, "doc_id").select("cell.*", "doc_id", "text")
    schema = pa.schema([("x", pa.int64()), ("y", pa.int64())])

    def compare(batches):
        cell, ids, sets = None, [], []

        def done():
            links = linked(ids, sets, percent) if len(ids) > 1 else []
            return [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], schema=schema)] if links else []

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("component", "i", "j"))))
            docs_, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            for p in portions(texts):
                for key, doc, s in zip(keys[p], docs_[p], shingle_sets(texts[p], words)):
                    if key != cell:
                        yield from done()
                        cell, ids, sets = key, [], []
                    if len(s):
                        ids.append(doc)
                        sets.append(s)
        yield from done()

    return rows.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(compare, "x long, y long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, most_shingles: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``docs`` has doc_id and text.  Columns: doc_id, n_shingles, component_id
    (the smallest doc_id that links reach), kept (whether that is the
    document itself).  Null, empty and blank texts have no shingles and no
    links.  Rows that repeat a doc_id are returned as often and share its
    component; a null doc_id takes no part in links.
    """
    sketch = stored(sketches(docs, words), "sketches")
    classes = sketch.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
        F.first("signature").alias("signature"), F.first("bits").alias("bits"))
    classes = stored(classes, "classes")
    groups = connected_components(neighbours(classes))
    groups = groups.join(classes.select(F.col("doc_id").alias("node"), "n").dropDuplicates(["node"]), "node")
    links = connected_components(exact_links(docs, groups, words, percent, most_shingles))
    copies = classes.where("copies > 1").select("set_a", "set_b", F.col("doc_id").alias("same"))
    d = sketch.select("doc_id", "n", "set_a", "set_b").join(copies, ["set_a", "set_b"], "left")
    d = d.withColumn("node", F.when(F.col("n") > 0, F.coalesce("same", "doc_id")).otherwise(F.col("doc_id")))
    d = d.join(links, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return d.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.equal_null("doc_id", "component_id").alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles."""
    return near_duplicates(table(spark, folder, "documents", "doc_id", "text"), words=2)
