"""Score texts with a byte model learned from the corpus by context-tree weighting.

A byte is coded as eight binary decisions, most significant bit first, so 255
decisions exist.  Each has a context tree of its own: its node for the last d
bytes counts how often the decision fell on 0 and on 1 after them, for every
d up to a greatest depth.  A node predicts by the Krichevsky-Trofimov estimate
of its counts; the weight of a node against the deeper ones is its share of
the evidence, so all depths are mixed.  Where a context was never seen, the
mixture ends at the longest one that was.  A text ends with a byte that no
text holds, so the probabilities of all texts add up to one.

No process holds the model.  The counts are a table of distinct byte n-grams.
Documents are dealt into blocks, each block asks for the n-grams that occur in
it, and gets back their code lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm.common import stored, table
from hotfeed.llm.language import portions
from hotfeed.llm.nearcopies import hashed_words

END = 255  # ends a text, and stands for what comes before it; UTF-8 never uses it
SHARED = 2  # bytes of context that n-grams weighed in one task share
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = 1 << 61  # keys of words are this and 61 bits of their hash; keys of n-grams are smaller


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weighted(own: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Log evidence of a node and all nodes below it, each half trusted."""
    return np.logaddexp(own, deeper) - np.log(2)


def ngram_keys(texts: list[str], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every byte of the texts and for each text's end, and how many each text has.

    A key holds the ``depth`` bytes before, the latest first, then the byte.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    before = bytes([END]) * depth
    data = LOWER[np.frombuffer(before + b"".join(r + before + before[:1] for r in raw), np.uint8)].astype(np.int64)
    sizes = np.array([len(r) + 1 for r in raw], np.int64)
    n = len(data) - depth
    keys = data[depth:].copy()
    for back in range(1, depth + 1):
        keys |= data[depth - back:depth - back + n] << 8 * (depth + 1 - back)
    scored = np.ones(n, bool)
    ends = np.cumsum(sizes + depth)
    for i in range(depth):
        scored[ends - 1 - i] = False
    return keys[scored], sizes


def ngram_sums(texts: list[str], depth: int, known: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams each text has, and the sum of their values; ``known`` has all their keys in order.

    N-grams are sorted with the number of their text in the bits that a key
    leaves free.  So each distinct one is looked up once, and in order.
    """
    free = 63 - 8 * (depth + 1)
    out = []
    for start in range(0, len(texts), 1 << free):
        keys, sizes = ngram_keys(texts[start:start + (1 << free)], depth)
        owned = keys << free | np.repeat(np.arange(len(sizes)), sizes)
        owned.sort()
        keys = owned >> free
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        each = np.repeat(value[np.searchsorted(known, keys[first])], np.diff(first, append=len(keys)))
        out.append((sizes, np.bincount(owned & (1 << free) - 1, each, len(sizes))))
    return tuple(map(np.concatenate, zip(*out)))


class Decisions:
    """The context trees of the decisions on one bit, for n-grams that share their first context bytes.

    ``nodes`` numbers the nodes of each depth: context bytes, then the bits
    already decided behind a leading 1.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int, depth: int, top: int):
        symbol = keys & 255
        self.chosen = (symbol >> (7 - bit) & 1).astype(bool)
        self.depth, self.top = depth, top
        node = keys ^ symbol | 1 << bit | symbol >> (8 - bit)
        self.nodes, self.zeros, self.ones, self.logs, self.parent = {}, {}, {}, {}, {}
        zeros, ones, deeper = np.where(self.chosen, 0, counts), np.where(self.chosen, counts, 0), None
        for d in range(depth, top - 1, -1):
            self.nodes[d], at = np.unique(node, return_inverse=True)
            add = lambda x: np.bincount(at, x, len(self.nodes[d]))
            self.parent[d + 1] = at
            self.zeros[d], self.ones[d] = zeros, ones = add(zeros), add(ones)
            if deeper is not None:
                self.below = deeper = add(deeper)
            own = log_evidence(zeros, ones)
            self.logs[d] = own, (own if deeper is None else weighted(own, deeper))
            deeper = self.logs[d][1]
            node = self.nodes[d] >> 16 << 8 | self.nodes[d] & 255

    def predict(self, mixed: np.ndarray, rest: np.ndarray, final: np.ndarray) -> np.ndarray:
        """Probability of the decision taken in each n-gram.

        Given for the nodes of the least depth: the mixture down to their
        parents, the weight left for them, and the prediction if the mixture
        ends there.
        """
        for d in range(self.top, self.depth + 1):
            n = self.zeros[d] + self.ones[d]
            here = (self.ones[d] + 0.5) / (n + 1)
            final = np.where(n > 0, mixed + rest * here, final)
            own, both = self.logs[d]
            share = np.exp(own - both - np.log(2)) if d < self.depth else 1.0
            mixed, rest = mixed + rest * share * here, rest * (1 - share)
            down = self.parent[d + 1]
            mixed, rest, final = mixed[down], rest[down], final[down]
        return np.where(self.chosen, final, 1 - final)


def code_lengths(counts: DataFrame, depth: int, part_keys: int = 500_000) -> DataFrame:
    """Log10 probability of the last byte of each n-gram: key, value.

    ``counts`` has key and n, how often training texts hold the n-gram; each
    key once.  N-grams that share their latest two context bytes are weighed
    in one task.  What lies above, one node per latest byte and decision
    (65,280 at most) and the roots, is added up first and sent to all tasks.
    """
    parts = max(1, -(-counts.count() // part_keys))
    dealt = counts.withColumn("part", F.pmod(F.xxhash64(F.shiftright("key", 8 * (depth + 1 - SHARED))), F.lit(parts)))

    def upper(group: pa.Table) -> pa.Table:
        keys, n = (group.column(c).to_numpy() for c in ("key", "n"))
        out = []
        for bit in range(8):
            t = Decisions(keys, n, bit, depth, SHARED)
            node, at = np.unique(t.nodes[SHARED] >> 16 << 8 | t.nodes[SHARED] & 255, return_inverse=True)
            out.append([node, *(np.bincount(at, x, len(node)) for x in (t.zeros[SHARED], t.ones[SHARED], t.logs[SHARED][1]))])
        return pa.table(dict(zip(("node", "zeros", "ones", "deeper"), map(np.concatenate, zip(*out)))))

    sums = dealt.groupBy("part").applyInArrow(upper, "node long, zeros double, ones double, deeper double")
    sums = sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "deeper"))).toPandas()
    nodes, above = upper_mixtures(*(sums[c].to_numpy() for c in ("node", "zeros", "ones", "deeper")))

    def measure(group: pa.Table) -> pa.Table:
        keys, n = (group.column(c).to_numpy() for c in ("key", "n"))
        total = np.zeros(len(keys))
        for bit in range(8):
            t = Decisions(keys, n, bit, depth, SHARED)
            at = np.searchsorted(nodes, t.nodes[SHARED] >> 16 << 8 | t.nodes[SHARED] & 255)
            total += np.log10(t.predict(*above[:, at]))
        return pa.table({"key": keys, "value": total})

    return dealt.groupBy("part").applyInArrow(measure, "key long, value double")


def upper_mixtures(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one context byte, in order, and for each what :meth:`Decisions.predict` takes for the nodes below it."""
    order = np.argsort(node)
    node, zeros, ones, deeper = node[order], zeros[order], ones[order], deeper[order]
    own = log_evidence(zeros, ones)
    both = weighted(own, deeper)
    _, at = np.unique(node & 255, return_inverse=True)  # the roots
    mixed, rest, final = 0.0, 1.0, 0.5
    for z, o, e, b, down in ((np.bincount(at, zeros), np.bincount(at, ones), None, np.bincount(at, both), at),
                             (zeros, ones, own, both, slice(None))):
        if e is None:
            e = log_evidence(z, o)
            b = weighted(e, b)
        here, share = (o + 0.5) / (z + o + 1), np.exp(e - b - np.log(2))
        final = np.where(z + o > 0, mixed + rest * here, final)
        mixed, rest, final = (x[down] for x in (mixed + rest * share * here, rest * (1 - share), final))
    return node, np.stack([mixed, rest, final])


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word of the texts, and how many each text has."""
    words, cuts = hashed_words(texts)
    return (words >> np.uint64(3)).astype(np.int64) | WORD, np.diff(cuts)


def merged_runs(runs: list[tuple[np.ndarray, np.ndarray]], most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs of doubled keys and their counts, put together one range of keys after the other.

    A range holds about ``most`` entries, so a block is never sorted whole.
    Both forms of a key, 2k and 2k + 1, are in the same range.
    """
    every = 256
    marks = np.sort(np.concatenate([keys[::every] for keys, _ in runs]))
    edges = np.unique(marks[most // every::most // every] & ~1)
    cuts = [[0, *np.searchsorted(keys, edges), len(keys)] for keys, _ in runs]
    for i in range(len(edges) + 1):
        yield tuple(np.concatenate([run[k][c[i]:c[i + 1]] for run, c in zip(runs, cuts)]) for k in (0, 1))


SCORES = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "n_bytes long, score double")
SCORES_ARROW = pa.schema([("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("n_bytes", pa.int64()), ("score", pa.float64())])


def score_texts(docs: DataFrame, learn: Column | str, depth: int = 5, block_bytes: int = 24 << 20) -> DataFrame:
    """Log10 probabilities of whole texts under the byte model and under word frequencies.

    ``docs`` has doc_id and text; the model and the frequencies are learned
    from the rows where ``learn`` is true.  A-Z count as a-z.  Columns:
    doc_id, learned, n_tokens (words between white space, and an end), n_known
    (tokens that training texts hold), train_tokens, base_score (tokens by
    their frequency, one added to each count), n_bytes (with the end), score
    (of the byte model; -score / n_bytes is the code length per byte).

    A null text counts as empty and has only its end.  Repeated rows are
    learned from and returned as often as they occur.  Without training texts
    every bit has probability one half.
    """
    d = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    size = d.agg(F.sum(F.octet_length("text") + 1).alias("n")).first()["n"] or 1
    blocks = d.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "doc_id", F.octet_length("text")), F.lit(-(-size // block_bytes))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct keys of a block, and how often its training texts hold each."""
        group = pa.Table.from_batches(batches)
        block = group.column("block")[0].as_py()
        texts, learned = group.column("text").to_pylist(), group.column("learned").to_numpy()
        found = []
        for p in portions(texts, 1 << 20):
            for keys, sizes in (ngram_keys(texts[p], depth), word_keys(texts[p])):
                twice = np.sort(keys << 1 | np.repeat(learned[p], sizes))
                first = np.flatnonzero(np.diff(twice, prepend=-1))
                found.append((twice[first], np.diff(first, append=len(twice)).astype(np.int32)))
        for twice, n in merged_runs(found):
            keys, at = np.unique(twice >> 1, return_inverse=True)
            n = np.bincount(at, n * (twice & 1), len(keys)).astype(np.int64)
            yield pa.record_batch({"block": np.full(len(keys), block), "key": keys, "n": n})

    asked = stored(blocks.groupBy("block").applyInArrow(ask, "block long, key long, n long"), "ngrams")
    counts = stored(asked.groupBy("key").agg(F.sum("n").alias("n")), "ngram-counts")
    ends, words = d.where("learned").count(), counts.where(F.col("key") >= WORD)
    known = words.where("n > 0").agg(F.count("n").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    tokens, distinct = known["all"] + ends, known["distinct"] + (ends > 0)
    lengths = code_lengths(counts.where(F.col("key") < WORD), depth)
    values = asked.drop("n").join(lengths.unionByName(words.select("key", F.col("n").cast("double").alias("value"))), "key")
    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        texts = group.column("text").to_pylist()
        order = np.argsort(answers.column("key").to_numpy())
        keys, value = answers.column("key").to_numpy()[order], answers.column("value").to_numpy()[order]
        base = lambda c: np.log10((c + 1) / (tokens + distinct + 1))
        out = []
        for p in portions(texts, 1 << 20):
            w, many = word_keys(texts[p])
            owner = np.repeat(np.arange(len(many)), many)
            words, at = np.unique(w, return_inverse=True)
            counts = value[np.searchsorted(keys, words)][at]
            add = lambda x: np.bincount(owner, x, len(many))
            out.append((many + 1, add(counts > 0).astype(np.int64) + (ends > 0), add(base(counts)) + base(ends),
                        *ngram_sums(texts[p], depth, keys, value)))
        n_tokens, n_known, base_score, sizes, scores = (np.concatenate(x) for x in zip(*out))
        return pa.table([group.column("doc_id"), group.column("learned"), n_tokens, n_known, np.full(len(texts), tokens),
                         base_score, sizes, scores], schema=SCORES_ARROW)

    return blocks.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model of six sevenths of them, chosen by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(table(spark, folder, "documents", "doc_id", "text"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")
