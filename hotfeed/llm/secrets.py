"""Find credentials in texts: fixed patterns, and formats learned from what the patterns find.

Three patterns give base spans: values assigned to a telling name (assign),
access key ids (access) and long hexadecimal runs (hex).  Their values are
labelled examples of credential formats.  From each label's examples a
probabilistic automaton is inferred: the examples form a prefix tree, and
states whose continuations agree within a Hoeffding bound are merged.  Every
other token that is long enough, and every part of it between delimiters, is
then scored by its likelihood under each automaton; one that is as likely as
the examples, and less likely as ordinary text of the corpus, is a span of kind
``learned``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.llm.common import table

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
SHORTEST = 20  # of the tokens that an access or hex match lies in
DELIMITERS = "=/."  # may stand beside a credential, or in it
IN_TOKEN = np.array([bool(re.match(r"[A-Za-z0-9+/_.=-]", chr(b))) and b < 128 for b in range(256)])
SPAN = "array<struct<kind:string,start:int,end:int,value:int>>"


def has_long_token(text: str, least: int = SHORTEST) -> bool:
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    return bool((np.diff(np.flatnonzero(~IN_TOKEN[data])) > least).any())


def base_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every pattern match that is long enough."""
    spans = []
    low = text.lower()
    if any(n in low for n in NAMES):
        spans += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if has_long_token(text):  # as all matches of the other two patterns are, or lie in, long tokens
        for t in TOKEN.finditer(text):
            for kind, pattern, least in (("access", ACCESS, 20), ("hex", HEX, 24)):
                spans += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text, *t.span()) if m.end() - m.start() >= least]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class Automaton:
    """A probabilistic automaton inferred from example strings by state merging."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.shortest, self.longest = min(map(len, examples)), max(map(len, examples))
        self.total, self.ends, self.next = [0], [0], [{}]  # next: symbol -> [count, state]
        for s in examples:
            at = 0
            for c in s:
                self.total[at] += 1
                step = self.next[at].setdefault(c, [0, len(self.total)])
                if step[1] == len(self.total):
                    self.total.append(0)
                    self.ends.append(0)
                    self.next.append({})
                step[0] += 1
                at = step[1]
            self.total[at] += 1
            self.ends[at] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        kept, waiting = [0], deque((0, c) for c in sorted(self.next[0]))
        while waiting:  # breadth first: (kept state, symbol) leads to a state not judged yet
            state, c = waiting.popleft()
            new = self.next[state][c][1]
            if new in kept:
                continue
            same = next((k for k in kept if self.alike(k, new)), None)
            if same is None:
                kept.append(new)
                waiting.extend((new, x) for x in sorted(self.next[new]))
            else:
                self.next[state][c][1] = same
                self.fold(same, new)
                waiting.extend((k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x][1] not in kept and (k, x) not in waiting)

    def alike(self, a: int, b: int) -> bool:
        """Whether two states end and continue with probabilities that agree, and so do the states behind them."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.total[a], self.total[b]
            if not n or not m:
                continue
            gap = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if gap >= 1:  # too few examples to tell anything apart from here on
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > gap:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(c), self.next[b].get(c)
                if abs((x[0] if x else 0) / n - (y[0] if y else 0) / m) > gap:
                    return False
                if x and y:
                    pairs.append((x[1], y[1]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the counts of ``state``, the root of a tree, to ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            for c, (n, target) in self.next[b].items():
                if c in self.next[a]:
                    self.next[a][c][0] += n
                    pairs.append((self.next[a][c][1], target))
                else:
                    self.next[a][c] = [n, target]

    def likelihood(self, s: str) -> float:
        """Mean log probability of a symbol of ``s``; a symbol never seen in its place counts 1e-6."""
        at, out = 0, 0.0
        for c in s:
            step = self.next[at].get(c)
            out += math.log(step[0] / self.total[at] if step else 1e-6)
            at = step[1] if step else at
        return out / max(1, len(s))

    def parts(self, token: str, bar: float) -> list[tuple[int, int, int]]:
        """(symbols never seen in their place, start, end) of the parts of ``token`` with a likelihood of at least ``bar``.

        Parts begin and end at delimiters or at the token's ends.  A format
        reaches up to twice the length of its longest example where it begins
        within a token.
        """
        cuts = [i for i, c in enumerate(token) if c in DELIMITERS]
        ends, found = {*cuts, len(token)}, []
        for start in (0, *(i + 1 for i in cuts)):
            stop = min(len(token), start + 2 * self.longest) if start else len(token)
            at, total, unseen = 0, 0.0, 0
            for i in range(start, stop):
                step = self.next[at].get(token[i])
                if step:
                    total += math.log(step[0] / self.total[at])
                    at = step[1]
                else:
                    total += math.log(1e-6)
                    unseen += 1
                if total < bar * (stop - start) - 1e-6:  # no part from here can reach the bar any more
                    break
                if i + 1 in ends and i + 1 - start >= self.shortest and total >= bar * (i + 1 - start) - 1e-9:
                    found.append((unseen, start, i + 1))
        return found


def letter_pairs(docs: DataFrame, shortest: int) -> np.ndarray:
    """Log probability of each ASCII character after each other one, over all texts of ``docs``.

    Tokens of ``shortest`` characters or more are left out: they are what the pairs have to judge.
    """
    def count(batches):
        total = np.zeros(128 * 128, np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                b = np.frombuffer(f" {t or ''} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.int16)
                cuts = np.flatnonzero(~IN_TOKEN[b])
                size = np.diff(cuts)  # of the separator and the token after it
                kept = np.repeat(size <= shortest, size) & (b[:-1] < 128) & (b[1:] < 128)
                total += np.bincount((b[:-1] << 7 | b[1:])[kept], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()  # 16,384 at most
    total = np.full((128, 128), 0.1)
    for r in rows:
        total[r["pair"] >> 7, r["pair"] & 127] += r["n"]
    return np.log(total / total.sum(axis=1, keepdims=True))


class Formats:
    """Learned formats: automata with the likelihood that a token must reach, and a model of ordinary text."""

    def __init__(self, automata: list[tuple[Automaton, float]], pairs: np.ndarray):
        self.automata, self.pairs = automata, pairs
        self.shortest = min(a.shortest for a, _ in automata)
        self.tokens = re.compile(f"[A-Za-z0-9+/_.=-]{{{self.shortest},}}")

    def parts(self, token: str) -> list[tuple[int, int, int]]:
        """Parts of a token in one of the formats, each likelier in it than as ordinary text; the best fit first."""
        found = set()
        for a, bar in self.automata:
            for unseen, start, end in a.parts(token, bar):
                codes = np.frombuffer(token[start:end].encode(), np.uint8)
                if a.likelihood(token[start:end]) * (end - start) > self.pairs[codes[:-1], codes[1:]].sum():
                    found.add((unseen, start, end))
        return sorted(found, key=lambda p: (p[0], p[1] - p[2], p[1]))


def learn_formats(docs: DataFrame, most: int = 600, least: int = 30) -> Formats | None:
    """The credential formats in ``docs``, or None if it shows none.

    Examples come from all documents: up to ``most`` distinct values of each
    kind, chosen by a hash, and no automaton for a kind with fewer than
    ``least``.  Three quarters of the examples train; the likelihood that 95%
    of the others reach becomes the bar.
    """
    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def examples(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": t[v:e]} for k, _, e, v in base_spans(t)] for t in texts.fillna("")])

    found = docs.select(F.explode(examples("text")).alias("x")).select("x.*").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))  # each task sends on its first ones only
    chosen = found.withColumn("place", place).where(F.col("place") <= most).orderBy("kind", "place").collect()
    formats = []
    for kind in KINDS[:3]:
        values = [r["value"] for r in chosen if r["kind"] == kind]
        if len(values) >= least:
            a = Automaton([v for i, v in enumerate(values) if i % 4])
            formats.append((a, float(np.quantile([a.likelihood(v) for v in values[::4]], 0.05))))
    return Formats(formats, letter_pairs(docs, min(a.shortest for a, _ in formats))) if formats else None


def all_spans(text: str, formats: Formats | None) -> list[tuple[str, int, int, int]]:
    """Base spans plus tokens, or parts of them, in a learned format that no other span touches.

    Of parts that overlap, the one with the fewest symbols out of place
    counts, then the longest.
    """
    spans = base_spans(text)
    if not formats or not has_long_token(text, formats.shortest):
        return spans
    taken: list[tuple[int, int]] = []  # apart, in order
    for _, start, end, _ in spans:
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(taken[-1][1], end)
        else:
            taken.append((start, end))
    for m in formats.tokens.finditer(text):
        for _, start, end in formats.parts(m[0]):
            start, end = start + m.start(), end + m.start()
            before = bisect_left(taken, (end, 0))  # spans that begin before the part ends
            if not before or taken[before - 1][1] <= start:
                taken.insert(before, (start, end))
                spans.append(("learned", start, end, start))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column | str, formats: Formats | None) -> Column:
    """All credential spans of a text: kind, start, end and where the secret value starts, in code points.

    Null text has none; whole texts are scanned.
    """
    @F.pandas_udf(SPAN)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "value"), s)) for s in all_spans(t, formats)] for t in texts.fillna("")])

    return scan(text)


def without_secrets(text: Column | str, formats: Formats | None, mark: str = "[REDACTED]") -> Column:
    """The text with every credential's value replaced by ``mark``; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(t):
            if t is None:
                return None
            out, at = [], 0
            for start, end in sorted((v, e) for _, _, e, v in all_spans(t, formats)):
                if start >= at:
                    out += [t[at:start], mark]
                at = max(at, end)
            return "".join([*out, t[at:]])
        return pd.Series([clean(t) for t in texts], dtype=object)

    return redact(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document, with counts by pattern and a digest of the pattern spans."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_spans("text", learn_formats(docs)).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("s", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("s")).alias("spans"))
