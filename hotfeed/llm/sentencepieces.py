"""SentencePiece encoding and decoding with a streaming Viterbi search.

The text is read once, left to right.  For every position the search keeps
one backpointer: the last piece of the best segmentation that ends there.  A
BPE model ranks segmentations by its merges: a piece may follow another only
if merging the characters of both leads back to just these two pieces, and
exactly one segmentation of a text meets this everywhere.  Only the last
``longest piece`` positions can still be extended, so that is all the search
retains; as soon as the paths of all of them pass through one boundary, the
ids before it are final and are given out.

No piece runs on from a character into a space, so every space is such a
boundary, and words seen before are looked up instead of searched again.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from hotfeed.llm.common import table, tokenizer_file
from hotfeed.llm.language import portions

SPACE = "▁"  # how pieces write a space
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MOST_WORDS = 1_200_000  # remembered per worker
MOST_PAIRS = 800_000


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, file: str):
        m = SentencePieceProcessor(model_file=file)
        normal = [i for i in range(len(m)) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in normal}
        self.scores = {m.id_to_piece(i): m.get_score(i) for i in normal}
        self.bytes = {int(m.id_to_piece(i)[1:-1], 16): i for i in range(len(m)) if m.is_byte(i)}
        self.longest = max(map(len, self.ids))
        sizes: dict[str, set[int]] = {}
        for p in self.ids:
            sizes.setdefault(p[-2:], set()).add(len(p))
        self.sizes = {tail: sorted(n, reverse=True) for tail, n in sizes.items()}  # of pieces, by their last two characters
        self.raw = [b"" if m.is_control(i) else m.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(m))]
        for b, i in self.bytes.items():
            self.raw[i] = bytes([b])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the merges themselves: best score first, leftmost on a tie."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether the merges leave these two pieces as they are side by side."""
        if len(self.pairs) >= MOST_PAIRS:
            self.pairs.clear()
        known = self.pairs[before, piece] = self.merged(before + piece) == [before, piece]
        return known

    def search(self, characters: Iterator[str]) -> Iterator[str]:
        """Segment a stream of characters; pieces are given out as soon as they are final."""
        window = ""  # the characters from the last final boundary on
        last: list[str] = [""]  # for every boundary in the window, the piece that ends there
        ids, pairs, end = self.ids, self.pairs, 0
        for c in characters:
            window += c
            end += 1
            for size in self.sizes.get(window[-2:], ()):
                if size <= end and (piece := window[end - size:]) in ids:
                    before = last[end - size]
                    if not before or (pairs[before, piece] if (before, piece) in pairs else self.follows(before, piece)):
                        last.append(piece)
                        break
            else:
                last.append(c)
            if end >= 2 * self.longest:
                # Where do the paths of all boundaries that can still be extended meet?
                paths = {*range(end - self.longest + 1, end + 1)}
                while len(paths) > 1:
                    far = max(paths)
                    paths.remove(far)
                    paths.add(far - len(last[far]))
                (meet,) = paths
                if meet:
                    yield from self.path(last, meet)
                    window, last, end = window[meet:], last[meet:], end - meet
        yield from self.path(last, len(window))

    @staticmethod
    def path(last: list[str], end: int) -> list[str]:
        out = []
        while end > 0 and last[end]:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def encode_word(self, word: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self.search(iter(word)):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin and end marks."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        found = [*map(self.words.get, words)]
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    found[i] = self.words.get(word) or self.encode_word(word)
                    if len(word) <= 64:
                        if len(self.words) >= MOST_WORDS:
                            self.words.clear()
                        self.words[word] = found[i]
        return [*chain.from_iterable(found)]

    def decode(self, ids) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def piece_model(file: str) -> PieceModel:
    """One model per Python worker, kept between tasks."""
    return PieceModel(file)


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n_ids", pa.int64()), ("ids_crc32", pa.int64()), ("restored", pa.bool_())])


def encoded(docs: DataFrame, model: str, keep_ids: bool = True) -> DataFrame:
    """Ids of every document (doc_id, text) and whether decoding them restores the text.

    Columns: doc_id, ids (binary, little-endian uint32; null unless
    ``keep_ids``), n_ids, ids_crc32, restored.  Null text is empty and has no
    ids.  A text that itself holds the sign for a space is not restored: the
    sign comes back as a space.
    """
    def encode(batches):
        m = piece_model(model)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for p in portions(texts):
                rows = []
                for doc_id, text in zip(doc_ids[p], texts[p]):
                    ids = m.encode(text)
                    data = np.array(ids, "<u4").tobytes()
                    rows.append((doc_id, data if keep_ids else None, len(ids), zlib.crc32(data), m.decode(ids) == text))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ENCODED)], schema=ENCODED)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, n_ids long, ids_crc32 long, restored boolean")


def decoded(ids: DataFrame, model: str) -> DataFrame:
    """Texts of documents given as doc_id and ids (binary, little-endian uint32); null ids give null."""
    def decode(batches):
        m = piece_model(model)
        for batch in batches:
            texts = [None if i is None else m.decode(np.frombuffer(i, "<u4").tolist()) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Ids of every document with their number and checksum, and whether they decode to its text."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return encoded(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_folder))
