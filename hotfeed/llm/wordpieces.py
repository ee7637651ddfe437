"""Fast ids of a word-level BPE tokenizer (lower case, white space dropped, word ends marked).

Such a tokenizer never joins characters across white space, so the ids of a
text are those of its words in order.  Words repeat, so each distinct word is
encoded once per worker and the rest are lookups.  New words go through
tiktoken's byte-pair merger, given the same merges as ranks: a word's end is
one extra byte there, merged before anything else.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

END = "\x01"
# Characters that Python splits at and the tokenizer does not, the end byte, and
# the capital whose lower case depends on its place in a word.
UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", END, "Σ", "<|")
MOST_WORDS = 200_000  # remembered per worker


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    def __init__(self, file: str):
        self.whole = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], byte_letters()
        (split,) = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.split = regex.compile(split)
        ending = model["end_of_word_suffix"]

        def raw(piece: str) -> bytes:
            body = piece.removesuffix(ending)
            return bytes(letters[c] for c in body) + END.encode() * (body != piece)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pieces = [c + ending for c in letters] + [*letters] + [a + b for a, b in merges]
        ranks: dict[bytes, int] = {}
        ids = []
        for p in pieces:
            if raw(p) not in ranks:
                ranks[raw(p)] = len(ranks)
                ids.append(model["vocab"][p])
        self.ids = np.array(ids, np.uint32)
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.array([b.endswith(END.encode()) for b in ranks])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(MOST_WORDS * 2 + 1, np.int64)  # of each known word in flat

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        parts, counts = [], []
        for w in words:
            low = (w if w.isascii() else unicodedata.normalize("NFC", w)).lower()
            found = [low] if low.isalpha() and "'" not in low else self.split.findall(low)
            parts += found
            counts.append(len(found))
        ranks = np.array(self.merger.encode_ordinary(END.join(parts) + END) if parts else [], np.int64)
        ends = np.concatenate([[0], np.flatnonzero(self.ends[ranks]) + 1])[np.cumsum(counts)]
        n, base = len(self.known), self.starts[len(self.known)]
        while base + len(ranks) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        if n + len(words) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(n + len(words), np.int64)])
        self.flat[base:base + len(ranks)] = self.ids[ranks]
        self.starts[n + 1:n + 1 + len(words)] = base + ends
        self.known.update(zip(words, range(n, n + len(words))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids (uint32) of each text, without special tokens."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        odd = [any(c in t for c in UNUSUAL) for t in texts]
        words = [[] if o else t.split() for o, t in zip(odd, texts)]
        new = list(dict.fromkeys(w for ws in words for w in ws if w not in self.known))
        if new:
            self.learn(new)
        get = self.known.__getitem__
        at = np.fromiter((i for ws in words for i in map(get, ws)), np.int64, sum(map(len, words)))
        start, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        total = np.concatenate([[0], np.cumsum(size)])
        flat = self.flat[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        cuts = total[np.cumsum([0, *map(len, words)])]
        return [np.array(self.whole.encode(t, add_special_tokens=False).ids, np.uint32) if o else flat[a:b]
                for o, t, a, b in zip(odd, texts, cuts[:-1], cuts[1:])]


@functools.lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(file)
