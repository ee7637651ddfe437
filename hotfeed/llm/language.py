"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +-1.  A letter n-gram is the product of
its letters' vectors, each rotated by its place, so order matters.  A text's
profile is the sum of its n-gram vectors, a language's prototype the sum of
normalised profiles of texts in it, and a text belongs to the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm.common import table

UNDETERMINED = "und"
DIMENSIONS = 1024
GRAM = 3
SPACE = 32
COLUMNS = 4096  # distinct n-grams handled at a time


@functools.cache
def is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=4096)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Bind n-grams, given as rows of letter codes, into vectors."""
    letters, at = np.unique(grams, return_inverse=True)
    base = np.stack([letter_vector(int(c)) for c in letters])
    at = at.reshape(grams.shape)
    out = base[at[:, -1]]
    for back in range(1, GRAM):
        out = out * np.roll(base, back, axis=1)[at[:, -1 - back]]
    return out.astype(np.float32)


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Profiles of texts, one row each, and how many letters each text has.

    Letters are lower-cased; any run of other characters counts as one space.
    """
    codes, docs = [], []
    for i, t in enumerate(texts):
        c = np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        c = np.where(is_letter()[c], c, SPACE)
        c = c[(c != SPACE) | (np.roll(c, 1) != SPACE) | (np.arange(len(c)) == 0)]
        codes.append(c)
        docs.append(np.full(len(c), i))
    codes, docs = np.concatenate(codes), np.concatenate(docs)
    letters = np.bincount(docs[codes != SPACE], minlength=len(texts))
    whole = docs[:1 - GRAM] == docs[GRAM - 1:]
    keys = functools.reduce(lambda k, j: k << 21 | codes[j:len(codes) - GRAM + 1 + j], range(1, GRAM), codes[:1 - GRAM])[whole]
    docs = docs[:1 - GRAM][whole]
    which, distinct = pd.factorize(keys)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(distinct), COLUMNS):
        some = distinct[start:start + COLUMNS]
        here = slice(None) if len(distinct) <= COLUMNS else (which >= start) & (which < start + COLUMNS)
        counts = np.bincount(docs[here] * len(some) + which[here] - start, minlength=len(texts) * len(some))
        grams = np.stack([some >> 21 * (GRAM - 1 - j) & 0x1FFFFF for j in range(GRAM)], axis=1)
        out += counts.reshape(len(texts), -1).astype(np.float32) @ gram_vectors(grams)
    return out, letters


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows ** 2).sum(axis=1, keepdims=True)), 1e-9)


def portions(texts: list[str], characters: int = 1 << 19):
    """Consecutive slices of about so many characters; a longer text is one alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if texts:
        yield slice(start, len(texts))


def language_prototypes(docs: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """One prototype for each value of ``lang``, learned from texts with that label.

    ``docs`` has doc_id, text and lang.  About ``per_language`` documents of
    each language are used, chosen by a hash of their id; rows without text
    or label are not.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().collect()  # one row per language
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text").repartition(16)

    def add_up(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for p in portions(texts):
                for lang, row in zip(langs[p], unit(profiles(texts[p])[0])):
                    total[lang] = total.get(lang, 0) + row
        yield pa.RecordBatch.from_pylist([{"lang": k, "sum": v.astype(np.float32).tobytes()} for k, v in total.items()],
                                         pa.schema([("lang", pa.string()), ("sum", pa.binary())]))

    out: dict[str, np.ndarray] = {}
    for r in sample.mapInArrow(add_up, "lang string, sum binary").collect():
        out[r["lang"]] = out.get(r["lang"], 0) + np.frombuffer(r["sum"], np.float32).astype(np.float64)
    return {k: out[k] for k in sorted(out)}


def language_of(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct (lang, score): the closest prototype of a text and the cosine, at least 0.

    ``und`` with score 0 for null, for text without letters, and where there
    are no prototypes.  Whole texts count, however long.
    """
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    vectors = unit(np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for p in portions(texts):
            rows, letters = profiles(texts[p])
            near = unit(rows) @ vectors[:-1].T if len(names) > 1 else np.zeros((len(rows), 1))
            known = (letters > 0) & (len(names) > 1)
            best[p] = np.where(known, near.argmax(axis=1), len(names) - 1)
            score[p] = np.where(known, np.clip(near.max(axis=1), 0, 1), 0)
        return pd.DataFrame({"lang": names[best], "score": score})

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that prototypes do not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with prototypes learned from those not held out."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    prototypes = language_prototypes(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of("text", prototypes).alias("p")) \
               .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
