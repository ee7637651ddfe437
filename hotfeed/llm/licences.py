"""Find licence notices in documents with a trained paragraph classifier.

A paragraph is a sparse vector of word n-grams, hashed.  A logistic
regression, trained on variations of known notices and on ordinary paragraphs
of the corpus, gives the probability that it is a notice.  The probability
from which a paragraph counts is calibrated on paragraphs that were not
trained on.  Texts are scored in overlapping windows, so that a notice is found
in a line of any length and across lines.  The regression names the family of
what passes.  A template of that family confirms it, if the passage is close to
it and names the same licence and version; otherwise the notice is of unknown
family, as are those that resemble no template but whose distinct words score
high as well.
"""

from __future__ import annotations

import random
import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotfeed.llm.common import table
from hotfeed.llm.language import portions
from hotfeed.llm.nearcopies import SPACE, hashed_words, mixed

#: Notices by which public licences are usually applied, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     "Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "GPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                "This work is licensed under the GNU General Public License, version 3.", "Licensed under GPL-3.0."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "Released under the MIT License.", "Licensed under the MIT license."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
}
FAMILIES = sorted(TEMPLATES)
UNKNOWN = "unknown"
#: How other licences are applied; they teach what licences have in common.
OTHERS = [
    "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software for any purpose, "
    "including commercial applications, and to alter it and redistribute it freely.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "Everyone is permitted to copy and distribute verbatim or modified copies of this license document.",
    "You may distribute this package under the terms of the Artistic License.",
    "The author has dedicated this work to the public domain by waiving all rights to it worldwide under copyright law.",
]
CLASSES = [*FAMILIES, UNKNOWN]  # of the regression, before the last one, which is ordinary text
for _family, _notices in TEMPLATES.items():
    _notices.append(f"SPDX-License-Identifier: {_family}")
BUCKETS = 1 << 18
GRAMS = 3
#: Punctuation separates words, except for the hyphen and the dot within names such as BY-NC and 4.0.
BETWEEN = SPACE | np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "-."])
WORD = re.compile(r"[^\x09-\x0D\x20!-,/:-@\[-`{-~]+")  # what BETWEEN leaves together
WINDOWS = (8, 16, 32, 64)  # words; they advance by a quarter, so 49 words, more than any template has, lie in one
#: Words that tell similar licences apart: names, variants and version numbers.
NAMING = re.compile(r"v?\d+(\.\d+)*|mit|by|(by|cc)-.*|.*(gpl|lesser|library|affero|apache|mozilla|bsd|clause|attribution|noncommercial|sharealike|noderiv).*")
#: What follows the common opening of the BSD licences where the third clause, on names, is missing.
TWO_CLAUSES = re.compile(r"(?is)(?:(?!neither the name).){0,1500}?this software is provided")
SURE = 0.95  # probability that makes a notice of what resembles no template
AROUND = 80  # characters of its lines shown on either side of a notice


def features(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word n-grams of all paragraphs in a row, and where each paragraph's begin and end."""
    words, cuts = hashed_words([plain(p) for p in paragraphs], BETWEEN)
    grams, owner = [words], [np.repeat(np.arange(len(paragraphs)), np.diff(cuts))]
    for n in range(2, GRAMS + 1):
        if len(words) >= n:
            same = owner[0][n - 1:] == owner[0][:1 - n]
            grams.append(mixed(grams[-1][:len(words) - n + 1] * np.uint64(3) + words[n - 1:]))
            owner.append(owner[0][n - 1:])
            grams[-1] = np.where(same, grams[-1], np.uint64(0))  # bucket 0 has no weight
    flat, owner = np.concatenate(grams), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (flat[order] % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(owner[order], np.arange(len(paragraphs) + 1))


def scores(weights: np.ndarray, bias: np.ndarray, paragraphs: list[str]) -> np.ndarray:
    """Probability of every class (families, then none) for each paragraph."""
    flat, cuts = features(paragraphs)
    total = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights[flat], axis=0, dtype=np.float64)])
    z = (total[cuts[1:]] - total[cuts[:-1]]) / np.sqrt(np.maximum(np.diff(cuts), 1))[:, None] + bias
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def varied(notice: str, filler: list[str], rng: random.Random) -> str:
    """A notice as it may be found: within other words, with a word changed, in other case."""
    words = notice.split()
    if len(words) > 6 and rng.random() < 0.5:
        words[rng.randrange(len(words))] = rng.choice(filler)
    around = lambda: rng.choices(filler, k=rng.choice((0, 0, 2, 8)))
    text = " ".join([*around(), *words, *around()])
    return text.upper() if rng.random() < 0.1 else text


class Classifier:
    """Multinomial logistic regression over hashed n-grams, with a calibrated bar."""

    def __init__(self, ordinary: list[str], per_notice: int = 40, seed: int = 3, rounds: int = 60):
        rng = random.Random(seed)
        notices = [(f, t) for f in FAMILIES for t in TEMPLATES[f]] + [(UNKNOWN, t) for t in OTHERS]
        grams = [set(t.lower().split()) for _, t in notices]
        ordinary = [p for p in ordinary if p.strip() and not any(len(g & set(p.lower().split())) > 0.6 * len(g) for g in grams)] or ["text"]
        filler = [w for p in ordinary[:500] for w in p.split()[:20]]
        texts, labels = [], []
        for family, notice in notices:
            texts += [varied(notice, filler, rng) for _ in range(per_notice)]
            labels += [CLASSES.index(family)] * per_notice
        # The words put around notices occur as often without one.
        ordinary = ordinary + [" ".join(rng.choices(filler, k=rng.choice((1, 2, 4, 8, 16)))) for _ in texts]
        texts += ordinary
        labels = np.array(labels + [len(CLASSES)] * len(ordinary))
        test = np.arange(len(texts)) % 4 == 0
        flat, cuts = features(texts)
        size = np.diff(cuts)
        row = np.repeat(np.arange(len(texts)), size)
        keep = ~test[row] & (flat != 0)
        used, column = np.unique(flat[keep], return_inverse=True)
        row, value = row[keep], (1 / np.sqrt(np.maximum(size, 1)))[row[keep]]
        w, bias = np.zeros((len(used), len(CLASSES) + 1)), np.zeros(len(CLASSES) + 1)
        want = np.eye(len(CLASSES) + 1)[labels]
        for _ in range(rounds):
            z = np.stack([np.bincount(row, value * w[column, c], len(texts)) for c in range(w.shape[1])], axis=1) + bias
            e = np.exp(z - z.max(axis=1, keepdims=True))
            off = np.where(test[:, None], 0, want - e / e.sum(axis=1, keepdims=True))
            w += 1.0 * (np.stack([np.bincount(column, value * off[row, c], len(used)) for c in range(w.shape[1])], axis=1) - 1e-3 * w)
            bias += 1.0 * off.mean(axis=0)
        self.weights, self.bias = np.zeros((BUCKETS, w.shape[1]), np.float32), bias
        self.weights[used] = w
        # The bar: above nearly all ordinary paragraphs that were not trained on, and never below one half.
        known = 1 - scores(self.weights, self.bias, [t for t, x in zip(texts, test) if x])[:, -1]
        self.bar = max(0.5, float(np.quantile(known[labels[test] == len(CLASSES)], 0.999)))
        self.templates = [(f, set(zip(w, w[1:])), w) for f, t in notices for w in [words_of(t)]]
        self.vocabulary = {x for _, _, w in self.templates for x in w}
        self.holding: dict[tuple[str, str], list[int]] = {}  # word pair -> templates
        for k, (_, pairs, _) in enumerate(self.templates):
            for pair in pairs:
                self.holding.setdefault(pair, []).append(k)

    def windows(self, texts: list[str]) -> dict[int, list[list]]:
        """Stretches of words that look like notices, by text: first word, end, probability.

        Windows of several widths are scored over every text, across its
        lines, and those that overlap are joined.
        """
        words, cuts = hashed_words([plain(t) for t in texts], BETWEEN)
        if not len(words):
            return {}
        grams, begin = words, [self.weights[(words % np.uint64(BUCKETS)).astype(np.int32)]]  # weights of the n-grams that begin at each word
        for n in range(2, GRAMS + 1):
            grams = mixed(grams[:-1] * np.uint64(3) + words[n - 1:]) if len(words) >= n else words[:0]
            begin.append(np.zeros_like(begin[0]))
            begin[-1][:len(grams)] = self.weights[(grams % np.uint64(BUCKETS)).astype(np.int32)]
        total = np.zeros((len(words) + 1, self.weights.shape[1]))
        np.cumsum(sum(begin), axis=0, dtype=np.float64, out=total[1:])
        size, hits = np.diff(cuts), []
        for width in WINDOWS:
            step = width // 4
            many = np.where(size > 0, np.maximum(0, -((width - size) // step)) + 1, 0)
            owner = np.repeat(np.arange(len(texts)), many)
            a = cuts[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many))
            b = np.minimum(a + width, cuts[owner + 1])
            z = total[b] - total[a]
            for n in range(2, GRAMS + 1):  # n-grams that run on past the window
                for back in range(1, n):
                    z -= np.where((b - back >= a)[:, None], begin[n - 1][b - back], 0)
            z = z / np.sqrt(GRAMS * (b - a))[:, None] + self.bias
            e = np.exp(z - z.max(axis=1, keepdims=True))
            known = 1 - e[:, -1] / e.sum(axis=1)
            hits += [(int(owner[k]), int(a[k] - cuts[owner[k]]), int(b[k] - cuts[owner[k]]), float(known[k])) for k in np.flatnonzero(known >= self.bar)]
        found: dict[int, list[list]] = {}
        for text, a, b, p in sorted(hits):
            stretches = found.setdefault(text, [])
            if stretches and a <= stretches[-1][1]:
                stretches[-1][1:] = max(b, stretches[-1][1]), max(p, stretches[-1][2])
            else:
                stretches.append([a, b, p])
        return found

    def closest(self, words: list[str]) -> list[tuple[int, int, float, dict[str, float]]]:
        """(first word, end, likeness, likeness by family) of the passages closest to a template; they do not overlap.

        The likenesses by family are those to templates that name the same licence and version.
        """
        places: dict[int, list[tuple[int, tuple[str, str]]]] = {}
        for i, pair in enumerate(zip(words, words[1:])):
            for t in self.holding.get(pair, ()):
                places.setdefault(t, []).append((i, pair))
        passages = []
        for t, at in places.items():
            _, pairs, _ = self.templates[t]
            for k, (first, _) in enumerate(at):
                seen, end = set(), first
                for i, pair in at[k:k + 2 * len(pairs)]:
                    if i - first > 1.5 * len(pairs) + 2:
                        break
                    if pair not in seen:
                        seen.add(pair)
                        end = i + 2
                if len(seen) >= 0.3 * len(pairs):
                    passages.append((len(seen) ** 2 / len(pairs), first - end, first, end, t, len(seen) / len(pairs)))
        out: list[tuple[int, int, float, dict[str, float]]] = []
        for _, _, first, end, t, like in sorted(passages, reverse=True):
            if not any(a < end and first < b for a, b, *_ in out):
                out.append((first, end, like, {}))
            for a, b, _, families in out:
                if (a, b) == (first, end) and naming(words[first:end]) == naming(self.templates[t][2]):
                    families[self.templates[t][0]] = max(like, families.get(self.templates[t][0], 0))
        return sorted(out, key=lambda p: p[:2])

    def family(self, passage: str) -> str:
        """The family that the regression finds most likely for a notice."""
        return CLASSES[int(scores(self.weights, self.bias, [passage])[0, :-1].argmax())]

    def resembles_none(self, words: list[str]) -> bool:
        """Whether a stretch without a template is a notice still.

        Its different words must score high by themselves, as a run of one
        word counts the same weight many times, and half of them must be
        words of known notices, as others can share a bucket with these.
        """
        words = [*dict.fromkeys(words)]
        return len(words) >= WINDOWS[0] and 2 * len(self.vocabulary & {*words}) >= len(words) \
            and 1 - scores(self.weights, self.bias, [" ".join(words)])[0, -1] >= SURE

    def find(self, texts: list[str]) -> list[tuple[int, int, str, float, float, str]]:
        """(text, line, family, probability, likeness to the closest template, notice) of every notice."""
        out = []
        for i, stretches in self.windows(texts).items():
            text, matches, at = texts[i], WORD.finditer(plain(texts[i])), 0
            for a, b, p in stretches:
                here = [*islice(matches, a - at, b - at)]
                at = b
                words = [m[0].lower().rstrip(".") for m in here]
                passages = self.closest(words)
                if not passages and self.resembles_none(words):
                    passages = [(0, len(here), 0.0, {})]
                for first, end, like, families in passages:
                    start, stop = here[first].start(), here[end - 1].end()
                    family = self.family(text[start:stop])
                    family = family if families.get(family, 0) >= 0.6 else UNKNOWN
                    if family == "BSD-3-Clause" and TWO_CLAUSES.match(text, stop):
                        family = UNKNOWN
                    line_end = text.find("\n", stop)
                    notice = text[max(text.rfind("\n", 0, start) + 1, start - AROUND):min(line_end if line_end >= 0 else len(text), stop + AROUND)]
                    out.append((i, text.count("\n", 0, start), family, p, like, notice))
        return out


def plain(text: str) -> str:
    """The text without dots that end sentences and dashes that begin comments; places stay."""
    return text.replace(". ", "  ").replace(".\n", " \n").replace(".\r", " \r").replace("--", "  ").removesuffix(".")


def words_of(text: str) -> list[str]:
    return [w.lower().rstrip(".") for w in WORD.findall(plain(text))]


def naming(words: list[str]) -> set[str]:
    return {w for w in words if NAMING.fullmatch(w)}


def train(docs: DataFrame, sample_docs: int = 1500) -> Classifier:
    """Train with an ordinary paragraph of each of about ``sample_docs`` documents, chosen by a hash of their id."""
    docs = docs.select("doc_id", "text")
    n = max(1, docs.count())
    draw = F.pmod(F.xxhash64(F.lit("licence sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int"))
    some = docs.where(draw < sample_docs / n).where("text IS NOT NULL").select("doc_id", line.alias("p"))
    return Classifier([r["p"] for r in some.orderBy(F.xxhash64("doc_id"), "p").limit(2 * sample_docs).collect()])


NOTICES = pa.schema([("doc_id", pa.int64()), ("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                     ("likeness", pa.float64()), ("notice", pa.string())])


def licence_notices(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Every licence notice in ``docs`` (doc_id, text).

    Columns: doc_id, paragraph (the line it begins in, from 0), family (an SPDX
    identifier or ``unknown``), probability, likeness (share of the closest
    template's word pairs found), notice (with a little of its lines).  Whole texts are read; null and empty texts have no
    notices, and repeated rows repeat theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # a fixed-size table of weights

    def scan(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for p in portions(texts):
                rows = [(ids[p][i], *notice) for i, *notice in shared.value.find(texts[p])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NOTICES)], schema=NOTICES)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, paragraph int, family string, probability double, likeness double, notice string")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return licence_notices(docs, train(docs))
