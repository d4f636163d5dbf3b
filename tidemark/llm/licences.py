"""Licence notices in documents: which licence family a paragraph names.

A classifier looks at the words and word pairs of a paragraph's sentences.  It is trained on
notices built from licence names, SPDX identifiers and the headers that licences ask for.  Sentences that deny a licence
are a class of their own, and so is ordinary text ("unknown"); its probabilities are calibrated on
notices and texts kept aside.  A prediction counts only if the sentences also
hold most of the word pairs of one of the family's templates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Public names of common licences, by family.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License", "AGPL 3.0"),
    "apache": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache Software License"),
    "bsd": ("BSD 3-Clause License", "BSD 2-Clause License", "BSD License", "BSD-style license"),
    "cc-by": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC BY-SA 4.0", "Creative Commons Attribution ShareAlike License"),
    "cc-by-nc": ("Creative Commons Attribution NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
    "cc0": ("CC0 1.0 Universal Public Domain Dedication", "dedicated to the public domain"),
    "epl": ("Eclipse Public License 2.0", "EPL 2.0"),
    "gpl": ("GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL", "GPL 3.0"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "LGPL 2.1"),
    "mit": ("MIT License",),
    "mpl": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "proprietary": ("All rights reserved", "Proprietary and confidential"),
    "unlicense": ("The Unlicense",),
}
_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version"
)
#: Opening sentences of licence texts and of the headers that licences ask for.
HEADERS = {
    "agpl": (_GNU.format("Affero General Public", 3),),
    "apache": ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "epl": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License",),
    "gpl": (_GNU.format("General Public", 3), _GNU.format("General Public", 2)),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "lgpl": (_GNU.format("Lesser General Public", 3), _GNU.format("Lesser General Public", 2.1)),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
#: SPDX identifiers; suffixes such as "-only" and "-or-later" may follow.
SPDX = {
    "agpl": ("AGPL-3.0",),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause", "0BSD"),
    "cc-by": ("CC-BY-4.0", "CC-BY-SA-4.0"),
    "cc-by-nc": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "cc0": ("CC0-1.0",),
    "epl": ("EPL-2.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "isc": ("ISC",),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0",),
    "unlicense": ("Unlicense",),
}
_SPDX = "SPDX-License-Identifier: {}"
#: How notices introduce a licence.
PHRASES = (
    "{}", "{}.", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "This work is licensed under {}.",
    "Distributed under the terms of the {}.", "This file is part of a program available under the {}; see the file LICENSE.", "Copyright 2020 the authors. {}.",
    "You may use this text under the {} or any later version.", "License: {}", "Use of this source code is governed by the {} that can be found in the LICENSE file.",
)
#: Sentences that grant or deny a licence differ in one word only, so that this word is learned.
SUBJECTS = ("This", "The program", "All of the text", "Everything here", "It")
DEEDS = ("released", "licensed", "available", "distributed", "published", "covered")
BEING = ("is", "was", "were", "has been", "")
DENYING = ("not", "never", "no longer", "not now")
#: Other ways to deny a licence.
DENIALS = ("Not licensed under the {}.", "The {} does not apply.", "This isn't covered by the {}.", "Nothing is licensed under the {}.", "This file may not be used under the {}.")
#: Sentences that mention licences without granting one.
MENTIONS = (
    "You need a license to drive a car.", "The license fee is due in the first month of the year.", "He lost his driving licence last summer.", "The general public is welcome.",
    "Version 2.0 of the program was released under great pressure.", "The terms of the contract are confidential.", "This work is distributed to all members.",
    "The file is part of the program.", "An apache helicopter flew by.", "Public transport is free of charge.", "We work under the terms of the agreement.", "Copyright law is complicated.",
)
DENIED, UNKNOWN = "denied", "unknown"
#: Keeps all rights, and so belongs to the licence that follows it at once, if one does.
RESERVED = "proprietary"
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_SENTENCE_END = re.compile(r"(?<=[.!?])[ \t]+")
#: The share of a template's word pairs that a notice holds at least.
LEAST_SHARE = 0.8
#: Words of an unfinished sentence that are read before a line, to see whether they deny what it says.
LEAD_IN = 12


class Notice(NamedTuple):
    line: int
    family: str
    probability: float
    share: float


class Piece(NamedTuple):
    """A sentence, or the part of one that stands on a line."""

    line: int
    words: list[str]
    ended: bool


class Model(NamedTuple):
    families: list[str]  # the last two are DENIED and UNKNOWN
    weights: dict[str, np.ndarray]  # of each word and word pair, one value per family
    bias: np.ndarray

    def family(self, found: set[str]) -> tuple[str, float]:
        """The likeliest family of a text's features, with its probability."""
        total = sum((self.weights[f] for f in found if f in self.weights), self.bias)
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.families[best], float(chance[best] / chance.sum())

    def classify(self, words: list[str], before: list[str]) -> tuple[str, float, float] | None:
        """Family, probability and template share of a licence notice; None for other text.

        ``before`` are the words of the same sentence that stand before it.
        """
        if _gate().isdisjoint(words):
            return None
        found = features(words)
        if not _holds_template(found):
            return None
        family, probability = self.family(found)
        if family in (DENIED, UNKNOWN) or probability < 0.5:
            return None
        share = max(len(found & t) / len(t) for t in _template_pairs(family))
        if share < LEAST_SHARE or before and self.family(features(before + words))[0] == DENIED:
            return None
        return family, probability, share

    def notices(self, text: str) -> list[Notice]:
        """The licence notices of a text, each with the line on which it begins.

        A reservation of all rights right before a licence is part of that licence's notice.
        """
        lowered = text.lower()
        if not any(word in lowered for word in _gate()):
            return []
        lines, found = lowered.split("\n"), []
        for blank, numbers in groupby(range(len(lines)), lambda n: not lines[n].strip()):
            if not blank:
                pieces = [Piece(n, _WORD.findall(part), part.rstrip().endswith((".", "!", "?"))) for n in numbers for part in _SENTENCE_END.split(lines[n])]
                found += self._in_paragraph([p for p in pieces if p.words or p.ended])
        follows = lambda last, n: last.family != RESERVED and not any(lines[i].strip() for i in range(n[1] + 1, last.line))
        return [n[0] for n, after in zip(found, [*found[1:], None]) if not (n[0].family == RESERVED and after and follows(after[0], n))]

    def _in_paragraph(self, pieces: list[Piece]) -> list[tuple[Notice, int]]:
        """Notices in a paragraph, which may be wrapped anywhere, each with its last line.

        Single pieces, neighbouring ones and the whole paragraph are read.  Of readings
        that share a piece, the one closest to a template counts, then the shortest.
        """
        whole = [w for p in pieces for w in p.words]
        if _gate().isdisjoint(whole) or not _holds_template(features(whole)):
            return []  # then no part of it holds one either
        readings, open_words = {(0, len(pieces)): self.classify(whole, [])}, []
        for first, piece in enumerate(pieces):
            words = []
            for last in range(first, len(pieces)):
                words = words + pieces[last].words
                readings[first, last + 1] = self.classify(words, open_words)
                if len(words) - len(piece.words) > _reach():
                    break
            open_words = [] if piece.ended else (open_words + piece.words)[-LEAD_IN:]
        taken, chosen = set(), []
        for (first, end), notice in sorted(((at, r) for at, r in readings.items() if r), key=lambda x: (-x[1][2], x[0][1] - x[0][0], x[0])):
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                chosen.append((Notice(pieces[first].line, *notice), pieces[end - 1].line))
        return sorted(chosen)


def features(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _holds_template(found: set[str]) -> bool:
    """Whether a text's features hold enough of any family's template."""
    return any(len(found & t) >= LEAST_SHARE * len(t) for family in TEMPLATES for t in _template_pairs(family))


@cache
def _template_pairs(family: str) -> list[set[str]]:
    found = []
    for template in (*TEMPLATES[family], *HEADERS.get(family, ()), *map(_SPDX.format, SPDX.get(family, ()))):
        words = _WORD.findall(template.lower())
        found.append({*map(" ".join, zip(words, words[1:]))} or set(words))
    return found


@cache
def _gate() -> frozenset[str]:
    """Words of which a text must hold one to hold enough of any template.

    A notice may lack some of a template's pairs, but not all of any larger number of them.  The pairs with the
    longest words are taken, as those are rare in other text.
    """
    longest = lambda pair: max(pair.split(), key=lambda w: (len(w), w))
    words = set()
    for family in TEMPLATES:
        for pairs in _template_pairs(family):
            most_missing = len(pairs) - math.ceil(LEAST_SHARE * len(pairs))
            words.update(longest(p) for p in sorted(pairs, key=lambda p: (-len(longest(p)), p))[: most_missing + 1])
    return frozenset(words)


@cache
def _reach() -> int:
    """Words after a notice's first piece that are read with it: twice those of the longest template."""
    return 2 * max(len(pairs) + 1 for family in TEMPLATES for pairs in _template_pairs(family))


def ordinary_lines(docs: DataFrame, sample: int, longest: int, text_col: str) -> list[str]:
    """Up to ``sample`` different first lines of at most ``longest`` bytes, those with the smallest hashes.

    Lines are thinned by hash before any are brought together, so what reaches Spark's driver does not grow with the table.
    """
    first = docs.where(F.col(text_col).isNotNull()).select(F.split(F.trim(F.col(text_col)), "\n", 2)[0].alias("line"))
    first = first.where(F.octet_length("line").between(1, longest)).withColumn("place", F.pmod(F.xxhash64("line"), F.lit(1 << 32)))
    different = first.agg(F.approx_count_distinct("place")).first()[0]
    share = min(1.0, 2 * sample / max(1, different))
    kept = first.where(F.col("place") <= F.lit(int(share * (1 << 32)))).distinct()
    return [r["line"] for r in kept.orderBy("place", "line").limit(sample).collect()]


def train(docs: DataFrame, *, sample: int = 2_000, longest: int = 10_000, text_col: str = "text") -> Model:
    """Learns from the built notices and from the first lines of documents, ``sample`` at most, chosen by hash.

    Such lines stand for ordinary text; those that hold a licence template, or more than ``longest`` bytes, are left out.
    """
    named = [t for family in TEMPLATES for t in _template_pairs(family)]
    read = lambda text: features(_WORD.findall(text.lower()))
    plain = [found for found in map(read, [*ordinary_lines(docs, sample, longest, text_col), *MENTIONS]) if found and not any(t <= found for t in named)]
    families, cases = [*TEMPLATES, DENIED, UNKNOWN], []
    for k, family in enumerate(TEMPLATES):
        texts = [phrase.format(name) for name in TEMPLATES[family] for phrase in PHRASES]
        texts += [before + header for header in HEADERS.get(family, ()) for before in ("", "This program is free software: ", "Copyright 2020 the authors. All rights reserved. ")]
        texts += [_SPDX.format(name + suffix) for name in SPDX.get(family, ()) for suffix in ("", "-only", "-or-later")]
        if family != RESERVED:
            pairs = [(subject, deed, name) for name in TEMPLATES[family] for subject in SUBJECTS for deed in DEEDS]
            pairs = [(f"{subject} {BEING[i % len(BEING)]}", DENYING[i % len(DENYING)], f"{deed} under the {name}.") for i, (subject, deed, name) in enumerate(pairs)]
            texts += [f"{start} {end}" for start, _, end in pairs]
            denied = [" ".join(parts) for parts in pairs]
            cases += [(read(text), len(TEMPLATES)) for text in (*denied, *(denial.format(name) for name in TEMPLATES[family] for denial in DENIALS))]
        cases += [(read(text), k) for text in texts]
    return fit(families, [*cases, *((found, len(families) - 1) for found in plain)])


def fit(families: list[str], cases: list[tuple[set[str], int]], steps: int = 400, rate: float = 5.0, decay: float = 1e-4) -> Model:
    """Multinomial logistic regression on sparse word features, calibrated on every fifth case, which is not trained on."""
    names = sorted({f for found, k in cases if k < len(families) - 1 for f in found})
    at = {f: i for i, f in enumerate(names)}
    x, y = np.zeros((len(cases), len(names)), dtype=np.float32), np.array([k for _, k in cases])
    for row, (found, _) in zip(x, cases):
        row[[at[f] for f in found if f in at]] = 1
    aside = np.arange(len(cases)) % 5 == 4
    weights, bias = np.zeros((len(names), len(families)), dtype=np.float32), np.zeros(len(families), dtype=np.float32)
    target = np.eye(len(families), dtype=np.float32)[y]
    share = 1 / np.bincount(y[~aside], minlength=len(families)).clip(1)[y[~aside], None] / len(families)  # every family weighs the same
    for _ in range(steps):
        error = (_softmax(x[~aside] @ weights + bias) - target[~aside]) * share
        weights -= rate * (x[~aside].T @ error + decay * weights)
        bias -= rate * error.sum(axis=0)
    raw = x[aside] @ weights + bias
    # The temperature under which the cases kept aside are most likely.
    heat = max((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=lambda h: np.log(_softmax(raw * h)[np.arange(len(raw)), y[aside]] + 1e-9).mean())
    weights, bias = weights * heat, bias * heat
    return Model(families, dict(zip(names, weights)), bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    raised = np.exp(z - z.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def find_licences(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices in every whole text, a row each.

    Notices may be wrapped over the lines of a paragraph, which ends at a blank line.
    Returns ``id_col``, ``paragraph`` (number of the notice's first line, from 0), ``family``, ``probability`` and
    ``template_share`` (word pairs of the best template that the notice holds).  Documents without a
    notice, null texts among them, have no row.  Repeated ids are scanned like any others.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("paragraph", T.LongType()), T.StructField("family", T.StringType()),
        T.StructField("probability", T.DoubleType()), T.StructField("template_share", T.DoubleType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, of = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                found = model.notices(text or "")
                rows += found
                of += [i] * len(found)
            columns = zip(*rows) if rows else [()] * 4
            kinds = pa.int64(), pa.string(), pa.float64(), pa.float64()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
