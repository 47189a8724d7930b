"""Licence notices in documents.

Stretches that hold most of a known wording are looked up in the words of the
whole text, so a notice may be wrapped over several lines. Each goes to a
multinomial logistic regression over sparse word n-grams, trained on the
wordings of each licence family and, for the class ``unknown``, on ordinary
paragraphs of the corpus, on denials and on licences of other names. A found
family counts only when the stretch also holds most of one of that family's
known wordings, and no other family's wording fits it better.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.llm.runtime import table, text_column

UNKNOWN = "unknown"
# Usual short notices of public licences, by family: the licence's SPDX identifier without its version.
NOTICES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the AGPL, version 3 or later.",
        "Licensed under the GNU Affero GPL.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Dedicated to the public domain under CC0 1.0.",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "Released under the EPL 2.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL, version 2 or later.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the LGPL, version 2.1 or later.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "This project is licensed under the terms of the MIT license.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "Rights reserved": [
        "All rights reserved.",
        "All rights are reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means without the prior written permission of the publisher.",
    ],
}
# What each letter pair of a Creative Commons licence stands for.
CONDITIONS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _letters in ("", "-NC", "-SA", "-ND", "-NC-SA", "-NC-ND"):
    _spelled = "-".join(["Attribution", *[CONDITIONS[c] for c in _letters.split("-")[1:]]])
    NOTICES[f"CC-BY{_letters}"] = [
        f"Licensed under CC BY{_letters} 4.0.",
        f"This work is licensed under a Creative Commons {_spelled} 4.0 International License.",
    ]
RESERVED = "Rights reserved"
for _family in NOTICES.keys() - {RESERVED}:
    NOTICES[_family].append(f"SPDX-License-Identifier: {_family}")
# Words that tell one licence from another; with others in their place, a notice names a licence that is not known.
NAMES = set("affero agpl apache bsd cc cc0 commons creative eclipse epl general gnu gpl lesser lgpl mit mozilla mpl".split())
GRANTS = {"available", "dedicated", "governed", "granted", "licensed", "released", "subject"}
DENIALS = ["not", "never", "no longer", "neither", "isn t"]
BEFORE = 4  # words of the same sentence before a notice that may deny it
WORDS = re.compile(r"[a-z]+|[0-9]+")
ENDS = re.compile(r"[.!?:;]|\n\s*\n")
STRETCH = 80  # words of an ordinary paragraph to learn from
AROUND = 500  # characters of a notice's own lines that are returned before and after it


def lowered(text: str) -> str:
    """In lower case and with one spelling, every character at its old place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if c.isascii() else c for c in text)
    return low.replace("licence", "license")


def words_of(text: str) -> list[str]:
    """Lower-case words; every number counts as the same word."""
    return ["0" if w.isdigit() else w for w in WORDS.findall(lowered(text))]


def grams(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` by n-gram and family; ``known`` holds each wording's n-grams,
    ``wordings`` the same with its length, and ``pairs`` the wordings that each
    two words in a row occur in."""

    families: list[str]
    vocabulary: dict[str, int]
    weights: np.ndarray
    known: dict[str, list[set[str]]]
    wordings: list[tuple[int, set[str]]]
    pairs: dict[tuple[str, str], list[int]]

    def row(self, found: set[str]) -> np.ndarray:
        """Weights of the n-grams at equal length; the last column counts always."""
        row = np.zeros(len(self.vocabulary) + 1, np.float32)
        at = [self.vocabulary[g] for g in found if g in self.vocabulary]
        row[at] = 1 / np.sqrt(max(1, len(found)))
        row[-1] = 1
        return row

    def classify(self, words: list[str]) -> tuple[str, float, float]:
        """Family, its probability, and how much of a known wording is there."""
        found = grams(words)
        logits = self.row(found) @ self.weights
        chance = np.exp(logits - logits.max())
        chance /= chance.sum()
        family = self.families[int(chance.argmax())]
        shares = {f: max(len(found & k) / len(k) for k in known) for f, known in self.known.items()}
        share = shares.get(family, 0.0)
        return (family if share == max(shares.values()) else UNKNOWN), float(chance.max()), share

    def stretches(self, words: list[str], likeness: float) -> Iterator[tuple[int, int]]:
        """Start and end of each stretch that holds ``likeness`` of a wording and
        begins and ends with two words in a row of it. Of stretches that share
        what makes them like it, only the one most like it counts; so a damaged
        notice a few words before another of its wording may count as one with it."""
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in self.pairs:
                for wording in self.pairs[pair]:
                    places.setdefault(wording, []).append(at)
        for wording, at in places.items():
            length, known = self.wordings[wording]
            # With all single words there, pairs and triples still have to make up the rest.
            least = max(1, int((likeness * len(known) - length) / 2))
            reach, last, best = length + length // 4 + 2, 0, (0.0, 0, 0)
            if len(at) < least:
                continue
            for first, start in enumerate(at):
                while last < len(at) and at[last] + 2 <= start + reach:
                    last += 1
                if last - first < least:
                    continue
                end = at[last - 1] + 2
                share = len(grams(words[start:end]) & known) / len(known)
                if share < likeness:
                    continue
                for earlier in reversed(at[first : last - 1]):  # without words that add nothing
                    if len(grams(words[start : earlier + 2]) & known) < share * len(known) - 1e-9:
                        break
                    end = earlier + 2
                # Two notices in a row may seem to overlap; then the first is enough without the second.
                if start >= best[2] or len(grams(words[best[1] : start]) & known) >= likeness * len(known):
                    if best[0]:
                        yield best[1], min(best[2], start)
                    best = (share, start, end)
                elif share >= best[0]:
                    best = (share, start, end)
            if best[0]:
                yield best[1:]

    def notices(self, text: str, least: float, likeness: float) -> Iterator[tuple[int, str, float, float, str]]:
        words, found = words_of(text), []
        likely = sorted(set(self.stretches(words, likeness)))
        if not likely:
            return
        places = [m.span() for m in WORDS.finditer(lowered(text))]
        for start, end in likely:
            first = start
            while first > max(0, start - BEFORE) and not ENDS.search(text, places[first - 1][1], places[first][0]):
                first -= 1
            family, chance, share = self.classify(words[first:end])
            if family == UNKNOWN or chance < least or share < likeness:
                continue
            new = (share, end - start, start, end, family, chance)
            if not found or start >= found[-1][3]:
                found.append(new)
            elif family == found[-1][4]:
                share, _, start, _, _, chance = max(new, found[-1])
                start, end = found[-1][2], max(end, found[-1][3])
                found[-1] = (share, end - start, start, end, family, chance)
            else:
                found[-1] = max(new, found[-1])
        number, counted = 0, 0
        for share, _, start, end, family, chance in found:
            start, end = places[start][0], places[end - 1][1]
            number, counted = number + text.count("\n", counted, start), start
            before = text[max(0, start - AROUND) : start].rpartition("\n")[2]
            after = text[end : end + AROUND].partition("\n")[0]
            yield number, family, chance, share, before + text[start:end] + after


def fit(ordinary: list[str], notices: dict[str, list[str]] = NOTICES, variants: int = 30, steps: int = 300) -> LicenceModel:
    """Train on variants of every notice (words lost, other words around it),
    and for ``unknown`` on ordinary paragraphs and on notices that are denied or
    name another licence. The share of ``unknown`` among the examples
    makes its probability cautious. Every fifth example is kept back to calibrate
    the probabilities."""
    families = [*sorted(notices), UNKNOWN]
    wordings = [(f, words_of(text)) for f in families[:-1] for text in notices[f]]
    known = {f: [grams(w) for g, w in wordings if g == f] for f in families[:-1]}
    denied = [d for _, words in wordings for d in denials(words)]
    vocabulary = {g: i for i, g in enumerate(sorted(set().union(*(k for ks in known.values() for k in ks), *map(grams, denied))))}
    pairs: dict[tuple[str, str], list[int]] = {}
    for at, (_, words) in enumerate(wordings):
        for pair in set(zip(words, words[1:])):
            pairs.setdefault(pair, []).append(at)
    sizes = [(len(w), grams(w)) for _, w in wordings]
    model = LicenceModel(families, vocabulary, np.zeros((len(vocabulary) + 1, len(families)), np.float32), known, sizes, pairs)
    paragraphs = [w for text in ordinary if (w := words_of(text)[:STRETCH])]
    others = [w for w in paragraphs if pairs.keys().isdisjoint(zip(w, w[1:])) or not _like_any(grams(w), known)]
    draw, rows, target = np.random.default_rng(0), [], []
    filler = [w for words in others for w in words[:20]] or ["text"]
    for family, words in wordings:
        for i in range(variants):
            kept = [w for w in words if i == 0 or draw.random() > 0.04]
            around = draw.choice(filler, 2 * int(draw.integers(0, 6))).tolist() if i > variants // 2 else []
            rows.append(model.row(grams(around[::2] + kept + around[1::2])))
            target.append(families.index(family))
        if not NAMES.isdisjoint(words):
            for _ in range(variants // 3):
                others.append([str(draw.choice(filler)) if w in NAMES else w for w in words])
    for words in others + denied:
        rows.append(model.row(grams(words)))
        target.append(len(families) - 1)
    x, y = np.array(rows), np.eye(len(families), dtype=np.float32)[target]
    weights, speed = model.weights, np.zeros_like(model.weights)
    held = np.arange(len(x)) % 5 == 4
    kept_x, kept_y, x, y = x[held], y[held], x[~held], y[~held]
    for _ in range(steps):
        logits = x @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (y - chance) / len(x) - 1e-5 * weights
        weights += 4 * speed
    weights /= temperature(kept_x @ weights, kept_y.argmax(axis=1))
    return model


def denials(words: list[str]) -> list[list[str]]:
    """A notice with each way to deny it before the word that grants something."""
    at = next((i for i, word in enumerate(words) if word in GRANTS), 0)
    return [[*words[:at], *denial.split(), *words[at:]] for denial in DENIALS]


def temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """What to divide ``logits`` by so that their probabilities fit ``target``
    best. As a finite sample can't show certainty, one more example counts as
    wrong."""
    doubt = 1 / (len(target) + 2)

    def loss(heat: float) -> float:
        z = logits / heat
        z = z - z.max(axis=1, keepdims=True)
        right = z[np.arange(len(z)), target]
        return float((np.log(np.exp(z).sum(axis=1)) - (1 - doubt) * right - doubt * z.mean(axis=1)).mean())

    return min(np.geomspace(0.1, 10, 81).tolist(), key=loss)


def _like_any(found: set[str], known: dict[str, list[set[str]]]) -> bool:
    return any(len(found & k) > 0.5 * len(k) for wordings in known.values() for k in wordings)


def scan(documents: DataFrame, model: LicenceModel, least: float = 0.5, likeness: float = 0.6, id_column: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per licence notice: the document's id, the number of the
    paragraph (line, from 0) it starts in, its ``family`` and ``probability``,
    the ``likeness`` to a known wording, and the ``notice`` with the rest of its
    lines, up to ``AROUND`` characters on either side. NULL and empty texts have none;
    repeated rows are each scanned; of the other columns those in ``keep`` stay."""
    kind = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64()), ("notice", pa.string())])
    names = [f.name for f in kind]

    def found(texts: list[bytes]) -> pa.Array:
        return pa.array([[dict(zip(names, n)) for n in model.notices(t.decode(), least, likeness)] for t in texts], pa.list_(kind))

    returns = "array<struct<paragraph:int,family:string,probability:double,likeness:double,notice:string>>"
    found_in = documents.select(id_column, *keep, text_column(found, returns)("text").alias("_notices"))
    return found_in.select(id_column, *keep, F.inline("_notices"))


def ordinary_paragraphs(documents: DataFrame, most: int = 5000) -> list[str]:
    """Up to ``most`` paragraphs drawn from all of ``documents``; of a longer
    one, ``STRETCH`` words from anywhere inside."""
    words = documents.select(F.explode(F.split("text", "\n")).alias("paragraph")).select(F.xxhash64("paragraph").alias("draw"), F.split("paragraph", " ").alias("words"))
    start = 1 + F.pmod("draw", F.greatest(F.lit(1), F.size("words") - STRETCH + 1)).cast("int")
    part = F.array_join(F.slice("words", start, STRETCH), " ").alias("part")
    return [r["part"] for r in words.select("draw", part).where("part <> ''").orderBy("draw", "part").limit(most).collect()]


def corpus_model(documents: DataFrame) -> LicenceModel:
    """A model whose ordinary paragraphs come from at most 1000 of ``documents``."""
    drawn = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(1000)
    return fit(ordinary_paragraphs(documents.join(F.broadcast(drawn), "doc_id", "left_semi")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for licence notices."""
    documents = table(spark, data_dir, "documents")
    return scan(documents, corpus_model(documents))


def licensed_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which paragraph places its document under which public licence: one row
    per paragraph, numbered from 1, and licence, with the paragraph's text."""
    documents = table(spark, data_dir, "documents")
    found = scan(documents, corpus_model(documents), keep=("text",)).where(F.col("family") != RESERVED)
    found = found.withColumn("text", F.split("text", "\n")[F.col("paragraph")]).withColumn("paragraph", F.col("paragraph") + 1)
    best = found.groupBy("doc_id", "paragraph", "family").agg(F.max_by(F.struct("probability", "likeness", "text"), "likeness").alias("best"))
    return best.select("doc_id", "paragraph", "family", "best.*")
