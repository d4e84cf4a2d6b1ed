"""Licence notices in documents, by licence family.

Every paragraph (line) of a text is classified by a logistic regression over
hashed word pairs and single words, with one class for text that is no notice.
It learns from the notices below with words dropped and added, and from
paragraphs of the corpus. A family needs a probability that hardly any other
paragraph of a held-out sample reaches; below it the paragraph stays unknown.
A prediction is confirmed when most word pairs of one of the family's notices
occur in the paragraph.

Notices are often wrapped. So passages of a notice's length that hold most of its
word pairs are found over line breaks too, and classified like a paragraph. One
that is predicted to be of the notice's family is reported at its first line, in
place of unconfirmed predictions for its single lines.

Null and empty texts have no paragraphs and no notices. A very long paragraph
is classified as a whole.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import sample_texts, table
from stockroom.llm.words import ALPHANUMERIC, Words, run_hashes, split_words, text_blocks

#: The sentences by which works usually name their licence.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
#: Words that tell a family from its neighbours; altered copies of a notice keep them.
TELLING = {"affero", "lesser"}
DIMENSIONS = 1 << 14
#: Corpus documents whose paragraphs serve as examples of other text.
SAMPLE_DOCUMENTS = 600
#: Paragraphs of the sample to learn from at most, and those of them whose words are mixed into notices.
LEARNED_PARAGRAPHS, FILLER_PARAGRAPHS = 3000, 200
#: Altered copies of each notice to learn from.
COPIES = 25
#: Share of other paragraphs that may reach a family's least probability.
FALSE_SHARE = 0.0005
#: Share of a notice's word pairs that confirms a prediction.
CONFIRMED_SHARE = 0.6
_NEW_LINES = np.uint8(10)


class Classifier(NamedTuple):
    families: list[str]  # class 0 is other text
    weights: np.ndarray  # a row for each slot
    intercepts: np.ndarray
    least: float
    notices: list[tuple[int, np.ndarray, int]]  # class, word pairs and number of words of each notice


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the non-empty lines of a block's texts, and the text of each."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == _NEW_LINES) + 1]))
    return cuts, np.searchsorted(offsets, cuts[:-1], "right") - 1


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words and word pairs, and the paragraph of each."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pairs = run_hashes(words.hashes, 2)
    together = owner[:-1] == owner[1:] if len(owner) else np.zeros(0, bool)
    hashes = np.concatenate([words.hashes, pairs[together]])
    return (hashes % np.uint64(DIMENSIONS)).astype(np.int64), np.concatenate([owner, owner[:-1][together]])


def _passages(words: Words, texts: np.ndarray, notices: list[tuple[int, np.ndarray, int]]) -> Iterator[tuple[int, int, int]]:
    """Class, first word and end of all passages that hold most word pairs of a notice, whatever their lines.

    ``texts`` has the text of each line. Of overlapping passages the one with most pairs counts.
    """
    pairs = run_hashes(words.hashes, 2)
    last_lines = np.flatnonzero(np.diff(texts, append=-1))
    text_ends = words.first[last_lines + 1]
    likely = np.zeros(1 << 16, bool)
    for _, known, _ in notices:
        likely[(known & np.uint64(0xFFFF)).astype(int)] = True
    some = np.flatnonzero(likely[(pairs & np.uint64(0xFFFF)).astype(int)])
    for kind, known, length in notices:
        hits = some[np.isin(pairs[some], known)]
        ends = np.minimum(hits + length, text_ends[np.searchsorted(text_ends, hits, "right")])
        counts = np.searchsorted(hits, ends - 1) - np.arange(len(hits))
        starts = np.flatnonzero(counts >= CONFIRMED_SHARE * len(known))
        at = 0
        while at < len(starts):
            rivals = starts[at : np.searchsorted(hits[starts], ends[starts[at]])]
            ranked = rivals[np.argsort(-counts[rivals], kind="stable")].tolist()
            best = next((k for k in ranked if _shared(pairs[hits[k] : ends[k] - 1], known) >= CONFIRMED_SHARE), None)
            if best is None:
                at += len(rivals)
            else:
                yield kind, int(hits[best]), int(ends[best])
                at = int(np.searchsorted(hits[starts], ends[best]))


def _lines(words: Words, start: int, end: int) -> range:
    """The lines that the words from start to end touch."""
    a, b = np.searchsorted(words.first, [start, end - 1], "right").tolist()
    return range(a - 1, b)


def _other_lines(text: str, notices: list[tuple[int, np.ndarray, int]]) -> list[str]:
    """The lines of a text that belong to no passage of a notice."""
    data = np.frombuffer(text.encode(), np.uint8)
    cuts, texts = _paragraphs(data, np.array([0, len(data)]))
    words = split_words(data, cuts, ALPHANUMERIC)
    taken = {line for _, start, end in _passages(words, texts, notices) for line in _lines(words, start, end)}
    return [p for k, p in enumerate(text.split("\n")) if p.strip() and k not in taken]


def _vector(paragraph: str) -> Vectors:
    data = np.frombuffer(paragraph.encode(), np.uint8)
    slots, _ = _slots(split_words(data, np.array([0, len(data)]), ALPHANUMERIC))
    places, counts = np.unique(slots, return_counts=True)
    return Vectors.sparse(DIMENSIONS, places.tolist(), (counts / np.sqrt(max(len(slots), 1))).tolist())


def _altered(notice: str, others: list[str], chance: random.Random) -> str:
    words = [w for w in notice.split() if w.lower() in TELLING or chance.random() > 0.08]
    for _ in range(chance.randrange(4)):
        words.insert(chance.choice([0, len(words)]), chance.choice(others))
    return " ".join(words)


def learn_notices(docs: DataFrame) -> Classifier:
    """Fit on the notices and on the paragraphs of a sample of documents, chosen by hash."""
    spark = docs.sparkSession
    sample = sample_texts(docs, SAMPLE_DOCUMENTS)
    chance = random.Random(3)
    notices = [(k, _pairs(n), len(_hashes(n))) for k, family in enumerate(NOTICES, 1) for n in NOTICES[family]]
    others = [p for row in sample.toLocalIterator() for p in _other_lines(row["text"], notices)]
    model = Classifier(["", *NOTICES], np.zeros((DIMENSIONS, len(NOTICES) + 1)), np.zeros(len(NOTICES) + 1), 0.0, notices)
    others = [p for p in others if not any(_shared(_pairs(p), pairs) >= CONFIRMED_SHARE for _, pairs, _ in notices)] or ["text"]
    chance.shuffle(others)
    known, unseen = others[: len(others) // 2 + 1][:LEARNED_PARAGRAPHS], others[len(others) // 2 :]
    filler = [w for p in known[:FILLER_PARAGRAPHS] for w in p.split()]
    rows = [(0.0, _vector(p)) for p in known]
    rows += [(float(k), _vector(_altered(n, filler, chance) if copy else n)) for k, family in enumerate(NOTICES, 1) for n in NOTICES[family] for copy in range(COPIES)]
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, elasticNetParam=0.2, maxIter=40, standardization=False).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(2))
    model = model._replace(weights=fitted.coefficientMatrix.toArray().T.copy(), intercepts=fitted.interceptVector.toArray())
    data = "\n".join(unseen).encode()
    cuts, _ = _paragraphs(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    chances = _probabilities(model, split_words(np.frombuffer(data, np.uint8), cuts, ALPHANUMERIC))
    return model._replace(least=max(0.5, float(np.quantile(chances[:, 1:].max(1), 1 - FALSE_SHARE))) if len(chances) else 0.5)


def _hashes(paragraph: str) -> np.ndarray:
    data = np.frombuffer(paragraph.encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes


def _pairs(paragraph: str) -> np.ndarray:
    return np.unique(run_hashes(_hashes(paragraph), 2))


def _shared(found: np.ndarray, notice: np.ndarray) -> float:
    return float(np.isin(notice, found).mean()) if len(found) else 0.0


def _probabilities(model: Classifier, words: Words) -> np.ndarray:
    """Each paragraph's probabilities of all classes."""
    slots, owner = _slots(words)
    count = len(words.first) - 1
    size = np.sqrt(np.maximum(np.bincount(owner, minlength=count), 1))
    values = np.column_stack([np.bincount(owner, model.weights[slots, k], count) / size + b for k, b in enumerate(model.intercepts)])
    values = np.exp(values - values.max(1, keepdims=True)) if count else values
    return values / np.maximum(values.sum(1, keepdims=True), 1e-300)


def _wrapped(model: Classifier, words: Words, texts: np.ndarray) -> Iterator[tuple[int, range, float]]:
    """Class, lines and probability of the passages that are predicted to be of their notice's family."""
    passages = list(_passages(words, texts, model.notices))
    if passages:
        first = np.cumsum([0, *(end - start for _, start, end in passages)])
        chances = _probabilities(model, words._replace(hashes=np.concatenate([words.hashes[a:b] for _, a, b in passages]), first=first))
        for (kind, start, end), chance in zip(passages, chances):
            if chance.argmax() == kind and chance[kind] >= model.least:
                yield kind, _lines(words, start, end), float(chance[kind])


def notice_function(spark: SparkSession, model: Classifier):
    """A column function from text to its notices: family, paragraph, probability and confirmed."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<family: string, paragraph: int, probability: double, confirmed: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        known, rows = shared.value, []
        for data, offsets in text_blocks(texts):
            cuts, owners = _paragraphs(data, offsets)
            words = split_words(data, cuts, ALPHANUMERIC)
            chances = _probabilities(known, words)
            best = chances.argmax(1) if len(chances) else np.zeros(0, int)
            notices: dict[tuple[int, int], tuple[float, bool]] = {}
            for p in np.flatnonzero((best > 0) & (chances.max(1, initial=0) >= known.least)).tolist():
                pairs = run_hashes(words.hashes[words.first[p] : words.first[p + 1]], 2)
                match = max(_shared(pairs, notice) for k, notice, _ in known.notices if k == best[p])
                notices[p, int(best[p])] = float(chances[p, best[p]]), match >= CONFIRMED_SHARE
            for kind, lines, chance in _wrapped(known, words, owners):
                if not any(notices.get((p, kind), (0, False))[1] for p in lines):
                    for p in lines:
                        notices.pop((p, kind), None)
                    notices[lines[0], kind] = chance, True
            found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
            first = np.searchsorted(owners, np.arange(len(offsets)))
            for (p, kind), (chance, confirmed) in sorted(notices.items()):
                text = int(owners[p])
                found[text].append({"family": known.families[kind], "paragraph": p - int(first[text]), "probability": chance, "confirmed": confirmed})
            rows += found
        kind = pa.struct([("family", pa.string()), ("paragraph", pa.int32()), ("probability", pa.float64()), ("confirmed", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return find


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence families, with its numbers of predicted and of confirmed notices."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    find = notice_function(spark, learn_notices(docs))
    found = docs.select("doc_id", find("text").alias("notices"))
    confirmed = F.filter("notices", lambda n: n["confirmed"])
    return found.select(
        "doc_id",
        F.concat_ws(",", F.array_sort(F.array_distinct(confirmed["family"]))).alias("families"),
        F.size("notices").cast("long").alias("n_predicted"),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        F.coalesce(F.array_max(confirmed["probability"]), F.lit(0.0)).alias("probability"),
    )
