"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector over hashed runs of two and three bytes of its
lower-cased letters. A language's training vectors are clustered, so that
different kinds of text in it have centroids of their own. A text gets the
language of the centroid with the highest cosine, and is marked as rejected
when it is farther from it than almost all training texts were.

Texts that are null or have no letter get ``und`` with score 0. Without any
training text, that holds for all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import sample_texts, table
from stockroom.llm.words import ALPHANUMERIC, mix, text_blocks

#: Texts of each language that the model is fitted on, at most.
SAMPLE_TEXTS = 400
DIMENSIONS = 4096
CENTROIDS = 4
#: Share of training texts that a centroid's distance bound leaves out.
REJECTED_SHARE = 0.005
TEXTS_AT_ONCE = 256
UNDETERMINED = "und"

_LETTERS = ALPHANUMERIC.copy()
_LETTERS[ord("0") : ord("9") + 1] = 0


class Centroids(NamedTuple):
    languages: list[str]  # of each centroid
    vectors: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def run_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed letter runs, a dense row for each text, in small blocks."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for data, offsets in text_blocks(texts[at : at + TEXTS_AT_ONCE]):
            folded = _LETTERS[data].astype(np.uint32)
            of_text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            counts = np.zeros((len(offsets) - 1) * DIMENSIONS)
            pairs = (folded[:-1] << 8) | folded[1:]
            triples = (pairs[:-1] << 8) | folded[2:]
            for length, runs in ((2, pairs), (3, triples)):
                whole = (of_text[: len(runs)] == of_text[length - 1 :]) & (runs & 0xFFFF > 0)
                slots = mix(runs[whole].astype(np.uint64) + np.uint64(length << 32)) % np.uint64(DIMENSIONS)
                counts += np.bincount(of_text[: len(runs)][whole] * DIMENSIONS + slots.astype(np.int64), minlength=len(counts))
            yield counts.reshape(-1, DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, count: int) -> np.ndarray:
    """Centroids of unit vectors by cosine; each starts at the row farthest from those before it."""
    chosen = [int(np.argmax(rows @ rows.mean(0)))]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(1))))
    centres = rows[chosen]
    for _ in range(15):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.array([rows[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
    return centres


def learn_centroids(labelled: DataFrame) -> Centroids:
    """Fit on rows of text and lang; of each language a sample by hash is gathered on the driver."""
    sample = sample_texts(labelled.where("lang is not null"), SAMPLE_TEXTS, "lang")

    @F.arrow_udf("array<float>")
    def count_runs(texts: pa.Array) -> pa.Array:
        rows = [pa.array(list(np.log1p(block).astype(np.float32)), pa.list_(pa.float32())) for block in run_counts(texts)]
        return pa.concat_arrays(rows) if rows else pa.array([], pa.list_(pa.float32()))

    rows = sample.select("lang", count_runs("text").alias("runs")).toArrow()
    if not len(rows):
        return Centroids([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0))
    counts = np.array(rows["runs"].combine_chunks().flatten(), np.float32).reshape(-1, DIMENSIONS)
    langs = np.array(rows["lang"].to_pylist())
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    vectors = _unit(counts * weights)
    names, centres, bounds = [], [], []
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        found = _cluster(own, CENTROIDS)
        likeness = own @ found.T
        nearest = likeness.argmax(1)
        overall = np.quantile(likeness.max(1), REJECTED_SHARE)
        names += [lang] * len(found)
        centres.append(found)
        bounds += [float(np.quantile(likeness[nearest == k, k], REJECTED_SHARE)) if (nearest == k).sum() > 20 else float(overall) for k in range(len(found))]
    return Centroids(names, np.concatenate(centres), weights, np.array(bounds))


def language_function(spark: SparkSession, model: Centroids):
    """A column function from text to a struct of lang, score (the cosine) and rejected."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        known = shared.value
        langs, scores, rejected = [], [], []
        for counts in run_counts(texts) if known.languages else ():
            likeness = _unit(np.log1p(counts) * known.weights) @ known.vectors.T
            best = likeness.argmax(1)
            top = likeness[np.arange(len(best)), best]
            langs += [known.languages[k] for k in best]
            scores += np.clip(top, 0, 1).tolist()
            rejected += (top < known.bounds[best]).tolist()
        if not known.languages:
            langs, scores, rejected = [UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    def identify(text: Column) -> Column:
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)

    return identify


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's language with a model that has not seen the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    identify = language_function(spark, learn_centroids(docs.where(~held_out)))
    named = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
