"""Toxicity scores from gradient-boosted trees over a few dense features.

A text's features are shares of its words or characters: words of a lexicon,
such words near a second-person pronoun, such words in disguise (``1d1ot``),
capitals, punctuation and obfuscated words. The lexicon holds words known as
insults and those that the labels show to be typical of toxic texts. The trees
are fitted on one part of the labelled rows, and an isotonic regression on the
other part turns their output into probabilities.

Null and empty texts have the features of a text without words and get a score
like any other. Labels of documents that are missing, and null labels, are
left out; of repeated labels the highest counts. If the labelled rows do not
hold both classes, every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import stored, table
from stockroom.llm.words import ALPHANUMERIC, Words, split_words, text_blocks

#: Labelled rows that the model is fitted on, at most; beyond it a sample by hash is taken.
LABELLED_ROWS = 20_000
#: Score from which on a text counts as toxic.
TOXIC_SCORE = 0.7
#: Toxic texts that must have a word, and their least share of its texts, for the lexicon to take it.
LEXICON_TEXTS, LEXICON_SHARE = 5, 0.6
#: Learned words at most; the most frequent ones are taken.
LEXICON_WORDS = 500
#: Words between an insult and a pronoun that count as near.
NEAR_WORDS = 5

INSULTS = "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool imbecile".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi te ton vous votre usted tus".split()

#: Like the usual word table, but characters that stand in for letters are read as those.
_DISGUISED = ALPHANUMERIC.copy()
for _shown, _meant in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}.items():
    _DISGUISED[ord(_shown)] = ord(_meant)


def _hashes(words: list[str], table: np.ndarray) -> np.ndarray:
    data = " ".join(words).encode()
    return np.unique(split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), table).hashes)


def _per_text(marks: np.ndarray, words: Words) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks)])
    return np.diff(sums[words.first]).astype(float)


def features(texts: pa.Array, lexicon: list[str]) -> np.ndarray:
    """One row of features for each text."""
    plain, disguised, persons = _hashes(lexicon, ALPHANUMERIC), _hashes(lexicon, _DISGUISED), _hashes(SECOND_PERSON, ALPHANUMERIC)
    rows = []
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets, ALPHANUMERIC)
        insults, addressed = np.isin(words.hashes, plain), np.flatnonzero(np.isin(words.hashes, persons))
        places = np.flatnonzero(insults)
        near = np.zeros(len(insults), bool)
        if len(addressed) and len(places):
            after = np.searchsorted(addressed, places)
            gaps = [np.abs(addressed[np.clip(k, 0, len(addressed) - 1)] - places) for k in (after, after - 1)]
            near[places] = np.minimum(*gaps) <= NEAR_WORDS
        read = split_words(data, offsets, _DISGUISED)
        found = _per_text(insults, words)
        hidden = np.maximum(_per_text(np.isin(read.hashes, disguised), read) - found, 0)
        shares = []
        mark = (data < 128) & (ALPHANUMERIC[data] == 0) & (data > 32)
        inside = np.zeros(len(data), bool)
        inside[1:-1] = mark[1:-1] & (ALPHANUMERIC[data[:-2]] > 0) & (ALPHANUMERIC[data[2:]] > 0)
        count = np.maximum(np.diff(words.first), 1)
        for chosen in ((data >= 65) & (data <= 90), mark, (data == 33) | (data == 63), inside):
            sums = np.concatenate([[0], np.cumsum(chosen)])
            shares.append(np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1))
        rows.append(np.column_stack([found / count, np.log1p(found), _per_text(near, words) / count, hidden / count, np.log1p(hidden), *shares]))
    return np.concatenate(rows) if rows else np.zeros((0, 9))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Known insults and the words typical of toxic texts among labelled rows (text, toxic)."""
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word"))
    counts = words.where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    typical = counts.where((F.col("toxic") >= LEXICON_TEXTS) & (F.col("toxic") >= LEXICON_SHARE * F.col("texts")))
    learned = typical.orderBy(F.desc("toxic"), "word").limit(LEXICON_WORDS).collect()
    return sorted({*INSULTS, *(r["word"] for r in learned)})


def toxicity_scorer(labelled: DataFrame):
    """Fit on labelled rows (doc_id, text, toxic) and return a function that adds a score column.

    The function takes a DataFrame and the names of its text column and of the
    score column to add.
    """
    total = labelled.count()
    slot = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000))
    sample = stored(labelled.where(slot < int(1_000_000 * min(1.0, LABELLED_ROWS / max(total, 1)))).select("doc_id", "text", F.col("toxic").cast("double").alias("toxic")), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return lambda docs, text, score: docs.withColumn(score, F.lit(0.0))
    for_trees = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(4)) > 0
    shared = sample.sparkSession.sparkContext.broadcast(learn_lexicon(sample.where(for_trees)))

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = features(texts, shared.value)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    def output(model, rows: DataFrame, text: str) -> DataFrame:
        measured = rows.withColumn("_features", array_to_vector(measure(F.col(text))))
        scored = model.transform(measured)
        return scored.withColumn("_raw", vector_to_array("_output")[1]).drop("_features", "_output")

    training = sample.where(for_trees).withColumn("_features", array_to_vector(measure("text"))).select("_features", "toxic")
    training = stored(training.coalesce(4), "toxicity-features")
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=5)
    trees.setProbabilityCol("_output").setRawPredictionCol("").setPredictionCol("")
    model = trees.fit(training)
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_score").fit(output(model, sample.where(~for_trees), "text"))

    def score(docs: DataFrame, text: str, score: str) -> DataFrame:
        scored = calibration.transform(output(model, docs, text))
        return scored.withColumn(score, F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0))).drop("_raw", *(["_score"] if score != "_score" else []))

    return score


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their toxicity label: doc_id, text and toxic."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a third of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    training = labelled_documents(docs, table(spark, data_dir, "labels")).where(~held_out(F.col("doc_id")))
    scored = toxicity_scorer(training)(docs, "text", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose score stays below TOXIC_SCORE, by a model fitted on all labels."""
    whole = docs.select(F.struct("*").alias("doc"))  # so that no column's name can clash
    scored = toxicity_scorer(labelled_documents(docs, labels))(whole, "doc.text", "toxicity")
    return scored.where(F.col("toxicity") < TOXIC_SCORE).select("doc.*")
