"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such sketches estimate how alike two texts are, how far one is contained in
the other and how many distinct shingles a text has. Sketches of parts merge
into the sketch of the whole: it is the k smallest of all their hashes.

A shingle is five neighbouring words, lower-cased in ASCII; a text of one to
four words has one shingle, its whole sequence. Null, empty and blank texts
have an empty fingerprint. Two empty fingerprints are fully alike, an empty
and a filled one not at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stockroom.llm.words import distinct_per_text, shingles, split_words, text_blocks

SHINGLE_WORDS = 5
#: Hashes in a fingerprint: the standard error of a likeness is at most 0.5 / sqrt(SKETCH_SIZE).
SKETCH_SIZE = 128
_HASH_RANGE = float(2**63)


@F.arrow_udf(ArrayType(LongType()))
def fingerprint(texts: pa.Array) -> pa.Array:
    """The smallest shingle hashes of each text in ascending order."""
    kept, sizes = [], []
    for data, offsets in text_blocks(texts):
        hashes, first = shingles(split_words(data, offsets), SHINGLE_WORDS)
        hashes, first = distinct_per_text(hashes >> np.uint64(1), first)
        counts = np.diff(first)
        rank = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
        kept.append(hashes[rank < SKETCH_SIZE].view(np.int64))
        sizes.append(np.minimum(counts, SKETCH_SIZE))
    places = np.zeros(len(texts) + 1, np.int32)
    np.cumsum(np.concatenate(sizes) if sizes else [], out=places[1:])
    return pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(kept) if kept else [], pa.int64()))


def _smallest_of_both(a: Column, b: Column) -> Column:
    return F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts."""
    both = _smallest_of_both(a, b)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    full = F.lit(float(SKETCH_SIZE - 1)) * F.lit(_HASH_RANGE) / F.element_at(sketch, -1)
    return F.when(F.size(sketch) < SKETCH_SIZE, F.size(sketch).cast("double")).otherwise(full)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1."""
    union = distinct_shingles(_smallest_of_both(part, whole))
    share = resemblance(part, whole) * union / distinct_shingles(part)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def merge_fingerprints(sketches: DataFrame, key: str, sketch: str) -> DataFrame:
    """One fingerprint for all parts with the same key: columns ``key`` and ``sketch``.

    Each task keeps the smallest hashes of every key before the shuffle, so a
    key that holds a large share of the parts does not fill one task.
    """
    hashes = sketches.select(F.col(key), F.explode_outer(sketch).alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last())))
    smallest = ranked.where(F.col("rank") <= SKETCH_SIZE)
    return smallest.groupBy(key).agg(F.array_sort(F.collect_list("hash")).alias(sketch))


def compare_edits(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts, their edited forms and their neighbours, with likenesses.

    Takes doc_id, text, edited and next_text, one output row for each row.
    """
    sketches = edits.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("own"),
        fingerprint("edited").alias("changed"),
        fingerprint("next_text").alias("next"),
    )
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.concat_ws(",", F.col("own").cast("array<string>")).alias("fingerprint"),
        F.concat_ws(",", F.col("changed").cast("array<string>")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("n_shingles"),
        containment(F.col("changed"), F.col("own")).alias("edited_contained"),
    )
