"""Finding and removing benchmark passages in training documents.

A benchmark item's windows are its runs of ten words; an item with fewer words
is one window. Words are runs of ASCII letters, digits and characters beyond
ASCII, lower-cased in ASCII. The windows' hashes go to all tasks in blocks of
a fixed size, and every task scans its documents' windows against each block.
Each hit is verified word by word.

Null texts and texts without words have no windows and no hits. Repeated items
count once. An item without an id marks words but is not listed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockroom.llm.tables import table
from stockroom.llm.words import ALPHANUMERIC, Words, run_hashes, split_words, text_blocks

WINDOW_WORDS = 10
#: Characters of benchmark text whose windows are held in memory at once.
BLOCK_CHARACTERS = 20_000_000

_SPAN = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("item", pa.string())])


class Windows(NamedTuple):
    """Windows of one length: sorted hashes, each with its words and the item that has them."""

    hashes: np.ndarray
    words: list[bytes]
    items: list[int]


def _spelled(data: np.ndarray, words: Words, at: int, length: int) -> bytes:
    return b" ".join(ALPHANUMERIC[data[a:b]].tobytes() for a, b in zip(words.starts[at : at + length], words.ends[at : at + length]))


def item_windows(items: list[tuple[str | None, str]]) -> dict[int, Windows]:
    """All windows of the benchmark items by their number of words."""
    found: dict[int, dict[tuple[int, bytes, int], None]] = {}
    at = 0
    for data, offsets in text_blocks(pa.array([text for _, text in items], pa.string())):
        words = split_words(data, offsets, ALPHANUMERIC)
        for k, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
            length = min(WINDOW_WORDS, int(end - first))
            if length:
                for place, value in enumerate(run_hashes(words.hashes[first:end], length).tolist(), first):
                    found.setdefault(length, {})[value, _spelled(data, words, place, length), at + k] = None
        at += len(offsets) - 1
    out = {}
    for length, rows in found.items():
        hashes, spelled, owners = zip(*sorted(rows))
        out[length] = Windows(np.array(hashes, np.uint64), list(spelled), list(owners))
    return out


def _spans(data: np.ndarray, words: Words, windows: dict[int, Windows]) -> list[list[tuple[int, int, int]]]:
    """For each text, the joined runs of words that an item's windows cover, as (first, end, item)."""
    hits: list[tuple[int, int, int, int]] = []
    for length, known in windows.items():
        hashes = run_hashes(words.hashes, length)
        low = np.searchsorted(known.hashes, hashes)
        places = np.flatnonzero(known.hashes[np.minimum(low, len(known.hashes) - 1)] == hashes)
        texts = np.searchsorted(words.first, places, "right") - 1
        inside = places + length <= words.first[texts + 1]
        for place, text in zip(places[inside].tolist(), texts[inside].tolist()):
            spelled, k = _spelled(data, words, place, length), int(low[place])
            start = place - int(words.first[text])
            while k < len(known.words) and known.hashes[k] == hashes[place]:
                if known.words[k] == spelled:
                    hits.append((text, known.items[k], start, start + length))
                k += 1
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(words.first) - 1)]
    for text, item, start, end in sorted(hits):
        spans = out[text]
        if spans and spans[-1][2] == item and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]), item)
        else:
            spans.append((start, end, item))
    return out


def _scanner(spark: SparkSession, items: list[tuple[str | None, str]]):
    shared = spark.sparkContext.broadcast((item_windows(items), [item_id for item_id, _ in items]))

    @F.arrow_udf("struct<n_words: bigint, spans: array<struct<first_word: int, end_word: int, item: string>>>")
    def scan(documents: pa.Array) -> pa.Array:
        counts, spans = [], []
        windows, ids = shared.value
        for data, offsets in text_blocks(documents):
            words = split_words(data, offsets, ALPHANUMERIC)
            counts.append(np.diff(words.first))
            spans += _spans(data, words, windows)
        rows = [[{"first_word": a, "end_word": b, "item": ids[k]} for a, b, k in found] for found in spans]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(rows, pa.list_(_SPAN))], ["n_words", "spans"])

    return scan


def _covered(spans: Column) -> Column:
    """Number of words in the union of (first_word, end_word) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end_word"] - F.greatest(span["first_word"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], span["end_word"]).alias("end"), (seen["words"] + new).alias("words"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["words"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """Add a column with each document's words that benchmark windows cover.

    ``into`` is a struct of n_words, n_hit, items (sorted ids as text) and
    spans (first_word, end_word). The benchmark may be of any size: it is read
    in blocks of BLOCK_CHARACTERS, each scanned against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    results, block, held = [], [], 0
    for item_id, words in items.toLocalIterator():
        block.append((item_id, words))
        held += len(words)
        if held >= BLOCK_CHARACTERS:
            results.append(_scanner(spark, block)(F.col(text)))
            block, held = [], 0
    if block or not results:
        results.append(_scanner(spark, block)(F.col(text)))
    columns = [f"_scan_{k}" for k in range(len(results))]
    scanned = docs.withColumns(dict(zip(columns, results)))
    spans = F.flatten(F.array(*(F.col(f"{c}.spans") for c in columns)))
    found = F.struct(
        F.col(f"{columns[0]}.n_words").alias("n_words"),
        _covered(spans).alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(spans.getField("item")))).alias("items"),
        F.array_distinct(F.array_sort(F.transform(spans, lambda s: F.struct(s["first_word"].alias("first_word"), s["end_word"].alias("end_word"))))).alias("spans"),
    )
    return scanned.withColumn(into, found).drop(*columns)


@F.arrow_udf(StringType())
def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given spans of words; all else stays as it is."""
    out: list[str] = []
    rows = iter(spans)
    for data, offsets in text_blocks(texts):
        words = split_words(data, offsets, ALPHANUMERIC)
        for k, first in enumerate(words.first[:-1]):
            kept, at = [], int(offsets[k])
            for span in next(rows).as_py() or ():
                kept.append(data[at : max(at, int(words.starts[first + span["first_word"]]))])
                at = max(at, int(words.ends[first + span["end_word"] - 1]))
            kept.append(data[at : int(offsets[k + 1])])
            out.append(b"".join(p.tobytes() for p in kept).decode())
    return pa.array(out, pa.string())


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with all benchmark passages cut out of their texts."""
    whole = docs.select(F.struct("*").alias("doc"))
    found = find_benchmark_passages(whole, benchmark, "doc.text")
    cut = F.when(F.col("found.n_hit") > 0, cut_words("doc.text", "found.spans")).otherwise(F.col("doc.text"))
    return found.select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents in which no benchmark window occurs."""
    whole = docs.select(F.struct("*").alias("doc"))  # so that no column's name can clash
    found = find_benchmark_passages(whole, benchmark, "doc.text")
    return found.where(F.col("found.n_hit") == 0).select("doc.*")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every document how many of its words lie in benchmark passages, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
