"""Which tokens of two tokenizers cover the same characters.

Both token sequences of a text are seen as ends of byte ranges, and the ends of
both sides are merged into one ascending sequence. The bytes between two
neighbouring ends lie in exactly one token of each side, and two tokens that
overlap do so between exactly one such pair of ends. So each merged end stands
for one overlap. Where both sides have the same end, a group of tokens closes.

Every pair of tokens whose ranges overlap is a link. How often two token ids
are linked is counted over all texts, and each text is told how common its
links are. Most links belong to a limited number of common pairs: these are
sent to all tasks, and only the remaining rare links are shuffled to meet
their counts.

A text has no tokens if it is null or empty, or if one side's tokens do not
spell it, as with normalised characters. Each row is looked at by itself, so
null or repeated ids and extra columns do no harm.
"""

from __future__ import annotations

import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.bpe import BytePairCodec, codec, default_vocabulary
from stockroom.llm.chunks import joined
from stockroom.llm.pieces import PieceCodec, default_model, piece_codec
from stockroom.llm.tables import stored, table

#: Pairs of ids whose counts are sent to every task; about 50 bytes each.
COMMON_PAIRS = 500_000
BATCH_BYTES = 4 << 20


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens whose ranges overlap, in text order.

    Both arrays ascend strictly and have the same last end.
    """
    ends_a, ends_b = (np.zeros(max(a_ends[-1:], default=0) + 1, bool) for _ in range(2))  # by byte
    ends_a[a_ends] = ends_b[b_ends] = True
    merged = np.flatnonzero(ends_a | ends_b)
    of_a, of_b = ends_a[merged], ends_b[merged]
    return np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b


def _only(ids: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and places of the wanted texts; the others become empty."""
    counts = np.diff(first)
    return ids[np.repeat(wanted, counts)], np.concatenate([[0], np.cumsum(counts * wanted)])


class Aligner:
    """Aligns a byte-level BPE vocabulary (a) with a SentencePiece model (b)."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.a: BytePairCodec = codec(vocabulary)
        self.b: PieceCodec = piece_codec(model)
        self.sizes = pc.binary_length(self.a.spelled).to_numpy(), pc.binary_length(self.b.spelled).to_numpy()
        # every id as text with what follows it: another of its side, the group's other side, the next group
        self.ids = max(map(len, self.sizes))
        self.shown = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.ids)], pa.large_string())

    def align(self, texts: pa.Array) -> pa.Array:
        """For every text its numbers of tokens, groups and links, a digest of its groups, and its linked ids."""
        texts = pc.fill_null(texts, "")
        led = pc.binary_join_element_wise(" ", texts, "")  # the pieces' model adds this blank itself
        a_ids, a_first = self.a.encode(led, special=False)
        b_ids, b_first = self.b.encode(texts)
        whole = led.cast(pa.large_binary())
        spelled = pc.and_(pc.equal(joined(self.a.spelled, a_ids, a_first), whole), pc.equal(joined(self.b.spelled, b_ids, b_first), whole))
        wanted = spelled.to_numpy(zero_copy_only=False)
        a_ids, a_first = _only(a_ids, a_first, wanted)
        b_ids, b_first = _only(b_ids, b_first, wanted)
        a_ends, b_ends = np.cumsum(self.sizes[0][a_ids]), np.cumsum(self.sizes[1][b_ids])
        # texts end together on both sides, so all of them are aligned as one
        at_a, at_b = overlaps(a_ends, b_ends)
        closes = a_ends[at_a] == b_ends[at_b]
        group_a, group_b = at_a[closes], at_b[closes]
        link_first = np.searchsorted(at_a, a_first)
        counts = [np.diff(a_first), np.diff(b_first), np.diff(np.searchsorted(group_a, a_first)), np.diff(link_first)]
        shown = joined(self.shown, self._in_groups(a_ids, b_ids, group_a, group_b), a_first + b_first)
        digests = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in shown.to_pylist()]
        columns = [*map(pa.array, counts), pa.array(digests, pa.string()), self._linked_ids(a_ids[at_a], b_ids[at_b], link_first)]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    def _in_groups(self, a_ids: np.ndarray, b_ids: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
        """Codes of the shown ids, group by group; a group's last places on both sides are given."""
        codes = np.empty(len(a_ids) + len(b_ids), np.int64)
        for ids, own, other, mark in ((a_ids, group_a, np.append(0, group_b + 1), 1), (b_ids, group_b, group_a + 1, 2)):
            last = np.zeros(len(ids), np.int64)
            last[own] = 1
            codes[np.arange(len(ids)) + other[np.cumsum(last) - last]] = ids + self.ids * mark * last
        return codes

    def _linked_ids(self, a_ids: np.ndarray, b_ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Each text's distinct linked pairs of ids, as one number, with how often it has them."""
        kinds = len(self.sizes[0]) * len(self.sizes[1])
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        keys, times = np.unique(text * kinds + a_ids.astype(np.int64) * len(self.sizes[1]) + b_ids, return_counts=True)
        places = np.searchsorted(keys, np.arange(len(first)) * kinds)
        pairs = pa.StructArray.from_arrays([pa.array(keys % kinds), pa.array(times)], ["pair", "times"])
        return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pairs)


@cache
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def align_texts(docs: DataFrame, vocabulary: str, model: bytes, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How both tokenizers' tokens of each row's text overlap, and how common its links are in all texts.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose b id has
    no more frequent partner), count_sum (over the links) and groups_sha256.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, model))
    b_ids = len(piece_codec(model).spelled)

    @F.arrow_udf("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, links: array<struct<pair: bigint, times: bigint>>>")
    def align(texts: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([_aligner(*shared.value).align(texts[a:b]) for a, b in zip(cuts, cuts[1:])])

    rows = docs.select("doc_id", align("text").alias("found")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*")
    rows = stored(rows, "aligned-texts")
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % b_ids))
    counts = stored(counts.select("pair", "count", (F.col("count") == highest).alias("best")), "link-counts")
    common = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(common_pairs))
    met = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(counts.hint("merge"), "pair"))
    sums = met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )


def align_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Align the tokens of every document under a byte-level BPE vocabulary and a SentencePiece model."""
    texts = Path(vocabulary or default_vocabulary()).read_text("utf-8"), Path(model or default_model()).read_bytes()
    return align_texts(table(spark, data_dir, "documents"), *texts)
