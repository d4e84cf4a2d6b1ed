"""Groups of near-duplicate documents, found with MinHash and verified exactly.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold, and a group is all that is reachable over links.

1. Every text gets two small collections of keys, each key made of a few
   minhashes. A table key is a pair of one key from either collection, so m
   times m tables need minhashes for only 2 m keys. Two documents that reach
   the threshold share a table key but in one case of MISSED.
2. Documents that share a table key are put into one cluster, through the
   smallest document of each key and never as pairs.
3. Each cluster is verified on the full shingle sets with sparse matrix
   products. Large clusters are cut into blocks, and every two blocks meet in
   one task, so that no link is lost and no task holds a whole cluster.

Equal sets are linked directly and compared once. Texts without words, and
null texts, have empty sets and are linked with nothing, as are rows without a
doc_id. Rows that repeat a doc_id count as one document with all their links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.tables import stored, table
from stockroom.llm.words import distinct_per_text, mix, shingles, split_words, text_blocks

#: Minhashes in a key of a collection, and the chance that a link at the threshold shares no table key.
KEY_MINHASHES = 3
MISSED = 1e-4
#: Documents and characters of a cluster's block; a task verifies two blocks.
BLOCK_DOCUMENTS, BLOCK_CHARACTERS = 1000, 10_000_000
_COLUMNS_AT_ONCE = 4096


def collection_size(threshold: float) -> int:
    """Keys in each collection: both must have one that agrees."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - threshold**KEY_MINHASHES))


def shingle_sets(docs: DataFrame, length: int, threshold: float) -> DataFrame:
    """Size, identity and key collections of every document's shingle set."""
    count = 2 * collection_size(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, count * KEY_MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            at = 0
            for data, offsets in text_blocks(batch["text"]):
                values, first = distinct_per_text(*shingles(split_words(data, offsets), length))
                sizes = np.diff(first)
                filled = np.flatnonzero(sizes)
                identity = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((count, len(sizes)), np.uint64)
                if len(filled):
                    starts = first[filled]
                    identity[0, filled] = np.add.reduceat(values, starts)
                    identity[1, filled] = np.add.reduceat(mix(values), starts)
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(values * factor, starts)
                        keys[k // KEY_MINHASHES, filled] = mix(keys[k // KEY_MINHASHES, filled] + least)
                places = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * count)
                columns = [batch["doc_id"][at : at + len(sizes)], pa.array(sizes), *(pa.array(i.view(np.int64)) for i in identity)]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(places, pa.array(keys.T.ravel().view(np.int64)))], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])
                at += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>")


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the keys of both collections. Within a batch, only the smallest document of a table key stays open."""
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            keys = part["keys"].flatten().to_numpy().view(np.uint64).reshape(len(part), 2, -1)
            size = keys.shape[2]
            tables = np.arange(size * size, dtype=np.uint64).reshape(size, size)
            pairs = mix(keys[:, 0, :, None] * np.uint64(3) + mix(keys[:, 1, None, :] + tables)).ravel()
            ids = np.repeat(part["doc_id"].to_numpy(), size * size)
            order = np.lexsort((ids, pairs))
            pairs, ids = pairs[order], ids[order]
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(ids), pa.array(_leaders(pairs, ids, None))], ["key", "doc_id", "leader"])


def _leaders(keys: np.ndarray, ids: np.ndarray, before: tuple[int, int] | None) -> np.ndarray:
    """For sorted keys, the first document of each; ``before`` is the key and leader just before them."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    leaders = ids[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    if before is not None and len(keys):
        leaders = np.where(keys == before[0], before[1], leaders)
    return leaders


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each table key to its first one; rows arrive sorted by key."""
    before = None
    for batch in batches:
        keys, ids, leaders = (batch[c].to_numpy() for c in ("key", "doc_id", "leader"))
        still_open = ids == leaders
        found = leaders.copy()
        if still_open.any():
            found[still_open] = _leaders(keys[still_open], ids[still_open], before)
            before = keys[still_open][-1], found[still_open][-1]
        edges = np.unique(np.column_stack([ids, found])[ids != found], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])


def candidate_links(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all documents sharing a table key."""
    keys = sets.select("doc_id", "keys").mapInArrow(_table_keys, "key bigint, doc_id bigint, leader bigint")
    # rows that a batch has linked already need not meet the others of their key
    spread = F.when(F.col("doc_id") == F.col("leader"), F.lit(0)).otherwise(F.col("doc_id"))
    dealt = keys.repartition(F.col("key"), spread).sortWithinPartitions("key", "doc_id")
    return dealt.mapInArrow(_stars, "a bigint, b bigint").distinct()


def verified_groups(texts: pa.Array, length: int, threshold: float) -> np.ndarray:
    """For each text the first text that it is connected with over verified links."""
    values, owners, sizes = [], [], []
    for data, offsets in text_blocks(texts):
        found, first = distinct_per_text(*shingles(split_words(data, offsets), length))
        values.append(found)
        owners.append(np.repeat(np.arange(len(first) - 1), np.diff(first)) + sum(map(len, sizes)))
        sizes.append(np.diff(first))
    values, owners, sizes = np.concatenate(values), np.concatenate(owners), np.concatenate(sizes)
    percent = round(100 * threshold)
    while True:  # shingles of one text only are in no intersection, and who has too many of them has no link
        _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
        shared = counts[columns] > 1
        held = np.bincount(owners[shared], minlength=len(sizes))
        keep = shared & (100 * held >= percent * sizes)[owners]
        if keep.all():
            break
        values, owners = values[keep], owners[keep]
    groups = np.arange(len(sizes))
    if not len(values):
        return groups
    rows, places = np.unique(owners, return_inverse=True)
    common = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(columns, kind="stable")
    cuts = np.searchsorted(columns[order], np.arange(0, len(counts) + _COLUMNS_AT_ONCE, _COLUMNS_AT_ONCE))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = np.zeros((len(rows), min(_COLUMNS_AT_ONCE, len(counts))), np.float32)
        part[places[order[a:b]], columns[order[a:b]] - k * _COLUMNS_AT_ONCE] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    union = sizes[rows][:, None] + sizes[rows][None, :] - common
    linked = 100 * common >= percent * union
    labels = np.arange(len(rows))
    while True:
        least = np.where(linked, labels, len(rows)).min(1)
        least = np.minimum(labels, least)[np.minimum(labels, least)]
        if (least == labels).all():
            break
        labels = least
    groups[rows] = rows[labels]
    return groups


def _verified_links(docs: DataFrame, clusters: DataFrame, length: int, threshold: float) -> DataFrame:
    """Edges between documents of the same cluster (node, component) that verification connects."""
    # both sides grow with the corpus, so neither is ever sent to all tasks
    members = docs.join(clusters.hint("merge"), F.col("doc_id") == F.col("node")).select("doc_id", "text", "component", F.char_length("text").alias("chars"))
    members = stored(members, "cluster-texts")
    sizes = members.groupBy("component").agg(F.count("*").alias("documents"), F.sum("chars").alias("chars"))
    blocks = F.ceil(F.greatest(F.col("documents") / BLOCK_DOCUMENTS, F.col("total") / BLOCK_CHARACTERS)).cast("int")
    sizes = sizes.withColumnRenamed("chars", "total").where("documents > 1").select("component", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = members.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(other))
    dealt = dealt.select("doc_id", "text", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group["doc_id"].to_numpy()
        text = group["text"].combine_chunks()
        roots = ids[verified_groups(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, length, threshold)]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    return dealt.groupBy("component", "one", "two").applyInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, length: int = 5, threshold: float = 0.8) -> DataFrame:
    """Each row's doc_id, n_shingles and component_id, the smallest doc_id of its group."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = stored(shingle_sets(texts, length, threshold), "shingle-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"), F.min("keys").alias("keys"))
    first = stored(first, "distinct-sets")
    clusters = connected_components(candidate_links(first.select(F.col("first").alias("doc_id"), "keys")))
    links = _verified_links(texts.where("doc_id is not null"), clusters, length, threshold)
    copies = filled.join(first, ["set_a", "set_b", "n_shingles"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(copies))
    return sets.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without the near duplicates of others; of each group the smallest doc_id stays.

    Only texts are compared: rows that repeat a doc_id or lack one are
    documents like any other. A missing doc_id counts as the greatest.
    """
    # the rows are stored with numbers of their own, as those must not change between steps
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = stored(near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id"), "text-groups")
    several = groups.groupBy("component_id").agg(F.count("*").alias("size")).where("size > 1").select("component_id")
    grouped = groups.join(several, "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    kept = grouped.groupBy("component_id").agg(first.alias("first")).select("component_id", "first.row")
    dropped = grouped.select("row").join(kept.select("row"), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 % alike."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), length=3, threshold=0.85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
