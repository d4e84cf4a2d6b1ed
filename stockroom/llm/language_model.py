"""An interpolated modified Kneser-Ney n-gram model of a corpus, and text scores from it.

Spark counts words and runs of up to ``order`` words. The model is a set of
arrays in shards: words by their hash, with their counts and numbers of
preceding words; longer runs beside the run that they continue. For each run
the model knows where its continuations start; they are its possible next words
in ascending order. The longest runs have their counts, shorter ones the number
of different words before them. The totals that discounts need are stored for
runs with many continuations and summed up for the others. Tasks write the
shards to the shared checkpoint folder, and scoring tasks map them into memory,
so they read only the pages they use.

Tokens are lower-cased words without white space, and one end after each text.
Starts before each text give its first words a full context. Null texts count as
empty and have only the end. Unknown words share what the discounts leave for
them. A model of no text at all gives every token the same probability.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import table
from stockroom.llm.words import split_words, text_blocks
from stockroom.sources.workspace import run_folder

START, END = np.uint64(1), np.uint64(2)
#: Bytes of text looked up at once, and runs that a task counts before it sends them on.
TEXT_BYTES, RUNS_AT_ONCE = 1 << 22, 4_000_000
#: Runs with more continuations than these have stored totals.
SUMMED = 4


class Model(NamedTuple):
    """What all tasks know of a model: its folder, its shards' first numbers and its discounts."""

    folder: str
    order: int
    bases: list[np.ndarray]  # for runs of each length from 1 the first number in each shard, and how many there are
    tokens: int
    known: int  # distinct words and the end
    discounts: dict[int, np.ndarray]  # by length of run
    pairs: int
    left_over: float  # what the word discounts free, spread over all words and the unknown
    filled: dict[str, set[int]]  # shards that have an array of each name

    @property
    def bits(self) -> int:
        """Bits of a run's key that hold its last word."""
        return int(self.bases[0][-1]).bit_length()


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def _write(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a name of its own first, so that a repeated task leaves a whole file."""
    system, path = _file_system(folder)
    partial = f"{path}/{name}-{np.random.default_rng().integers(1 << 62):x}"
    with system.open_output_stream(partial) as out:
        np.save(out, values)
    system.move(partial, f"{path}/{name}.npy")


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as the largest one needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@cache
def _mapped(folder: str, name: str) -> np.ndarray:
    """An array of the model, mapped from the shared folder or, if that is no mounted one, from a copy."""
    system, path = _file_system(f"{folder}")
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r").view(np.ndarray)
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(f"{path}/{name}.npy") as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.load(copy.name, mmap_mode="r").view(np.ndarray)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _look_up(model: Model, hashes: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """For each shard that has some of the sorted word hashes: its number, their slice, their places there and which were found."""
    shards = len(model.bases[0]) - 1
    cuts = np.searchsorted(_shard(hashes, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        if shard in model.filled["words"]:
            part = slice(cuts[shard], cuts[shard + 1])
            known = _mapped(model.folder, f"words-{shard}")
            places = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
            yield shard, part, places, known[places] == hashes[part]


def _by_shard(numbers: np.ndarray, bases: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that holds some of the numbers, and where these are. Negative numbers are in none."""
    # the few different shard numbers sort much faster than the numbers themselves
    shards = np.searchsorted(bases, numbers, "right").astype(np.min_scalar_type(len(bases)))
    order = np.argsort(shards, kind="stable")
    cuts = np.searchsorted(shards[order], np.arange(1, len(bases) + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        part = order[cuts[shard] : cuts[shard + 1]]
        # ascending numbers read a shard's arrays from front to back; the low bits carry the places along
        bits = len(part).bit_length()
        sorted_places = np.sort(((numbers[part] - bases[shard]) << bits) | np.arange(len(part)))
        yield shard, part[sorted_places & ((1 << bits) - 1)]


def _tokens(texts: pa.Array, starts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of distinct token hashes, all tokens as places among them, and the first token of each text.

    Every text has so many starts before its words and its end after them.
    """
    for data, offsets in text_blocks(texts, TEXT_BYTES):
        words = split_words(data, offsets)
        first = words.first + (starts + 1) * np.arange(len(words.first))
        hashes = np.full(first[-1], START)
        texts_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        hashes[np.arange(len(words.hashes)) + (starts + 1) * texts_of + starts] = words.hashes
        hashes[first[1:] - 1] = END
        # dictionary encoding hashes the tokens, so only distinct ones are sorted
        coded = pa.array(hashes).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        order = np.argsort(distinct)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        yield distinct[order], rank[coded.indices.to_numpy()], first


def _ids(model: Model, distinct: np.ndarray) -> np.ndarray:
    ids = np.full(len(distinct), -1, np.int64)
    for shard, part, places, found in _look_up(model, distinct):
        ids[part] = np.where(found, places + model.bases[0][shard], -1)
    return ids


def _before(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the number of the run that ends before it, or -1 where there is none."""
    before = np.concatenate([[-1], runs[:-1]])
    before[first[:-1]] = -1
    return before


def _find_runs(model: Model, length: int, before: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
    """Look up runs by the run before their last word, and that word.

    For each shard that has some of them: its number, which runs, their places
    there or -1, and the runs before with the stretch of their continuations.
    """
    bases = model.bases[length - 2]
    for shard, part in _by_shard(before, bases):
        if shard not in model.filled[f"runs{length}"]:
            continue
        starts, words = (_mapped(model.folder, f"{name}{length}-{shard}") for name in ("starts", "runs"))
        context, wanted = before[part] - bases[shard], last[part]
        begin, end = starts[context].astype(np.int64), starts[context + 1].astype(np.int64)
        low, open_ones = begin.copy(), np.flatnonzero(end - begin > 1)
        at, beyond, asked = begin[open_ones], end[open_ones], wanted[open_ones]
        while len(open_ones):  # a binary search within every stretch at once, for the last word up to the one asked
            middle = (at + beyond) >> 1
            after = words[middle] > asked
            at, beyond = np.where(after, at, middle), np.where(after, middle, beyond)
            low[open_ones] = at
            more = beyond - at > 1
            if not more.all():
                open_ones, at, beyond, asked = open_ones[more], at[more], beyond[more], asked[more]
        found = begin < end
        found[found] = words[low[found]] == wanted[found]
        yield shard, part, np.where(found, low, -1), (context, begin, end)


def _run_ids(model: Model, length: int, before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers of runs, -1 for unknown ones."""
    ids = np.full(len(last), -1, np.int64)
    for shard, part, places, _ in _find_runs(model, length, before, last):
        ids[part] = np.where(places < 0, -1, places + model.bases[length - 1][shard])
    return ids


def _kinds(counts: np.ndarray) -> np.ndarray:
    """For each count itself, and whether it is 1, 2 or more."""
    return np.column_stack([counts, counts == 1, counts == 2, counts > 2]).astype(np.int64)


def _totals(model: Model, length: int, shard: int, context: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run the sum of its continuations' counts, and what discounts take from them."""
    counts, wide = (_mapped(model.folder, f"{name}{length}-{shard}") for name in ("counts", "wide"))
    discounts = model.discounts[length]
    total, taken, many = np.zeros(len(context)), np.zeros(len(context)), end - begin > SUMMED
    stored = _mapped(model.folder, f"totals{length}-{shard}")[np.searchsorted(wide, context[many].astype(wide.dtype))]
    total[many], taken[many] = stored[:, 0], stored[:, 1:] @ discounts[1:]
    some = np.flatnonzero(~many)
    for k in range(SUMMED):
        some = some[begin[some] + k < end[some]]
        own = counts[begin[some] + k]
        total[some] += own
        taken[some] += discounts[np.minimum(own, 3)]
    return total, taken


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte place by byte place, as high bytes are mostly alike."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


#: Sorted keys are sent as their differences.
SENT = "shard bigint, size bigint, keys binary, counts binary"


def _to_send(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each shard with its keys and their counts."""
    rows = [(shard, len(keys), _packed(np.diff(keys, prepend=0)), _packed(counts.astype(np.uint32))) for shard, keys, counts in parts]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["shard", "size", "keys", "counts"])


def _received(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys and counts of a shard, from every task that sent some."""
    sizes = rows["size"].to_pylist()
    keys = [np.cumsum(_unpacked(data.as_py(), size, np.int64)) for data, size in zip(rows["keys"], sizes)]
    counts = [_unpacked(data.as_py(), size, np.uint32) for data, size in zip(rows["counts"], sizes)]
    return np.concatenate(keys), np.concatenate(counts).astype(np.int64)


def _discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, from the numbers of counts of 1 to 4."""
    n1, n2, n3, n4 = counts_of_counts
    y = n1 / max(n1 + 2 * n2, 1)
    d = np.array([0, 1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)])
    return np.clip(d, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _how_often(counts: np.ndarray, most: int) -> np.ndarray:
    return np.bincount(np.minimum(counts, most + 1), minlength=most + 2)[1 : most + 1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, counts = [np.array([START])], [np.array([0])]
        for distinct, places, _ in _tokens(batch["text"], 1):
            hashes.append(distinct)
            counts.append(np.where(distinct == START, 0, np.bincount(places, minlength=len(distinct))))
        keys, sums = _summed(np.concatenate(hashes), np.concatenate(counts))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], ["word", "count"])


def learn_model(texts: DataFrame, order: int = 3) -> Model:
    """Count the words of a text column and its runs of two to ``order`` words, and store the model."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = texts.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "language-model")
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    texts = texts.select("text")

    def write_words(key: tuple, rows: pa.Table) -> pa.Table:
        hashes, counts = rows["word"].to_numpy().view(np.uint64), rows["count"].to_numpy()
        order = np.argsort(hashes)
        _write(folder, f"words-{key[0].as_py()}", hashes[order])
        _write(folder, f"counts-{key[0].as_py()}", _narrow(counts[order]))
        return pa.table({"shard": [key[0].as_py()], "words": [len(hashes)], "known": [int((counts > 0).sum())], "tokens": [int(counts.sum())]})

    counted = texts.mapInArrow(_count_words, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
    shard = F.shiftright(F.shiftrightunsigned("word", 32) * shards, 32)
    written = counted.groupBy(shard.alias("shard")).applyInArrow(write_words, "shard bigint, words bigint, known bigint, tokens bigint").collect()
    sizes = np.zeros(shards, np.int64)
    for row in written:
        sizes[row["shard"]] = row["words"]
    bases = np.concatenate([[0], np.cumsum(sizes)])
    model = Model(folder, order, [bases], sum(r["tokens"] for r in written), sum(r["known"] for r in written), {k: np.zeros(4) for k in range(1, order + 1)}, 0, 1.0, {"words": {r["shard"] for r in written}})

    for length in range(2, order + 1):
        model = _add_runs(texts, model, length)
    return model


def _in_shards(before: np.ndarray, last: np.ndarray, bases: np.ndarray, bits: int) -> pa.RecordBatch:
    """Count runs, and send each to the shard of the run before its last word, numbered within that shard."""
    parts = []
    for shard, part in _by_shard(before, bases):
        parts.append((shard, *np.unique(((before[part] - bases[shard]) << bits) | last[part], return_counts=True)))
    return _to_send(parts)


def _write_counts(model: Model, length: int, shard: int, starts: np.ndarray, counts: np.ndarray) -> None:
    """Write the counts of a shard's runs, and the totals of those beginnings that have many continuations."""
    wide = np.flatnonzero(np.diff(starts.astype(np.int64)) > SUMMED)
    sums = np.zeros((len(counts) + 1, 4), np.int64)
    np.cumsum(_kinds(counts), axis=0, out=sums[1:])
    _write(model.folder, f"counts{length}-{shard}", _narrow(counts))
    _write(model.folder, f"wide{length}-{shard}", _narrow(wide))
    _write(model.folder, f"totals{length}-{shard}", _narrow(sums[starts[wide + 1]] - sums[starts[wide]]))


def _add_runs(texts: DataFrame, model: Model, length: int) -> Model:
    """Store the runs of a length, and count for those one word shorter the different words before them."""
    bits, longest = model.bits, length == model.order
    of_words = length == 2  # the runs one word shorter are single words
    if int(np.diff(model.bases[length - 2]).max()).bit_length() + bits > 63:
        raise ValueError("too many runs in a shard; set more shuffle partitions")

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for distinct, places, first in _tokens(batch["text"], model.order - 1):
                runs = words = _ids(model, distinct)[places]
                for shorter in range(2, length):
                    runs = _run_ids(model, shorter, _before(runs, first), words)
                waiting.append((_before(runs, first), words))
                size += len(words)
                if size >= RUNS_AT_ONCE:
                    yield _in_shards(*map(np.concatenate, zip(*waiting)), model.bases[length - 2], bits)
                    waiting, size = [], 0
        if size:
            yield _in_shards(*map(np.concatenate, zip(*waiting)), model.bases[length - 2], bits)

    def write_runs(key: tuple, rows: pa.Table) -> pa.Table:
        shard, bases = key[0].as_py(), model.bases[length - 2]
        keys, counts = _summed(*_received(rows))
        context, last = keys >> bits, keys & ((1 << bits) - 1)
        starts = np.searchsorted(context, np.arange(bases[shard + 1] - bases[shard] + 1))
        _write(model.folder, f"starts{length}-{shard}", _narrow(starts))
        _write(model.folder, f"runs{length}-{shard}", _narrow(last))
        if longest:
            _write_counts(model, length, shard, starts, counts)
        predicted = last != _ids(model, np.array([START]))[0]
        # the same runs without their first word
        if of_words:
            sent = _in_shards(last[predicted], np.zeros(predicted.sum(), np.int64), model.bases[0], bits)
        else:
            before = _mapped(model.folder, f"{'runs' if length == 3 else 'endings'}{length - 1}-{shard}")[context].astype(np.int64)
            if not longest:
                _write(model.folder, f"endings{length}-{shard}", _run_ids(model, length - 1, before, last))
            sent = _in_shards(before[predicted], last[predicted], model.bases[length - 3], bits)
        about = np.array([shard, len(keys), *_how_often(counts, 4)], np.int64)
        return pa.Table.from_batches([sent, _to_send([(-1, about, np.zeros(len(about)))])])

    def write_preceding(key: tuple, rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        endings, counts = _received(rows)
        if shard < 0:
            return pa.table({"shard": [shard], "pairs": [0], "values": [endings.tolist()]})
        endings, counts = _summed(endings, counts)
        if of_words:
            preceding = np.zeros(model.bases[0][shard + 1] - model.bases[0][shard], np.int64)
            preceding[endings >> bits] = counts
            _write(model.folder, f"preceding-{shard}", _narrow(preceding))
        else:
            starts, last = (_mapped(model.folder, f"{name}{length - 1}-{shard}") for name in ("starts", "runs"))
            known = (np.repeat(np.arange(len(starts) - 1), np.diff(starts.astype(np.int64))) << bits) | last.astype(np.int64)
            preceding = np.zeros(len(known), np.int64)
            preceding[np.searchsorted(known, endings)] = counts
            _write_counts(model, length - 1, shard, starts, preceding)
        return pa.table({"shard": [shard], "pairs": [int(preceding.sum())], "values": [_how_often(preceding, 4).tolist()]})

    runs = texts.mapInArrow(count_runs, SENT).groupBy("shard").applyInArrow(write_runs, SENT)
    results = runs.groupBy("shard").applyInArrow(write_preceding, "shard bigint, pairs bigint, values array<bigint>").collect()
    about = np.array([v for r in results if r["shard"] < 0 for v in r["values"]], np.int64).reshape(-1, 6)
    shorter = [r for r in results if r["shard"] >= 0]
    often = np.sum([r["values"] for r in shorter] or [[0] * 4], axis=0)
    sizes = np.zeros(len(model.bases[0]) - 1, np.int64)
    sizes[about[:, 0]] = about[:, 1]
    filled = {f"runs{length}": set(about[:, 0].tolist()), "preceding" if of_words else f"counts{length - 1}": {r["shard"] for r in shorter}}
    discounts = model.discounts | {length - 1: _discounts(often)}
    if longest:
        filled[f"counts{length}"] = filled[f"runs{length}"]
        discounts[length] = _discounts(about[:, 2:].sum(0))
    model = model._replace(bases=[*model.bases, np.concatenate([[0], np.cumsum(sizes)])], filled=model.filled | filled, discounts=discounts)
    total = sum(r["pairs"] for r in shorter)
    if of_words and total:
        rest = max(model.known - often[:2].sum(), 0)
        model = model._replace(pairs=total, left_over=float(discounts[1][1:] @ [*often[:2], rest]) / total)
    return model


def _score(model: Model, distinct: np.ndarray, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text of a block its known tokens, base score and score."""
    counts, ids = np.zeros(len(distinct)), np.full(len(distinct), -1, np.int64)
    chance = np.full(len(distinct), model.left_over / (model.known + 1))
    for shard, part, at, found in _look_up(model, distinct):
        ids[part] = np.where(found, at + model.bases[0][shard], -1)
        counts[part] = np.where(found, _mapped(model.folder, f"counts-{shard}")[at], 0)
        if shard in model.filled["preceding"]:
            preceding = np.where(found, _mapped(model.folder, f"preceding-{shard}")[at], 0).astype(np.int64)
            chance[part] += np.maximum(preceding - model.discounts[1][np.minimum(preceding, 3)], 0) / model.pairs
    runs = words = ids[places]
    result = chance[places]
    for length in range(2, model.order + 1):
        discounts, before = model.discounts[length], _before(runs, first)
        runs = np.full(len(words), -1, np.int64)
        for shard, part, at, beginnings in _find_runs(model, length, before, words):
            runs[part] = np.where(at < 0, -1, at + model.bases[length - 1][shard])
            if shard in model.filled[f"counts{length}"]:
                seen = np.where(at < 0, 0, _mapped(model.folder, f"counts{length}-{shard}")[at]).astype(np.int64)
                total, taken = _totals(model, length, shard, *beginnings)
                own = (seen - discounts[np.minimum(seen, 3)]).clip(0) + taken * result[part]
                result[part] = np.where(total > 0, own / np.maximum(total, 1), result[part])
    predicted = np.flatnonzero(distinct[places] != START)
    owner = np.searchsorted(first, predicted, "right") - 1
    word = places[predicted]
    base = np.log10((counts[word] + 0.5) / (model.tokens + 0.5 * (model.known + 1)))
    size = len(first) - 1
    return np.bincount(owner, counts[word] > 0, size).astype(np.int64), np.bincount(owner, base, size), np.bincount(owner, np.log10(result[predicted]), size)


def text_scorer(spark: SparkSession, model: Model):
    """A column function from text to n_tokens, n_known, base_score and score (log10 probabilities)."""
    shared, order = spark.sparkContext.broadcast(model), model.order
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [(np.diff(first) - order + 1, *_score(shared.value, distinct, places, first)) for distinct, places, first in _tokens(texts, order - 1)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[], [], [], []]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)

    return score


def score_documents(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score every document with a model of runs of up to ``order`` words that has not seen the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = learn_model(docs.where(~held_out), order)
    scored = docs.select("doc_id", held_out.alias("held_out"), text_scorer(spark, model)("text").alias("scored"))
    perplexity = F.pow(F.lit(10.0), -F.col("scored.score") / F.col("scored.n_tokens"))
    return scored.select(
        "doc_id", "held_out", "scored.n_tokens", "scored.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "scored.base_score", "scored.score", perplexity.alias("perplexity")
    )
