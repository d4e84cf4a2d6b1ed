"""Periodic stretches of words: where a text repeats the same few words over and over.

A run is a stretch that has a period, is long enough for it, and ends where
the period does. Its beginning and the place one period later start the same
words, up to the run's end; the words before the two places differ, and so do
those after the common part. So a run is a maximal pair of equal stretches
that lie close together, and no pair has to be extended to find its run.

The pairs come from the LCP-interval tree of each text's sorted suffixes,
walked from the leaves up. An interval stands for words that occur at several
places. It keeps these places in text order with the class of their left
word. Where intervals join, the right words differ; two places with different
left-word classes then form a maximal pair. Only places next to each other
are compared: an equal stretch that overlaps itself by three quarters repeats
at its smallest period, so the place one smallest period later is the next
one. Larger periods of the same stretch are multiples and are dropped.

A text in which no few words in a row occur twice has no runs, so its suffixes
are not sorted. Null texts have no words. Rows stay as they are, whether their
ids are null, repeated or missing, and texts of any length are read whole.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.words import SPACED, mix, run_hashes, text_blocks, word_places

#: A run has at least this many words, and at least this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4


def _shortest_pair(min_words: int, min_periods: int) -> int:
    """The fewest words that both stretches of a run's pair have in common."""
    if min_periods < 3:
        raise ValueError("runs need three periods at least")
    return min(max(min_words - period, (min_periods - 1) * period) for period in range(1, min_words + 1))


def _may_have_runs(codes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Texts in which some ``length`` words in a row occur again; rarely also others, but none is left out."""
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stretches = run_hashes(mix(codes.astype(np.uint64)), length)
    whole = texts[: len(stretches)] == texts[length - 1 :]
    texts, keys = texts[: len(stretches)][whole], stretches[whole]
    keys = mix(keys + texts.astype(np.uint64))
    order = np.argsort(keys)
    return np.unique(texts[order[1:]][keys[order[1:]] == keys[order[:-1]]])


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Places of a text's words, ordered by the words from there to the end."""
    size, known = len(words), 1
    _, rank = np.unique(words, return_inverse=True)
    while True:
        key = (rank + 1) * (size + 1)
        key[:-known] += rank[known:] + 1
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order]) != 0
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        if changes.all():
            return order
        known *= 2


def common_words(words: list[int], order: list[int]) -> list[int]:
    """For each suffix but the first in order, how many words it begins with in common with the one before."""
    size = len(words)
    before = [-1] * size
    for a, b in zip(order, order[1:]):
        before[b] = a
    common = [0] * size
    length = 0
    for place, other in enumerate(before):
        if other < 0:
            length = 0
            continue
        end = size - max(place, other)
        while length < end and words[place + length] == words[other + length]:
            length += 1
        common[place] = length
        length -= length > 0
    return [common[place] for place in order]


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a text's numbered words, in that order."""
    shortest = _shortest_pair(min_words, min_periods)
    order = sorted_suffixes(words).tolist()
    words = words.tolist()
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], two: list[int], length: int) -> list[int]:
        """Unite the places of two children of an interval, and note the maximal pairs that are runs."""
        if len(one) < len(two):
            one, two = two, one
        reach = length // (min_periods - 1)
        for place in two:
            at = bisect_left(one, place)
            for other in one[max(at - 1, 0) : at + 1]:
                period = abs(place - other)
                start = min(place, other)
                # the left-word classes differ, or the pair could be extended to the left
                if period <= reach and length + period >= min_words and (start == 0 or words[place - 1] != words[other - 1]):
                    run = start, length + period
                    found[run] = min(found.get(run, period), period)
        if len(two) * 16 < len(one):
            for place in two:
                insort(one, place)
        else:
            one += two
            one.sort()
        return one

    waiting: list[tuple[int, list[int]]] = []  # intervals that lack their last children: common words and places
    for place, length in zip(order, [*common_words(words, order)[1:], 0]):
        places = [place]
        while waiting and waiting[-1][0] >= max(length, shortest):
            above, others = waiting.pop()
            places = join(others, places, above)
        if length >= shortest:
            waiting.append((length, places))
    return sorted((start, length, period) for (start, length), period in found.items())


def _block_runs(data: np.ndarray, offsets: np.ndarray, min_words: int, min_periods: int) -> pa.Array:
    inside = SPACED[data] != 0
    starts, ends, first = word_places(inside, offsets)
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[inside])])
    codes = words.dictionary_encode().indices.to_numpy()
    steps = np.zeros(len(codes) + 1, np.int64)  # +1 and -1 where the repeated part of a run begins and ends
    found, counts = [np.zeros((0, 3), np.int64)], np.zeros(len(first), np.int64)
    for text in _may_have_runs(codes, first, _shortest_pair(min_words, min_periods)).tolist():
        runs = np.array(periodic_runs(codes[first[text] : first[text + 1]], min_words, min_periods), np.int64).reshape(-1, 3)
        np.add.at(steps, first[text] + runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, first[text] + runs[:, 0] + runs[:, 1], -1)
        found.append(runs)
        counts[text + 1] = len(runs)
    kept = np.cumsum(steps)[:-1] == 0
    places = np.concatenate([[0], np.cumsum(kept)])[first]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(places, pa.int32()), words.filter(pa.array(kept)).cast(pa.string())), " ")
    columns = [pa.array(column) for column in np.concatenate(found).T]
    runs = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def find_runs(text: Column | str, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """A text's runs by start and period, and its words with every run cut down to its first period.

    Words are divided by white space and compared exactly; starts, lengths and
    periods are counted in words.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        blocks = [_block_runs(*block, min_words, min_periods) for block in text_blocks(texts)]
        return pa.concat_arrays(blocks)

    return found(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all runs and the collapsed text."""
    found = docs.select("doc_id", find_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
