"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Operators that look at every word of every document call this inside Spark
tasks. All separators are ASCII, so words are cut and hashed on UTF-8 bytes
without decoding them. Work goes block by block, which keeps a task's memory
near the size of one block or of its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Powers are kept for this many bytes; longer texts are hashed in pieces.
PIECE_BYTES = 1 << 20
_ODD_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _fold_table(separators: bytes) -> np.ndarray:
    """For every byte its lower-case form, or 0 where it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 65  # a NUL character may be part of a word; no folded byte is a capital
    table[list(separators)] = 0
    return table


#: Words are runs without white space.
SPACED = _fold_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a block of texts; text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD_BASE))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    def up(base: int) -> np.ndarray:
        out = np.full(PIECE_BYTES, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(_ODD_BASE), up(pow(_ODD_BASE, -1, 1 << 64))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes and offsets, in blocks of about ``limit`` bytes.

    Nulls count as empty texts. A text longer than the limit is a block of
    its own. Every text is in exactly one block, in the order given.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_places(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in a block, and each text's first word; ``inside`` marks the words' bytes."""
    size = len(inside)
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins, ends = inside.copy(), np.zeros(size + 1, bool)
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[1:] = inside
    ends[1:size] &= ~inside[1:]
    ends[edges] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """Cut a block into words and hash each one's lower-cased bytes."""
    folded = table[data]
    starts, ends, first = word_places(folded != 0, offsets)
    up, down = _powers()
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(data):
        # a word that reaches into the next piece gets its hash from both
        to = min(at + PIECE_BYTES, len(data))
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(_byte_values()[folded[at:to]] * up[: to - at], out=sums[1:])
        some = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, to))
        begin, end = starts[some], ends[some]
        inner = np.maximum(begin - at, 0)
        part = (sums[np.minimum(end, to) - at] - sums[inner]) * down[inner]
        hashes[some] += part * _power_at(np.maximum(at - begin, 0))
        at = to
    return Words(mix(hashes + (ends - starts).astype(np.uint64)), starts, ends, first)


def _power_at(exponents: np.ndarray) -> np.ndarray:
    """The odd base to each exponent; only words that began in an earlier piece have one above 0."""
    out = np.ones(len(exponents), np.uint64)
    for k in np.flatnonzero(exponents):
        out[k] = pow(_ODD_BASE, int(exponents[k]), 1 << 64)
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words, by its first word."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, np.uint64)
    for k in range(length):
        total += hashes[k : k + count] * np.uint64(pow(_ODD_BASE, 2 * k + 1, 1 << 64))
    return mix(total)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and each text's first run.

    A text with some words but fewer than ``length`` has one run, its whole
    sequence. A text without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(runs, out=first[1:])
    out = np.zeros(first[-1], np.uint64)
    long = np.repeat(counts >= length, runs)
    place = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    out[long] = run_hashes(words.hashes, length)[place[long]]
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        out[first[i]] = run_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i]))[0]
    return out, first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the new first places."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values) + 1, bool)
    keep[1:-1] = values[1:] != values[:-1]
    keep[first] = True
    before = np.zeros(len(values) + 1, np.int64)
    np.cumsum(keep[:-1], out=before[1:])
    return values[keep[:-1]], before[first]
