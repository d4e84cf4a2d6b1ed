"""Byte-level BPE encoding and decoding of text columns.

The encoding of a word's prefix ends in exactly one token, and that token
follows from the shorter prefixes' last tokens. So the distinct new words of
a batch form a trie that is walked depth first: each node keeps the last token
of its prefix, prefixes that words share are worked out once, and a word's
tokens are read off by following last tokens back from its end.

Nulls encode as empty texts. Texts of any length are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.chunks import chunk_table, id_digests, id_lists, joined, rejoin
from stockroom.llm.tables import table
from stockroom.llm.words import text_blocks

#: How the vocabulary's training split text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: ASCII characters after which a blank may still belong to the white space before it.
_SPACE_BYTES = [*range(0x09, 0x0E), 0x20]
#: Texts worked on together, and the stretches of text and words that a worker remembers at least.
BLOCK_BYTES = 4 << 20
REMEMBERED = 200_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary, with a memory of recent words."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        of_character = _byte_characters()

        def as_bytes(token: str) -> bytes:
            return bytes(of_character[c] for c in token)

        model = parsed["model"]
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}  # of a merged token: rank, left and right part
        for rank, (a, b) in enumerate(pairs):
            left, right = self.ids[as_bytes(a)], self.ids[as_bytes(b)]
            self.ranks[left, right] = rank
            self.halves.setdefault(self.ids[as_bytes(a + b)], (rank, left, right))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.suffixes = ahocorasick.Automaton()  # finds all tokens that end at each place of a word, longest first
        for token, i in self.ids.items():
            self.suffixes.add_word(token.decode("latin-1"), (i, len(token)))
        self.suffixes.make_automaton()
        self.words = regex.compile(WORD_PATTERN)
        named = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_strings = regex.compile(named.encode()) if named else None
        self.remembered: dict[str, bytes] = {}
        self.remembered_before: dict[str, bytes] = {}
        spelled = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.spelled = pa.array(spelled, pa.large_binary())
        self.stable: dict[tuple[int, int], bool] = {}

    def _stays(self, before: int, token: int) -> bool:
        """Whether two neighbouring tokens are what their joined bytes encode to; -1 is a word's start.

        The merges that built the tokens are undone at the boundary, latest
        first. If the parts then facing each other would have merged sooner,
        the boundary would not exist.
        """
        known = self.stable.get((before, token))
        if known is None:
            if before >= 0:
                known = self._faces(before, token, len(self.ranks))
            elif token in self.halves:
                rank, left, right = self.halves[token]
                known = self._stays(-1, left) and self._stays(-1, right) and self._faces(left, right, rank)
            else:
                known = True
            self.stable[before, token] = known
        return known

    def _faces(self, left: int, right: int, rank: int) -> bool:
        """Whether the boundary between two tokens is there until the merge of the given rank."""
        undone = (rank, 0)
        unmerged = (-1, -1, -1)
        while True:
            if (self.ranks.get((left, right), len(self.ranks)), 0) < undone:
                return False
            by_left, by_right = self.halves.get(left, unmerged), self.halves.get(right, unmerged)
            if by_left[0] > by_right[0]:
                undone, left = (by_left[0], 0), by_left[2]
            elif by_right[0] >= 0:
                undone, right = (by_right[0], 1), by_right[1]
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed tokens of distinct words; in sorted order a stack of states walks their trie depth first."""
        out: dict[str, bytes] = {}
        last: list[int] = []
        spans: list[int] = []
        previous = ""
        stays, stable, tokens_ending = self._stays, self.stable, self.suffixes.iter
        for raw, word in sorted((w.encode().decode("latin-1"), w) for w in words):
            done = len(os.path.commonprefix((previous, raw)))
            del last[done:], spans[done:]
            for end, (token, length) in tokens_ending(raw):
                if end < done:
                    continue
                pair = (last[end - length] if length <= end else -1, token)
                if stable[pair] if pair in stable else stays(*pair):
                    last.append(token)
                    spans.append(length)
                    done = end + 1
            tokens, end = array("i"), len(raw)
            while end:
                tokens.append(last[end - 1])
                end -= spans[end - 1]
            tokens.reverse()
            out[word] = tokens.tobytes()
            previous = raw
        return out

    def _tokens(self, chunks: list[str]) -> list[bytes]:
        """Packed tokens of distinct stretches of text.

        What is known is kept in two generations, and what is used moves to
        the younger one, so that common words are never forgotten.
        """
        if len(self.remembered) > REMEMBERED:
            self.remembered, self.remembered_before = {}, self.remembered
            self.stable = {}
        known, before = self.remembered, self.remembered_before

        def unknown(texts: Iterable[str]) -> list[str]:
            missing = []
            for text in texts:
                if text not in known:
                    found = before.get(text)
                    if found is None:
                        missing.append(text)
                    else:
                        known[text] = found
            return missing

        words = {chunk: self.words.findall(chunk) for chunk in unknown(chunks)}
        known.update(self.encode_words(unknown(set(chain.from_iterable(words.values())))))
        known.update({chunk: b"".join(map(known.__getitem__, split)) for chunk, split in words.items() if len(split) != 1})
        return [known[chunk] for chunk in chunks]

    def _special_places(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Begin and end of every string in the block that names a special token."""
        whole = data.tobytes()
        if self.special_strings is None or not self.special_strings.search(whole):
            return []
        bounds = offsets.tolist()
        return [m.span() for a, b in zip(bounds, bounds[1:]) for m in self.special_strings.finditer(whole, a, b)]

    def encode(self, texts: pa.Array, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in one array, and the place where each text's begin.

        With ``special``, strings that name a special token become that token;
        otherwise they are ordinary text.
        """
        ids, first = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for data, offsets in text_blocks(texts, BLOCK_BYTES):
            cuts = _word_starts(data)
            named = self._special_places(data, offsets) if special else []
            for begin, end in named:
                cuts[begin:end] = False
                cuts[[begin, end] if end < len(data) else begin] = True
            chunks = chunk_table(data, offsets, cuts)
            distinct = chunks.distinct.to_pylist()
            packed = self._tokens(distinct)
            if named:
                packed = [np.int32(self.special[c]).tobytes() if c in self.special else p for c, p in zip(distinct, packed)]
            begins = np.zeros(len(packed) + 1, np.int64)
            np.cumsum([len(p) // 4 for p in packed], out=begins[1:])
            block, places = rejoin(chunks, np.frombuffer(b"".join(packed), np.int32), begins)
            ids.append(block)
            first.append(places[1:] + first[-1][-1])
        return np.concatenate(ids), np.concatenate(first)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts whose token ids are given as ``encode`` returns them."""
        return pa.array([str(text, "utf-8", "replace") for text in joined(self.spelled, ids, first).to_pylist()], pa.string())

    def decode_one(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks blanks right after a character that is no white space; no word crosses them.

    Few white-space characters lie beyond ASCII. A blank after a byte that may
    end one is not marked, which only makes a stretch longer.
    """
    marks = data == 0x20
    marks[1:] &= ~np.isin(data[:-1], _SPACE_BYTES)
    after = np.flatnonzero(marks[1:] & (data[:-1] >= 0x80)) + 1
    wide = (data[after - 2] == 0xC2) | np.isin(data[after - 3], [0xE1, 0xE2, 0xE3])
    marks[after[wide]] = False
    return marks


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def codec(definition: str) -> BytePairCodec:
    """One codec for each vocabulary and Python process."""
    return BytePairCodec(definition)


def codec_functions(spark: SparkSession, vocabulary: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode text to token ids and decode ids to text.

    ``vocabulary`` is the path of a byte-level BPE definition on the driver,
    a file of a few megabytes that is sent to every executor once.
    """
    shared = spark.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(*codec(shared.value).encode(texts))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        first = ids.offsets.to_numpy()
        return codec(shared.value).decode(ids.values.to_numpy()[: first[-1]], first)

    return encode, decode


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode its tokens again, and report both results' digests."""
    shared = spark.sparkContext.broadcast(Path(vocabulary or default_vocabulary()).read_text("utf-8"))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids, first = codec(shared.value).encode(texts)
        return pa.StructArray.from_arrays([id_lists(ids, first), codec(shared.value).decode(ids, first)], ["ids", "decoded"])

    return id_digests(table(spark, data_dir, "documents").select("doc_id", there_and_back("text").alias("coded")))
