"""SentencePiece encoding and decoding of text columns.

A piece may begin with white space markers but never has one after another
character. So no piece crosses the start of a marked word, which is a run of
markers and what follows up to the next run, and a text's ids are those of its
marked words in order. Each block of texts is turned into a table of distinct
marked words, the library segments every row of that table once, and the ids
are joined back by position. The table is one of a block and not of the whole
corpus: joining every word of every text with a table of all words would
shuffle more than the texts themselves.

Models whose pieces do cross markers, or whose normaliser rewrites text, are
refused, as their words can't be segmented apart. Nulls encode as empty texts,
which have no ids. Texts of any length are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stockroom.llm.chunks import chunk_table, id_digests, id_lists, rejoin
from stockroom.llm.tables import table
from stockroom.llm.words import text_blocks

MARKER = "▁"
BLOCK_BYTES = 4 << 20


class PieceCodec:
    """Encoder and decoder of one SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = parsed.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("the model's normaliser changes more than white space")
        if any(re.search(f"[^{MARKER}]{MARKER}", piece.piece) for piece in parsed.pieces):
            raise ValueError("the model has pieces across white space")
        self.library = SentencePieceProcessor(model_proto=model)
        self.marker_ids = [self.library.piece_to_id(MARKER)]
        pieces = ((piece.piece, piece.type == piece.BYTE) for piece in parsed.pieces)
        spelled = [bytes([int(text[3:5], 16)]) if byte else text.replace(MARKER, " ").encode() for text, byte in pieces]
        self.spelled = pa.array(spelled, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the place where each text's begin."""
        texts = pc.replace_substring(texts, MARKER, " ")
        ids, first = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for data, offsets in text_blocks(texts, BLOCK_BYTES):
            space = data == 0x20
            opens = space.copy()  # the first marker of each run; the library puts it back before every word
            opens[1:] &= ~space[:-1]
            opens[offsets[:-1][offsets[:-1] < len(data)]] = False  # a text's first marker is not in its bytes
            words = chunk_table(data, offsets, opens, separators=True)
            segmented = self.library.encode(words.distinct.to_pylist(), num_threads=1)
            segmented = [found or self.marker_ids for found in segmented]  # white space at a text's end
            begins = np.zeros(len(segmented) + 1, np.int64)
            np.cumsum([len(found) for found in segmented], out=begins[1:])
            block, places = rejoin(words, np.fromiter(chain.from_iterable(segmented), np.int32, begins[-1]), begins)
            ids.append(block)
            first.append(places[1:] + first[-1][-1])
        return np.concatenate(ids), np.concatenate(first)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts whose ids are given as ``encode`` returns them."""
        texts = (self.library.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(first[:-1], first[1:]))
        return pa.array(texts, pa.string())


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def piece_codec(model: bytes) -> PieceCodec:
    """One codec for each model and Python process."""
    return PieceCodec(model)


def piece_functions(spark: SparkSession, model: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode text to piece ids and decode ids to text.

    ``model`` is the path of a model file on the driver. Its content, some
    hundred kilobytes, is sent to every executor once.
    """
    shared = spark.sparkContext.broadcast(Path(model).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(*piece_codec(shared.value).encode(texts))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return piece_codec(shared.value).decode(ids.values.to_numpy(), ids.offsets.to_numpy())

    return encode, decode


def encode_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document into pieces, decode them again, and report both results' digests."""
    shared = spark.sparkContext.broadcast(Path(model or default_model()).read_bytes())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids, first = piece_codec(shared.value).encode(texts)
        return pa.StructArray.from_arrays([id_lists(ids, first), piece_codec(shared.value).decode(ids, first)], ["ids", "decoded"])

    return id_digests(table(spark, data_dir, "documents").select("doc_id", there_and_back("text").alias("coded")))
