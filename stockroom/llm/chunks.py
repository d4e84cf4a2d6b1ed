"""Texts as sequences of recurring chunks, so that each distinct chunk is worked on once.

A block of texts is cut into chunks, the distinct ones become a table, and
what was found for each chunk is put back at every place where it occurs. The
cuts are made on UTF-8 bytes with numpy and the table by Arrow, so no Python
code runs for a single occurrence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ChunkTable(NamedTuple):
    """The distinct chunks of a block; text i consists of places[first[i] : first[i + 1]]."""

    distinct: pa.Array
    places: np.ndarray
    first: np.ndarray


def chunk_table(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, separators: bool = False) -> ChunkTable:
    """Cut a block of texts before each byte marked in ``starts``; a text also starts a chunk.

    With ``separators`` the marked bytes themselves are in no chunk.
    """
    begins = starts.copy()
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    edges = np.append(np.flatnonzero(begins), len(data))
    first = np.searchsorted(edges[:-1], offsets)
    if separators:
        edges[1:] -= np.cumsum(starts[edges[:-1]])
        data = data[~starts]
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
    return ChunkTable(coded.dictionary, coded.indices.to_numpy(), first)


def rejoin(chunks: ChunkTable, values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's values in one array, and the place where each text's begin.

    ``values[begins[k] : begins[k + 1]]`` is what belongs to the distinct chunk k.
    """
    lengths = np.diff(begins)[chunks.places]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(begins[chunks.places] - ends[:-1], lengths) + np.arange(ends[-1])
    return values[source], ends[chunks.first]


def joined(parts: pa.Array, codes: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each text the concatenated bytes of the parts that its codes name."""
    taken = parts.take(pa.array(codes))
    _, offsets, data = taken.buffers()
    places = np.frombuffer(offsets, np.int64)[taken.offset :][first] if len(codes) else np.zeros(len(first), np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(places), data])


def id_lists(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """One list of ids for each text."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))


def id_digests(coded: DataFrame) -> DataFrame:
    """Number and digests of each document's ids and decoded text, from a struct column ``coded`` of both."""
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
