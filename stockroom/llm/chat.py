"""Conversations as token sequences for training a chat model.

A turn is one reserved start token, the role, a reserved separator, the text
and a reserved end token. Role and text are encoded separately as ordinary
text, so nothing in them can become a reserved token. Strings in them that
look like control strings are also escaped, so that the formatted text reads
back without doubt. The loss mask marks the tokens of assistant texts.

Turns stay one row each, with the place of their first token in the
conversation, so a conversation of any length never has to fit into one row.
Null roles and texts count as empty. Turns with the same number are ordered by
role and text, repeated rows are repeated turns, and rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.bpe import BytePairCodec, codec

#: The control strings of the template; their ids follow the vocabulary's last id.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLE = "assistant"

_TURN = pa.struct([("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())), ("formatted", pa.string())])


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _control_ids(texts: BytePairCodec) -> list[int]:
    return [len(texts.spelled) + k for k in range(len(CONTROL))]


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Add to conv_id, turn, role and text the columns ids, loss, formatted and first_token.

    ``vocabulary`` is the text of a byte-level BPE definition.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids: array<int>, loss: array<boolean>, formatted: string>")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        known = codec(shared.value)
        start, separator, end = (np.array([i], np.int32) for i in _control_ids(known))
        roles_escaped, escaped = ([escape(t or "") for t in column.to_pylist()] for column in (roles, texts))
        role_ids, role_first = known.encode(pa.array(roles_escaped, pa.string()), special=False)
        text_ids, text_first = known.encode(pa.array(escaped, pa.string()), special=False)
        rows = []
        for k, (role, text) in enumerate(zip(roles_escaped, escaped)):
            head = np.concatenate([start, role_ids[role_first[k] : role_first[k + 1]], separator])
            body = text_ids[text_first[k] : text_first[k + 1]]
            steps = np.zeros(len(head) + len(body) + 1, np.int8)
            if role == LEARNED_ROLE and len(body):
                steps[len(head)], steps[len(head) + len(body)] = 1, -1
            rows.append({"ids": np.concatenate([head, body, end]), "loss": np.cumsum(steps).astype(bool), "formatted": f"{CONTROL[0]}{role}{CONTROL[1]}{text}{CONTROL[2]}"})
        return pa.array(rows, _TURN)

    coded = turns.select("conv_id", "turn", "role", "text", encode("role", "text").alias("coded"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = coded.withColumn("first_token", F.coalesce(F.sum(F.size("coded.ids").cast("long")).over(before), F.lit(0)))
    return placed.select("conv_id", "turn", "role", "text", "coded.*", "first_token")


def _read_turn(texts: BytePairCodec, ids: list[int], loss: list[bool]) -> tuple[str, str, str]:
    """Role, text and learned text of a turn, from its tokens alone."""
    start, separator, end = _control_ids(texts)
    if ids[0] != start or ids[-1] != end or ids.count(separator) != 1:
        raise ValueError("not a formatted turn")
    middle = ids.index(separator)
    learned = [i for i, used in zip(ids, loss) if used]
    return tuple(unescape(texts.decode_one(part)) for part in (ids[1:middle], ids[middle + 1 : -1], learned))


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read formatted turns back from their tokens and digest each conversation.

    Each task reads its conversations turn by turn in order and keeps only
    running digests, so long conversations need no more memory than short ones.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)
    columns = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = codec(shared.value), None
        done: list[tuple] = []

        def finish() -> None:
            if seen:
                conv_id, turns, n_turns, learned, loss_chars, chars = seen
                done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))

        def batch() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(columns.values())], list(columns))
            done.clear()
            return rows

        for received in batches:
            for row in received.to_pylist():
                if seen is None or seen[0] != row["conv_id"]:
                    finish()
                    seen = [row["conv_id"], hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, text, learned = _read_turn(known, row["ids"], row["loss"])
                seen[1].update(f"{role}\n{text}\n".encode())
                seen[2] += 1
                seen[3].update(learned.encode())
                seen[4] += len(learned)
                seen[5] += len(row["formatted"])
            yield batch()
        finish()
        yield batch()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_token")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.select("conv_id", "ids", "loss", "formatted").mapInArrow(digest, schema)
