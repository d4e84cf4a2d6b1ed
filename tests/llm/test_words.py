"""Words and their hashes in texts far longer than what is hashed at once."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from stockroom.llm import words


def hashes(text: str) -> np.ndarray:
    return np.concatenate([words.split_words(*block).hashes for block in words.text_blocks(pa.array([text]))])


def test_words_have_the_same_hash_wherever_they_are():
    draw = random.Random(2)
    long = "y" * (words.PIECE_BYTES * 2 + 77)  # spans three pieces
    kinds = ["a", "B", "word", "é", "a\0b", "z" * 999, long]
    text = [*draw.choices(kinds[:-1], k=30_000), long, *draw.choices(kinds[:-1], k=30_000), long, "a"]
    alone = {kind: hashes(kind)[0] for kind in kinds}
    assert len(set(alone.values())) == len(kinds)
    assert hashes("  ".join(text)).tolist() == [alone[kind] for kind in text]
    assert hashes("WORD")[0] == alone["word"] and len(hashes("a\0b c")) == 2


def test_a_text_of_fifty_megabytes():
    found = hashes("one two three " * 3_700_000)
    assert len(found) == 11_100_000 and len(set(found[:3])) == 3
    assert (found.reshape(-1, 3) == found[:3]).all()
