"""Runs of words keep exact keys however many runs a corpus has."""

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm import language_model


def test_runs_are_numbered_within_their_shard():
    bases = np.array([0, 1 << 61, (1 << 61) + 10])
    before = np.array([bases[1] + 3, -1, bases[1] + 1, bases[1] + 3])
    sent = language_model._in_shards(before, np.array([5, 6, 7, 5]), bases, 30)
    keys, counts = language_model._received(pa.Table.from_batches([sent]))
    assert sent["shard"].to_pylist() == [1]
    assert keys.tolist() == [1 << 30 | 7, 3 << 30 | 5] and counts.tolist() == [1, 2]


def test_a_shard_with_too_many_runs_is_refused():
    bases = [np.array([0, 1 << 40]), np.array([0, 1 << 40])]
    model = language_model.Model("", 3, bases, 0, 0, {}, 0, 1.0, {})
    with pytest.raises(ValueError, match="shuffle partitions"):
        language_model._add_runs(None, model, 3)
