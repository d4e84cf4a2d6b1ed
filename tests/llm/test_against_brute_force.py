"""The text jobs over a whole small data set, against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from stockroom.llm import decontamination, language_model, near_duplicates, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(spark, data_dir, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}

    def first(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((first(a), first(b)))
                group[high] = low
    expected = {(i, len(s), first(i), first(i) == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates.group_near_duplicates(spark, data_dir).collect()} == expected
    assert any(not kept for *_, kept in expected)


def test_benchmark_hits(spark, data_dir, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set[str]] = {}
    for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect():
        words = word.findall(lowered(r.text or ""))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(r.item_id))
    lengths = {len(w) for w in windows}
    expected = set()
    for i, text in texts.items():
        words = word.findall(lowered(text))
        hit, items = set(), set()
        for length in lengths:
            for k in range(len(words) - length + 1):
                found = windows.get(tuple(words[k : k + length]))
                if found:
                    hit.update(range(k, k + length))
                    items |= found
        expected.add((i, len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    assert {tuple(r) for r in decontamination.benchmark_hits(spark, data_dir).collect()} == expected
    assert any(hit for *_, hit in expected)


def test_secrets(spark, data_dir, texts):
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = {r.doc_id: r for r in secrets.scan_secrets(spark, data_dir).collect()}
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = Counter(kind for _, _, kind, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        row = found.pop(i)
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (kinds["assign"], kinds["access"], kinds["hex"], digest(listed))
    assert not found


def test_plain_scores_of_the_language_model(spark, data_dir, texts):
    tokens = {i: [*WORD.findall(lowered(text)), None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total, kinds = counts.total(), len(counts)
    rows = language_model.score_documents(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    better = [r.score > r.base_score for r in rows if r.held_out and r.n_tokens > 50]
    assert sum(better) > 0.8 * len(better)
