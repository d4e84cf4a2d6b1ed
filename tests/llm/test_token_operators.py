"""Piece encoding, token alignment and periodic runs against the tokenizers' libraries and plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockroom.llm import bpe, pieces, token_alignment
from stockroom.llm.periodic_runs import run_digests
from stockroom.llm.tables import table

# made up: blanks of all kinds, markers, control strings and characters outside the vocabularies
PARTS = ["a", "word", "tokenization ", " ", "  ", "\n", "\t", "\0", "\x85", "　", "▁", "é", "漢字", "'ll", "1234", "<s>", "<0x41>", "<|endoftext|>", "..."]


def odd_texts(count: int) -> list[str | None]:
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(count)]
    return [None, "", " ", "x" * 5000, "many words " * 20_000, *made, *made[:3]]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i % 7 else None, text, "own", "own") for i, text in enumerate(odd_texts(400))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, row string")


@pytest.fixture(scope="module")
def libraries():
    words = Tokenizer.from_file(bpe.default_vocabulary())
    words.encode_special_tokens = True
    return words, SentencePieceProcessor(model_file=pieces.default_model())


def test_piece_ids_and_texts_equal_the_library(spark, odd_docs, libraries):
    encode, decode = pieces.piece_functions(spark, pieces.default_model())
    for text, ids, back in odd_docs.select("text", encode("text").alias("ids"), decode(encode("text"))).collect():
        assert ids == libraries[1].encode(text or "")
        assert back == (libraries[1].decode(ids) if ids else "")


def test_pieces_across_white_space_are_refused():
    model = pieces.sentencepiece_model_pb2.ModelProto.FromString(Path(pieces.default_model()).read_bytes())
    model.pieces.add(piece="of▁the", score=0.0)
    with pytest.raises(ValueError, match="white space"):
        pieces.PieceCodec(model.SerializeToString())


def byte_ends(spelled: list[bytes]) -> list[int]:
    ends = [0]
    for token in spelled:
        ends.append(ends[-1] + len(token))
    return ends


def plain_alignment(text: str | None, libraries) -> tuple[list[int], list[int], list[str], list[tuple[int, int]]]:
    """Ids of both sides, groups and links of one text, by comparing all ranges."""
    words, library = libraries
    shown = {c: b for c, b in bpe._byte_characters().items()}
    encoded = words.encode(f" {text}", add_special_tokens=False) if text else None
    if not encoded or "▁" in text:
        return [], [], [], []
    a, b = encoded.ids, library.encode(text)
    a_ends = byte_ends([bytes(shown[c] for c in token) for token in encoded.tokens])
    b_ends = byte_ends([b"?" if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode() for i in b])
    assert a_ends[-1] == b_ends[-1]
    links, groups, before = [], [], 0
    j = 0
    for i in range(len(a)):
        while j and b_ends[j] > a_ends[i]:
            j -= 1
        while j < len(b) and b_ends[j] < a_ends[i + 1]:
            if b_ends[j + 1] > a_ends[i]:
                links.append((a[i], b[j]))
            j += 1
        j -= 1
    for end in sorted(set(a_ends) & set(b_ends))[1:]:
        sides = [",".join(str(ids[k]) for k in range(len(ids)) if before < ends[k + 1] <= end) for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(sides))
        before = end
    return a, b, groups, links


def test_overlaps_of_many_ranges():
    draw = np.random.default_rng(3)
    for share in (0.02, 0.5, 0.98):
        a_ends, b_ends = (np.append(np.flatnonzero(draw.random(400) < share) + 1, 401) for _ in range(2))
        a_begins, b_begins = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
        meet = np.minimum(a_ends[:, None], b_ends) > np.maximum(a_begins[:, None], b_begins)
        assert np.array_equal(token_alignment.overlaps(a_ends, b_ends), np.nonzero(meet))


def test_alignment_equals_a_comparison_of_all_ranges(spark, odd_docs, libraries):
    docs = odd_docs.where("text is null or length(text) < 6000")
    expected = [plain_alignment(row.text, libraries) for row in docs.collect()]
    counts = Counter(link for *_, links in expected for link in links)
    highest: dict[int, int] = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))
    rows = [
        (len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, groups, links in expected
    ]
    vocabulary, model = Path(bpe.default_vocabulary()).read_text("utf-8"), Path(pieces.default_model()).read_bytes()
    for common in (token_alignment.COMMON_PAIRS, 5):  # all counts are sent to the tasks, or nearly all are joined
        found = token_alignment.align_texts(docs, vocabulary, model, common).drop("doc_id")
        assert Counter(map(tuple, found.collect())) == Counter(rows)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((*place, period) for place, period in found.items())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_periodic_runs_equal_a_search_of_all_periods(spark):
    draw = random.Random(9)
    texts: list[str | None] = [None, "", " \n", "one", "a " * 5, "a " * 6, "A a " * 8, "x y z\t" * 30_000, "a\0b c\x85 " * 9]
    for _ in range(600):
        words = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(1, 30))
        texts.append(" ".join(words + draw.choices("ab", k=draw.randint(1, 5)) * draw.randint(1, 6) + words[:3]))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "b " * 7, "own")], "doc_id bigint, text string, runs string")
    results = {row.doc_id: row for row in run_digests(docs).collect()}
    assert len(results) == len(texts) + 1 and results[None].length == 7
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(word for k, word in enumerate(words) if k not in dropped)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        milli = 1000 * longest[1] // longest[2] if runs else None
        assert tuple(results[i]) == (i, len(runs), *longest, milli, digest(lines), digest(kept)), text


def test_documents_of_the_data_set(spark, libraries):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.encode_pieces(spark, data_dir).collect()}
    for row in table(spark, data_dir, "documents").collect():
        ids = libraries[1].encode(row.text or "")
        assert found[row.doc_id] == (len(ids), digest(",".join(map(str, ids))), digest(libraries[1].decode(ids) if ids else ""))
