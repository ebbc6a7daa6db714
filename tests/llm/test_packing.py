"""Packing against the tokenizer library, on small rows made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchmart.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " \n\t ", "It's <|endoftext|>, isn't it?", "x" * 30_000, "naïve 東京  tabs\t\t", "word " * 12_000] + ["A few words."] * 40


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, null sources, and columns with the operator's own names."""
    rows = [(i % 45 or None, None if i % 7 == 0 else "ab"[i % 2], text, "t", 3.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, tokens string, window double").repartition(3)


def _no_gaps(spans) -> int:
    at = 0
    for start, length in sorted(spans):
        assert start == at and length > 0
        at += length
    return at


def test_every_token_is_packed_once(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in TEXTS]
    rows = packing.pack(docs, TOKENIZER, window=8192).collect()
    sequences, stream = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.tokens) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        stream[row.doc_id, row.doc_tokens].append((row.start, row.tokens))
    sizes = [_no_gaps(sequences[i]) for i in range(len(sequences))]
    assert sum(sizes) == sum(map(len, expected))
    assert all(size == 1024 or size.bit_count() == 1 for size in sizes)
    single = {(i % 45 or None, len(ids)): ids for i, ids in enumerate(expected) if 0 < i < 45}
    for key, ids in single.items():
        packed = b"".join(tokens for _, tokens in sorted(stream[key]))
        copies = len(packed) // 4 // len(ids)
        if copies == 1:
            assert np.frombuffer(packed, "<u4").tolist() == ids


def test_windows_keep_the_target_proportions(spark):
    rows = [(i, "big" if i % 4 else "small", "some words " * 20) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)

    def share_of_small(shares, windows) -> list[float]:
        taken = defaultdict(lambda: [0, 0])
        for row in packing.pack(docs, TOKENIZER, window=8192, shares=shares).collect():
            taken[row.window][row.doc_id % 4 == 0] += row.length
        return [taken[w][1] / sum(taken[w]) for w in windows]

    assert share_of_small(None, range(1, 9)) == pytest.approx([0.25] * 8, abs=0.02)
    wanted = spark.createDataFrame([("small", 0.5), ("big", 0.5), ("absent", 0.3)], "source string, share double")
    assert share_of_small(wanted, range(1, 5)) == pytest.approx([0.5] * 4, abs=0.02)


def test_no_documents(docs):
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_last_sequences_need_no_padding():
    assert packing.last_sequences(2048, 1024) == [2048]
    assert packing.last_sequences(1024 + 700, 1024) == [1024, 1536, 1664, 1696, 1712, 1720, 1724]
