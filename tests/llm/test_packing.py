"""Packing into token sequences: exact round trip, no gaps, no padding (all texts are made up)."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from diamondlake.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(pieces, size):
    """Sequences hold their pieces without gaps; all are full but those with different powers of two."""
    sequences, docs = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        docs.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
    short = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        if end != size:
            short.append(end)
    assert all(n < size and n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)
    for parts in docs.values():
        end = 0
        for start, length, _ in sorted(parts):
            assert start == end
            end += length
        assert end == parts[0][2]


@pytest.mark.parametrize("size", [8, 64, 4096])
def test_pieces_hold_every_token_once(spark, path, size):
    r = random.Random(size)
    words = ["cat", "Ünï", "don't", "x9", "…!?", "#tag", "naïve", "12", "ΑΣ", "é", "<|endoftext|>", "a" * 300]
    glue = [" ", "  ", "\n", "\t", " ", "\x1c", " ", "\x0b", ""]
    texts = ["".join(r.choice(words) + r.choice(glue) for _ in range(r.choice((0, 1, 5, 30, 200)))) for _ in range(150)]
    texts += [None, "", " \n", texts[5], "word " * 9000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs, path, size).collect()
    _check(pieces, size)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    found = {i: b"" for i in range(len(texts))}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(p.ids) == 4 * p.length
        found[p.doc_id] += p.ids
    for i, t in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*plain.encode(t or "", add_special_tokens=False).ids, 2], t


def test_repeats_fit_the_lengths_and_leave_most_documents_whole(spark):
    r = random.Random(1)
    lengths = [min(1500, int(r.lognormvariate(5, 0.7)) + 1) for _ in range(20000)]
    counts = np.bincount(lengths, minlength=4096)
    combinations = packing.filling_combinations(counts)
    assert all(k * a + b == 4096 for a, k, b in combinations)
    used = np.zeros(4096, dtype=int)
    rows, sequences = packing.plan_windows(counts)
    for length, first, last, *_ in rows:
        assert first == used[length]
        used[length] = last
    assert (used <= counts).all() and (used @ np.arange(4096)) == 4096 * sequences
    docs = spark.createDataFrame(list(enumerate(lengths)), "row long, n long")
    pieces = packing.pack_lengths(docs, 4096).selectExpr("row AS doc_id", "inline(pieces)").join(
        docs.selectExpr("row AS doc_id", "n AS doc_tokens"), "doc_id").collect()
    _check(pieces, 4096)
    assert len(pieces) - len(lengths) < 0.02 * len(lengths)


def test_least_squares_finds_an_exact_solution():
    # Lengths made from known repeats: 30 times (3 x 20 + 4), 50 times (2 x 30 + 4), 20 times 64 = 2 x 32.
    counts = np.zeros(64, dtype=int)
    for length, n in ((20, 90), (4, 80), (30, 100), (32, 40)):
        counts[length] = n
    combinations = packing.filling_combinations(counts)
    a, k, b = combinations.T
    x = packing.least_squares(combinations, counts, 5000)
    used = np.bincount(a, k * x, 64) + np.bincount(b, x, 64)
    assert (x >= 0).all() and np.allclose(used[1:], counts[1:], atol=0.5)


def test_nothing_to_pack(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, path).collect() == []
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert packing.pack_documents(nothing, path, end_id=None).collect() == []
