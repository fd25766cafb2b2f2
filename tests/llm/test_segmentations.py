"""Segmentations into vocabulary pieces against an enumeration of all of them."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from diamondlake.llm import segmentation
from diamondlake.llm.segmentation import Pieces, model_content


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(path):
    return Pieces(model_content(path))


def _all(pieces, text):
    """Every segmentation of a text whose characters all have pieces: (score, ids)."""
    if not text:
        return [(0.0, ())]
    return [(score + rest, (i, *ids)) for end in range(1, len(text) + 1) if text[:end] in pieces.scores
            for score, i in [pieces.scores[text[:end]]] for rest, ids in _all(pieces, text[end:])]


def _variant(ids, changes):
    ids = list(ids)
    for c in reversed(changes):
        ids[c["start"]:c["start"] + c["pieces"]] = c["ids"]
    return tuple(ids)


def test_the_three_best_of_all_come_once_each(pieces):
    r = random.Random(5)
    texts = ["And&&&", "aaaa", "the cat", "....", "a a a"] + ["".join(r.choices("ab&. the", k=r.randrange(1, 9))) for _ in range(60)]
    for text, (ids, score, others) in zip(texts, pieces.encode(texts, 3), strict=True):
        everything = dict((ids, score) for score, ids in _all(pieces, " " + text))
        found = [tuple(ids.tolist()), *(_variant(ids, o["changes"]) for o in others)]
        assert len(set(found)) == len(found) == min(3, len(everything)), text
        assert [everything[f] for f in found] == pytest.approx(sorted(everything.values(), reverse=True)[:3]), text
        assert [score, *(o["score"] for o in others)] == pytest.approx([everything[f] for f in found]), text


def test_common_words_stay_whole(pieces, path):
    own = SentencePieceProcessor(model_file=path)
    text = ("The cat sat on the table and looked at the people who were walking through the old city. They had come from "
            "different countries, but all of them wanted to see the same house before the end of the year.")
    ids = pieces.encode([text], 1)[0][0]
    assert [own.id_to_piece(int(i)) for i in pieces.encode(["The cat sat"], 1)[0][0]] == ["▁The", "▁cat", "▁sat"]
    assert len(ids) <= 1.02 * len(own.encode(text))


def test_full_memory_keeps_the_words_met_first(path, monkeypatch):
    monkeypatch.setattr(segmentation, "_REMEMBERED", 8)
    pieces = Pieces(model_content(path))
    pieces.encode(["the cat sat"], 1)
    pieces.encode(["one two three four"], 1)
    known = set(pieces.known)
    (ids, *_), = pieces.encode(["the dogs ran far away"], 1)
    assert " the" in known & set(pieces.known) and len(pieces.known) <= 8
    assert pieces.decode(ids.tolist()) == "the dogs ran far away"
    learned = []
    monkeypatch.setattr(pieces, "_learn", learned.append)
    pieces.encode(["the cat sat"], 1)
    assert learned == [set()]
