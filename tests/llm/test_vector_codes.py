"""Vector codes against a plain version on made-up vectors."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from diamondlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, in whole numbers of any size."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = {}
    for i, v, _ in sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        if i is not None:
            first.setdefault(i, v)
    books = [[cut(v, p) for v in list(first.values())[:entries]] for p in range(parts)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        chosen = [[[] for _ in books[p]] for p in range(parts)]
        for _, v, _ in kept:
            for p in range(parts):
                chosen[p][nearest(v, p)].append(cut(v, p))
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(chosen[p], books[p])] for p in range(parts)]
    out = []
    for i, v, label in kept:
        code = [nearest(v, p) for p in range(parts)]
        out.append((i, "".join(f"{e:02x}" for e in code), sum(far(cut(v, p), books[p][e]) for p, e in enumerate(code)), label))
    total = {}
    for _, _, error, label in out:
        total[label] = total.get(label, 0) + error
    return sorted(((i, c, e, total[label]) for i, c, e, label in out), key=repr), books


@pytest.mark.parametrize("scale", [0.01, 1.0, 1e5])
def test_codes_equal_a_plain_version(spark, scale):
    r = random.Random(4)
    centres = [[r.gauss(0, scale) for _ in range(16)] for _ in range(9)]
    rows = [(i, [x + r.gauss(0, scale / 20) for x in r.choice(centres)], r.choice((None, 1, 2)), "x") for i in range(7, 900)]
    rows += [rows[3]] * 300 + [(7, centres[0], 1, None), (None, centres[1], None, None)]
    bad = [(1, None, 1, ""), (2, [], 1, ""), (3, [None] * 16, 1, ""), (4, [math.nan] * 16, 1, ""), (5, [math.inf] * 16, 1, ""),
           (6, [0.5] * 15, 1, ""), (0, [0.5] * 24, 1, "")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows + bad, SCHEMA))
    want, want_books = _plain(rows, 8, 16, 6)
    assert books.tolist() == want_books
    assert sorted(map(tuple, codes.collect()), key=repr) == want


def test_few_or_no_vectors(spark):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and vector_codes.codebooks_digest(books)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 8, None, ""), (2, [0.25] * 8, None, "")], SCHEMA))
    assert sorted(map(tuple, codes.collect())) == [(1, "00" * 8, 0, 0), (2, "01" * 8, 0, 0)]


@pytest.mark.parametrize("axes,bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_neighbours_in_turn(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = vector_codes.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shortlists_keep_every_nearest_entry():
    rng = np.random.default_rng(1)
    entries = rng.integers(-50, 50, (16, 3))
    for _ in range(200):
        points = rng.integers(-60, 60, 3) + rng.integers(0, 12, (40, 3))
        short = vector_codes.shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert short[(distances == distances.min(axis=1)[:, None]).any(axis=0)].all()
