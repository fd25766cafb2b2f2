"""Differences of sources against a plain version on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from diamondlake.llm import source_terms

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def _plain(docs, min_docs, best):
    words = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                       for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        counts[lang or "", source or ""].update(words(text))
        seen[lang or ""].update(set(words(text)))
    out = []
    for lang in seen.keys() | {lang for lang, _ in counts}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(own.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in own if o != s]
            telling = [(f(p[s][t], q[t]), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, rows, most in (("pair", pairs, None), ("term", telling, best)):
                rows.sort(key=lambda r: (-r[0], r[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(rows[:most])]
    return sorted(out)


@pytest.mark.parametrize("cell", [(64, 4096), (2, 5)])
def test_differences_equal_a_plain_version(spark, monkeypatch, cell):
    monkeypatch.setattr(source_terms, "_CELL_SOURCES", cell[0])
    monkeypatch.setattr(source_terms, "_CELL_TERMS", cell[1])
    r = random.Random(2)
    words = [f"{a}{b}" for a in ("ka", "Ro", "é", "ß", "日本", "\U0001f600", "z") for b in ("", "x", "Y", "É", "ﬀ", "q'r", "b-7c")]
    docs = [(i, " ".join(r.choices(words, weights=range(1, len(words) + 1), k=r.randrange(40))), r.choice(("en", "de", None)),
             r.choice(("s1", "s2", "é", "S", "", None)), "t", 1) for i in range(160)]
    docs += [(500, None, "en", "silent", None, None), (501, "only here", "xx", "one", "", 0), (502, "", "yy", "a", "", 0),
             (503, None, "yy", "b", "", 0), docs[0], docs[0], (504, "kax " * 20000, "en", "s1", "", 0)]
    got = source_terms.compare_sources(spark.createDataFrame(docs, SCHEMA), 5, 4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _plain(docs, 5, 4)


def test_no_documents(spark):
    assert source_terms.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_skyband_keeps_what_few_dominate():
    rng = np.random.default_rng(3)
    for k in (1, 3, 10):
        rows = np.stack([rng.integers(0, 40, 700), rng.integers(0, 40, 700), rng.permutation(700)], axis=1)
        dominated = (rows[None] <= rows[:, None]).all(axis=2).sum(axis=1) - 1
        assert (source_terms.skyband(rows, k) == (dominated < k)).all()
