"""Corpus operators against plain versions, on small made-up rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from diamondlake.llm import (curriculum, host_quality, language, licences, segmentation, sentence_spans,
                             simhash, url_rules, vector_search)
from diamondlake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, fingerprint string"


@pytest.fixture(scope="module")
def words():
    return ["w" + "".join(p) for p in itertools.product("abcde", repeat=3)]


def _prose(random_, words, sentences):
    return " ".join(" ".join(random_.choices(words, k=8)) + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def docs(spark, words):
    r = random.Random(3)
    texts = [_prose(r, words, 12) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", None, "", " \n", "one", _prose(r, words, 3000)]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[2], None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 150)}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_close_fingerprints_are_all_found(spark, max_bits):
    r = random.Random(max_bits)
    base = [r.getrandbits(64) for _ in range(12)]
    prints = sorted({b ^ sum(1 << k for k in r.sample(range(64), r.randrange(5))) for b in base for _ in range(15)})
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = simhash.close_pairs(spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"), max_bits)
    want = {(i, j) for i, j in itertools.combinations(range(len(prints)), 2)
            if (prints[i] ^ prints[j]).bit_count() <= max_bits}
    assert {tuple(x) for x in found.collect()} == want


def test_anchors_are_never_broadcast(spark, capsys):
    prints = spark.range(2000).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    simhash.close_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_many_documents_need_no_broadcast_of_anchors(spark, capsys, monkeypatch):
    joined = []
    monkeypatch.setattr(simhash, "connected_components", lambda pairs: joined.append(pairs) or connected_components(pairs))
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', id, id * 7, id * 11, id % 3)").alias("text"))
    assert simhash.near_duplicates(docs).count() == 300
    joined[0].explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_near_duplicates_of_odd_rows(docs, empty):
    rows = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    groups = {i: c for i, _, c in rows}
    assert len(rows) == docs.count() and groups[12] == 0 and groups[14] == groups[15] == groups[16] == 14
    assert groups[None] == 2
    kept = simhash.one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {12, 15} .isdisjoint(ids) and None in ids
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passage_stays_in_the_first_document_only(spark, words, empty):
    r = random.Random(5)
    shared, own = _prose(r, words, 8), [_prose(r, words, 6) for _ in range(4)]
    rows = [(i, f"{t}\n{shared}\n{_prose(r, words, 2)}", None, None, None) for i, t in enumerate(own)]
    rows += [(9, own[0].upper(), None, None, None), (10, None, None, None, None), (11, "Short. Text.", None, None, None)]
    found = {x.doc_id: x.text for x in sentence_spans.remove_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == rows[0][1] and found[9] == "" and found[10] is None and found[11] == "Short. Text."
    for i in (1, 2, 3):
        assert found[i] == rows[i][1].replace(shared + "\n", "")
    assert sentence_spans.remove_repeated_runs(empty).columns == empty.columns


def test_a_filter_on_cleaned_texts_does_not_clean_them_again(spark, docs, capsys):
    kept = corpus_pipeline.repeated_passages(spark, docs, "")
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    texts = [x.text for x in sentence_spans.remove_repeated_runs(docs).collect()]
    assert sorted(x.text for x in kept.collect()) == sorted(t for t in texts if t and t.strip(" "))


def test_pieces_of_a_text_join_to_it():
    text = "A b.  C\n\n d " + "long word " * 60 + "end?! x"
    assert "".join(piece for piece, _ in sentence_spans.sentences(text)) == text


def test_mix_meets_its_targets(docs, empty):
    rows = curriculum.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for x in rows:
        assert 0 <= x.taken <= 3 * x.size and len(x.positions) == -(-x.taken // max(1, x.size))
        assert all(0 <= p <= 1 for p in x.positions)
        taken[x.source] += x.taken
        target[x.source] = x.target
    assert len(rows) == docs.count() and taken == {s: int(t) for s, t in target.items()}
    assert curriculum.share_targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert curriculum.mix_sources(empty).count() == 0 and curriculum.training_order(docs).columns == docs.columns


def test_longest_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "www.a.com", "/x/"), ("block", "a.com", "/x/y")]
    urls = {"http://A.com/x/1": "a.com/x/", "http://www.a.com/x/1": "www.a.com/x/", "http://m.a.com/x/y": "a.com/x/y",
            "http://aa.com/x/": "com/", "http://a-b.com/": "com/", "http://com?x": None, "a.com/x/": None, None: None}
    pages = spark.createDataFrame([(i, u, "-") for i, u in enumerate(urls)], "page_id long, url string, stack string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    assert [x.rule for x in sorted(found)] == list(urls.values())


def test_a_host_can_have_many_rules(spark):
    rules = spark.range(50_000).selectExpr("if(id % 2 = 0, 'allow', 'block') AS verdict", "'a.com' AS host", "concat('/', id, '/') AS path")
    rules = rules.union(url_rules.rule_table(spark, [("block", "www.a.com", "/")]))
    pages = spark.range(20_000).selectExpr("id AS page_id", "concat('http://www.a.com/', id * 3, '/x') AS url")
    found = {x.page_id: (x.rule, x.verdict) for x in url_rules.judge_urls(pages, rules).collect()}
    # Shorter rules of a.com lose to the one of the longer host.
    assert found == {i: (f"a.com/{3 * i}/", "block" if i % 2 else "allow") if 1000 <= 3 * i < 50_000 else ("www.a.com/", "block")
                     for i in range(20_000)}


def test_search_equals_all_products_with_ties(spark):
    r = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in r.integers(-3, 4, 4)]) for i in range(300)] + [(i, [1.0] * 4) for i in range(300, 900)]
    odd = [(1000, None), (1050, [1.0, None, 1.0, 1.0]), (1100, [float("nan")] * 4), (1150, [1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = vector_search.largest_inner_products(frame, F.expr("vec_id % 50 = 0"), shard_rows=250, block_queries=7)
    want = []
    for q, v in vectors[::50]:
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found.collect())) == want


def test_measures_and_host_verdicts(spark):
    assert host_quality.text_measures("a b c a b c\n#x\n\n#x") == (8, 10, 2, 1, 6, 3)
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 or i < 100 else "bad", None, "good" if i < 100 else "fine", None) for i in range(140)]
    rows += [(i, "bad" if i % 10 else good, None, "poor", None) for i in range(200, 260)] + [(300, good, None, None, None)]
    kept = {x.doc_id: x.kept for x in host_quality.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept[1] and kept[101] and not kept[110] and not kept[200] and kept[300]


def test_languages_of_switching_text():
    r = random.Random(2)
    spell = {"xx": "abcd", "yy": "mnop"}
    text = lambda lang, n: " ".join("".join(r.choices(spell[lang], k=5)) for _ in range(n))
    model = language.fit([(text(lang, 60), lang) for lang in spell for _ in range(20)])
    names, scores = model.label([text("xx", 30), text("yy", 30) + " " + text("xx", 5), "12 !", "", text("yy", 90_000)])
    assert names == ["xx", "yy", "und", "und", "yy"] and 0.7 < scores[1] < 0.95 and scores[2] == 0
    assert language.fit([]).label(["a"])[0] == ["und"]


def test_forward_backward_equals_enumeration():
    r = np.random.default_rng(4)
    scores, transitions = r.normal(size=(6, 3)), r.normal(size=(3, 3))
    first = np.array([True, False, False, True, False, False])
    chances, pairs = np.zeros((6, 3)), np.zeros((3, 3))
    total = 0.0
    for path in itertools.product(range(3), repeat=6):
        steps = [i for i in range(1, 6) if not first[i]]
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(transitions[path[i - 1], path[i]] for i in steps))
        total += weight
        chances[range(6), path] += weight
        for i in steps:
            pairs[path[i - 1], path[i]] += weight
    found = language.forward_backward(scores, transitions, first, want_pairs=True)
    assert np.allclose(found[0], chances / total) and np.allclose(found[1], pairs / total)


def test_segmentations_come_in_order_and_decode(docs):
    model = segmentation.model_content(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = segmentation.Pieces(model)
    text = "The ▁ cät\n 日 runs"
    ids, score, others = pieces.encode([text], 4)[0]
    assert pieces.decode(ids) == text and len(others) == 3
    for other in others:
        assert other["score"] <= score
        changed = list(ids)
        for change in reversed(other["changes"]):
            changed[change["start"]:change["start"] + change["pieces"]] = change["ids"]
        assert pieces.decode(changed) == text
    found = segmentation.encode_documents(docs, model)
    texts = {r.doc_id: r.text for r in segmentation.decode_documents(found, model).collect()}
    assert texts == {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_sequences_come_with_the_next_best_segmentations(spark, docs):
    found = {x.doc_id: x for x in corpus_pipeline.piece_sequences(spark, docs.where("doc_id < 5"), "").collect()}
    assert len(found) == 5 and all(len(x.others) == 2 and x.others[0].score <= x.score for x in found.values())


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under CC BY-NC 4.0."), ("a/x.c", ""),
             ("a/b/c/y.c", None), ("a/z.c", "text\nLicensed under the Apache License, Version 2.0."), ("d/e.c", "none"), (None, "x")]
    rows = [(i, p, t) for i, (p, t) in enumerate(files)]
    found = sorted(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect())
    assert [x.licence for x in found] == ["MIT", "CC-BY-NC-4.0", "MIT", "CC-BY-NC-4.0", "Apache-2.0", None, None]


def _licences(spark, files):
    rows = [(i, p, t) for i, (p, t) in enumerate(files)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    return [x.licence for x in sorted(found.collect())]


def test_headers_texts_and_tags_name_their_licence(spark):
    texts = dict(licences.TEMPLATES[len(licences.NOTICES):])
    gpl = ("/* tool.c - reads things\n * Copyright (C) 2020 A. Writer\n *\n * This program is free software: you can redistribute it\n"
           " * and/or modify it under the terms of the GNU General Public License as\n * published by the Free Software Foundation, "
           "either version 3 of the\n * License, or (at your option) any later version.\n */\nint main() { return 0; }")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
           "distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nlet x = 1")
    files = {"a.c": (gpl, "GPL-3.0"), "b.c": (gpl.replace("version 3", "version 2"), "GPL-2.0"), "c.js": (mpl, "MPL-2.0"),
             "d.py": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"), "e.py": ("x = 'Released under the Zlib License.'", None),
             "f.rs": ("// SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"), "g.txt": ("Nothing is said here.", None)}
    files |= {f"{name}/LICENSE": (f"Copyright (c) 2020, A. Writer\n\n{text}", name) for name, text in texts.items()}
    files |= {f"{name}/x.c": ("", name) for name in texts}
    files |= {f"{name}.txt": (f"What follows is its licence.\n{text}", name) for name, text in texts.items()}
    found = _licences(spark, [(path, text) for path, (text, _) in files.items()])
    assert dict(zip(files, found)) == {path: want for path, (_, want) in files.items()}


def test_parts_of_long_licence_texts_name_their_licence(spark):
    texts = dict(licences.TEMPLATES[len(licences.NOTICES):])
    parts = [("GPL-2.0", 4000, None), ("GPL-3.0", 6000, 20000), ("LGPL-2.1", 8000, None), ("Apache-2.0", 3000, None), ("MPL-2.0", 5000, 9000)]
    assert _licences(spark, [(f"{name}/x", texts[name][a:b]) for name, a, b in parts]) == [name for name, _, _ in parts]


def test_notices_are_found_anywhere_in_long_files(spark):
    """Also across the ends of blocks, among thousands of mentions of licences that say nothing."""
    mention, notice = "the gnu tools and the mit campus are mentioned here ", "This is released under the MIT License. "
    files = [(f"{i}/notes", mention * (195 + i) + notice + mention * 1000) for i in range(0, 12, 2)] + [("x/notes", mention * 2000)]
    assert _licences(spark, files) == ["MIT"] * 6 + [None]


@pytest.mark.parametrize("size", [15, 5000])
def test_notices_are_found_among_few_and_many_files(spark, size):
    mit = " ".join(dict(licences.TEMPLATES)["MIT"].split())
    notices = [(mit, "MIT"), ("Licensed under CC BY 4.0. Write to the authors for other uses of these pictures.", "CC-BY-4.0"),
               ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance', "Apache-2.0")]
    found = _licences(spark, [(f"{i}.txt", f"word{i} {notices[i % 3][0]} more{i}") for i in range(size)])
    assert found == [notices[i % 3][1] for i in range(size)]
