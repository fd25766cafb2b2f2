"""Licence of every file: texts and notices matched to templates, then inherited along directories.

Whole licence files, and passages as long as a notice around its telling words in any
file, are compared with templates by the cosine of their TF-IDF vectors. An SPDX tag names
its licence itself. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged

_GNU = (("GPL-2.0", "GNU General", "2"), ("GPL-3.0", "GNU General", "3"), ("LGPL-2.1", "GNU *Lesser* General", "2.1"),
        ("LGPL-3.0", "GNU *Lesser* General", "3"), ("AGPL-3.0", "GNU *Affero* General", "3"))
_CC = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")


def _gnu(text: str) -> tuple[tuple[str, str], ...]:
    return tuple((licence, text.format(name=name if "*" in name else name.replace("GNU", "*GNU*"), version=version))
                 for licence, name, version in _GNU)


# Licence and a notice as files word it. A passage without the word in asterisks is another licence's.
NOTICES = (
    ("Apache-2.0", "Licensed under the *Apache* License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the *Apache* License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the *MIT* License"),
    ("MIT", "Licensed under the *MIT* License"),
    ("MPL-2.0", "Licensed under the *Mozilla* Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *_gnu("Licensed under the {name} Public License, version {version}"),
    *_gnu("This program is free software: you can redistribute it and/or modify it under the terms of the {name} Public "
          "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
          "any later version."),
    ("AGPL-3.0", "GNU *Affero* General Public License Version 3, 19 November 2007"),
    *((f"CC-{kind}-4.0", f"Licensed under *CC* {kind} 4.0") for kind in _CC),
    *((f"CC-{kind}-4.0", f"Licensed under *CC-{kind}-4.0*") for kind in _CC),
)
TEMPLATES = (*NOTICES, *((file.stem, file.read_text(encoding="utf-8"))
                         for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))))
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
_SPDX = (r"(?i:SPDX-License-Identifier):[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*"
         r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)")
# Terms on a smaller share of the files weigh the same, so that weights don't grow with the number of files.
_RARE = 0.01
# Texts of more terms are found in other files by passages of 25 terms, one in every 250.
_LONGEST_NOTICE, _PASSAGE, _ANCHORS = 250, 25, 5
# Texts are searched in blocks of so many terms, each with its surroundings.
_BLOCK = 2000


def _terms(text: str) -> list[str]:
    return re.findall(_TERM, text.lower())


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(_TERM), F.lit(0))


def _table(spark: SparkSession, rows: list[dict], ddl: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{ddl}>>")))


def term_weights(files: DataFrame, text_col: str = "text") -> DataFrame:
    """``term`` and ``weight`` of every term that more than one file in a hundred holds.

    All terms of all files are counted; the rarer ones weigh ``1 - log(0.01)``. The table has at
    most a hundred times as many rows as a file has different terms on average.
    """
    counts = files.select(F.explode(F.array_distinct(_words(text_col))).alias("term")).groupBy("term").count()
    total = files.where(F.col(text_col).isNotNull()).count()
    return staged(counts.where(F.col("count") > _RARE * total)
                  .select("term", (1 + F.log(total / F.col("count"))).alias("weight")), "term-weights")


def _telling_passages(terms: list[str], others: list[list[str]]) -> list[list[str]]:
    """The opening of a long text, and from every 250 terms of it the first passage that half differs from all ``others``."""
    def runs(text: list[str]) -> list[tuple[str, ...]]:
        return [tuple(text[i:i + 5]) for i in range(len(text) - 4)]

    shared = {run for text in others for run in runs(text)}
    own = [run not in shared for run in runs(terms)]
    passages = [terms[:_PASSAGE]]
    for start in range(_PASSAGE, len(terms) - _PASSAGE, _LONGEST_NOTICE):
        places = range(start, min(start + _LONGEST_NOTICE, len(terms)) - _PASSAGE + 1)
        first = next((i for i in places if 2 * sum(own[i:i + _PASSAGE - 4]) > _PASSAGE - 4), None)
        if first is not None:
            passages.append(terms[first:first + _PASSAGE])
    return passages


def _blocks(words: Column, whole: Column) -> Column:
    """``words`` in blocks, each with as many words before and after it as the longest notice has.

    Work within a block is bounded, so a file takes time in proportion to its length. If ``whole``
    is true, all words follow as a passage of their own.
    """
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1, F.lit(_BLOCK)))
    before = lambda i: F.least(i, F.lit(_LONGEST_NOTICE))
    parts = F.transform(starts, lambda i: F.struct(before(i).alias("before"), F.slice(
        words, i - before(i) + 1, before(i) + _BLOCK + _LONGEST_NOTICE).alias("words"), F.lit(False).alias("whole")))
    return F.when(whole, F.concat(parts, F.array(F.struct(F.lit(0).alias("before"), words.alias("words"), F.lit(True).alias("whole"))))
                  ).otherwise(parts)


def _passages(blocks: DataFrame, templates: list[list[str]], named: list[str | None], weight: dict[str, float]) -> DataFrame:
    """Each block's ``passages`` that lie around a template's telling terms as the template does, in place of its words."""
    places: dict[str, set[tuple[int, int]]] = {}
    for passage, name in zip(templates, named, strict=True):
        if len(passage) > _LONGEST_NOTICE:
            continue
        telling = [name] if name else sorted(set(passage), key=lambda t: (-weight[t], passage.count(t), -len(t), t))[:_ANCHORS]
        for i, term in enumerate(passage):
            if term in telling:
                places.setdefault(term, set()).add((i, len(passage)))
    offsets = F.from_json(F.lit(json.dumps({t: [{"before": i, "size": n} for i, n in sorted(p)] for t, p in places.items()})),
                          "map<string, array<struct<before: int, size: int>>>")
    within = lambda i: ~F.col("whole") & (i >= F.col("before")) & (i < F.col("before") + _BLOCK)
    found = F.filter(F.transform("words", lambda t, i: F.when(t.isin(list(places)) & within(i), F.struct(t.alias("term"), i.alias("at")))),
                     lambda x: x.isNotNull())
    # A span is one number, start * 1000 + size, as distinct numbers are found by hashing and distinct structs by comparing all.
    spans = F.array_distinct(F.flatten(F.transform(found, lambda x: F.transform(
        F.try_element_at(offsets, x["term"]), lambda o: F.greatest(x["at"] - o["before"], F.lit(0)) * 1000 + o["size"]))))
    cut = lambda span: F.slice("words", F.floor(span / 1000).cast("int") + 1, span % 1000)
    # Of equal passages, next to each other once sorted by their hashes, the first is kept.
    hashed = F.sort_array(F.transform(spans, lambda span: F.struct(F.xxhash64(cut(span)).alias("hash"), span.alias("span"))))
    first = F.filter("hashed", lambda x, i: (i == 0) | (x["hash"] != F.get("hashed", i - 1)["hash"]))
    found = F.when(F.col("whole"), F.array("words")).otherwise(F.transform(first, lambda x: cut(x["span"])))
    return blocks.withColumn("hashed", hashed).withColumn("passages", found).drop("before", "words", "whole", "hashed")


def scan_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least_cosine: float = 0.6,
                  id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Licence of every file, and where it comes from.

    Returns one row per input row: the id, ``path``, ``licence``, ``cosine`` (of the
    best passage with its template; 1 for an SPDX tag, whose expression is the licence) and
    ``origin``: ``notice`` for a passage in the file itself, ``directory`` for one inherited; all
    null if there is neither. Whole texts are scanned; of long licence texts, parts are
    found too, by passages that tell them from other licences. A term weighs by how few files hold it, and
    by the logarithm of its count in the passage. Of equally close templates the later by name
    counts; if a directory has several licence files, the closest match does. Files without a path
    have no directory; null texts have no notice. Other columns are not read.

    The templates are a short list that the caller gives; only their terms' weights
    reach the driver.
    """
    spark, rarest = files.sparkSession, 1 - math.log(_RARE)
    weights = term_weights(files, text_col)
    licences, split = [name for name, _ in templates], [_terms(text) for _, text in templates]
    named = [m[1].lower() if (m := re.search(r"\*([\w.-]+)\*", text)) else None for _, text in templates]
    for licence, terms in list(zip(licences, split, strict=True)):
        if len(terms) > _LONGEST_NOTICE:
            others = [text for other, text in zip(licences[:len(templates)], split, strict=False) if other != licence]
            for passage in _telling_passages(terms, others):
                licences.append(licence)
                split.append(passage)
                named.append(None)
    known = _table(spark, [{"term": t} for t in sorted({t for terms in split for t in terms})], "term: string")
    weight = {t: rarest for terms in split for t in terms} | dict(weights.join(F.broadcast(known), "term").collect())
    rows = []
    for k, (terms, name) in enumerate(zip(split, named, strict=True)):
        vector = {t: (1 + math.log(n)) * weight[t] for t, n in Counter(terms).items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        rows += [{"term": t, "template": k, "x": x / norm, "named": name in (None, t)} for t, x in vector.items()]
    vectors = (_table(spark, rows, "term: string, template: int, x: double, named: boolean")
               .groupBy("term").agg(F.collect_list(F.struct("template", "x", "named")).alias("like")))

    words = files.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(path_col).alias("path"),
                         _words(text_col).alias("words"), F.regexp_extract(text_col, _SPDX, 1).alias("tag"))
    blocks = (words.withColumn("blocks", _blocks(F.col("words"), F.col("path").rlike(_LICENCE_FILE))).drop("words")
              .select("row", "id", "path", "tag", F.posexplode_outer("blocks").alias("block", "b"))
              .select("row", "id", "path", "tag", "block", "b.*"))
    found = staged(_passages(blocks, split, named, weight), "licence-passages")

    # All terms of a file's passages meet in one task, so only this step moves them.
    terms = (found.where(F.size("passages") > 0).select("row", "block", "passages").repartition("row")
             .select("row", "block", F.posexplode("passages").alias("place", "words"))
             .select("row", F.struct("block", "place").alias("passage"), F.explode("words").alias("term")).groupBy("row", "passage", "term").count()
             .join(F.broadcast(weights), "term", "left").join(F.broadcast(vectors), "term", "left")
             .withColumn("x", (1 + F.log("count")) * F.coalesce("weight", F.lit(rarest))))
    own_square = F.array(F.struct(F.lit(-1).alias("template"), F.col("x").alias("x"), F.lit(True).alias("named")))
    products = (terms.select("row", "passage", "x", F.explode(F.concat(own_square, F.coalesce("like", F.array()))).alias("y"))
                .groupBy("row", "passage", "y.template").agg(F.sum(F.col("x") * F.col("y.x")).alias("product"),
                                                             F.max("y.named").alias("named")))
    names = F.array(*map(F.lit, licences))
    closest = (products.groupBy("row", "passage").agg(
        F.max(F.when(F.col("template") < 0, F.sqrt("product"))).alias("norm"),
        F.max(F.when((F.col("template") >= 0) & F.col("named"), F.struct(
            F.round("product", 9).alias("product"), F.get(names, F.col("template")).alias("licence")))).alias("best"))
        .select("row", F.struct(F.round(F.col("best.product") / F.col("norm"), 6).alias("cosine"), F.col("best.licence")).alias("match"))
        .where(F.col("match.cosine") >= least_cosine).groupBy("row").agg(F.max("match").alias("match")))
    tagged = F.when(F.col("tag") != "", F.struct(F.lit(1.0).alias("cosine"), F.col("tag").alias("licence")))
    judged = staged(found.where(F.coalesce("block", F.lit(0)) == 0).join(closest, "row", "left").select(
        "id", "path", F.coalesce(tagged, "match").alias("own"),
        F.regexp_extract("path", r"(?s)^(.*/)?", 1).alias("directory")), "licence-notices")

    holders = (judged.where(F.col("own").isNotNull() & F.col("path").rlike(_LICENCE_FILE))
               .groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("held")))
    steps = F.expr("transform(sequence(0, size(split(directory, '/')) - 1), "
                   "i -> concat_ws('/', slice(split(directory, '/'), 1, i), ''))")
    nearest = (judged.where("path IS NOT NULL").select("directory").distinct()
               .select("directory", F.explode(steps).alias("above")).join(holders, "above")
               .groupBy("directory").agg(F.max_by("held", F.length("above")).alias("inherited")))
    return (judged.join(nearest, "directory", "left").select(
        F.col("id").alias(id_col), "path", F.coalesce("own.licence", "inherited.licence").alias("licence"),
        F.coalesce("own.cosine", "inherited.cosine").alias("cosine"),
        F.expr("CASE WHEN own IS NOT NULL THEN 'notice' WHEN inherited IS NOT NULL THEN 'directory' END").alias("origin")))
