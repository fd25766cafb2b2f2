"""How far the sources of a language differ from each other, and the terms that set each one apart.

Terms that set a source apart are frequent in it and rare in its language. Each partition keeps only terms
that fewer than k others dominate: more frequent in the source, no more frequent in the language, earlier in
order. Others can't be among the best k, whatever the exact measure, so partitions' remains are merged, thinned
again and ranked exactly. Pairs of sources are compared over all terms, in cells of few sources and terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import in_small_batches, staged

# Letters of terms: A-Z lower-cased, a-z, and every byte of characters outside ASCII; all else separates terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
SCALE = 1_000_000_000
# Different terms that a task counts before it hands them on; sources and terms of a cell of pairs.
_COUNTED, _CELL_SOURCES, _CELL_TERMS = 300_000, 64, 1024


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source; an empty term stands for the group itself."""
    counts: dict[tuple[bytes, bytes], tuple[Counter, Counter]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(lang, source, term, n, docs[term]) for (lang, source), (all_, docs) in counts.items() for term, n in all_.items()]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, (pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
            names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True):
            all_, docs = counts.setdefault(tuple(group), (Counter({b"": 0}), Counter()))
            found = terms(text)
            all_.update(found)
            docs.update(set(found))
        if sum(len(all_) for all_, _ in counts.values()) > _COUNTED:
            yield flush()
    yield flush()


def _share(n: str, total: str, kept: str) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * kept)), exact for counts of any size; without kept terms it has no meaning."""
    return F.expr(f"1 + cast({SCALE} AS DECIMAL(20,0)) * ({n} + 2) div greatest(1, {total} + 2 * {kept})")


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q)) of two shares."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def skyband(rows: np.ndarray, k: int) -> np.ndarray:
    """Which rows fewer than ``k`` others dominate by being no larger in any column.

    The last column must hold different values, so that no two rows dominate each other.
    """
    order = np.lexsort(rows.T[::-1])
    ordered = np.ascontiguousarray(rows[order].T)[1:]  # what comes earlier is no larger in the first column
    kept = ordered[:, :0]
    inside = np.zeros(len(rows), dtype=bool)

    def dominators(by: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([b[None] <= o[:, None] for b, o in zip(by, of, strict=True)])

    # Rows left out need no counting: what dominates them dominates whatever they do.
    for start in range(0, len(rows), 256):
        block = ordered[:, start:start + 256]
        by_kept = dominators(kept, block).sum(axis=1)
        near = np.flatnonzero(by_kept < k)
        among = np.tril(dominators(block[:, near], block[:, near]), -1).sum(axis=1)
        near = near[by_kept[near] + among < k]
        inside[order[start + near]] = True
        kept = np.concatenate([kept, block[:, near]], axis=1)
    return inside


def _skybands(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The terms of a partition that fewer than ``k`` others of their language and source dominate."""
    held: list[pd.DataFrame] = []

    def thin() -> None:
        rows = pd.concat(held, ignore_index=True)
        # Python orders strings by code points, as UTF-8 does.
        points = np.stack([-rows["n"].to_numpy(), rows["lang_n"].to_numpy(), np.argsort(np.argsort(rows["term"].to_numpy()))], axis=1)
        inside = np.zeros(len(rows), dtype=bool)
        for group in rows.groupby(["lang", "source"], sort=False).indices.values():
            inside[group] = skyband(points[group], k)
        held[:] = [rows[inside]]

    for frame in frames:
        held.append(frame)
        if sum(map(len, held[1:])) > _COUNTED:
            thin()
    if held:
        thin()
    yield from held


def _compare_sources(cell: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of a cell's sources over the cell's terms.

    Rows without a term list the sources with the share ``p`` of terms that they lack and with ``kept``, the number of
    the cell's terms. Terms that no source of the cell has count by that share.
    """
    listed, seen = cell[cell["term"].isna()].sort_values("source"), cell[cell["term"].notna()]
    names, absent, kept, sides = (listed[c].to_numpy() for c in ("source", "p", "kept", "side"))
    terms_, found = pd.factorize(seen["term"])
    shares = np.tile(absent, (len(found), 1))
    shares[terms_, np.searchsorted(names, seen["source"].to_numpy())] = seen["p"]
    (lang, a, b), out = cell[["lang", "a", "b"]].iloc[0], []
    for i in np.flatnonzero(sides == a):
        others = np.arange(i + 1, len(names)) if a == b else np.flatnonzero(sides == b)
        p, q = shares[:, i:i + 1], shares[:, others]
        p0, q0 = absent[i], absent[others]
        value = ((p - q) ** 2 // (p + q)).sum(axis=0) + (kept[i] - len(found)) * ((p0 - q0) ** 2 // (p0 + q0))
        out.append(pd.DataFrame({"lang": lang, "source": names[i], "item": names[others], "value": value}))
    return pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def _pairs(kept: DataFrame, groups: DataFrame, most_sources: int) -> DataFrame:
    """Summed differences of all pairs of sources of a language.

    Sources and terms are dealt over blocks; a cell holds the terms of one block for two blocks of sources.
    """
    blocks, slices = math.ceil(most_sources / _CELL_SOURCES), f"greatest(1, ceil(terms / {_CELL_TERMS}))"
    # The number of kept terms in each slice, which sources without any of them need too.
    kept = kept.withColumn("slice", F.expr(f"cast(pmod(xxhash64(term, 7), {slices}) AS INT)")).drop("terms")
    sizes = kept.select("lang", "term", "slice").distinct().groupBy("lang", "slice").agg(F.count("*").alias("kept"))
    absent = groups.select("lang", "source", _share("0", "total", "terms").alias("p"), F.lit(None).cast("string").alias("term"),
                           F.expr(f"explode(sequence(0, cast({slices} - 1 AS INT))) AS slice"))
    rows = absent.join(sizes, ["lang", "slice"], "left").na.fill(0, ["kept"]).unionByName(
        kept.withColumn("kept", F.lit(0).cast("long"))).withColumn("side", F.expr(f"cast(pmod(xxhash64(source), {blocks}) AS INT)"))
    cells = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    summed = cells.groupBy("lang", "slice", "a", "b").applyInPandas(
        _compare_sources, "lang STRING, source STRING, item STRING, value LONG")
    total = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return total.unionByName(total.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def compare_sources(docs: DataFrame, min_docs: int = 10, best: int = 10, text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """How much every source differs from the others of its language, and its ``best`` most telling terms.

    Terms are runs of letters (A-Z lower-cased) and characters outside ASCII; a language keeps those in at least
    ``min_docs`` of its documents. A term's share of a source or language is its smoothed count in billionths, and shares
    p and q differ by floor((p - q)^2 / (p + q)). Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` sums the differences from each other source over all kept terms, part ``term`` has the difference from the
    language for terms more common in the source. Equal values rank by the item's UTF-8 bytes.

    Null texts, languages and sources are read as empty ones. The result has a row for every pair of sources, so
    it grows with the square of their number. Other columns are not read.
    """
    texts = in_small_batches(docs).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(name) for c, name in (
        (text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counted = texts.mapInArrow(_count_terms, "lang BINARY, source BINARY, term BINARY, n LONG, docs LONG")
    # One shuffle by language and term serves the counts of sources and those of languages.
    counted = counted.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "term")], "n", "docs")
    counted = staged(counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).select(
        "lang", "source", "term", "n", F.expr("sum(n) OVER (PARTITION BY lang, term)").alias("lang_n"),
        F.expr("sum(docs) OVER (PARTITION BY lang, term)").alias("lang_docs")).where(
        f"term = '' OR lang_docs >= {int(min_docs)}").drop("lang_docs"), "source-terms")
    kept = counted.where("term != ''")
    languages = counted.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.expr("count(DISTINCT nullif(term, ''))").alias("terms"))
    groups = staged(counted.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang"), "source-groups")
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0]
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms")).withColumn(
        "q", _share("lang_n", "lang_total", "terms"))

    telling = shares.where("p > q").select("lang", "source", "term", "n", "lang_n", "p", "q")
    band = partial(_skybands, k=best)
    thinned = telling.mapInPandas(band, telling.schema).repartition("lang", "source").mapInPandas(band, telling.schema)
    by_term = thinned.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                             difference(F.col("p"), F.col("q")).alias("value"))
    by_pair = _pairs(shares.select("lang", "source", "term", "p", "terms"), groups, most or 1).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    return by_pair.unionByName(by_term).withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)")).where(
        f"part = 'pair' OR rank <= {int(best)}")
