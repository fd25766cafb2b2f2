"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two fingerprints that differ in at most ``max_bits`` of 64 bits agree, but for
one bit at most, on one of ``ceil(max_bits / 2)`` blocks of bits. On each block
the codewords of a Hamming code are the anchors: every fingerprint lies within
one bit of exactly one anchor, its home, so a fingerprint that differs from it
in one more bit lies within two bits of that home. Each fingerprint is therefore
sent to all anchors within two bits and compared only with those at home there.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.components import connected_components
from diamondlake.llm.staging import in_small_batches, staged

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_SHINGLES_AT_ONCE = 1 << 18


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no word.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A bit is set if it is set in over half of the shingles' XXH64 hashes
    (seed 42), repeated shingles counting each time. A text of fewer words than
    a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    counts, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        n = min(_SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles if n == total else _take(shingles, n),
                                 repeat(42)), np.uint64, n)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        counts += np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def _take(items, n: int) -> list[bytes]:
    return [item for _, item in zip(range(n), items, strict=False)]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Column of ``text_fingerprint``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _anchors(length: int) -> tuple[list[int], list[list[int]]]:
    """Parity masks of the Hamming code of ``length`` bits, and for each syndrome
    the bit flips that lead to the anchors within two bits, home first."""
    parity = [sum(1 << (i - 1) for i in range(1, length + 1) if i >> k & 1) for k in range(length.bit_length())]
    bit = [0, *(1 << i for i in range(length))]
    flips = [[bit[s], *(bit[i] | bit[i ^ s] for i in range(1, length + 1) if s and i < i ^ s)]
             for s in range(length + 1)]
    return parity, flips


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of different fingerprints at most ``max_bits`` (0 to 7) apart.

    ``prints`` has one row per fingerprint: ``node`` and ``fingerprint``, both
    BIGINT. Returns ``a`` < ``b``, each pair of nodes once or more often.

    The join is always a merge join: Spark's size estimates leave out that exploding multiplies rows, so
    the millions of anchors of some 100,000 fingerprints would pass for a small table and be broadcast.
    """
    blocks = max(1, (max_bits + 1) // 2)
    length = (1 << ((64 // blocks + 1).bit_length() - 1)) - 1
    parity, flips = _anchors(length)
    block = F.expr(f"explode(sequence(0, {blocks - 1}))").alias("block")
    bits = F.expr(f"shiftrightunsigned(fingerprint, block * {64 // blocks}) & {(1 << length) - 1}L")
    syndrome = F.expr(" + ".join(f"bit_count(bits & {m}L) % 2 * {1 << k}" for k, m in enumerate(parity)))
    table = "array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in row) + ")" for row in flips) + ")"
    placed = (prints.select("node", "fingerprint", block).withColumn("bits", bits)
              .withColumn("flips", F.element_at(F.expr(table), syndrome.cast("int") + 1)))
    home = placed.select("block", F.expr("bits ^ flips[0]").alias("anchor"),
                         F.col("node").alias("a"), F.col("fingerprint").alias("print_a"))
    visits = (placed.select("block", "bits", F.col("node").alias("b"), F.col("fingerprint").alias("print_b"),
                            F.explode("flips").alias("flip"))
              .select("block", F.expr("bits ^ flip").alias("anchor"), "b", "print_b"))
    return (home.join(visits.hint("merge"), ["block", "anchor"])
            .where(f"a < b AND bit_count(print_a ^ print_b) <= {int(max_bits)}").select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (BIGINT) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits. Documents with equal fingerprints are one node
    of the graph, however many they are. Null, empty and wordless texts have
    fingerprint 0 and link like any other. Rows without an id take part through
    the others that share their fingerprint, and have a null ``component_id``
    if there are none. Repeated rows stay repeated; other columns are not read.
    """
    prints = staged(in_small_batches(docs).select(F.col(id_col).alias("doc_id"),
                                simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = connected_components(close_pairs(nodes.where("node IS NOT NULL"), max_bits))
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, all columns.

    Of rows that share an id one stays. Rows without an id all stay, since no
    other row can stand for them.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
