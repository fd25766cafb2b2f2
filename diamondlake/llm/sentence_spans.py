"""Removal of passages that earlier documents already hold, by runs of sentences.

At every sentence starts a run of consecutive sentences, which is hashed. A run
that a document with a smaller id also holds, or that occurred earlier in the
same text, is a repeat, and the sentences that any repeat covers are removed.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import in_small_batches, staged

_SENTENCE_END = re.compile(r"[.!?]+\s+|\n\s*")
_WORD = re.compile(r"\s*\S+\s*")
_LONG_SENTENCE = 16
_FACTOR = 0x9E3779B97F4A7C15  # any odd number


def sentences(text: str) -> list[tuple[str, str]]:
    """A text cut into sentences: pairs of (piece as written, words to compare).

    A sentence ends after ``.``, ``!`` or ``?`` before white space, or at a line
    break, and keeps the white space after it, so the pieces join to the text.
    A sentence of over 16 words is cut further: after words chosen by their own
    hash, one in eight, so that equal passages are cut alike whatever stands
    before them, and after 16 words at the latest. Case and white space don't
    count in comparisons.
    """
    cuts = [0, *(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]
    out = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        piece = text[start:end]
        words = piece.lower().split()
        if not words:
            if piece and out:
                out[-1] = (out[-1][0] + piece, out[-1][1])
            elif piece:
                out.append((piece, ""))
            continue
        if len(words) <= _LONG_SENTENCE:
            out.append((piece, " ".join(words)))
            continue
        begin, held = 0, []
        for m, word in zip(_WORD.finditer(piece), words, strict=True):
            held.append(word)
            if (len(held) == _LONG_SENTENCE or m.end() == len(piece)
                    or crc32(word.encode("utf-8", "surrogatepass")) % 8 == 0):
                out.append((piece[begin:m.end()], " ".join(held)))
                begin, held = m.end(), []
    return out


def run_hashes(compared: list[str], run: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and end of the run that starts at each sentence.

    A run takes in ``run`` sentences, and more until it has ``least_words``
    words. Sentences too near to the end of the text for that start none.
    """
    if len(compared) < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = np.cumsum([0, *(s.count(" ") + (s != "") for s in compared)])
    ends = np.maximum(np.searchsorted(words, words[:-1] + least_words), np.arange(len(compared)) + run)
    ends = ends[:np.searchsorted(ends, len(compared), side="right")]
    one = np.array([xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass")) for s in compared], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(one * _powers(_FACTOR, len(one)), dtype=np.uint64)])
    # Divided by the power at its start, a run's sum doesn't depend on its place.
    inverse = _powers(pow(_FACTOR, -1, 1 << 64), len(ends))
    return (sums[ends] - sums[:len(ends)]) * inverse, ends


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def without_runs(text: str, repeated: np.ndarray, run: int, least_words: int) -> str:
    """The text without sentences in runs listed in ``repeated`` or seen earlier in it."""
    pieces = sentences(text)
    hashes, ends = run_hashes([c for _, c in pieces], run, least_words)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    starts = np.flatnonzero(again | np.isin(hashes, repeated))
    if not len(starts):
        return text
    depth = np.zeros(len(pieces) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends[starts], -1)
    return "".join(piece for (piece, _), covered in zip(pieces, np.cumsum(depth), strict=False) if not covered)


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         run: int = 3, least_words: int = 12) -> DataFrame:
    """Every document with ``text_col`` freed of repeated runs of sentences.

    Keeps all rows and columns; only the text changes. A run has ``run`` sentences
    and ``least_words`` words at least, so chance repeats of short sentences stay.
    Among documents the smallest id keeps a run; the order of ids is the order
    of the corpus. Rows with the same id are one document to each other. Null
    texts stay null; rows without an id lose only what they repeat themselves.
    Texts shorter than a run stay as they are.
    """

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(run_hashes([c for _, c in sentences(t or "")], run, least_words)[0])
                          .view(np.int64) for t in texts])

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else without_runs(
            t, np.array([] if r is None else r, np.int64).view(np.uint64), run, least_words)
            for t, r in zip(texts, repeated, strict=True)], dtype=object)

    runs = staged(in_small_batches(docs).where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.explode(hashes(F.col(text_col))).alias("run")), "sentence-runs")
    shared = (runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first < last").select("run", "first"))
    repeats = (runs.join(shared, "run").where("doc > first")
               .groupBy("doc").agg(F.collect_set("run").alias("runs")))
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    at = docs.columns.index(text_col)
    # Spark moves filters on a column below the function that makes it, and then calls the function there and again
    # above, each time with Python workers of its own. It leaves functions alone that aren't called deterministic.
    columns[at] = cleaned.asNondeterministic()(columns[at], F.col("r.runs")).alias(text_col)
    return docs.alias("d").join(repeats.alias("r"), F.col(f"d.`{id_col}`") == F.col("r.doc"), "left").select(*columns)
