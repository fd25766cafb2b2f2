"""Packing of tokenized documents into training sequences of one length without padding.

What a document leaves after its full sequences has one of a bounded number of lengths. Combinations
of few lengths that fill a sequence exactly are listed, and non-negative least squares tells how often
to repeat each so that together they use up the lengths as they occur. Whole documents go where these
combinations want them; the rest is laid end to end and cut.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import string
import unicodedata
from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from diamondlake.llm.staging import in_small_batches, staged

# Words that a Python process remembers, and the length from which a word is not worth remembering.
_KNOWN_WORDS, _LONG_WORD = 800_000, 100
_TEXTS_AT_ONCE = 64
# Marks that may follow a word as one run; an apostrophe may also begin a short form.
_MARKS = string.punctuation.replace("'", "")


class WordEncoder:
    """Token ids of texts for vocabularies of lower-case words.

    Such a vocabulary drops white space and splits words into runs of letters, single digits and runs of other
    characters, so a word has the same ids wherever it stands. Words of letters, with or without marks behind
    them, skip the tokenizer's own patterns, which take most of its time.
    """

    def __init__(self, path: str, end_id: int | None):
        self.tokenizer, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters.normalizer = normalizers.Lowercase()
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.letters.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2 ** 16 else "<u4")
        self.end = b"" if end_id is None else self._bytes([end_id])
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.kind.char, ids).tobytes()

    def _ids(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        return [self._bytes(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: Iterable[bytes]) -> None:
        other, marked, stems = {}, [], {}
        for word in words:
            text = word.decode("utf-8", "replace")
            stem = text.rstrip(_MARKS)
            if not (stem.isalpha() and unicodedata.is_normalized("NFC", stem)):
                other[word] = text
                continue
            marks, bare = text[len(stem):], word
            if marks:
                bare = word[:-len(marks)]
                marked.append((word, bare, marks))
                if marks not in self.marks:
                    self.marks[marks] = self._ids(self.tokenizer, [marks])[0]
            if bare not in self.known:
                stems[bare] = stem
        self.known |= zip(other, self._ids(self.tokenizer, list(other.values())), strict=True)
        accented = {bare: stem for bare, stem in stems.items() if not stem.isascii()}
        self.known |= zip(accented, self._ids(self.letters, list(accented.values())), strict=True)
        for bare in stems.keys() - accented.keys():
            # Plain letters stand for themselves in the vocabulary.
            self.known[bare] = self._bytes([t.id for t in self.model.tokenize(stems[bare].lower())])
        for word, bare, marks in marked:
            self.known[word] = self.known[bare] + self.marks[marks]
        if len(self.marks) > _KNOWN_WORDS:
            self.marks = {}

    def encode(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian numbers; only the end id for a null one."""
        words = [(text or b"").split() for text in texts]
        new = set(itertools.chain.from_iterable(words)).difference(self.known)
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, w)) + self.end for w in words]
        for word in new:
            if len(word) > _LONG_WORD:
                self.known.pop(word, None)
        if len(self.known) > _KNOWN_WORDS:
            # The words met first are the commonest.
            self.known = dict(itertools.islice(self.known.items(), _KNOWN_WORDS // 2))
        return ids


@functools.cache
def _encoder(path: str, end_id: int | None) -> WordEncoder:
    # Spark runs a task on every core already; the tokenizer's own threads would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, end_id)


def token_ids(text: Column, path: str, end_id: int | None) -> Column:
    """Ids of a text as packed little-endian numbers of ``WordEncoder.kind``."""
    def encode(texts: pd.Series) -> pd.Series:
        encoder, rows = _encoder(path, end_id), texts.to_list()
        return pd.Series([ids for i in range(0, len(rows), _TEXTS_AT_ONCE) for ids in encoder.encode(rows[i:i + _TEXTS_AT_ONCE])],
                         dtype=object)
    return F.pandas_udf(encode, BinaryType())(text.cast("binary"))


def filling_combinations(counts: np.ndarray) -> np.ndarray:
    """Rows (a, k, b): k times length a and once b fill a sequence; b is 0 if a alone does.

    ``counts`` has the number of rests of each length below the sequence's; only lengths that occur are combined.
    """
    size, found = len(counts), []
    for a in np.flatnonzero(counts):
        repeats = np.arange(1, min(size // a, counts[a]) + 1)
        other = size - repeats * a
        fits = (other == 0) | ((counts[other % size] > 0) & (other != a) & ((repeats > 1) | (other < a)))
        found.append(np.stack([np.full(fits.sum(), a), repeats[fits], other[fits]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def least_squares(combinations: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats of the combinations that use the lengths as nearly as they occur as possible.

    Each round scales every repeat by the wanted over the used amount of its lengths, which never
    increases the squared error and keeps repeats non-negative.
    """
    a, k, b = combinations.T
    wanted = counts.astype(float)
    wanted[0] = 0
    pull = k * wanted[a] + wanted[b]
    x = np.full(len(a), wanted.sum() / max(1, len(a)) / 2)
    for _ in range(rounds):
        used = np.bincount(a, k * x, len(counts)) + np.bincount(b, x, len(counts))
        used[0] = 0
        x *= pull / np.maximum(k * used[a] + used[b], 1e-300)
    return x


def plan_windows(counts: np.ndarray) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Which rests of each length go where: rows (length, first, last, sequence, repeats, offset).

    The ``first`` to ``last`` (exclusive) rests of the length go to sequences from ``sequence`` on, ``repeats``
    of them into each, from ``offset`` on. Also returns the number of sequences filled this way.
    """
    combinations = filling_combinations(counts)
    repeats = least_squares(combinations, counts)
    left, rows, sequences = [int(c) for c in counts], [], 0
    order = np.argsort(-repeats, kind="stable")
    # Whole repeats first, largest first; then whatever still fits.
    for limit in (np.floor(repeats), None):
        for i in order:
            a, k, b = map(int, combinations[i])
            n = left[a] // k if b == 0 else min(left[a] // k, left[b])
            n = n if limit is None else min(n, int(limit[i]))
            if n == 0:
                continue
            for length, times, offset in ((a, k, 0), (b, 1, k * a)):
                if length:
                    first = int(counts[length]) - left[length]
                    rows.append((length, first, first + n * times, sequences, times, offset))
                    left[length] -= n * times
            sequences += n
    return rows, sequences


def _before(rows: DataFrame, sums: dict[str, str], within: list[str], buckets: int) -> DataFrame:
    """Running sums over all earlier rows of a group, in an order fixed by the row numbers.

    Rows are summed by bucket first, so that a group of any size is spread over many tasks.
    """
    rows = rows.withColumn("bucket", F.expr(f"pmod(xxhash64(row), {buckets})"))
    group = ", ".join(within)
    totals = rows.groupBy(*within, "bucket").agg(*[F.expr(f"sum({e})").alias(f"{c}_sum") for c, e in sums.items()])
    starts = totals.select(*within, "bucket", *[
        F.expr(f"sum({c}_sum) OVER ({f'PARTITION BY {group} ' if within else ''}ORDER BY bucket) - {c}_sum").alias(f"{c}_start")
        for c in sums])
    inner = ", ".join([*within, "bucket"])
    return rows.join(starts, [*within, "bucket"]).select(*[c for c in rows.columns if c != "bucket"], *[
        F.expr(f"{c}_start + sum({e}) OVER (PARTITION BY {inner} ORDER BY row ROWS UNBOUNDED PRECEDING) - {e}").alias(c)
        for c, e in sums.items()])


def _tail(start: int, end: int) -> list[int]:
    """Starts of the sequences that share out the last tokens: each a power of two long, longest first."""
    starts = []
    while start < end:
        starts.append(start)
        start += 1 << ((end - start).bit_length() - 1)
    return starts


def pack_lengths(lengths: DataFrame, size: int) -> DataFrame:
    """Pieces of every document as an array of (start, length, sequence_id, offset).

    ``lengths`` has a unique number ``row`` and a length ``n`` per document. The table of lengths
    below ``size`` and the plan made from it are all that passes through Spark's driver.
    """
    rests = lengths.select("row", "n", F.expr(f"n div {size}").alias("full"), F.expr(f"cast(n % {size} AS INT)").alias("rest"))
    counts, docs = np.zeros(size, dtype=np.int64), 0
    for r in rests.groupBy("rest").count().collect():
        counts[r["rest"]] = r["count"] if r["rest"] else 0
        docs += r["count"]
    plan, planned = plan_windows(counts)
    buckets = max(1, math.isqrt(docs))
    ranked = _before(rests, {"place": "1L"}, ["rest"], buckets)
    slots = lengths.sparkSession.createDataFrame(
        plan, "rest INT, first LONG, last LONG, first_sequence LONG, times LONG, first_offset LONG")
    # The plan has some rows per length below the size, however many documents there are.
    placed = ranked.join(F.broadcast(slots), (ranked["rest"] == slots["rest"]) & F.expr("place >= first AND place < last"),
                         "left").drop(slots["rest"])
    loose = "CASE WHEN first IS NULL THEN cast(rest AS LONG) ELSE 0L END"
    placed = staged(_before(placed, {"at": loose, "fulls": "full"}, [], buckets), "packing-places")
    total, fulls = (x or 0 for x in placed.agg(F.sum(F.expr(loose)), F.sum("full")).first())
    # Loose rests lie end to end. Sequences begin at multiples of the size, and where those of the tail do.
    whole = total // size * size
    tail = ", ".join(f"{t}L" for t in _tail(whole, total))
    ends = f"array(at, (at div {size} + 1) * {size}{', ' if tail else ''}{tail})"
    began = f"CASE WHEN c < {whole} THEN c div {size} ELSE {whole // size} + size(filter(tail, t -> t <= c)) - 1 END"
    begin = f"CASE WHEN c < {whole} THEN c div {size} * {size} ELSE array_max(filter(tail, t -> t <= c)) END"
    placed = placed.withColumn("tail", F.expr(f"cast(array({tail}) AS ARRAY<BIGINT>)")).withColumn("cuts", F.expr(
        f"array_sort(array_distinct(filter({ends}, c -> c >= at AND c < at + rest)))"))
    return placed.select("row", F.expr(f"""concat(
        transform(CASE WHEN full > 0 THEN sequence(0L, full - 1) ELSE cast(array() AS ARRAY<BIGINT>) END,
                  i -> struct(i * {size} AS start, {size}L AS length, {planned} + fulls + i AS sequence_id, 0L AS offset)),
        CASE WHEN first IS NOT NULL THEN array(struct(
                 full * {size} AS start, cast(rest AS BIGINT) AS length, first_sequence + (place - first) div times AS sequence_id,
                 first_offset + (place - first) % times * rest AS offset))
             ELSE transform(cuts, (c, i) -> struct(
                 full * {size} + c - at AS start, coalesce(get(cuts, i + 1), at + rest) - c AS length,
                 {planned + fulls} + {began} AS sequence_id, c - {begin} AS offset)) END)""").alias("pieces"))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int | None = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as pieces of token sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids`` (the
    piece's tokens, little-endian unsigned 32-bit numbers), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset`` (place in the sequence). All sequences are full, but for a few at the end
    whose lengths are different powers of two, so none needs padding.

    A null text is an empty one, of which only the end id is left; without an end id it has no piece. Repeated
    rows are documents of their own. Other columns are not read. Names of special tokens in a text are ordinary text.
    """
    width = WordEncoder(tokenizer_path, end_id).kind.itemsize
    rows = in_small_batches(docs).select(F.col(id_col).alias("doc_id"), token_ids(
        F.col(text_col), tokenizer_path, end_id).alias("ids"))
    rows = staged(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "ids",
                              (F.length("ids") / width).cast("long").alias("n")), "packing-tokens")
    pieces = pack_lengths(rows.select("row", "n").where("n > 0"), size)
    cut = rows.join(pieces, "row").select("doc_id", F.col("n").alias("doc_tokens"), "ids", F.explode("pieces").alias("p"))
    ids = F.substring("ids", F.col("p.start") * width + 1, F.col("p.length") * width)
    return cut.select("doc_id", "p.start", "p.length", _as_32_bits(ids, width).alias("ids"), "doc_tokens",
                      "p.sequence_id", "p.offset")


def _as_32_bits(ids: Column, width: int) -> Column:
    """Packed numbers of ``width`` bytes with four bytes each."""
    def widen(parts: pd.Series) -> pd.Series:
        return parts.map(lambda b: np.frombuffer(b, dtype="<u2").astype("<u4").tobytes())
    return ids if width == 4 else F.pandas_udf(widen, BinaryType())(ids)
