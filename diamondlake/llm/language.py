"""Language of every word by a linear-chain conditional random field.

Words are labelled in their context, so texts that switch between languages are
told apart word by word. A word's score for a language sums learned weights of
its affixes, its letter n-grams and its entry in a lexicon of frequent words;
learned transitions link neighbouring words, and the forward-backward algorithm
gives each word's chance of each language. A text's language is the one that
its words expect most.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import in_small_batches

UNDETERMINED = "und"
_BUCKETS = 1 << 15
_CHUNK_CHARS = 400_000
_STRETCHES_PER_TEXT = 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


@dataclass
class Words:
    """Words (runs of letters) of some texts and what their scores are made of."""

    text: np.ndarray     # number of each word's text
    start: np.ndarray    # first of each word's letters
    grams: list[np.ndarray]  # buckets of the letter n-grams at each letter
    spelling: np.ndarray  # hash of each word


def read_words(texts: list[str]) -> Words:
    """Find the words of lower-cased texts and hash their n-grams.

    N-grams of two to four letters include the word's ends, so those at an end are
    its prefixes and suffixes.
    """
    codes = np.frombuffer("\0".join(["", *texts, "\0\0"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = codes * letter
    at = np.flatnonzero(letter)
    one, left, right = codes[at], codes[at - 1], codes[at + 1]
    before = codes[np.maximum(at - 2, 0)] * (left > 0)
    pair = one * np.uint32(0x9E3779B1) + left * np.uint32(0x85EBCA77)
    three = pair + right * np.uint32(0xC2B2AE3D) + np.uint32(1)
    four = three + before * np.uint32(0x27D4EB2F) + np.uint32(2)
    grams = [((g ^ (g >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17) for g in (pair, three, four)]
    start = np.flatnonzero(left == 0)
    lengths = np.diff(start, append=len(at))
    place = np.arange(len(at)) - np.repeat(start, lengths)
    powers = np.multiply.accumulate(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
    spelling = np.add.reduceat(one * powers[np.minimum(place, 63)], start) if len(start) else np.zeros(0, np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(np.searchsorted(ends, at[start], side="left"), start, grams, spelling)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray,
                     want_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Chance of each label for each word, and the expected number of label pairs.

    ``scores`` (words x labels) and ``transitions`` are log weights; ``first`` marks
    words that begin a text, where no transition counts. All texts together are one
    product of matrices. It is cut into blocks: products of the blocks give
    the state at their borders, then all blocks run side by side.
    """
    n, k = scores.shape
    length = max(1, int(np.ceil(np.sqrt(n))))
    blocks = -(-n // length)
    weights = np.ones((blocks * length, k))
    weights[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    steps = np.where(np.append(first, np.ones(len(weights) - n, bool))[:, None, None], 1.0, np.exp(transitions))
    steps = (steps * weights[:, None, :]).reshape(blocks, length, k, k).transpose(1, 0, 2, 3).copy()
    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for step in steps:
        whole = whole @ step
        whole = whole / whole.max(axis=(1, 2), keepdims=True)
    entering, leaving = np.ones((blocks, 1, k)), np.ones((blocks, k, 1))
    for b in range(1, blocks):
        state = entering[b - 1] @ whole[b - 1]
        entering[b] = state / state.sum()
        state = whole[-b] @ leaving[-b]
        leaving[-b - 1] = state / state.sum()
    forward, backward = np.empty((length, blocks, k)), np.empty((length, blocks, k))
    for j in range(length):
        entering = entering @ steps[j]
        entering /= entering.sum(axis=2, keepdims=True)
        forward[j] = entering[:, 0]
    for j in reversed(range(length)):
        backward[j] = leaving[:, :, 0]
        leaving = steps[j] @ leaving
        leaving /= leaving.sum(axis=1, keepdims=True)
    forward, backward = (x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (forward, backward))
    chances = forward * backward
    chances /= chances.sum(axis=1, keepdims=True)
    if not want_pairs:
        return chances, None
    linked = np.flatnonzero(~first[1:]) + 1
    pairs = forward[linked - 1][:, :, None] * np.exp(transitions) * (weights[:n] * backward)[linked][:, None, :]
    return chances, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class LanguageModel:
    """Learned weights; ``languages`` may be empty, then every text is undetermined."""

    languages: list[str]
    grams: np.ndarray        # kinds of n-gram x buckets x languages
    lexicon: np.ndarray      # sorted hashes of frequent words
    words: np.ndarray        # a row per word of the lexicon, and one for all others
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Log weight of each language for each word."""
        by_letter = sum(table[buckets] for table, buckets in zip(self.grams, words.grams, strict=True))
        return np.add.reduceat(by_letter, words.start).astype(np.float64) + self.words[self.entries(words)]

    def entries(self, words: Words) -> np.ndarray:
        found = np.searchsorted(self.lexicon, words.spelling)
        known = np.append(self.lexicon, np.uint64(0))[found] == words.spelling
        return np.where(known & (found < len(self.lexicon)), found, len(self.lexicon))

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (its share of the words) of each text.

        A text of over 400,000 characters is read in pieces of about that length.
        """
        total, k = np.zeros((len(texts), len(self.languages))), len(self.languages)
        pieces, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for piece in _pieces(text.lower()):
                if size + len(piece) > _CHUNK_CHARS and pieces:
                    self._add(pieces, owners, total)
                    pieces, owners, size = [], [], 0
                pieces.append(piece)
                owners.append(i)
                size += len(piece)
        if pieces and k:
            self._add(pieces, owners, total)
        sums = total.sum(axis=1) if k else np.zeros(len(texts))
        best = total.argmax(axis=1) if k else np.zeros(len(texts), int)
        names = [self.languages[b] if s else UNDETERMINED for b, s in zip(best, sums, strict=True)]
        return names, np.divide(total.max(axis=1, initial=0), sums, out=np.zeros(len(texts)), where=sums > 0).clip(0, 1)

    def _add(self, pieces: list[str], owners: list[int], total: np.ndarray) -> None:
        words = read_words(pieces)
        if len(words.start) and len(self.languages):
            first = np.diff(words.text, prepend=-1) > 0
            chances, _ = forward_backward(self.scores(words), self.transitions, first)
            begin = np.flatnonzero(first)
            np.add.at(total, np.array(owners)[words.text[begin]], np.add.reduceat(chances, begin))


def _pieces(text: str) -> list[str]:
    return re.findall(rf"(?s).{{1,{_CHUNK_CHARS}}}(?:(?=\s)|\S*)", text) if len(text) > _CHUNK_CHARS else [text]


def fit(passages: list[tuple[str, str]], rounds: int = 40, rate: float = 0.3, seed: int = 7,
        least_seen: int = 5) -> LanguageModel:
    """Learn a model from (text, language) passages.

    Passages are cut into stretches of 3 to 30 words and dealt into mixed texts,
    so the transitions are those of text that switches between languages. Weights climb
    the likelihood of the labels by AdaGrad.
    """
    languages = sorted({lang for _, lang in passages})
    random = np.random.default_rng(seed)
    stretches = []
    for text, lang in passages:
        tokens, at = text.lower().split(), 0
        while at < len(tokens):
            n = int(random.integers(3, 31))
            stretches.append((" ".join(tokens[at:at + n]), languages.index(lang)))
            at += n
    stretches = [stretches[i] for i in random.permutation(len(stretches))]
    k = len(languages)
    words = read_words([text for text, _ in stretches])
    spellings, seen = np.unique(words.spelling, return_counts=True)
    lexicon = spellings[seen >= least_seen]
    model = LanguageModel(languages, np.zeros((len(words.grams), _BUCKETS, k), np.float32), lexicon,
                          np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    if not len(words.start):
        return LanguageModel([], model.grams, lexicon, model.words, model.transitions)
    truth = np.array([label for _, label in stretches])[words.text]
    first = np.diff(words.text // _STRETCHES_PER_TEXT, prepend=-1) > 0
    linked = np.flatnonzero(~first[1:]) + 1
    true_pairs = np.bincount(truth[linked - 1] * k + truth[linked], minlength=k * k).reshape(k, k)
    entries, owner = model.entries(words), np.repeat(np.arange(len(words.start)), np.diff(words.start, append=len(words.grams[0])))
    tables = [*model.grams, model.words, model.transitions]
    squares = [np.full(t.shape, 1e-2) for t in tables]
    for _ in range(rounds):
        chances, pairs = forward_backward(model.scores(words), model.transitions, first, want_pairs=True)
        error = np.eye(k)[truth] - chances
        slopes = [np.stack([np.bincount(g, error[owner, y], _BUCKETS) for y in range(k)], 1) for g in words.grams]
        slopes.append(np.stack([np.bincount(entries, error[:, y], len(lexicon) + 1) for y in range(k)], 1))
        slopes.append(true_pairs - pairs)
        for table, slope, square in zip(tables, slopes, squares, strict=True):
            slope = slope - 0.01 * table
            square += slope * slope
            table += (rate * slope / np.sqrt(square)).astype(table.dtype)
    return model


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    texts_per_language: int = 250, passage_chars: int = 1200) -> LanguageModel:
    """Fit a model to a sample of labelled documents.

    Takes about ``texts_per_language`` texts of each language, chosen by a hash of
    their ids, and one passage of up to ``passage_chars`` characters of each, from
    anywhere in the text; only these reach the driver. Rows without a text or
    language are left out; without any labelled row every text is undetermined.
    """
    known = in_small_batches(docs).select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                        F.xxhash64(F.col(id_col)).alias("draw")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)))
    sample = known.where(F.expr("pmod(draw, 1000003) / 1000003D") < F.element_at(share, F.col("lang")))
    begin = F.expr(f"cast(pmod(draw, greatest(1, length(text) - {passage_chars} + 1)) AS INT) + 1")
    rows = sample.select("draw", F.substring("text", begin, F.lit(passage_chars)).alias("text"), "lang").collect()
    return fit([(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["draw"], r["text"]))])


def language(text: Column, model: LanguageModel) -> Column:
    """Column of ``lang_pred`` and ``score``; null and letterless texts are ``und`` with score 0."""

    @F.pandas_udf("lang_pred STRING, score DOUBLE")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.label([t or "" for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predicted(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document: the id, ``lang_pred`` and ``score``.

    One row per input row, in any number and order; repeated rows stay repeated.
    Other columns are not read.
    """
    return (in_small_batches(docs).select(F.col(id_col), language(F.col(text_col), model).alias("found"))
            .select(id_col, "found.lang_pred", "found.score"))
