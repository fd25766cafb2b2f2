"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

The pieces that match a text form a lattice. A forward Viterbi pass gives the
best score from the start to every place; a search from the end backwards
takes these as exact estimates of what is still to come (A*), so complete segmentations
come out in order of their scores.

Pieces don't reach over a space that follows a letter, so the lattice of a text
is a chain of small ones, one for each word. The forward pass takes all new words of a
batch at once and also finds how much each loses by its second-best path; only the
words that lose least can change in the next best segmentations of a text, and only
these are searched.
"""

from __future__ import annotations

import heapq
import math
import re
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from diamondlake.llm.staging import in_small_batches

_REMEMBERED = 300_000  # words, some 270 bytes each
_LONG_PART = 48
_EARLY = 3000  # about as many merges make pieces that are rarely left in a text
_CELLS = 1 << 15
_CHARACTERS_AT_ONCE = 2_000_000
_FACTOR = 0x9E3779B97F4A7C15  # any odd number
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

ENCODED_DDL = ("ids ARRAY<INT>, score DOUBLE, others ARRAY<STRUCT<score: DOUBLE, changes: "
               "ARRAY<STRUCT<start: INT, pieces: INT, ids: ARRAY<INT>>>>>")


class Pieces:
    """A vocabulary from the content of a SentencePiece model file with byte pieces."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self.bytes = [0] * 256
        self.written: list[bytes] = []
        self.scores: dict[str, tuple[float, int]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if octet := _BYTE.fullmatch(piece):
                self.bytes[int(octet[1], 16)] = i
                self.written.append(bytes([int(octet[1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.written.append(b"")
            else:
                text = piece.replace("▁", " ")
                self.scores[text] = (model.get_score(i), i)
                self.written.append(text.encode())
        self._weigh()
        self.longest = max(map(len, self.scores), default=1)
        self._index()
        # A character without a piece is written in bytes and scores below every letter.
        self.unknown = min((s for p, (s, _) in self.scores.items() if len(p) == 1 and p != " "), default=0.0) - 10
        several = [p for p in self.scores if len(p) > 1]
        self.parts = re.compile(r"(?s).+" if any(" " in p.lstrip(" ") for p in several) else
                                r"(?s) *[^ ]+| +" if any("\n" in p for p in several) else r" *[^ \n]+| +|\n")
        # Ids as the bytes of 32-bit numbers, which take a quarter of a tuple's memory.
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.searched: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    def _weigh(self) -> None:
        """Turn the places of a vocabulary that learned by merging pairs into logarithms of shares.

        Such a vocabulary scores its pieces 0, -1, -2 and so on, in the order of merging. Added up, places would prefer
        several early pieces to the one that they make. The share of a piece is taken to fall as one over its
        place, but more slowly at the start, as the earliest pieces mostly went into later ones.
        """
        places = [1 - score for score, _ in self.scores.values()]
        if not all(place >= 1 and place == int(place) for place in places):
            return  # these are logarithms of shares already
        whole = math.log(sum(1 / (place + _EARLY) for place in places)) if places else 0.0
        self.scores = {piece: (-math.log(1 - score + _EARLY) - whole, i) for piece, (score, i) in self.scores.items()}

    def _index(self) -> None:
        """A hash table of the pieces, probed with the hashes of many strings at once."""
        hashes = {self._hash(piece): piece for piece in self.scores}
        bits = 4 + len(hashes).bit_length()
        self.slots = np.zeros(1 << bits, np.int32)
        self.keys, self.key_scores, self.key_ids, self.shift = [0], [-np.inf], [-1], np.uint64(64 - bits)
        for key, piece in hashes.items():
            slot = key >> (64 - bits)
            while self.slots[slot]:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot] = len(self.keys)
            self.keys.append(key)
            self.key_scores.append(self.scores[piece][0])
            self.key_ids.append(self.scores[piece][1])
        self.keys, self.key_scores = np.array(self.keys, np.uint64), np.array(self.key_scores)
        self.key_ids = np.array(self.key_ids, np.int32)

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value + ord(c) + 1) * _FACTOR % (1 << 64)
        return value

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each hash in the table; 0 if it is no piece."""
        slot = (hashes >> self.shift).astype(np.int64)
        entry = self.slots[slot]
        open_ = np.flatnonzero((entry != 0) & (self.keys[entry] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            entry[open_] = self.slots[slot[open_]]
            open_ = open_[(entry[open_] != 0) & (self.keys[entry[open_]] != hashes[open_])]
        return entry

    def _learn(self, parts: set[str]) -> None:
        """Best segmentation of new words, and what its second-best path loses."""
        by_length: dict[int, list[str]] = {}
        for part in parts:
            by_length.setdefault(len(part) if len(part) <= _LONG_PART else 0, []).append(part)
        for part in by_length.pop(0, ()):
            self._search_one(part)
        for length, group in by_length.items():
            at_once = max(1, _CELLS // length)
            for i in range(0, len(group), at_once):
                self._forward(group[i:i + at_once], length)

    def _search_one(self, part: str) -> None:
        options = self.segment(part, 2)
        loss = options[0][0] - options[1][0] if len(options) > 1 else np.inf
        self.known[part] = np.array(options[0][1], np.int32).tobytes(), options[0][0], loss

    def _forward(self, group: list[str], length: int) -> None:
        """Viterbi passes over words of one length, from both ends."""
        codes = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(-1, length).T.astype(np.uint64) + np.uint64(1)
        count, widest = len(group), min(length, self.longest)
        entries = np.zeros((widest + 1, length, count), np.int32)  # by width and start
        hashes = np.zeros((length, count), np.uint64)
        for width in range(1, widest + 1):
            hashes = (hashes[:length - width + 1] + codes[width - 1:]) * np.uint64(_FACTOR)
            entries[width, :length - width + 1] = self._find(hashes.ravel()).reshape(hashes.shape)
        scores = self.key_scores[entries]
        ahead, back = np.full((length + 1, count), -np.inf), np.full((length + 1, count), -np.inf)
        ahead[0], back[length] = 0.0, 0.0
        width_at = np.zeros((length + 1, count), np.int64)
        for end in range(1, length + 1):
            for width in range(1, min(end, widest) + 1):
                score = ahead[end - width] + scores[width, end - width]
                better = score > ahead[end]
                np.copyto(ahead[end], score, where=better)
                np.copyto(width_at[end], width, where=better)
        for start in range(length - 1, -1, -1):
            for width in range(1, min(length - start, widest) + 1):
                np.maximum(back[start], scores[width, start] + back[start + width], out=back[start])
        whole = np.isfinite(ahead[length])  # else a character has no piece
        at, each = np.where(whole, length, 0), np.arange(count)
        ids = np.full((length, count), -1, np.int32)
        while (at > 0).any():
            width = width_at[at, each]
            start = at - width
            on = width > 0
            ids[start[on], each[on]] = self.key_ids[entries[width, start, each]][on]
            scores[width[on], start[on], each[on]] = -np.inf
            at = np.where(on, start, 0)
        # The second-best path has an arc off the best one, and is the best path over that arc.
        second = np.full(count, -np.inf)
        for width in range(1, widest + 1):
            through = ahead[:length - width + 1] + scores[width, :length - width + 1] + back[width:]
            np.maximum(second, through.max(axis=0), out=second)
        loss = np.subtract(ahead[length], second, out=np.zeros(count), where=whole)
        for part, row, best, lost in zip(group, ids.T, ahead[length].tolist(), loss.tolist(), strict=True):
            if best == -np.inf:
                self._search_one(part)
            else:
                self.known[part] = row[row >= 0].tobytes(), best, lost

    def segment(self, part: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best (score, ids) of a piece of text, best first; ties in order of ids' places."""
        size, scores = len(part), self.scores
        best, arcs = [0.0] * (size + 1), [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            here = arcs[end]
            for start in range(max(0, end - self.longest), end):
                if found := scores.get(part[start:end]):
                    here.append((start, found[0], (found[1],)))
            if part[end - 1] not in scores:
                octets = part[end - 1].encode("utf-8", "surrogatepass")
                here.append((end - 1, self.unknown, tuple(self.bytes[b] for b in octets)))
            best[end] = max(best[a] + s for a, s, _ in here)
        out, count = [], 0
        heap = [(-best[size], 0, size, 0.0, None)]
        while heap and len(out) < n:
            cost, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((-cost, tuple(ids)))
                continue
            for start, score, ids in arcs[at]:
                count += 1
                heapq.heappush(heap, (-(best[start] + score + behind), count, start, score + behind, (ids, path)))
        return out

    def encode(self, texts: list[str], n: int) -> list[tuple[np.ndarray, float, list[dict]]]:
        """For each text: ids and score of its best segmentation, and what the next n - 1 change."""
        parts = [self.parts.findall(" " + text) if text else [] for text in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        if len(self.known) + len(new) > _REMEMBERED:
            # The words met first are the commonest.
            self.known = dict(islice(self.known.items(), _REMEMBERED // 2))
            self.searched.clear()
            new = set(chain.from_iterable(parts)).difference(self.known)
        self._learn(new)
        return [self._combine(p, n) for p in parts]

    def _options(self, part: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The known best segmentation of a word and the n - 1 next ones; the search may order equal ones differently."""
        ids, score, _ = self.known[part]
        best = tuple(np.frombuffer(ids, np.int32).tolist())
        return [(score, best), *(option for option in self.segment(part, n) if option[1] != best)][:n]

    def _combine(self, parts: list[str], n: int) -> tuple[np.ndarray, float, list[dict]]:
        if not parts:
            return np.zeros(0, np.int32), 0.0, []
        known = list(map(self.known.__getitem__, parts))
        best, scores, losses = (list(map(itemgetter(i), known)) for i in range(3))
        ids, total = np.frombuffer(b"".join(best), np.int32), sum(scores)
        if n == 1:
            return ids, total, []
        combined: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for i in np.argsort(np.array(losses), kind="stable")[:n - 1].tolist():
            if (found := self.searched.get(parts[i])) is None or len(found) < n:
                found = self.searched[parts[i]] = self._options(parts[i], n)
            combined = heapq.nsmallest(n, [(loss + found[0][0] - score, picks + ((i, r),) if r else picks)
                                           for loss, picks in combined for r, (score, _) in enumerate(found)])
        others = []
        for loss, picks in combined[1:]:
            changes = [{"start": sum(map(len, best[:i])) // 4, "pieces": len(best[i]) // 4,
                        "ids": list(self.searched[parts[i]][r][1])} for i, r in sorted(picks)]
            others.append({"score": total - loss, "changes": changes})
        return ids, total, others

    def decode(self, ids) -> str:
        """The text of a sequence of ids."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def read_pieces(model: bytes) -> Pieces:
    """The vocabulary of a model, read once per Python process."""
    return Pieces(model)


def model_content(model_file: str) -> bytes:
    """Content of a model file on the machine that starts the job; tasks get it with their code."""
    with open(model_file, "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes, n: int = 1) -> Column:
    """Column of the best segmentation and, by their changes to it, the n - 1 next ones."""

    @F.pandas_udf(ENCODED_DDL)
    def segmented(texts: pd.Series) -> pd.DataFrame:
        pieces = read_pieces(model)
        rows = []
        # The more texts share a pass over their new words, the less it costs; long texts get passes of their own.
        passes = texts.str.len().fillna(0).cumsum() // _CHARACTERS_AT_ONCE
        for _, some in texts.groupby(passes.to_numpy()):
            rows += [row if known else (None, None, None) for row, known in zip(
                pieces.encode([t or "" for t in some], n), some.notna(), strict=True)]
        return pd.DataFrame(rows, columns=["ids", "score", "others"])

    return segmented(text)


def decoded(ids: Column, model: bytes) -> Column:
    """Column of the texts that sequences of ids stand for."""

    @F.pandas_udf("string")
    def written(rows: pd.Series) -> pd.Series:
        pieces = read_pieces(model)
        return pd.Series([None if r is None else pieces.decode(r.tolist()) for r in rows], dtype=object)

    return written(ids)


def encode_documents(docs: DataFrame, model: bytes, n: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Segmentations of every document.

    Returns one row per input row: the id, ``ids`` of the best segmentation, its
    ``score`` (the sum of its pieces' scores), and ``others``, the next ``n - 1`` in order, each
    as the places where it differs: from piece ``start`` on, ``pieces`` pieces
    give way to ``ids``. Decoding any of them returns the text exactly. A null text has null
    results, an empty one no pieces. Other columns are not read.
    """
    return (in_small_batches(docs).select(F.col(id_col), encoded(F.col(text_col), model, n).alias("found"))
            .select(id_col, "found.ids", "found.score", "found.others"))


def decode_documents(encoded_docs: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The texts of encoded documents: the id and ``text``; null ids give a null text."""
    return in_small_batches(encoded_docs).select(F.col(id_col), decoded(F.col("ids"), model).alias("text"))
