"""Compression of vectors to short codes: each part of a vector becomes the number of a codebook entry.

The parts of all vectors are sorted along a Hilbert curve and cut into blocks of near neighbours. A
block keeps the box around its parts and their sum. The distances between box and entries leave a
short list of entries that can be nearest to any part in it; if only one is left, the block's sum is all that
a round of learning needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import in_small_batches, staged
from diamondlake.llm.vector_search import scaled

_BLOCK_ROWS = 256
# A position along the curve has this many bits at most, and a component of it this many.
_KEY_BITS, _AXIS_BITS = 62, 8


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of points whose components are whole numbers below 2 to the ``bits``.

    The usual way from axes to the curve: undo the rotations of the cells from coarse to fine, then read the
    Gray code bit by bit across the axes.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            inside = (axis >> level) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(inside, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def _parts(frames: Iterator[pd.DataFrame], parts: int, centre: np.ndarray, spread: np.ndarray,
           kind: str) -> Iterator[pd.DataFrame]:
    """Every vector as one row per part, with the part's position along the curve."""
    for frame in frames:
        vectors = np.stack(frame["vector"].to_list()).astype(np.int64) if len(frame) else np.zeros((0, parts), np.int64)
        # Cells are finer near the centre, where most vectors are.
        place = 0.5 + np.arctan((vectors - centre) / spread) / np.pi
        width = vectors.shape[1] // parts
        axes = min(width, _KEY_BITS)
        bits = min(_AXIS_BITS, _KEY_BITS // axes)
        for part in range(parts):
            first = part * width
            cells = np.minimum(place[:, first:first + axes] * (1 << bits), (1 << bits) - 1).astype(np.int64)
            yield pd.DataFrame({"part": part, "place": hilbert_keys(cells, bits), "row": frame["row"],
                                "data": [v.tobytes() for v in vectors[:, first:first + width].astype(kind)]})


def _blocks(frames: Iterator[pd.DataFrame], kind: str) -> Iterator[pd.DataFrame]:
    """Consecutive parts along the curve as blocks with their box and sum."""
    for frame in frames:
        blocks = []
        for part, group in frame.groupby("part", sort=False):
            for start in range(0, len(group), _BLOCK_ROWS):
                block = group.iloc[start:start + _BLOCK_ROWS]
                data = b"".join(block["data"])
                values = np.frombuffer(data, kind).reshape(len(block), -1).astype(np.int64)
                blocks.append((part, values.min(axis=0), values.max(axis=0), values.sum(axis=0), data,
                               block["row"].to_numpy()))
        yield pd.DataFrame(blocks, columns=["part", "low", "high", "total", "data", "rows"])


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each box.

    An entry is out if its least distance to the box is more than the greatest distance of another.
    """
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = np.maximum(np.maximum(below, above), 0)
    farthest = np.maximum(np.abs(below), np.abs(above))
    return (nearest ** 2).sum(axis=2) <= (farthest ** 2).sum(axis=2).min(axis=1)[:, None]


def _assigned(frame: pd.DataFrame, codebooks: np.ndarray, kind: str, exact: str):
    """Per block its part, its row in the frame, its parts' values and the nearest entry of each.

    The last is a single number if the block's box leaves only one entry.
    """
    for part, blocks in frame.groupby("part", sort=False):
        entries = codebooks[part].astype(exact)
        low, high = (np.stack(blocks[c].to_list()).astype(exact) for c in ("low", "high"))
        for i, possible in zip(blocks.index, shortlists(low, high, entries), strict=True):
            short = np.flatnonzero(possible)
            values = np.frombuffer(frame.at[i, "data"], kind).reshape(-1, entries.shape[1]).astype(exact)
            if len(short) > 1:
                # Squared distances but for the part's own square, which is the same for all entries.
                short = short[((entries[short] ** 2).sum(axis=1) - 2 * (values @ entries[short].T)).argmin(axis=1)]
            yield part, i, values, short if len(short) > 1 or len(values) == 1 else short[0]


def _sums(frames: Iterator[pd.DataFrame], codebooks: np.ndarray, kind: str, exact: str) -> Iterator[pd.DataFrame]:
    """Number (position -1) and sum of the parts nearest to each entry, over all blocks of a task."""
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=object)
    for frame in frames:
        for part, i, values, nearest in _assigned(frame, codebooks, kind, exact):
            if np.ndim(nearest) == 0:
                sums[part, nearest] += np.array([len(values), *frame.at[i, "total"].tolist()], dtype=object)
                continue
            for entry in np.unique(nearest):
                mine = values[nearest == entry]
                sums[part, entry] += np.array([len(mine), *map(int, mine.sum(axis=0))], dtype=object)
    used = np.argwhere(sums[:, :, 0] > 0)
    yield pd.DataFrame([(part, entry, at - 1, str(value)) for part, entry in used for at, value in enumerate(sums[part, entry])],
                       columns=["part", "entry", "position", "value"])


def _codes(frames: Iterator[pd.DataFrame], codebooks: np.ndarray, kind: str, exact: str) -> Iterator[pd.DataFrame]:
    """The entry of every part, shifted to its place in the vector's code, and its squared distance."""
    for frame in frames:
        for part, i, values, nearest in _assigned(frame, codebooks, kind, exact):
            errors = ((values - codebooks[part].astype(exact)[nearest]) ** 2).sum(axis=1)
            code = np.full(len(values), nearest, dtype=np.int64) << (8 * (len(codebooks) - 1 - part))
            yield pd.DataFrame({"row": frame.at[i, "rows"], "code": code, "error": [str(int(e)) for e in errors]})


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, factor: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """A code for every vector, and the codebooks as an array of (part, entry, position).

    Components become floor(factor * x). Every part of a vector is coded by the nearest entry (the first of
    equally near ones) of its codebook, which starts with that part of the smallest ids and is refined in
    ``rounds``: an entry becomes the floor of the mean of the parts nearest to it, or stays if there are none.

    The frame has ``vec_id``, ``code`` (two hex digits per part, 8 parts at most), ``error`` (squared distance to what
    the code stands for) and ``label_error`` (its sum over all vectors with the label; null labels count as one). Sums
    beyond 64 bits are null. Vectors that are null, empty or hold a null or non-finite component take no part, and
    only those of the most common length that can be cut into equal parts do (the longest, if several are as common).
    Repeated rows are vectors of their own; of rows with one id, the smallest vector counts for the start.
    """
    spark = in_small_batches(vectors).sparkSession
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"),
                          F.col(label_col).alias("label"), scaled(F.col(vector_col), factor).alias("vector"))
    rows = staged(rows.where(f"size(vector) > 0 AND size(vector) % {parts} = 0"), "code-vectors")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], "vec_id LONG, code STRING, error LONG, label_error LONG"), np.zeros((parts, 0, 0), dtype=object)
    rows = rows.where(F.size("vector") == length["length"])
    ids = rows.where("vec_id IS NOT NULL").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    starts = rows.join(ids, "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    # A table of one row per component: its mean, its spread and its greatest size.
    shape = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread"),
        F.max(F.greatest(F.col("x"), -F.col("x") - 1)).alias("largest")).orderBy("at").collect()
    width, largest = len(shape) // parts, max(r["largest"] for r in shape) + 1
    codebooks = np.array([r["vector"] for r in starts], dtype=object).reshape(-1, parts, width).transpose(1, 0, 2)
    kind = "<i4" if largest < 2 ** 31 else "<i8"
    # Whole numbers below 2 to the 53 are exact in floating point, whose matrix products are fastest.
    exact = "float64" if 4 * width * largest ** 2 < 2 ** 53 else "object"
    centre, spread = np.array([r["mean"] for r in shape]), np.array([r["spread"] or 1.0 for r in shape])

    cut = rows.select("row", "vector").mapInPandas(
        partial(_parts, parts=parts, centre=centre, spread=spread, kind=kind), "part INT, place LONG, row LONG, data BINARY")
    blocks = staged(cut.repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row").mapInPandas(
        partial(_blocks, kind=kind), "part INT, low ARRAY<LONG>, high ARRAY<LONG>, total ARRAY<LONG>, data BINARY, rows ARRAY<LONG>"),
        "code-blocks")
    for _ in range(rounds if len(starts) else 0):
        sums = np.zeros((*codebooks.shape[:2], width + 1), dtype=object)
        # At most one number per entry and component comes back.
        for r in blocks.drop("rows").mapInPandas(
                partial(_sums, codebooks=codebooks, kind=kind, exact=exact), "part INT, entry INT, position INT, value STRING"
        ).groupBy("part", "entry", "position").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
            sums[r["part"], r["entry"], r["position"] + 1] = int(r["value"])
        used = sums[:, :, 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = sums[used][:, 1:] // sums[used][:, :1]
    coded = blocks.mapInPandas(partial(_codes, codebooks=codebooks, kind=kind, exact=exact), "row LONG, code LONG, error STRING")
    whole = coded.groupBy("row").agg(F.sum("code").alias("code"), F.try_sum(F.col("error").try_cast("long")).alias("error"))
    found = staged(rows.select("row", "vec_id", "label").join(whole, "row"), "vector-codes")
    totals = found.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    code = F.lower(F.lpad(F.hex("code"), 2 * parts, "0"))
    return found.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas, in the order part, entry, position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
