"""Mixing of sources to target weights along a training run.

Each source has a weight and a schedule of relative rates over equal phases of
training. The integral of its rate is its cumulative demand for words; inverting
it at the place where a document stands in its source gives the time at which
training reads the document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged

SOURCES_DDL = ("source STRING, source_no INT, source_size BIGINT, target DOUBLE, whole_target BIGINT, "
               "demand ARRAY<DOUBLE>")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Words to take from each source: the sum of ``sizes`` shared out by weight.

    A target stops at ``most_repeats`` times the source's size, and the excess is
    shared among the others by weight until no target is above its limit.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    rest = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        above = {i for i in open_ if rest * weights[i] / total > most_repeats * sizes[i]}
        if not above:
            for i in open_:
                targets[i] = rest * weights[i] / total
            break
        for i in above:
            targets[i] = float(most_repeats * sizes[i])
        rest -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                schedules: Sequence[Sequence[float]] = ((1, 2, 3), (1, 1, 1), (3, 2, 1)),
                most_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words the mix takes of every document, and when.

    Sources in order of their names' code points (null last) get ``weights`` and
    ``schedules`` in turn; a schedule lists positive relative rates for equal
    phases of training. Returns one row per input row, sorted by first reading:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its
    source's words in the mix), ``taken`` (words taken, repeats counted) and
    ``positions`` (times between 0 and 1 at which the document is read).

    A source is read in an order fixed by a hash of the ids, over and over until its target is
    reached; the last document may be taken in part, so the words taken of a
    source are its target without the fraction. Null and wordless texts have size 0
    and are not taken. Other columns are not read. The table of sources
    (a row of a few numbers each) passes through the driver; documents don't.
    """
    sizes = staged(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col)).alias("place")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_targets([r["size"] for r in totals],
                            [weights[i % len(weights)] for i in range(len(totals))], most_repeats)
    rows = []
    for i, (r, target) in enumerate(zip(totals, targets, strict=True)):
        rates = schedules[i % len(schedules)]
        rows.append((r["source"], i, r["size"], target, math.floor(target),
                     [target * sum(rates[:k]) / sum(rates) for k in range(len(rates) + 1)]))
    sources = sizes.sparkSession.createDataFrame(rows, SOURCES_DDL)
    known = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # Places in the order of a source: sums over buckets first, then within each bucket.
    buckets = max(1, math.isqrt(sum(r["docs"] for r in totals)))
    known = known.withColumn("bucket", F.expr(f"pmod(place, {buckets})"))
    before = F.expr("sum(words) OVER (PARTITION BY source_no ORDER BY bucket) - words").alias("before")
    starts = (known.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .select("source_no", "bucket", before))
    placed = known.join(starts, ["source_no", "bucket"]).withColumn("start", F.expr(
        "before - size + sum(size) OVER (PARTITION BY source_no, bucket ORDER BY place, doc_id, size "
        "ROWS UNBOUNDED PRECEDING)"))

    taken = F.expr("CASE WHEN size = 0 THEN 0L ELSE whole_target div source_size * size "
                   "+ greatest(0L, least(size, whole_target % source_size - start)) END")
    # The phase in which demand reaches a word count, then the share of that phase.
    position = """transform(reads, c -> element_at(transform(filter(sequence(1, size(demand) - 1),
        k -> c < demand[k] OR k = size(demand) - 1),
        k -> (k - 1 + (c - demand[k - 1]) / (demand[k] - demand[k - 1])) / (size(demand) - 1)), 1))"""
    return (placed.withColumn("taken", taken)
            .withColumn("reads", F.expr("CASE WHEN taken = 0 THEN array() ELSE transform(sequence(0L, "
                                        "(taken + size - 1) div size - 1), k -> start + k * source_size) END"))
            .withColumn("positions", F.expr(position))
            # Documents that are not read follow in the order in which a longer run would read them.
            .withColumn("order", F.expr("coalesce(get(positions, 0), 1 + start / greatest(source_size, 1))"))
            .orderBy("order", "source_no", "doc_id")
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions"))


def training_order(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: every reading of a document is a row, sorted by its time.

    Columns are those of ``docs``. A last reading that takes under half of a
    document is left out, any other holds the whole text. Rows with the same id
    are one document each; rows without an id or words are not in the mix.
    """
    plan = mix_sources(docs, id_col=id_col, **options)
    readings = plan.where("taken > 0 AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("_mixed_id"),
        F.explode(F.expr("slice(positions, 1, cast(round(taken / size) AS INT))")).alias("_position")).distinct()
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d").join(readings.alias("m"), F.col(f"d.`{id_col}`") == F.col("m._mixed_id"))
            .orderBy("m._position", F.col("m._mixed_id")).select(*columns))
