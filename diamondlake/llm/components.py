"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged


def _towards_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """One half-step: hang neighbours of each node below the smallest node it sees.

    ``links`` has ``node`` > ``root``. With ``keep_larger`` a node sees all its
    neighbours and moves the larger ones; otherwise it sees the smaller ones
    and moves them and itself.
    """
    if keep_larger:
        seen = links.select("node", "root").union(links.select(F.col("root"), F.col("node")))
    else:
        seen = links
    seen = seen.toDF("node", "other")
    least = seen.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = seen.join(least, "node")
    if keep_larger:
        out = moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("root"))
    else:
        out = moved.select(F.col("other").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root")))
    return out.where("node != root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``root``.

    ``links`` holds two BIGINT columns, each row joining two nodes; nulls and
    links of a node to itself are ignored. The smallest node of a component has
    no row of its own. Each round is an aggregation and a join over the links,
    written to the shared folder; the number of rounds grows with the logarithm
    of the longest chain. An empty table gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = staged(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "components")
    before = None
    while True:
        digest = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if digest[0] == 0 or digest == before:
            return links
        before = digest
        links = staged(_towards_smallest(_towards_smallest(links, True), False), "components")
