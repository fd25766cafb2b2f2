"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt over shards of bounded size. Each shard builds a KD-tree by
median splits, with a tight box around the vectors of every node; the largest
inner product a box allows tells which node to open next and when to stop. Queries first
search the shard they live in and take the score found there to all other shards.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.staging import staged

_LEAF = 512


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components as floor(factor * x); null if the vector or a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


class KdTree:
    """Nodes of a KD-tree over integer vectors: boxes, children and, for leaves, row numbers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low, self.high, self.children, self.rows = [], [], [], []
        todo = [(np.arange(len(vectors)), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            here, node = vectors[rows], len(self.rows)
            self.low.append(here.min(axis=0))
            self.high.append(here.max(axis=0))
            self.children.append([node, node])
            self.rows.append(rows)
            if parent >= 0:
                self.children[parent][side] = node
            if len(rows) > _LEAF:
                # Splitting at the middle row keeps halves equal even if all vectors are alike.
                widest = int(np.argmax(self.high[node] - self.low[node])) if here.shape[1] else 0
                order = np.argpartition(here[:, widest], len(rows) // 2) if here.shape[1] else np.arange(len(rows))
                self.rows[node] = None
                todo += [(rows[order[:len(rows) // 2]], node, 0), (rows[order[len(rows) // 2:]], node, 1)]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, own: int, ids: np.ndarray, k: int,
               floor: float) -> list[tuple[int, int]]:
        """The k best (score, id), ids other than ``own``, leaving out scores below ``floor``."""
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if self.rows[node] is None:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            fit = np.flatnonzero((scores >= floor) & (ids[rows] != own))
            if len(fit) > k:
                fit = fit[np.lexsort((ids[rows[fit]], -scores[fit]))[:k]]
            if len(fit):
                best += zip(scores[fit].tolist(), ids[rows[fit]].tolist(), strict=True)
                best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    floor = max(floor, best[-1][0])
        return best


def _search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(vectors):
        points, asked = (np.stack(list(f["vector"])).astype(np.int64) for f in (vectors, queries))
        # Sums below 2 to the 53 are exact in floating point, whose matrix products are faster.
        largest = max(1, points.shape[1]) * float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0))
        if largest < 2 ** 53:
            points, asked = points.astype(np.float64), asked.astype(np.float64)
        tree, ids = KdTree(points), vectors["id"].to_numpy()
        for start in range(0, len(asked), 256):
            bounds = tree.bounds(asked[start:start + 256])
            for i, own, floor in zip(range(start, len(asked)), queries["id"][start:start + 256],
                                     queries["floor"][start:start + 256], strict=False):
                floor = -math.inf if pd.isna(floor) else floor
                found += [(own, int(i_), int(s)) for s, i_ in tree.search(asked[i], bounds[i - start], own, ids, k, floor)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                           vector_col: str = "embedding", shard_rows: int = 16384,
                           block_queries: int = 4096) -> DataFrame:
    """The k rows with the largest inner products for every row chosen by ``is_query``.

    Components are scaled to integers first, so scores are exact (up to 64 bits). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by
    id, and a query's own row is no candidate. Queries with fewer
    candidates get all of them. Rows with a null id, or a vector that is null or
    holds a null or non-finite component, take no part; vectors of different
    lengths aren't compared. Rows with equal ids are one query's own and each
    others' candidates never. Queries are matched with shards in blocks, so a task holds
    ``shard_rows`` vectors and ``block_queries`` queries at most.
    """
    rows = vectors.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where("id IS NOT NULL AND vector IS NOT NULL")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(total / shard_rows)), max(1, math.ceil(asking / block_queries))
    rows = staged(rows.select("id", "vector", "asks", F.size("vector").alias("length"), F.expr(
        f"pmod(xxhash64(id), {shards})").alias("shard"), F.expr(f"pmod(xxhash64(id, 1), {blocks})").alias("block")), "vectors")

    def search(queries: DataFrame) -> DataFrame:
        key = ["length", "shard", "block"]
        points = rows.drop("block").withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
        points = points.toDF(*points.columns)
        return queries.groupBy(*key).cogroup(points.groupBy(*key)).applyInPandas(
            lambda q, v: _search_shard(q, v, k), "query_id LONG, vec_id LONG, score LONG")

    queries = rows.where("asks")
    at_home = staged(search(queries.withColumn("floor", F.lit(None).cast("double"))), "nearest-at-home")
    floors = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    travelling = (queries.join(floors, F.col("id") == F.col("query_id"), "left").drop("query_id")
                  .withColumn("visited", F.expr(f"explode(sequence(0L, {shards - 1}L))"))
                  .where("visited != shard").drop("shard").withColumnRenamed("visited", "shard"))
    return (at_home.union(search(travelling)).distinct()
            .withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
