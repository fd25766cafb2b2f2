"""Box scores that a reloaded game left behind under its old id.

Replacing a game's row can give the game a new id; lines, pitching lines and plays then stay
under the old one and would count twice. Games are matched by the players in their batting lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _signature() -> list[Column]:
    """Least and greatest hashes of a game's (season, player) pairs: alike for equal sets, whatever the order or repeats."""
    hashes = [F.xxhash64(F.lit(seed), "season", "player_id") for seed in (1, 2)]
    return [agg(h).alias(f"{agg.__name__}{i}") for i, h in enumerate(hashes) for agg in (F.min, F.max)]


def reloaded_games(batting: DataFrame, games: DataFrame) -> DataFrame:
    """``old_game_id`` of every game with batting lines that isn't stored, and the ``current_game_id`` it belongs to.

    That is the only stored game with the same set of (season, player) pairs in its batting lines, else NULL.
    Four hashes of each game's pairs are compared first; only games that agree in them have their sets built.
    """
    known = games.select("game_id", F.lit(True).alias("known"))
    signed = (batting.groupBy("game_id").agg(*_signature()).join(known, "game_id", "left")
              .withColumn("known", F.coalesce("known", F.lit(False))))
    hashes = [c for c in signed.columns if c not in ("game_id", "known")]
    orphans, stored = signed.filter(~F.col("known")), signed.filter("known")
    alike = orphans.join(stored, hashes, "left_semi").unionByName(stored.join(orphans, hashes, "left_semi"))
    sets = (batting.join(alike.select("game_id", "known"), "game_id").groupBy("game_id", "known")
            .agg(F.array_sort(F.collect_set(F.struct("season", "player_id"))).alias("pairs")))
    current = sets.filter("known").groupBy("pairs").agg(
        F.when(F.count("*") == 1, F.min("game_id")).alias("current_game_id"))
    found = sets.filter(~F.col("known")).join(current, "pairs").select("game_id", "current_game_id")
    return orphans.select("game_id").join(found, "game_id", "left").withColumnRenamed("game_id", "old_game_id")


def report_reloads(reloaded: DataFrame, batting: DataFrame, pitching: DataFrame, plays: DataFrame) -> DataFrame:
    """The reloaded games with the number of rows that each table holds under the old id."""
    out = reloaded
    for name, table in (("batting_lines", batting), ("pitching_lines", pitching), ("plays", plays)):
        counts = table.groupBy(F.col("game_id").alias("old_game_id")).agg(F.count("*").alias(name))
        out = out.join(counts, "old_game_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out


def without_reloaded(rows: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Rows of games that have no newer copy."""
    moved = reloaded.filter(F.col("current_game_id").isNotNull()).select(F.col("old_game_id").alias("game_id"))
    return rows.join(moved, "game_id", "left_anti")


def move_reloaded(rows: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Rows of reloaded games under the current id if that game has none yet, else without them.

    If several old ids belong to one game, the smallest that has rows keeps them.
    """
    moved = reloaded.filter(F.col("current_game_id").isNotNull())
    filled = rows.select("game_id").distinct()
    heirs = (moved.join(filled.withColumnRenamed("game_id", "old_game_id"), "old_game_id", "left_semi")
             .join(filled.withColumnRenamed("game_id", "current_game_id"), "current_game_id", "left_anti")
             .groupBy("current_game_id").agg(F.min("old_game_id").alias("game_id")))
    renamed = rows.join(heirs, "game_id").withColumn("game_id", F.col("current_game_id")).select(*rows.columns)
    return without_reloaded(rows, moved).unionByName(renamed)
