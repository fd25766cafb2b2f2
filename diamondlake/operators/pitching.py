"""Pitcher season lines with innings counted in outs.

Stored innings use baseball notation: 5.2 means five innings and two outs,
not 5.2 innings. Summing the stored values as numbers (as the per-game
totals do, to match the stored form) overstates nothing within a line but
mixes bases across lines: 5.2 + 4.1 is 9.3 in notation but ten innings.
Here every line is converted to outs first (three per inning plus the
fraction digit), so season totals, ERA and WHIP rest on exact integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.measures import round_ratio, total
from diamondlake.operators.games import PITCHING_COUNTS


def outs_of(innings: Column) -> Column:
    """Outs recorded for innings in baseball notation (5.2 -> 17); NULL counts as 0."""
    whole = F.floor(innings)
    thirds = F.round((innings - whole) * 10).cast("long")
    return F.coalesce(whole.cast("long") * 3 + thirds, F.lit(0).cast("long"))


def pitcher_season_lines(pitching: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Per pitcher and season (from the game): lines, outs, innings, counts, ERA and WHIP.

    Lines of games not in ``games`` are left out. ERA is 27 * ER / outs and
    WHIP 3 * (BB + H) / outs, both rounded half up to two places and NULL
    without an out. Season totals are partial-aggregated before the shuffle,
    so a pitcher with many lines never gathers them in one task; names join
    after the aggregation, on one row per pitcher-season.
    """
    lines = (pitching.drop("season").join(games.select("game_id", "season"), "game_id")
             .withColumn("outs", outs_of(F.col("innings_pitched"))))
    agg = lines.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("outs").alias("outs"),
        *[total(c).alias(c) for c in PITCHING_COUNTS])
    outs = F.col("outs")
    named = agg.join(players.select("player_id", "full_name"), "player_id", "left")
    return (named.select(
        "player_id", "full_name", "season", "games", "outs",
        F.when(outs > 0, outs.cast("double") / 3).alias("innings"),
        ((outs / 3).cast("long") + (outs % 3).cast("double") / 10).alias("innings_notation"),
        *PITCHING_COUNTS,
        round_ratio(F.col("earned_runs") * 27, outs, 2).alias("era"),
        round_ratio((F.col("walks") + F.col("hits_allowed")) * 3, outs, 2).alias("whip"))
        .orderBy(F.col("season").desc(), F.col("outs").desc(), "player_id"))
