"""The chance that a lineup slot's hitter reaches base, from what was known before the game.

Every line is described by records of earlier dates only: how often its player, its team's
hitters of the slot and hitters of the slot against its opponent had reached base. Records are
summed per date first, so a running sum holds one row per day, however many lines a team has.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.measures import zero_if_null

# Lines of average hitters that each kind of record is mixed with, so that short ones say little.
PRIOR_LINES = {"player": 60, "team": 150, "opponent": 150}
FEATURES = [*PRIOR_LINES, "home"]
# Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def _before(lines: DataFrame, key: str) -> DataFrame:
    """Per key and date, the lines of all earlier dates and how many of them reached base."""
    earlier = Window.partitionBy(key).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = lines.groupBy(key, "game_date").agg(F.sum("reached").alias("reached"), F.count("*").alias("lines"))
    return daily.select(key, "game_date", F.sum("reached").over(earlier).alias("reached"),
                        F.sum("lines").over(earlier).alias("lines"))


def reach_records(batting: DataFrame, games: DataFrame, slot: int = 9) -> DataFrame:
    """The slot's lines of known games with their outcome ``reached`` and the records before their date.

    ``<kind>_reached`` and ``<kind>_lines`` count earlier lines of the player (any slot), the team's slot and
    the slot against the opponent; 0 without any, also where the team is unknown.
    """
    on_base = zero_if_null("hits") + zero_if_null("walks") + zero_if_null("hit_by_pitch")
    home = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False))
    lines = (batting.select("game_id", "player_id", "team_id", "batting_order", (on_base > 0).cast("int").alias("reached"))
             .join(games.select("game_id", "season", "game_date", "home_team_id", "away_team_id"), "game_id")
             .select("game_id", "player_id", "batting_order", "season", "game_date", "reached",
                     home.cast("int").alias("home"), F.col("player_id").alias("player"), F.col("team_id").alias("team"),
                     F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opponent")))
    in_slot = lines.filter(F.col("batting_order") == slot)
    out = in_slot
    for kind in PRIOR_LINES:
        record = _before(lines if kind == "player" else in_slot, kind).select(
            kind, "game_date", F.col("reached").alias(f"{kind}_reached"), F.col("lines").alias(f"{kind}_lines"))
        out = out.join(record, [kind, "game_date"], "left")
    counts = [zero_if_null(f"{kind}_{c}").alias(f"{kind}_{c}") for kind in PRIOR_LINES for c in ("reached", "lines")]
    return out.select("game_id", "player_id", "season", "reached", "home", *counts)


def _log_odds(kind: str, share: float) -> Column:
    mixed = (F.col(f"{kind}_reached") + share * PRIOR_LINES[kind]) / (F.col(f"{kind}_lines") + PRIOR_LINES[kind])
    return F.log(mixed / (1 - mixed))


def predict_reach(records: DataFrame) -> DataFrame:
    """For each line of the latest season, the modelled chance that its hitter reached base.

    A logistic regression over all earlier seasons, fitted on the executors. The chance is NULL
    without earlier seasons or when all their lines had the same outcome. ``records`` are read
    several times; store them first.
    """
    seasons = {r.season: (r.lines, r.reached) for r in records.groupBy("season").agg(
        F.count("*").alias("lines"), F.sum("reached").alias("reached")).collect()}  # one row per season
    latest = max(seasons, default=None)
    target = records.filter(F.col("season") == latest)
    lines, reached = (sum(v[i] for s, v in seasons.items() if s != latest) for i in (0, 1))
    if reached in (0, lines):
        return target.select("game_id", "player_id", "reached", F.lit(None).cast("double").alias("probability"))
    columns = [c for c in records.columns if c not in FEATURES]
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(records.select(
        *columns, "home", *[_log_odds(kind, reached / lines).alias(kind) for kind in PRIOR_LINES]))
    model = LogisticRegression(labelCol="reached", regParam=0.005).fit(described.filter(F.col("season") < latest))
    chance = vector_to_array("probability")[1]
    return model.transform(described.filter(F.col("season") == latest)).select(
        "game_id", "player_id", "reached",
        F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance)).alias("probability"))
