"""Analysis of stored plays: quality of contact and what follows each lineup slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.measures import WOBA_WEIGHTS_X100
from diamondlake.operators.maintenance import dedupe_stored_plays

# Speed (mph) from which a ball counts as hit hard, and the sides of a cell of like balls.
HARD_HIT = 95
CELL_SPEED, CELL_ANGLE = 5, 5

# Events that put the batter on base by a hit or a free pass.
ON_BASE_EVENTS = ("single", "double", "triple", "home_run", "walk", "intent_walk", "hit_by_pitch")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def batted_ball_quality(plays: DataFrame) -> DataFrame:
    """Exit speed, launch angle and wOBA on contact, actual and expected, per batter and season.

    A ball's expected value is the mean value of all balls hit about as hard at
    about the same angle. Balls are summed per batter and cell before they meet the
    cells' means, so a common kind of ball doesn't gather in one task.
    """
    value = F.lit(0)
    for event in ("single", "double", "triple", "home_run"):
        value = F.when(F.col("event_type") == event, WOBA_WEIGHTS_X100[event]).otherwise(value)
    balls = dedupe_stored_plays(plays).filter(
        F.col("batter_id").isNotNull() & _finite(F.col("launch_speed")) & _finite(F.col("launch_angle")))
    cell = [F.floor(F.col("launch_speed") / CELL_SPEED).alias("speed_cell"),
            F.floor(F.col("launch_angle") / CELL_ANGLE).alias("angle_cell")]
    sums = balls.groupBy("batter_id", "season", *cell).agg(
        F.count("*").alias("n"), F.sum("launch_speed").alias("speed"), F.sum("launch_angle").alias("angle"),
        F.count_if(F.col("launch_speed") >= HARD_HIT).alias("hard"), F.sum(value).alias("value"))
    expected = sums.groupBy("speed_cell", "angle_cell").agg((F.sum("value") / F.sum("n")).alias("expected"))
    n = F.sum("n")
    return (sums.join(expected, ["speed_cell", "angle_cell"]).groupBy("batter_id", "season").agg(
        n.alias("batted_balls"), (F.sum("speed") / n).alias("avg_launch_speed"),
        (F.sum("angle") / n).alias("avg_launch_angle"), (100 * F.sum("hard") / n).alias("hard_hit_pct"),
        (F.sum("value") / n / 100).alias("woba_contact"),
        (F.sum(F.col("n") * F.col("expected")) / n / 100).alias("xwoba_contact")))


def scoring_after_slot(plays: DataFrame, batting: DataFrame) -> DataFrame:
    """How often a team scores later in the half-inning, by lineup slot and whether its hitter reached base.

    Runs of every later play of the half-inning count, whoever bats; the play's own do not.
    """
    later = (Window.partitionBy("game_id", "inning", "half_inning").orderBy("at_bat_index")
             .rangeBetween(1, Window.unboundedFollowing))
    kept = dedupe_stored_plays(plays).filter(
        F.col("at_bat_index").isNotNull() & F.col("inning").isNotNull() & F.col("half_inning").isNotNull())
    runs = F.coalesce(F.sum(F.coalesce("runs_scored", F.lit(0))).over(later), F.lit(0))
    appearances = kept.withColumn("runs_after", runs).filter(F.col("result_type") == "atBat").select(
        "game_id", F.col("batter_id").alias("player_id"), "runs_after",
        F.coalesce(F.col("event_type").isin(*ON_BASE_EVENTS), F.lit(False)).alias("reached"))
    slots = (batting.filter(F.col("batting_order").between(1, 9))
             .select("game_id", "player_id", "batting_order").distinct())
    return (appearances.join(slots, ["game_id", "player_id"]).groupBy("batting_order", "reached").agg(
        F.count("*").alias("plate_appearances"),
        (100 * F.count_if(F.col("runs_after") > 0) / F.count("*")).alias("scoring_pct"),
        (F.sum("runs_after") / F.count("*")).alias("avg_runs_after")).orderBy("batting_order", "reached"))
