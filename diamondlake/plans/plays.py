"""Runnable analyses of stored plays, with the same results stated in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import plays as P
from diamondlake.sources.tables import Warehouse

_KEPT = """(SELECT * FROM play_by_play QUALIFY at_bat_index IS NULL
  OR row_number() OVER (PARTITION BY game_id, at_bat_index ORDER BY created_at, play_id) = 1)"""

BATTED_BALL_QUALITY_SQL = f"""
WITH b AS (
  SELECT *, coalesce(map {{'single': 0.89, 'double': 1.27, 'triple': 1.62, 'home_run': 2.10}}[event_type], 0)::DOUBLE AS v
  FROM {_KEPT} WHERE batter_id IS NOT NULL AND isfinite(launch_speed) AND isfinite(launch_angle)),
x AS (SELECT *, avg(v) OVER (PARTITION BY floor(launch_speed / 5), floor(launch_angle / 5)) AS xv FROM b)
SELECT batter_id, season, count(*) AS batted_balls, avg(launch_speed) AS avg_launch_speed,
       avg(launch_angle) AS avg_launch_angle, 100 * avg((launch_speed >= 95)::INT) AS hard_hit_pct,
       avg(v) AS woba_contact, avg(xv) AS xwoba_contact
FROM x GROUP BY batter_id, season
"""

SCORING_AFTER_SLOT_SQL = f"""
WITH p AS (SELECT * FROM {_KEPT} WHERE at_bat_index IS NOT NULL AND inning IS NOT NULL AND half_inning IS NOT NULL),
a AS (
  SELECT b.batting_order, coalesce(p.event_type IN ('single', 'double', 'triple', 'home_run', 'walk', 'intent_walk',
           'hit_by_pitch'), false) AS reached,
    coalesce((SELECT sum(q.runs_scored) FROM p q WHERE q.game_id = p.game_id AND q.inning = p.inning
              AND q.half_inning = p.half_inning AND q.at_bat_index > p.at_bat_index), 0) AS later
  FROM p JOIN (SELECT DISTINCT game_id, player_id, batting_order FROM box_scores_batting) b
    ON b.game_id = p.game_id AND b.player_id = p.batter_id
  WHERE p.result_type = 'atBat' AND b.batting_order BETWEEN 1 AND 9)
SELECT batting_order, reached, count(*) AS plate_appearances, 100 * avg((later > 0)::INT) AS scoring_pct,
       avg(later) AS avg_runs_after
FROM a GROUP BY batting_order, reached
"""


def batted_ball_quality(spark: SparkSession, root: str) -> DataFrame:
    return P.batted_ball_quality(Warehouse(spark, root).play_by_play)


def scoring_after_slot(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return P.scoring_after_slot(w.play_by_play, w.box_scores_batting)
