"""Chances of reaching base: no later game may change them, and they beat a constant."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from diamondlake.operators.forecast import predict_reach, reach_records

BATTING = ("game_id long, player_id long, team_id long, batting_order int, hits int, walks int, hit_by_pitch int")
GAMES = "game_id long, season int, game_date date, home_team_id long, away_team_id long"


def _league(spark, seed=1):
    """A made-up league: four players of different skill bat ninth in 150 games a season, and first in others."""
    rng = random.Random(seed)
    skill = {1: 0.35, 2: 0.6, 3: 0.8, 4: 0.95}
    games, lines = [], []
    for season in (2023, 2024, 2025):
        for day in range(150):
            game = season * 1000 + day
            games.append((game, season, dt.date(season, 4, 1) + dt.timedelta(days=day), 10, 20))
            for team, slot in ((10, 9), (20, 9), (10, 1)):
                player = rng.choice((1, 2) if team == 10 else (3, 4))
                lines.append((game, player + 4 * (slot == 1), team, slot, int(rng.random() < skill[player]), None, 0))
    return spark.createDataFrame(lines, BATTING), spark.createDataFrame(games, GAMES)


def _chances(batting, games):
    return {(r.game_id, r.player_id): r for r in predict_reach(reach_records(batting, games)).collect()}


def test_chances_beat_the_share_of_earlier_seasons_and_ignore_later_games(spark):
    batting, games = _league(spark)
    got = _chances(batting, games)
    assert len(got) == 300
    earlier = [r.reached for r in reach_records(batting, games).filter("season < 2025").collect()]
    share = sum(earlier) / len(earlier)
    loss = lambda p, y: -math.log(p if y else 1 - p)
    assert sum(loss(r.probability, r.reached) for r in got.values()) < 0.95 * sum(loss(share, r.reached) for r in got.values())
    # The same league with other results from one day of the latest season on.
    cut = 2025 * 1000 + 70
    changed = batting.withColumn("hits", F.when(F.col("game_id") >= cut, 1 - F.col("hits")).otherwise(F.col("hits")))
    other = _chances(changed, games)
    for key, row in got.items():
        if key[0] <= cut:
            assert math.isclose(row.probability, other[key].probability, rel_tol=1e-9)
    assert any(abs(row.probability - other[key].probability) > 1e-3 for key, row in got.items() if key[0] > cut)


def test_without_anything_to_learn_there_is_no_chance(spark):
    batting, games = _league(spark)
    one = games.filter("season = 2025")
    assert {r.probability for r in _chances(batting, one).values()} == {None}
    same = batting.withColumn("hits", F.when(F.col("game_id") < 2025000, 1).otherwise(F.col("hits")))
    assert {r.probability for r in _chances(same, games).values()} == {None}
    assert _chances(batting, games.limit(0)) == {}
