"""Batting set against its league and its ballparks.

A club's home games mix what its park does to scoring with how good the club and its
visitors are. Least squares over both sides of all games of a season tells them apart:
runs = mean + attack of the team + defence of its opponent + effect of the home team's park.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.measures import COMPLETED_STATUSES, WOBA_WEIGHTS_X100, batting_sums, total

# Scale between wOBA and runs per plate appearance.
WOBA_SCALE = 1.277


def _centred(size: int) -> np.ndarray:
    """An orthonormal basis of the vectors of ``size`` numbers that sum to zero."""
    return np.linalg.svd(np.ones((1, size)))[2][1:].T


def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Park effects of one season from the games and runs of each pair of home and away team."""
    home, away = pairs["home_team_id"].to_numpy(), pairs["away_team_id"].to_numpy()
    teams, parks = np.unique(np.concatenate([home, away])), np.unique(home)
    h, a, p = np.searchsorted(teams, home), np.searchsorted(teams, away), np.searchsorted(parks, home)
    of_team, of_park = _centred(len(teams)), _centred(len(parks))
    effects = np.block([[of_team[h], of_team[a], of_park[p]], [of_team[a], of_team[h], of_park[p]]])
    games = np.tile(pairs["games"].to_numpy(dtype=float), 2)
    runs = np.concatenate([pairs["home_runs_scored"], pairs["away_runs_scored"]]) / games
    # With means taken out, the shortest solution has the least squares of effects, whatever the mean.
    middle, level = np.average(effects, axis=0, weights=games), np.average(runs, weights=games)
    root = np.sqrt(games)
    found = np.linalg.lstsq((effects - middle) * root[:, None], (runs - level) * root, rcond=1e-10)[0]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "home_team_id": parks, "mean_runs": level - middle @ found,
                         "park_runs": of_park @ found[2 * of_team.shape[1]:]})


def _counted_games(games: DataFrame) -> DataFrame:
    return games.filter((F.col("game_type") == "R") & F.col("status").isin(*COMPLETED_STATUSES)
                        & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                        & (F.col("home_team_id") != F.col("away_team_id")))


def park_effects(games: DataFrame) -> DataFrame:
    """Per season and home team: ``mean_runs`` of a side in a game, and ``park_runs`` that the park adds to it.

    Finished regular-season games between two teams count. Attacks, defences and parks each
    sum to zero; where games don't tell them apart, the smallest effects that fit are taken.
    """
    # One row per pair of teams reaches a season's fit, however many games there are.
    pairs = _counted_games(games).groupBy("season", "home_team_id", "away_team_id").agg(
        F.count("*").alias("games"), F.sum("home_score").alias("home_runs_scored"), F.sum("away_score").alias("away_runs_scored"))
    return pairs.groupBy("season").applyInPandas(
        _solve_season, "season int, home_team_id long, mean_runs double, park_runs double")


def batting_by_park(batting: DataFrame, games: DataFrame) -> DataFrame:
    """Runs, plate appearances (``pa``) and weighted hits and walks (``value``) per season, batter and home team."""
    lines = batting.drop("season").join(_counted_games(games).select("game_id", "season", "home_team_id"), "game_id")
    w = WOBA_WEIGHTS_X100
    value = (f"{w['bb_hbp']} * (walks + hit_by_pitch) + {w['single']} * (hits - doubles - triples - home_runs) "
             f"+ {w['double']} * doubles + {w['triple']} * triples + {w['home_run']} * home_runs")
    return lines.groupBy("season", "player_id", "home_team_id").agg(*batting_sums(), total("runs").alias("runs")).select(
        "season", "player_id", "home_team_id", "runs", F.expr(value).alias("value"),
        F.expr("at_bats + walks + hit_by_pitch + sacrifice_flies").alias("pa"))


def park_adjusted_batting(by_park: DataFrame, parks: DataFrame) -> DataFrame:
    """wRC+ of every batter and season: 100 is the league's average, after the parks batted in.

    Takes the results of :func:`batting_by_park`, which is read twice, and :func:`park_effects`.
    ``park_factor`` averages the parks of the batter's lines by plate appearances; it is NULL in a season
    whose games have no runs. ``wrc_plus`` is NULL then too, and if the season's lines have none.
    """
    league = by_park.groupBy("season").agg(*[F.sum(c).alias(c) for c in ("value", "runs", "pa")]).select(
        "season", F.expr("value / nullif(100 * pa, 0)").alias("league_woba"), F.expr("runs / nullif(pa, 0)").alias("league_runs"))
    factor = F.when(F.col("mean_runs") > 0, 1 + F.col("park_runs") / F.col("mean_runs"))
    batters = (by_park.join(parks, ["season", "home_team_id"]).groupBy("season", "player_id")
               .agg(F.sum("pa").alias("plate_appearances"), F.sum("value").alias("value"), F.sum(F.col("pa") * factor).alias("weighted"))
               .filter("plate_appearances > 0"))
    above = (F.col("woba") - F.col("league_woba")) / (WOBA_SCALE * F.col("league_runs"))
    return (batters.join(league, "season")
            .withColumn("woba", F.expr("value / (100 * plate_appearances)"))
            .withColumn("park_factor", F.expr("weighted / plate_appearances"))
            .withColumn("wrc_plus", F.when(F.col("league_runs") > 0, 100 * (above + 2 - F.col("park_factor"))))
            .select("season", "player_id", "plate_appearances", "woba", "park_factor", "wrc_plus"))
