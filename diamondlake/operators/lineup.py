"""Lineup-slot analysis: batting rates by slot, game impact and team features.

All jobs start from batting lines of known games (lines whose game is not in
``games`` are orphans left by reloads and are dropped), take the season from
the game, and name the team through a left join so that lines of unknown
teams stay in one NULL-named group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.measures import (
    batting_sums, rate_columns, round_ratio, total, zero_if_null,
)


def _team_names(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team_name")


def batting_with_context(batting: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Batting lines of known games with game season, date and scores and the team name."""
    g = games.select("game_id", "season", "game_date", "home_score", "away_score")
    return (batting.drop("season")
            .join(g, "game_id")
            .join(_team_names(teams), "team_id", "left")
            .select("game_id", "player_id", "team_id", "team_name", "season", "game_date",
                    "batting_order", "at_bats", "hits", "doubles", "triples", "home_runs",
                    "walks", "hit_by_pitch", "sacrifice_flies", "runs", "rbi",
                    "home_score", "away_score"))


def _qualifying_lines(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
                      slot_filter: Column) -> DataFrame:
    """Lines in the slots with at least one at-bat, with season and team name.

    With ``games`` None, ``batting`` is already a context frame (the output
    of :func:`batting_with_context`), as used when several jobs share one join.
    """
    lines = batting.filter(slot_filter & (F.col("at_bats") > 0))
    if games is None:
        return lines
    return (lines.drop("season").join(games.select("game_id", "season"), "game_id")
            .join(_team_names(teams), "team_id", "left"))


def _slot_rates(keys: list[str], lines: DataFrame, count_name: str,
                with_totals: bool, with_woba: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(count_name), *batting_sums("s_")]
    if with_totals:
        aggs += [total("rbi").alias("s_rbi"), total("runs").alias("s_runs")]
    grouped = lines.groupBy(*keys).agg(*aggs)
    r = rate_columns("s_")
    cols = [*keys, count_name, r["avg"].alias("avg_avg"), r["obp"].alias("avg_obp"),
            r["slg"].alias("avg_slg"), r["ops"].alias("avg_ops")]
    if with_totals:
        cols += [F.col("s_rbi").cast("double").alias("total_rbi"),
                 F.col("s_runs").cast("double").alias("total_runs")]
    if with_woba:
        cols.append(r["woba"].alias("woba"))
    return grouped.select(*cols)


def team_slot_stats(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
                    slot: int = 9, min_lines: int = 30) -> DataFrame:
    """Batting rates of one lineup slot per team name and season.

    Lines with at least one at-bat in the slot are counted (walk-only lines
    are left out before the rates). Team-seasons with fewer than
    ``min_lines`` lines are dropped. Newest season first, best OPS first.
    """
    lines = _qualifying_lines(batting, games, teams, F.col("batting_order") == slot)
    out = _slot_rates(["team_name", "season"], lines, "games_batting_ninth", True)
    return (out.filter(F.col("games_batting_ninth") >= min_lines)
            .orderBy(F.col("season").desc(), F.col("avg_ops").desc_nulls_last(),
                     F.col("team_name").asc_nulls_last()))


def slot_stats(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
               slots: Sequence[int] = tuple(range(1, 10)), min_lines: int = 30) -> DataFrame:
    """The rates of :func:`team_slot_stats` for every chosen slot, in one pass over the lines."""
    lines = _qualifying_lines(batting, games, teams, F.col("batting_order").isin(*slots))
    out = _slot_rates(["batting_order", "team_name", "season"], lines, "games_in_slot", True)
    return (out.filter(F.col("games_in_slot") >= min_lines)
            .orderBy("batting_order", F.col("season").desc(), F.col("avg_ops").desc_nulls_last(),
                     F.col("team_name").asc_nulls_last()))


def player_slot_measures(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
                         slot: int = 9, min_lines: int = 20) -> DataFrame:
    """OPS and wOBA of the players that :func:`player_slot_stats` lists."""
    lines = _qualifying_lines(batting, games, teams, F.col("batting_order") == slot)
    out = _slot_rates(["season", "player_id", "team_name"], lines, "lines", False, with_woba=True)
    return out.filter(F.col("lines") >= min_lines).select(
        "season", "player_id", "team_name", F.col("avg_ops").alias("ops"), "woba")


def player_slot_stats(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
                      slot: int = 9, min_lines: int = 20) -> DataFrame:
    """Slot batting rates per player, team name and season, most lines first."""
    lines = _qualifying_lines(batting, games, teams, F.col("batting_order") == slot)
    out = _slot_rates(["player_id", "team_name", "season"], lines, "games_batting_ninth", True)
    return (out.filter(F.col("games_batting_ninth") >= min_lines)
            .orderBy(F.col("games_batting_ninth").desc(), "player_id", "season",
                     F.col("team_name").asc_nulls_last()))


def lineup_slot_stats(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
                      season: int | None = None, team: str | None = None) -> DataFrame:
    """Rates for every slot one to nine per season and team name, optionally filtered."""
    lines = _qualifying_lines(batting, games, teams, F.col("batting_order").between(1, 9))
    if season is not None:
        lines = lines.filter(F.col("season") == F.lit(season))
    if team is not None:
        lines = lines.filter(F.col("team_name") == F.lit(team))
    out = _slot_rates(["season", "team_name", "batting_order"], lines, "plate_appearances", False)
    return out.orderBy("season", F.col("team_name").asc_nulls_first(), "batting_order")


def _slot_status_per_game(batting: DataFrame, slot: int) -> DataFrame:
    """(game_id, ninth_hitter_status) for every game with lines, known or not.

    Lines are reduced to one row per game before any join, so joins see one
    row per game rather than one per line.
    """
    in_slot = F.col("batting_order") == slot
    reached = (zero_if_null("hits") + zero_if_null("walks") + zero_if_null("hit_by_pitch")) > 0
    per_game = batting.groupBy("game_id").agg(
        F.max(F.when(in_slot, 1).otherwise(0)).alias("has_slot"),
        F.max(F.when(in_slot & reached, 1).otherwise(0)).alias("reached"))
    status = (F.when(F.col("reached") == 1, "Reached Base")
              .when(F.col("has_slot") == 1, "No Reach")
              .otherwise("No 9th Hitter"))
    return per_game.select("game_id", status.alias("ninth_hitter_status"))


def game_slot_status(batting: DataFrame, games: DataFrame, slot: int = 9) -> DataFrame:
    """Per known game with lines: did any hitter in the slot reach base?"""
    return _slot_status_per_game(batting, slot).join(games.select("game_id"), "game_id", "left_semi")


def slot_impact(batting: DataFrame, games: DataFrame, high_scoring: int = 5) -> DataFrame:
    """Scoring and win rates of games grouped by their ninth-hitter status.

    The join that brings the scores also keeps only known games, so games
    is read once.
    """
    status = _slot_status_per_game(batting, 9)
    g = status.join(games.select("game_id", "home_score", "away_score"), "game_id")
    tot = F.col("home_score") + F.col("away_score")
    agg = g.groupBy("ninth_hitter_status").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(tot).alias("s_total"), F.count(tot).alias("n_total"),
        F.sum("home_score").alias("s_home"), F.count("home_score").alias("n_home"),
        F.sum("away_score").alias("s_away"), F.count("away_score").alias("n_away"),
        F.count_if(tot >= high_scoring).alias("n_high"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("n_home_win"),
        F.count_if(F.col("away_score") > F.col("home_score")).alias("n_away_win"))
    return (agg.select(
        "ninth_hitter_status", "games",
        round_ratio(F.col("s_total"), F.col("n_total"), 1).alias("avg_total_runs"),
        round_ratio(F.col("n_high"), F.col("games"), 1, 100).alias("pct_high_scoring"),
        round_ratio(F.col("n_home_win"), F.col("games"), 1, 100).alias("home_win_pct"),
        round_ratio(F.col("n_away_win"), F.col("games"), 1, 100).alias("away_win_pct"),
        round_ratio(F.col("s_home"), F.col("n_home"), 1).alias("avg_home_runs"),
        round_ratio(F.col("s_away"), F.col("n_away"), 1).alias("avg_away_runs"))
        .orderBy(F.col("avg_total_runs").desc_nulls_last(), "ninth_hitter_status"))


def team_season_features(batting: DataFrame, games: DataFrame | None, teams: DataFrame | None,
                         min_games: int = 30) -> DataFrame:
    """OPS and wOBA of slot nine and of slots one to eight per team-season.

    Also the run environment (mean combined score over the group's lines) and
    the number of distinct games. Rows need both OPS values and at least
    ``min_games`` games.
    """
    lines = batting.filter(F.col("batting_order").between(1, 9) & (F.col("at_bats") > 0))
    if games is None:
        j = lines.withColumn("game_total", F.col("home_score") + F.col("away_score"))
    else:
        g = games.select("game_id", "season", (F.col("home_score") + F.col("away_score")).alias("game_total"))
        j = lines.drop("season").join(g, "game_id").join(_team_names(teams), "team_id", "left")
    nine = F.col("batting_order") == 9
    top = F.col("batting_order").between(1, 8)
    agg = j.groupBy("season", "team_name").agg(
        *batting_sums("n_", nine, null_when_empty=True),
        *batting_sums("t_", top, null_when_empty=True),
        F.sum("game_total").alias("s_total"), F.count("game_total").alias("n_total"),
        F.count_distinct("game_id").alias("games_played"))
    r9, r18 = rate_columns("n_"), rate_columns("t_")
    out = agg.select(
        "season", "team_name",
        r9["ops"].alias("ops_9"), r18["ops"].alias("ops_1_8"),
        r9["woba"].alias("wOBA_9"), r18["woba"].alias("wOBA_1_8"),
        round_ratio(F.col("s_total"), F.col("n_total"), 2).alias("runs_per_game"),
        "games_played")
    return (out.filter(F.col("ops_9").isNotNull() & F.col("ops_1_8").isNotNull()
                       & (F.col("games_played") >= min_games))
            .orderBy("season", F.col("team_name").asc_nulls_first()))
