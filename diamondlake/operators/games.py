"""Game-level jobs: per-game side totals, the wide game export and worklists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.measures import COMPLETED_STATUSES, RANGE_LOAD_STATUSES, total

BATTING_TOTALS = ("at_bats", "runs", "hits", "doubles", "triples", "home_runs", "rbi", "walks",
                  "strikeouts", "stolen_bases")
PITCHING_COUNTS = ("hits_allowed", "runs_allowed", "earned_runs", "walks", "strikeouts",
                   "home_runs_allowed")
GAME_COLUMNS = ("game_id", "game_pk", "game_date", "season", "game_type", "status", "home_team",
                "away_team", "home_score", "away_score", "venue_name", "weather_condition",
                "weather_temp", "wind", "attendance", "game_duration_minutes")

_IP_EXACT = "decimal(30,6)"


def innings_total(col: str = "innings_pitched"):
    """Plain sum of stored innings, added as decimals so the order of addition cannot matter."""
    return F.coalesce(F.sum(F.col(col).cast(_IP_EXACT)), F.lit(0).cast(_IP_EXACT)).cast("double")


def team_game_batting(batting: DataFrame) -> DataFrame:
    """Ten batting sums per game and team, NULL counting as 0."""
    return batting.groupBy("game_id", "team_id").agg(*[total(c).alias(c) for c in BATTING_TOTALS])


def team_game_pitching(pitching: DataFrame) -> DataFrame:
    """Seven pitching sums per game and team; innings are summed in stored notation."""
    return pitching.groupBy("game_id", "team_id").agg(
        innings_total().alias("innings_pitched"), *[total(c).alias(c) for c in PITCHING_COUNTS])


def games_with_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Non-spring games whose two teams are known, with the team names."""
    names = teams.select("team_id", "team_name")
    home = names.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = names.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    kept = games.filter(F.col("game_type").isNotNull() & (F.col("game_type") != "S"))
    return (kept.join(home, "home_team_id").join(away, "away_team_id")
            .select(*GAME_COLUMNS).orderBy("season", "game_date", "game_pk"))


def games_wide(games: DataFrame, teams: DataFrame, batting: DataFrame,
               pitching: DataFrame) -> DataFrame:
    """The 50-column per-game table: game descriptors and both sides' totals.

    Batting and pitching lines are reduced to one row per game and team in a
    single aggregation (map-side partial sums), matched to the game's home and
    away team ids, and folded into one row per game before the final join.
    """
    b_cols = {c: F.col(c).cast("long") for c in BATTING_TOTALS}
    p_cols = {"innings_pitched": F.col("innings_pitched").cast(_IP_EXACT),
              **{f"p_{c}": F.col(c).cast("long") for c in PITCHING_COUNTS}}
    b = batting.select("game_id", "team_id", *[v.alias(k) for k, v in b_cols.items()],
                       *[F.lit(None).cast(_IP_EXACT if k == "innings_pitched" else "long").alias(k)
                         for k in p_cols])
    p = pitching.select("game_id", "team_id", *[F.lit(None).cast("long").alias(k) for k in b_cols],
                        *[v.alias(k) for k, v in p_cols.items()])
    measures = [*b_cols, *p_cols]
    per_team = b.unionByName(p).groupBy("game_id", "team_id").agg(
        *[F.sum(m).alias(m) for m in measures])
    sides = games.select("game_id", "home_team_id", "away_team_id")
    matched = per_team.join(sides, "game_id")
    folded = []
    for side in ("home", "away"):
        on_side = F.col("team_id") == F.col(f"{side}_team_id")
        for m in measures:
            out = f"{side}_{m[2:] if m.startswith('p_') else m}"
            if m in ("p_walks", "p_strikeouts"):
                out = f"{side}_pitching_{m[2:]}"
            folded.append(F.sum(F.when(on_side, F.col(m))).alias(out))
    per_game = matched.groupBy("game_id").agg(*folded)
    base = games_with_teams(games, teams)
    out_cols = list(GAME_COLUMNS)
    for side in ("home", "away"):
        out_cols += [f"{side}_{c}" for c in BATTING_TOTALS]
    for side in ("home", "away"):
        out_cols += [f"{side}_innings_pitched", f"{side}_hits_allowed", f"{side}_runs_allowed",
                     f"{side}_earned_runs", f"{side}_pitching_walks", f"{side}_pitching_strikeouts",
                     f"{side}_home_runs_allowed"]
    wide = base.join(per_game, "game_id", "left")
    sel = []
    for c in out_cols:
        if c in GAME_COLUMNS:
            sel.append(F.col(c))
        elif c.endswith("innings_pitched"):
            sel.append(F.coalesce(F.col(c), F.lit(0).cast(_IP_EXACT)).cast("double").alias(c))
        else:
            sel.append(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c))
    return wide.select(*sel).orderBy("season", "game_date", "game_pk")


def games_missing_boxscores(games: DataFrame, batting: DataFrame) -> DataFrame:
    """Non-spring games with no batting line at all, whatever their status."""
    kept = games.filter(F.col("game_type").isNotNull() & (F.col("game_type") != "S"))
    return (kept.join(batting.select("game_id"), "game_id", "left_anti")
            .select("game_id", "game_pk", "season", "game_date")
            .orderBy("season", "game_date", "game_id").drop("game_date"))


def games_needing_order(batting: DataFrame, games: DataFrame | None = None,
                        limit: int | None = None) -> DataFrame:
    """Distinct ids of games with a line lacking a batting-order slot, ascending."""
    ids = batting.filter(F.col("batting_order").isNull()).select("game_id").distinct()
    if games is not None:
        ids = ids.join(games.select("game_id"), "game_id", "left_semi")
    ids = ids.orderBy("game_id")
    return ids.limit(limit) if limit is not None else ids


def season_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins, losses, runs and games behind per season and known team, over finished regular games.

    Each game counts once for either side; one with the same team on both
    sides counts for nobody, and equal scores are neither a win nor a loss.
    """
    played = games.filter((F.col("game_type") == "R") & F.col("status").isin(*COMPLETED_STATUSES)
                          & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                          & ~F.col("home_team_id").eqNullSafe(F.col("away_team_id")))
    sides = played.select("season", F.inline(F.array(*[
        F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_score").cast("long").alias("scored"),
                 F.col(f"{other}_score").cast("long").alias("conceded"))
        for own, other in (("home", "away"), ("away", "home"))])))
    totals = sides.groupBy("season", "team_id").agg(
        F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"),
        F.sum("scored").alias("runs_for"), F.sum("conceded").alias("runs_against"))
    lead = F.col("wins") - F.col("losses")
    # One row per team and season is left here, so a division is a small window.
    division = Window.partitionBy("season", "league", "division")
    return (totals.join(teams.select("team_id", "team_name", "league", "division"), "team_id").select(
        "season", "team_id", "team_name", "league", "division", "wins", "losses",
        F.try_divide("wins", F.col("wins") + F.col("losses")).alias("win_pct"), "runs_for", "runs_against",
        ((F.max(lead).over(division) - lead) / 2).alias("games_behind"))
        .orderBy("season", "league", "division", "games_behind", "team_id"))


def games_by_team(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Games per known team, home or away; a team on both sides counts once.

    The OR condition becomes an equi-join: each game contributes its distinct
    team ids as rows, which are counted and named.
    """
    per_team = (games.select(F.explode(F.array_distinct(F.array("home_team_id", "away_team_id")))
                             .alias("team_id"))
                .groupBy("team_id").agg(F.count(F.lit(1)).alias("games")))
    names = teams.select("team_id", "team_name")
    return (per_team.join(names, "team_id").select("team_id", "team_name", "games")
            .orderBy(F.col("games").desc(), "team_id"))


def player_id_universe(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Distinct player ids of all batting and pitching lines."""
    return batting.select("player_id").union(pitching.select("player_id")).distinct()


def completed_games(games: DataFrame, start: str, end: str,
                    statuses: Sequence[str] = RANGE_LOAD_STATUSES) -> DataFrame:
    """Games in an inclusive date range with a completed status, by date."""
    return (games.filter(F.col("game_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
                         & F.col("status").isin(*statuses))
            .select("game_id", "game_pk", "game_date", "status").orderBy("game_date", "game_pk"))


def season_worklist(games: DataFrame, batting: DataFrame, season: int | None = None,
                    resume_from: int | None = None) -> DataFrame:
    """Finished regular-season games (of one season or all) still lacking batting lines.

    With a resume point, games from that feed id onward are listed and none
    is skipped.
    """
    g = games.filter((F.col("game_type") == "R") & F.col("status").isin(*COMPLETED_STATUSES))
    if season is not None:
        g = g.filter(F.col("season") == season)
    if resume_from is None:
        g = g.join(batting.select("game_id"), "game_id", "left_anti")
    else:
        g = g.filter(F.col("game_pk") >= resume_from)
    return g.select("game_id", "game_pk", "game_date").orderBy("game_date", "game_pk")


def recent_games(games: DataFrame, k: int = 5) -> DataFrame:
    """The k most recent games by date, then feed id."""
    return (games.orderBy(F.col("game_date").desc(), F.col("game_pk").desc()).limit(k)
            .select("game_pk", "game_date", "status"))


def game_lineups(batting: DataFrame, players: DataFrame, game_ids: DataFrame | None = None) -> DataFrame:
    """Lines with a batting-order value (0 included), with the player's name."""
    lines = batting.filter(F.col("batting_order").isNotNull())
    if game_ids is not None:
        lines = lines.join(game_ids.select("game_id"), "game_id", "left_semi")
    return (lines.join(players.select("player_id", "full_name"), "player_id", "left")
            .select("game_id", "batting_order", "player_id", "full_name", "team_id")
            .orderBy("game_id", "batting_order", "player_id"))


def _top_players(lines: DataFrame, players: DataFrame, measure: str, out: str, k: int) -> DataFrame:
    sums = lines.groupBy("player_id").agg(total(measure).alias(out))
    named = sums.join(players.select("player_id", "full_name"), "player_id")
    order = [F.col(out).desc(), F.col("player_id").asc()]
    top = named.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "player_id", "full_name", out).orderBy("rank"))


def top_batters_by_hits(batting: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The k players with the most hits in stored box scores."""
    return _top_players(batting, players, "hits", "total_hits", k)


def top_pitchers_by_strikeouts(pitching: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The k pitchers with the most strikeouts in stored box scores."""
    return _top_players(pitching, players, "strikeouts", "total_strikeouts", k)
