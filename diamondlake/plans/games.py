"""Runnable game, coverage and ranking jobs over a warehouse folder.

The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import games as G
from diamondlake.operators import pitching as P
from diamondlake.operators import quality as Q
from diamondlake.plans.sqlparts import rnd
from diamondlake.sources.tables import Warehouse

TEAM_GAME_BATTING_SQL = """
SELECT game_id, team_id,
  SUM(COALESCE(at_bats, 0)) AS at_bats, SUM(COALESCE(runs, 0)) AS runs, SUM(COALESCE(hits, 0)) AS hits,
  SUM(COALESCE(doubles, 0)) AS doubles, SUM(COALESCE(triples, 0)) AS triples,
  SUM(COALESCE(home_runs, 0)) AS home_runs, SUM(COALESCE(rbi, 0)) AS rbi,
  SUM(COALESCE(walks, 0)) AS walks, SUM(COALESCE(strikeouts, 0)) AS strikeouts,
  SUM(COALESCE(stolen_bases, 0)) AS stolen_bases
FROM box_scores_batting GROUP BY game_id, team_id
"""

TEAM_GAME_PITCHING_SQL = """
SELECT game_id, team_id,
  SUM(COALESCE(CAST(innings_pitched AS DECIMAL(38, 6)), 0))::DOUBLE AS innings_pitched,
  SUM(COALESCE(hits_allowed, 0)) AS hits_allowed, SUM(COALESCE(runs_allowed, 0)) AS runs_allowed,
  SUM(COALESCE(earned_runs, 0)) AS earned_runs, SUM(COALESCE(walks, 0)) AS walks,
  SUM(COALESCE(strikeouts, 0)) AS strikeouts, SUM(COALESCE(home_runs_allowed, 0)) AS home_runs_allowed
FROM box_scores_pitching GROUP BY game_id, team_id
"""

GAMES_WITH_TEAMS_SQL = """
SELECT g.game_id, g.game_pk, g.game_date, g.season, g.game_type, g.status, h.team_name AS home_team,
  a.team_name AS away_team, g.home_score, g.away_score, g.venue_name, g.weather_condition,
  g.weather_temp, g.wind, g.attendance, g.game_duration_minutes
FROM games g JOIN teams h ON g.home_team_id = h.team_id JOIN teams a ON g.away_team_id = a.team_id
WHERE g.game_type <> 'S'
"""

_BAT = ["at_bats", "runs", "hits", "doubles", "triples", "home_runs", "rbi", "walks", "strikeouts",
        "stolen_bases"]
_PIT = [("hits_allowed", "hits_allowed"), ("runs_allowed", "runs_allowed"),
        ("earned_runs", "earned_runs"), ("walks", "pitching_walks"),
        ("strikeouts", "pitching_strikeouts"), ("home_runs_allowed", "home_runs_allowed")]


_FINISHED = "game_type = 'R' AND status IN ('Final', 'Completed', 'Game Over') AND home_score + away_score IS NOT NULL"
SEASON_STANDINGS_SQL = f"""
WITH r AS (
  SELECT g.season, t.team_id, t.team_name, t.league, t.division,
    count(*) FILTER ((g.home_score > g.away_score) = (t.team_id = g.home_team_id) AND g.home_score != g.away_score) AS wins,
    count(*) FILTER (g.home_score != g.away_score) AS decided,
    sum(if(t.team_id = g.home_team_id, g.home_score, g.away_score)) AS runs_for,
    sum(g.home_score + g.away_score) AS runs
  FROM teams t JOIN (SELECT * REPLACE (coalesce(home_team_id, -1) AS home_team_id, coalesce(away_team_id, -1) AS away_team_id)
                     FROM games WHERE {_FINISHED}) g
    ON t.team_id IN (g.home_team_id, g.away_team_id) AND g.home_team_id != g.away_team_id
  GROUP BY ALL)
SELECT season, team_id, team_name, league, division, wins, decided - wins AS losses,
  if(decided > 0, wins / decided, NULL) AS win_pct, runs_for, runs - runs_for AS runs_against,
  (max(2 * wins - decided) OVER (PARTITION BY season, league, division) - (2 * wins - decided)) / 2 AS games_behind
FROM r
"""

_SIDE_LINES = " UNION ALL ".join(
    f"SELECT game_id, team_id, '{m}' AS measure, coalesce({b}, 0) AS batted, NULL AS pitched FROM box_scores_batting "
    f"UNION ALL SELECT game_id, team_id, '{m}', NULL, coalesce({p}, 0) FROM box_scores_pitching"
    for m, b, p in Q.SHARED_MEASURES)
RECONCILE_BOX_SCORES_SQL = f"""
WITH l AS ({_SIDE_LINES}),
s AS (
  SELECT game_id, 'home' AS side, home_team_id AS own, away_team_id AS other, home_score AS score FROM games
  UNION ALL SELECT game_id, 'away', away_team_id, home_team_id, away_score FROM games),
t AS (
  SELECT s.game_id, side, measure, sum(batted) FILTER (team_id = own AND own IS DISTINCT FROM other) AS batting_total,
    sum(pitched) FILTER (team_id = other AND own IS DISTINCT FROM other) AS pitching_total,
    if(measure = 'runs', any_value(score), NULL) AS final_score
  FROM s JOIN l ON l.game_id = s.game_id GROUP BY s.game_id, side, measure)
SELECT *, CASE WHEN measure = 'runs' AND final_score IS NULL THEN NULL ELSE batting_total = pitching_total
  AND (batting_total + pitching_total - batting_total = coalesce(final_score, pitching_total)) END AS agrees
FROM t
"""


def _side_sql(side: str) -> str:
    bat = ", ".join(
        f"(SELECT COALESCE(SUM(COALESCE({c}, 0)), 0) FROM box_scores_batting b "
        f"WHERE b.game_id = w.game_id AND b.team_id = w.{side}_team_id) AS {side}_{c}" for c in _BAT)
    return bat


def _pitch_sql(side: str) -> str:
    ip = (f"(SELECT COALESCE(SUM(CAST(innings_pitched AS DECIMAL(30, 6))), 0)::DOUBLE "
          f"FROM box_scores_pitching p WHERE p.game_id = w.game_id AND p.team_id = w.{side}_team_id)"
          f" AS {side}_innings_pitched")
    rest = ", ".join(
        f"(SELECT COALESCE(SUM(COALESCE({c}, 0)), 0) FROM box_scores_pitching p "
        f"WHERE p.game_id = w.game_id AND p.team_id = w.{side}_team_id) AS {side}_{o}" for c, o in _PIT)
    return ip + ", " + rest


GAMES_WIDE_SQL = f"""
WITH w AS (
  SELECT g.*, h.team_name AS home_team, a.team_name AS away_team
  FROM games g JOIN teams h ON g.home_team_id = h.team_id JOIN teams a ON g.away_team_id = a.team_id
  WHERE g.game_type <> 'S')
SELECT w.game_id, w.game_pk, w.game_date, w.season, w.game_type, w.status, w.home_team, w.away_team,
  w.home_score, w.away_score, w.venue_name, w.weather_condition, w.weather_temp, w.wind,
  w.attendance, w.game_duration_minutes, {_side_sql('home')}, {_side_sql('away')},
  {_pitch_sql('home')}, {_pitch_sql('away')}
FROM w
"""

GAMES_MISSING_BOXSCORES_SQL = """
SELECT game_id, game_pk, season FROM games
WHERE game_type <> 'S' AND game_id NOT IN (SELECT game_id FROM box_scores_batting)
"""

GAMES_NEEDING_ORDER_SQL = """
SELECT DISTINCT game_id FROM box_scores_batting WHERE batting_order IS NULL
"""

GAMES_BY_TEAM_SQL = """
SELECT t.team_id, t.team_name, COUNT(*) AS games
FROM teams t JOIN games g ON g.home_team_id = t.team_id OR g.away_team_id = t.team_id
GROUP BY t.team_id, t.team_name
"""

PLAYER_ID_UNIVERSE_SQL = """
SELECT player_id FROM box_scores_batting UNION SELECT player_id FROM box_scores_pitching
"""

COMPLETED_GAMES_SQL = """
SELECT game_id, game_pk, game_date, status FROM games
WHERE game_date BETWEEN DATE '2024-04-01' AND DATE '2024-10-31' AND status IN ('Final', 'Completed')
"""

SEASON_WORKLIST_SQL = """
SELECT game_id, game_pk, game_date FROM games
WHERE season = 2025 AND game_type = 'R' AND status IN ('Final', 'Completed', 'Game Over')
  AND game_id NOT IN (SELECT game_id FROM box_scores_batting)
"""

RECENT_GAMES_SQL = """
SELECT game_pk, game_date, status FROM games ORDER BY game_date DESC, game_pk DESC LIMIT 5
"""

GAME_LINEUPS_SQL = """
SELECT b.game_id, b.batting_order, b.player_id, p.full_name, b.team_id
FROM box_scores_batting b LEFT JOIN players p ON b.player_id = p.player_id
WHERE b.batting_order IS NOT NULL
"""

TOP_BATTERS_BY_HITS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY s DESC, b.player_id) AS rank, b.player_id, p.full_name, s AS total_hits
FROM (SELECT player_id, SUM(COALESCE(hits, 0)) AS s FROM box_scores_batting GROUP BY player_id) b
JOIN players p ON b.player_id = p.player_id
ORDER BY s DESC, b.player_id LIMIT 10
"""

TOP_PITCHERS_BY_STRIKEOUTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY s DESC, b.player_id) AS rank, b.player_id, p.full_name,
  s AS total_strikeouts
FROM (SELECT player_id, SUM(COALESCE(strikeouts, 0)) AS s FROM box_scores_pitching GROUP BY player_id) b
JOIN players p ON b.player_id = p.player_id
ORDER BY s DESC, b.player_id LIMIT 10
"""

SEASON_GAME_COUNTS_SQL = """
SELECT season, COUNT(*) AS games,
  COUNT(*) FILTER (WHERE status IN ('Final', 'Completed', 'Game Over')) AS completed
FROM games GROUP BY season
"""

BOXSCORE_COVERAGE_SQL = f"""
WITH c AS (
  SELECT (SELECT COUNT(*) FROM teams) AS teams,
    (SELECT COUNT(*) FROM box_scores_batting) AS batting_lines,
    (SELECT COUNT(*) FROM box_scores_pitching) AS pitching_lines,
    (SELECT COUNT(DISTINCT game_id) FROM box_scores_batting) AS games_with_lines,
    (SELECT COUNT(*) FROM games WHERE status IN ('Final', 'Completed', 'Game Over')) AS completed_games)
SELECT *, {rnd('games_with_lines', 'completed_games', 1, 100)} AS coverage_pct FROM c
"""

ORDER_BACKFILL_PROGRESS_SQL = f"""
WITH c AS (
  SELECT (SELECT COUNT(DISTINCT game_id) FROM box_scores_batting WHERE batting_order IS NOT NULL)
           AS games_with_order,
    (SELECT COUNT(DISTINCT game_id) FROM box_scores_batting
     WHERE batting_order IS NULL AND game_id IN (SELECT game_id FROM games)) AS games_without_order)
SELECT games_with_order, games_without_order, games_with_order + games_without_order AS total,
  COALESCE({rnd('games_with_order', 'games_with_order + games_without_order', 1, 100)}, 0.0)
    AS progress_pct
FROM c
"""

ORDER_STATE_COUNTS_SQL = f"""
WITH c AS (
  SELECT (SELECT COUNT(DISTINCT game_id) FROM box_scores_batting WHERE batting_order > 0) AS with_data,
    (SELECT COUNT(DISTINCT game_id) FROM box_scores_batting WHERE batting_order = 0) AS skipped,
    (SELECT COUNT(DISTINCT game_id) FROM box_scores_batting WHERE batting_order IS NULL) AS no_data)
SELECT with_data, skipped, no_data, with_data + skipped + no_data AS total,
  COALESCE({rnd('with_data', 'with_data + skipped + no_data', 1, 100)}, 0.0) AS progress_pct
FROM c
"""


PITCHER_SEASON_LINES_SQL = f"""
WITH l AS (
  SELECT p.*, g.season AS g_season,
         COALESCE(CAST(FLOOR(innings_pitched) AS BIGINT) * 3
                  + CAST(ROUND((innings_pitched - FLOOR(innings_pitched)) * 10) AS BIGINT), 0) AS o
  FROM box_scores_pitching p JOIN games g ON p.game_id = g.game_id),
a AS (
  SELECT player_id, g_season AS season, COUNT(*) AS games, SUM(o) AS outs,
         SUM(COALESCE(hits_allowed, 0)) AS hits_allowed, SUM(COALESCE(runs_allowed, 0)) AS runs_allowed,
         SUM(COALESCE(earned_runs, 0)) AS earned_runs, SUM(COALESCE(walks, 0)) AS walks,
         SUM(COALESCE(strikeouts, 0)) AS strikeouts,
         SUM(COALESCE(home_runs_allowed, 0)) AS home_runs_allowed
  FROM l GROUP BY player_id, g_season)
SELECT a.player_id, pl.full_name, a.season, a.games, a.outs,
       CASE WHEN a.outs > 0 THEN a.outs / 3.0 END AS innings,
       (a.outs // 3) + (a.outs % 3) / 10.0 AS innings_notation,
       a.hits_allowed, a.runs_allowed, a.earned_runs, a.walks, a.strikeouts, a.home_runs_allowed,
       {rnd('27 * a.earned_runs', 'a.outs', 2)} AS era,
       {rnd('3 * (a.walks + a.hits_allowed)', 'a.outs', 2)} AS whip
FROM a LEFT JOIN players pl ON a.player_id = pl.player_id
"""


STATUS_REPORT_SQL = f"""
SELECT 'season' AS section, CAST(season AS VARCHAR) AS item,
       printf('games=%d completed=%d', games, completed) AS value
FROM ({SEASON_GAME_COUNTS_SQL}) s
UNION ALL
SELECT 'coverage', item, value FROM (
  SELECT unnest(['teams', 'batting_lines', 'pitching_lines', 'games_with_lines', 'completed_games',
                 'coverage_pct']) AS item,
         unnest([CAST(teams AS VARCHAR), CAST(batting_lines AS VARCHAR), CAST(pitching_lines AS VARCHAR),
                 CAST(games_with_lines AS VARCHAR), CAST(completed_games AS VARCHAR),
                 CAST(coverage_pct AS VARCHAR)]) AS value
  FROM ({BOXSCORE_COVERAGE_SQL}) c)
UNION ALL
SELECT 'recent', CAST(game_pk AS VARCHAR), CAST(game_date AS VARCHAR) || ' ' || COALESCE(status, '')
FROM ({RECENT_GAMES_SQL}) r
"""


def team_game_batting(spark: SparkSession, root: str) -> DataFrame:
    return G.team_game_batting(Warehouse(spark, root).box_scores_batting)


def team_game_pitching(spark: SparkSession, root: str) -> DataFrame:
    return G.team_game_pitching(Warehouse(spark, root).box_scores_pitching)


def games_with_teams(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.games_with_teams(w.games, w.teams)


def games_wide(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.games_wide(w.games, w.teams, w.box_scores_batting, w.box_scores_pitching)


def games_missing_boxscores(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.games_missing_boxscores(w.games, w.box_scores_batting)


def games_needing_order(spark: SparkSession, root: str) -> DataFrame:
    return G.games_needing_order(Warehouse(spark, root).box_scores_batting)


def games_by_team(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.games_by_team(w.games, w.teams)


def player_id_universe(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.player_id_universe(w.box_scores_batting, w.box_scores_pitching)


def completed_games(spark: SparkSession, root: str) -> DataFrame:
    return G.completed_games(Warehouse(spark, root).games, "2024-04-01", "2024-10-31")


def season_worklist(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.season_worklist(w.games, w.box_scores_batting, 2025)


def recent_games(spark: SparkSession, root: str) -> DataFrame:
    return G.recent_games(Warehouse(spark, root).games)


def game_lineups(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.game_lineups(w.box_scores_batting, w.players)


def top_batters_by_hits(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.top_batters_by_hits(w.box_scores_batting, w.players)


def top_pitchers_by_strikeouts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.top_pitchers_by_strikeouts(w.box_scores_pitching, w.players)


def season_game_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.season_game_counts(Warehouse(spark, root).games)


def boxscore_coverage(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return Q.boxscore_coverage(w.teams, w.games, w.box_scores_batting, w.box_scores_pitching)


def order_backfill_progress(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return Q.order_backfill_progress(w.box_scores_batting, w.games)


def order_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.order_state_counts(Warehouse(spark, root).box_scores_batting)


def status_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return Q.status_report(w.teams, w.games, w.box_scores_batting, w.box_scores_pitching)


def pitcher_season_lines(spark: SparkSession, root: str) -> DataFrame:
    """Season lines of every pitcher with innings counted in outs, ERA and WHIP."""
    w = Warehouse(spark, root)
    return P.pitcher_season_lines(w.box_scores_pitching, w.games, w.players)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return G.season_standings(w.games, w.teams)


def reconcile_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Check every stored box score; warns first if stored player ids repeat."""
    w = Warehouse(spark, root)
    if repeated := Q.repeated_ids(w.players).count():
        warnings.warn(f"{repeated} player ids have more than one row in players", stacklevel=2)
    return Q.reconcile_box_scores(w.games, w.box_scores_batting, w.box_scores_pitching)


def _references_sql() -> str:
    keys = {"teams": "team_id", "games": "game_id", "players": "player_id"}
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count FROM {table} r "
        f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {to} t WHERE t.{keys[to]} = r.{column}) GROUP BY {column}"
        for table, columns in Q.REFERENCES.items() for column, to in columns.items())


AUDIT_REFERENCES_SQL = _references_sql()


def audit_references(spark: SparkSession, root: str) -> DataFrame:
    """Find stored rows that refer to games, teams or players which the warehouse lacks."""
    w = Warehouse(spark, root)
    return Q.audit_references({name: w.table(name) for name in ("teams", *Q.REFERENCES)})
