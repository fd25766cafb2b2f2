"""Runnable ninth-hitter analysis jobs over a warehouse folder.

Each job takes a session and the warehouse root, reads the stored tables and
returns the result DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over the stored tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import batting_order, lineup, parks, regression, reports
from diamondlake.plans.sqlparts import rates, rnd, sums
from diamondlake.sources.tables import Warehouse
from diamondlake.sources.writer import stage

_R = rates()


def _slot_sql(keys: str, min_lines: int) -> str:
    return f"""
WITH l AS (
  SELECT b.*, g.season AS g_season, t.team_name
  FROM box_scores_batting b
  JOIN games g ON b.game_id = g.game_id
  LEFT JOIN teams t ON b.team_id = t.team_id
  WHERE b.batting_order = 9 AND b.at_bats > 0),
s AS (
  SELECT {keys.replace('season', 'g_season AS season')}, COUNT(*) AS n, {sums()},
         SUM(COALESCE(rbi, 0)) AS rbi_s, SUM(COALESCE(runs, 0)) AS runs_s
  FROM l GROUP BY ALL)
SELECT {keys}, n AS games_batting_ninth, {_R['avg']} AS avg_avg, {_R['obp']} AS avg_obp,
       {_R['slg']} AS avg_slg, {_R['ops']} AS avg_ops,
       CAST(rbi_s AS DOUBLE) AS total_rbi, CAST(runs_s AS DOUBLE) AS total_runs
FROM s WHERE n >= {min_lines}
"""


TEAM_SLOT_STATS_SQL = _slot_sql("team_name, season", 30)
PLAYER_SLOT_STATS_SQL = _slot_sql("player_id, team_name, season", 20)

LINEUP_SLOT_STATS_SQL = f"""
WITH l AS (
  SELECT b.*, g.season AS g_season, t.team_name
  FROM box_scores_batting b
  JOIN games g ON b.game_id = g.game_id
  LEFT JOIN teams t ON b.team_id = t.team_id
  WHERE b.batting_order BETWEEN 1 AND 9 AND b.at_bats > 0),
s AS (
  SELECT g_season AS season, team_name, batting_order, COUNT(*) AS n, {sums()}
  FROM l GROUP BY ALL)
SELECT season, team_name, batting_order, n AS plate_appearances, {_R['avg']} AS avg_avg,
       {_R['obp']} AS avg_obp, {_R['slg']} AS avg_slg, {_R['ops']} AS avg_ops
FROM s
"""

SLOT_STATS_ANY_SLOT_SQL = " UNION ALL ".join(
    f"SELECT {slot} AS batting_order, * FROM ({TEAM_SLOT_STATS_SQL.replace('batting_order = 9', f'batting_order = {slot}')}) s"
    for slot in range(1, 10))

_NINE = "SELECT game_id FROM box_scores_batting WHERE game_id IS NOT NULL AND batting_order = 9"
_REACHED = f"{_NINE} AND greatest(hits, walks, hit_by_pitch) > 0"
GAME_SLOT_STATUS_SQL = f"""
SELECT game_id, 'Reached Base' AS ninth_hitter_status FROM games WHERE game_id IN ({_REACHED})
UNION ALL SELECT game_id, 'No Reach' FROM games WHERE game_id IN ({_NINE} EXCEPT {_REACHED})
UNION ALL SELECT game_id, 'No 9th Hitter' FROM games
WHERE game_id IN (SELECT game_id FROM box_scores_batting EXCEPT {_NINE})
"""

SLOT_IMPACT_SQL = f"""
WITH s AS ({GAME_SLOT_STATUS_SQL}),
g AS (
  SELECT s.ninth_hitter_status, games.home_score AS hs, games.away_score AS aws,
         games.home_score + games.away_score AS tot
  FROM s JOIN games ON s.game_id = games.game_id),
a AS (
  SELECT ninth_hitter_status, COUNT(*) AS games,
    SUM(tot) AS st, COUNT(tot) AS nt, SUM(hs) AS sh, COUNT(hs) AS nh, SUM(aws) AS sa, COUNT(aws) AS na,
    COUNT(*) FILTER (WHERE tot >= 5) AS hi, COUNT(*) FILTER (WHERE hs > aws) AS hw,
    COUNT(*) FILTER (WHERE aws > hs) AS aw
  FROM g GROUP BY ninth_hitter_status)
SELECT ninth_hitter_status, games, {rnd('st', 'nt', 1)} AS avg_total_runs,
  {rnd('hi', 'games', 1, 100)} AS pct_high_scoring, {rnd('hw', 'games', 1, 100)} AS home_win_pct,
  {rnd('aw', 'games', 1, 100)} AS away_win_pct, {rnd('sh', 'nh', 1)} AS avg_home_runs,
  {rnd('sa', 'na', 1)} AS avg_away_runs
FROM a
"""

_R9, _R18 = rates("n_"), rates("t_")
TEAM_SEASON_FEATURES_SQL = f"""
WITH l AS (
  SELECT b.*, g.season AS g_season, t.team_name, g.home_score + g.away_score AS tot
  FROM box_scores_batting b
  JOIN games g ON b.game_id = g.game_id
  LEFT JOIN teams t ON b.team_id = t.team_id
  WHERE b.batting_order BETWEEN 1 AND 9 AND b.at_bats > 0),
s AS (
  SELECT g_season AS season, team_name, {sums('n_', 'batting_order = 9')},
         {sums('t_', 'batting_order BETWEEN 1 AND 8')},
         SUM(tot) AS st, COUNT(tot) AS nt, COUNT(DISTINCT game_id) AS games_played
  FROM l GROUP BY ALL),
r AS (
  SELECT season, team_name, {_R9['ops']} AS ops_9, {_R18['ops']} AS ops_1_8,
         {_R9['woba']} AS wOBA_9, {_R18['woba']} AS wOBA_1_8,
         {rnd('st', 'nt', 2)} AS runs_per_game, games_played
  FROM s)
SELECT * FROM r WHERE ops_9 IS NOT NULL AND ops_1_8 IS NOT NULL AND games_played >= 30
"""

BATTING_WITH_CONTEXT_SQL = """
SELECT b.game_id, b.player_id, b.team_id, t.team_name, g.season, g.game_date, b.batting_order,
  b.at_bats, b.hits, b.doubles, b.triples, b.home_runs, b.walks, b.hit_by_pitch,
  b.sacrifice_flies, b.runs, b.rbi, g.home_score, g.away_score
FROM box_scores_batting b JOIN games g ON b.game_id = g.game_id
LEFT JOIN teams t ON b.team_id = t.team_id
"""


# Reports over the slot tables, stated in SQL over the same stored tables.
_TS, _PS, _LS = (f"({TEAM_SLOT_STATS_SQL})", f"({PLAYER_SLOT_STATS_SQL})",
                 f"({LINEUP_SLOT_STATS_SQL})")

LEAGUE_TREND_SQL = f"SELECT season, AVG(avg_ops) AS mean_ops FROM {_TS} s GROUP BY season"

TEAM_SUMMARY_SQL = f"""
SELECT AVG(avg_ops) AS mean_ops, MAX(avg_ops) AS max_ops, MIN(avg_ops) AS min_ops,
       COUNT(*) AS team_seasons
FROM {_TS} s
"""

PLAYER_SUMMARY_SQL = f"""
SELECT COUNT(DISTINCT player_id) AS players, COALESCE(MAX(games_batting_ninth), 0) AS max_games
FROM {_PS} s
"""

LINEUP_PROFILE_SQL = f"""
SELECT batting_order, AVG(avg_ops) AS mean_ops, SUM(plate_appearances) AS plate_appearances
FROM {_LS} s GROUP BY batting_order
"""

LINEUP_GAP_SQL = f"""
WITH p AS ({LINEUP_PROFILE_SQL}),
a AS (SELECT MAX(CASE WHEN batting_order = 9 THEN mean_ops END) AS slot9_ops,
             AVG(CASE WHEN batting_order BETWEEN 1 AND 8 THEN mean_ops END) AS slots_1_8_ops,
             AVG(mean_ops) AS all_slots_ops
      FROM p)
SELECT slot9_ops, slots_1_8_ops, slot9_ops - slots_1_8_ops AS gap, all_slots_ops FROM a
"""

TEAM_LINEUP_GAPS_SQL = f"""
WITH l AS (SELECT * FROM {_LS} s WHERE team_name IS NOT NULL),
first9 AS (
  SELECT team_name, avg_ops AS slot9_ops FROM l WHERE batting_order = 9
  QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY season) = 1),
rest AS (
  SELECT team_name, AVG(CASE WHEN batting_order BETWEEN 1 AND 8 THEN avg_ops END) AS ops_1_8
  FROM l GROUP BY team_name)
SELECT rest.team_name, first9.slot9_ops, rest.ops_1_8, first9.slot9_ops - rest.ops_1_8 AS gap
FROM rest LEFT JOIN first9 ON rest.team_name = first9.team_name
"""

TEAM_SEASON_PIVOT_SQL = f"""
SELECT team_name, {", ".join(f"AVG(CASE WHEN season = {y} THEN avg_ops END) AS ops_{y}"
                             for y in range(2020, 2027))}
FROM {_TS} s WHERE team_name IS NOT NULL GROUP BY team_name
"""

TOP_TEAM_SEASONS_SQL = f"""
WITH r AS (
  SELECT row_number() OVER (ORDER BY avg_ops DESC NULLS LAST, season DESC,
                                     team_name ASC NULLS LAST) AS rank,
         team_name, season, avg_ops
  FROM {_TS} s),
t AS (SELECT * FROM r WHERE rank <= 15)
SELECT rank, team_name, season, avg_ops, AVG(avg_ops) OVER () AS top_mean_ops FROM t
"""

TOP_TEAMS_IN_SEASON_SQL = f"""
SELECT season, rank, team_name, avg_ops FROM (
  SELECT season, team_name, avg_ops,
         row_number() OVER (PARTITION BY season
                            ORDER BY avg_ops DESC NULLS LAST, team_name ASC NULLS LAST) AS rank
  FROM {_TS} s) r
WHERE rank <= 10
"""

TOP_TEAM_TRENDS_SQL = f"""
WITH named AS (SELECT * FROM {_TS} s WHERE team_name IS NOT NULL),
means AS (SELECT team_name, AVG(avg_ops) AS team_mean_ops FROM named GROUP BY team_name),
best AS (SELECT * FROM means ORDER BY team_mean_ops DESC NULLS LAST, team_name LIMIT 8)
SELECT named.team_name, named.season, named.avg_ops, best.team_mean_ops
FROM named JOIN best ON named.team_name = best.team_name
"""

COMPARED_SEASON, COMPARED_TEAM = 2025, "Northgate Ospreys"

SEASON_COMPARISON_SQL = f"""
WITH s AS (SELECT * FROM {_TS} x WHERE season = {COMPARED_SEASON})
SELECT team_name, avg_ops, AVG(avg_ops) OVER () AS season_mean_ops,
       COALESCE(team_name = '{COMPARED_TEAM}', FALSE) AS is_team
FROM s WHERE EXISTS (SELECT 1 FROM s WHERE team_name = '{COMPARED_TEAM}')
"""

TEAM_VS_LEAGUE_TREND_SQL = f"""
WITH s AS (SELECT * FROM {_TS} x),
league AS (SELECT season, AVG(avg_ops) AS league_ops FROM s GROUP BY season)
SELECT s.season, s.avg_ops AS team_ops, league.league_ops
FROM s JOIN league ON s.season = league.season
WHERE s.team_name = '{COMPARED_TEAM}'
"""

MOST_FREQUENT_SLOT_HITTERS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY games_batting_ninth DESC, player_id, season,
                                     team_name ASC NULLS LAST) AS rank,
         player_id, team_name, season, games_batting_ninth,
         CAST(player_id AS VARCHAR) || ' (' || team_name || ')' AS label
  FROM {_PS} s) r
WHERE rank <= 15
"""

BEST_SLOT_HITTERS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_ops DESC NULLS LAST, player_id, season,
                                     team_name ASC NULLS LAST) AS rank,
         player_id, team_name, season, games_batting_ninth, avg_ops
  FROM {_PS} s WHERE games_batting_ninth >= 50) r
WHERE rank <= 10
"""

OPS_EXTREMES_SQL = f"""
WITH s AS (SELECT team_name, season, avg_ops FROM {_TS} x WHERE avg_ops IS NOT NULL),
best AS (SELECT 'best' AS kind, team_name, season, avg_ops AS ops FROM s
         ORDER BY avg_ops DESC, season, team_name NULLS LAST LIMIT 1),
worst AS (SELECT 'worst' AS kind, team_name, season, avg_ops AS ops FROM s
          ORDER BY avg_ops, season, team_name NULLS LAST LIMIT 1),
team AS (SELECT 'best_team' AS kind, team_name, CAST(NULL AS INTEGER) AS season, AVG(avg_ops) AS ops
         FROM s WHERE team_name IS NOT NULL GROUP BY team_name
         ORDER BY ops DESC, team_name LIMIT 1)
SELECT * FROM best UNION ALL SELECT * FROM worst UNION ALL SELECT * FROM team
"""

FILTER_TEAM_SEASONS_SQL = f"SELECT * FROM {_TS} s WHERE season = {COMPARED_SEASON}"

SEARCH_PATTERN = "a[lr]"

SEARCH_TEAMS_SQL = f"SELECT * FROM {_TS} s WHERE regexp_matches(team_name, '{SEARCH_PATTERN}', 'i')"



def _ols_sql(x1: str, x2: str) -> str:
    """Two-feature least squares of runs per game over the feature rows, in closed form."""
    return f"""
WITH f AS (SELECT * FROM ({TEAM_SEASON_FEATURES_SQL}) x
           WHERE {x1} IS NOT NULL AND {x2} IS NOT NULL AND runs_per_game IS NOT NULL),
m AS (SELECT COUNT(*) AS n, AVG({x1}) AS m1, AVG({x2}) AS m2, AVG(runs_per_game) AS my,
             VAR_POP({x1}) AS s11, VAR_POP({x2}) AS s22, VAR_POP(runs_per_game) AS syy,
             COVAR_POP({x1}, {x2}) AS s12, COVAR_POP({x1}, runs_per_game) AS s1y,
             COVAR_POP({x2}, runs_per_game) AS s2y FROM f),
d AS (SELECT *, s11 * s22 - s12 * s12 AS det,
             n >= 3 AND syy > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22 AS ok FROM m),
b AS (SELECT *, CASE WHEN ok THEN (s22 * s1y - s12 * s2y) / det END AS b1,
             CASE WHEN ok THEN (s11 * s2y - s12 * s1y) / det END AS b2 FROM d)
SELECT *, my - b1 * m1 - b2 * m2 AS b0, (b1 * s1y + b2 * s2y) / syy AS r2 FROM b"""


FIT_RUNS_MODEL_SQL = f"""
SELECT 'ops' AS metric, b1 AS coef_9, b2 AS coef_1_8, b0 AS intercept, r2 AS r_squared, n
FROM ({_ols_sql("ops_9", "ops_1_8")}) o
"""

COMPARE_RUNS_MODELS_SQL = f"""
SELECT 'OPS' AS Metric, b1 AS Coefficient_9, b2 AS Coefficient_1_8, r2 AS R_squared
FROM ({_ols_sql("ops_9", "ops_1_8")}) o
UNION ALL
SELECT 'wOBA', b1, b2, r2 FROM ({_ols_sql("wOBA_9", "wOBA_1_8")}) w
"""

SCORE_SCENARIOS_SQL = f"""
SELECT m1 AS base_ops_9, m2 AS base_ops_1_8, b0 + b1 * m1 + b2 * m2 AS baseline_runs,
       b0 + b1 * (m1 + 0.05) + b2 * m2 AS scenario_runs,
       (b0 + b1 * (m1 + 0.05) + b2 * m2) - (b0 + b1 * m1 + b2 * m2) AS difference
FROM ({_ols_sql("ops_9", "ops_1_8")}) o
"""

NINTH_HITTER_WHAT_IF_SQL = " UNION ALL ".join(f"""
SELECT '{metric}' AS metric, f.season, f.team_name, p.player_id, p.team_name AS player_team,
       f.{metric}_9 AS current_9, f.{metric}_1_8 AS current_1_8, p.{metric} AS new_9,
       b0 + b1 * f.{metric}_9 + b2 * f.{metric}_1_8 AS current_runs,
       b0 + b1 * p.{metric} + b2 * f.{metric}_1_8 AS new_runs, b1 * (p.{metric} - f.{metric}_9) AS difference
FROM ({TEAM_SEASON_FEATURES_SQL}) f
JOIN ({PLAYER_SLOT_STATS_SQL.replace('AS avg_ops,', f"AS OPS, {_R['woba']} AS wOBA,")}) p ON p.season = f.season,
     ({_ols_sql(f"{metric}_9", f"{metric}_1_8")}) o""" for metric in ("OPS", "wOBA"))


def _tables(spark: SparkSession, root: str):
    w = Warehouse(spark, root)
    return w.box_scores_batting, w.games, w.teams


def batting_with_context(spark: SparkSession, root: str) -> DataFrame:
    return lineup.batting_with_context(*_tables(spark, root))


def team_slot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: ninth-slot rates per team name and season (at least 30 lines)."""
    return lineup.team_slot_stats(*_tables(spark, root))


def player_slot_stats(spark: SparkSession, root: str) -> DataFrame:
    return lineup.player_slot_stats(*_tables(spark, root))


def slot_stats_any_slot(spark: SparkSession, root: str) -> DataFrame:
    """The flagship's rates for each of the nine slots."""
    return lineup.slot_stats(*_tables(spark, root))


def lineup_slot_stats(spark: SparkSession, root: str) -> DataFrame:
    return lineup.lineup_slot_stats(*_tables(spark, root))


def game_slot_status(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return lineup.game_slot_status(w.box_scores_batting, w.games)


def slot_impact(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return lineup.slot_impact(w.box_scores_batting, w.games)


def team_season_features(spark: SparkSession, root: str) -> DataFrame:
    return lineup.team_season_features(*_tables(spark, root))


def fit_runs_model(spark: SparkSession, root: str) -> DataFrame:
    return regression.fit_runs_model(team_season_features(spark, root))


def compare_runs_models(spark: SparkSession, root: str) -> DataFrame:
    return regression.compare_runs_models(team_season_features(spark, root))


def score_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return regression.score_scenarios(team_season_features(spark, root))


def ninth_hitter_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Runs per game if a team had any other regular ninth hitter of its season."""
    return regression.ninth_hitter_what_if(team_season_features(spark, root),
                                           lineup.player_slot_measures(*_tables(spark, root)))


def league_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.league_trend(team_slot_stats(spark, root))


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_summary(team_slot_stats(spark, root))


def player_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_summary(player_slot_stats(spark, root))


def lineup_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.lineup_profile(lineup_slot_stats(spark, root))


def lineup_gap(spark: SparkSession, root: str) -> DataFrame:
    return reports.lineup_gap(reports.lineup_profile(lineup_slot_stats(spark, root)))


def team_lineup_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_lineup_gaps(lineup_slot_stats(spark, root))


def team_season_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_season_pivot(team_slot_stats(spark, root))


def top_team_seasons(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_team_seasons(team_slot_stats(spark, root))


def top_teams_in_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_teams_in_season(team_slot_stats(spark, root))


def top_team_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_team_trends(team_slot_stats(spark, root))


def season_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.season_comparison(team_slot_stats(spark, root), COMPARED_SEASON, COMPARED_TEAM)


def team_vs_league_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_vs_league_trend(team_slot_stats(spark, root), COMPARED_TEAM)


def most_frequent_slot_hitters(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_frequent_slot_hitters(player_slot_stats(spark, root))


def best_slot_hitters(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_slot_hitters(player_slot_stats(spark, root))


def ops_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.ops_extremes(team_slot_stats(spark, root))


def filter_team_seasons(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_team_seasons(team_slot_stats(spark, root), season=COMPARED_SEASON)


def search_teams(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_teams(team_slot_stats(spark, root), SEARCH_PATTERN)


def batting_order_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Runs each team-season's lineup would score with its ninth hitter in any other place."""
    w = Warehouse(spark, root)
    return batting_order.batting_order_what_if(w.box_scores_batting, w.games)


def park_adjusted_batting(spark: SparkSession, root: str) -> DataFrame:
    """Every batter's season against the league's average, with the effects of ballparks taken out."""
    w = Warehouse(spark, root)
    by_park = stage(spark, parks.batting_by_park(w.box_scores_batting, w.games), "batting-by-park")
    return parks.park_adjusted_batting(by_park, parks.park_effects(w.games))
