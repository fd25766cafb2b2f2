"""The full ninth-hitter study in one run.

Batting lines are joined with games and teams once and the result is
staged (written to the shared checkpoint folder and read back); every
analysis then reads the staged context instead of repeating the join.
The result is one tidy table of (section, metric, value) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import lineup, regression, reports
from diamondlake.plans import analysis
from diamondlake.sources.tables import Warehouse
from diamondlake.sources.writer import stage


def _tidy_sql(section: str, sql: str, values: list[str], label: str | None = None) -> str:
    """Melt a small result into (section, metric, value) rows, in DuckDB SQL."""
    names = ", ".join((f"{label}_text || ':{v}'" if label else f"'{v}'") for v in values)
    cols = ", ".join(f"CAST({v} AS DOUBLE)" for v in values)
    text = f", CAST({label} AS VARCHAR) AS {label}_text" if label else ""
    return (f"SELECT '{section}' AS section, unnest([{names}]) AS metric, unnest([{cols}]) AS value "
            f"FROM (SELECT *{text} FROM ({sql}) x) y")


_RATES = ["avg_avg", "avg_obp", "avg_slg", "avg_ops"]
_FEATURES = ["ops_9", "ops_1_8", "wOBA_9", "wOBA_1_8", "runs_per_game", "games_played"]


def _keyed_sql(sql: str, *keys: str) -> str:
    return f"SELECT *, concat_ws(':', {', '.join(keys)}) AS key FROM ({sql}) k"


NINTH_HITTER_STUDY_SQL = " UNION ALL ".join([
    _tidy_sql("team_rates", _keyed_sql(analysis.TEAM_SLOT_STATS_SQL, "season", "team_name"), _RATES, "key"),
    _tidy_sql("player_rates", _keyed_sql(analysis.PLAYER_SLOT_STATS_SQL, "season", "player_id", "team_name"), _RATES, "key"),
    _tidy_sql("lineup_rates", _keyed_sql(analysis.LINEUP_SLOT_STATS_SQL, "season", "batting_order", "team_name"), _RATES, "key"),
    _tidy_sql("features", _keyed_sql(analysis.TEAM_SEASON_FEATURES_SQL, "season", "team_name"), _FEATURES, "key"),
    _tidy_sql("team_summary", analysis.TEAM_SUMMARY_SQL, ["mean_ops", "max_ops", "min_ops", "team_seasons"]),
    _tidy_sql("league_trend", analysis.LEAGUE_TREND_SQL, ["mean_ops"], "season"),
    _tidy_sql("player_summary", analysis.PLAYER_SUMMARY_SQL, ["players", "max_games"]),
    _tidy_sql("lineup_gap", analysis.LINEUP_GAP_SQL, ["slot9_ops", "slots_1_8_ops", "gap", "all_slots_ops"]),
    _tidy_sql("slot_impact", analysis.SLOT_IMPACT_SQL,
              ["games", "avg_total_runs", "pct_high_scoring", "home_win_pct", "away_win_pct",
               "avg_home_runs", "avg_away_runs"], "ninth_hitter_status"),
    _tidy_sql("runs_models", analysis.COMPARE_RUNS_MODELS_SQL,
              ["Coefficient_9", "Coefficient_1_8", "R_squared"], "Metric"),
    _tidy_sql("score_scenarios", analysis.SCORE_SCENARIOS_SQL,
              ["base_ops_9", "base_ops_1_8", "baseline_runs", "scenario_runs", "difference"]),
])


def _tidy(section: str, df: DataFrame, label: str | None = None) -> DataFrame:
    """Melt a small result into (section, metric, value) rows; label names a key column."""
    values = [c for c in df.columns if c != label]
    name = (lambda c: F.concat_ws(":", F.col(label).cast("string"), F.lit(c))) if label else (lambda c: F.lit(c))
    return df.select(F.lit(section).alias("section"), F.explode(F.array(*[
        F.struct(name(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in values]))
        .alias("kv")).select("section", "kv.metric", "kv.value")


def _keyed(df: DataFrame, values: list[str], *keys: str) -> DataFrame:
    """The values with one text column that names their row, such as ``2025:9:Team``."""
    return df.select(F.concat_ws(":", *[F.col(k).cast("string") for k in keys]).alias("key"), *values)


def ninth_hitter_study(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    ctx = stage(spark, lineup.batting_with_context(w.box_scores_batting, w.games, w.teams), "study-context")
    team = lineup.team_slot_stats(ctx, None, None)
    player = lineup.player_slot_stats(ctx, None, None)
    slots = lineup.lineup_slot_stats(ctx, None, None)
    features = lineup.team_season_features(ctx, None, None)
    impact = lineup.slot_impact(w.box_scores_batting, w.games)
    parts = [
        _tidy("team_rates", _keyed(team, _RATES, "season", "team_name"), "key"),
        _tidy("player_rates", _keyed(player, _RATES, "season", "player_id", "team_name"), "key"),
        _tidy("lineup_rates", _keyed(slots, _RATES, "season", "batting_order", "team_name"), "key"),
        _tidy("features", _keyed(features, _FEATURES, "season", "team_name"), "key"),
        _tidy("team_summary", reports.team_summary(team)),
        _tidy("league_trend", reports.league_trend(team), "season"),
        _tidy("player_summary", reports.player_summary(player)),
        _tidy("lineup_gap", reports.lineup_gap(reports.lineup_profile(slots))),
        _tidy("slot_impact", impact, "ninth_hitter_status"),
        _tidy("runs_models", regression.compare_runs_models(features), "Metric"),
        _tidy("score_scenarios", regression.score_scenarios(features)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
