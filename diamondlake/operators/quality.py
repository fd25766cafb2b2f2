"""Coverage and progress checks over the warehouse.

One-row reports are built from per-table aggregates that are unioned into
(metric, value) rows and folded into one row, so no join between the
separate aggregates is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.measures import COMPLETED_STATUSES, round_ratio


def season_game_counts(games: DataFrame) -> DataFrame:
    """Games and completed games per season, newest first."""
    return (games.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("status").isin(*COMPLETED_STATUSES)).alias("completed"))
            .orderBy(F.col("season").desc()))


def _fold(metrics: DataFrame, names: list[str]) -> DataFrame:
    return metrics.agg(*[F.coalesce(F.max(F.when(F.col("metric") == n, F.col("value"))),
                                    F.lit(0).cast("long")).alias(n) for n in names])


def _metrics(df: DataFrame, **values) -> DataFrame:
    """(metric, value) rows from one aggregation pass over df."""
    one = df.agg(*[v.cast("long").alias(k) for k, v in values.items()])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in values])).alias("m")
    ).select("m.metric", "m.value")


def boxscore_coverage(teams: DataFrame, games: DataFrame, batting: DataFrame,
                      pitching: DataFrame) -> DataFrame:
    """Table sizes and the share of completed games that have batting lines."""
    parts = [
        _metrics(teams, teams=F.count(F.lit(1))),
        _metrics(batting, batting_lines=F.count(F.lit(1)), games_with_lines=F.count_distinct("game_id")),
        _metrics(pitching, pitching_lines=F.count(F.lit(1))),
        _metrics(games, completed_games=F.count_if(F.col("status").isin(*COMPLETED_STATUSES))),
    ]
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    row = _fold(metrics, ["teams", "batting_lines", "pitching_lines", "games_with_lines",
                          "completed_games"])
    return row.withColumn("coverage_pct", round_ratio(F.col("games_with_lines"),
                                                      F.col("completed_games"), 1, 100))


def order_backfill_progress(batting: DataFrame, games: DataFrame) -> DataFrame:
    """Games with and without batting-order slots, and the share done."""
    per_game = batting.groupBy("game_id").agg(
        F.max(F.col("batting_order").isNotNull().cast("int")).alias("has_order"),
        F.max(F.col("batting_order").isNull().cast("int")).alias("has_null"))
    known = games.select("game_id", F.lit(1).alias("known"))
    flagged = per_game.join(known, "game_id", "left")
    counts = flagged.agg(
        F.count_if(F.col("has_order") == 1).alias("games_with_order"),
        F.count_if((F.col("has_null") == 1) & (F.col("known") == 1)).alias("games_without_order"))
    total = F.col("games_with_order") + F.col("games_without_order")
    return counts.select(
        "games_with_order", "games_without_order", total.alias("total"),
        F.coalesce(round_ratio(F.col("games_with_order"), total, 1, 100), F.lit(0.0)).alias("progress_pct"))


def order_state_counts(batting: DataFrame) -> DataFrame:
    """Games by batting-order state: set, checked without lineup, unprocessed."""
    bo = F.col("batting_order")
    per_game = batting.groupBy("game_id").agg(
        F.max((bo > 0).cast("int")).alias("with_data"),
        F.max((bo == 0).cast("int")).alias("skipped"),
        F.max(bo.isNull().cast("int")).alias("no_data"))
    counts = per_game.agg(*[F.count_if(F.col(c) == 1).alias(c)
                            for c in ("with_data", "skipped", "no_data")])
    total = F.col("with_data") + F.col("skipped") + F.col("no_data")
    return counts.select("with_data", "skipped", "no_data", total.alias("total"),
                         F.coalesce(round_ratio(F.col("with_data"), total, 1, 100),
                                    F.lit(0.0)).alias("progress_pct"))


def status_report(teams: DataFrame, games: DataFrame, batting: DataFrame,
                  pitching: DataFrame, recent: int = 5) -> DataFrame:
    """The warehouse status check as one tidy table of (section, item, value) rows.

    Sections: ``season`` (games and completed games per season),
    ``coverage`` (table sizes and coverage) and ``recent`` (the most recent
    games and their status).
    """
    from diamondlake.operators.games import recent_games

    seasons = season_game_counts(games).select(
        F.lit("season").alias("section"), F.col("season").cast("string").alias("item"),
        F.format_string("games=%d completed=%d", "games", "completed").alias("value"))
    cov = boxscore_coverage(teams, games, batting, pitching)
    cov_rows = cov.select(F.lit("coverage").alias("section"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("value"))
        for c in cov.columns])).alias("kv")).select("section", "kv.item", "kv.value")
    rec = recent_games(games, recent).select(
        F.lit("recent").alias("section"), F.col("game_pk").cast("string").alias("item"),
        F.concat_ws(" ", F.col("game_date").cast("string"), F.coalesce("status", F.lit(""))).alias("value"))
    return seasons.unionByName(cov_rows).unionByName(rec)


# What box scores count for both sides: measure, batting column and pitching column.
SHARED_MEASURES = (("runs", "runs", "runs_allowed"), ("hits", "hits", "hits_allowed"), ("walks", "walks", "walks"),
                   ("strikeouts", "strikeouts", "strikeouts"), ("home_runs", "home_runs", "home_runs_allowed"))


def repeated_ids(players: DataFrame) -> DataFrame:
    """Player ids that more than one stored row has: ``player_id`` and ``rows``."""
    return players.groupBy("player_id").agg(F.count("*").alias("rows")).filter("rows > 1")


def reconcile_box_scores(games: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Each side's batting totals beside the opposing pitchers' totals and the final score.

    Ten rows (two sides, five measures) for every known game with a line. Totals
    without a line are NULL, and so is ``agrees`` where a total is missing. A
    game with one team on both sides has no totals, as its lines can't be told apart.
    """
    lines = None
    for table, bats in ((batting, True), (pitching, False)):
        part = table.select("game_id", "team_id", F.lit(bats).alias("bats"), *[
            F.coalesce(F.col(b if bats else p), F.lit(0)).cast("long").alias(m) for m, b, p in SHARED_MEASURES])
        lines = part if lines is None else lines.unionByName(part)
    names = [m for m, _, _ in SHARED_MEASURES]
    teams = lines.groupBy("game_id", "team_id", "bats").agg(*[F.sum(m).alias(m) for m in names])
    known = teams.join(games.select("game_id", "home_team_id", "away_team_id", "home_score", "away_score"), "game_id")
    apart = ~F.col("home_team_id").eqNullSafe(F.col("away_team_id"))
    home, away = (apart & (F.col("team_id") == F.col(f"{side}_team_id")) for side in ("home", "away"))
    totals = F.struct(*names)
    per_game = known.groupBy("game_id").agg(
        F.any_value("home_score").alias("home_score"), F.any_value("away_score").alias("away_score"),
        F.max(F.when(home & F.col("bats"), totals)).alias("home_bats"),
        F.max(F.when(away & F.col("bats"), totals)).alias("away_bats"),
        F.max(F.when(home & ~F.col("bats"), totals)).alias("home_pitches"),
        F.max(F.when(away & ~F.col("bats"), totals)).alias("away_pitches"))
    rows = per_game.select("game_id", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(m).alias("measure"), F.col(f"{side}_bats.{m}").alias("batting_total"),
                 F.col(f"{other}_pitches.{m}").alias("pitching_total"),
                 (F.col(f"{side}_score") if m == "runs" else F.lit(None)).cast("int").alias("final_score"))
        for side, other in (("home", "away"), ("away", "home")) for m in names])))
    missing = (F.col("batting_total").isNull() | F.col("pitching_total").isNull()
               | ((F.col("measure") == "runs") & F.col("final_score").isNull()))
    agrees = ((F.col("batting_total") == F.col("pitching_total"))
              & ((F.col("measure") != "runs") | (F.col("batting_total") == F.col("final_score"))))
    return rows.withColumn("agrees", F.when(~missing, agrees))


# Columns that refer to the id of another table: table -> column -> table referred to.
REFERENCES = {
    "players": {"current_team_id": "teams"},
    "games": {"home_team_id": "teams", "away_team_id": "teams"},
    "box_scores_batting": {"game_id": "games", "player_id": "players", "team_id": "teams"},
    "box_scores_pitching": {"game_id": "games", "player_id": "players", "team_id": "teams"},
    "play_by_play": {"game_id": "games", "batter_id": "players", "pitcher_id": "players"},
}
_IDS = {"teams": "team_id", "games": "game_id", "players": "player_id"}


def audit_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ids that stored rows refer to and no table holds, with the number of rows that do.

    ``tables`` maps the names in ``REFERENCES``, and ``teams``, to their rows. Each table is read
    once for all its references, and only one row per column and id leaves a task. NULL refers to nothing.
    """
    used = []
    for name, columns in REFERENCES.items():
        refs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(to).alias("to"), F.col(c).cast("long").alias("missing_id"))
                         for c, to in columns.items()])
        used.append(tables[name].select(F.lit(name).alias("table_name"), F.inline(refs)).filter("missing_id IS NOT NULL")
                    .groupBy("table_name", "column_name", "to", "missing_id").agg(F.count("*").alias("row_count")))
    held = [tables[name].select(F.lit(name).alias("to"), F.col(c).cast("long").alias("missing_id")) for name, c in _IDS.items()]
    return (reduce(DataFrame.unionByName, used).join(reduce(DataFrame.unionByName, held), ["to", "missing_id"], "left_anti")
            .select("table_name", "column_name", "missing_id", "row_count"))
