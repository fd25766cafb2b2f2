"""Reports over the slot tables: trends, summaries, rankings and a pivot.

Inputs are the (small) outputs of the slot aggregations, one row per
team-season, player-team-season or season-team-slot. Rankings always end
their sort with the row key, so ties resolve the same way on any
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEASONS = tuple(range(2020, 2027))


def league_trend(stats: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded team OPS values per season."""
    return stats.groupBy("season").agg(F.avg("avg_ops").alias("mean_ops")).orderBy("season")


def team_summary(stats: DataFrame) -> DataFrame:
    """Mean, highest and lowest OPS and the number of team-seasons (one row)."""
    return stats.agg(F.avg("avg_ops").alias("mean_ops"), F.max("avg_ops").alias("max_ops"),
                     F.min("avg_ops").alias("min_ops"), F.count(F.lit(1)).alias("team_seasons"))


def player_summary(player_stats: DataFrame, season: int | None = None) -> DataFrame:
    """Distinct regular slot hitters and the highest line count (0 when none)."""
    if season is not None:
        player_stats = player_stats.filter(F.col("season") == season)
    return player_stats.agg(
        F.count_distinct("player_id").alias("players"),
        F.coalesce(F.max("games_batting_ninth"), F.lit(0).cast("long")).alias("max_games"))


def lineup_profile(slots: DataFrame, team: str | None = None) -> DataFrame:
    """Per slot: league mean OPS and total lines, or one team's earliest-season row."""
    if team is None:
        return (slots.groupBy("batting_order")
                .agg(F.avg("avg_ops").alias("mean_ops"),
                     F.sum("plate_appearances").alias("plate_appearances"))
                .orderBy("batting_order"))
    rows = slots.filter(F.col("team_name") == team)
    return (rows.groupBy("batting_order")
            .agg(F.min_by("avg_ops", "season").alias("mean_ops"),
                 F.min_by("plate_appearances", "season").alias("plate_appearances"))
            .orderBy("batting_order"))


def lineup_gap(profile: DataFrame) -> DataFrame:
    """Slot nine OPS against the mean of slots one to eight (one row, unrounded)."""
    bo = F.col("batting_order")
    out = profile.agg(
        F.max(F.when(bo == 9, F.col("mean_ops"))).alias("slot9_ops"),
        F.avg(F.when(bo.between(1, 8), F.col("mean_ops"))).alias("slots_1_8_ops"),
        F.avg("mean_ops").alias("all_slots_ops"))
    return out.select("slot9_ops", "slots_1_8_ops",
                      (F.col("slot9_ops") - F.col("slots_1_8_ops")).alias("gap"), "all_slots_ops")


def team_lineup_gaps(slots: DataFrame) -> DataFrame:
    """Per team: earliest-season slot-nine OPS, mean OPS of slots one to eight, and the gap."""
    bo = F.col("batting_order")
    per_team = (slots.filter(F.col("team_name").isNotNull())
                .groupBy("team_name")
                .agg(F.min_by(F.col("avg_ops"), F.when(bo == 9, F.col("season"))).alias("slot9_ops"),
                     F.avg(F.when(bo.between(1, 8), F.col("avg_ops"))).alias("ops_1_8")))
    return (per_team.select("team_name", "slot9_ops", "ops_1_8",
                            (F.col("slot9_ops") - F.col("ops_1_8")).alias("gap"))
            .orderBy(F.col("gap").desc_nulls_last(), "team_name"))


def team_season_pivot(stats: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Team by season matrix of OPS; the season list is fixed so no extra pass is needed."""
    p = (stats.filter(F.col("team_name").isNotNull())
         .groupBy("team_name").pivot("season", list(seasons)).agg(F.avg("avg_ops")))
    return p.select("team_name", *[F.col(str(s)).alias(f"ops_{s}") for s in seasons]).orderBy("team_name")


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows of df in the given order, numbered from 1."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_team_seasons(stats: DataFrame, k: int = 15) -> DataFrame:
    """Best k team-seasons by OPS, with the mean OPS of those k rows."""
    order = [F.col("avg_ops").desc_nulls_last(), F.col("season").desc(),
             F.col("team_name").asc_nulls_last()]
    top = _ranked(stats.select("team_name", "season", "avg_ops"), order, k)
    return (top.withColumn("top_mean_ops", F.avg("avg_ops").over(Window.partitionBy()))
            .select("rank", "team_name", "season", "avg_ops", "top_mean_ops").orderBy("rank"))


def top_teams_in_season(stats: DataFrame, k: int = 10, season: int | None = None) -> DataFrame:
    """Top k teams by OPS within every season (or one season)."""
    if season is not None:
        stats = stats.filter(F.col("season") == season)
    w = Window.partitionBy("season").orderBy(F.col("avg_ops").desc_nulls_last(),
                                             F.col("team_name").asc_nulls_last())
    return (stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("season", "rank", "team_name", "avg_ops").orderBy("season", "rank"))


def top_team_trends(stats: DataFrame, k: int = 8) -> DataFrame:
    """Every season of the k teams with the best mean OPS.

    One pass over the stats: team means come from a window per team and the
    teams are ranked by a window over all rows, which is bounded by teams
    times seasons, so the slot aggregation behind ``stats`` runs once.
    """
    named = stats.filter(F.col("team_name").isNotNull())
    with_mean = named.withColumn("team_mean_ops", F.avg("avg_ops").over(Window.partitionBy("team_name")))
    rank = F.dense_rank().over(Window.orderBy(F.col("team_mean_ops").desc_nulls_last(), "team_name"))
    return (with_mean.withColumn("team_rank", rank).filter(F.col("team_rank") <= k)
            .select("team_name", "season", "avg_ops", "team_mean_ops")
            .orderBy("team_name", "season"))


def season_comparison(stats: DataFrame, season: int, team: str) -> DataFrame:
    """A season's teams by OPS ascending with the season mean and one team flagged.

    Empty when the team has no row in the season.
    """
    rows = stats.filter(F.col("season") == season)
    w = Window.partitionBy("season")
    flagged = (rows.withColumn("is_team", F.coalesce(F.col("team_name") == F.lit(team), F.lit(False)))
               .withColumn("season_mean_ops", F.avg("avg_ops").over(w))
               .withColumn("has_team", F.max(F.col("is_team").cast("int")).over(w)))
    return (flagged.filter(F.col("has_team") == 1)
            .select("team_name", "avg_ops", "season_mean_ops", "is_team")
            .orderBy(F.col("avg_ops").asc_nulls_first(), F.col("team_name").asc_nulls_last()))


def team_vs_league_trend(stats: DataFrame, team: str) -> DataFrame:
    """One team's OPS per season beside the league mean of those seasons (one pass over stats)."""
    league = F.avg("avg_ops").over(Window.partitionBy("season"))
    return (stats.withColumn("league_ops", league).filter(F.col("team_name") == F.lit(team))
            .select("season", F.col("avg_ops").alias("team_ops"), "league_ops").orderBy("season"))


def most_frequent_slot_hitters(player_stats: DataFrame, k: int = 15) -> DataFrame:
    """Top k player-team-seasons by slot line count, labelled 'id (team)'."""
    order = [F.col("games_batting_ninth").desc(), "player_id", "season",
             F.col("team_name").asc_nulls_last()]
    top = _ranked(player_stats.select("player_id", "team_name", "season", "games_batting_ninth"),
                  order, k)
    label = F.concat(F.col("player_id").cast("string"), F.lit(" ("), F.col("team_name"), F.lit(")"))
    return top.select("rank", "player_id", "team_name", "season", "games_batting_ninth",
                      label.alias("label")).orderBy("rank")


def best_slot_hitters(player_stats: DataFrame, min_games: int = 50, k: int = 10) -> DataFrame:
    """Top k slot hitters by OPS among those with at least ``min_games`` lines."""
    order = [F.col("avg_ops").desc_nulls_last(), "player_id", "season",
             F.col("team_name").asc_nulls_last()]
    rows = player_stats.filter(F.col("games_batting_ninth") >= min_games).select(
        "player_id", "team_name", "season", "games_batting_ninth", "avg_ops")
    return _ranked(rows, order, k).select("rank", "player_id", "team_name", "season",
                                          "games_batting_ninth", "avg_ops").orderBy("rank")


def ops_extremes(stats: DataFrame) -> DataFrame:
    """Best and worst team-season by OPS and the team with the best mean OPS.

    All three come from one pass over the stats: each row is flagged by
    windows (the rankings span all rows, bounded by teams times seasons)
    and emits the kinds it wins, so the slot aggregation runs once.
    """
    rows = stats.filter(F.col("avg_ops").isNotNull()).select("team_name", "season", "avg_ops")
    tie = [F.col("season").asc(), F.col("team_name").asc_nulls_last()]
    best = F.row_number().over(Window.orderBy(F.col("avg_ops").desc(), *tie)) == 1
    worst = F.row_number().over(Window.orderBy(F.col("avg_ops").asc(), *tie)) == 1
    team_mean = F.avg("avg_ops").over(Window.partitionBy("team_name"))
    flagged = rows.select("*", best.alias("is_best"), worst.alias("is_worst"), team_mean.alias("team_ops"))
    # The best team is the named team with the highest mean; rank its rows
    # so that exactly one row carries it.
    top_team = F.row_number().over(Window.orderBy(
        F.col("team_name").isNull(), F.col("team_ops").desc(), F.col("team_name"), *tie)) == 1
    flagged = flagged.withColumn("is_best_team", top_team & F.col("team_name").isNotNull())
    kinds = F.array(
        F.when(F.col("is_best"), F.struct(F.lit("best").alias("kind"), F.col("team_name"),
                                          F.col("season"), F.col("avg_ops").alias("ops"))),
        F.when(F.col("is_worst"), F.struct(F.lit("worst").alias("kind"), F.col("team_name"),
                                           F.col("season"), F.col("avg_ops").alias("ops"))),
        F.when(F.col("is_best_team"), F.struct(F.lit("best_team").alias("kind"), F.col("team_name"),
                                               F.lit(None).cast("int").alias("season"),
                                               F.col("team_ops").alias("ops"))))
    won = flagged.select(F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("k"))
    return won.select("k.kind", "k.team_name", "k.season", "k.ops")


def filter_team_seasons(stats: DataFrame, season: int | None = None,
                        team: str | None = None) -> DataFrame:
    """Optional season and team equality filters, best OPS first."""
    if season is not None:
        stats = stats.filter(F.col("season") == season)
    if team is not None:
        stats = stats.filter(F.col("team_name") == team)
    return stats.orderBy(F.col("avg_ops").desc_nulls_last(), F.col("season").desc(),
                         F.col("team_name").asc_nulls_last())


def search_teams(stats: DataFrame, pattern: str) -> DataFrame:
    """Rows whose team name contains a case-insensitive regular-expression match."""
    if pattern:
        stats = stats.filter(F.col("team_name").rlike("(?i)" + pattern))
    return stats.orderBy(F.col("avg_ops").desc_nulls_last(), F.col("season").desc(),
                         F.col("team_name").asc_nulls_last())


def season_choices(stats: DataFrame) -> DataFrame:
    """Distinct seasons, newest first: the season filter's choices."""
    return stats.select("season").distinct().orderBy(F.col("season").desc())


def team_choices(stats: DataFrame) -> DataFrame:
    """Distinct non-NULL team names, ascending: the team filter's choices."""
    return stats.select("team_name").filter(F.col("team_name").isNotNull()).distinct().orderBy("team_name")
