"""Incremental loads: schedule, box scores, players and plays from landings.

Each load computes the new state of the tables it changes and saves them to
a target warehouse. When the target is the source warehouse only the
touched seasons are rewritten; another target receives the full new state
of each changed table. The result is a summary with one row per written
table.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import games as G
from diamondlake.operators import lineup
from diamondlake.operators import maintenance as M
from diamondlake.plans import analysis
from diamondlake.plans import maintenance as merges
from diamondlake.sources import feeds, files
from diamondlake.sources.tables import Warehouse
from diamondlake.sources.writer import Saver, stage


def date_range(start: str | None = None, days: int | None = None, season: int | None = None,
               today: dt.date | None = None) -> tuple[str, str]:
    """Load window: a season's 1 April to 31 October, a date plus days - 1, or the last seven days."""
    if season is not None:
        return f"{season}-04-01", f"{season}-10-31"
    if start is not None:
        first = dt.date.fromisoformat(start)
        return first.isoformat(), (first + dt.timedelta(days=(days or 1) - 1)).isoformat()
    end = today or dt.date.today()
    return (end - dt.timedelta(days=7)).isoformat(), end.isoformat()


def _keep(stored: DataFrame, output: list[str]) -> list[str]:
    """Stored columns a merge does not compute, kept for unchanged rows."""
    return [c for c in stored.columns if c not in output]


def _read(saver: Saver, w: Warehouse, feed: str, keys: DataFrame) -> DataFrame:
    """Landings of the given keys, each payload parsed once and stored for all who draw on it."""
    return stage(saver.spark, feeds.read_landings(w.table(feed).join(keys, "key", "left_semi"), feed), f"load-{feed}")


def _box_scores(saver: Saver, w: Warehouse, games_state: DataFrame, landings: DataFrame) -> None:
    bat = stage(saver.spark, feeds.ingest_batting(landings, games_state), "load-batting")
    pit = stage(saver.spark, feeds.ingest_pitching(landings, games_state), "load-pitching")
    season_of = games_state.select("game_id", "season")
    bs, ps = w.box_scores_batting, w.box_scores_pitching
    saver.save("box_scores_batting",
               M.upsert_batting_lines(bs, bat, games_state, _keep(bs, M.BATTING_OUTPUT)),
               bat.join(season_of, "game_id"))
    saver.save("box_scores_pitching",
               M.upsert_pitching_lines(ps, pit, games_state, _keep(ps, M.PITCHING_OUTPUT)),
               pit.join(season_of, "game_id"))


def load_date_range(spark: SparkSession, root: str, start: str = "2024-04-01", end: str = "2024-10-31",
                    target: str | None = None) -> DataFrame:
    """Teams if the table is empty, the schedule of the range, then box scores of its completed games."""
    w, saver = Warehouse(spark, root), Saver(spark, root, target)
    if w.teams.limit(1).count() == 0:
        saver.save("teams", feeds.ingest_teams(w.team_feed))
    sched = stage(spark, feeds.ingest_schedule(w.schedule_feed).filter(
        F.col("game_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))), "load-schedule")
    games_state = stage(spark, M.upsert_games(w.games, sched, _keep(w.games, M.GAME_OUTPUT)), "load-games")
    saver.save("games", games_state, sched)
    todo = G.completed_games(games_state, start, end).select(F.col("game_pk").alias("key"))
    _box_scores(saver, w, games_state, _read(saver, w, "boxscore_feed", todo))
    return saver.summary({"games_loaded": todo})


def load_seasons(spark: SparkSession, root: str, seasons: Sequence[int] | None = None,
                 resume_from: int | None = None, target: str | None = None) -> DataFrame:
    """Incremental load of whole seasons, by default all, in one job.

    The schedule of 1 March to 15 November of each season is merged; finished
    regular-season games without batting lines (or, with a resume point,
    every such game from that feed id on) get players, box scores and plays.
    The summary also counts landings of those games that could not be parsed.
    """
    w, saver = Warehouse(spark, root), Saver(spark, root, target)
    window = F.col("game_date").between(F.make_date(F.col("season"), F.lit(3), F.lit(1)),
                                        F.make_date(F.col("season"), F.lit(11), F.lit(15)))
    wanted = F.lit(True) if seasons is None else F.col("season").isin(list(seasons))
    sched = stage(spark, feeds.ingest_schedule(w.schedule_feed).filter(wanted & window), "load-schedule")
    games_state = stage(spark, M.upsert_games(w.games, sched, _keep(w.games, M.GAME_OUTPUT)), "load-games")
    saver.save("games", games_state, sched)
    # The worklist is fixed before anything is written: it reads the batting
    # table that this load rewrites.
    work = stage(spark, G.season_worklist(games_state.filter(wanted), w.box_scores_batting,
                                          resume_from=resume_from), "load-worklist")
    keys = work.select(F.col("game_pk").alias("key"))
    box, plays = _read(saver, w, "boxscore_feed", keys), _read(saver, w, "play_feed", keys)
    saver.append("players", M.new_players(w.players, feeds.players_from_boxscores(box, games_state)),
                 w.players)
    _box_scores(saver, w, games_state, box)
    parsed_plays = stage(spark, feeds.known_plays(plays, games_state), "load-plays")
    saver.append("play_by_play", M.new_plays(w.play_by_play, parsed_plays, games_state), w.play_by_play)
    errors = feeds.payload_quarantine({"boxscore_feed": box, "play_feed": plays})
    return saver.summary({"games_loaded": work, "landing_errors": errors})


def backfill_games(spark: SparkSession, root: str, with_plays: bool = True,
                   target: str | None = None) -> DataFrame:
    """Reload box scores (and plays) of listed games and of games that lack lines."""
    w, saver = Warehouse(spark, root), Saver(spark, root, target)
    listed = files.read_backfill_ids(w.landed_lines, w.games)
    missing = G.games_missing_boxscores(w.games, w.box_scores_batting).select("game_id")
    # Both id lists are fixed before anything is written: they read tables
    # that this job rewrites.
    box_ids = stage(spark, listed.filter(F.col("list") == "boxscore").select("game_id")
                    .unionByName(missing).distinct(), "backfill-box-ids")
    with_pk = lambda ids: ids.join(w.games.select("game_id", F.col("game_pk").alias("key")), "game_id")
    _box_scores(saver, w, w.games, _read(saver, w, "boxscore_feed", with_pk(box_ids).select("key")))
    extra = {"box_score_games": box_ids}
    if with_plays:
        play_ids = stage(spark, listed.filter(F.col("list") == "playbyplay").select("game_id").distinct(),
                         "backfill-play-ids")
        plays = _read(saver, w, "play_feed", with_pk(play_ids).select("key"))
        parsed = stage(spark, feeds.known_plays(plays, w.games), "backfill-plays")
        saver.append("play_by_play", M.new_plays(w.play_by_play, parsed, w.games), w.play_by_play)
        extra["play_games"] = play_ids
    return saver.summary(extra)


def _over(sql: str, **tables: str) -> str:
    """DuckDB SQL reading other tables in place of the named ones."""
    return re.sub(rf"\b({'|'.join(tables)})\b(?!_)", lambda m: tables[m[1]], sql)


REFRESH_NINTH_HITTERS_SQL = f"""
WITH merged_games AS MATERIALIZED ({merges.UPSERT_GAMES_SQL}),
merged_lines AS MATERIALIZED ({_over(merges.UPSERT_BATTING_LINES_SQL, games="merged_games")}),
slots AS MATERIALIZED ({_over(merges.LINEUP_REPAIR_SQL, games="merged_games", box_scores_batting="merged_lines")}),
repaired AS MATERIALIZED (
  SELECT m.* REPLACE (s.batting_order AS batting_order) FROM merged_lines m JOIN slots s USING (game_id, player_id))
SELECT * FROM ({_over(analysis.TEAM_SLOT_STATS_SQL, games="merged_games", box_scores_batting="repaired")}) t
"""


def refresh_ninth_hitters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Take in newly landed schedules and box scores, repair the lineups, and rate every team's ninth hitters.

    Games and batting lines are saved to ``target``, by default a fresh folder; give ``root`` to refresh
    in place. Landings that can't be read go to the target's quarantine table. Each payload is parsed once.
    """
    w, saver = Warehouse(spark, root), Saver(spark, root, target)
    schedules, boxes = (stage(spark, feeds.read_landings(w.table(feed), feed), f"refresh-{feed}")
                        for feed in ("schedule_feed", "boxscore_feed"))
    saver.side_table(merges.LANDING_QUARANTINE, feeds.payload_quarantine({"schedule_feed": schedules, "boxscore_feed": boxes}),
                     ["feed", "sequence"])
    sched = stage(spark, feeds.ingest_schedule(schedules), "refresh-schedule")
    games = stage(spark, M.upsert_games(w.games, sched, _keep(w.games, M.GAME_OUTPUT)), "refresh-games")
    stored = w.box_scores_batting
    lines = stage(spark, M.upsert_batting_lines(stored, feeds.ingest_batting(boxes, games, replays_once=False), games,
                                                _keep(stored, M.BATTING_OUTPUT)), "refresh-batting")
    repaired = stage(spark, M.lineup_repair(lines, games, boxes), "refresh-lineups")
    saver.save("games", games, sched)
    # Merged lines have no slot until the repair, so these are all lines that may have changed.
    saver.save("box_scores_batting", repaired, lines.filter(F.col("batting_order").isNull()))
    return lineup.team_slot_stats(repaired, games, w.teams)
