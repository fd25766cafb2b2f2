"""Runnable merge and repair jobs over a warehouse folder and its landings.

The query functions (``upsert_games`` and friends) return the new state of
a table without saving it. The ``apply_*`` functions compute the same state
and save it into a writable warehouse, rewriting only the touched seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.operators import maintenance as M
from diamondlake.operators import reloads
from diamondlake.operators.quality import order_state_counts as state_counts
from diamondlake.plans import ingest as parsers
from diamondlake.plans import spray as spray_sql
from diamondlake.plans.ingest import FEEDS
from diamondlake.sources import feeds, files
from diamondlake.sources.tables import Warehouse
from diamondlake.sources.writer import Saver, stage

# Merges stated in DuckDB SQL over the same tables, built on the parser SQL;
# the tests compare the jobs with them.
UPSERT_GAMES_SQL = f"""
WITH s AS (SELECT * FROM ({parsers.INGEST_SCHEDULE_SQL}) x
           WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL)
SELECT COALESCE(g.game_id, s.game_pk) AS game_id, s.game_pk, s.game_date,
       CAST(NULL AS TIMESTAMP) AS game_datetime, s.season, s.game_type, s.status, s.home_team_id,
       s.away_team_id, s.home_score, s.away_score, s.venue_name, CAST(NULL AS BIGINT) AS venue_id,
       CAST(NULL AS VARCHAR) AS weather_condition, CAST(NULL AS INTEGER) AS weather_temp,
       CAST(NULL AS VARCHAR) AS wind, CAST(NULL AS INTEGER) AS attendance,
       CAST(NULL AS INTEGER) AS game_duration_minutes
FROM s LEFT JOIN games g ON g.game_pk = s.game_pk
UNION ALL
SELECT game_id, game_pk, game_date, game_datetime, season, game_type, status, home_team_id,
       away_team_id, home_score, away_score, venue_name, venue_id, weather_condition, weather_temp,
       wind, attendance, game_duration_minutes
FROM games WHERE game_pk NOT IN (SELECT game_pk FROM s)
"""


def _upsert_lines_sql(parsed: str, stored: str, counts: str, written_extra: str, kept: str) -> str:
    return f"""
WITH p AS (SELECT * FROM ({parsed}) x
           QUALIFY row_number() OVER (PARTITION BY game_id, player_id
                                      ORDER BY sequence DESC, line_no DESC) = 1),
w AS (SELECT p.game_id, p.player_id, p.team_id, {written_extra}, {counts}, g.season, p.line_no
      FROM p JOIN games g ON p.game_id = g.game_id)
SELECT * FROM w
UNION ALL
SELECT {kept} FROM {stored} b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.game_id = b.game_id AND w.player_id = b.player_id)
"""


UPSERT_BATTING_LINES_SQL = _upsert_lines_sql(
    parsers.INGEST_BATTING_SQL, "box_scores_batting",
    "p.at_bats, p.runs, p.hits, p.doubles, p.triples, p.home_runs, p.rbi, p.walks, p.strikeouts, "
    "p.stolen_bases, 0 AS caught_stealing, 0 AS hit_by_pitch, 0 AS sacrifice_hits, "
    "0 AS sacrifice_flies, 0 AS left_on_base",
    "CAST(NULL AS INTEGER) AS batting_order",
    "game_id, player_id, team_id, batting_order, at_bats, runs, hits, doubles, triples, home_runs, "
    "rbi, walks, strikeouts, stolen_bases, caught_stealing, hit_by_pitch, sacrifice_hits, "
    "sacrifice_flies, left_on_base, season, line_no")

UPSERT_PITCHING_LINES_SQL = _upsert_lines_sql(
    parsers.INGEST_PITCHING_SQL, "box_scores_pitching",
    "p.hits_allowed, p.runs_allowed, p.earned_runs, p.walks, p.strikeouts, p.home_runs_allowed, "
    "0 AS hit_batsmen, 0 AS pitches_thrown, 0 AS strikes, 0 AS balls, FALSE AS win, FALSE AS loss, "
    "FALSE AS save, FALSE AS hold, FALSE AS blown_save",
    "p.innings_pitched",
    "game_id, player_id, team_id, innings_pitched, hits_allowed, runs_allowed, earned_runs, walks, "
    "strikeouts, home_runs_allowed, hit_batsmen, pitches_thrown, strikes, balls, win, loss, save, "
    "hold, blown_save, season, line_no")

_PLAYER_COLS = "player_id, full_name, first_name, last_name, position, bat_side, pitch_hand"

INSERT_PLAYERS_IF_ABSENT_SQL = f"""
SELECT {_PLAYER_COLS}, current_team_id FROM players
UNION ALL
SELECT {_PLAYER_COLS}, CAST(NULL AS BIGINT) AS current_team_id FROM ({parsers.PLAYERS_FROM_BOXSCORES_SQL}) x
WHERE player_id NOT IN (SELECT player_id FROM players)
"""

BACKFILL_PLAYERS_SQL = f"""
SELECT {_PLAYER_COLS}, current_team_id FROM players
UNION ALL
SELECT {_PLAYER_COLS}, CAST(NULL AS BIGINT) AS current_team_id FROM ({parsers.INGEST_PEOPLE_SQL}) x
WHERE player_id NOT IN (SELECT player_id FROM players)
  AND player_id IN (SELECT player_id FROM box_scores_batting UNION SELECT player_id FROM box_scores_pitching)
"""

CONFORM_BATTING_ROWS_SQL = f"""
SELECT sequence, line_no, game_id, player_id, team_id, 0 AS hit_by_pitch, 0 AS sacrifice_flies,
       game_id IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL AS accepted,
       CASE WHEN game_id IS NULL THEN 'game_id' WHEN player_id IS NULL THEN 'player_id'
            WHEN team_id IS NULL THEN 'team_id' END AS reason
FROM ({parsers.INGEST_BATTING_SQL}) x
"""

_PLAY_COLS = ("game_id, play_id, inning, half_inning, at_bat_index, pitch_number, event_type, "
              "event_description, result_type, batter_id, pitcher_id, runner_on_first_id, "
              "runner_on_second_id, runner_on_third_id, outs, balls, strikes, count, pitch_type, "
              "pitch_speed, runs_scored, rbi, launch_speed, launch_angle, total_distance, trajectory, "
              "hardness, location, coord_x, coord_y")

APPEND_PLAYS_SQL = f"""
WITH parsed AS ({parsers.plays_sql(known_games=True, with_pos=True)}),
latest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_index ORDER BY sequence DESC, pos) = 1),
new AS (
  SELECT latest.*, g.season FROM latest JOIN games g ON latest.game_id = g.game_id
  WHERE NOT EXISTS (SELECT 1 FROM play_by_play s WHERE s.game_id = latest.game_id
                    AND s.at_bat_index IS NOT DISTINCT FROM latest.at_bat_index))
SELECT {_PLAY_COLS}, season, play_end_time FROM play_by_play
UNION ALL
SELECT {_PLAY_COLS}, season, play_end_time FROM new
"""

# The latest landed lineup of each known game, for the lineup repairs.
_LINEUPS = f"""
landed AS (
  SELECT DISTINCT sequence,
         {parsers.int_text_sql("json_extract_string(payload, '$.gameId')")} AS game_pk
  FROM boxscore_feed WHERE json_valid(payload)),
latest AS (
  SELECT game_pk, max(sequence) AS sequence FROM landed WHERE game_pk IS NOT NULL GROUP BY game_pk),
starters AS (
  SELECT s.* FROM ({parsers.STARTING_LINEUPS_SQL}) s JOIN latest USING (game_pk, sequence)),
lineups AS (
  SELECT g.game_id, latest.game_pk, (SELECT count(*) FROM starters s WHERE s.game_pk = latest.game_pk)
           AS n_starters
  FROM latest JOIN games g ON g.game_pk = latest.game_pk),
slots AS (
  SELECT g.game_id, s.player_id, min(s.batting_order) AS slot
  FROM starters s JOIN games g ON g.game_pk = s.game_pk GROUP BY g.game_id, s.player_id)"""


def _repair_sql(unset_value: str) -> str:
    return f"""
WITH {_LINEUPS}
SELECT b.game_id, b.player_id,
       CASE WHEN b.batting_order IS NOT NULL THEN b.batting_order ELSE {unset_value} END AS batting_order
FROM box_scores_batting b
LEFT JOIN lineups l ON l.game_id = b.game_id
LEFT JOIN slots s ON s.game_id = b.game_id AND s.player_id = b.player_id
"""


BACKFILL_BATTING_ORDER_SQL = _repair_sql("s.slot")
MARK_MISSING_LINEUPS_SQL = _repair_sql("CASE WHEN l.n_starters = 0 THEN 0 END")
LINEUP_REPAIR_SQL = _repair_sql("COALESCE(s.slot, CASE WHEN l.n_starters = 0 THEN 0 END)")

FILL_BATTING_ORDER_SQL = f"""
WITH {_LINEUPS},
entries AS (
  SELECT g.game_id, s.batting_order,
         row_number() OVER (PARTITION BY s.game_pk ORDER BY s.side, s.batting_order, s.player_id) - 1 AS i,
         count(*) OVER (PARTITION BY s.game_pk) AS n_entries
  FROM starters s JOIN games g ON g.game_pk = s.game_pk),
lines AS (
  SELECT b.*, row_number() OVER (PARTITION BY game_id ORDER BY line_no, player_id) - 1 AS i,
         count(*) OVER (PARTITION BY game_id) AS n_lines,
         max(CASE WHEN batting_order IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY game_id) AS unset
  FROM box_scores_batting b)
SELECT lines.game_id, lines.player_id,
       CASE WHEN lines.unset = 1 AND lines.n_lines >= 18 AND lines.i < 18 AND e.batting_order IS NOT NULL
            THEN e.batting_order ELSE lines.batting_order END AS batting_order
FROM lines LEFT JOIN entries e ON e.game_id = lines.game_id AND e.i = lines.i
"""

def _hit_ok(expr: str) -> str:
    """Hit data present and not an empty object, in DuckDB JSON SQL."""
    return (f"(json_type({expr}) <> 'NULL' AND NOT (json_type({expr}) = 'OBJECT' "
            f"AND len(json_keys({expr})) = 0))")


PATCH_COORDINATES_SQL = f"""
WITH listed AS (
  SELECT DISTINCT w.game_id, w.at_bat_index, g.game_pk
  FROM ({spray_sql.READ_MISSING_COORDS_SQL}) w JOIN games g ON g.game_id = w.game_id
  WHERE w.at_bat_index IS NOT NULL),
landed AS (
  SELECT DISTINCT key, sequence, payload FROM play_feed
  WHERE json_valid(payload) AND key IN (SELECT game_pk FROM listed)),
latest AS (
  SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY key ORDER BY sequence DESC) = 1),
plays AS (
  SELECT key, e.i AS pos, json_extract(payload, '$.allPlays[' || e.i || ']') AS p
  FROM latest, LATERAL (SELECT unnest(range(CAST(COALESCE(json_array_length(payload, '$.allPlays'), 0)
                                                AS BIGINT))) AS i) e),
indexed AS (
  SELECT key, pos, p,
         {parsers.int_text_sql("json_extract_string(p, '$.atBatIndex')", "INTEGER")} AS at_bat_index
  FROM plays),
firsts AS (
  SELECT * FROM indexed WHERE at_bat_index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, at_bat_index ORDER BY pos) = 1),
hits AS (
  SELECT key, at_bat_index,
         CASE WHEN {_hit_ok("json_extract(p, '$.hitData')")} THEN json_extract(p, '$.hitData')
              ELSE (SELECT arg_min(json_extract(p, '$.playEvents[' || v.j || '].hitData'), v.j)
                    FROM (SELECT unnest(range(CAST(COALESCE(json_array_length(p, '$.playEvents'), 0)
                                                   AS BIGINT))) AS j) v
                    WHERE {_hit_ok("json_extract(p, '$.playEvents[' || v.j || '].hitData')")}) END AS hit
  FROM firsts),
patch AS (
  SELECT l.game_id, l.at_bat_index,
         {parsers.dec_text_sql("json_extract_string(h.hit, '$.coordinates.coordX')")} AS x,
         {parsers.dec_text_sql("json_extract_string(h.hit, '$.coordinates.coordY')")} AS y
  FROM listed l JOIN hits h ON h.key = l.game_pk AND h.at_bat_index = l.at_bat_index)
SELECT s.game_id, s.at_bat_index, s.play_id,
       CASE WHEN p.x IS NOT NULL AND p.y IS NOT NULL THEN p.x ELSE s.coord_x END AS coord_x,
       CASE WHEN p.x IS NOT NULL AND p.y IS NOT NULL THEN p.y ELSE s.coord_y END AS coord_y
FROM play_by_play s LEFT JOIN patch p ON p.game_id = s.game_id AND p.at_bat_index = s.at_bat_index
"""

DEDUPE_STORED_PLAYS_SQL = """
SELECT game_id, at_bat_index, play_id, event_type, batter_id, pitcher_id, coord_x, coord_y, season
FROM play_by_play WHERE at_bat_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_index ORDER BY created_at, play_id) = 1
UNION ALL
SELECT game_id, at_bat_index, play_id, event_type, batter_id, pitcher_id, coord_x, coord_y, season
FROM play_by_play WHERE at_bat_index IS NULL
"""


def upsert_games(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.upsert_games(w.games, feeds.ingest_schedule(w.schedule_feed))


def upsert_batting_lines(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    parsed = feeds.ingest_batting(w.boxscore_feed, w.games, replays_once=False)
    return M.upsert_batting_lines(w.box_scores_batting, parsed, w.games)


def upsert_pitching_lines(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.upsert_pitching_lines(w.box_scores_pitching,
                                   feeds.ingest_pitching(w.boxscore_feed, w.games, replays_once=False),
                                   w.games)


def insert_players_if_absent(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.insert_players_if_absent(w.players, feeds.players_from_boxscores(w.boxscore_feed, w.games))


def append_plays(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.append_plays(w.play_by_play, feeds.known_plays(w.play_feed, w.games, replays_once=False), w.games)


def conform_batting_rows(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    out = M.conform_batting_rows(feeds.ingest_batting(w.boxscore_feed, w.games))
    return out.select("sequence", "line_no", "game_id", "player_id", "team_id", "hit_by_pitch",
                      "sacrifice_flies", "accepted", "reason")


def dedupe_stored_plays(spark: SparkSession, root: str) -> DataFrame:
    out = M.dedupe_stored_plays(Warehouse(spark, root).play_by_play)
    return out.select("game_id", "at_bat_index", "play_id", "event_type", "batter_id", "pitcher_id",
                      "coord_x", "coord_y", "season")


REPAIR_RELOADED_GAMES_SQL = """
WITH sets AS (SELECT game_id, list_sort(list(DISTINCT (season, player_id))) AS pairs FROM box_scores_batting GROUP BY 1),
orphans AS (SELECT * FROM sets WHERE game_id NOT IN (SELECT game_id FROM games)),
stored AS (SELECT pairs, CASE WHEN count(*) = 1 THEN min(game_id) END AS current_game_id
           FROM sets WHERE game_id IN (SELECT game_id FROM games) GROUP BY pairs)
SELECT o.game_id AS old_game_id, s.current_game_id,
       (SELECT count(*) FROM box_scores_batting b WHERE b.game_id = o.game_id) AS batting_lines,
       (SELECT count(*) FROM box_scores_pitching p WHERE p.game_id = o.game_id) AS pitching_lines,
       (SELECT count(*) FROM play_by_play y WHERE y.game_id = o.game_id) AS plays
FROM orphans o LEFT JOIN stored s USING (pairs)
"""


def repair_reloaded_games(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Move or remove rows that reloaded games left under an old id, and list those ids.

    The repaired tables go to ``target``, by default a fresh folder; give ``root`` to repair in place. Batting lines,
    by which the games are found, are saved last, so a run that was cut off can be repeated.
    """
    w, saver = Warehouse(spark, root), Saver(spark, root, target)
    batting, pitching, plays = w.box_scores_batting, w.box_scores_pitching, w.play_by_play
    found = stage(spark, reloads.reloaded_games(batting, w.games), "reloaded-games")
    report = stage(spark, reloads.report_reloads(found, batting, pitching, plays), "reloaded-games-report")
    old = found.filter(F.col("current_game_id").isNotNull()).select(F.col("old_game_id").alias("game_id"))
    for name, rows, repair in (("box_scores_pitching", pitching, reloads.move_reloaded),
                               ("play_by_play", plays, reloads.move_reloaded),
                               ("box_scores_batting", batting, reloads.without_reloaded)):
        saver.save(name, repair(rows, found), rows.join(old, "game_id", "left_semi"))
    return report


def _order_view(df: DataFrame) -> DataFrame:
    return df.select("game_id", "player_id", "batting_order")


def backfill_batting_order(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return _order_view(M.backfill_batting_order(w.box_scores_batting, w.games, w.boxscore_feed))


def fill_batting_order(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return _order_view(M.fill_batting_order(w.box_scores_batting, w.games, w.boxscore_feed))


def mark_missing_lineups(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return _order_view(M.mark_missing_lineups(w.box_scores_batting, w.games, w.boxscore_feed))


def lineup_repair(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return _order_view(M.lineup_repair(w.box_scores_batting, w.games, w.boxscore_feed))


def patch_coordinates(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    out = M.patch_coordinates(w.play_by_play, files.read_missing_coords(w.landed_lines), w.games, w.play_feed)
    return out.select("game_id", "at_bat_index", "play_id", "coord_x", "coord_y")


def backfill_players(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.backfill_players(w.players, w.box_scores_batting, w.box_scores_pitching,
                              feeds.ingest_people(w.person_feed))


# ---- saving jobs -------------------------------------------------------------------------
#
# Each saving job changes a warehouse in place: merges and repairs rewrite only
# the seasons they touch, inserts and appends add rows only, and unusable
# input goes to side tables. Landings may come from another folder. Every job
# returns a summary of (item, row_count, detail) rows.

LANDING_QUARANTINE = "landing_quarantine"
BATTING_QUARANTINE = "batting_quarantine"


def _open(spark: SparkSession, root: str, landings_root: str | None):
    return Warehouse(spark, root), Warehouse(spark, landings_root or root), Saver(spark, root, root)


def _kept(stored: DataFrame, output: list[str]) -> list[str]:
    return [c for c in stored.columns if c not in output]


def _quarantine(saver: Saver, lw: Warehouse, *feed_names: str) -> None:
    saver.side_table(LANDING_QUARANTINE, feeds.payload_quarantine({n: lw.table(n) for n in feed_names}),
                     ["feed", "sequence"])


def apply_ingest_teams(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Replace team rows by team id from team landings; quarantine unusable landings."""
    w, lw, saver = _open(spark, root, landings_root)
    _quarantine(saver, lw, "team_feed")
    saver.save("teams", feeds.ingest_teams(lw.team_feed, w.teams))
    return saver.summary()


def apply_upsert_games(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Merge schedule landings into the stored games and save the touched seasons."""
    w, lw, saver = _open(spark, root, landings_root)
    _quarantine(saver, lw, "schedule_feed")
    sched = stage(spark, feeds.ingest_schedule(lw.schedule_feed), "schedule")
    saver.save("games", M.upsert_games(w.games, sched, _kept(w.games, M.GAME_OUTPUT)), sched)
    return saver.summary()


def apply_upsert_box_scores(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Merge box-score landings into batting and pitching lines, touched seasons only.

    Landings that are not JSON are quarantined and landings of unknown games
    are counted in the summary.
    """
    w, lw, saver = _open(spark, root, landings_root)
    landings = stage(spark, feeds.read_landings(lw.boxscore_feed, "boxscore_feed"), "box-score-landings")
    saver.side_table(LANDING_QUARANTINE, feeds.payload_quarantine({"boxscore_feed": landings}), ["feed", "sequence"])
    season_of = w.games.select("game_id", "season")
    bat = stage(spark, feeds.ingest_batting(landings, w.games), "batting-landings")
    pit = stage(spark, feeds.ingest_pitching(landings, w.games), "pitching-landings")
    bs, ps = w.box_scores_batting, w.box_scores_pitching
    saver.save("box_scores_batting", M.upsert_batting_lines(bs, bat, w.games, _kept(bs, M.BATTING_OUTPUT)),
               bat.join(season_of, "game_id"))
    saver.save("box_scores_pitching", M.upsert_pitching_lines(ps, pit, w.games, _kept(ps, M.PITCHING_OUTPUT)),
               pit.join(season_of, "game_id"))
    return saver.summary({"unknown_game_landings": feeds.unknown_game_landings(landings, w.games)})


def apply_conform_batting_rows(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Merge accepted box-score batting lines; rejected lines go to a quarantine table."""
    w, lw, saver = _open(spark, root, landings_root)
    checked = stage(spark, M.conform_batting_rows(feeds.ingest_batting(lw.boxscore_feed, w.games)),
                    "conformed-batting")
    saver.side_table(BATTING_QUARANTINE, checked.filter(~F.col("accepted")), ["sequence", "line_no"])
    accepted = checked.filter(F.col("accepted"))
    bs = w.box_scores_batting
    saver.save("box_scores_batting",
               M.upsert_batting_lines(bs, accepted, w.games, _kept(bs, M.BATTING_OUTPUT)),
               accepted.join(w.games.select("game_id", "season"), "game_id"))
    return saver.summary()


def apply_insert_players(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Insert players first seen in box-score landings; stored players never change."""
    w, lw, saver = _open(spark, root, landings_root)
    saver.append("players", M.new_players(w.players, feeds.players_from_boxscores(lw.boxscore_feed, w.games)),
                 w.players)
    return saver.summary()


def apply_backfill_players(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Insert person rows for line player ids missing from players; quarantine bad landings."""
    w, lw, saver = _open(spark, root, landings_root)
    _quarantine(saver, lw, "person_feed")
    state = M.backfill_players(w.players, w.box_scores_batting, w.box_scores_pitching,
                               feeds.ingest_people(lw.person_feed))
    added = state.join(w.players.select("player_id"), "player_id", "left_anti")
    saver.append("players", added, w.players)
    return saver.summary()


def apply_append_plays(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Append plays of landings whose game and play index are not stored yet."""
    w, lw, saver = _open(spark, root, landings_root)
    _quarantine(saver, lw, "play_feed")
    saver.append("play_by_play", M.new_plays(w.play_by_play, feeds.known_plays(lw.play_feed, w.games, replays_once=False), w.games),
                 w.play_by_play)
    return saver.summary()


def apply_dedupe_stored_plays(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated plays, rewriting only the seasons that hold repeats."""
    w, _, saver = _open(spark, root, None)
    plays = w.play_by_play
    repeated = (plays.filter(F.col("at_bat_index").isNotNull())
                .groupBy("game_id", "at_bat_index", "season").count().filter(F.col("count") > 1))
    saver.save("play_by_play", M.dedupe_stored_plays(plays), repeated)
    return saver.summary()


def apply_patch_coordinates(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Fill missing coordinates of listed plays, rewriting the seasons of listed plays."""
    w, lw, saver = _open(spark, root, landings_root)
    worklist = files.read_missing_coords(w.landed_lines)
    listed = w.play_by_play.join(worklist.select("game_id", "at_bat_index").distinct(),
                                 ["game_id", "at_bat_index"], "left_semi")
    saver.save("play_by_play", M.patch_coordinates(w.play_by_play, worklist, w.games, lw.play_feed), listed)
    return saver.summary()


def _apply_order_repair(spark: SparkSession, root: str, landings_root: str | None, repair) -> DataFrame:
    w, lw, saver = _open(spark, root, landings_root)
    before = w.box_scores_batting
    saver.save("box_scores_batting", repair(before, w.games, lw.boxscore_feed),
               before.filter(F.col("batting_order").isNull()))
    return state_counts(Warehouse(spark, root).box_scores_batting)


def apply_backfill_batting_order(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Backfill slots by player from landed lineups; report the order states after it."""
    return _apply_order_repair(spark, root, landings_root, M.backfill_batting_order)


def apply_fill_batting_order(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Positional lineup fill; report the order states after it."""
    return _apply_order_repair(spark, root, landings_root, M.fill_batting_order)


def apply_mark_missing_lineups(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Mark unset slots of games without a landed lineup; report the order states after it."""
    return _apply_order_repair(spark, root, landings_root, M.mark_missing_lineups)


def apply_lineup_repair(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Backfill and mark in one pass, save the touched seasons and report the order states."""
    return _apply_order_repair(spark, root, landings_root, M.lineup_repair)


def apply_payload_quarantine(spark: SparkSession, root: str, landings_root: str | None = None) -> DataFrame:
    """Write every unusable landing of the five feeds to the landing quarantine table."""
    _, lw, saver = _open(spark, root, landings_root)
    _quarantine(saver, lw, *FEEDS)
    return saver.summary()
