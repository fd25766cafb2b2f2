"""Runnable stream jobs: process every landing of a feed and return the merged table.

The ``apply_*`` jobs save the merged rows to the warehouse instead. Run them again with the same
state folder to take in what has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from diamondlake.operators import maintenance as M
from diamondlake.plans import ingest
from diamondlake.plans import maintenance as merges
from diamondlake.session import new_work_dir
from diamondlake.sources.tables import Warehouse, table_path
from diamondlake.sources.writer import Saver, stage
from diamondlake.streaming import landings as L
from diamondlake.streaming import rates


# Once every landing is processed, each stream's table equals the batch merge
# over the whole feed; these state that result in DuckDB SQL.
STREAM_BOXSCORE_LANDINGS_SQL = f"""
SELECT game_id, player_id, team_id, batting_order, at_bats, runs, hits, doubles, triples, home_runs,
       rbi, walks, strikeouts, stolen_bases, season, line_no
FROM ({merges.UPSERT_BATTING_LINES_SQL}) x
"""

STREAM_SCHEDULE_LANDINGS_SQL = f"""
SELECT game_id, game_pk, game_date, season, status, home_score, away_score FROM ({merges.UPSERT_GAMES_SQL}) x
"""

STREAM_PLAY_LANDINGS_SQL = f"""
SELECT game_id, at_bat_index, play_id, event_type, batter_id, coord_x, coord_y FROM ({merges.APPEND_PLAYS_SQL}) x
"""

STREAM_NINTH_HITTER_RATES_SQL = f"""
WITH landed AS (
  SELECT key, payload FROM boxscore_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY sequence DESC) = 1),
sides AS (
  SELECT g.season, json_extract(payload, '$.' || side || 'Batters') AS batters,
         json_extract(payload, '$.' || side || '.players') AS players,
         {ingest.int_text_sql("json_extract_string(payload, '$.teamInfo.' || side || '.id')")} AS team_id
  FROM landed JOIN (SELECT game_pk, min_by(season, game_id) AS season FROM games GROUP BY game_pk) g ON key = g.game_pk,
       (VALUES ('away'), ('home')) s(side)),
ninth AS (
  SELECT season, team_id, (
    SELECT min_by(json_extract(batters, '$[' || i || ']'), i) FROM (SELECT unnest(range(json_array_length(batters)::BIGINT)) AS i)
    WHERE 'ID' || trim(json_extract_string(batters, '$[' || i || '].personId')) = k) AS x
  FROM sides, LATERAL (SELECT unnest(json_keys(players)) AS k)
  WHERE json_type(players) = 'OBJECT' AND json_extract_string(players, '$."' || k || '".battingOrder') = '900'),
lines AS (SELECT season, team_id, {", ".join(
    f"COALESCE({ingest.int_text_sql(f"json_extract_string(x, '$.{field}')")}, 0) AS {name}"
    for field, name in (("ab", "ab"), ("h", "h"), ("bb", "bb"), ("doubles", "d"), ("triples", "t"), ("hr", "hr")))}
  FROM ninth),
sums AS (SELECT season, team_id, count(*) AS lines, sum(ab) AS ab, sum(h) AS h, sum(h + bb) AS onb, sum(ab + bb) AS pa,
                sum(h + d + 2 * t + 3 * hr) AS tb FROM lines WHERE ab > 0 GROUP BY season, team_id)
SELECT season, team_id, lines, (2000 * h + ab) // (2 * ab) / 1000 AS avg, (2000 * onb + pa) // (2 * pa) / 1000 AS obp,
       (2000 * tb + ab) // (2 * ab) / 1000 AS slg, (2000 * (onb * ab + tb * pa) + pa * ab) // (2 * pa * ab) / 1000 AS ops
FROM sums
"""


def _run(spark: SparkSession, root: str, feed: str, parser, state_root: str | None,
         files_per_batch: int | None) -> str:
    state_root = state_root or new_work_dir(spark, f"stream-{feed}")
    L.run_landing_stream(spark, table_path(root, feed), feed, parser, state_root, files_per_batch)
    return state_root


def stream_boxscore_landings(spark: SparkSession, root: str, state_root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    parser = L.boxscore_parser(w.games)
    schema = parser(w.boxscore_feed.limit(0)).schema
    state_root = _run(spark, root, "boxscore_feed", parser, state_root, files_per_batch)
    out = L.batting_state(w.box_scores_batting, L.deltas(spark, state_root, schema), w.games)
    return out.select("game_id", "player_id", "team_id", "batting_order", "at_bats", "runs", "hits",
                      "doubles", "triples", "home_runs", "rbi", "walks", "strikeouts", "stolen_bases",
                      "season", "line_no")


def stream_play_landings(spark: SparkSession, root: str, state_root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    parser = L.play_parser(w.games)
    schema = parser(w.play_feed.limit(0)).schema
    state_root = _run(spark, root, "play_feed", parser, state_root, files_per_batch)
    out = L.play_state(w.play_by_play, L.deltas(spark, state_root, schema), w.games)
    return out.select("game_id", "at_bat_index", "play_id", "event_type", "batter_id", "coord_x", "coord_y")


def stream_schedule_landings(spark: SparkSession, root: str, state_root: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    w = Warehouse(spark, root)
    parser = L.schedule_parser()
    schema = parser(w.schedule_feed.limit(0)).schema
    state_root = _run(spark, root, "schedule_feed", parser, state_root, files_per_batch)
    out = L.games_state(w.games, L.deltas(spark, state_root, schema))
    return out.select("game_id", "game_pk", "game_date", "season", "status", "home_score", "away_score")


def stream_ninth_hitter_rates(spark: SparkSession, root: str, state_root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Ninth-hitter rates per season and team once every landed box score is taken in.

    Run it again with the same state folder to take in later landings.
    """
    w = Warehouse(spark, root)
    state_root = state_root or new_work_dir(spark, "stream-rates")
    rates.run_rate_stream(spark, table_path(root, "boxscore_feed"), w.games, state_root, files_per_batch)
    return rates.live_rates(spark, state_root)


def apply_boxscore_stream(spark: SparkSession, root: str, state_root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Save the batting lines of newly landed box scores; returns what was written."""
    w, saver = Warehouse(spark, root), Saver(spark, root, root)
    parser = L.boxscore_parser(w.games)
    _run(spark, root, "boxscore_feed", parser, state_root, files_per_batch)

    def save(lines: DataFrame) -> None:
        stored = w.box_scores_batting
        carry = [c for c in stored.columns if c not in M.BATTING_OUTPUT]
        saver.save("box_scores_batting", M.upsert_batting_lines(stored, lines, w.games, carry),
                   lines.join(w.games.select("game_id", "season"), "game_id"))

    L.apply_new_deltas(spark, state_root, parser(w.boxscore_feed.limit(0)).schema, ["game_id", "player_id"],
                       ["sequence", "line_no"], save)
    return saver.summary({"quarantined": L.quarantined(spark, state_root)})


def apply_play_stream(spark: SparkSession, root: str, state_root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Save newly landed plays; returns what was written.

    Plays that were stored before the stream first met them stay as they are. Those that it
    brought itself, listed in ``owned`` before they are saved, give way to later landings.
    """
    w, saver = Warehouse(spark, root), Saver(spark, root, root)
    parser, keys = L.play_parser(w.games), ["game_id", "at_bat_index"]
    schema = parser(w.play_feed.limit(0)).schema
    _run(spark, root, "play_feed", parser, state_root, files_per_batch)

    def save(plays: DataFrame) -> None:
        stored = w.play_by_play
        new = plays.join(stored, L.same_key(plays, stored, keys), "left_anti")
        new.select(*keys).write.mode("append").parquet(f"{state_root}/owned")
        owned = L.written(spark, f"{state_root}/owned", StructType([schema[k] for k in keys])).distinct()
        own = stage(spark, plays.join(owned, L.same_key(plays, owned, keys), "left_semi"), "stream-plays")
        kept = stored.join(own, L.same_key(stored, own, keys), "left_anti")
        rows = M.new_plays(kept, own, w.games)
        if stored.join(own, L.same_key(stored, own, keys), "left_semi").limit(1).count() == 0:
            saver.append("play_by_play", rows, stored)
        else:
            saver.save("play_by_play", kept.unionByName(rows.withColumn("created_at", F.current_timestamp())), rows)

    L.apply_new_deltas(spark, state_root, schema, keys, ["sequence"], save)
    return saver.summary({"quarantined": L.quarantined(spark, state_root)})


def apply_schedule_stream(spark: SparkSession, root: str, state_root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Save the games of newly landed schedules; returns what was written."""
    w, saver = Warehouse(spark, root), Saver(spark, root, root)
    parser = L.schedule_parser()
    _run(spark, root, "schedule_feed", parser, state_root, files_per_batch)

    def save(entries: DataFrame) -> None:
        carry = [c for c in w.games.columns if c not in M.GAME_OUTPUT]
        saver.save("games", M.upsert_games(w.games, entries, carry), entries)

    L.apply_new_deltas(spark, state_root, parser(w.schedule_feed.limit(0)).schema, ["game_pk"],
                       ["sequence", "pos"], save)
    return saver.summary({"quarantined": L.quarantined(spark, state_root)})
