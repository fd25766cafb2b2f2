"""Runnable feed-parsing jobs over a warehouse folder and its landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import players
from diamondlake.sources import feeds
from diamondlake.sources.tables import Warehouse

FEEDS = ("team_feed", "schedule_feed", "boxscore_feed", "play_feed", "person_feed")

# The person and team parsers stated with DuckDB's JSON functions over the
# same landing tables; the tests compare the jobs with them.
INGEST_PEOPLE_SQL = """
WITH first AS (
  SELECT key, sequence, json_extract(payload, '$.people[0]') AS x
  FROM person_feed WHERE json_valid(payload)),
usable AS (
  SELECT key AS player_id, sequence, json_extract_string(x, '$.fullName') AS full_name,
         COALESCE(json_extract_string(x, '$.firstName'), '') AS first_name,
         COALESCE(json_extract_string(x, '$.lastName'), '') AS last_name,
         COALESCE(json_extract_string(x, '$.primaryPosition.abbreviation'), '') AS position,
         COALESCE(json_extract_string(x, '$.batSide.code'), '') AS bat_side,
         COALESCE(json_extract_string(x, '$.pitchHand.code'), '') AS pitch_hand
  FROM first)
SELECT player_id, full_name, first_name, last_name, position, bat_side, pitch_hand
FROM usable WHERE full_name IS NOT NULL AND full_name <> ''
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY sequence) = 1
"""

def int_text_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Integer from trimmed all-digit text (optional sign), else NULL, in DuckDB SQL."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {sql_type}) END"


INGEST_SCHEDULE_SQL = f"""
WITH landed AS (
  SELECT DISTINCT sequence, payload FROM schedule_feed WHERE json_valid(payload)),
entries AS (
  SELECT sequence, e.i AS pos, json_extract(payload, '$[' || e.i || ']') AS x
  FROM landed, LATERAL (SELECT unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i) e),
typed AS (
  SELECT sequence, pos,
         {int_text_sql("json_extract_string(x, '$.game_id')")} AS game_pk,
         CASE WHEN regexp_matches(regexp_replace(json_extract_string(x, '$.game_date'), '^\\s+|\\s+$', '', 'g'),
                                  '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
              THEN CAST(try_strptime(regexp_replace(json_extract_string(x, '$.game_date'),
                                                    '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END
           AS game_date,
         json_extract_string(x, '$.season') AS season_text,
         COALESCE(json_extract_string(x, '$.game_type'), 'R') AS game_type,
         COALESCE(json_extract_string(x, '$.status'), 'Unknown') AS status,
         {int_text_sql("json_extract_string(x, '$.home_id')")} AS home_team_id,
         {int_text_sql("json_extract_string(x, '$.away_id')")} AS away_team_id,
         {int_text_sql("json_extract_string(x, '$.home_score')", "INTEGER")} AS home_score,
         {int_text_sql("json_extract_string(x, '$.away_score')", "INTEGER")} AS away_score,
         COALESCE(json_extract_string(x, '$.venue_name'), '') AS venue_name
  FROM entries)
SELECT game_pk, game_date,
       COALESCE(CASE WHEN regexp_matches(season_text, '^[0-9]+$') THEN TRY_CAST(season_text AS INTEGER) END,
                CAST(year(game_date) AS INTEGER)) AS season,
       game_type, status, home_team_id, away_team_id, home_score, away_score, venue_name
FROM typed WHERE game_pk IS NOT NULL AND game_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY sequence DESC, pos DESC) = 1
"""

def _box_sql(lists: tuple[str, str], values: list[tuple[str, str]]) -> str:
    """Lines of two box-score lists (away, home) of known games, in DuckDB JSON SQL."""
    sides = []
    for side, (name, team) in enumerate(zip(lists, ("away", "home"))):
        sides.append(f"""
  SELECT sequence, game_id, {side} AS side, e.i AS idx,
         json_extract(payload, '$.{name}[' || e.i || ']') AS x,
         {int_text_sql(f"json_extract_string(payload, '$.teamInfo.{team}.id')")} AS team_id
  FROM known, LATERAL (SELECT unnest(range(CAST(COALESCE(json_array_length(payload, '$.{name}'), 0)
                                                AS BIGINT))) AS i) e""")
    cols = ",\n         ".join(f"{expr} AS {dst}" for dst, expr in values)
    return f"""
WITH landed AS (
  SELECT DISTINCT key, sequence, payload FROM boxscore_feed WHERE json_valid(payload)),
known AS (
  SELECT landed.*, games.game_id FROM landed JOIN games ON landed.key = games.game_pk),
entries AS ({" UNION ALL ".join(sides)}),
kept AS (
  SELECT *, {int_text_sql("json_extract_string(x, '$.personId')")} AS player_id FROM entries)
SELECT sequence,
       CAST(row_number() OVER (PARTITION BY sequence ORDER BY side, idx) - 1 AS INTEGER) AS line_no,
       game_id, player_id, team_id,
         {cols}
FROM kept WHERE player_id IS NOT NULL AND player_id <> 0
"""


def _count(field: str) -> str:
    value = int_text_sql(f"json_extract_string(x, '$.{field}')", "INTEGER")
    return f"COALESCE({value}, 0)"


_IP_TEXT = "regexp_replace(json_extract_string(x, '$.ip'), '^\\s+|\\s+$', '', 'g')"

INGEST_BATTING_SQL = _box_sql(
    ("awayBatters", "homeBatters"),
    [("at_bats", _count("ab")), ("runs", _count("r")), ("hits", _count("h")),
     ("doubles", _count("doubles")), ("triples", _count("triples")), ("home_runs", _count("hr")),
     ("rbi", _count("rbi")), ("walks", _count("bb")), ("strikeouts", _count("k")),
     ("stolen_bases", _count("sb"))])

INGEST_PITCHING_SQL = _box_sql(
    ("awayPitchers", "homePitchers"),
    [("innings_pitched", f"COALESCE(CASE WHEN regexp_matches({_IP_TEXT}, "
                         f"'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST({_IP_TEXT} AS DOUBLE) END, 0.0)"),
     ("hits_allowed", _count("h")), ("runs_allowed", _count("r")), ("earned_runs", _count("er")),
     ("walks", _count("bb")), ("strikeouts", _count("k")), ("home_runs_allowed", _count("hr"))])

STARTING_LINEUPS_SQL = f"""
WITH landed AS (
  SELECT DISTINCT sequence, payload FROM boxscore_feed WHERE json_valid(payload)),
games_of AS (
  SELECT sequence, payload, {int_text_sql("json_extract_string(payload, '$.gameId')")} AS game_pk
  FROM landed),
sides AS (
  SELECT sequence, game_pk, 'away' AS side, json_extract(payload, '$.away.players') AS players
  FROM games_of WHERE game_pk IS NOT NULL
  UNION ALL
  SELECT sequence, game_pk, 'home' AS side, json_extract(payload, '$.home.players') AS players
  FROM games_of WHERE game_pk IS NOT NULL),
entries AS (
  SELECT sequence, game_pk, side, k.key AS pkey,
         json_extract_string(players, '$."' || k.key || '".battingOrder') AS batting_order_text
  FROM sides, LATERAL (SELECT unnest(json_keys(players)) AS key) k
  WHERE json_type(players) = 'OBJECT')
SELECT sequence, game_pk, side, CAST(MIN(CAST(batting_order_text AS INTEGER) // 100) AS INTEGER) AS batting_order,
       TRY_CAST(regexp_extract(pkey, '^ID([0-9]+)$', 1) AS BIGINT) AS player_id
FROM entries
WHERE batting_order_text IN ({", ".join(f"'{100 * slot}'" for slot in range(1, 10))})
  AND TRY_CAST(regexp_extract(pkey, '^ID([0-9]+)$', 1) AS BIGINT) IS NOT NULL
GROUP BY sequence, game_pk, side, player_id
"""

PLAYERS_FROM_BOXSCORES_SQL = """
WITH landed AS (
  SELECT DISTINCT key, sequence, payload FROM boxscore_feed
  WHERE json_valid(payload) AND key IN (SELECT game_pk FROM games)),
sightings AS (
  SELECT sequence, l.list_no, e.i AS idx,
         json_extract(payload, '$.' || l.list_name || '[' || e.i || ']') AS x
  FROM landed,
       (VALUES (0, 'awayBatters'), (1, 'awayPitchers'), (2, 'homeBatters'), (3, 'homePitchers'))
         AS l(list_no, list_name),
       LATERAL (SELECT unnest(range(CAST(COALESCE(json_array_length(payload, '$.' || l.list_name), 0)
                                         AS BIGINT))) AS i) e),
typed AS (
  SELECT sequence, list_no, idx,
         CASE WHEN regexp_matches(trim(json_extract_string(x, '$.personId')), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(json_extract_string(x, '$.personId')) AS BIGINT) END AS player_id,
         COALESCE(json_extract_string(x, '$.name'), '') AS full_name,
         COALESCE(json_extract_string(x, '$.position'), '') AS position,
         COALESCE(json_extract_string(x, '$.batSide'), '') AS bat_side,
         COALESCE(json_extract_string(x, '$.pitchHand'), '') AS pitch_hand
  FROM sightings)
SELECT player_id, full_name,
       CASE WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, 1, strpos(full_name, ' ') - 1)
            ELSE full_name END AS first_name,
       CASE WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, strpos(full_name, ' ') + 1)
            ELSE '' END AS last_name,
       position, bat_side, pitch_hand
FROM typed WHERE player_id IS NOT NULL AND player_id <> 0
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY sequence, list_no, idx) = 1
"""

def dec_text_sql(expr: str) -> str:
    """Double from trimmed decimal text ('5', '5.', '.5', '-5.2'), else NULL, in DuckDB SQL."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST({t} AS DOUBLE) END"


def _last_runner(base: str) -> str:
    return f"""(SELECT arg_max({int_text_sql("json_extract_string(p, '$.runners[' || r.j || '].details.runner.id')")}, r.j)
        FROM (SELECT unnest(range(CAST(COALESCE(json_array_length(p, '$.runners'), 0) AS BIGINT))) AS j) r
        WHERE json_extract_string(p, '$.runners[' || r.j || '].movement.end') = '{base}')"""


def _hit(field: str, numeric: bool = True) -> str:
    value = f"json_extract_string(hit, '$.{field}')"
    return dec_text_sql(value) if numeric else value


def plays_sql(known_games: bool, with_pos: bool = False) -> str:
    """Typed plays of valid play landings (of known games only, or of all), in DuckDB JSON SQL."""
    known = ("SELECT landed.*, games.game_id FROM landed JOIN games ON landed.key = games.game_pk"
             if known_games else "SELECT landed.*, CAST(NULL AS BIGINT) AS game_id FROM landed")
    return f"""
WITH landed AS (
  SELECT DISTINCT key, sequence, payload FROM play_feed WHERE json_valid(payload)),
known AS ({known}),
plays AS (
  SELECT sequence, game_id, e.i AS pos, json_extract(payload, '$.allPlays[' || e.i || ']') AS p
  FROM known, LATERAL (SELECT unnest(range(CAST(COALESCE(json_array_length(payload, '$.allPlays'), 0)
                                                AS BIGINT))) AS i) e),
with_hit AS (
  SELECT *, (SELECT arg_min(json_extract(p, '$.playEvents[' || v.j || '].hitData'), v.j)
             FROM (SELECT unnest(range(CAST(COALESCE(json_array_length(p, '$.playEvents'), 0) AS BIGINT)))
                     AS j) v
             WHERE json_type(json_extract(p, '$.playEvents[' || v.j || '].hitData')) NOT IN ('NULL')
               AND NOT (json_type(json_extract(p, '$.playEvents[' || v.j || '].hitData')) = 'OBJECT'
                        AND len(json_keys(json_extract(p, '$.playEvents[' || v.j || '].hitData'))) = 0)
            ) AS hit
  FROM plays),
typed AS (
  SELECT sequence, game_id, pos,
         json_extract_string(p, '$.playId') AS play_id,
         {int_text_sql("json_extract_string(p, '$.about.inning')", "INTEGER")} AS inning,
         json_extract_string(p, '$.about.halfInning') AS half_inning,
         {int_text_sql("json_extract_string(p, '$.atBatIndex')", "INTEGER")} AS at_bat_index,
         CAST(NULL AS INTEGER) AS pitch_number,
         json_extract_string(p, '$.result.eventType') AS event_type,
         json_extract_string(p, '$.result.description') AS event_description,
         json_extract_string(p, '$.result.type') AS result_type,
         {int_text_sql("json_extract_string(p, '$.matchup.batter.id')")} AS batter_id,
         {int_text_sql("json_extract_string(p, '$.matchup.pitcher.id')")} AS pitcher_id,
         {_last_runner("1B")} AS runner_on_first_id,
         {_last_runner("2B")} AS runner_on_second_id,
         {_last_runner("3B")} AS runner_on_third_id,
         {int_text_sql("json_extract_string(p, '$.count.outs')", "INTEGER")} AS outs,
         {int_text_sql("json_extract_string(p, '$.count.balls')", "INTEGER")} AS balls,
         {int_text_sql("json_extract_string(p, '$.count.strikes')", "INTEGER")} AS strikes,
         json_extract_string(p, '$.pitchData.pitchType') AS pitch_type,
         {dec_text_sql("json_extract_string(p, '$.pitchData.startSpeed')")} AS pitch_speed,
         COALESCE({int_text_sql("json_extract_string(p, '$.result.runners[0].runs')", "INTEGER")}, 0) AS runs_scored,
         COALESCE({int_text_sql("json_extract_string(p, '$.result.rbi')", "INTEGER")}, 0) AS rbi,
         {_hit("launchSpeed")} AS launch_speed, {_hit("launchAngle")} AS launch_angle,
         {_hit("totalDistance")} AS total_distance, {_hit("trajectory", False)} AS trajectory,
         {_hit("hardness", False)} AS hardness, {_hit("location", False)} AS location,
         {_hit("coordinates.coordX")} AS coord_x, {_hit("coordinates.coordY")} AS coord_y,
         json_extract_string(p, '$.playEndTime') AS play_end_time
  FROM with_hit)
SELECT sequence, game_id, {"pos, " if with_pos else ""}play_id, inning, half_inning, at_bat_index, pitch_number, event_type,
       event_description, result_type, batter_id, pitcher_id, runner_on_first_id,
       runner_on_second_id, runner_on_third_id, outs, balls, strikes,
       CAST(balls AS VARCHAR) || '-' || CAST(strikes AS VARCHAR) AS count, pitch_type, pitch_speed,
       runs_scored, rbi, launch_speed, launch_angle, total_distance, trajectory, hardness, location,
       coord_x, coord_y, play_end_time
FROM typed
"""


INGEST_PLAYS_SQL = plays_sql(known_games=True)

PLAY_BASE_RUNNERS_SQL = f"""
SELECT sequence, at_bat_index, runner_on_first_id, runner_on_second_id, runner_on_third_id
FROM ({plays_sql(known_games=False)}) p
"""

PLAY_HIT_DATA_SQL = f"""
SELECT sequence, at_bat_index, launch_speed, launch_angle, total_distance, trajectory, hardness,
       location, coord_x, coord_y
FROM ({plays_sql(known_games=False)}) p
"""

def _quarantine_sql(feed: str) -> str:
    key = "CAST(season AS BIGINT)" if feed == "team_feed" else "key"
    field = {"play_feed": "allPlays", "person_feed": "people", "team_feed": "teams"}.get(feed)
    if feed == "schedule_feed":
        good = "json_type(payload) = 'ARRAY'"
    elif feed == "boxscore_feed":
        good = "json_type(payload) = 'OBJECT'"
    else:
        good = (f"json_type(payload) = 'OBJECT' "
                f"AND COALESCE(json_type(json_extract(payload, '$.{field}')), '') = 'ARRAY'")
    return f"""
SELECT DISTINCT '{feed}' AS feed, sequence, {key} AS key,
       CASE WHEN NOT json_valid(payload) THEN 'not_json' ELSE 'bad_shape' END AS reason
FROM {feed} WHERE NOT json_valid(payload) OR NOT ({good})"""


PAYLOAD_QUARANTINE_SQL = " UNION ALL ".join(_quarantine_sql(f) for f in FEEDS)

INGEST_TEAMS_SQL = """
WITH landed AS (
  SELECT DISTINCT sequence, payload FROM team_feed WHERE json_valid(payload)),
elements AS (
  SELECT sequence, e.i AS pos, json_extract(payload, '$.teams[' || e.i || ']') AS t
  FROM landed, LATERAL (SELECT unnest(range(CAST(json_array_length(payload, '$.teams') AS BIGINT))) AS i) e),
candidates AS (
  SELECT TRY_CAST(trim(json_extract_string(t, '$.id')) AS BIGINT) AS team_id, sequence, pos,
         json_extract_string(t, '$.name') AS team_name,
         COALESCE(json_extract_string(t, '$.abbreviation'), json_extract_string(t, '$.fileCode'), '')
           AS team_abbr,
         COALESCE(json_extract_string(t, '$.division.name'), '') AS division,
         COALESCE(json_extract_string(t, '$.league.name'), '') AS league
  FROM elements),
latest AS (
  SELECT * FROM candidates
  WHERE team_id IS NOT NULL AND team_name IS NOT NULL AND team_name <> ''
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY sequence DESC, pos DESC) = 1)
SELECT team_id, team_name, team_abbr, division, league FROM latest
UNION ALL
SELECT team_id, team_name, team_abbr, division, league FROM teams
WHERE team_id NOT IN (SELECT team_id FROM latest)
"""


def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feeds.ingest_teams(w.team_feed, w.teams)


def ingest_schedule(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_schedule(Warehouse(spark, root).schedule_feed)


def ingest_batting(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feeds.ingest_batting(w.boxscore_feed, w.games)


def ingest_pitching(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feeds.ingest_pitching(w.boxscore_feed, w.games)


def players_from_boxscores(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feeds.players_from_boxscores(w.boxscore_feed, w.games)


def ingest_people(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_people(Warehouse(spark, root).person_feed)


def ingest_plays(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feeds.ingest_plays(w.play_feed, w.games)


def play_base_runners(spark: SparkSession, root: str) -> DataFrame:
    return feeds.play_base_runners(Warehouse(spark, root).play_feed)


def play_hit_data(spark: SparkSession, root: str) -> DataFrame:
    return feeds.play_hit_data(Warehouse(spark, root).play_feed)


def starting_lineups(spark: SparkSession, root: str) -> DataFrame:
    return feeds.starting_lineups(Warehouse(spark, root).boxscore_feed)


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return feeds.payload_quarantine({name: w.table(name) for name in FEEDS})


MAP_PERSON_IDS_SQL = f"""
WITH landed AS (SELECT DISTINCT payload FROM boxscore_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
entries AS (
  SELECT unnest([json_extract(payload, '$.awayBatters[*]'), json_extract(payload, '$.awayPitchers[*]'),
                 json_extract(payload, '$.homeBatters[*]'), json_extract(payload, '$.homePitchers[*]')]) AS list
  FROM landed),
people AS (SELECT unnest(list) AS x FROM entries),
seen AS (
  SELECT DISTINCT {int_text_sql("json_extract_string(x, '$.personId')")} AS person_id,
         json_extract_string(x, '$.name') AS name, json_extract_string(x, '$.position') AS position
  FROM people),
persons AS (SELECT person_id, name, list(position) AS positions FROM seen WHERE person_id <> 0 AND name <> '' GROUP BY ALL),
candidates AS (
  SELECT s.person_id, s.name, list(p.player_id) FILTER (p.player_id IS NOT NULL) AS ids,
         list(p.player_id) FILTER (p.position <> '' AND list_contains(s.positions, p.position)) AS at_position
  FROM persons s LEFT JOIN players p ON lower(p.full_name) = lower(s.name) GROUP BY ALL)
SELECT person_id, name, CASE WHEN len(ids) = 1 THEN ids[1] WHEN len(at_position) = 1 THEN at_position[1] END AS player_id,
       CASE WHEN ids IS NULL THEN 'none' WHEN len(ids) = 1 THEN 'name' WHEN len(at_position) = 1 THEN 'name and position'
            ELSE 'ambiguous' END AS match
FROM candidates
"""


def map_person_ids(spark: SparkSession, root: str) -> DataFrame:
    """Find the stored player behind every person in landed box scores, for feeds with ids of their own."""
    w = Warehouse(spark, root)
    return players.map_person_ids(feeds.landed_persons(w.boxscore_feed), w.players)
