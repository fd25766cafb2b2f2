"""Stored warehouse tables: names, declared schemas and readers.

A warehouse is a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``). The declared schemas are used to create missing
tables and to fit appended rows to a table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared columns of the six warehouse tables, in stored order.
TABLE_DDL = {
    "teams": "team_id BIGINT, team_name STRING, team_abbr STRING, division STRING, "
             "league STRING, created_at TIMESTAMP",
    "players": "player_id BIGINT, full_name STRING, first_name STRING, last_name STRING, "
               "position STRING, bat_side STRING, pitch_hand STRING, current_team_id BIGINT, "
               "created_at TIMESTAMP",
    "games": "game_id BIGINT, game_pk BIGINT, game_date DATE, game_datetime TIMESTAMP, "
             "season INT, game_type STRING, status STRING, home_team_id BIGINT, "
             "away_team_id BIGINT, home_score INT, away_score INT, venue_name STRING, "
             "venue_id BIGINT, weather_condition STRING, weather_temp INT, wind STRING, "
             "attendance INT, game_duration_minutes INT, created_at TIMESTAMP",
    "box_scores_batting": "game_id BIGINT, player_id BIGINT, team_id BIGINT, batting_order INT, "
                          "position STRING, at_bats INT, runs INT, hits INT, doubles INT, "
                          "triples INT, home_runs INT, rbi INT, walks INT, strikeouts INT, "
                          "stolen_bases INT, caught_stealing INT, hit_by_pitch INT, "
                          "sacrifice_hits INT, sacrifice_flies INT, left_on_base INT, "
                          "batting_avg DOUBLE, obp DOUBLE, slg DOUBLE, ops DOUBLE, season INT, "
                          "line_no INT, created_at TIMESTAMP",
    "box_scores_pitching": "game_id BIGINT, player_id BIGINT, team_id BIGINT, "
                           "innings_pitched DOUBLE, hits_allowed INT, runs_allowed INT, "
                           "earned_runs INT, walks INT, strikeouts INT, home_runs_allowed INT, "
                           "hit_batsmen INT, pitches_thrown INT, strikes INT, balls INT, "
                           "win BOOLEAN, loss BOOLEAN, save BOOLEAN, hold BOOLEAN, "
                           "blown_save BOOLEAN, era DOUBLE, whip DOUBLE, season INT, "
                           "line_no INT, created_at TIMESTAMP",
    "play_by_play": "game_id BIGINT, play_id STRING, inning INT, half_inning STRING, "
                    "at_bat_index INT, pitch_number INT, event_type STRING, "
                    "event_description STRING, result_type STRING, batter_id BIGINT, "
                    "pitcher_id BIGINT, runner_on_first_id BIGINT, runner_on_second_id BIGINT, "
                    "runner_on_third_id BIGINT, outs INT, balls INT, strikes INT, count STRING, "
                    "pitch_type STRING, pitch_speed DOUBLE, runs_scored INT, rbi INT, "
                    "launch_speed DOUBLE, launch_angle DOUBLE, total_distance DOUBLE, "
                    "trajectory STRING, hardness STRING, location STRING, coord_x DOUBLE, "
                    "coord_y DOUBLE, season INT, play_end_time STRING, created_at TIMESTAMP",
}

WAREHOUSE_TABLES = tuple(TABLE_DDL)

# Landing tables hold raw feed payloads exactly as received.
LANDING_DDL = {
    "team_feed": "season INT, sequence BIGINT, fetched_at TIMESTAMP, payload STRING",
    "schedule_feed": "key BIGINT, sequence BIGINT, fetched_at TIMESTAMP, payload STRING",
    "boxscore_feed": "key BIGINT, sequence BIGINT, fetched_at TIMESTAMP, payload STRING",
    "play_feed": "key BIGINT, sequence BIGINT, fetched_at TIMESTAMP, payload STRING",
    "person_feed": "key BIGINT, sequence BIGINT, fetched_at TIMESTAMP, payload STRING",
    "landed_lines": "file_name STRING, line_no INT, line STRING",
}


def table_schema(name: str) -> StructType:
    ddl = TABLE_DDL.get(name) or LANDING_DDL[name]
    return StructType.fromDDL(ddl)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder."""
    return spark.read.parquet(table_path(root, name))


class Warehouse:
    """Lazy accessor for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL or name in LANDING_DDL:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
