"""Readers for landed text files.

Landed files arrive as rows of ``landed_lines`` (file name, 1-based line
number, raw line). Each reader selects its files by name suffix, splits the
lines and types the fields, skipping or nulling malformed values instead of
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.text import DECIMAL_TEXT, int_or_null, strip_ws

BATTED_BALLS_SUFFIX = "_batted_balls_with_type.csv"
MISSING_COORDS_SUFFIX = "missing_batted_ball_coords.csv"
BACKFILL_LISTS = {"missing_boxscore_game_ids.txt": "boxscore",
                  "missing_playbyplay_game_ids.txt": "playbyplay"}


def _fields(line_col: str = "line"):
    return F.split(F.col(line_col), r"\|", -1)


def read_batted_balls(lines: DataFrame) -> DataFrame:
    """Pipe-delimited x, y, event lines; short lines and non-numeric coordinates are skipped."""
    f = (lines.filter(F.col("file_name").endswith(BATTED_BALLS_SUFFIX))
         .select("file_name", "line_no", _fields().alias("f")))
    x, y = strip_ws(F.col("f")[0]), strip_ws(F.col("f")[1])
    ok = (F.size("f") >= 3) & x.rlike(DECIMAL_TEXT) & y.rlike(DECIMAL_TEXT)
    return f.filter(ok).select(
        "file_name", "line_no", x.cast("double").alias("coord_x"), y.cast("double").alias("coord_y"),
        strip_ws(F.col("f")[2]).alias("event_type"))


def read_missing_coords(lines: DataFrame) -> DataFrame:
    """The six-field list of plays lacking coordinates; bad numbers become NULL."""
    f = (lines.filter(F.col("file_name").endswith(MISSING_COORDS_SUFFIX) & (F.col("line") != ""))
         .select("file_name", "line_no", _fields().alias("f")))
    at = lambda i: F.try_element_at(F.col("f"), F.lit(i))
    return f.select(
        "file_name", "line_no",
        int_or_null(at(1), "long").alias("game_id"),
        int_or_null(at(2), "int").alias("at_bat_index"),
        at(3).alias("event_type"),
        int_or_null(at(4), "long").alias("batter_id"),
        int_or_null(at(5), "long").alias("pitcher_id"),
        at(6).alias("event_description"))


def read_backfill_ids(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Game ids listed for reloading, with the list they came from and the game's season."""
    which = None
    for suffix, name in BACKFILL_LISTS.items():
        cond = F.col("file_name").endswith(suffix)
        which = F.when(cond, name) if which is None else which.when(cond, name)
    t = strip_ws(F.col("line"))
    ids = (lines.select("file_name", "line_no", which.alias("list"), t.alias("t"))
           .filter(F.col("list").isNotNull() & F.col("t").rlike("^[0-9]+$"))
           .select("file_name", "line_no", "list", F.col("t").try_cast("long").alias("game_id"))
           .filter(F.col("game_id").isNotNull()))
    return ids.join(games.select("game_id", "season"), "game_id").select(
        "file_name", "line_no", "list", "game_id", "season")
