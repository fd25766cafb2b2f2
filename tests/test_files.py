"""Landed-file readers on small hand-built lines, malformed ones included."""

from __future__ import annotations

from diamondlake.sources import files

BALLS = "drop_1/ann_doe_1_batted_balls_with_type.csv"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_read_batted_balls_skips_malformed(spark):
    rows = [(BALLS, 1, "130.5|150.25|single"), (BALLS, 2, "  -3|4.5 | home_run  "),
            (BALLS, 3, "12|34"), (BALLS, 4, "abc|1|double"), (BALLS, 5, "1.|2|out"),
            (BALLS, 6, "1|2|field_out|extra"), (BALLS, 7, ""), ("other.csv", 1, "1|2|single")]
    got = {r.line_no: (r.coord_x, r.coord_y, r.event_type)
           for r in files.read_batted_balls(_lines(spark, rows)).collect()}
    assert got == {1: (130.5, 150.25, "single"), 2: (-3.0, 4.5, "home_run"), 6: (1.0, 2.0, "field_out")}


def test_read_missing_coords_types_fields(spark):
    f = "drop_1/missing_batted_ball_coords.csv"
    rows = [(f, 1, "10|3|single|7|8|Lines a single,  to left.  "), (f, 2, ""),
            (f, 3, "x|4.5|out|9"), (f, 4, "10|3|single|7|8|Lines a single,  to left.  ")]
    got = sorted(tuple(r) for r in files.read_missing_coords(_lines(spark, rows)).collect())
    assert got == [
        (f, 1, 10, 3, "single", 7, 8, "Lines a single,  to left.  "),
        (f, 3, None, None, "out", 9, None, None),
        (f, 4, 10, 3, "single", 7, 8, "Lines a single,  to left.  "),
    ]


def test_read_backfill_ids(spark):
    box, pbp = "d/missing_boxscore_game_ids.txt", "d/missing_playbyplay_game_ids.txt"
    rows = [(box, 1, " 5\r"), (box, 2, "# comment"), (box, 3, ""), (box, 4, "6"), (box, 5, "5"),
            (pbp, 1, "\t7 "), (pbp, 2, "99"), (pbp, 3, "7x")]
    games = spark.createDataFrame([(5, 2024), (6, 2025), (7, 2026)], "game_id long, season int")
    got = sorted(tuple(r) for r in files.read_backfill_ids(_lines(spark, rows), games).collect())
    assert got == [(box, 1, "boxscore", 5, 2024), (box, 4, "boxscore", 6, 2025),
                   (box, 5, "boxscore", 5, 2024), (pbp, 1, "playbyplay", 7, 2026)]
