"""Missing references, persons of other sources, and season refreshes (all names are made up)."""

from __future__ import annotations

import os

from support import copy_warehouse, data_root, rows_of, table_rows
from diamondlake.operators.players import map_person_ids
from diamondlake.operators.quality import audit_references
from diamondlake.plans.loads import refresh_ninth_hitters


def test_persons_match_by_name_then_position(spark):
    stored = [(1, "Ann Lee", "P"), (2, "Bo Ray", "C"), (3, "BO RAY", "SS"), (4, "Cy Fox", "P"), (5, "cy fox", "P"),
              (6, "Di Orr", ""), (7, "Di Orr", ""), (8, None, "P")]
    seen = [(901, "ANN LEE", "C"), (902, "Bo Ray", "SS"), (902, "Bo Ray", ""), (903, "Bo Ray", "C"), (903, "Bo Ray", "SS"),
            (904, "Cy Fox", "P"), (905, "Di Orr", ""), (906, "Ann Lee ", "P"), (902, "Bo Ray", "SS"), (907, "Bo Ray", "1B")]
    found = map_person_ids(spark.createDataFrame(seen, "person_id long, name string, position string"),
                           spark.createDataFrame(stored, "player_id long, full_name string, position string"))
    assert sorted(map(tuple, found.collect())) == [
        (901, "ANN LEE", 1, "name"), (902, "Bo Ray", 3, "name and position"), (903, "Bo Ray", None, "ambiguous"),
        (904, "Cy Fox", None, "ambiguous"), (905, "Di Orr", None, "ambiguous"), (906, "Ann Lee ", None, "none"),
        (907, "Bo Ray", None, "ambiguous")]


def test_missing_ids_count_every_row_but_never_null(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} long" for c in columns.split()))

    tables = {"teams": table("team_id", (1,)), "players": table("player_id current_team_id", (5, None), (6, 1)),
              "games": table("game_id home_team_id away_team_id", (10, 1, 0), (11, 0, 0)),
              "box_scores_batting": table("game_id player_id team_id", (10, 5, 1), (12, 5, 1), (12, 5, 1), (None, None, None)),
              "box_scores_pitching": table("game_id player_id team_id", (10, 7, 1)),
              "play_by_play": table("game_id batter_id pitcher_id", (11, 7, 7))}
    assert sorted(map(tuple, audit_references(tables).collect())) == [
        ("box_scores_batting", "game_id", 12, 2), ("box_scores_pitching", "player_id", 7, 1),
        ("games", "away_team_id", 0, 2), ("games", "home_team_id", 0, 1),
        ("play_by_play", "batter_id", 7, 1), ("play_by_play", "pitcher_id", 7, 1)]
    whole = tables | {"games": table("game_id home_team_id away_team_id", (10, 1, 1), (11, 1, 1), (12, 1, 1)),
                      "players": table("player_id current_team_id", (5, None), (7, None))}
    assert audit_references(whole).count() == 0


def test_second_refresh_changes_nothing(spark):
    root = copy_warehouse(spark, os.path.join(data_root(), "sf0.01"))
    apart = rows_of(refresh_ninth_hitters(spark, root))
    first = rows_of(refresh_ninth_hitters(spark, root, target=root))
    tables = {name: table_rows(spark, root, name) for name in ("games", "box_scores_batting")}
    quarantined = spark.read.parquet(f"{root}/landing_quarantine.parquet").count()
    assert quarantined > 0
    assert rows_of(refresh_ninth_hitters(spark, root, target=root)) == first == apart
    assert {name: table_rows(spark, root, name) for name in tables} == tables
    assert spark.read.parquet(f"{root}/landing_quarantine.parquet").count() == quarantined
