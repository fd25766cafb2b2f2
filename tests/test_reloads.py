"""Rows left under old game ids are moved or removed once (all games and players are made up)."""

from __future__ import annotations

import os

from support import copy_warehouse, data_root, table_rows
from diamondlake.operators import reloads
from diamondlake.plans.maintenance import repair_reloaded_games


def test_games_match_by_equal_sets_only(spark):
    sets = {1: (5, 6, 7), 2: (5, 6), 3: (8, 9), 4: (8, 9),  # stored
            11: (7, 6, 5, 5), 12: (5, 6, 7, 8), 13: (8, 9), 14: (6, 5), 15: (5, 6)}  # old ids
    batting = spark.createDataFrame([(g, 2025, p) for g, ps in sets.items() for p in ps] + [(16, 2024, 5), (16, 2024, 6)],
                                    "game_id long, season int, player_id long")
    games = spark.createDataFrame([(g,) for g in (1, 2, 3, 4, 99)], "game_id long")
    found = reloads.reloaded_games(batting, games)
    assert dict(found.collect()) == {11: 1, 12: None, 13: None, 14: 2, 15: 2, 16: None}
    rows = spark.createDataFrame([(g, n) for g, n in ((11, "a"), (14, "b"), (15, "c"), (13, "d"), (4, "e"))], "game_id long, v string")
    assert sorted(map(tuple, reloads.move_reloaded(rows, found).collect())) == [(1, "a"), (2, "b"), (4, "e"), (13, "d")]
    held = rows.union(spark.createDataFrame([(2, "f")], rows.schema))
    assert sorted(map(tuple, reloads.move_reloaded(held, found).collect())) == [(1, "a"), (2, "f"), (4, "e"), (13, "d")]
    assert sorted(r.v for r in reloads.without_reloaded(rows, found).collect()) == ["d", "e"]


def test_second_repair_finds_only_games_without_a_newer_copy(spark):
    root = copy_warehouse(spark, os.path.join(data_root(), "odd"))
    first = repair_reloaded_games(spark, root, target=root).collect()
    assert any(r.current_game_id for r in first)
    tables = ("box_scores_batting", "box_scores_pitching", "play_by_play")
    after = {name: table_rows(spark, root, name) for name in tables}
    assert not {r.old_game_id for r in first if r.current_game_id} & {r[0] for rows in after.values() for r in rows}
    again = repair_reloaded_games(spark, root, target=root).collect()
    assert sorted(r.old_game_id for r in again) == sorted(r.old_game_id for r in first if r.current_game_id is None)
    assert {r.current_game_id for r in again} <= {None}
    assert {name: table_rows(spark, root, name) for name in tables} == after
