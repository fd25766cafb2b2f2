"""Saving jobs on a private copy of the odd tables: reruns change nothing, shapes hold."""

from __future__ import annotations

import os
import pytest
from pyspark.sql import functions as F

from support import copy_warehouse, data_root, table_rows
from diamondlake.plans import maintenance as P
from diamondlake.sources.tables import Warehouse, table_path, table_schema
from diamondlake.sources.writer import is_season_partitioned


@pytest.fixture(scope="module")
def copy(spark):
    return copy_warehouse(spark, os.path.join(data_root(), "odd"))


def _state(spark, root, name):
    return table_rows(spark, root, name)


def test_merges_rerun_change_nothing_and_keep_shape(spark, copy):
    P.apply_upsert_games(spark, copy)
    P.apply_upsert_box_scores(spark, copy)
    first = {n: _state(spark, copy, n) for n in ("games", "box_scores_batting", "box_scores_pitching")}
    for name in first:
        assert is_season_partitioned(spark, table_path(copy, name))
        got = Warehouse(spark, copy).table(name).schema
        assert [f.name for f in got.fields if f.name != "season"] == \
            [f.name for f in table_schema(name).fields if f.name != "season"]
    P.apply_upsert_games(spark, copy)
    P.apply_upsert_box_scores(spark, copy)
    for name, rows in first.items():
        assert _state(spark, copy, name) == rows


def test_written_files_are_sorted_by_game(spark, copy):
    import glob

    import pyarrow.parquet as pq

    P.apply_upsert_box_scores(spark, copy)
    files = glob.glob(os.path.join(table_path(copy, "box_scores_batting"), "season=*", "*.parquet"))
    assert files
    for f in files:
        ids = pq.read_table(f, columns=["game_id"]).column("game_id").to_pylist()
        assert ids == sorted(ids)


def test_inserts_and_appends_add_nothing_twice(spark, copy):
    P.apply_insert_players(spark, copy)
    P.apply_backfill_players(spark, copy)
    P.apply_append_plays(spark, copy)
    players, plays = _state(spark, copy, "players"), _state(spark, copy, "play_by_play")
    assert len({r[0] for r in players}) == len(players)
    again = {r.item: r.row_count for r in P.apply_insert_players(spark, copy).collect()}
    assert again == {"players": 0}
    again = {r.item: r.row_count for r in P.apply_append_plays(spark, copy).collect()}
    assert again["play_by_play"] == 0
    assert _state(spark, copy, "players") == players and _state(spark, copy, "play_by_play") == plays


def test_repairs_and_dedupe(spark, copy):
    P.apply_lineup_repair(spark, copy)
    batting = _state(spark, copy, "box_scores_batting")
    P.apply_lineup_repair(spark, copy)
    assert _state(spark, copy, "box_scores_batting") == batting
    P.apply_dedupe_stored_plays(spark, copy)
    plays = Warehouse(spark, copy).play_by_play
    keyed = plays.filter(F.col("at_bat_index").isNotNull())
    assert keyed.count() == keyed.select("game_id", "at_bat_index").distinct().count()
    before = plays.count()
    P.apply_patch_coordinates(spark, copy)
    assert Warehouse(spark, copy).play_by_play.count() == before


def test_quarantine_side_tables(spark, copy):
    P.apply_payload_quarantine(spark, copy)
    q = spark.read.parquet(table_path(copy, P.LANDING_QUARANTINE))
    assert q.count() > 0 and set(q.columns) == {"feed", "sequence", "key", "reason"}
    P.apply_conform_batting_rows(spark, copy)
