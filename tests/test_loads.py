"""Loads on a private copy of the odd tables: a repeated load changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from support import copy_warehouse, data_root, rows_of, table_rows
from diamondlake.operators import maintenance as M
from diamondlake.plans import loads
from diamondlake.sources import feeds
from diamondlake.sources.tables import Warehouse

TABLES = ("teams", "games", "players", "box_scores_batting", "box_scores_pitching", "play_by_play")


@pytest.fixture(scope="module")
def copy(spark):
    return copy_warehouse(spark, os.path.join(data_root(), "odd"))


def _snapshot(spark, root):
    return {name: table_rows(spark, root, name) for name in TABLES}


def test_range_load_merges_schedule_and_repeats_cleanly(spark, copy):
    src = Warehouse(spark, os.path.join(data_root(), "odd"))
    start, end = "2025-04-01", "2025-10-31"
    loads.load_date_range(spark, copy, start, end, target=copy)
    sched = feeds.ingest_schedule(src.schedule_feed).filter(F.col("game_date").between(start, end))
    want = M.upsert_games(src.games.drop("created_at"), sched)
    assert rows_of(Warehouse(spark, copy).games.select(*want.columns)) == rows_of(want)
    first = _snapshot(spark, copy)
    loads.load_date_range(spark, copy, start, end, target=copy)
    assert _snapshot(spark, copy) == first


def test_season_load_and_backfill_repeat_cleanly(spark, copy):
    first_report = {r.item: r.row_count for r in loads.load_seasons(spark, copy, (2024, 2025, 2026),
                                                                    target=copy).collect()}
    first = _snapshot(spark, copy)
    report = {r.item: r.row_count for r in loads.load_seasons(spark, copy, (2024, 2025, 2026),
                                                              target=copy).collect()}
    # Games whose landings give no lines stay on the worklist; nothing else is loaded again.
    assert report["games_loaded"] < first_report["games_loaded"]
    assert _snapshot(spark, copy) == first
    loads.backfill_games(spark, copy, target=copy)
    once = _snapshot(spark, copy)
    loads.backfill_games(spark, copy, target=copy)
    assert _snapshot(spark, copy) == once


def test_trial_load_leaves_source_unchanged(spark):
    src = os.path.join(data_root(), "odd")
    before = _snapshot(spark, src)
    report = {r.item for r in loads.load_seasons(spark, src, (2025,)).collect()}
    assert {"games", "box_scores_batting", "play_by_play"} <= report
    assert _snapshot(spark, src) == before
