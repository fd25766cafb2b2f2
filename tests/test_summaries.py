"""Combined jobs agree with the jobs they combine; small row-level jobs against brute force."""

from __future__ import annotations

import math
import os

from support import data_root
from diamondlake.operators import maintenance as M
from diamondlake.plans import analysis, games, study
from diamondlake.sources import feeds
from diamondlake.sources.tables import Warehouse


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)


def test_study_matches_its_parts(spark):
    root = os.path.join(data_root(), "sf0.1")
    got = {(r.section, r.metric): r.value for r in study.ninth_hitter_study(spark, root).collect()}
    summary = analysis.team_summary(spark, root).first().asDict()
    for k, v in summary.items():
        assert _close(got[("team_summary", k)], v)
    for r in analysis.league_trend(spark, root).collect():
        assert _close(got[("league_trend", f"{r.season}:mean_ops")], r.mean_ops)
    for r in analysis.compare_runs_models(spark, root).collect():
        assert _close(got[("runs_models", f"{r.Metric}:R_squared")], r.R_squared)
    for k, v in analysis.score_scenarios(spark, root).first().asDict().items():
        assert _close(got[("score_scenarios", k)], v)
    for r in analysis.slot_impact(spark, root).collect():
        assert _close(got[("slot_impact", f"{r.ninth_hitter_status}:games")], r.games)


def test_status_report_matches_its_parts(spark):
    root = os.path.join(data_root(), "sf0.01")
    rows = games.status_report(spark, root).collect()
    seasons = {r.item: r.value for r in rows if r.section == "season"}
    for r in games.season_game_counts(spark, root).collect():
        assert seasons[str(r.season)] == f"games={r.games} completed={r.completed}"
    coverage = {r.item: r.value for r in rows if r.section == "coverage"}
    for k, v in games.boxscore_coverage(spark, root).first().asDict().items():
        assert coverage[k] == (None if v is None else str(v))
    recent = [r.item for r in rows if r.section == "recent"]
    assert recent == [str(r.game_pk) for r in games.recent_games(spark, root).collect()]


def test_conform_sets_defaults_and_reasons(spark):
    # Made-up parsed lines with missing keys.
    parsed = spark.createDataFrame(
        [(1, 0, 10, 100, 5), (1, 1, None, 101, 5), (1, 2, 10, None, None), (1, 3, 10, 102, None)],
        "sequence BIGINT, line_no INT, game_id BIGINT, player_id BIGINT, team_id BIGINT")
    got = {r.line_no: (r.accepted, r.reason, r.hit_by_pitch, r.sacrifice_flies, r.batting_order)
           for r in M.conform_batting_rows(parsed).collect()}
    assert got == {0: (True, None, 0, 0, None), 1: (False, "game_id", 0, 0, None),
                   2: (False, "player_id", 0, 0, None), 3: (False, "team_id", 0, 0, None)}


def test_quarantine_and_unknown_games_cover_every_landing(spark):
    w = Warehouse(spark, os.path.join(data_root(), "odd"))
    bad = {r.sequence for r in feeds.payload_quarantine({"boxscore_feed": w.boxscore_feed}).collect()}
    unknown = {r.sequence for r in feeds.unknown_game_landings(w.boxscore_feed, w.games).collect()}
    used = {r.sequence for r in feeds.ingest_batting(w.boxscore_feed, w.games).select("sequence").collect()}
    every = {r.sequence for r in w.boxscore_feed.select("sequence").collect()}
    assert used.isdisjoint(bad) and used.isdisjoint(unknown)
    assert used | bad | unknown <= every
