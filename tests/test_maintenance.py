"""Merges and repairs: rerunning changes nothing, and repairs match a brute-force version."""

from __future__ import annotations

import json
import os

import pytest

from support import data_root, rows_of
from diamondlake.operators import maintenance as M
from diamondlake.sources import feeds
from diamondlake.sources.tables import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, os.path.join(data_root(), "odd"))


def _latest_lineups_py(wh):
    """game_pk -> list of (side, slot, player_id) from the latest parseable landing with gameId."""
    best = {}
    for r in wh.boxscore_feed.select("sequence", "payload").collect():
        try:
            p = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(p, dict) or p.get("gameId") is None:
            continue
        pk = int(p["gameId"])
        if pk not in best or r.sequence > best[pk][0]:
            best[pk] = (r.sequence, p)
    out = {}
    for pk, (_, p) in best.items():
        starters = []
        for side in ("away", "home"):
            players = ((p.get(side) or {}).get("players") or {})
            for k, v in players.items():
                order = None if v is None else v.get("battingOrder")
                if order is not None and str(order) in {str(100 * i) for i in range(1, 10)} \
                        and k.startswith("ID") and k[2:].isdigit():
                    starters.append((side, int(str(order)) // 100, int(k[2:])))
        out[pk] = starters
    return out


def _pk_of(wh):
    return {r.game_id: r.game_pk for r in wh.games.select("game_id", "game_pk").collect()}


def test_backfill_and_mark_match_brute_force(spark, wh):
    lineups, pk_of = _latest_lineups_py(wh), _pk_of(wh)
    lines = wh.box_scores_batting.select("game_id", "player_id", "batting_order").collect()
    back, final = {}, {}
    for r in lines:
        bo = r.batting_order
        if bo is None and pk_of.get(r.game_id) in lineups:
            slots = [s for _, s, pid in lineups[pk_of[r.game_id]] if pid == r.player_id]
            bo = min(slots) if slots else None
        back[(r.game_id, r.player_id)] = bo
    still_null = {g for (g, _), bo in back.items() if bo is None}
    for key, bo in back.items():
        g = key[0]
        if bo is None and g in still_null and pk_of.get(g) in lineups and not lineups[pk_of[g]]:
            bo = 0
        final[key] = bo
    got_back = {(r.game_id, r.player_id): r.batting_order for r in
                M.backfill_batting_order(wh.box_scores_batting, wh.games, wh.boxscore_feed).collect()}
    got_final = {(r.game_id, r.player_id): r.batting_order for r in
                 M.lineup_repair(wh.box_scores_batting, wh.games, wh.boxscore_feed).collect()}
    assert got_back == back
    assert got_final == final


def test_fill_batting_order_matches_brute_force(spark, wh):
    lineups, pk_of = _latest_lineups_py(wh), _pk_of(wh)
    lines = wh.box_scores_batting.select("game_id", "player_id", "batting_order", "line_no").collect()
    by_game = {}
    for r in lines:
        by_game.setdefault(r.game_id, []).append(r)
    want = {}
    for g, rows in by_game.items():
        lineup = sorted(lineups.get(pk_of.get(g), []), key=lambda t: (t[0] != "away", t[1], t[2]))
        fill = (any(r.batting_order is None for r in rows) and lineup and len(rows) >= 18)
        for i, r in enumerate(sorted(rows, key=lambda r: (r.line_no, r.player_id))):
            bo = r.batting_order
            if fill and i < 18 and i < len(lineup):
                bo = lineup[i][1]
            want[(g, r.player_id)] = bo
    got = {(r.game_id, r.player_id): r.batting_order for r in
           M.fill_batting_order(wh.box_scores_batting, wh.games, wh.boxscore_feed).collect()}
    assert got == want


def test_positional_backfill_matches_brute_force(spark, wh):
    lineups, pk_of = _latest_lineups_py(wh), _pk_of(wh)
    lines = wh.box_scores_batting.select("game_id", "player_id", "batting_order").collect()
    by_game = {}
    for r in lines:
        by_game.setdefault(r.game_id, []).append(r)
    want = {}
    for g, rows in by_game.items():
        lineup = sorted(lineups.get(pk_of.get(g), []), key=lambda t: (t[0] != "away", t[1], t[2]))
        fill = any(r.batting_order is None for r in rows) and lineup
        for i, r in enumerate(sorted(rows, key=lambda r: r.player_id)):
            want[(g, r.player_id)] = lineup[i][1] if fill and i < len(lineup) else r.batting_order
    got = {(r.game_id, r.player_id): r.batting_order for r in
           M.backfill_batting_order(wh.box_scores_batting, wh.games, wh.boxscore_feed,
                                    match="position").collect()}
    assert got == want


def test_lineup_repair_is_idempotent(spark, wh):
    once = M.lineup_repair(wh.box_scores_batting, wh.games, wh.boxscore_feed)
    twice = M.lineup_repair(once, wh.games, wh.boxscore_feed)
    assert rows_of(once) == rows_of(twice)


def test_upserts_rerun_change_nothing(spark, wh):
    sched = feeds.ingest_schedule(wh.schedule_feed)
    g1 = M.upsert_games(wh.games.drop("created_at"), sched)
    assert rows_of(M.upsert_games(g1, sched)) == rows_of(g1)
    assert g1.select("game_id").distinct().count() == g1.count()

    parsed = feeds.ingest_batting(wh.boxscore_feed, wh.games)
    b1 = M.upsert_batting_lines(wh.box_scores_batting, parsed, wh.games)
    assert rows_of(M.upsert_batting_lines(b1, parsed, wh.games)) == rows_of(b1)
    assert b1.select("game_id", "player_id").distinct().count() == b1.count()

    pp = feeds.ingest_pitching(wh.boxscore_feed, wh.games)
    p1 = M.upsert_pitching_lines(wh.box_scores_pitching, pp, wh.games)
    assert rows_of(M.upsert_pitching_lines(p1, pp, wh.games)) == rows_of(p1)


def test_latest_landing_wins_per_line(spark, wh):
    parsed = feeds.ingest_batting(wh.boxscore_feed, wh.games)
    merged = {(r.game_id, r.player_id): r for r in
              M.upsert_batting_lines(wh.box_scores_batting, parsed, wh.games).collect()}
    latest = {}
    for r in parsed.collect():
        k = (r.game_id, r.player_id)
        if k not in latest or (r.sequence, r.line_no) > (latest[k].sequence, latest[k].line_no):
            latest[k] = r
    for k, r in latest.items():
        m = merged[k]
        assert (m.at_bats, m.hits, m.team_id, m.line_no, m.batting_order) == (r.at_bats, r.hits, r.team_id,
                                                                             r.line_no, None)


def test_append_and_dedupe_plays(spark, wh):
    parsed = feeds.known_plays(wh.play_feed, wh.games)
    once = M.append_plays(wh.play_by_play, parsed, wh.games)
    again = M.append_plays(once, parsed, wh.games)
    assert again.count() == once.count()
    stored_keys = {(r.game_id, r.at_bat_index) for r in wh.play_by_play.select("game_id", "at_bat_index").collect()}
    new = once.count() - wh.play_by_play.count()
    parsed_keys = {(r.game_id, r.at_bat_index) for r in parsed.select("game_id", "at_bat_index").collect()}
    assert new == len(parsed_keys - stored_keys)

    d1 = M.dedupe_stored_plays(wh.play_by_play)
    keyed = d1.filter("at_bat_index IS NOT NULL")
    assert keyed.select("game_id", "at_bat_index").distinct().count() == keyed.count()
    assert d1.filter("at_bat_index IS NULL").count() == wh.play_by_play.filter("at_bat_index IS NULL").count()


def test_patch_coordinates_changes_only_listed(spark, wh):
    from diamondlake.sources import files

    worklist = files.read_missing_coords(wh.landed_lines)
    listed = {(r.game_id, r.at_bat_index) for r in worklist.collect()}
    out = M.patch_coordinates(wh.play_by_play, worklist, wh.games, wh.play_feed)
    assert out.count() == wh.play_by_play.count()
    before = rows_of(wh.play_by_play.select("game_id", "at_bat_index", "play_id", "coord_x", "coord_y")
                     .filter("coord_x IS NOT NULL OR coord_y IS NOT NULL OR at_bat_index IS NULL"))
    after_unlisted = [r for r in rows_of(out.select("game_id", "at_bat_index", "play_id", "coord_x", "coord_y"))
                      if (r[0], r[1]) not in listed]
    before_unlisted = [r for r in rows_of(wh.play_by_play.select("game_id", "at_bat_index", "play_id",
                                                                  "coord_x", "coord_y"))
                       if (r[0], r[1]) not in listed]
    assert after_unlisted == before_unlisted
    assert before is not None


def test_insert_players_never_changes_stored(spark, wh):
    cand = feeds.players_from_boxscores(wh.boxscore_feed, wh.games)
    out = M.insert_players_if_absent(wh.players.drop("created_at"), cand)
    stored = rows_of(wh.players.drop("created_at"))
    got = {r[0]: r for r in rows_of(out)}
    for r in stored:
        assert got[r[0]] == r
    assert out.select("player_id").distinct().count() == out.count()
