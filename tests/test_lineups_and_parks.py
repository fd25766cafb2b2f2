"""Expected runs of lineups and park-adjusted batting, checked on made-up leagues and by stepping through innings."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from diamondlake.operators import batting_order, parks

LINE = "game_id long, player_id long, team_id long, batting_order int, at_bats int, hits int, doubles int, triples int, " \
       "home_runs int, walks int, hit_by_pitch int, sacrifice_flies int, runs int, season int"


def _steps(lineup, batters=2000):
    """Runs in nine innings, following every possible state batter by batter.

    ``lineup`` has (walk, single, double, triple, home run, out) for each hitter in batting order.
    """
    runs, states = 0.0, {(0, 0, ()): 1.0}  # inning, outs, occupied bases
    for turn in range(batters):
        chances, after = lineup[turn % 9], defaultdict(float)
        for (inning, outs, on), p in states.items():
            if p < 1e-15:
                continue
            for event, chance in enumerate(chances):
                if event == 5:
                    new = (inning, outs + 1, on) if outs < 2 else (inning + 1, 0, ())
                    scored = 0
                elif event == 0:
                    free = next(b for b in (1, 2, 3, 4) if b not in on)
                    scored, new = int(free == 4), (inning, outs, tuple(sorted({*on, min(free, 3)})))
                else:
                    moved = [b + event for b in on] + [event]
                    scored, new = sum(b > 3 for b in moved), (inning, outs, tuple(sorted(b for b in moved if b < 4)))
                runs += p * chance * scored
                if new[0] < 9:
                    after[new] += p * chance
        states = after
    assert sum(states.values()) < 1e-9
    return runs


def _line(slot, ab, h, d2, d3, hr, bb, hbp=0, sf=0, game=1, team=1):
    return game, slot, team, slot, ab, h, d2, d3, hr, bb, hbp, sf, 0, 1999


def _what_if(spark, lines):
    games = spark.createDataFrame([(1, 2025), (2, 2026)], "game_id long, season int")
    found = batting_order.batting_order_what_if(spark.createDataFrame(lines, LINE), games).collect()
    return {(r.season, r.team_id, r.place): r.expected_runs for r in found}


def test_each_place_gives_the_runs_of_stepping_through_the_innings(spark):
    counts = [(slot, 20 + slot, 5 + slot % 4, slot % 3, slot % 2, slot % 4 // 2, slot) for slot in range(1, 10)]
    got = _what_if(spark, [_line(*c) for c in counts])
    chances = [((bb / (ab + bb)), (h - d2 - d3 - hr) / (ab + bb), d2 / (ab + bb), d3 / (ab + bb), hr / (ab + bb), (ab - h) / (ab + bb))
               for _, ab, h, d2, d3, hr, bb in counts]
    for place in (1, 5, 9):
        lineup = chances[:8]
        lineup.insert(place - 1, chances[8])
        assert got[2025, 1, place] == pytest.approx(_steps(lineup, 400), abs=1e-9)
    assert len(got) == 9


def test_odd_lineups(spark):
    equal = [_line(slot, 10, 3, 1, 0, 0, 1, None, 1) for slot in range(1, 10)]
    assert len({round(v, 12) for v in _what_if(spark, equal).values()}) == 1
    no_outs = [_line(slot, 4, 4, 0, 0, 0, 0, game=2, team=2) for slot in range(1, 10)]
    impossible = [_line(slot, 4, 5 if slot == 3 else 1, 0, 0, 0, 0, game=2, team=3) for slot in range(1, 10)]
    eight = [_line(slot, 4, 1, 0, 0, 0, 0, game=2, team=4) for slot in range(1, 9)] + [_line(9, 0, 0, 0, 0, 0, 0, game=2, team=4)]
    orphans = [_line(slot, 4, 1, 0, 0, 0, 0, game=3, team=5) for slot in range(1, 10)]
    got = _what_if(spark, no_outs + impossible + eight + orphans)
    assert got == {(2026, team, place): None for team in (2, 3) for place in range(1, 10)}


GAME = "game_id long, season int, game_type string, status string, home_team_id long, away_team_id long, home_score int, away_score int"


def test_known_park_effects_come_back(spark):
    attack, defence, park = {1: 2, 2: 0, 3: -1, 4: -1}, {1: -1, 2: 1, 3: 1, 4: -1}, {1: 3, 2: -2, 3: 0, 4: -1}
    pairs = [(h, a) for h in attack for a in attack if h != a]
    rows = [(i, 2025, "R", "Final", h, a, 9 + attack[h] + defence[a] + park[h], 9 + attack[a] + defence[h] + park[h])
            for i, (h, a) in enumerate(pairs)]
    # None of these count: a spring game, an unplayed one, one without a score, a team against itself.
    rows += [(90, 2025, "S", "Final", 1, 2, 50, 0), (91, 2025, "R", "Scheduled", 1, 2, 50, 0),
             (92, 2025, "R", "Final", 1, 2, None, 0), (93, 2025, "R", "Final", 1, 1, 50, 0), (94, 2026, "R", "Final", 1, 2, 0, 0)]
    games = spark.createDataFrame(rows, GAME)
    found = {(r.season, r.home_team_id): (r.mean_runs, r.park_runs) for r in parks.park_effects(games).collect()}
    assert found.keys() == {(2025, t) for t in park} | {(2026, 1)}
    for team, effect in park.items():
        assert found[2025, team] == pytest.approx((9, effect), abs=1e-9)
    # Two batters alike, one at home in the largest park and one in the smallest; one season without runs.
    lines = [(i, 10 + h, h, 1, 4, 1, 0, 0, 0, None, 0, 0, 1, None) for i, (h, a) in enumerate(pairs)] + [
        (94, 11, 1, 9, 4, 1, 0, 0, 0, 0, 0, 0, 0, None), (0, 99, 1, None, 0, 0, 0, 0, 0, 0, 0, 0, 1, None), (90, 11, 1, 1, 4, 4, 0, 0, 0, 0, 0, 0, 9, None)]
    by_park = parks.batting_by_park(spark.createDataFrame(lines, LINE), games)
    got = {(r.season, r.player_id): r for r in parks.park_adjusted_batting(by_park, parks.park_effects(games)).collect()}
    assert got.keys() == {(2025, 10 + t) for t in park} | {(2026, 11)}
    for team, effect in park.items():
        r = got[2025, 10 + team]
        assert (r.plate_appearances, r.woba) == (12, 0.89 / 4)
        assert (r.park_factor, r.wrc_plus) == pytest.approx((1 + effect / 9, 100 * (1 - effect / 9)))
    assert (got[2026, 11].park_factor, got[2026, 11].wrc_plus) == (None, None)


def test_smallest_effects_where_games_do_not_tell_them_apart(spark):
    """Two separate pairs of teams: compared with a solution by the pseudo-inverse over all constraints."""
    rows = [(1, 2025, "R", "Final", 1, 2, 5, 3), (2, 2025, "R", "Final", 1, 2, 6, 3), (3, 2025, "R", "Game Over", 3, 4, 1, 2)]
    found = {r.home_team_id: (r.mean_runs, r.park_runs) for r in parks.park_effects(spark.createDataFrame(rows, GAME)).collect()}
    # Columns: mean, four attacks, four defences, two parks.
    design, runs = [], []
    for _, _, _, _, h, a, x, y in rows:
        for team, other, score in ((h, a, x), (a, h, y)):
            row = np.zeros(11)
            row[[0, team, 4 + other, 9 if h == 1 else 10]] = 1
            design.append(row)
            runs.append(score)
    sums = np.zeros((3, 11))
    sums[0, 1:5] = sums[1, 5:9] = sums[2, 9:] = 1
    # A mean scaled up costs next to nothing in the smallest solution; the sums are held by their weight.
    scaled = np.vstack([design, 1e4 * sums])
    scaled[:, 0] *= 1e4
    best = np.linalg.lstsq(scaled, np.concatenate([runs, np.zeros(3)]), rcond=1e-13)[0]
    assert found[1] == pytest.approx((best[0] * 1e4, best[9]), abs=1e-4)
    assert found[3] == pytest.approx((best[0] * 1e4, best[10]), abs=1e-4)
