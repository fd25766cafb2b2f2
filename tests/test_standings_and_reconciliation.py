"""Standings and box-score reconciliation on small rows made up for the tests."""

from __future__ import annotations

from diamondlake.operators import games, quality

GAMES = ("game_id long, season int, game_type string, status string, home_team_id long, away_team_id long, "
         "home_score int, away_score int")


def test_ties_and_games_of_a_team_with_itself(spark):
    played = spark.createDataFrame([
        (1, 2025, "R", "Final", 1, 2, 5, 3), (2, 2025, "R", "Final", 2, 1, 4, 4), (3, 2025, "R", "Final", 1, 1, 9, 0),
        (4, 2025, "R", "Final", 99, 2, 1, 2), (5, 2025, "S", "Final", 2, 1, 8, 0), (6, 2025, "R", "Final", 2, 1, None, 1)], GAMES)
    teams = spark.createDataFrame([(1, "A", "L", None), (2, "B", "L", None)],
                                  "team_id long, team_name string, league string, division string")
    found = {r.team_id: (r.wins, r.losses, r.runs_for, r.runs_against, r.games_behind)
             for r in games.season_standings(played, teams).collect()}
    assert found == {1: (1, 0, 9, 7, 0.0), 2: (1, 1, 9, 10, 0.5)}


def test_totals_agree_only_when_all_are_known(spark):
    played = spark.createDataFrame([(1, 2025, "R", "Final", 1, 2, 3, 0), (2, 2025, "R", "Final", 1, 1, 3, 0)], GAMES)
    line = "game_id long, team_id long, {} int, {} int, walks int, strikeouts int, {} int"
    batting = spark.createDataFrame([(1, 1, 2, 5, 0, 1, 0), (1, 1, 1, None, 0, 1, 0), (2, 1, 3, 3, 0, 0, 0), (7, 1, 1, 1, 1, 1, 1)],
                                    line.format("runs", "hits", "home_runs"))
    pitching = spark.createDataFrame([(1, 2, 3, 4, 0, 2, 0)], line.format("runs_allowed", "hits_allowed", "home_runs_allowed"))
    rows = {(r.game_id, r.side, r.measure): r for r in quality.reconcile_box_scores(played, batting, pitching).collect()}
    assert len(rows) == 20 and rows[1, "home", "runs"].agrees is True and rows[1, "home", "hits"].agrees is False
    assert rows[1, "away", "runs"].agrees is None and rows[2, "home", "runs"].batting_total is None
