"""Feed parsers on literal payloads (all names, ids and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from diamondlake.sources import feeds

TS = dt.datetime(2025, 5, 1, 12, 0, 0)


def _feed(spark, rows, key="key"):
    return spark.createDataFrame([(k, s, TS, p) for k, s, p in rows],
                                 f"{key} {'int' if key == 'season' else 'long'}, sequence long, "
                                 "fetched_at timestamp, payload string")


def _games(spark, rows):
    return spark.createDataFrame(rows, "game_id long, game_pk long, season int")


def test_ingest_teams_latest_wins_and_defaults(spark):
    p1 = json.dumps({"teams": [{"id": 1, "name": "Old Name", "abbreviation": "OLD",
                                "division": {"name": "East"}, "league": {"name": "A"}},
                               {"id": 2, "name": "Two", "fileCode": "two", "division": None, "league": {}},
                               {"id": 3, "name": ""}, {"name": "No Id"}]})
    p2 = json.dumps({"teams": [{"id": 1, "name": "New Name", "division": {"name": "East"}}]})
    feed = _feed(spark, [(2024, 1, p1), (2025, 2, p2), (2025, 2, p2), (2025, 3, "{not json")], "season")
    stored = spark.createDataFrame([(9, "Kept", "K", "d", "l")],
                                   "team_id long, team_name string, team_abbr string, division string, league string")
    got = sorted(tuple(r) for r in feeds.ingest_teams(feed, stored).collect())
    assert got == [(1, "New Name", "", "East", ""), (2, "Two", "two", "", ""), (9, "Kept", "K", "d", "l")]


def test_ingest_schedule_dates_defaults_and_order(spark):
    early = json.dumps([{"game_id": 10, "game_date": "2024-8-1", "season": "2024", "home_id": 1,
                         "away_id": 2, "status": "Scheduled"},
                        {"game_id": 11, "game_date": "TBD", "home_id": 1, "away_id": 2},
                        {"game_id": 12, "game_date": "2024-02-30", "home_id": 1, "away_id": 2},
                        {"game_date": "2024-08-02"}])
    late = json.dumps([{"game_id": 10, "game_date": "2024-08-01", "season": None, "game_type": None,
                        "status": "Final", "home_id": 1, "away_id": 2, "home_score": 3, "away_score": 1,
                        "venue_name": None},
                       {"game_id": 13, "game_date": "2025-04-05", "season": "x", "home_id": 3,
                        "away_id": 4, "status": "Scheduled"},
                       {"game_id": 13, "game_date": "2025-04-06", "season": "2025", "home_id": 3,
                        "away_id": 4, "status": "Final"}])
    feed = _feed(spark, [(1, 5, late), (1, 2, early), (1, 6, "[{\"game_id\": 10")])
    got = {r.game_pk: tuple(r) for r in feeds.ingest_schedule(feed).collect()}
    assert got[10] == (10, dt.date(2024, 8, 1), 2024, "R", "Final", 1, 2, 3, 1, "")
    assert got[13][1:5] == (dt.date(2025, 4, 6), 2025, "R", "Final")
    assert set(got) == {10, 13}


BOX = {
    "gameId": 700,
    "teamInfo": {"away": {"id": 21}, "home": {"id": 22}},
    "awayBatters": [{"personId": 0, "name": "Batters", "ab": "AB"},
                    {"personId": 501, "name": "Ann Lee Moss", "position": "C", "batSide": "R",
                     "ab": " 4 ", "r": "-", "h": "2", "doubles": "3.0", "triples": "", "hr": "1",
                     "rbi": "2", "bb": "0", "k": "1", "sb": "0"}],
    "homeBatters": [{"personId": 0}, {"personId": 502, "name": "Bo", "ab": "3", "h": "1"}],
    "awayPitchers": [{"personId": 0}, {"personId": 601, "name": "Cy Ray", "ip": " 5.2", "h": "4",
                                        "r": "2", "er": "x", "bb": "1", "k": "7", "hr": "0"}],
    "homePitchers": [{"personId": 602, "name": "Di", "ip": "-", "k": "3"}],
    "away": {"players": {"ID501": {"battingOrder": "100"}, "ID777": {"battingOrder": "101"}}},
    "home": {"players": {"ID502": {"battingOrder": "900"}, "IDx": {"battingOrder": "200"}}},
}


def test_ingest_batting_lenient_numbers(spark):
    feed = _feed(spark, [(700, 1, json.dumps(BOX)), (700, 1, json.dumps(BOX)), (999, 2, json.dumps(BOX)),
                         (700, 3, "<html>")])
    games = _games(spark, [(7, 700, 2025)])
    got = sorted(tuple(r) for r in feeds.ingest_batting(feed, games).collect())
    assert got == [(1, 0, 7, 501, 21, 4, 0, 2, 0, 0, 1, 2, 0, 1, 0),
                   (1, 1, 7, 502, 22, 3, 0, 1, 0, 0, 0, 0, 0, 0, 0)]
    assert feeds.unknown_game_landings(feed, games).count() == 1


def test_truncated_payload_gives_nothing(spark):
    # A made-up landing cut off after its complete away batters: Spark could
    # read that prefix, but a payload that is not valid JSON must yield nothing.
    text = json.dumps(BOX)
    start = text.index('"personId"', text.index('"homePitchers"'))
    cut = text[: start + len('"personId"')]
    feed = _feed(spark, [(700, 1, cut), (700, 2, "[1, 2]")])
    games = _games(spark, [(7, 700, 2025)])
    assert feeds.ingest_batting(feed, games).count() == 0
    assert feeds.players_from_boxscores(feed, games).count() == 0
    assert feeds.starting_lineups(feed).count() == 0
    reasons = {r.sequence: r.reason for r in feeds.payload_quarantine({"boxscore_feed": feed}).collect()}
    assert reasons == {1: "not_json", 2: "bad_shape"}


def test_ingest_pitching_innings_and_counts(spark):
    feed = _feed(spark, [(700, 1, json.dumps(BOX))])
    got = sorted(tuple(r) for r in feeds.ingest_pitching(feed, _games(spark, [(7, 700, 2025)])).collect())
    assert got == [(1, 0, 7, 601, 21, 5.2, 4, 2, 0, 1, 7, 0), (1, 1, 7, 602, 22, 0.0, 0, 0, 0, 0, 3, 0)]


def test_players_from_boxscores_first_sighting(spark):
    later = dict(BOX, awayBatters=[{"personId": 501, "name": "Changed Name"}])
    feed = _feed(spark, [(700, 2, json.dumps(later)), (700, 1, json.dumps(BOX))])
    got = {r.player_id: tuple(r)[1:] for r in
           feeds.players_from_boxscores(feed, _games(spark, [(7, 700, 2025)])).collect()}
    assert got[501] == ("Ann Lee Moss", "Ann", "Lee Moss", "C", "R", "")
    assert got[502] == ("Bo", "Bo", "", "", "", "")
    assert set(got) == {501, 502, 601, 602}


def test_starting_lineups(spark):
    no_id = dict(BOX)
    no_id.pop("gameId")
    feed = _feed(spark, [(700, 1, json.dumps(BOX)), (700, 2, json.dumps(no_id))])
    got = [tuple(r) for r in feeds.starting_lineups(feed).collect()]
    assert got == [(1, 700, "away", 1, 501), (1, 700, "home", 9, 502)]


def test_ingest_people_earliest_usable(spark):
    def person(name, first="F"):
        return json.dumps({"people": [{"id": 5, "fullName": name, "firstName": first, "lastName": None,
                                       "primaryPosition": {"abbreviation": "P"}, "batSide": {"code": "L"}}]})
    feed = _feed(spark, [(5, 1, json.dumps({"people": []})), (5, 2, person("")), (5, 3, "<html>"),
                         (5, 4, person("Eve Park", "Eve")), (5, 5, person("Later", "L")),
                         (6, 6, json.dumps({"people": []}))])
    got = [tuple(r) for r in feeds.ingest_people(feed).collect()]
    assert got == [(5, "Eve Park", "Eve", "", "P", "L", "")]


PLAY = {"allPlays": [
    {"playId": "p0", "atBatIndex": 0, "playEndTime": "2025-05-01T19:00:00Z",
     "about": {"inning": 1, "halfInning": "top"},
     "result": {"eventType": "single", "description": "d", "type": "atBat", "rbi": 1, "runners": [{"runs": 1}]},
     "matchup": {"batter": {"id": 501}, "pitcher": {"id": 601}},
     "count": {"outs": 0, "balls": 2, "strikes": None},
     "runners": [{"movement": {"end": "1B"}, "details": {"runner": {"id": 501}}},
                 {"movement": {"end": "1B"}, "details": {"runner": {"id": 502}}},
                 {"movement": {"end": "score"}, "details": {"runner": {"id": 503}}}],
     "playEvents": [{"details": {}}, {"hitData": {}},
                    {"hitData": {"launchSpeed": 90.5, "coordinates": {"coordX": 100.0, "coordY": 150.5}}},
                    {"hitData": {"launchSpeed": 1.0}}],
     "hitData": {"coordinates": {"coordX": 1.0, "coordY": 2.0}}},
    {"playId": "p1", "atBatIndex": 1, "result": {}, "count": {"balls": 1, "strikes": 2}}]}


def test_ingest_plays_runners_and_hit_data(spark):
    feed = _feed(spark, [(700, 4, json.dumps(PLAY)), (700, 4, json.dumps(PLAY))])
    rows = {r.at_bat_index: r for r in feeds.ingest_plays(feed, _games(spark, [(7, 700, 2025)])).collect()}
    assert len(rows) == 2
    a = rows[0]
    assert (a.runner_on_first_id, a.runner_on_second_id, a.runner_on_third_id) == (502, None, None)
    assert (a.launch_speed, a.coord_x, a.coord_y) == (90.5, 100.0, 150.5)
    assert (a["count"], a.runs_scored, a.rbi, a.pitch_number) == (None, 1, 1, None)
    b = rows[1]
    assert (b["count"], b.runs_scored, b.rbi, b.coord_x) == ("1-2", 0, 0, None)


def test_payload_quarantine_shapes(spark):
    feeds_in = {
        "schedule_feed": _feed(spark, [(1, 1, "[]"), (1, 2, "{}"), (1, 3, "[1,")]),
        "play_feed": _feed(spark, [(1, 4, '{"allPlays": []}'), (1, 5, '{"allPlays": {}}'), (1, 5, '{"allPlays": {}}')]),
        "person_feed": _feed(spark, [(1, 6, '{"people": [{}]}'), (1, 7, "<html>")]),
        "boxscore_feed": _feed(spark, [(1, 8, "{}"), (1, 9, "[]")]),
        "team_feed": _feed(spark, [(2024, 10, '{"teams": 3}')], "season"),
    }
    got = sorted(tuple(r) for r in feeds.payload_quarantine(feeds_in).collect())
    assert got == [("boxscore_feed", 9, 1, "bad_shape"), ("person_feed", 7, 1, "not_json"),
                   ("play_feed", 5, 1, "bad_shape"), ("schedule_feed", 2, 1, "bad_shape"),
                   ("schedule_feed", 3, 1, "not_json"), ("team_feed", 10, 2024, "bad_shape")]


def test_text_after_the_json_value_voids_a_landing(spark):
    # Made-up landings: whole payloads followed by a closing bracket too many, more text or a second value.
    games = _games(spark, [(7, 700, 2025)])
    teams = json.dumps({"teams": [{"id": 1, "name": "One"}]})
    people = json.dumps({"people": [{"id": 5, "fullName": "Eve Park"}]})
    schedule = json.dumps([{"game_id": 10, "game_date": "2024-08-01", "home_id": 1, "away_id": 2}])
    cases = {
        "team_feed": (teams, lambda f: feeds.ingest_teams(f)),
        "schedule_feed": (schedule, lambda f: feeds.ingest_schedule(f)),
        "boxscore_feed": (json.dumps(BOX), lambda f: feeds.ingest_batting(f, games)),
        "play_feed": (json.dumps(PLAY), lambda f: feeds.ingest_plays(f, games)),
        "person_feed": (people, lambda f: feeds.ingest_people(f)),
    }
    for name, (payload, ingest) in cases.items():
        key = "season" if name == "team_feed" else "key"
        broken = [payload + tail for tail in ("]", "}", "] x", " x", "," + payload, payload, "],[" + payload)]
        feed = _feed(spark, [(700, i, p) for i, p in enumerate(["[]]", "{}]", "", None, *broken])], key)
        assert ingest(feed).count() == 0, name
        reasons = [r.reason for r in feeds.payload_quarantine({name: feed}).collect()]
        assert reasons == ["not_json"] * feed.count(), name
        whole = _feed(spark, [(700, 1, f" {payload}\n")], key)
        assert ingest(whole).count() > 0 and feeds.payload_quarantine({name: whole}).count() == 0, name


def test_each_payload_is_parsed_once(spark):
    games = _games(spark, [(7, 700, 2025)])
    box, plays = _feed(spark, [(700, 1, json.dumps(BOX))]), _feed(spark, [(700, 1, json.dumps(PLAY))])
    for df in (feeds.ingest_batting(box, games), feeds.players_from_boxscores(box, games),
               feeds.starting_lineups(box), feeds.play_base_runners(plays)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1, plan


def test_landings_read_once_give_the_same_rows(spark):
    games = _games(spark, [(7, 700, 2025)])
    feed = _feed(spark, [(700, 1, json.dumps(BOX)), (700, 2, json.dumps(BOX) + "]"), (700, 2, "["), (700, 3, "{}")])
    read = feeds.read_landings(feed, "boxscore_feed")
    for ingest in (feeds.ingest_batting, feeds.ingest_pitching, feeds.players_from_boxscores):
        assert sorted(ingest(read, games).collect()) == sorted(ingest(feed, games).collect())
    assert [(r.sequence, r.reason) for r in feeds.payload_quarantine({"boxscore_feed": read}).collect()] == [(2, "not_json")]
