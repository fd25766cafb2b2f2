"""Landings and moves that are rare: invalid JSON, games that change season, unusual starters, reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diamondlake.operators import maintenance as M
from diamondlake.sources import feeds
from diamondlake.sources.writer import Saver
from diamondlake.sources.tables import Warehouse

# Payloads made up for the tests.
PERSON = '{"people":[{"id":1,"fullName":"Ann Lee"}]}'
NOT_JSON = {
    "single quotes": PERSON.replace('"', "'"), "text after": PERSON + " x", "two values": PERSON + PERSON,
    "listed values": PERSON + "," + PERSON, "not a number": '{"people":[{"id":NaN,"fullName":"Ann Lee"}]}',
    "truncated": PERSON[:-3], "empty": "", "markup": "<html>",
}


def _feed(spark, payloads):
    return spark.createDataFrame([(i + 1, i + 1, p) for i, p in enumerate(payloads)],
                                 "key long, sequence long, payload string")


def test_each_landing_is_loaded_or_quarantined(spark):
    twice = '{"people":[{"id":1,"id":2,"fullName":"Bo Ray"}]}'
    large = PERSON[:-1] + ',"note":["' + '","'.join(["x" * 1000] * 20_000) + '"]}'
    feed = _feed(spark, [PERSON, twice, large, *NOT_JSON.values()])
    loaded = {r.sequence for r in feeds.parse_people(feed).select("sequence").collect()}
    refused = {r.sequence: r.reason for r in feeds.payload_quarantine({"person_feed": feed}).collect()}
    assert loaded == {1, 2, 3}
    assert refused == {i: "not_json" for i in range(4, 4 + len(NOT_JSON))}


def test_schedule_must_be_an_array(spark):
    feed = _feed(spark, ['{"game_id":"5","game_date":"2024-05-01"}'])
    assert feeds.payload_quarantine({"schedule_feed": feed}).first().reason == "bad_shape"
    assert feeds._parsed(feed, feeds.SCHEDULE_SCHEMA).count() == 0


def test_empty_landing_does_not_hide_an_earlier_one(spark):
    feed = spark.createDataFrame([(1, 1, '{"allPlays":[{"playId":"a","atBatIndex":"0"}]}'), (1, 2, "")],
                                 "key long, sequence long, payload string")
    listed = feed.select("key", F.lit(7).cast("long").alias("game_id"), F.lit(0).alias("at_bat_index")).distinct()
    assert [r.p is None for r in feeds.latest_listed_plays(feed, listed).collect()] == [False]


def test_starter_under_an_unusual_key_prevents_marking(spark):
    batting = spark.createDataFrame([(7, 1, None), (8, 1, None)], "game_id long, player_id long, batting_order int")
    games = spark.createDataFrame([(7, 70), (8, 80)], "game_id long, game_pk long")
    side = '"%s":{"players":{"%s":{"battingOrder":"%s"}}}'
    payload = '{"gameId":%d,' + side % ("away", "player-1", "100") + "}"
    none = '{"gameId":%d,' + side % ("away", "ID1", "101") + "}"
    feed = spark.createDataFrame([(70, 1, payload % 70), (80, 2, none % 80)], "key long, sequence long, payload string")
    for repair in (M.mark_missing_lineups, M.lineup_repair):
        assert {r.game_id: r.batting_order for r in repair(batting, games, feed).collect()} == {7: None, 8: 0}


@pytest.mark.parametrize("left_behind", [True, False])
def test_game_that_changes_season_is_stored_once(spark, tmp_path, left_behind):
    root = str(tmp_path)
    stored = [(1, 10, 2024)] + [(2, 20, 2024)] * left_behind + [(3, 30, 2025)]
    games = spark.createDataFrame(stored, "game_id long, game_pk long, season int")
    Saver(spark, root, root).save("games", games)
    moved = games.withColumn("season", F.when(F.col("game_id") == 1, 2025).otherwise(F.col("season")))
    Saver(spark, root, root).save("games", moved, moved.where("game_id = 1"))
    rows = Warehouse(spark, root).table("games").select("game_id", "season").collect()
    assert sorted(map(tuple, rows)) == sorted((g, 2025 if g == 1 else s) for g, _, s in stored)


def test_side_table_takes_each_row_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "feed string, sequence long")
    for _ in range(2):
        Saver(spark, str(tmp_path), str(tmp_path)).side_table("refused", rows, ["feed", "sequence"])
    assert spark.read.parquet(f"{tmp_path}/refused.parquet").count() == 2
