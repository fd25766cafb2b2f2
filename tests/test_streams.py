"""Landing streams: any arrival grouping and a restart give the batch merge's result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from support import data_root, rows_of
from diamondlake.operators import maintenance as M
from diamondlake.plans import streams
from diamondlake.sources import feeds
from diamondlake.sources.tables import Warehouse
from diamondlake.streaming import landings as L


def _split_feed(spark, feed, folder, parts):
    """Write the feed as several files, later sequences first, so landings arrive out of order."""
    rows = feed.orderBy(F.col("sequence").desc()).collect()
    chunk = max(1, len(rows) // parts)
    for i in range(0, len(rows), chunk):
        part = spark.createDataFrame(rows[i:i + chunk], feed.schema)
        part.write.mode("overwrite").parquet(f"{folder}/part_{i:06d}")
    return folder


def test_boxscore_stream_with_restart_equals_batch(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    src = tempfile.mkdtemp(prefix="landings-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
    rows = wh.boxscore_feed.orderBy(F.col("sequence").desc()).collect()
    half = len(rows) // 2
    first, second = rows[:half], rows[half:]
    for i in range(0, len(first), 20):
        spark.createDataFrame(first[i:i + 20], wh.boxscore_feed.schema).write.parquet(f"{src}/a_{i:05d}")
    parser = L.boxscore_parser(wh.games)
    L.run_landing_stream(spark, src, "boxscore_feed", parser, state, files_per_batch=1)
    for i in range(0, len(second), 20):
        spark.createDataFrame(second[i:i + 20], wh.boxscore_feed.schema).write.parquet(f"{src}/b_{i:05d}")
    L.run_landing_stream(spark, src, "boxscore_feed", parser, state, files_per_batch=2)
    schema = parser(wh.boxscore_feed.limit(0)).schema
    got = L.batting_state(wh.box_scores_batting, L.deltas(spark, state, schema), wh.games)
    want = M.upsert_batting_lines(wh.box_scores_batting, feeds.ingest_batting(wh.boxscore_feed, wh.games),
                                  wh.games)
    assert rows_of(got) == rows_of(want)
    assert L.quarantined(spark, state).count() == feeds.payload_quarantine(
        {"boxscore_feed": wh.boxscore_feed}).count()


def test_schedule_and_play_streams_equal_batch(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    for feed_name, parser, merge, batch in [
        ("schedule_feed", L.schedule_parser(), lambda d: L.games_state(wh.games.drop("created_at"), d),
         lambda: M.upsert_games(wh.games.drop("created_at"), feeds.ingest_schedule(wh.schedule_feed))),
        ("play_feed", L.play_parser(wh.games), lambda d: L.play_state(wh.play_by_play, d, wh.games),
         lambda: M.append_plays(wh.play_by_play, feeds.known_plays(wh.play_feed, wh.games), wh.games)),
    ]:
        src = _split_feed(spark, wh.table(feed_name), tempfile.mkdtemp(prefix="landings-", dir="/tmp"), 4)
        state = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
        L.run_landing_stream(spark, src, feed_name, parser, state, files_per_batch=1)
        schema = parser(wh.table(feed_name).limit(0)).schema
        assert rows_of(merge(L.deltas(spark, state, schema))) == rows_of(batch()), feed_name


def test_applied_streams_leave_the_batch_merge_in_the_warehouse(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    root, state = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("warehouse-", "stream-state-"))
    for name in ("games", "box_scores_batting"):
        wh.table(name).write.parquet(f"{root}/{name}.parquet")
    for feed, apply, table, cols, want in (
            ("boxscore_feed", streams.apply_boxscore_stream, "box_scores_batting", M.BATTING_OUTPUT,
             M.upsert_batting_lines(wh.box_scores_batting, feeds.ingest_batting(wh.boxscore_feed, wh.games), wh.games)),
            ("schedule_feed", streams.apply_schedule_stream, "games", M.GAME_OUTPUT,
             M.upsert_games(wh.games, feeds.ingest_schedule(wh.schedule_feed)))):
        # Odd sequences land first, so half of the later landings are older than those applied.
        for odd in (1, 0):
            landed = wh.table(feed).filter(F.col("sequence") % 2 == odd)
            landed.coalesce(1).write.mode("append").parquet(f"{root}/{feed}.parquet")
            written = [r.item for r in apply(spark, root, f"{state}/{feed}").collect()]
            assert table in written
        assert rows_of(Warehouse(spark, root).table(table).select(*cols)) == rows_of(want.select(*cols))
        assert table not in [r.item for r in apply(spark, root, f"{state}/{feed}").collect()]


def test_play_stream_saves_what_the_batch_append_gives(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    root, state = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("warehouse-", "stream-state-"))
    for name in ("games", "play_by_play"):
        wh.table(name).write.parquet(f"{root}/{name}.parquet")
    # Even sequences first: games that land again bring newer plays in the second call.
    for rest in (0, 1):
        wh.play_feed.filter(F.col("sequence") % 2 == rest).coalesce(1).write.mode("append").parquet(f"{root}/play_feed.parquet")
        assert "play_by_play" in [r.item for r in streams.apply_play_stream(spark, root, state).collect()]
    want = M.append_plays(wh.play_by_play, feeds.known_plays(wh.play_feed, wh.games), wh.games)
    assert rows_of(Warehouse(spark, root).play_by_play.select(*want.columns)) == rows_of(want)
    assert [r.item for r in streams.apply_play_stream(spark, root, state).collect()] == ["quarantined"]


def test_rate_stream_takes_back_earlier_landings_across_restarts(spark):
    wh = Warehouse(spark, os.path.join(data_root(), "odd"))
    want = rows_of(streams.stream_ninth_hitter_rates(spark, os.path.join(data_root(), "odd")))
    root, state = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("warehouse-", "stream-state-"))
    wh.games.write.parquet(f"{root}/games.parquet")
    # Newest landings first, then older ones and replays of the newest.
    middle = wh.boxscore_feed.agg(F.percentile("sequence", 0.5)).first()[0]
    for part in (F.col("sequence") > middle, F.col("sequence") % 3 == 0, F.lit(True)):
        wh.boxscore_feed.filter(part).coalesce(1).write.mode("append").parquet(f"{root}/boxscore_feed.parquet")
        got = streams.stream_ninth_hitter_rates(spark, root, state)
    assert rows_of(got) == want and want
    q = L.quarantined(spark, state)
    assert q.select("sequence").distinct().count() == feeds.payload_quarantine({"boxscore_feed": wh.boxscore_feed}).count()
