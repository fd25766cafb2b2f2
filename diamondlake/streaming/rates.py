"""Live batting rates of a lineup slot while box scores land.

The stream keeps, for each side of each game, the sums that its latest landing gave. When the game
lands again, the earlier sums are taken back and the new ones added, so totals per season and team
are sums of small changes and never need a landing twice. Landings must come from games that are
stored already; landings of other games count when they land again after their game is stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from diamondlake.functions.measures import ops_value, round_ratio
from diamondlake.functions.text import int_or_null, int_or_zero
from diamondlake.sources import feeds
from diamondlake.streaming.landings import landing_stream, run_stream, written

COUNTS = {"ab": "at_bats", "h": "hits", "bb": "walks", "doubles": "doubles", "triples": "triples", "hr": "home_runs"}
SUMS = ["lines", *COUNTS.values()]
# Team ids travel as text, which pandas keeps exact beside missing ones.
_STATE = "sequence long, team_id string, " + ", ".join(f"{c} long" for c in SUMS)
_CHANGES = "sequence long, key long, reason string, season int, team_id string, " + ", ".join(f"{c} long" for c in SUMS)
_UNREAD = "unread"


def _slot_sums(side: str, slot: int) -> Column:
    """One side's team and the summed counts of its players who started in the slot and had an at-bat."""
    order = str(100 * slot)
    ids = F.transform(F.map_keys(F.map_filter(f"j.{side}.players", lambda _, v: v["battingOrder"] == order)),
                      lambda k: F.regexp_extract(k, r"^ID([0-9]+)$", 1).try_cast("long"))
    entries = F.transform(F.array_distinct(ids), lambda i: F.try_element_at(
        F.filter(f"j.{side}Batters", lambda b: int_or_null(b["personId"], "long") == i), F.lit(1)))
    lines = F.filter(F.transform(entries, lambda b: F.struct(*[int_or_zero(b[f], "long").alias(c) for f, c in COUNTS.items()])),
                     lambda line: line["at_bats"] > 0)
    lines = F.coalesce(lines, F.array())
    total = lambda c: F.aggregate(F.transform(lines, lambda line: line[c]), F.lit(0).cast("long"), lambda a, b: a + b)
    return F.struct(F.lit(side).alias("side"), int_or_null(F.col(f"j.teamInfo.{side}.id"), "long").cast("string").alias("team_id"),
                    F.size(lines).cast("long").alias("lines"), *[total(c).alias(c) for c in COUNTS.values()])


def landing_sums(boxscore_feed: DataFrame, games: DataFrame, slot: int = 9) -> DataFrame:
    """Two rows per landing of a known game, one for each side, and one with a ``reason`` per unusable landing."""
    seasons = games.groupBy(F.col("game_pk").alias("key")).agg(F.min_by("season", "game_id").alias("season"))
    read = feeds.read_landings(boxscore_feed, "boxscore_feed")
    nothing = F.struct(F.lit(_UNREAD).alias("side"), F.lit(None).cast("string").alias("team_id"),
                       *[F.lit(0).cast("long").alias(c) for c in SUMS])
    sides = F.when(F.col("unread"), F.array(nothing)).otherwise(F.array(*[_slot_sums(s, slot) for s in ("away", "home")]))
    rows = read.select("key", "sequence", feeds.fault_of_unread("boxscore_feed").alias("reason"), F.explode(sides).alias("s"))
    return (rows.select("key", "sequence", "reason", "s.*").join(seasons, "key", "left")
            .filter(F.col("season").isNotNull() | F.col("reason").isNotNull()))


def _changes(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a game side's new landings add to the totals and take back from them."""
    rows = pd.concat(list(frames))
    columns = ["sequence", "key", "reason", "season", "team_id", *SUMS]
    if key[1] == _UNREAD:
        yield rows.assign(season=0)[columns]
        return
    new = rows.sort_values("sequence").tail(1)
    old = state.get if state.exists else None
    if old is not None and old[0] >= int(new["sequence"].iloc[0]):
        return
    team = new["team_id"].iloc[0]
    sums = [int(new[c].iloc[0]) for c in SUMS]
    state.update((int(new["sequence"].iloc[0]), team, *sums))
    yield new[columns]
    if old is not None:
        yield new.assign(team_id=old[1], **{c: -n for c, n in zip(SUMS, old[2:])})[columns]


def run_rate_stream(spark: SparkSession, feed_path: str, games: DataFrame, state_root: str,
                    files_per_batch: int | None = None, continuous: bool = False, slot: int = 9):
    """Start (or resume) the stream of landed box scores into ``state_root``."""
    landed = landing_sums(landing_stream(spark, feed_path, "boxscore_feed", files_per_batch), games, slot)
    changes = landed.groupBy("key", "side").applyInPandasWithState(
        _changes, _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(F.col("reason").isNull()).groupBy("season", "team_id").agg(*[F.sum(c).alias(c) for c in SUMS])
         .write.mode("overwrite").parquet(f"{state_root}/changes/batch={batch_id}"))
        (batch.filter(F.col("reason").isNotNull())
         .select(F.lit("boxscore_feed").alias("feed"), "sequence", "key", "reason").distinct()
         .write.mode("overwrite").parquet(f"{state_root}/quarantine/batch={batch_id}"))
        batch.unpersist()

    return run_stream(changes, write_batch, state_root, continuous)


def live_rates(spark: SparkSession, state_root: str) -> DataFrame:
    """The slot's lines and rates per season and team from all changes so far; teams without lines have no row."""
    schema = StructType.fromDDL("season int, team_id string, " + ", ".join(f"{c} long" for c in SUMS))
    g = (written(spark, f"{state_root}/changes", schema).groupBy("season", F.col("team_id").cast("long").alias("team_id"))
         .agg(*[F.sum(c).alias(c) for c in SUMS]).filter(F.col("lines") > 0))
    h, ab, bb, none = F.col("hits"), F.col("at_bats"), F.col("walks"), F.lit(0)
    d2, d3, hr = F.col("doubles"), F.col("triples"), F.col("home_runs")
    return g.select("season", "team_id", "lines", round_ratio(h, ab, 3).alias("avg"),
                    round_ratio(h + bb, ab + bb, 3).alias("obp"), round_ratio(h + d2 + 2 * d3 + 3 * hr, ab, 3).alias("slg"),
                    ops_value(h, d2, d3, hr, bb, none, ab, none).alias("ops"))
