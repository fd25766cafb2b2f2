"""Table maintenance: merges, appends, deduplication and lineup repairs.

Each job returns the new state of a table as a DataFrame; saving it is a
separate step (:mod:`diamondlake.sources.writer`), so a job can be checked,
staged and written for only the seasons it touched.

Rows that a job does not change are passed through untouched; only the rows
that can change take part in joins, so the work of a repair scales with what
it repairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondlake.functions.text import LOOSE_DECIMAL_TEXT, decimal_or_null
from diamondlake.sources.feeds import (
    BATTER_FIELDS, PITCHER_FIELDS, PLAY_COLUMNS, earliest_by_key, latest_by_key,
    latest_lineup_arrays, latest_listed_plays, latest_starter_flags, own_or_event_hit_data, with_hit_data,
)

GAME_OUTPUT = ["game_id", "game_pk", "game_date", "game_datetime", "season", "game_type", "status",
               "home_team_id", "away_team_id", "home_score", "away_score", "venue_name", "venue_id",
               "weather_condition", "weather_temp", "wind", "attendance", "game_duration_minutes"]
BATTING_OUTPUT = ["game_id", "player_id", "team_id", "batting_order", "at_bats", "runs", "hits",
                  "doubles", "triples", "home_runs", "rbi", "walks", "strikeouts", "stolen_bases",
                  "caught_stealing", "hit_by_pitch", "sacrifice_hits", "sacrifice_flies",
                  "left_on_base", "season", "line_no"]
PITCHING_OUTPUT = ["game_id", "player_id", "team_id", "innings_pitched", "hits_allowed",
                   "runs_allowed", "earned_runs", "walks", "strikeouts", "home_runs_allowed",
                   "hit_batsmen", "pitches_thrown", "strikes", "balls", "win", "loss", "save",
                   "hold", "blown_save", "season", "line_no"]
PLAYER_OUTPUT = ["player_id", "full_name", "first_name", "last_name", "position", "bat_side",
                 "pitch_hand", "current_team_id"]
PLAY_OUTPUT = PLAY_COLUMNS[:30] + ["season", "play_end_time"]

_GAME_TYPES = {"game_datetime": "timestamp", "venue_id": "bigint", "weather_condition": "string",
               "weather_temp": "int", "wind": "string", "attendance": "int",
               "game_duration_minutes": "int"}


def _merge(stored: DataFrame, written: DataFrame, keys: list[str], cols: list[str],
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``written`` replace stored rows with the same keys; other rows pass through.

    One full outer join on the keys, so the written side is computed once and
    a stored row is read once, whether or not it is replaced. Columns in
    ``keep`` hold the stored value whenever a stored row exists.
    """
    hit = "__written"
    s = stored.select(*keys, *[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("__stored"))
    w = written.select(*keys, *[F.col(c).alias(f"w__{c}") for c in cols], F.lit(True).alias(hit))
    merged = s.join(w, keys, "full_outer")

    def pick(c: str) -> Column:
        if c in keep:
            return F.when(F.col("__stored"), F.col(f"s__{c}")).otherwise(F.col(f"w__{c}")).alias(c)
        return F.when(F.col(hit), F.col(f"w__{c}")).otherwise(F.col(f"s__{c}")).alias(c)

    return merged.select(*keys, *[pick(c) for c in cols])


def _carried(written: DataFrame, stored: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Written rows with the carried stored columns: the load time for created_at, else NULL."""
    types = {f.name: f.dataType for f in stored.schema.fields}
    return written.select("*", *[
        (F.current_timestamp() if c == "created_at" else F.lit(None)).cast(types[c]).alias(c)
        for c in carry])


def upsert_games(games: DataFrame, schedule: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Merge current schedule rows (one per game_pk) into games.

    A stored game keeps its local id and takes every schedule value; columns
    the schedule does not carry become NULL. A new game gets its feed id as
    local id. Rows lacking a team are not written. Stored columns named in
    ``carry`` (such as created_at) are kept for unchanged games and set
    fresh for written ones.
    """
    sched = schedule.filter(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    filler = [F.lit(None).cast(t).alias(c) for c, t in _GAME_TYPES.items()]
    written = _carried(sched.select("*", F.col("game_pk").alias("game_id"), *filler), games, carry)
    cols = [c for c in GAME_OUTPUT if c != "game_pk"] + list(carry)
    return _merge(games, written, ["game_pk"], cols, keep=("game_id",)).select(*GAME_OUTPUT, *carry)


def _latest_lines(parsed: DataFrame, cols: list[str]) -> DataFrame:
    return latest_by_key(parsed, ["game_id", "player_id"], ["sequence", "line_no"], cols)


def upsert_batting_lines(batting: DataFrame, parsed: DataFrame, games: DataFrame,
                         carry: Sequence[str] = ()) -> DataFrame:
    """Merge parsed batting lines: per game and player the highest landing sequence wins.

    Stored lines count as older than any landing. A written line takes the
    landing's values, the game's season, no batting-order slot and 0 for the
    counts the feed does not carry.
    """
    counts = [dst for _, dst in BATTER_FIELDS]
    latest = _latest_lines(parsed, ["team_id", "line_no", *counts])
    written = (latest.join(games.select("game_id", "season"), "game_id")
               .select("*", F.lit(None).cast("int").alias("batting_order"),
                       *[F.lit(0).alias(c) for c in ("caught_stealing", "hit_by_pitch", "sacrifice_hits",
                                                     "sacrifice_flies", "left_on_base")]))
    keys = ["game_id", "player_id"]
    cols = [c for c in BATTING_OUTPUT if c not in keys] + list(carry)
    return _merge(batting, _carried(written, batting, carry), keys, cols)


def upsert_pitching_lines(pitching: DataFrame, parsed: DataFrame, games: DataFrame,
                          carry: Sequence[str] = ()) -> DataFrame:
    """Merge parsed pitching lines: per game and pitcher the highest landing sequence wins."""
    counts = [dst for _, dst in PITCHER_FIELDS]
    latest = _latest_lines(parsed, ["team_id", "line_no", "innings_pitched", *counts])
    written = (latest.join(games.select("game_id", "season"), "game_id")
               .select("*", *[F.lit(0).alias(c) for c in ("hit_batsmen", "pitches_thrown", "strikes", "balls")],
                       *[F.lit(False).alias(c) for c in ("win", "loss", "save", "hold", "blown_save")]))
    keys = ["game_id", "player_id"]
    cols = [c for c in PITCHING_OUTPUT if c not in keys] + list(carry)
    return _merge(pitching, _carried(written, pitching, carry), keys, cols)


def new_players(players: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate rows whose player id is not stored yet, shaped as player rows."""
    return (candidates.join(players.select("player_id"), "player_id", "left_anti")
            .withColumn("current_team_id", F.lit(None).cast("bigint")).select(*PLAYER_OUTPUT))


def insert_players_if_absent(players: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored players unchanged plus candidates whose id is not stored yet."""
    return players.select(*PLAYER_OUTPUT).unionByName(new_players(players, candidates))


def fit_to_table(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rows shaped as the target: matched by name, extras dropped, missing columns NULL."""
    have = set(rows.columns)
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in have
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def new_plays(plays: DataFrame, parsed: DataFrame, games: DataFrame) -> DataFrame:
    """For each (game, play index) not stored yet, the row of the latest landing.

    Within that landing the first play carrying the index is taken. Keys are
    compared null-safely, so appending the same landings again adds nothing.
    The rows are fitted to the stored table's columns (without created_at).
    """
    cols = [c for c in PLAY_COLUMNS if c not in ("game_id", "at_bat_index")]
    ranked = parsed.withColumn("neg_pos", -F.col("pos")) if "pos" in parsed.columns else \
        parsed.withColumn("neg_pos", F.lit(0))
    latest = latest_by_key(ranked, ["game_id", "at_bat_index"], ["sequence", "neg_pos"], cols)
    stored_keys = plays.select(F.col("game_id").alias("s_game"), F.col("at_bat_index").alias("s_index"))
    unseen = latest.join(stored_keys, (F.col("game_id") == F.col("s_game"))
                         & F.col("at_bat_index").eqNullSafe(F.col("s_index")), "left_anti")
    new = unseen.join(games.select("game_id", "season"), "game_id")
    stored = plays.drop("created_at") if "created_at" in plays.columns else plays
    return fit_to_table(new, stored)


def append_plays(plays: DataFrame, parsed: DataFrame, games: DataFrame) -> DataFrame:
    """Stored plays, repeated rows included, plus the new plays of the landings."""
    stored = plays.drop("created_at") if "created_at" in plays.columns else plays
    return stored.unionByName(new_plays(plays, parsed, games))


def conform_batting_rows(parsed: DataFrame) -> DataFrame:
    """Parsed batting lines with stored defaults and a not-null verdict per row."""
    reason = (F.when(F.col("game_id").isNull(), "game_id").when(F.col("player_id").isNull(), "player_id")
              .when(F.col("team_id").isNull(), "team_id"))
    filled = parsed.select(
        "*", *[F.lit(0).alias(c) for c in ("caught_stealing", "hit_by_pitch", "sacrifice_hits",
                                           "sacrifice_flies", "left_on_base")],
        *[F.lit(None).cast(t).alias(c) for c, t in (("batting_order", "int"), ("position", "string"),
                                                    ("batting_avg", "double"), ("obp", "double"),
                                                    ("slg", "double"), ("ops", "double"))])
    return filled.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def dedupe_stored_plays(plays: DataFrame) -> DataFrame:
    """One row per (game, play index): earliest created_at, then smallest play id.

    Rows without a play index are kept as they are.
    """
    cols = [c for c in plays.columns if c not in ("game_id", "at_bat_index", "created_at")]
    keyed = plays.filter(F.col("at_bat_index").isNotNull())
    first = earliest_by_key(keyed, ["game_id", "at_bat_index"], ["created_at", "play_id"], cols)
    loose = plays.filter(F.col("at_bat_index").isNull()).drop("created_at")
    return first.unionByName(loose.select(*first.columns))


def _game_lineups(boxscore_feed: DataFrame, games: DataFrame) -> DataFrame:
    """(game_id, starters): each known game's latest landed lineup as one array."""
    return (latest_lineup_arrays(boxscore_feed)
            .join(games.select("game_id", "game_pk"), "game_pk").select("game_id", "starters"))


def _slot_of(starters: Column, player_id: Column) -> Column:
    """The player's slot in the lineup array, the smaller one if listed twice; NULL if absent."""
    return F.array_min(F.transform(F.filter(starters, lambda s: s["player_id"] == player_id),
                                   lambda s: s["batting_order"]))


def _repair_unset(batting: DataFrame, lineups: DataFrame, slot: Column) -> DataFrame:
    """Lines with a NULL slot take ``slot``, a column over the line and its game's
    row in ``lineups``; other lines pass through.

    Only unset lines meet the lineups, in one join on game_id against one
    row per game, so set lines are never shuffled.
    """
    unset = batting.filter(F.col("batting_order").isNull())
    filled = unset.join(lineups, "game_id", "left").withColumn("batting_order", slot)
    return batting.filter(F.col("batting_order").isNotNull()).unionByName(filled.select(*batting.columns))


def backfill_batting_order(batting: DataFrame, games: DataFrame, boxscore_feed: DataFrame,
                           match: str = "player") -> DataFrame:
    """Lines without a slot take a slot from the game's latest landed lineup.

    ``match="player"`` gives a line its own player's slot. ``match="position"``
    assigns by position instead: in a game with an unset slot, the i-th
    stored line in player-id order takes the i-th lineup entry (away slots,
    then home slots) until either list ends, whatever player it holds.
    """
    if match == "player":
        return _repair_unset(batting, _game_lineups(boxscore_feed, games),
                             _slot_of(F.col("starters"), F.col("player_id")))
    if match == "position":
        return _positional_fill(batting, games, boxscore_feed, ["player_id"], None)
    raise ValueError(f"match must be 'player' or 'position', not {match!r}")


def mark_missing_lineups(batting: DataFrame, games: DataFrame, boxscore_feed: DataFrame) -> DataFrame:
    """Unset slots become 0 in games whose latest landed box score lists no starter."""
    flags = latest_starter_flags(boxscore_feed).join(games.select("game_id", "game_pk"), "game_pk").drop("game_pk")
    return _repair_unset(batting, flags, F.when(~F.col("any_starter"), F.lit(0)))


def lineup_repair(batting: DataFrame, games: DataFrame, boxscore_feed: DataFrame) -> DataFrame:
    """Backfill slots by player from landed lineups, then mark checked games without lineups."""
    return mark_missing_lineups(backfill_batting_order(batting, games, boxscore_feed), games, boxscore_feed)


def _positional_fill(batting: DataFrame, games: DataFrame, boxscore_feed: DataFrame,
                     order: list[str], min_lines: int | None) -> DataFrame:
    """The i-th line of a game in ``order`` takes the i-th lineup slot.

    Only games with an unset slot and a lineup change; with ``min_lines``,
    only games with at least that many lines, and only their first
    ``min_lines`` lines. Lines of other games pass through without being
    sorted.
    """
    open_games = batting.filter(F.col("batting_order").isNull()).select("game_id").distinct()
    lineups = open_games.join(_game_lineups(boxscore_feed, games), "game_id", "left")
    per_game = Window.partitionBy("game_id")
    i = F.row_number().over(per_game.orderBy(*order)) - 1
    n = F.count(F.lit(1)).over(per_game)
    take = F.col("i") < F.size("starters")
    if min_lines is not None:
        take = take & (F.col("n") >= min_lines) & (F.col("i") < min_lines)
    slot = F.element_at(F.col("starters"), (F.col("i") + 1).cast("int"))["batting_order"]
    filled = (batting.join(lineups, "game_id").select("*", i.alias("i"), n.alias("n"))
              .withColumn("batting_order", F.when(take, slot).otherwise(F.col("batting_order")))
              .select(*batting.columns))
    return batting.join(open_games, "game_id", "left_anti").unionByName(filled)


def fill_batting_order(batting: DataFrame, games: DataFrame, boxscore_feed: DataFrame,
                       min_lines: int = 18) -> DataFrame:
    """Positional fill: the i-th stored line of a game (by line_no) takes the i-th lineup slot.

    The lineup lists away slots then home slots. Only games with an unset
    slot, a lineup and at least ``min_lines`` lines change, and only their
    first ``min_lines`` lines.
    """
    return _positional_fill(batting, games, boxscore_feed, ["line_no", "player_id"], min_lines)


def backfill_players(players: DataFrame, batting: DataFrame, pitching: DataFrame,
                     people: DataFrame) -> DataFrame:
    """Stored players plus person rows for line player ids not stored yet."""
    ids = batting.select("player_id").union(pitching.select("player_id")).distinct()
    wanted = ids.join(players.select("player_id"), "player_id", "left_anti")
    return insert_players_if_absent(players, people.join(wanted, "player_id", "left_semi"))


def patch_coordinates(plays: DataFrame, worklist: DataFrame, games: DataFrame,
                      play_feed: DataFrame) -> DataFrame:
    """Fill coordinates of listed plays from the latest parseable landing of their game.

    In that landing the first play with the listed index is used; its own hit
    data wins over hit data in its events. Stored rows change only when both
    coordinates are present. Only landings of listed games are parsed.
    """
    listed = (worklist.select("game_id", "at_bat_index").filter(F.col("at_bat_index").isNotNull())
              .distinct().join(games.select("game_id", F.col("game_pk").alias("key")), "game_id"))
    landed = with_hit_data(latest_listed_plays(play_feed, listed), own_or_event_hit_data(F.col("p")))
    x, y = (decimal_or_null(F.col(f"hit.coordinates.{c}"), LOOSE_DECIMAL_TEXT) for c in ("coordX", "coordY"))
    patch = (landed.select("game_id", "at_bat_index", x.alias("x"), y.alias("y"))
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    # One left join: the patch holds at most one row per key, so stored rows
    # (repeated ones included) are neither lost nor multiplied.
    joined = plays.join(patch, ["game_id", "at_bat_index"], "left")
    return (joined.withColumn("coord_x", F.coalesce(F.col("x"), F.col("coord_x")))
            .withColumn("coord_y", F.coalesce(F.col("y"), F.col("coord_y")))
            .select(*plays.columns))
