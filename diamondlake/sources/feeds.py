"""Parsers for landed JSON feeds.

A landing is one fetched payload: ``key`` (what was requested), ``sequence``
(landing order), ``fetched_at`` and ``payload`` (raw text). Landings may be
replayed as identical rows, may be truncated or not JSON at all, and the same
key may land again with newer content.

Every parser reads scalars as text and types them with the lenient helpers,
so one odd value never voids a whole payload. Landings that are not valid
JSON yield no rows and are listed by :func:`payload_quarantine`. Nested
lists are unpacked with array functions inside each row; the only shuffles
are the joins to ``games`` and the per-key choice of the winning landing.

Each payload is parsed exactly once. Conditions on parsed fields are folded
into the arrays that are exploded rather than written as filters: the
optimizer pushes a filter below the projection that parses the payload and
would parse it again to evaluate the condition. A payload that is not valid
JSON contributes nothing, even where Spark could read a prefix of it. Jobs that
take several kinds of rows from the same landings parse them once with
:func:`read_landings`, store the result and hand it to the parsers below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.text import LOOSE_DECIMAL_TEXT, decimal_or_null, int_or_null, int_or_zero, lenient_date

# Payload schemas. Every scalar is read as text and typed afterwards.
TEAM_SCHEMA = ("teams array<struct<id string, name string, abbreviation string, fileCode string, "
               "division struct<name string>, league struct<name string>>>")
SCHEDULE_SCHEMA = ("array<struct<game_id string, game_date string, season string, game_type string, "
                   "status string, home_id string, away_id string, home_score string, "
                   "away_score string, venue_name string>>")
_BATTER = ("struct<personId string, name string, position string, batSide string, pitchHand string, "
           "ab string, r string, h string, doubles string, triples string, hr string, rbi string, "
           "bb string, k string, sb string>")
_PITCHER = ("struct<personId string, name string, position string, batSide string, pitchHand string, "
            "ip string, h string, r string, er string, bb string, k string, hr string>")
_SIDE = "struct<players map<string, struct<battingOrder string>>>"
BOXSCORE_SCHEMA = (f"gameId string, teamInfo struct<away struct<id string>, home struct<id string>>, "
                   f"awayBatters array<{_BATTER}>, homeBatters array<{_BATTER}>, "
                   f"awayPitchers array<{_PITCHER}>, homePitchers array<{_PITCHER}>, "
                   f"away {_SIDE}, home {_SIDE}")
_PLAY = ("struct<playId string, atBatIndex string, playEndTime string, "
         "about struct<inning string, halfInning string>, "
         "result struct<eventType string, description string, type string, rbi string, "
         "runners array<struct<runs string>>>, "
         "matchup struct<batter struct<id string>, pitcher struct<id string>>, "
         "count struct<outs string, balls string, strikes string>, "
         "pitchData struct<pitchType string, startSpeed string>, "
         "runners array<struct<movement struct<end string>, details struct<runner struct<id string>>>>, "
         "playEvents array<struct<hitData string>>, hitData string>")
PLAY_SCHEMA = f"allPlays array<{_PLAY}>"
HIT_SCHEMA = ("launchSpeed string, launchAngle string, totalDistance string, trajectory string, "
              "hardness string, location string, coordinates struct<coordX string, coordY string>")
PERSON_SCHEMA = ("people array<struct<id string, fullName string, firstName string, lastName string, "
                 "primaryPosition struct<abbreviation string>, batSide struct<code string>, "
                 "pitchHand struct<code string>>>")

PAYLOAD_SCHEMAS = {"team_feed": TEAM_SCHEMA, "schedule_feed": SCHEDULE_SCHEMA, "boxscore_feed": BOXSCORE_SCHEMA,
                   "play_feed": PLAY_SCHEMA, "person_feed": PERSON_SCHEMA}

# Value read after each payload; it only comes back if the payload is whole.
_END = "end of landing"

# Batting and pitching fields of a box-score entry and the stored columns they fill.
BATTER_FIELDS = (("ab", "at_bats"), ("r", "runs"), ("h", "hits"), ("doubles", "doubles"),
                 ("triples", "triples"), ("hr", "home_runs"), ("rbi", "rbi"), ("bb", "walks"),
                 ("k", "strikeouts"), ("sb", "stolen_bases"))
PITCHER_FIELDS = (("h", "hits_allowed"), ("r", "runs_allowed"), ("er", "earned_runs"),
                  ("bb", "walks"), ("k", "strikeouts"), ("hr", "home_runs_allowed"))

# Batting-order values that mark a starter: slot times one hundred.
STARTER_ORDERS = tuple(str(100 * slot) for slot in range(1, 10))


# The list that a payload of a feed must hold; a box score need only be an object.
_REQUIRED = {"play_feed": "allPlays", "person_feed": "people", "team_feed": "teams"}


def _elements(payload: Column, element: str, last: str) -> Column:
    """The payload and a known last value, read together as an array of ``element``.

    Spark's reader accepts more than one JSON value and ignores what follows the
    first. Here the known value comes back as the second and last element only if the
    payload is exactly one JSON value: a bracket too many ends the array early, a
    second value makes it longer. Single quotes and NaN aren't JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), payload, F.lit(f",{last}]")), f"array<{element}>", strict)


def _complete(elements: Column, last: Column) -> Column:
    """Whether the array read by :func:`_elements` has the payload and the known last value."""
    return F.coalesce((F.size(elements) == 2) & (last == _END), F.lit(False))


def _usable(payload: Column, schema: str) -> Column:
    """The parsed payload in an array of one [payload, end]; empty if it isn't JSON of the schema's kind."""
    if schema.startswith("array<"):
        read = _elements(payload, schema, f'[{{"game_id":"{_END}"}}]')
        return F.filter(F.array(read), lambda a: a[0].isNotNull() & _complete(a, F.try_element_at(a, F.lit(2))[0]["game_id"]))
    read = _elements(payload, f"struct<{schema}, landing_end string>", f'{{"landing_end":"{_END}"}}')
    return F.filter(F.array(read), lambda a: a[0].isNotNull() & _complete(a, F.try_element_at(a, F.lit(2))["landing_end"]))


def read_landings(feed: DataFrame, name: str) -> DataFrame:
    """Landings of the named feed with their payload parsed as ``j``, NULL where it can't be used.

    Every parser of this module takes these rows in place of the raw feed, so that a
    job which needs several of them parses each payload once. Only landings that belong in
    quarantine keep their ``payload``, as :func:`payload_quarantine` reads it again.
    """
    parsed = F.try_element_at(_usable(F.col("payload"), PAYLOAD_SCHEMAS[name]), F.lit(1))[0]
    # Exploding an array of one keeps the parse from being repeated for each column taken from it.
    read = feed.withColumn("j", F.explode(F.array(parsed)))
    missing = F.col(f"j.{_REQUIRED[name]}" if name in _REQUIRED else "j").isNull()
    return read.withColumn("unread", missing).withColumn("payload", F.when(missing, F.col("payload")))


def _parsed(feed: DataFrame, schema: str) -> DataFrame:
    """Landings whose payload is valid JSON, with the payload parsed once as ``j``.

    Valid JSON of an unexpected shape yields no fields; a schedule must be an array.
    The rows are kept or dropped by exploding a zero- or one-element array rather than by
    a filter, which the optimizer would push below the parse and repeat it.
    """
    if "j" in feed.columns:
        return feed.filter(F.col("j").isNotNull())
    return feed.withColumn("j", F.explode(_usable(F.col("payload"), schema))).withColumn("j", F.col("j")[0])


def _known(df: DataFrame, games: DataFrame, key: str = "key") -> DataFrame:
    return df.join(games.select(F.col("game_pk").alias(key), "game_id"), key)


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


# ---- teams -------------------------------------------------------------------------------

def parse_teams(team_feed: DataFrame) -> DataFrame:
    """Candidate team rows from every parseable team landing, with sequence and position."""
    p = _parsed(team_feed, TEAM_SCHEMA).select("sequence", F.posexplode("j.teams").alias("pos", "t"))
    p = p.select("sequence", "pos", int_or_null(F.col("t.id"), "long").alias("team_id"),
                 F.col("t.name").alias("team_name"),
                 _blank(F.coalesce(F.col("t.abbreviation"), F.col("t.fileCode"))).alias("team_abbr"),
                 _blank(F.col("t.division.name")).alias("division"),
                 _blank(F.col("t.league.name")).alias("league"))
    return p.filter(F.col("team_id").isNotNull() & F.col("team_name").isNotNull() & (F.col("team_name") != ""))


def latest_by_key(rows: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    A max_by aggregation, so partial aggregation runs before the shuffle and a
    hot key never gathers all of its rows in one task.
    """
    win = F.max_by(F.struct(*cols), F.struct(*order)).alias("w")
    return rows.groupBy(*key).agg(win).select(*key, *[F.col(f"w.{c}").alias(c) for c in cols])


def earliest_by_key(rows: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    win = F.min_by(F.struct(*cols), F.struct(*order)).alias("w")
    return rows.groupBy(*key).agg(win).select(*key, *[F.col(f"w.{c}").alias(c) for c in cols])


def ingest_teams(team_feed: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Teams after applying landings: the highest-sequence landing wins per team id.

    Stored teams enter the same choice as candidates older than any landing,
    so stored teams that no landing mentions stay unchanged.
    """
    cols = ["team_name", "team_abbr", "division", "league"]
    candidates = parse_teams(team_feed).select("team_id", "sequence", "pos", *cols)
    if teams is not None:
        stored = teams.select("team_id", F.lit(None).cast("bigint").alias("sequence"),
                              F.lit(None).cast("int").alias("pos"), *cols)
        candidates = stored.unionByName(candidates)
    return latest_by_key(candidates, ["team_id"], ["sequence", "pos"], cols)


# ---- schedule ----------------------------------------------------------------------------

def parse_schedule(schedule_feed: DataFrame) -> DataFrame:
    """Every usable schedule entry with its landing sequence and position."""
    entries = F.coalesce(F.col("j"), F.array().cast(SCHEDULE_SCHEMA))
    p = _parsed(schedule_feed, SCHEDULE_SCHEMA).select("sequence", F.posexplode(entries).alias("pos", "e"))
    game_date = lenient_date(F.col("e.game_date"))
    season_text = F.col("e.season")
    season = F.coalesce(F.when(season_text.rlike("^[0-9]+$"), season_text.try_cast("int")),
                        F.year(game_date))
    rows = p.select(
        "sequence", "pos", int_or_null(F.col("e.game_id"), "long").alias("game_pk"),
        game_date.alias("game_date"), season.alias("season"),
        F.coalesce(F.col("e.game_type"), F.lit("R")).alias("game_type"),
        F.coalesce(F.col("e.status"), F.lit("Unknown")).alias("status"),
        int_or_null(F.col("e.home_id"), "long").alias("home_team_id"),
        int_or_null(F.col("e.away_id"), "long").alias("away_team_id"),
        int_or_null(F.col("e.home_score")).alias("home_score"),
        int_or_null(F.col("e.away_score")).alias("away_score"),
        _blank(F.col("e.venue_name")).alias("venue_name"))
    return rows.filter(F.col("game_pk").isNotNull() & F.col("game_date").isNotNull())


SCHEDULE_COLUMNS = ["game_date", "season", "game_type", "status", "home_team_id", "away_team_id",
                    "home_score", "away_score", "venue_name"]


def ingest_schedule(schedule_feed: DataFrame) -> DataFrame:
    """One current row per feed game id: highest sequence, then last entry, wins."""
    return latest_by_key(parse_schedule(schedule_feed), ["game_pk"], ["sequence", "pos"],
                         SCHEDULE_COLUMNS)


# ---- box scores --------------------------------------------------------------------------

def _tag_side(side: str):
    return lambda e: F.struct(F.lit(side).alias("side"), e.alias("e"))


def _sighting(tag: str):
    return lambda e: F.struct(F.lit(tag).alias("list"), e["personId"].alias("personId"),
                              e["name"].alias("name"), e["position"].alias("position"),
                              e["batSide"].alias("batSide"), e["pitchHand"].alias("pitchHand"))


def _entries(lists: list[tuple[str, str]]) -> Column:
    """Concatenated entries of the named lists, tagged with their side, non-header only."""
    tagged = [F.transform(F.coalesce(F.col(f"j.{name}"), F.array()), _tag_side(side))
              for name, side in lists]
    allv = F.concat(*tagged)
    return F.filter(allv, lambda x: F.coalesce(int_or_null(x["e"]["personId"], "long"), F.lit(0)) != 0)


def _side_team(side: Column) -> Column:
    return F.when(side == "away", int_or_null(F.col("j.teamInfo.away.id"), "long")).otherwise(
        int_or_null(F.col("j.teamInfo.home.id"), "long"))


def parse_batting(boxscore_feed: DataFrame) -> DataFrame:
    """Batting entries of every parseable box score: away then home, headers dropped."""
    p = _parsed(boxscore_feed, BOXSCORE_SCHEMA)
    ex = p.select("key", "sequence", "j", F.posexplode(_entries([("awayBatters", "away"),
                                                               ("homeBatters", "home")])).alias("line_no", "x"))
    return ex.select(
        "key", "sequence", "line_no", int_or_null(F.col("x.e.personId"), "long").alias("player_id"),
        _side_team(F.col("x.side")).alias("team_id"),
        *[int_or_zero(F.col(f"x.e.{src}")).alias(dst) for src, dst in BATTER_FIELDS])


def ingest_batting(boxscore_feed: DataFrame, games: DataFrame, replays_once: bool = True) -> DataFrame:
    """Batting lines of known games, one per landing and kept entry (replays once).

    Merging jobs pass ``replays_once=False``: their per-key choice of the
    latest landing already collapses replayed copies, so the separate
    shuffle that drops them is skipped.
    """
    rows = _known(parse_batting(boxscore_feed), games)
    if replays_once:
        rows = rows.dropDuplicates(["sequence", "line_no"])
    return rows.select("sequence", "line_no", "game_id", "player_id", "team_id",
                       *[dst for _, dst in BATTER_FIELDS])


def parse_pitching(boxscore_feed: DataFrame) -> DataFrame:
    p = _parsed(boxscore_feed, BOXSCORE_SCHEMA)
    ex = p.select("key", "sequence", "j", F.posexplode(_entries([("awayPitchers", "away"),
                                                               ("homePitchers", "home")])).alias("line_no", "x"))
    return ex.select(
        "key", "sequence", "line_no", int_or_null(F.col("x.e.personId"), "long").alias("player_id"),
        _side_team(F.col("x.side")).alias("team_id"),
        F.coalesce(decimal_or_null(F.col("x.e.ip"), LOOSE_DECIMAL_TEXT), F.lit(0.0)).alias("innings_pitched"),
        *[int_or_zero(F.col(f"x.e.{src}")).alias(dst) for src, dst in PITCHER_FIELDS])


def ingest_pitching(boxscore_feed: DataFrame, games: DataFrame, replays_once: bool = True) -> DataFrame:
    """Pitching lines of known games, innings kept in stored notation (replays once unless merging)."""
    rows = _known(parse_pitching(boxscore_feed), games)
    if replays_once:
        rows = rows.dropDuplicates(["sequence", "line_no"])
    return rows.select("sequence", "line_no", "game_id", "player_id", "team_id", "innings_pitched",
                       *[dst for _, dst in PITCHER_FIELDS])


def unknown_game_landings(boxscore_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score landings whose key is not a known game, one row per sequence."""
    return (boxscore_feed.select("key", "sequence").dropDuplicates(["sequence"])
            .join(games.select(F.col("game_pk").alias("key")), "key", "left_anti"))


def _sightings() -> Column:
    """Everyone in a parsed box score, away batters first, home pitchers last."""
    lists = [("awayBatters", "a"), ("awayPitchers", "b"), ("homeBatters", "c"), ("homePitchers", "d")]
    return F.concat(*[F.transform(F.coalesce(F.col(f"j.{n}"), F.array()), _sighting(tag)) for n, tag in lists])


def landed_persons(boxscore_feed: DataFrame) -> DataFrame:
    """``person_id``, ``name`` and ``position`` of every named entry in every landed box score, of known games or not."""
    people = F.transform(_sightings(), lambda x: F.struct(
        int_or_null(x["personId"], "long").alias("person_id"), x["name"].alias("name"), _blank(x["position"]).alias("position")))
    named = F.filter(people, lambda x: (x["person_id"] != 0) & (x["name"] != ""))
    return _parsed(boxscore_feed, BOXSCORE_SCHEMA).select(F.inline(named))


PLAYER_COLUMNS = ["full_name", "first_name", "last_name", "position", "bat_side", "pitch_hand"]


def _split_name(name: Column) -> tuple[Column, Column]:
    first = F.substring_index(name, " ", 1)
    cut = F.instr(name, " ")
    last = F.when(cut > 0, name.substr(cut + 1, F.length(name))).otherwise(F.lit(""))
    return first, last


def players_from_boxscores(boxscore_feed: DataFrame, games: DataFrame) -> DataFrame:
    """One player row per person seen in box scores of known games, first sighting winning."""
    p = _parsed(boxscore_feed, BOXSCORE_SCHEMA).join(
        games.select(F.col("game_pk").alias("key")), "key", "left_semi")
    ex = p.select("sequence", F.posexplode(_sightings()).alias("pos", "x"))
    name = _blank(F.col("x.name"))
    first, last = _split_name(name)
    rows = ex.select(
        "sequence", "pos", int_or_null(F.col("x.personId"), "long").alias("player_id"),
        name.alias("full_name"), first.alias("first_name"), last.alias("last_name"),
        _blank(F.col("x.position")).alias("position"), _blank(F.col("x.batSide")).alias("bat_side"),
        _blank(F.col("x.pitchHand")).alias("pitch_hand"))
    rows = rows.filter(F.col("player_id").isNotNull() & (F.col("player_id") != 0))
    return earliest_by_key(rows, ["player_id"], ["sequence", "pos"], PLAYER_COLUMNS)


def _starter_array() -> Column:
    """The starters of a parsed box score as an array of (side, batting_order, player_id).

    Starters are map entries whose battingOrder is exactly 100, 200, ... 900
    and whose key is 'ID' followed by the player id; a player listed twice
    on one side counts once. Away entries come before home entries.
    """
    def side_starters(side: str) -> Column:
        entries = F.map_entries(F.coalesce(F.col(f"j.{side}.players"),
                                           F.create_map().cast("map<string,struct<battingOrder:string>>")))
        typed = F.transform(entries, lambda e: F.struct(
            F.lit(side).alias("side"),
            F.when(e["value"]["battingOrder"].isin(*STARTER_ORDERS),
                   (e["value"]["battingOrder"].cast("int") / 100).cast("int")).alias("batting_order"),
            F.regexp_extract(e["key"], r"^ID([0-9]+)$", 1).try_cast("long").alias("player_id")))
        kept = F.filter(typed, lambda x: x["batting_order"].isNotNull() & x["player_id"].isNotNull())
        return F.array_sort(kept)

    both = F.concat(side_starters("away"), side_starters("home"))
    # array_sort orders by (side, batting_order, player_id); drop a repeated player per side.
    return F.filter(both, lambda x, i: (i == 0) | ~F.exists(
        F.slice(both, F.lit(1), i), lambda y: (y["side"] == x["side"]) & (y["player_id"] == x["player_id"])))


def _landing_lineups(boxscore_feed: DataFrame) -> DataFrame:
    """Per landing that parses and carries gameId: key, game_pk, sequence, its starters
    array, and whether any entry, whatever its key, is a starter's."""
    p = _parsed(boxscore_feed, BOXSCORE_SCHEMA)
    game_pk = int_or_null(F.col("j.gameId"), "long")
    any_starter = F.exists(F.concat(*(F.coalesce(F.map_values(f"j.{side}.players"), F.array())
                                      for side in ("away", "home"))),
                           lambda entry: F.coalesce(entry["battingOrder"].isin(*STARTER_ORDERS), F.lit(False)))
    per_landing = p.select("key", "sequence", game_pk.alias("game_pk"), any_starter.alias("any_starter"),
                           F.when(F.col("j.gameId").isNotNull(), _starter_array()).alias("starters"))
    # One row per landing that carries a usable gameId; the array is exploded,
    # so the condition stays inside the projection that parses the payload.
    return per_landing.select(
        "key", "sequence", F.explode(F.when(F.col("game_pk").isNotNull(), F.array(F.struct(
            "game_pk", "starters", "any_starter")))).alias("l")).select(
        "key", "sequence", "l.game_pk", "l.starters", "l.any_starter")


def starting_lineups(boxscore_feed: DataFrame) -> DataFrame:
    """Starters (batting order exactly 100, 200, ... 900) of every landing that carries gameId."""
    landings = _landing_lineups(boxscore_feed).dropDuplicates(["sequence"])
    starters = landings.select("sequence", "game_pk", F.explode("starters").alias("s"))
    return (starters.select("sequence", "game_pk", "s.side", "s.batting_order", "s.player_id")
            .orderBy("sequence", "side", "batting_order", "player_id"))


def latest_lineup_arrays(boxscore_feed: DataFrame) -> DataFrame:
    """Per game_pk, the starters array of its highest-sequence landing that carries gameId.

    The array lists away starters then home starters, each side by slot; it
    is empty when that landing names no starter. The latest landing is chosen
    by a partial max_by, so each payload is parsed once and only one starters
    array per game crosses the shuffle.
    """
    return latest_by_key(_landing_lineups(boxscore_feed), ["game_pk"], ["sequence"], ["starters"])


def latest_starter_flags(boxscore_feed: DataFrame) -> DataFrame:
    """Per requested game (``game_pk``), whether its latest landing that carries gameId lists a starter."""
    found = latest_by_key(_landing_lineups(boxscore_feed), ["key"], ["sequence"], ["any_starter"])
    return found.withColumnRenamed("key", "game_pk")


def latest_lineups(boxscore_feed: DataFrame) -> DataFrame:
    """Starters of the highest-sequence landing per game that parses and carries gameId.

    One row per (game_pk, side, player_id); games whose latest such landing
    lists no starter appear once with NULL side, slot and player.
    """
    chosen = latest_lineup_arrays(boxscore_feed).select("game_pk", F.explode_outer("starters").alias("s"))
    return chosen.select("game_pk", "s.side", "s.batting_order", "s.player_id")


# ---- people ------------------------------------------------------------------------------

def parse_people(person_feed: DataFrame) -> DataFrame:
    """Usable person landings: the first person has a non-empty full name."""
    first = F.slice(F.coalesce(F.col("j.people"), F.array()), 1, 1)
    usable = F.filter(first, lambda x: x["fullName"].isNotNull() & (x["fullName"] != ""))
    p = _parsed(person_feed, PERSON_SCHEMA).select("key", "sequence", F.explode(usable).alias("x"))
    return p.select(
        F.col("key").alias("player_id"), "sequence", F.col("x.fullName").alias("full_name"),
        _blank(F.col("x.firstName")).alias("first_name"), _blank(F.col("x.lastName")).alias("last_name"),
        _blank(F.col("x.primaryPosition.abbreviation")).alias("position"),
        _blank(F.col("x.batSide.code")).alias("bat_side"), _blank(F.col("x.pitchHand.code")).alias("pitch_hand"))


def ingest_people(person_feed: DataFrame) -> DataFrame:
    """One player row per requested id, from the lowest-sequence usable landing."""
    return earliest_by_key(parse_people(person_feed), ["player_id"], ["sequence"], PLAYER_COLUMNS)


def person_names(person_feed: DataFrame) -> DataFrame:
    """Distinct non-empty names of the first person in parseable person landings."""
    first = F.slice(F.coalesce(F.col("j.people"), F.array()), 1, 1)
    names = F.filter(F.transform(first, lambda x: x["fullName"]),
                     lambda n: n.isNotNull() & (n != ""))
    return _parsed(person_feed, PERSON_SCHEMA).select(F.explode(names).alias("name")).distinct()


# ---- plays -------------------------------------------------------------------------------

def first_hit_data(events: Column) -> Column:
    """The first playEvents hitData that is present and not an empty object, parsed."""
    nonempty = F.filter(events, lambda e: e["hitData"].isNotNull() & (e["hitData"] != "{}")
                        & (e["hitData"] != "null"))
    return F.from_json(F.try_element_at(nonempty, F.lit(1)).getField("hitData"), HIT_SCHEMA)


def last_runner_on(runners: Column, base: str) -> Column:
    """Id of the last listed runner whose movement ends on the base."""
    on = F.filter(F.coalesce(runners, F.array()), lambda r: r["movement"]["end"] == base)
    return int_or_null(F.try_element_at(on, F.lit(-1)).getField("details").getField("runner")
                       .getField("id"), "long")


def hit_columns(h: Column) -> list[Column]:
    return [decimal_or_null(h["launchSpeed"], LOOSE_DECIMAL_TEXT).alias("launch_speed"),
            decimal_or_null(h["launchAngle"], LOOSE_DECIMAL_TEXT).alias("launch_angle"),
            decimal_or_null(h["totalDistance"], LOOSE_DECIMAL_TEXT).alias("total_distance"),
            h["trajectory"].alias("trajectory"), h["hardness"].alias("hardness"),
            h["location"].alias("location"),
            decimal_or_null(h["coordinates"]["coordX"], LOOSE_DECIMAL_TEXT).alias("coord_x"),
            decimal_or_null(h["coordinates"]["coordY"], LOOSE_DECIMAL_TEXT).alias("coord_y")]


def exploded_plays(play_feed: DataFrame) -> DataFrame:
    """One row per allPlays element of every parseable landing, with its position ``pos``.

    Replayed landings appear once per copy; callers drop copies after
    projecting the few typed columns they need, so the shuffle that drops
    them moves small rows rather than whole parsed plays.
    """
    p = _parsed(play_feed, PLAY_SCHEMA)
    plays = F.coalesce(F.col("j.allPlays"), F.array().cast(f"array<{_PLAY}>"))
    return p.select("key", "sequence", F.posexplode(plays).alias("pos", "p"))


def with_hit_data(plays: DataFrame, hit: Column) -> DataFrame:
    """Plays with their hit data as ``hit``, parsed once for all columns taken from it."""
    return plays.withColumn("hit", F.explode(F.array(hit)))


def play_base_runners(play_feed: DataFrame) -> DataFrame:
    """Runners on first, second and third after each landed play (replays once)."""
    ex = exploded_plays(play_feed)
    r = F.col("p.runners")
    return ex.select("sequence", "pos", int_or_null(F.col("p.atBatIndex")).alias("at_bat_index"),
                     last_runner_on(r, "1B").alias("runner_on_first_id"),
                     last_runner_on(r, "2B").alias("runner_on_second_id"),
                     last_runner_on(r, "3B").alias("runner_on_third_id")
                     ).dropDuplicates(["sequence", "pos"]).drop("pos")


def play_hit_data(play_feed: DataFrame) -> DataFrame:
    """Batted-ball measurements of each landed play from its first non-empty event hit data."""
    ex = with_hit_data(exploded_plays(play_feed), first_hit_data(F.col("p.playEvents")))
    return ex.select("sequence", "pos", int_or_null(F.col("p.atBatIndex")).alias("at_bat_index"),
                     *hit_columns(F.col("hit"))
                     ).dropDuplicates(["sequence", "pos"]).drop("pos")


PLAY_COLUMNS = ["game_id", "play_id", "inning", "half_inning", "at_bat_index", "pitch_number",
                "event_type", "event_description", "result_type", "batter_id", "pitcher_id",
                "runner_on_first_id", "runner_on_second_id", "runner_on_third_id", "outs", "balls",
                "strikes", "count", "pitch_type", "pitch_speed", "runs_scored", "rbi",
                "launch_speed", "launch_angle", "total_distance", "trajectory", "hardness",
                "location", "coord_x", "coord_y", "play_end_time"]


def parse_plays(play_feed: DataFrame, replays_once: bool = True) -> DataFrame:
    """Play rows of every parseable landing (key and sequence kept, no game id yet).

    With ``replays_once`` false, copies of a replayed landing are kept; the
    merging jobs collapse them in their own choice of the latest landing.
    """
    ex = with_hit_data(exploded_plays(play_feed), first_hit_data(F.col("p.playEvents")))
    p = F.col("p")
    balls, strikes = int_or_null(p["count"]["balls"]), int_or_null(p["count"]["strikes"])
    first_runs = F.try_element_at(F.coalesce(p["result"]["runners"], F.array()), F.lit(1)).getField("runs")
    rows = ex.select(
        "key", "sequence", "pos",
        p["playId"].alias("play_id"), int_or_null(p["about"]["inning"]).alias("inning"),
        p["about"]["halfInning"].alias("half_inning"),
        int_or_null(p["atBatIndex"]).alias("at_bat_index"),
        F.lit(None).cast("int").alias("pitch_number"),
        p["result"]["eventType"].alias("event_type"), p["result"]["description"].alias("event_description"),
        p["result"]["type"].alias("result_type"),
        int_or_null(p["matchup"]["batter"]["id"], "long").alias("batter_id"),
        int_or_null(p["matchup"]["pitcher"]["id"], "long").alias("pitcher_id"),
        last_runner_on(p["runners"], "1B").alias("runner_on_first_id"),
        last_runner_on(p["runners"], "2B").alias("runner_on_second_id"),
        last_runner_on(p["runners"], "3B").alias("runner_on_third_id"),
        int_or_null(p["count"]["outs"]).alias("outs"), balls.alias("balls"), strikes.alias("strikes"),
        F.concat(balls.cast("string"), F.lit("-"), strikes.cast("string")).alias("count"),
        p["pitchData"]["pitchType"].alias("pitch_type"),
        decimal_or_null(p["pitchData"]["startSpeed"], LOOSE_DECIMAL_TEXT).alias("pitch_speed"),
        F.coalesce(int_or_null(first_runs), F.lit(0)).alias("runs_scored"),
        F.coalesce(int_or_null(p["result"]["rbi"]), F.lit(0)).alias("rbi"),
        *hit_columns(F.col("hit")),
        p["playEndTime"].alias("play_end_time"))
    return rows.dropDuplicates(["sequence", "pos"]) if replays_once else rows


def ingest_plays(play_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Play-by-play rows of known games, one per landed play element."""
    return known_plays(play_feed, games).select("sequence", *PLAY_COLUMNS)


# ---- validation --------------------------------------------------------------------------

def _fault(feed_name: str, payload: Column) -> Column:
    """NULL for a usable payload, else ``bad_shape`` or ``not_json``.

    Usable payloads are parsed once; only the others are read again to tell the two apart.
    """
    if feed_name == "schedule_feed":
        shaped = F.exists(F.array(_elements(payload, "array<string>", f'["{_END}"]')),
                          lambda a: _complete(a, F.try_element_at(a, F.lit(2))[0]) & a[0].isNotNull())
    else:
        field = _REQUIRED.get(feed_name)
        read = _elements(payload, f"struct<{f'{field} array<string>, ' if field else ''}landing_end string>",
                         f'{{"landing_end":"{_END}"}}')
        shaped = F.exists(F.array(read), lambda a: _complete(a, F.try_element_at(a, F.lit(2))["landing_end"])
                          & (a[0][field] if field else a[0]).isNotNull())
    json = F.exists(F.array(_elements(payload, "string", f'"{_END}"')),
                    lambda a: _complete(a, F.try_element_at(a, F.lit(2))))
    return F.when(~shaped, F.when(json, "bad_shape").otherwise("not_json"))


def fault_of_unread(feed_name: str) -> Column:
    """Why a landing from :func:`read_landings` was not read; NULL for usable ones."""
    return F.when(F.col("unread"), _fault(feed_name, F.col("payload")))


def payload_quarantine(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landings that are not JSON or have the wrong top-level shape, per feed and sequence.

    The feeds may be raw or come from :func:`read_landings`, which spares usable payloads a second parse.
    """
    out = None
    for name, feed in feeds.items():
        if "unread" in feed.columns:
            feed = feed.filter("unread")
        key = F.col("season").cast("long") if name == "team_feed" else F.col("key")
        checked = feed.select(F.lit(name).alias("feed"), "sequence", key.alias("key"), "payload")
        reason = _fault(name, F.col("payload"))
        # The reason is exploded rather than filtered on, so the payload is
        # parsed once: a filter would be pushed below the parse and repeat it.
        rows = checked.select("feed", "sequence", "key",
                              F.explode(F.filter(F.array(reason), lambda r: r.isNotNull())).alias("reason"))
        out = rows if out is None else out.unionByName(rows)
    return out.dropDuplicates(["feed", "sequence"])


def known_plays(play_feed: DataFrame, games: DataFrame, replays_once: bool = True) -> DataFrame:
    """Parsed plays of known games with landing sequence and element position."""
    return _known(parse_plays(play_feed, replays_once), games)


def own_or_event_hit_data(play: Column) -> Column:
    """The play's own non-empty hitData, else the first non-empty one among its events."""
    own = play["hitData"]
    own_ok = own.isNotNull() & (own != "{}") & (own != "null")
    return F.when(own_ok, F.from_json(own, HIT_SCHEMA)).otherwise(first_hit_data(play["playEvents"]))


def latest_listed_plays(play_feed: DataFrame, listed: DataFrame) -> DataFrame:
    """Each listed play in the highest-sequence parseable landing of its game.

    ``listed`` holds ``key``, ``game_id`` and ``at_bat_index``. Landings of other
    games are dropped before any payload is parsed, and every landing is cut to
    the listed plays before the latest is chosen. ``p`` is the first play with
    the index, or NULL.
    """
    per_game = listed.groupBy("key").agg(F.collect_set(F.struct("game_id", "at_bat_index")).alias("listed"))
    indexes = F.transform("listed", lambda x: x["at_bat_index"])
    plays = F.filter(F.coalesce(F.col("j.allPlays"), F.array().cast(f"array<{_PLAY}>")),
                     lambda p: F.array_contains(indexes, int_or_null(p["atBatIndex"])))
    landings = _parsed(play_feed.join(per_game, "key"), PLAY_SCHEMA).select(
        "key", "sequence", "listed", plays.alias("plays"))
    latest = latest_by_key(landings, ["key"], ["sequence"], ["listed", "plays"])
    return latest.select(F.explode(F.transform("listed", lambda x: F.struct(
        x["game_id"].alias("game_id"), x["at_bat_index"].alias("at_bat_index"),
        F.try_element_at(F.filter("plays", lambda p: int_or_null(p["atBatIndex"]) == x["at_bat_index"]),
                         F.lit(1)).alias("p")))).alias("x")).select("x.*")
