"""Player name resolution.

Typed names resolve to player ids: a case-insensitive exact match first,
else a case-insensitive substring match in which '%' and '_' inside the
typed name act as wildcards. Each name takes the lowest matching id.

The substring match is a pattern join. To avoid comparing every name with
every player, players are indexed by the distinct character n-grams of their
lower-cased names (n = 1 to 3). A name that is itself an n-gram takes the lowest
id listed for it. Other names are joined only with players sharing
one n-gram of the longest literal (wildcard-free) part of their pattern: the
n-gram that the fewest players hold. Every real match contains that part,
so the candidate set is exact before the LIKE check. Names made only of
wildcards carry no literal part; such a name matches every player whose
name is at least as long as its count of '_', so it is matched against the
lowest id per name length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


GRAM = 3


def _grams(col, n: int):
    """Distinct substrings of length n of a string column."""
    idx = F.sequence(F.lit(1), F.greatest(F.length(col) - n + 1, F.lit(1)))
    return F.array_distinct(F.transform(idx, lambda i: col.substr(i, F.lit(n))))


def resolve_players(players: DataFrame, names: DataFrame) -> DataFrame:
    """One row per distinct name: the lowest matching player id and how it matched.

    ``names`` is read by several branches of the plan; pass a stored or staged
    table rather than an expensive computation.
    """
    people = players.select("player_id", F.lower(F.col("full_name")).alias("lname")).filter(
        F.col("lname").isNotNull() & F.col("player_id").isNotNull())
    typed = names.select("name").distinct().withColumn("lname", F.lower("name"))
    exact = typed.join(people, "lname", "left").groupBy("name").agg(F.min("player_id").alias("exact_id"))

    lname = F.lower(F.col("name"))
    # Backslash is LIKE's escape character; double it so it matches itself.
    pattern = F.concat(F.lit("%"), F.regexp_replace(lname, r"\\", r"\\\\"), F.lit("%"))
    longest = F.aggregate(F.split(lname, "[%_]"), F.lit(""),
                          lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc))
    probe = exact.filter(F.col("exact_id").isNull() & F.col("name").isNotNull()).select(
        "name", pattern.alias("pattern"), longest.alias("lit"),
        ((longest == lname) & (F.length(lname) <= GRAM)).alias("is_gram"))

    index = people.select("player_id", "lname", F.explode(F.array_distinct(F.concat(
        *[_grams(F.col("lname"), n) for n in range(1, GRAM + 1)]))).alias("gram"))
    grams = index.groupBy("gram").agg(F.count(F.lit(1)).alias("players"), F.min("player_id").alias("player_id"))
    # Any n-gram of the literal part is exact, so a name probes with its rarest
    # one: a common one ('an', 'son') would pair the name with a large share of
    # all players before the LIKE check.
    rarest = (probe.filter(F.col("lit") != "")
              .select("name", "pattern", "is_gram", F.explode(_grams(F.col("lit"), GRAM)).alias("gram"))
              .join(grams, "gram").groupBy("name", "pattern", "is_gram")
              .agg(F.min_by(F.struct("gram", "player_id"), F.struct("players", "gram")).alias("g")))
    via_gram = (rarest.filter(~F.col("is_gram")).select("name", "pattern", F.col("g.gram").alias("gram"))
                .join(index, "gram").filter(F.like(F.col("lname"), F.col("pattern")))
                .groupBy("name").agg(F.min("player_id").alias("sub_id")))
    # A name made only of wildcards matches every player whose name has at
    # least as many characters as the name has '_'. Players are reduced to
    # the lowest id per name length, a table bounded by the longest name.
    wildcard_only = probe.filter(F.col("lit") == "").select(
        "name", (F.length("name") - F.length(F.regexp_replace("name", "_", ""))).alias("needed"))
    by_length = F.broadcast(people.groupBy(F.length("lname").alias("len"))
                                     .agg(F.min("player_id").alias("player_id")))
    via_all = (wildcard_only.join(by_length, by_length["len"] >= wildcard_only["needed"])
               .groupBy("name").agg(F.min("player_id").alias("sub_id")))
    substring = (rarest.filter("is_gram").select("name", F.col("g.player_id").alias("sub_id"))
                 .unionByName(via_gram).unionByName(via_all))

    return exact.join(substring, "name", "left").select(
        "name", F.coalesce("exact_id", "sub_id").alias("player_id"),
        F.when(F.col("exact_id").isNotNull(), "exact").when(F.col("sub_id").isNotNull(), "substring")
        .alias("match"))


def map_person_ids(sightings: DataFrame, players: DataFrame) -> DataFrame:
    """The stored player behind each (``person_id``, ``name``) of another source, found by name and position.

    ``sightings`` has one row per time and ``position`` that a person was seen. A name, whatever
    its case, that one player has is that player's (``match`` 'name'). Of several players, the one at a position
    that the person was seen at is taken ('name and position'), if there is just one; else ``player_id``
    is NULL ('ambiguous'), as for names that no player has ('none').

    Players are reduced to the lowest and highest id per name, and per name and position: they
    are equal if there is one player. So a common name never pairs all its players with all its persons.
    """
    ends = [F.min("player_id").alias("low"), F.max("player_id").alias("high")]
    people = players.select("player_id", "position", F.lower("full_name").alias("lname"))
    by_name = people.groupBy("lname").agg(*ends)
    by_position = people.filter("position != ''").groupBy("lname", "position").agg(
        F.min("player_id").alias("low_at"), F.max("player_id").alias("high_at"))
    seen = sightings.select("person_id", "name", "position").distinct().withColumn("lname", F.lower("name"))
    found = (seen.join(by_name, "lname", "left").join(by_position, ["lname", "position"], "left").groupBy("person_id", "name")
             .agg(*[F.min(c).alias(c) for c in ("low", "high", "low_at")], F.max("high_at").alias("high_at")))
    match = F.expr("""CASE WHEN low IS NULL THEN 'none' WHEN low = high THEN 'name'
                           WHEN low_at = high_at THEN 'name and position' ELSE 'ambiguous' END""")
    return found.select("person_id", "name", F.expr("CASE WHEN low = high THEN low WHEN low_at = high_at THEN low_at END")
                        .alias("player_id"), match.alias("match"))
