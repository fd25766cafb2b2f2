"""What a lineup is expected to score, and how that changes with the place of its ninth hitter.

Each slot's batting gives its chances of a walk, single, double, triple, home run or
out. With those, an inning is a Markov chain over who bats and which bases are
taken: every matrix below has one row per such state, nine hitters times eight sets of bases.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.functions.measures import batting_sums

SLOTS, INNINGS, OUTS = 9, 9, 3
_BASES = 8  # bit 0 is first base, bit 2 third
_EVENTS = ("walk", "single", "double", "triple", "home_run", "out")


def _advance(event: int, bases: int) -> tuple[int, int]:
    """Bases taken and runs scored after a walk (0) or a hit of ``event`` bases."""
    if event == 0:
        return (bases | bases + 1) & 7, int(bases == 7)
    moved = bases << event | 1 << event - 1
    return moved & 7, (moved >> 3).bit_count()


def _expected_runs(chances: np.ndarray) -> np.ndarray:
    """Runs in nine innings for each lineup of ``chances``, an array of lineups x hitters x events."""
    n, states = len(chances), SLOTS * _BASES
    safe, runs = np.zeros((n, states, states)), np.zeros((n, states, 1))
    out = np.zeros((n, states, states))
    for hitter in range(SLOTS):
        following = (hitter + 1) % SLOTS * _BASES
        for bases in range(_BASES):
            state = hitter * _BASES + bases
            out[:, state, following + bases] = chances[:, hitter, -1]
            for event in range(len(_EVENTS) - 1):
                after, scored = _advance(event, bases)
                safe[:, state, following + after] += chances[:, hitter, event]
                runs[:, state, 0] += scored * chances[:, hitter, event]
    # Until the next out: runs, and the state in which that out leaves the inning.
    solved = np.linalg.solve(np.eye(states) - safe, np.concatenate([runs, out], axis=2))
    until_out, next_out = solved[:, :, :1], solved[:, :, 1:]
    inning, end = until_out, next_out
    for _ in range(OUTS - 1):
        inning, end = until_out + next_out @ inning, next_out @ end
    # Innings start with empty bases; what matters at their end is only who bats next.
    inning = inning[:, ::_BASES, 0]
    leads = end[:, ::_BASES].reshape(n, SLOTS, SLOTS, _BASES).sum(axis=3)
    total, first = np.zeros(n), np.tile(np.eye(SLOTS)[0], (n, 1))
    for _ in range(INNINGS):
        total += (first * inning).sum(axis=1)
        first = np.einsum("ni,nij->nj", first, leads)
    return total


def _runs_by_place(lineups: pd.Series) -> pd.Series:
    """For each lineup (its slots' chances in one list), the runs with the last hitter in places one to nine."""
    orders = [[*range(place), SLOTS - 1, *range(place, SLOTS - 1)] for place in range(SLOTS)]
    found = []
    for lineup in lineups:
        chances = np.array(lineup, dtype=float).reshape(SLOTS, len(_EVENTS))
        valid = ((chances >= 0) & (chances <= 1)).all() and chances[:, -1].any()
        found.append(_expected_runs(chances[orders]).tolist() if valid else [None] * SLOTS)
    return pd.Series(found, dtype=object)


def batting_order_what_if(batting: DataFrame, games: DataFrame) -> DataFrame:
    """Expected runs of every team-season's lineup with its ninth hitter in each of the nine places.

    The other hitters keep their order. Runners move as many bases as the batter on a
    hit, only if forced on a walk, and never on an out. Lines of unknown games and
    without a slot don't count; team-seasons with a slot that never batted have no rows.
    ``expected_runs`` is NULL where counts contradict each other (a chance outside 0 to
    1) or no hitter ever makes an out, as an inning would not end.
    """
    lines = batting.filter(F.col("batting_order").between(1, SLOTS)).drop("season")
    slots = (lines.join(games.select("game_id", "season"), "game_id")
             .groupBy("season", "team_id", "batting_order").agg(*batting_sums())
             .withColumn("walk", F.col("walks") + F.col("hit_by_pitch"))
             .withColumn("single", F.expr("hits - doubles - triples - home_runs"))
             .withColumn("out", F.expr("at_bats - hits + sacrifice_flies"))
             .withColumn("pa", F.expr("at_bats + walk + sacrifice_flies")).filter("pa > 0"))
    counts = dict(zip(_EVENTS, ("walk", "single", "doubles", "triples", "home_runs", "out"), strict=True))
    chances = F.array(*[F.col(c) / F.col("pa") for c in counts.values()])
    # At most nine slots for each team and season.
    lineups = (slots.groupBy("season", "team_id")
               .agg(F.array_sort(F.collect_list(F.struct("batting_order", chances.alias("chances")))).alias("slots"))
               .filter(F.size("slots") == SLOTS))
    runs = F.pandas_udf(_runs_by_place, "array<double>")
    return (lineups.select("season", "team_id", runs(F.flatten("slots.chances")).alias("runs"))
            .select("season", "team_id", F.posexplode("runs").alias("place", "expected_runs"))
            .withColumn("place", F.col("place") + 1))
