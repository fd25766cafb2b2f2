"""Name resolution against a brute-force scan of every player."""

from __future__ import annotations

import os
import re

from support import data_root
from diamondlake.operators.players import resolve_players
from diamondlake.sources import feeds
from diamondlake.sources.tables import Warehouse


def _like(pattern: str) -> re.Pattern:
    parts = [".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern]
    return re.compile("".join(parts), re.S)


def _brute(players: list[tuple[int, str]], names: list[str]) -> set[tuple]:
    out = set()
    for name in set(names):
        exact = [pid for pid, full in players if full is not None and full.lower() == name.lower()]
        if exact:
            out.add((name, min(exact), "exact"))
            continue
        rx = _like("%" + name.lower() + "%")
        sub = [pid for pid, full in players if full is not None and rx.fullmatch(full.lower())]
        out.add((name, min(sub), "substring") if sub else (name, None, None))
    return out


def test_made_up_names(spark):
    # Made-up players and typed names, including wildcards, accents and a backslash.
    players = [(5, "José Ramírez"), (3, "Jose Ramirez"), (9, "Al Li"), (2, "Ty Back\\slash"),
               (7, "Mary Ann O'Neil"), (8, None)]
    names = ["jose ramirez", "JOSÉ", "ram_rez", "%", "___", "______________________", "k\\s",
             "o'neil", "nobody", "a%n", "Li", "_"]
    pdf = spark.createDataFrame(players, "player_id BIGINT, full_name STRING")
    ndf = spark.createDataFrame([(n,) for n in names], "name STRING")
    got = {tuple(r) for r in resolve_players(pdf, ndf).collect()}
    assert got == _brute(players, names)


def test_names_from_person_landings(spark):
    root = os.path.join(data_root(), "sf0.01")
    w = Warehouse(spark, root)
    names = feeds.person_names(w.person_feed)
    got = {tuple(r) for r in resolve_players(w.players, names).collect()}
    players = [(r.player_id, r.full_name) for r in w.players.select("player_id", "full_name").collect()]
    assert got == _brute(players, [r.name for r in names.collect()])
