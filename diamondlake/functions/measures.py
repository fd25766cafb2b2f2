"""Batting measures as exact, half-up rounded ratios of group sums.

Rates are computed from integer sums with integer arithmetic, so the result
does not depend on the order in which partial sums are combined and a value
that lies exactly on a rounding boundary (201/400 = .5025) always rounds up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"

# Linear weights of wOBA, in hundredths: walks and hit-by-pitch, single,
# double, triple, home run (0.69, 0.89, 1.27, 1.62, 2.10).
WOBA_WEIGHTS_X100 = {"bb_hbp": 69, "single": 89, "double": 127, "triple": 162, "home_run": 210}

# Statuses that count a game as completed for the season status checks, and
# the narrower pair used when selecting games for a date-range load.
COMPLETED_STATUSES = ("Final", "Completed", "Game Over")
RANGE_LOAD_STATUSES = ("Final", "Completed")


def zero_if_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def total(c: str) -> Column:
    """Group sum with NULL values counting as 0, as a long; 0 for an empty group."""
    return F.coalesce(F.sum(zero_if_null(c).cast("long")), F.lit(0).cast("long"))


def round_ratio(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """round(scale * num / den, places), half away from zero, computed exactly.

    ``num`` and ``den`` are integral columns; the result is a double, NULL
    when ``den`` is 0 or NULL.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    m = scale * 10 ** places
    q = F.call_function("div", F.abs(n) * F.lit(2 * m) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(10 ** places))


def obp_parts(h: Column, bb: Column, hbp: Column, ab: Column, sf: Column) -> tuple[Column, Column]:
    return h + bb + hbp, ab + bb + hbp + sf


def slg_parts(h: Column, d2: Column, d3: Column, hr: Column, ab: Column) -> tuple[Column, Column]:
    return h + d2 + 2 * d3 + 3 * hr, ab


def ops_value(h, d2, d3, hr, bb, hbp, ab, sf, places: int = 3) -> Column:
    """OBP + SLG from unrounded parts, rounded once; NULL if either is undefined."""
    on, od = obp_parts(h, bb, hbp, ab, sf)
    sn, sd = slg_parts(h, d2, d3, hr, ab)
    on, od, sn, sd = (x.cast(_WIDE) for x in (on, od, sn, sd))
    return F.when((od != 0) & (sd != 0), round_ratio(on * sd + sn * od, od * sd, places))


def woba_value(h, d2, d3, hr, bb, hbp, ab, sf, places: int = 3) -> Column:
    w = WOBA_WEIGHTS_X100
    singles = h - d2 - d3 - hr
    num = (F.lit(w["bb_hbp"]) * (bb + hbp) + F.lit(w["single"]) * singles
           + F.lit(w["double"]) * d2 + F.lit(w["triple"]) * d3 + F.lit(w["home_run"]) * hr)
    den = (ab + bb + hbp + sf) * F.lit(100)
    return round_ratio(num, den, places)


BATTING_SUM_COLUMNS = ("at_bats", "hits", "doubles", "triples", "home_runs", "walks",
                       "hit_by_pitch", "sacrifice_flies")


def batting_sums(prefix: str = "", condition: Column | None = None,
                 null_when_empty: bool = False) -> list[Column]:
    """Sums of the counting columns the rates need, named ``<prefix><column>``.

    With a condition, only matching lines are summed; with
    ``null_when_empty`` a group without matching lines sums to NULL.
    """
    out = []
    for c in BATTING_SUM_COLUMNS:
        value = zero_if_null(c).cast("long")
        if condition is not None:
            value = F.when(condition, value)
        agg = F.sum(value)
        if not null_when_empty:
            agg = F.coalesce(agg, F.lit(0).cast("long"))
        out.append(agg.alias(prefix + c))
    return out


def rate_columns(prefix: str = "") -> dict[str, Column]:
    """AVG, OBP, SLG and OPS from the sums produced by :func:`batting_sums`."""
    g = {c: F.col(prefix + c) for c in BATTING_SUM_COLUMNS}
    ab, h, d2, d3, hr = g["at_bats"], g["hits"], g["doubles"], g["triples"], g["home_runs"]
    bb, hbp, sf = g["walks"], g["hit_by_pitch"], g["sacrifice_flies"]
    on, od = obp_parts(h, bb, hbp, ab, sf)
    sn, sd = slg_parts(h, d2, d3, hr, ab)
    return {
        "avg": round_ratio(h, ab, 3),
        "obp": round_ratio(on, od, 3),
        "slg": round_ratio(sn, sd, 3),
        "ops": ops_value(h, d2, d3, hr, bb, hbp, ab, sf),
        "woba": woba_value(h, d2, d3, hr, bb, hbp, ab, sf),
    }
