"""Shared pieces of the DuckDB reference SQL that the tests compare jobs with.

The rates are written with exact integer arithmetic: round(n/d, 3) half up is
((2000*n + d) // (2*d)) / 1000 for n, d >= 0.
"""


def sums(alias: str = "", cond: str = "TRUE") -> str:
    """Sum columns (ab, h, d2, d3, hr, bb, hbp, sf) over rows matching cond."""
    cols = {"ab": "at_bats", "h": "hits", "d2": "doubles", "d3": "triples", "hr": "home_runs",
            "bb": "walks", "hbp": "hit_by_pitch", "sf": "sacrifice_flies"}
    return ", ".join(
        f"SUM(CASE WHEN {cond} THEN COALESCE({c}, 0) END)::HUGEINT AS {alias}{k}"
        for k, c in cols.items())


def rnd(num: str, den: str, places: int = 3, scale: int = 1) -> str:
    m = scale * 10 ** places
    return (f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE "
            f"((2 * {m} * ({num}) + ({den})) // (2 * ({den}))) / {10 ** places}.0 END)")


def rates(a: str = "") -> dict:
    obp_n = f"({a}h + {a}bb + {a}hbp)"
    obp_d = f"({a}ab + {a}bb + {a}hbp + {a}sf)"
    slg_n = f"({a}h + {a}d2 + 2 * {a}d3 + 3 * {a}hr)"
    slg_d = f"({a}ab)"
    woba_n = (f"(69 * ({a}bb + {a}hbp) + 89 * ({a}h - {a}d2 - {a}d3 - {a}hr) + 127 * {a}d2 "
              f"+ 162 * {a}d3 + 210 * {a}hr)")
    return {
        "avg": rnd(f"{a}h", f"{a}ab"),
        "obp": rnd(obp_n, obp_d),
        "slg": rnd(slg_n, slg_d),
        "ops": (f"(CASE WHEN {obp_d} = 0 OR {slg_d} = 0 THEN NULL ELSE "
                + rnd(f"{obp_n} * {slg_d} + {slg_n} * {obp_d}", f"{obp_d} * {slg_d}") + " END)"),
        "woba": rnd(woba_n, f"100 * {obp_d}"),
    }
