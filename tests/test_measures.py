"""Exact half-up rounding of ratios and the batting measures."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from diamondlake.functions.measures import ops_value, round_ratio, woba_value


def _half_up(num: int, den: int, places: int, scale: int = 1):
    if den == 0:
        return None
    q = Fraction(scale * num, den) * 10 ** places
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10 ** places


def test_boundary_rounds_up(spark):
    df = spark.createDataFrame([(201, 400), (1, 3), (2, 3), (0, 5), (5, 0), (-201, 400)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 3)).collect()]
    assert got == [0.503, 0.333, 0.667, 0.0, None, -0.503]


def test_percent_and_one_place(spark):
    df = spark.createDataFrame([(1, 8), (3, 16)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1, 100)).collect()]
    assert got == [12.5, 18.8]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(0, 10 ** 9)), min_size=1, max_size=20))
def test_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 3)).collect()]
    assert got == [_half_up(n, d, 3) for n, d in pairs]


def test_ops_uses_unrounded_parts(spark):
    # OBP 50/154 = .3246..., SLG 85/200 = .425: OPS is .750, not .325 + .425.
    df = spark.createDataFrame([(40, 5, 0, 0, 10, 0, 200, 0)],
                               "h long, d2 long, d3 long, hr long, bb long, hbp long, ab long, sf long")
    c = [F.col(x) for x in ("h", "d2", "d3", "hr", "bb", "hbp", "ab", "sf")]
    h, d2, d3, hr, bb, hbp, ab, sf = 40, 5, 0, 0, 10, 0, 200, 0
    want = _half_up((h + bb + hbp) * ab + (h + d2 + 2 * d3 + 3 * hr) * (ab + bb + hbp + sf),
                    (ab + bb + hbp + sf) * ab, 3)
    assert df.select(ops_value(*c)).first()[0] == want


def test_woba_weights(spark):
    df = spark.createDataFrame([(10, 2, 1, 1, 3, 1, 30, 1)],
                               "h long, d2 long, d3 long, hr long, bb long, hbp long, ab long, sf long")
    c = [F.col(x) for x in ("h", "d2", "d3", "hr", "bb", "hbp", "ab", "sf")]
    num = 69 * 4 + 89 * 6 + 127 * 2 + 162 * 1 + 210 * 1
    assert df.select(woba_value(*c)).first()[0] == _half_up(num, 100 * 35, 3)
