"""Runs models against NumPy least squares on the same feature rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from support import data_root
from diamondlake.operators import regression
from diamondlake.plans import analysis


def _lstsq(rows, x1, x2, y="runs_per_game"):
    X = np.array([[1.0, r[x1], r[x2]] for r in rows])
    Y = np.array([r[y] for r in rows])
    coef, *_ = np.linalg.lstsq(X, Y, rcond=None)
    resid = Y - X @ coef
    r2 = 1 - (resid @ resid) / ((Y - Y.mean()) @ (Y - Y.mean()))
    return coef, r2


@pytest.fixture(scope="module")
def features(spark):
    df = analysis.team_season_features(spark, os.path.join(data_root(), "sf0.1"))
    rows = [r.asDict() for r in df.collect()]
    assert len(rows) >= 3
    return df, rows


def test_fit_matches_numpy(features):
    df, rows = features
    got = regression.fit_runs_model(df).first()
    (b0, b1, b2), r2 = _lstsq(rows, "ops_9", "ops_1_8")
    assert got.n == len(rows)
    assert got.coef_9 == pytest.approx(b1, rel=1e-9, abs=1e-9)
    assert got.coef_1_8 == pytest.approx(b2, rel=1e-9, abs=1e-9)
    assert got.intercept == pytest.approx(b0, rel=1e-9, abs=1e-9)
    assert got.r_squared == pytest.approx(r2, rel=1e-9, abs=1e-9)


def test_compare_matches_numpy(features):
    df, rows = features
    got = {r.Metric: r for r in regression.compare_runs_models(df).collect()}
    for metric, (a, b) in {"OPS": ("ops_9", "ops_1_8"), "wOBA": ("wOBA_9", "wOBA_1_8")}.items():
        (_, b1, b2), r2 = _lstsq(rows, a, b)
        assert got[metric].Coefficient_9 == pytest.approx(b1, rel=1e-9, abs=1e-9)
        assert got[metric].Coefficient_1_8 == pytest.approx(b2, rel=1e-9, abs=1e-9)
        assert got[metric].R_squared == pytest.approx(r2, rel=1e-9, abs=1e-9)


def test_scenarios_match_numpy(features):
    df, rows = features
    got = regression.score_scenarios(df).first()
    (b0, b1, b2), _ = _lstsq(rows, "ops_9", "ops_1_8")
    m1 = np.mean([r["ops_9"] for r in rows])
    m2 = np.mean([r["ops_1_8"] for r in rows])
    assert got.base_ops_9 == pytest.approx(m1)
    assert got.baseline_runs == pytest.approx(b0 + b1 * m1 + b2 * m2, rel=1e-9)
    assert got.difference == pytest.approx(0.05 * b1, rel=1e-9, abs=1e-12)


def test_degenerate_fits_are_null(spark):
    # Made-up feature rows: two rows only, then collinear features.
    cols = "ops_9 double, ops_1_8 double, runs_per_game double, wOBA_9 double, wOBA_1_8 double"
    two = spark.createDataFrame([(0.6, 0.7, 4.0, 0.3, 0.3), (0.7, 0.8, 5.0, 0.3, 0.4)], cols)
    assert regression.fit_runs_model(two).first().coef_9 is None
    line = spark.createDataFrame([(0.1 * i, 0.2 * i, float(i), 0.1, 0.2) for i in range(1, 6)], cols)
    assert regression.fit_runs_model(line).first().r_squared is None
