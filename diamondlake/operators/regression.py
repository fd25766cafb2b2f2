"""Least-squares runs models over team-season features.

A two-feature ordinary least-squares fit with intercept has a closed form in
population (co)variances, so the whole fit is one aggregation pass: with
s11, s22, s12, s1y, s2y, syy and det = s11*s22 - s12^2,
b1 = (s22*s1y - s12*s2y) / det, b2 = (s11*s2y - s12*s1y) / det,
intercept = mean(y) - b1*mean(x1) - b2*mean(x2) and
R^2 = (b1*s1y + b2*s2y) / syy. Fits with fewer than three rows, collinear
features or a constant target give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative size below which det is treated as zero (collinear features).
COLLINEAR_TOLERANCE = 1e-12


def _fit_aggs(x1: Column, x2: Column, y: Column, keep: Column | None = None) -> list[Column]:
    n = F.count(F.lit(1)) if keep is None else F.count_if(keep)
    return [
        n.alias("n"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"), F.var_pop(y).alias("syy"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
    ]


def _solve(df: DataFrame) -> DataFrame:
    """Adds b1, b2, intercept and r2 (NULL for degenerate fits) to the moments."""
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = ((F.col("n") >= 3) & (F.col("syy") > 0)
          & (det > F.lit(COLLINEAR_TOLERANCE) * F.col("s11") * F.col("s22")))
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    out = df.withColumn("b1", F.when(ok, b1)).withColumn("b2", F.when(ok, b2))
    return (out.withColumn("intercept", F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2"))
            .withColumn("r2", (F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y")) / F.col("syy")))


def _complete(features: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def fit_runs_model(features: DataFrame, x1: str = "ops_9", x2: str = "ops_1_8",
                   y: str = "runs_per_game", metric: str = "ops") -> DataFrame:
    """One-row fit of y on x1 and x2: coefficients, intercept, in-sample R^2 and n."""
    rows = _complete(features, [x1, x2, y])
    m = _solve(rows.agg(*_fit_aggs(F.col(x1), F.col(x2), F.col(y))))
    return m.select(F.lit(metric).alias("metric"), F.col("b1").alias("coef_9"),
                    F.col("b2").alias("coef_1_8"), "intercept", F.col("r2").alias("r_squared"),
                    F.col("n").cast("long").alias("n"))


def _runs_models(features: DataFrame) -> DataFrame:
    """Moments and solutions of the OPS and the wOBA model, from one aggregation pass."""
    y = F.col("runs_per_game")
    models = {"OPS": ("ops_9", "ops_1_8"), "wOBA": ("wOBA_9", "wOBA_1_8")}
    aggs = []
    for name, (a, b) in models.items():
        keep = F.col(a).isNotNull() & F.col(b).isNotNull() & y.isNotNull()
        x1, x2, yy = (F.when(keep, c) for c in (F.col(a), F.col(b), y))
        aggs += [F.struct(*[agg for agg in _fit_aggs(x1, x2, yy, keep)]).alias(name)]
    moments = features.agg(*aggs)
    per_model = moments.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("Metric"), F.col(f"`{name}`.*")) for name in models])).alias("m"))
    return _solve(per_model.select("m.*"))


def compare_runs_models(features: DataFrame) -> DataFrame:
    """OPS and wOBA models side by side.

    Always two rows; a model without enough rows has NULL values.
    """
    return _runs_models(features).select("Metric", F.col("b1").alias("Coefficient_9"), F.col("b2").alias("Coefficient_1_8"),
                                         F.col("r2").alias("R_squared")).orderBy("Metric")


def score_scenario_table(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Predicted runs per game for every row of a table of scenarios.

    ``scenarios`` has ``metric`` ('OPS' or 'wOBA'), ``current_9``, ``current_1_8``
    and ``new_9``; its other columns are kept. Adds ``current_runs``,
    ``new_runs`` and their ``difference``, NULL where the metric has no model.
    """
    models = _runs_models(features).select(F.col("Metric").alias("metric"), "intercept", "b1", "b2")
    rest = F.col("intercept") + F.col("b2") * F.col("current_1_8")
    return (scenarios.join(F.broadcast(models), "metric", "left")  # two rows
            .withColumn("current_runs", rest + F.col("b1") * F.col("current_9"))
            .withColumn("new_runs", rest + F.col("b1") * F.col("new_9"))
            .withColumn("difference", F.col("new_runs") - F.col("current_runs")).drop("intercept", "b1", "b2"))


def _per_metric(**metrics: dict[str, str]) -> Column:
    """One row per metric, its columns taken from those named for it."""
    return F.inline(F.array(*[F.struct(F.lit(metric).alias("metric"), *[F.col(c).alias(name) for name, c in columns.items()])
                              for metric, columns in metrics.items()]))


def ninth_hitter_what_if(features: DataFrame, hitters: DataFrame) -> DataFrame:
    """Every team-season with its ninth hitter replaced by each regular one of the season.

    ``features`` are team-season features and ``hitters`` the season, id, team
    name, OPS and wOBA of regular ninth hitters. A season has a bounded number of
    both, so their pairs grow with the number of seasons only.
    """
    current = features.select("season", "team_name", _per_metric(
        OPS={"current_9": "ops_9", "current_1_8": "ops_1_8"}, wOBA={"current_9": "wOBA_9", "current_1_8": "wOBA_1_8"}))
    new = hitters.select("season", "player_id", F.col("team_name").alias("player_team"),
                         _per_metric(OPS={"new_9": "ops"}, wOBA={"new_9": "woba"}))
    scored = score_scenario_table(features, current.join(new, ["metric", "season"]))
    return scored.select("metric", "season", "team_name", "player_id", "player_team", "current_9", "current_1_8",
                         "new_9", "current_runs", "new_runs", "difference")


def score_scenarios(features: DataFrame, delta_9: float = 0.050) -> DataFrame:
    """Predicted runs per game at the feature means and with slot-nine OPS raised by delta."""
    rows = _complete(features, ["ops_9", "ops_1_8", "runs_per_game"])
    m = _solve(rows.agg(*_fit_aggs(F.col("ops_9"), F.col("ops_1_8"), F.col("runs_per_game"))))
    base = F.col("intercept") + F.col("b1") * F.col("m1") + F.col("b2") * F.col("m2")
    changed = F.col("intercept") + F.col("b1") * (F.col("m1") + F.lit(delta_9)) + F.col("b2") * F.col("m2")
    return m.select(F.col("m1").alias("base_ops_9"), F.col("m2").alias("base_ops_1_8"),
                    base.alias("baseline_runs"), changed.alias("scenario_runs"),
                    (changed - base).alias("difference"))
