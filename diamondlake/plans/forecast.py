"""Runnable forecasts over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diamondlake.operators import forecast
from diamondlake.sources.tables import Warehouse
from diamondlake.sources.writer import stage


def predict_ninth_reach(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each ninth hitter of the latest season reached base, learned from earlier seasons."""
    w = Warehouse(spark, root)
    return forecast.predict_reach(stage(spark, forecast.reach_records(w.box_scores_batting, w.games), "reach-records"))
