"""Checks on the projections and the weather distribution, cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braise.operators.quantiles import approx_quantiles
from braise.plans.fires import fire_nearest_cell
from braise.plans.vegetation import plot_nearest_cell
from braise.plans.weather import weather_feature_panel

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
DISTANCE_PROBS = [0.5, 0.9, 0.99, 0.999]


def distance_stats(snapped: DataFrame, source: str, dist: str = "DIST_MAILLE_M", far_m: float = 8000.0) -> DataFrame:
    """Points, mean and largest distance to the assigned cell, and points farther than ``far_m``."""
    return snapped.agg(F.count(F.lit(1)).alias("points"), F.avg(dist).alias("mean_m"), F.max(dist).alias("max_m"),
                       F.count_if(F.col(dist) > F.lit(far_m)).alias("over_8km")).select(
        F.lit(source).alias("source"), "points", "mean_m", "max_m", "over_8km")


def snap_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    return (distance_stats(plot_nearest_cell(spark, root), "plots")
            .unionByName(distance_stats(fire_nearest_cell(spark, root), "fires")))


def approx_snap_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate plot-to-cell distance quantiles from a bounded sketch (rank error under 0.01 %)."""
    q = approx_quantiles(plot_nearest_cell(spark, root), ["DIST_MAILLE_M"], DISTANCE_PROBS, accuracy=10_000)
    return q.select("q", F.col("DIST_MAILLE_M").alias("value"))


def approx_weather_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly deciles of temperature, wind and soil wetness, one sketch per month."""
    return approx_quantiles(weather_feature_panel(spark, root), ["T", "FF", "SWI"], DECILES, accuracy=10_000,
                            by=["MOIS"])
