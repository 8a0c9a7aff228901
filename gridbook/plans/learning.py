"""Rating, forecasting and clustering models trained on the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.models import (
    circuit_form,
    dominance,
    effects,
    elo,
    outcomes,
    profiles,
    season_points,
)
from gridbook.sources.scratch import scratch_path
from gridbook.sources.tables import read_table, read_tables


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver Elo ratings from head-to-head finishes in chronological order."""
    return elo.driver_elo_ratings(*read_tables(spark, data_dir, "results", "races"))


def driver_dominance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver dominance scores, weighting head-to-head wins by opponent strength."""
    return dominance.driver_dominance_scores(read_table(spark, data_dir, "results"))


def driver_and_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each driver and each car, measured in positions."""
    return effects.driver_and_car_effects(read_table(spark, data_dir, "results"))


def predict_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each starter's podium probability in the latest year."""
    results, races = read_tables(spark, data_dir, "results", "races")
    return outcomes.predict_podium(
        results, races, scratch_path(spark, "podium")
    ).predictions


def predict_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each starter's probability of not being a classified finisher in the latest year."""
    results, races = read_tables(spark, data_dir, "results", "races")
    return outcomes.predict_retirement(
        results, races, scratch_path(spark, "retirement")
    ).predictions


def forecast_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each driver's final points from mid-season, for the latest two years."""
    results, races = read_tables(spark, data_dir, "results", "races")
    forecast = season_points.forecast_season_points(
        results, races, scratch_path(spark, "season-points")
    )
    return forecast.predictions.drop("projected_points")


def predict_circuit_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's position gain at each circuit in the latest year."""
    results, races = read_tables(spark, data_dir, "results", "races")
    return circuit_form.predict_circuit_form(
        results, races, scratch_path(spark, "circuit-form")
    ).predictions


def cluster_driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into five profiles."""
    return profiles.cluster_driver_profiles(
        read_table(spark, data_dir, "results"), scratch_path(spark, "profiles")
    )
