"""Queries that compute the metric marts directly from the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.operators import marts
from gridbook.sources.tables import read_tables


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time points and entries per driver."""
    return marts.driver_standings(*read_tables(spark, data_dir, "results", "drivers"))


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time points per constructor."""
    return marts.constructor_standings(
        *read_tables(spark, data_dir, "results", "constructors")
    )


def driver_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time wins per driver."""
    return marts.driver_wins(*read_tables(spark, data_dir, "results", "drivers"))


def driver_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative points by round number, with all seasons combined."""
    return marts.driver_points_progression(
        *read_tables(spark, data_dir, "results", "races", "drivers")
    )


def driver_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of each driver's positions."""
    return marts.driver_consistency(*read_tables(spark, data_dir, "results", "drivers"))


def constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each constructor's entries that were classified."""
    return marts.constructor_reliability(
        *read_tables(spark, data_dir, "results", "constructors")
    )


def points_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's points per race entered."""
    return marts.points_efficiency(*read_tables(spark, data_dir, "results", "drivers"))


def driver_standings_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points and entries per season and driver."""
    return marts.driver_standings_by_season(
        *read_tables(spark, data_dir, "results", "races", "drivers")
    )


def constructor_standings_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per season and constructor."""
    return marts.constructor_standings_by_season(
        *read_tables(spark, data_dir, "results", "races", "constructors")
    )


def points_progression_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative points within a season."""
    return marts.points_progression_by_season(
        *read_tables(spark, data_dir, "results", "races", "drivers")
    )
