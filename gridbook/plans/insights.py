"""Analytical queries beyond the dashboard, keyed by id: championships, careers, attrition, networks and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.operators import (
    attrition,
    careers,
    championships,
    identities,
    networks,
    sketches,
    titles,
)
from gridbook.sources.scratch import scratch_path
from gridbook.sources.tables import read_table, read_tables, sink_parquet


def standings_with_countback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return championship standings, breaking ties on points by best finishes (countback)."""
    return championships.standings_with_countback(
        *read_tables(spark, data_dir, "results", "races")
    )


def championship_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each championship's leader and points margin after every round."""
    return championships.championship_lead_history(
        *read_tables(spark, data_dir, "results", "races")
    )


def title_decided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round in which each season's leader clinched the title."""
    return titles.title_decided(*read_tables(spark, data_dir, "results", "races"))


def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's title probability in ongoing seasons by resampling the completed races."""
    return titles.title_chances(*read_tables(spark, data_dir, "results", "races"))


def amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the championships whose top three changed because of a penalty or an appeal."""
    return titles.amendment_impact(
        *read_tables(spark, data_dir, "results", "result_feed", "races")
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' race results and grid positions by season."""
    return careers.teammate_head_to_head(
        *read_tables(spark, data_dir, "results", "races")
    )


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's continuous stints with one team in a series."""
    return careers.driver_team_stints(*read_tables(spark, data_dir, "results", "races"))


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's recent form and streaks after every race."""
    return careers.driver_form(*read_tables(spark, data_dir, "results", "races"))


def circuit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition, overtaking and pole advantage metrics for each circuit."""
    return attrition.circuit_profile(*read_tables(spark, data_dir, "results", "races"))


def retirement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's retirements by cause."""
    return attrition.retirement_causes(read_table(spark, data_dir, "results"))


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return networks.teammate_networks(read_table(spark, data_dir, "results"))


def resolve_driver_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match driver ids that refer to the same person and return them with their combined points."""
    return identities.resolve_driver_identities(
        *read_tables(spark, data_dir, "drivers", "results")
    )


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each constructor's yearly and cumulative distinct driver counts from stored sketches."""
    yearly_sketches = sketches.build_driver_sketches(
        *read_tables(spark, data_dir, "results", "races")
    )
    return sketches.estimate_active_drivers(
        sink_parquet(yearly_sketches, scratch_path(spark, "sketches"))
    )


def approx_season_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of drivers' season points for each year."""
    return sketches.season_points_quantiles(
        *read_tables(spark, data_dir, "results", "races")
    )


def approx_frequent_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (constructor, retirement cause) pairs."""
    return sketches.frequent_retirements(read_table(spark, data_dir, "results"))


def sample_grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 500 entries per year for a scatter plot."""
    return sketches.sample_grid_vs_finish(
        *read_tables(spark, data_dir, "results", "races")
    )
