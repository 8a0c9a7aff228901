"""Dashboard queries for the driver, team and season views, computed over all drivers, teams and seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.jobs import views
from gridbook.operators import cube, drivers, master, seasons, teams
from gridbook.sources.scratch import scratch_path
from gridbook.sources.tables import read_raw_tables


def master_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every result that has a matching race, joined with its race, driver and team attributes."""
    return master.master_results(**read_raw_tables(spark, data_dir)._asdict())


def driver_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all driver view tables and return the driver list with career statistics."""
    return views.write_driver_view(
        _entries(spark, data_dir), scratch_path(spark, "view")
    )


def drivers_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest active year, most recent first."""
    return drivers.list_drivers_by_recency(_entries(spark, data_dir))


def driver_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's career entries, points, wins and podiums."""
    return drivers.driver_career(_entries(spark, data_dir))


def driver_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's points, mean finish position and entry count by year."""
    return drivers.driver_yearly(_entries(spark, data_dir, by_season=True))


def grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid and finish positions for every entry."""
    return drivers.grid_vs_finish(_entries(spark, data_dir))


def finish_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each driver's finish positions, with at most 20 equal-width bins."""
    return drivers.finish_histogram(_entries(spark, data_dir))


def best_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's top ten race names by points."""
    return drivers.best_circuits(_entries(spark, data_dir))


def team_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all team view tables and return the team statistics."""
    return views.write_team_view(_entries(spark, data_dir), scratch_path(spark, "view"))


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that have results, sorted by name."""
    return teams.team_list(_entries(spark, data_dir))


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's entries, points, wins and did-not-finish rate."""
    return teams.team_summary(_entries(spark, data_dir))


def team_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's points per team and year, with stacked-bar offsets."""
    return teams.team_contribution(_entries(spark, data_dir, by_season=True))


def season_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all season view tables and return the season list with each season's leader."""
    return views.write_season_view(
        _entries(spark, data_dir, by_season=True), scratch_path(spark, "view")
    )


def season_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons that have results, latest first."""
    return seasons.list_seasons(_entries(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the championship standings for every season."""
    return seasons.season_standings(_entries(spark, data_dir, by_season=True))


def points_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's points by round and driver."""
    return seasons.points_matrix(_entries(spark, data_dir, by_season=True))


def season_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative points after every round, including missed rounds."""
    return seasons.season_cumulative(_entries(spark, data_dir, by_season=True))


def title_fight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative points of each season's top five drivers."""
    return seasons.title_fight(_entries(spark, data_dir, by_season=True))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for every combination of year, team and driver filters."""
    return cube.dashboard_cube(_entries(spark, data_dir))


def _entries(
    spark: SparkSession, data_dir: str, by_season: bool = False
) -> master.Entries:
    return master.Entries.from_tables(
        **read_raw_tables(spark, data_dir)._asdict(), by_season=by_season
    )
