"""Driver and constructor metric marts.

Unlike the master table analyses, marts group by id, drop unknown drivers and constructors, return a null total when
all points are null, and include results with no matching race unless race columns are needed. Each mart aggregates
before joining names, so only one row per id reaches the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    desc,
    try_divide,
)

from gridbook.functions.racing import is_classified
from gridbook.functions.statistics import sample_deviation, square
from gridbook.operators.master import join_races
from gridbook.operators.sequences import build_sequences
from gridbook.schemas import SEASON_KEYS

DRIVER_COLUMNS = ("driver_id", "forename", "surname")
CONSTRUCTOR_COLUMNS = ("constructor_id", "name")


def driver_figures(results: DataFrame, drivers: DataFrame, *names: str) -> DataFrame:
    """Compute the all-time metrics listed in `names` for each driver. Defaults to all metrics.

    Jobs that build several marts can materialize this once and pass it to the `*_from_figures` functions.
    """
    position = _numeric_position()
    metrics = {
        "total_points": F.sum("points"),
        "races_entered": count("race_id"),
        "points_efficiency": try_divide(F.sum("points"), count("race_id")),
        "wins": count_if(position == 1),
        "avg_position": avg(position),
        "position_variance": sample_deviation(
            count(position), F.sum(position), F.sum(square(position))
        ),
    }
    names = names or tuple(metrics)
    totals = results.groupBy("driver_id").agg(
        *(metrics[name].alias(name) for name in names)
    )
    return totals.join(drivers, "driver_id").select(*DRIVER_COLUMNS, *names)


def driver_standings(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return all-time points and entries per driver, ordered by points descending."""
    return standings_from_figures(
        driver_figures(results, drivers, "total_points", "races_entered")
    )


def standings_from_figures(figures: DataFrame) -> DataFrame:
    """Build `driver_standings` from the output of `driver_figures`."""
    return figures.select(*DRIVER_COLUMNS, "total_points", "races_entered").orderBy(
        desc("total_points"), "driver_id"
    )


def constructor_figures(results: DataFrame, constructors: DataFrame) -> DataFrame:
    """Compute all-time metrics for each constructor.

    Jobs that build both constructor marts can materialize this once and pass it to them as `figures`.
    """
    reliability = count_if(is_classified()) / count("*") * 100
    return _aggregate_by_constructor(
        results,
        constructors,
        total_points=F.sum("points"),
        reliability_score=reliability,
    )


def constructor_standings(
    results: DataFrame, constructors: DataFrame, figures: DataFrame | None = None
) -> DataFrame:
    """Return all-time points per constructor, ordered by points descending."""
    figures = constructor_figures(results, constructors) if figures is None else figures
    return figures.select(*CONSTRUCTOR_COLUMNS, "total_points").orderBy(
        desc("total_points"), "constructor_id"
    )


def driver_wins(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return all-time win counts for drivers with at least one win, ordered by wins descending."""
    return wins_from_figures(
        driver_figures(results.filter(_numeric_position() == 1), drivers, "wins")
    )


def wins_from_figures(figures: DataFrame) -> DataFrame:
    """Build `driver_wins` from the output of `driver_figures`."""
    return (
        figures.filter(col("wins") > 0)
        .select(*DRIVER_COLUMNS, "wins")
        .orderBy(desc("wins"), "driver_id")
    )


def driver_points_progression(
    results: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return each driver's cumulative points by round number, one row per result.

    Seasons are interleaved: round 1 of every season is counted before any round 2, and the total never resets. For
    per-season totals, see `points_progression_by_season`.
    """
    order_by = ["round", "race_id", "result_id"]
    df = _driver_results_with_races(results, races, by_season=True).select(
        "driver_id", *order_by, "race_name", "points"
    )
    cumulative = (
        build_sequences(df, ["driver_id"], order_by, _select_driver_ids(results))
        .running_sum(cumulative_points="points")
        .rows
    )
    return cumulative.join(drivers, "driver_id").select(
        *DRIVER_COLUMNS, "round", "race_name", "cumulative_points"
    )


def driver_consistency(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the mean and spread of each driver's positions, including retirements, most consistent first.

    `position_variance` is the sample standard deviation. It is null for drivers with a single entry, who sort first.
    """
    with_position = results.filter(_numeric_position().isNotNull())
    return consistency_from_figures(
        driver_figures(with_position, drivers, "avg_position", "position_variance")
    )


def consistency_from_figures(figures: DataFrame) -> DataFrame:
    """Build `driver_consistency` from the output of `driver_figures`."""
    consistency = figures.filter(col("avg_position").isNotNull()).select(
        *DRIVER_COLUMNS, "avg_position", "position_variance"
    )
    return consistency.orderBy(asc_nulls_first("position_variance"), "driver_id")


def constructor_reliability(
    results: DataFrame, constructors: DataFrame, figures: DataFrame | None = None
) -> DataFrame:
    """Return the percentage of each constructor's entries that were classified, highest first."""
    figures = constructor_figures(results, constructors) if figures is None else figures
    return figures.select(*CONSTRUCTOR_COLUMNS, "reliability_score").orderBy(
        desc("reliability_score"), "constructor_id"
    )


def points_efficiency(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return points per race entered, highest first. Entries without points still count in the denominator."""
    return efficiency_from_figures(
        driver_figures(results, drivers, "points_efficiency")
    )


def efficiency_from_figures(figures: DataFrame) -> DataFrame:
    """Build `points_efficiency` from the output of `driver_figures`."""
    return figures.select(*DRIVER_COLUMNS, "points_efficiency").orderBy(
        desc("points_efficiency"), "driver_id"
    )


def driver_standings_by_season(
    results: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute `driver_standings` for each season."""
    return (
        _driver_results_with_races(results, races, by_season=True)
        .groupBy(*SEASON_KEYS, "driver_id")
        .agg(F.sum("points").alias("total_points"), count("*").alias("races_entered"))
        .join(drivers, "driver_id")
        .select(*SEASON_KEYS, *DRIVER_COLUMNS, "total_points", "races_entered")
        .orderBy("year", "series_id", desc("total_points"), "driver_id")
    )


def constructor_standings_by_season(
    results: DataFrame, races: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Compute `constructor_standings` for each season."""
    return (
        join_races(results, races, by_season=True)
        .groupBy(*SEASON_KEYS, "constructor_id")
        .agg(F.sum("points").alias("total_points"))
        .join(constructors, "constructor_id")
        .select(*SEASON_KEYS, *CONSTRUCTOR_COLUMNS, "total_points")
        .orderBy("year", "series_id", desc("total_points"), "constructor_id")
    )


def points_progression_by_season(
    results: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return each driver's cumulative points within a season, one row per result."""
    keys = ["driver_id", *SEASON_KEYS]
    order_by = ["round", "result_id"]
    df = _driver_results_with_races(results, races).select(
        *keys, *order_by, "race_name", "points"
    )
    cumulative = (
        build_sequences(df, keys, order_by, _select_driver_ids(results))
        .running_sum(cumulative_points="points")
        .rows
    )
    with_names = cumulative.join(drivers, "driver_id")
    return with_names.select(
        "result_id",
        *SEASON_KEYS,
        *DRIVER_COLUMNS,
        "round",
        "race_name",
        "cumulative_points",
    )


def _numeric_position() -> Column:
    """Cast `position` to an integer, since schema inference may have typed it as a string."""
    return col("position").try_cast("int")


def _select_driver_ids(results: DataFrame) -> DataFrame:
    return results.filter(col("driver_id").isNotNull()).select("driver_id")


def _driver_results_with_races(
    results: DataFrame, races: DataFrame, by_season: bool = False
) -> DataFrame:
    return join_races(results.filter(col("driver_id").isNotNull()), races, by_season)


def _aggregate_by_constructor(
    results: DataFrame, constructors: DataFrame, **measures: Column
) -> DataFrame:
    totals = results.groupBy("constructor_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.join(constructors, "constructor_id").select(
        *CONSTRUCTOR_COLUMNS, *measures
    )
