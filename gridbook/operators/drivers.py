"""Driver analytics. Each query covers one `driver`, selected by display name, or all drivers in one pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    try_divide,
    try_subtract,
    when,
)

from gridbook.functions.racing import is_podium, is_win
from gridbook.operators.master import Entries
from gridbook.operators.relational import find_hot_keys, join_null_safe
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import (
    repartition_if_large,
    is_large,
    max_group_rows,
    materialize_if_large,
)

# Round bin widths for readable chart axes, up to one that spans every integer position.
BIN_STEPS = tuple(digit * 10**power for power in range(10) for digit in (1, 2, 5))

_Analysis = Callable[[Entries], DataFrame]


def driver_overview(entries: Entries, driver: str | None = None) -> DataFrame:
    """Return each driver's latest year and career statistics, most recently active first."""
    return _aggregate_career_stats(entries.only(driver=driver)).orderBy(
        desc("last_year"), "driver"
    )


def list_drivers_by_recency(entries: Entries) -> DataFrame:
    """List the available drivers, most recently active first."""
    return driver_overview(entries).select("driver", "last_year")


def driver_career(entries: Entries, driver: str | None = None) -> DataFrame:
    """Aggregate each driver's entries, points, wins and podiums across all series and years."""
    return _aggregate_career_stats(entries.only(driver=driver)).drop("last_year")


def driver_yearly(entries: Entries, driver: str | None = None) -> DataFrame:
    """Return each driver's points, average finish and entry count by year, oldest first."""
    return _aggregate_points_and_finish(entries.only(driver=driver), "year").orderBy(
        "driver", "year"
    )


def grid_vs_finish(entries: Entries, driver: str | None = None) -> DataFrame:
    """Compare the grid and finishing positions of every entry.

    `places_gained` is positive when the driver moved up. A grid position of 0 is used as is.
    """
    df = entries.only(driver=driver).select(
        "result_id", "driver", "year", "race_name", "grid", "position_order"
    )
    return df.withColumn("places_gained", try_subtract("grid", "position_order"))


def finish_histogram(
    entries: Entries, driver: str | None = None, max_bins: int = 20
) -> DataFrame:
    """Count each driver's finishes in the narrowest half-open bins that `max_bins` allows. Empty bins are omitted."""
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    bound_aggs = {"best": F.min("position_order"), "worst": F.max("position_order")}

    def count_finishes(subset: Entries) -> DataFrame:
        finishes = subset.totals(["driver", "position_order"], {"entries": count("*")})
        return finishes.filter(col("position_order").isNotNull())

    def fits_max_bins(step: Column) -> Column:
        return floor(col("worst") / step) - floor(col("best") / step) < max_bins

    bin_width = coalesce(
        *(when(fits_max_bins(lit(step)), step) for step in BIN_STEPS)
    ).alias("step")

    def bin_finishes(finishes: DataFrame) -> DataFrame:
        start = floor(col("position_order") / col("step")) * col("step")
        edges = start.try_cast("int").alias("bin_start"), (
            start + col("step")
        ).try_cast("int").alias("bin_end")
        return finishes.groupBy("driver", *edges).agg(F.sum("entries").alias("entries"))

    def bin_with_join(subset: Entries) -> DataFrame:
        finishes = materialize_if_large(count_finishes(subset))
        bounds = finishes.groupBy("driver").agg(
            *(agg.alias(name) for name, agg in bound_aggs.items())
        )
        return bin_finishes(
            join_null_safe(finishes, bounds.select("driver", bin_width), ["driver"])
        )

    def bin_with_window(subset: Entries) -> DataFrame:
        bounds = {
            name: agg.over(Window.partitionBy("driver"))
            for name, agg in bound_aggs.items()
        }
        return bin_finishes(
            count_finishes(subset).withColumns(bounds).select("*", bin_width)
        )

    return _run_partitioned_by_driver(
        entries.only(driver=driver), scattered=bin_with_join, gathered=bin_with_window
    )


def best_circuits(
    entries: Entries, driver: str | None = None, k: int = 10
) -> DataFrame:
    """Return each driver's top `k` race names by points. A circuit with two race names is treated as two circuits."""

    def select_top_k(subset: Entries) -> DataFrame:
        race_stats = _aggregate_points_and_finish(subset, "race_name").filter(
            col("race_name").isNotNull()
        )
        # Spark also applies the row_number limit map-side, so each map task shuffles at most k rows per driver.
        rank = row_number().over(
            Window.partitionBy("driver").orderBy(desc("points"), "race_name")
        )
        return (
            race_stats.drop("entries").withColumn("rank", rank).filter(col("rank") <= k)
        )

    return _run_partitioned_by_driver(
        entries.only(driver=driver), scattered=select_top_k, gathered=select_top_k
    )


def _run_partitioned_by_driver(
    entries: Entries, scattered: _Analysis, gathered: _Analysis
) -> DataFrame:
    """Run an analysis whose first aggregation barely reduces the row count, avoiding a full shuffle at each step.

    A large master table is repartitioned by driver once and passed to `gathered`. Hot keys (drivers with too many
    entries for one task) and any other input are passed to `scattered`.
    """
    df = entries.rows
    if entries.pending or not is_large(df):
        return scattered(entries)
    hot_keys = materialize(
        find_hot_keys(df, ["driver"], max_group_rows(df.sparkSession))
    )
    if hot_keys.isEmpty():
        return gathered(Entries(repartition_if_large(df, "driver")))
    regular_df, skewed_df = (
        join_null_safe(df, hot_keys, ["driver"], how)
        for how in ("left_anti", "left_semi")
    )
    return gathered(Entries(repartition_if_large(regular_df, "driver"))).union(
        scattered(Entries(skewed_df))
    )


def _aggregate_career_stats(entries: Entries) -> DataFrame:
    measures = {
        "last_year": F.max("year"),
        "entries": count("*"),
        "total_points": F.sum("points"),
        "wins": count_if(is_win()),
        "podiums": count_if(is_podium()),
    }
    return entries.totals(["driver"], measures, merge={"last_year": F.max})


def _aggregate_points_and_finish(entries: Entries, group_col: str) -> DataFrame:
    measures = {
        "points": F.sum("points"),
        "position_sum": F.sum("position_order"),
        "placed": count("position_order"),
        "entries": count("*"),
    }
    mean_finish = try_divide("position_sum", "placed").alias("avg_finish")
    return entries.totals(["driver", group_col], measures).select(
        "driver", group_col, "points", mean_finish, "entries"
    )
