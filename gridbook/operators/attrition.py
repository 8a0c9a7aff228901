"""Attrition statistics: circuit profiles and retirement causes by constructor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when

from gridbook.functions.racing import is_classified, is_win, retirement_cause
from gridbook.operators.relational import all_not_null, join_null_safe
from gridbook.operators.sequences import build_sequences


def circuit_profile(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the attrition rate, pole win rate and mean position change per circuit, across all its race names."""
    on_pole = col("grid") == 1
    position_change = when(
        is_classified() & (col("grid") > 0),
        F.abs(col("grid").cast("bigint") - col("position_order")),
    )
    race_stats = results.groupBy("race_id").agg(
        count("*").alias("entries"),
        count_if(~is_classified()).alias("unclassified"),
        count_if(on_pole).alias("poles"),
        count_if(on_pole & is_win()).alias("pole_wins"),
        F.sum(position_change).alias("places"),
        count(position_change).alias("finishers"),
    )
    return (
        race_stats.join(races.filter(all_not_null("circuit_id")), "race_id")
        .groupBy("circuit_id")
        .agg(
            count("*").alias("race_count"),
            count_distinct("name").alias("name_count"),
            F.sum("entries").alias("entries"),
            (F.sum("unclassified") / F.sum("entries")).alias("unclassified_rate"),
            try_divide(F.sum("pole_wins"), F.sum("poles")).alias("pole_win_rate"),
            try_divide(F.sum("places"), F.sum("finishers")).alias("avg_places_changed"),
        )
    )


def retirements(results: DataFrame) -> DataFrame:
    """Return `constructor_id`, `cause` and `laps` for each unclassified result that has a constructor."""
    unclassified = results.filter(all_not_null("constructor_id") & ~is_classified())
    return unclassified.select(
        "constructor_id", retirement_cause().alias("cause"), "laps"
    )


def retirement_causes(results: DataFrame) -> DataFrame:
    """Count retirements by constructor and cause, with each cause's share and exact median laps completed."""
    keys = ["constructor_id", "cause"]
    retired = retirements(results)
    # Derive the median from a cumulative histogram of lap counts so no task has to hold all of a group's values.
    histogram = retired.groupBy(*keys, "laps").agg(
        count("*").alias("cars"), count("laps").alias("timed")
    )
    cumulative_counts = (
        build_sequences(histogram, keys, ["laps"])
        .running_sum(so_far="timed")
        .total(all_timed="timed")
        .rows
    )

    def min_laps_where(condition: Column) -> Column:
        return F.min(when(condition, col("laps"))).cast("double")

    half_count = col("all_timed") / 2
    median = (
        min_laps_where(col("so_far") >= half_count)
        + min_laps_where(col("so_far") > half_count)
    ) / 2
    causes = cumulative_counts.groupBy(keys).agg(
        F.sum("cars").alias("retirements"), median.alias("median_laps")
    )
    totals = retired.groupBy("constructor_id").count()
    share = (col("retirements") / col("count")).alias("share")
    return join_null_safe(causes, totals, ["constructor_id"]).select(
        *keys, "retirements", share, "median_laps"
    )
