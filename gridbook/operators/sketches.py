"""Approximate queries using bounded-size summaries: distinct counts, quantiles, frequent items and sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from gridbook.operators.attrition import retirements
from gridbook.operators.master import build_race_entries, join_races
from gridbook.operators.relational import all_not_null
from gridbook.schemas import SEASON_KEYS

PERCENTILES = (10, 25, 50, 75, 90, 99)
_MERGE_TASKS = 1_000


def build_driver_sketches(
    results: DataFrame, races: DataFrame, precision: int = 14
) -> DataFrame:
    """Return the entry count and a HyperLogLog `sketch` of driver ids per constructor and year.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    entries = build_race_entries(results, races).filter(
        all_not_null("driver_id", "constructor_id")
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("driver_id"), precision)
    return entries.groupBy("constructor_id", "year").agg(
        count("*").alias("entries"), sketch.alias("sketch")
    )


def estimate_active_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate each constructor's yearly and cumulative distinct driver counts from `build_driver_sketches` output."""
    cumulative_window = (
        Window.partitionBy("constructor_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "constructor_id",
        "year",
        "entries",
        hll_sketch_estimate("sketch").alias("drivers_in_year"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "drivers_to_date"
        ),
    )


def season_points_quantiles(
    results: DataFrame,
    races: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of drivers' season points per year, with a relative rank error of at most 1 / `accuracy`."""
    totals = (
        build_race_entries(results, races, by_season=True)
        .filter(all_not_null("driver_id"))
        .groupBy(*SEASON_KEYS, "driver_id")
        .agg(F.sum("points").alias("points"))
    )
    quantiles = percentile_approx(
        "points", [percentile / 100 for percentile in percentiles], accuracy
    )
    per_year = totals.groupBy("year").agg(
        count("*").alias("driver_seasons"), quantiles.alias("quantiles")
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
        "percentile", "points"
    )
    return per_year.select("year", "driver_seasons", pairs).select(
        "year", "percentile", "driver_seasons", "points"
    )


def frequent_retirements(results: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find frequent (constructor, retirement cause) pairs in one pass, without keeping a counter for every pair.

    Every pair whose fraction of all retirements is at least `min_support` is returned, and none below half that
    threshold. The count error is less than `min_support` / 4 of all retirements.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    num_counters = math.ceil(16 / min_support)
    max_pairs = math.ceil(2 / min_support)
    pair = to_json(struct("constructor_id", "cause"))
    # Merge in two stages so that no single task receives a sketch from every partition.
    partial_sketches = (
        retirements(results)
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function("approx_top_k_accumulate", pair, lit(num_counters)).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    # Group by a constant: without a grouping key, a task with no rows emits an empty sketch, which makes Spark fail.
    summary = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_estimate", merged_sketch, lit(max_pairs)).alias(
            "top"
        ),
        F.sum("rows").alias("total_retirements"),
    )
    return (
        summary.select(inline("top"), "total_retirements")
        .filter(col("count") >= 0.75 * min_support * col("total_retirements"))
        .withColumn("pair", from_json("item", "constructor_id string, cause string"))
        .select("pair.*", col("count").alias("retirements"), "total_retirements")
    )


def sample_grid_vs_finish(
    results: DataFrame, races: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Uniformly sample `sample_size` entries per year with non-null grid and finish positions, or all if fewer exist.

    The entries with the lowest hashes are selected, so the sample is independent of row order. `weight` is the number
    of entries that each sampled row represents.
    """
    eligible = results.filter(all_not_null("grid", "position_order"))
    per_year = (
        join_races(eligible.groupBy("race_id").count(), races)
        .groupBy("year")
        .agg(F.sum("count"))
    )
    counts_by_year = dict(per_year.collect())
    population = map_from_arrays(
        lit(list(counts_by_year)), lit(list(counts_by_year.values()))
    ).cast("map<int, bigint>")

    normalized_hash = shiftrightunsigned(xxhash64("result_id", lit(seed)), 11) / 2.0**53
    # Only join and rank rows with low hashes. The probability of keeping fewer than `sample_size` is below e^-100.
    oversample_size = 2 * sample_size + 200
    candidates = eligible.filter(
        normalized_hash * min(counts_by_year.values(), default=0) < oversample_size
    )
    rank = row_number().over(
        Window.partitionBy("year").orderBy(normalized_hash, "result_id")
    )
    weight = col("population") / least("population", lit(sample_size))
    return (
        join_races(candidates, races)
        .withColumn("population", population[col("year")])
        .filter(normalized_hash * col("population") < oversample_size)
        .withColumn("draw", rank)
        .filter(col("draw") <= sample_size)
        .select(
            "result_id",
            "year",
            "driver_id",
            "grid",
            "position_order",
            weight.alias("weight"),
        )
    )
