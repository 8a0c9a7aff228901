"""Dominance scores: PageRank over head-to-head losses, so beating strong rivals counts more than beating weak ones."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lag, lit, try_divide, when, zeroifnull

from gridbook.models import race_tiles
from gridbook.models.fixed_point import fixed_point
from gridbook.operators.relational import all_not_null, find_hot_keys
from gridbook.operators.sequences import Sequences, build_sequences
from gridbook.sources.scratch import cache_partitioned_by, materialize
from gridbook.sources.sizing import is_large, max_group_rows, estimate_num_partitions


def driver_dominance_scores(
    results: DataFrame, damping: float = 0.85, precision: float = 0.001
) -> DataFrame:
    """Return each driver's `losses`, counted per rival and race, and a PageRank `score` accurate to `precision`.

    A driver's score is distributed to the drivers who beat them, split equally per loss. Scores have a mean of 1.
    No pairwise join is needed: a driver's incoming contributions in a race are a running sum from last place upwards.
    """
    placed = results.filter(all_not_null("driver_id", "position_order"))
    use_tiles = (
        is_large(placed)
        and find_hot_keys(
            placed, ["race_id"], max_group_rows(placed.sparkSession)
        ).isEmpty()
    )
    # Unbeaten drivers are dangling nodes. Redistributing their score uniformly only rescales the solution, so the final
    # normalisation handles it. If an iteration changes no value by more than t, every value is accurate to a factor of
    # 1 + t, and normalisation can at most double that error.
    scores = (_solve_in_tiles if use_tiles else _solve_by_race)(
        placed, damping, precision / (2 + precision)
    )
    (mean,) = scores.agg(avg("value")).first()
    return scores.select("id", "losses", col("value") / lit(mean)).toDF(
        "driver_id", "losses", "score"
    )


def _best_finishes(placed: DataFrame) -> DataFrame:
    return placed.groupBy("race_id", col("driver_id").alias("id")).agg(
        F.min("position_order").alias("position")
    )


def _rank_contribution() -> Column:
    return zeroifnull(try_divide("value", "losses")).alias("stake")


def _solve_in_tiles(placed: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Run PageRank on many races that each fit in a task. Tiles stay cached; only contributions and sums shuffle."""
    tile_partitions = estimate_num_partitions(placed)
    packed = materialize(
        race_tiles.pack_tiles(
            _best_finishes(placed.repartitionByRange(tile_partitions, "race_id"))
        )
    )
    slots = materialize(race_tiles.driver_slots(packed))
    id_partitions = estimate_num_partitions(slots)
    with ExitStack() as stack:
        tiles, slots = cache_partitioned_by(
            stack, packed.drop("losses"), "tile", tile_partitions
        ), cache_partitioned_by(stack, slots, "id", id_partitions)

        def update_scores(scores: DataFrame) -> DataFrame:
            contributions = slots.join(
                scores.select("id", _rank_contribution()).hint("merge"), "id"
            ).select("tile", "slot", "stake")
            partial_sums = race_tiles.sum_contributions(
                tiles, contributions
            ).repartition(id_partitions, "id")
            return partial_sums.groupBy("id").agg(1 + damping * F.sum("collected"))

        initial_scores = slots.groupBy("id").agg(
            F.sum("losses").alias("losses"), lit(1 / (1 - damping)).alias("value")
        )
        return fixed_point(
            initial_scores, update_scores, tolerance, partitions=id_partitions
        )


def _solve_by_race(placed: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Run PageRank on races of any size. Each iteration sorts the finishes by race."""
    finishes = (
        build_sequences(_best_finishes(placed), ["race_id"], [desc("position"), "id"])
        .nearby(
            1,
            lambda window: {
                "tied": col("position").eqNullSafe(lag("position").over(window))
            },
        )
        .numbered("line")
        .total(cars=lit(1))
        .transform(materialize)
    )
    # Rows are numbered from last place, so the rows after the end of a tie finished ahead of all the tied drivers.
    ahead_counts = finishes.rows.groupBy("race_id", "position").agg(
        F.min(col("cars") - col("line")).alias("ahead")
    )
    losses = (
        finishes.rows.join(ahead_counts, ["race_id", "position"])
        .groupBy("id")
        .agg(F.sum("ahead").alias("losses"))
    )

    sum_before_tie = when(~col("tied"), col("staked") - col("stake"))
    next_value = 1 + damping * F.sum("collected")

    def update_scores(finishes_by_id: Sequences, scores: DataFrame) -> DataFrame:
        running_sums = finishes_by_id.transform(
            lambda df: df.join(scores.select("id", _rank_contribution()), "id")
        ).running_sum(staked="stake")
        return (
            running_sums.carry_forward(collected=sum_before_tie)
            .rows.groupBy("id")
            .agg(next_value)
        )

    initial_scores = losses.withColumn("value", lit(1 / (1 - damping)))
    with ExitStack() as stack:
        finishes_by_id = finishes.transform(
            lambda df: cache_partitioned_by(
                stack, df, "id", estimate_num_partitions(df)
            )
        )
        return fixed_point(
            initial_scores, partial(update_scores, finishes_by_id), tolerance
        )
