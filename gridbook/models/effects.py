"""Estimate separate driver and constructor effects on finishing position."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from gridbook.models.features import with_gain
from gridbook.models.fixed_point import fixed_point
from gridbook.operators.relational import all_not_null, find_hot_keys, join_null_safe
from gridbook.sources.scratch import cache_partitioned_by, materialize
from gridbook.sources.sizing import is_large, max_group_rows, estimate_num_partitions


def driver_and_car_effects(
    results: DataFrame, penalty: float = 10.0, tolerance: float = 0.002
) -> DataFrame:
    """Estimate one `effect` per driver and per constructor, in positions gained relative to the field average.

    This is a ridge regression of each entry's gain on both, solved by alternately fitting each side to the other's
    residuals (backfitting). Iterations run on one row per driver-constructor pair rather than on the raw results.
    """
    pairs = materialize(
        with_gain(
            results.filter(
                all_not_null("driver_id", "constructor_id", "position_order")
            )
        )
        .groupBy("driver_id", "constructor_id")
        .agg(count("*").alias("entries"), F.sum("gain").alias("gain"))
    )
    partitions = estimate_num_partitions(pairs) if is_large(results) else None
    with ExitStack() as stack:
        fit_drivers = _make_fit_step(
            stack, pairs, "driver_id", "constructor_id", penalty, partitions
        )
        fit_cars = _make_fit_step(
            stack, pairs, "constructor_id", "driver_id", penalty, partitions
        )

        def refit_cars(car_effects: DataFrame) -> DataFrame:
            return fit_cars(fit_drivers(car_effects)).drop("entries")

        initial_effects = pairs.select(
            col("constructor_id").alias("id"), "entries"
        ).groupBy("id")
        initial_effects = initial_effects.agg(
            F.sum("entries").alias("entries"), lit(0.0).alias("value")
        )
        car_effects = fixed_point(
            initial_effects, refit_cars, tolerance, partitions=partitions
        )
        driver_effects = materialize(fit_drivers(car_effects))

    def format_effects(kind: str, effects: DataFrame) -> DataFrame:
        return effects.select(lit(kind), "id", "entries", "value").toDF(
            "kind", "entity_id", "entries", "effect"
        )

    return format_effects("driver", driver_effects).union(
        format_effects("constructor", car_effects)
    )


def _make_fit_step(
    stack: ExitStack,
    pairs: DataFrame,
    side: str,
    other_side: str,
    penalty: float,
    partitions: int | None,
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that computes this side's `id`, `entries` and `value` from the other side's effects.

    If `partitions` is set, the pairs are partitioned by the join key and cached, so the join only shuffles the effects.
    Pairs with a hot key, one too frequent for a single task, keep their file partitioning and use a broadcast join.
    """
    cached_pairs, hot_keys = None, None
    if partitions is not None:
        hot_keys = materialize(
            find_hot_keys(pairs, [other_side], max_group_rows(pairs.sparkSession))
        )
        cached_pairs = cache_partitioned_by(
            stack, pairs.join(hot_keys, other_side, "left_anti"), other_side, partitions
        )
        pairs = (
            None
            if hot_keys.isEmpty()
            else materialize(pairs.join(hot_keys, other_side, "left_semi"))
        )

    def join_effects(effects: DataFrame) -> DataFrame:
        if cached_pairs is None:
            return join_null_safe(pairs, effects, [other_side])
        joined = cached_pairs.join(effects.hint("merge"), other_side)
        if pairs is None:
            return joined
        # Safe to broadcast: there is at most one hot key for each task's worth of pairs.
        return joined.unionByName(
            pairs.join(broadcast(effects.join(hot_keys, other_side)), other_side)
        )

    def fit(other_effects: DataFrame) -> DataFrame:
        residual_sum = F.sum(col("gain") - col("entries") * col("value"))
        return (
            join_effects(other_effects.select(col("id").alias(other_side), "value"))
            .groupBy(col(side).alias("id"))
            .agg(
                F.sum("entries").alias("entries"),
                (residual_sum / (F.sum("entries") + penalty)).alias("value"),
            )
        )

    return fit
