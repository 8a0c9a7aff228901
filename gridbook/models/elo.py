"""Elo ratings across series and years, updated once per calendar quarter."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    exp,
    lit,
    rint,
    struct,
    zeroifnull,
)

from gridbook import schemas
from gridbook.functions.periods import quarter_number
from gridbook.operators.master import race_partition_key, join_races
from gridbook.operators.relational import all_not_null, join_null_safe
from gridbook.operators.sequences import build_sequences
from gridbook.sources.scratch import IterationCheckpointer, materialize
from gridbook.sources.sizing import is_large, repartition_if_small
from gridbook.sources.tables import create_empty_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1500.0
K_FACTOR = 32.0

# Rating difference that corresponds to 10:1 odds of winning.
ELO_SCALE = 400.0

# Odds within a rating band are within 8% of its midpoint's, so 12 series terms keep the truncation error below 1e-13.
_BAND_WIDTH, _BAND_TERMS = 25.0, 12

_STANDING_SCHEMA = schemas.columns(
    driver_id=schemas.TEXT, race_count=schemas.BIGINT, gain=schemas.DOUBLE
)


def driver_elo_ratings(
    results: DataFrame, races: DataFrame, large_field: int = 256
) -> DataFrame:
    """Compute each driver's rated race count and final Elo rating.

    Each race changes a rating by `K_FACTOR` times the mean residual over all opponents: the actual score (1, 0.5 or 0)
    minus the expected score, using ratings from the start of the quarter. Quarters containing a race with at least
    `large_field` drivers use a series expansion whose cost is linear in the field size. It matches the pairwise
    calculation to floating-point precision.
    """
    valid_results = results.filter(all_not_null("driver_id", "position_order"))
    race_quarter = quarter_number(col("date"))
    dated_results = join_races(
        valid_results,
        races.filter(all_not_null("date")).withColumn("quarter", race_quarter),
        by_season=True,
    )
    finishes = materialize(
        dated_results.select("race_id", "driver_id", "position_order", "quarter"),
        partition_by="quarter",
    )
    max_field_sizes = (
        finishes.groupBy("quarter", "race_id")
        .count()
        .groupBy("quarter")
        .agg(F.max("count"))
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("race_count", "gain")]
    is_large_input = is_large(results)
    standings = create_empty_table(results.sparkSession, _STANDING_SCHEMA)
    checkpointer = IterationCheckpointer()
    for quarter, max_field_size in sorted(max_field_sizes.collect()):
        rated_finishes = (
            finishes.filter(col("quarter") == quarter)
            .join(
                standings.hint("shuffle_hash") if is_large_input else standings,
                "driver_id",
                "left",
            )
            .select(
                "race_id",
                "driver_id",
                "position_order",
                zeroifnull("gain").alias("rating"),
            )
        )
        residuals = (
            _pairwise_residuals(rated_finishes)
            if max_field_size < large_field
            else _binned_residuals(rated_finishes)
        )
        rating_deltas = residuals.select(
            "driver_id", lit(1), K_FACTOR * col("surprise")
        )
        standings = checkpointer.materialize(
            standings.union(rating_deltas).groupBy("driver_id").agg(*sum_exprs)
        )
    return standings.select(
        "driver_id", "race_count", (START_RATING + col("gain")).alias("rating")
    )


def _odds(rating_diff: Column) -> Column:
    return exp(rating_diff * (math.log(10) / ELO_SCALE))


def _expected_score(rating: Column, opponent_rating: Column) -> Column:
    return 1 / (1 + _odds(opponent_rating - rating))


def _best_finishes(finishes: DataFrame) -> DataFrame:
    return finishes.groupBy(finishes.drop("position_order").columns).agg(
        F.min("position_order").alias("position")
    )


def _pairwise_residuals(finishes: DataFrame) -> DataFrame:
    """Compute each finish's mean residual (actual minus expected score) from a pairwise matrix, for small fields."""
    partitioned = _best_finishes(
        finishes.withColumn("block", race_partition_key(finishes)).repartition("block")
    ).drop("block")
    return partitioned.sortWithinPartitions("race_id").mapInArrow(
        _compute_residual_batches, "driver_id string, surprise double"
    )


def _compute_residual_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield residuals for complete races, buffering each batch's last race because it may continue in the next."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        race_ids = table["race_id"].to_numpy()
        last_race_start = int(np.argmax(race_ids == race_ids[-1]))
        yield from _compute_race_residuals(table.slice(0, last_race_start))
        buffered = table.slice(last_race_start).to_batches()
    if buffered:
        yield from _compute_race_residuals(pa.Table.from_batches(buffered))


def _compute_race_residuals(table: pa.Table) -> list[pa.RecordBatch]:
    positions = table["position"].to_numpy().astype(float)
    ratings = table["rating"].to_numpy()
    _, offsets, field_sizes = np.unique(
        table["race_id"].to_numpy(), return_index=True, return_counts=True
    )
    residuals = np.zeros(len(table))
    has_opponents = np.zeros(len(table), bool)
    for size in np.unique(field_sizes[field_sizes > 1]):
        row_idx = offsets[field_sizes == size, None] + np.arange(size)
        driver_idx = row_idx[:, :, None]
        opponent_idx = row_idx[:, None, :]
        scores = (np.sign(positions[opponent_idx] - positions[driver_idx]) + 1) / 2
        expected = 1 / (
            1
            + np.exp(
                (ratings[opponent_idx] - ratings[driver_idx])
                * (math.log(10) / ELO_SCALE)
            )
        )
        # Self-pairs contribute zero because their actual and expected scores are both 0.5.
        residuals[row_idx], has_opponents[row_idx] = (scores - expected).sum(axis=2) / (
            size - 1
        ), True
    return (
        pa.table({"driver_id": table["driver_id"], "surprise": residuals})
        .filter(has_opponents)
        .to_batches()
    )


def _binned_residuals(finishes: DataFrame) -> DataFrame:
    """Compute each finish's mean residual for fields of any size, without pairwise comparisons.

    Actual scores come from a cumulative count over positions. For expected scores, opponents are binned into rating
    bands. If s is the expected score against a band's midpoint, and an opponent's odds against that midpoint are 1 + e,
    the expected score against the opponent is the geometric series s * sum((s - 1)^k * e^k). Each band therefore only
    needs to store the power sums of e.
    """
    finishes = repartition_if_small(materialize(_best_finishes(finishes)), "driver_id")
    position_counts = finishes.groupBy("race_id", "position").agg(
        count("*").alias("tied")
    )
    scores = (
        build_sequences(position_counts, ["race_id"], [desc("position")])
        .running_sum(so_far="tied")
        .total(cars="tied")
        .rows.filter(col("cars") > 1)
        .select(
            "race_id",
            "position",
            "cars",
            (col("so_far") - col("tied") / 2).alias("score"),
        )
    )
    excess_odds = _odds(col("rating") - col("middle")) - 1
    bands = (
        finishes.withColumn("middle", rint(col("rating") / _BAND_WIDTH) * _BAND_WIDTH)
        .groupBy("race_id", "middle")
        .agg(
            array(
                *(F.sum(F.pow(excess_odds, k)) for k in reversed(range(_BAND_TERMS)))
            ).alias("power_sums")
        )
        .groupBy("race_id")
        .agg(collect_list(struct("middle", "power_sums")).alias("bands"))
    )

    def add_expected_score(total: Column, band: Column) -> Column:
        s = _expected_score(col("rating"), band["middle"])
        return total + s * aggregate(
            band["power_sums"], lit(0.0), lambda acc, term: acc * (s - 1) + term
        )

    residual = (col("score") - aggregate("bands", lit(0.0), add_expected_score)) / (
        col("cars") - 1
    )
    scored = join_null_safe(
        finishes.join(scores, ["race_id", "position"]), bands, ["race_id"]
    )
    return scored.select("driver_id", residual.alias("surprise"))
