"""Drivers' championship standings with countback tie-breaking, and leader history by round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from gridbook.functions.racing import is_win
from gridbook.operators.master import Entries, build_race_entries
from gridbook.operators.score_cards import densify_rounds, build_score_cards
from gridbook.operators.sequences import build_sequences
from gridbook.schemas import SEASON_KEYS
from gridbook.sources.sizing import repartition_if_large, materialize_if_large


def standings_with_countback(results: DataFrame, races: DataFrame) -> DataFrame:
    """Rank drivers by season points, breaking ties by most wins, then most second places, and so on for all positions.

    Drivers who are still tied after the countback share a rank.
    """
    position = col("position_order").cast("bigint")
    # Encode finishes as an array of (-position, times), best position first, so array comparison does the countback.
    countback_key = sort_array(
        collect_list(when(position.isNotNull(), struct(-position, "times"))), asc=False
    )
    # A driver's finishing positions rarely repeat, so map-side aggregation would hold nearly every row in memory.
    driver_totals = materialize_if_large(
        repartition_if_large(_entries(results, races), *SEASON_KEYS, "driver_id")
        .groupBy(*SEASON_KEYS, "driver_id", "position_order")
        .agg(F.sum("points").alias("points"), count("*").alias("times"))
        .groupBy(*SEASON_KEYS, "driver_id")
        .agg(
            F.sum("points").alias("points"),
            F.sum(when(is_win(), col("times")).otherwise(0)).alias("wins"),
            countback_key.alias("record"),
        )
    )

    def build_tie_flags(window: WindowSpec) -> dict[str, Column]:
        tied_with_previous = col("points").eqNullSafe(lag("points").over(window))
        return {
            "level_on_points": tied_with_previous
            | col("points").eqNullSafe(lead("points").over(window)),
            "shares_rank": tied_with_previous
            & col("record").eqNullSafe(lag("record").over(window)),
        }

    ranked = (
        build_sequences(
            driver_totals, SEASON_KEYS, [desc("points"), desc("record"), "driver_id"]
        )
        .numbered("line")
        .nearby(1, build_tie_flags)
        .carry_forward(rank=when(~col("shares_rank"), col("line")).cast("int"))
    )
    return ranked.rows.select(
        *SEASON_KEYS, "driver_id", "points", "wins", "rank", "level_on_points"
    )


def championship_lead_history(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return the leader after each round, their `margin` and whether the leader changed. Ties go to the lower id."""
    score_cards = build_score_cards(Entries(_entries(results, races)), "driver_id")
    running_totals = densify_rounds(score_cards).filter(
        col("round") >= array_min("card.round")
    )
    # Spark also applies the row_number limit map-side, so each map task shuffles at most two rows per round.
    standings_window = Window.partitionBy(*SEASON_KEYS, "round").orderBy(
        desc("total_points"), "driver_id"
    )
    leaders = (
        running_totals.withColumn("place", row_number().over(standings_window))
        .filter(col("place") <= 2)
        .withColumn(
            "margin", col("total_points") - lead("total_points").over(standings_window)
        )
        .filter(col("place") == 1)
    )
    previous_leader = lag("driver_id").over(
        Window.partitionBy(*SEASON_KEYS).orderBy("round")
    )
    return leaders.select(
        *SEASON_KEYS,
        "round",
        col("driver_id").alias("leader_id"),
        col("total_points").alias("leader_points"),
        "margin",
        coalesce(col("driver_id") != previous_leader, lit(False)).alias("lead_changed"),
    )


def _entries(results: DataFrame, races: DataFrame) -> DataFrame:
    return build_race_entries(results, races, by_season=True).filter(
        col("driver_id").isNotNull()
    )
