"""Championship title analysis: clinching rounds, the impact of amendments and win probabilities for ongoing seasons.

Drivers are keyed by id, whether or not they are in the driver table. Null points count as 0.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gridbook.operators.master import Entries, build_race_entries, join_races
from gridbook.operators.relational import all_not_null
from gridbook.operators.revisions import PUBLICATION_ORDER, to_seed_messages
from gridbook.operators.score_cards import (
    card_points,
    densify_rounds,
    points_in_round,
    build_score_cards,
)
from gridbook.schemas import SEASON_KEYS
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import repartition_if_large

# Pickle this module's UDF helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round totals before comparing them so that floating-point summation order cannot break a tie.
_DECIMALS = 9
_CARDS_PER_BATCH = 64


def title_decided(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return each season's leader and the round in which they clinched the title.

    Assumes a rival could score `max_race_points`, the season's highest single-race score, in every remaining race.
    `decided_round` and `races_to_spare` are null until the lead exceeds that total.
    """
    cards = _materialize_score_cards(results, races).withColumn(
        "season_points", card_points()
    )
    seasons = materialize(
        cards.groupBy(*SEASON_KEYS).agg(
            min_by("driver_id", struct(-col("season_points"), "driver_id")).alias(
                "leader_id"
            ),
            F.max("season_points").alias("leader_points"),
            F.max(array_max("card.points")).alias("max_race_points"),
        )
    )
    is_leader = col("driver_id") == col("leader_id")
    total = col("total_points")
    lead = F.max(when(is_leader, total)) - zeroifnull(F.max(when(~is_leader, total)))
    is_clinched = col("lead") > col("max_race_points") * _count_races_after(
        col("round")
    )
    return (
        densify_rounds(cards)
        .join(seasons, list(SEASON_KEYS))
        .groupBy(*seasons.columns, "round")
        .agg(lead.alias("lead"))
        .join(_collect_calendars(races), list(SEASON_KEYS))
        .groupBy(*seasons.columns)
        .agg(
            F.min(when(is_clinched, col("round"))).alias("decided_round"),
            F.max(when(is_clinched, _count_races_after(col("round")))).alias(
                "races_to_spare"
            ),
        )
    )


def amendment_impact(
    results: DataFrame, feed: DataFrame, races: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the seasons whose `top_n` driver ranking differs between the first and latest versions of the results."""
    value_columns = ["race_id", "driver_id", "points"]
    columns = ["result_id", *PUBLICATION_ORDER, *value_columns]
    versions = to_seed_messages(results).select(columns).union(feed.select(columns))
    sides = {"before": min_by, "after": max_by}
    version_order = struct(*PUBLICATION_ORDER)
    version_aggs = [
        agg_func(struct(*value_columns), version_order).alias(side)
        for side, agg_func in sides.items()
    ]
    # Most results never change, so emit those as one row with a null `side` that counts for both before and after.
    unchanged_rows = array(col("before").withField("side", lit(None).cast("string")))
    changed_rows = array(*(col(side).withField("side", lit(side)) for side in sides))
    tagged_results = (
        repartition_if_large(versions, "result_id")
        .groupBy("result_id")
        .agg(*version_aggs)
        .select(
            inline(
                when(col("before") == col("after"), unchanged_rows).otherwise(
                    changed_rows
                )
            )
        )
        .where(all_not_null("driver_id"))
    )
    points = {
        side: when(coalesce("side", lit(side)) == side, zeroifnull("points"))
        for side in sides
    }
    standings_window = Window.partitionBy(*SEASON_KEYS, "side").orderBy(
        desc("points"), "driver_id"
    )
    top_drivers = (
        join_races(tagged_results, races, by_season=True)
        .groupBy(*SEASON_KEYS, "driver_id")
        .agg(*(F.sum(points[side]).alias(side) for side in sides))
        .unpivot([*SEASON_KEYS, "driver_id"], list(sides), "side", "points")
        .where(all_not_null("points"))
        .withColumn("place", row_number().over(standings_window))
        .where(col("place") <= top_n)
    )
    standings_row = struct("place", "driver_id", "points")
    standings_aggs = [
        sort_array(collect_list(when(col("side") == side, standings_row))).alias(side)
        for side in sides
    ]
    return (
        top_drivers.groupBy(*SEASON_KEYS)
        .agg(*standings_aggs)
        .where(col("before.driver_id") != col("after.driver_id"))
        .select(
            *SEASON_KEYS,
            *(col(f"{side}.driver_id").alias(f"top_{side}") for side in sides),
            *(col(f"{side}.points").alias(f"points_{side}") for side in sides),
            (~get("before.driver_id", 0).eqNullSafe(get("after.driver_id", 0))).alias(
                "leader_changed"
            ),
        )
    )


def title_chances(
    results: DataFrame,
    races: DataFrame,
    num_trials: int = 20_000,
    cards_per_tile: int = 4096,
) -> DataFrame:
    """Estimate each driver's title probability by Monte Carlo simulation, for every season with races remaining.

    Each remaining race is resampled from the completed ones, and tied champions share the title. The default
    `num_trials` gives a standard error of at most 0.0036. Trials are seeded by season, so results are reproducible.
    Seasons with more than `cards_per_tile` drivers first run the same trials per hash bucket (tile), and only the
    bucket winners enter the final simulation.
    """
    cards = _materialize_score_cards(results, races)
    rounds_run = sort_array(collect_set("round")).alias("rounds_run")
    seasons = (
        cards.select(*SEASON_KEYS, posexplode("card.round").alias("line", "round"))
        .groupBy(*SEASON_KEYS)
        .agg(
            rounds_run, ceil(count_if(col("line") == 0) / cards_per_tile).alias("tiles")
        )
        .join(_collect_calendars(races), list(SEASON_KEYS))
        .withColumn("races_left", _count_races_after(array_max("rounds_run")))
        .where(col("races_left") > 0)
    )
    scores = transform(
        "rounds_run", lambda round_number: points_in_round(col("card"), round_number)
    )
    drivers = cards.join(materialize(seasons), list(SEASON_KEYS)).withColumn(
        "scores", scores
    )
    # Deduplicate by score vector: drivers with identical scores have the same outcome in every trial.
    score_groups = materialize(
        drivers.groupBy(*SEASON_KEYS, "races_left", "tiles", "scores").agg(
            count("*").alias("drivers")
        )
    )

    def simulate_winners(candidates: DataFrame, *bucket_keys: Column) -> DataFrame:
        schema = score_groups.withColumn("title_chance", lit(0.0)).schema
        return candidates.groupBy(*SEASON_KEYS, *bucket_keys).applyInPandas(
            lambda group: _simulate_trials(group, num_trials), schema
        )

    bucket_winners = simulate_winners(
        score_groups.where("tiles > 1"), pmod(xxhash64("scores"), "tiles")
    ).drop("title_chance")
    probabilities = simulate_winners(
        score_groups.where("tiles = 1").union(bucket_winners)
    ).select(*SEASON_KEYS, "scores", "title_chance")
    return drivers.join(probabilities, [*SEASON_KEYS, "scores"], "left").select(
        *SEASON_KEYS,
        "driver_id",
        card_points().alias("points"),
        "races_left",
        zeroifnull("title_chance").alias("title_chance"),
    )


def _materialize_score_cards(results: DataFrame, races: DataFrame) -> DataFrame:
    entries = build_race_entries(results, races, by_season=True).where(
        all_not_null("driver_id")
    )
    return materialize(build_score_cards(Entries(entries), "driver_id"))


def _collect_calendars(races: DataFrame) -> DataFrame:
    return races.groupBy(*SEASON_KEYS).agg(collect_list("round").alias("calendar"))


def _count_races_after(round_number: Column) -> Column:
    return size(
        F.filter("calendar", lambda scheduled_round: scheduled_round > round_number)
    )


def _simulate_trials(score_groups: pd.DataFrame, num_trials: int) -> pd.DataFrame:
    """Simulate one season and return the score groups that win any trial, with their per-driver title probability."""
    series_id, year, races_left = (
        int(score_groups[name].iloc[0]) for name in ("series_id", "year", "races_left")
    )
    scores = np.stack(score_groups["scores"])
    driver_counts = score_groups["drivers"].to_numpy()
    rng = np.random.default_rng([series_id % 2**64, year % 2**64])
    num_rounds = scores.shape[1]
    round_weights = (
        1.0
        + rng.multinomial(races_left, np.full(num_rounds, 1 / num_rounds), num_trials).T
    )
    batches = [
        slice(start, start + _CARDS_PER_BATCH)
        for start in range(0, len(scores), _CARDS_PER_BATCH)
    ]

    def compute_totals(batch: slice) -> np.ndarray:
        return (scores[batch] @ round_weights).round(_DECIMALS)

    max_totals = np.full(num_trials, -np.inf)
    for batch in batches:
        max_totals = np.maximum(max_totals, compute_totals(batch).max(axis=0))
    winner_counts = sum(
        driver_counts[batch] @ (compute_totals(batch) == max_totals)
        for batch in batches
    )
    probabilities = np.concatenate(
        [
            ((compute_totals(batch) == max_totals) / winner_counts).mean(axis=1)
            for batch in batches
        ]
    )
    return score_groups.assign(title_chance=probabilities)[probabilities > 0]
