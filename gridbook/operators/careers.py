"""Career statistics by driver id: rolling form, team stints and teammate head-to-head records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridbook.functions.racing import is_win
from gridbook.operators.master import race_partition_key, build_race_entries, join_races
from gridbook.operators.relational import all_not_null, find_hot_keys, keep_first
from gridbook.operators.sequences import build_sequences
from gridbook.schemas import SEASON_KEYS
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import repartition_if_large, materialize_if_large

_LINE_UP_KEY = ["race_id", "constructor_id"]


def driver_form(
    results: DataFrame, races: DataFrame, window_size: int = 5
) -> DataFrame:
    """Compute each driver's form and their scoring and winning streaks as of each dated entry.

    Form is the rolling mean of points and finishing position over the last `window_size` entries.
    """
    order_by = ["date", "race_id", "result_id"]
    entries = build_race_entries(results, races).filter(
        all_not_null("driver_id", "date")
    )

    def compute_rolling_means(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "form_points": avg("points").over(frame),
            "form_finish": avg("position_order").over(frame),
        }

    def count_entries_since(reset_col: str) -> Column:
        return (col("entry_no") - zeroifnull(reset_col)).cast("int")

    careers = (
        build_sequences(
            entries.select("driver_id", *order_by, "points", "position_order"),
            ["driver_id"],
            order_by,
        )
        .numbered("entry_no")
        .nearby(window_size - 1, compute_rolling_means)
        .carry_forward(
            last_blank=when(col("points") <= 0, col("entry_no")),
            last_defeat=when(~is_win(), col("entry_no")),
        )
    )
    return careers.rows.select(
        "result_id",
        "driver_id",
        "date",
        "form_points",
        "form_finish",
        count_entries_since("last_blank").alias("scoring_streak"),
        count_entries_since("last_defeat").alias("winning_streak"),
    )


def driver_team_stints(results: DataFrame, races: DataFrame) -> DataFrame:
    """Group each driver's consecutive entries for one constructor in a series into stints.

    Missed races do not end a stint. Returning to a former constructor starts a new one.
    """
    keys = ["driver_id", "series_id"]
    order_by = ["year", "round", "result_id"]
    valid_results = results.filter(all_not_null("driver_id", "constructor_id"))
    entries = build_race_entries(valid_results, races, by_season=True).select(
        *keys, *order_by, "race_id", "constructor_id", "points"
    )
    team = col("constructor_id")
    is_stint_start = ~team.eqNullSafe(col("team_before"))
    is_stint_end = ~team.eqNullSafe(col("team_after"))

    def get_adjacent_teams(window: WindowSpec) -> dict[str, Column]:
        return {
            "team_before": lag(team).over(window),
            "team_after": lead(team).over(window),
        }

    careers = (
        build_sequences(
            entries, keys, order_by, within=valid_results.select("driver_id")
        )
        .nearby(1, get_adjacent_teams)
        .running_sum(stint_no=is_stint_start.cast("int"))
        .carry_forward(previous_constructor_id=when(is_stint_start, col("team_before")))
    )
    return (
        careers.rows.groupBy(
            *keys, "stint_no", "constructor_id", "previous_constructor_id"
        )
        .agg(
            F.max(when(is_stint_start, col("race_id"))).alias("first_race_id"),
            F.max(when(is_stint_end, col("race_id"))).alias("last_race_id"),
            count("*").alias("entries"),
            F.sum("points").alias("points"),
        )
        .withColumn("stint_no", col("stint_no").cast("int"))
    )


def teammate_head_to_head(
    results: DataFrame, races: DataFrame, cars_per_tile: int = 256
) -> DataFrame:
    """Compute head-to-head statistics per season and constructor for each pair of drivers who raced as teammates.

    If a driver has multiple cars in a race, only the best result counts. Each line-up is collected into one row and
    exploded into pairs, unless its race has more than `cars_per_tile` cars. Those races use a salted self-join: each
    line-up is split into tiles of that size, and each tile is joined to the full line-up in a separate task.
    """
    cars = results.filter(
        all_not_null("driver_id", "constructor_id", "position_order")
    ).select(
        *_LINE_UP_KEY,
        "driver_id",
        "result_id",
        "position_order",
        when(col("grid") > 0, col("grid")).alias("grid"),
        coalesce("points", lit(0.0)).alias("points"),
    )
    skewed_races = materialize(find_hot_keys(cars, ["race_id"], cars_per_tile))
    if skewed_races.isEmpty():
        pairs = _teammate_pairs_by_line_up(cars, races)
    else:
        skewed_pairs = _teammate_pairs_by_tile(
            cars.join(skewed_races, "race_id", "left_semi"), races, cars_per_tile
        )
        pairs = _teammate_pairs_by_line_up(
            cars.join(skewed_races, "race_id", "left_anti"), races
        ).unionByName(skewed_pairs)
    a, b = col("a"), col("b")
    return (
        pairs.filter(a["driver_id"] < b["driver_id"])
        .groupBy(
            *SEASON_KEYS,
            "constructor_id",
            a["driver_id"].alias("driver_a"),
            b["driver_id"].alias("driver_b"),
        )
        .agg(
            count("*").alias("meetings"),
            count_if(a["position_order"] < b["position_order"]).alias("a_ahead"),
            count_if(b["position_order"] < a["position_order"]).alias("b_ahead"),
            count_if(a["grid"] < b["grid"]).alias("a_started_ahead"),
            count_if(b["grid"] < a["grid"]).alias("b_started_ahead"),
            F.sum(a["points"]).alias("a_points"),
            F.sum(b["points"]).alias("b_points"),
        )
    )


def _teammate_pairs_by_line_up(cars: DataFrame, races: DataFrame) -> DataFrame:
    """Return all (`a`, `b`) pairs of drivers' best results per line-up. Pairing and the race join share one shuffle."""

    def is_best_result(car: Column, index: Column) -> Column:
        return ~car["driver_id"].eqNullSafe(get("line_up", index - 1)["driver_id"])

    sorted_cars = sort_array(
        collect_list(
            struct("driver_id", "position_order", "result_id", "grid", "points")
        )
    )
    line_ups = (
        repartition_if_large(cars, race_partition_key(cars))
        .groupBy(race_partition_key(cars).alias("block"), *_LINE_UP_KEY)
        .agg(sorted_cars.alias("line_up"))
        .withColumn("line_up", F.filter("line_up", is_best_result))
    )
    pairs = join_races(line_ups, races, by_season=True)
    for side in "ab":
        pairs = pairs.withColumn(side, explode("line_up"))
    return pairs.select(
        *SEASON_KEYS,
        "constructor_id",
        *(col(side).dropFields("result_id").alias(side) for side in "ab"),
    )


def _teammate_pairs_by_tile(
    cars: DataFrame, races: DataFrame, cars_per_tile: int
) -> DataFrame:
    """Return the same pairs as `_teammate_pairs_by_line_up`, using a salted self-join for line-ups of any size."""
    tile_counts = cars.groupBy(_LINE_UP_KEY).agg(
        ceil(count("*") / cars_per_tile).alias("tiles")
    )
    best_results = materialize_if_large(
        keep_first(cars, [*_LINE_UP_KEY, "driver_id"], ["position_order", "result_id"])
        .join(materialize(tile_counts.filter(col("tiles") > 1)), _LINE_UP_KEY, "left")
        .fillna(1, "tiles")
    )
    salt = pmod(xxhash64("driver_id"), "tiles")
    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    car = struct("driver_id", "position_order", "grid", "points")
    return (
        best_results.select(*_LINE_UP_KEY, salt.alias("tile"), car.alias("a"))
        .join(races, "race_id")
        .join(
            best_results.select(
                *_LINE_UP_KEY, all_salts.alias("tile"), car.alias("b")
            ).hint("merge"),
            [*_LINE_UP_KEY, "tile"],
        )
        .select(*SEASON_KEYS, "constructor_id", "a", "b")
    )
