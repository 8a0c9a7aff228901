"""Queries for the season view. `year` and `series_id` are filters; if omitted, all seasons are processed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
)

from gridbook.functions.racing import is_win
from gridbook.operators.master import Entries
from gridbook.operators.relational import join_null_safe
from gridbook.operators.score_cards import (
    card_points,
    densify_rounds,
    points_in_round,
    build_score_cards,
)
from gridbook.operators.sequences import build_sequences
from gridbook.schemas import SEASON_KEYS

_TRAJECTORY_COLUMNS = (*SEASON_KEYS, "round", "driver", "total_points")


def list_seasons(entries: Entries) -> DataFrame:
    """Return the seasons that have results, latest first."""
    return entries.select(*SEASON_KEYS).distinct().orderBy(desc("year"), "series_id")


def season_overview(
    entries: Entries, year: int | None = None, series_id: int | None = None
) -> DataFrame:
    """Return each season's round count, driver count and points leader, latest season first."""
    entries = entries.only(year=year, series_id=series_id)
    leader = min_by(
        struct("driver", "points", "wins"), struct(-col("points"), "driver")
    )
    leaders = (
        _aggregate_season_totals(entries)
        .groupBy(*SEASON_KEYS)
        .agg(count("*").alias("driver_count"), leader.alias("top"))
    )
    round_counts = entries.rows.groupBy(*SEASON_KEYS).agg(
        count_distinct("round").alias("rounds")
    )
    return (
        join_null_safe(leaders, round_counts, SEASON_KEYS)
        .select(
            *SEASON_KEYS,
            "rounds",
            "driver_count",
            col("top.driver").alias("leader"),
            col("top.points").alias("leader_points"),
            col("top.wins").alias("leader_wins"),
        )
        .orderBy(desc("year"), "series_id")
    )


def season_standings(
    entries: Entries, year: int | None = None, series_id: int | None = None
) -> DataFrame:
    """Return the championship standings. Ties on points are broken by driver name, not by wins."""
    totals = _aggregate_season_totals(entries.only(year=year, series_id=series_id))
    ranked = (
        build_sequences(totals, SEASON_KEYS, [desc("points"), "driver"])
        .numbered("rank")
        .rows
    )
    standings = ranked.select(
        *SEASON_KEYS, col("rank").cast("int"), "driver", "points", "wins"
    )
    return standings.orderBy("year", "series_id", "rank")


def points_matrix(
    entries: Entries, year: int | None = None, series_id: int | None = None
) -> DataFrame:
    """Return one row per season and round, with parallel arrays of `drivers` (sorted by name) and their `points`.

    Drivers who missed the round get 0. The arrays hold one element per driver in the season, so use
    `season_cumulative` if there are too many drivers to fit in one row.
    """
    cards = build_score_cards(entries.only(year=year, series_id=series_id), "driver")
    season_cards = cards.groupBy(*SEASON_KEYS).agg(
        sort_array(collect_list(struct("driver", "card"))).alias("field")
    )
    rounds = season_cards.withColumn(
        "round", explode(array_distinct(flatten("field.card")["round"]))
    )
    points = transform(
        "field", lambda entry: points_in_round(entry["card"], col("round"))
    )
    return rounds.select(
        *SEASON_KEYS,
        "round",
        col("field.driver").alias("drivers"),
        points.alias("points"),
    )


def pivot_points_matrix(
    entries: Entries,
    year: int,
    series_id: int | None = None,
    drivers: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot one season's points to one row per round and one column per driver, or per name in `drivers`.

    `series_id` may be omitted if there is only one series. Without `drivers`, Spark raises an error if the driver
    count exceeds `spark.sql.pivotMaxValues`.
    """
    round_points = entries.only(year=year, series_id=series_id).totals(
        ["round", "driver"], {"points": F.sum("points")}
    )
    matrix = (
        round_points.groupBy("round")
        .pivot("driver", None if drivers is None else list(drivers))
        .sum("points")
    )
    # Driver names may contain dots or differ only in case, so fill nulls using temporary column names.
    renamed = matrix.toDF(
        "round", *(f"driver_{i}" for i in range(1, len(matrix.columns)))
    )
    return (
        renamed.fillna(0.0, renamed.columns[1:]).orderBy("round").toDF(*matrix.columns)
    )


def season_cumulative(
    entries: Entries, year: int | None = None, series_id: int | None = None
) -> DataFrame:
    """Return each driver's cumulative points by round: 0 before their first race, forward-filled over missed rounds."""
    return densify_rounds(
        build_score_cards(entries.only(year=year, series_id=series_id), "driver")
    ).select(*_TRAJECTORY_COLUMNS)


def title_fight(
    entries: Entries, year: int | None = None, series_id: int | None = None, k: int = 5
) -> DataFrame:
    """Return `season_cumulative` for each season's top `k` drivers, including rounds that only others entered."""
    cards = build_score_cards(entries.only(year=year, series_id=series_id), "driver")
    rank = row_number().over(
        Window.partitionBy(*SEASON_KEYS).orderBy(card_points().desc(), "driver")
    )
    contenders = cards.withColumn("rank", rank).filter(col("rank") <= k)
    return densify_rounds(contenders, field=cards).select(*_TRAJECTORY_COLUMNS)


def _aggregate_season_totals(entries: Entries) -> DataFrame:
    return entries.totals(
        [*SEASON_KEYS, "driver"],
        {"points": F.sum("points"), "wins": count_if(is_win())},
    )
