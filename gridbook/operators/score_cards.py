"""Score cards: one row per competitor and season, with an array of points by round.

They densify sparse results to one value per round without shuffling the dense rows. The array size is bounded by the
number of rounds, since the race key has two digits for the round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gridbook.operators.master import Entries
from gridbook.operators.relational import join_null_safe
from gridbook.schemas import SEASON_KEYS

_ROUNDS_PER_ROW = 12


def build_score_cards(entries: Entries, competitor_col: str) -> DataFrame:
    """Return one row per season and competitor with `card`, an array of (round, points) sorted by round."""
    # Grouping by round would shuffle every entry. Pivoting rounds to columns reduces a season to a row or two map-side.
    slot = pmod(zeroifnull("round"), lit(_ROUNDS_PER_ROW))
    slot_sums = {
        f"slot_{n}": F.sum(when(col("slot") == n, col("points")))
        for n in range(_ROUNDS_PER_ROW)
    }
    pivoted = entries.with_columns(slot=slot, base=col("round") - slot).totals(
        [*SEASON_KEYS, competitor_col, "base"], slot_sums
    )

    def to_round_score(points: Column, offset: Column) -> Column:
        return when(
            points.isNotNull(),
            struct((col("base") + offset).alias("round"), points.alias("points")),
        )

    scores = array_compact(transform(array(*slot_sums), to_round_score))
    return pivoted.groupBy(*SEASON_KEYS, competitor_col).agg(
        sort_array(flatten(collect_list(scores))).alias("card")
    )


def card_points(
    round_filter: Callable[[Column], Column] = lambda _: lit(True),
) -> Column:
    """Sum a card's points over the rounds that match `round_filter`."""
    return aggregate(
        "card",
        lit(0.0),
        lambda acc, score: when(
            round_filter(score["round"]), acc + score["points"]
        ).otherwise(acc),
    )


def points_in_round(card: Column, round_number: Column) -> Column:
    """Return a card's points for the given round, or 0 if it has no entry for that round."""
    return zeroifnull(
        get(card["points"], array_position(card["round"], round_number) - 1)
    )


def densify_rounds(cards: DataFrame, field: DataFrame | None = None) -> DataFrame:
    """Explode each card to one row per round entered by anyone in `field`, with `points` and cumulative `total_points`.

    If `cards` covers only some competitors, pass the cards of all competitors as `field`.
    """
    entered_rounds = (cards if field is None else field).select(
        *SEASON_KEYS, explode("card.round").alias("round")
    )
    season_rounds = entered_rounds.groupBy(*SEASON_KEYS).agg(
        collect_set("round").alias("rounds")
    )
    return (
        join_null_safe(cards, season_rounds, SEASON_KEYS)
        .select(*cards.columns, explode("rounds").alias("round"))
        .withColumn("points", points_in_round(col("card"), col("round")))
        .withColumn(
            "total_points",
            card_points(lambda round_number: round_number <= col("round")),
        )
    )
