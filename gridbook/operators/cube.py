"""Pre-aggregated dashboard metrics for every combination of year, team and driver filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, count_if, expr, shiftright

from gridbook.functions.racing import is_podium, is_win
from gridbook.operators.master import Entries


def dashboard_cube(entries: Entries) -> DataFrame:
    """Aggregate entries, points, wins, podiums and the exact distinct race count over a cube of year, team and driver.

    A null dimension means all values. A plain cube with a distinct count would shuffle every entry eight times.
    Instead, races are encoded in bitmaps of 64 consecutive ids, which reduces a driver's season to a row or two before
    the cube expands it. Years are rolled up last by summing, because each race belongs to only one year.
    """
    additive_measures = {
        "entries": count("*"),
        "points": F.sum("points"),
        "wins": count_if(is_win()),
        "podiums": count_if(is_podium()),
    }
    race_bit = expr("shiftleft(1L, int(race_id & 63))")
    partial_aggs = entries.with_columns(word=shiftright("race_id", 6)).totals(
        ["year", "word", "team", "driver"],
        {**additive_measures, "races": bit_or(race_bit)},
        merge={"races": bit_or},
    )
    sum_exprs = [F.sum(name).alias(name) for name in additive_measures]
    grouping_sets = [
        ["year", "word", *dims]
        for dims in (["team", "driver"], ["team"], ["driver"], [])
    ]
    return (
        partial_aggs.groupingSets(grouping_sets, "year", "word", "team", "driver")
        .agg(*sum_exprs, bit_or("races").alias("races"))
        .groupingSets(
            [["year", "team", "driver"], ["team", "driver"]], "year", "team", "driver"
        )
        .agg(*sum_exprs, F.sum(bit_count("races")).alias("race_count"))
    )
