"""Queries for the team view. `team` filters by display name; if omitted, all teams are processed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gridbook.functions.racing import FINISHED_STATUS, is_win, status_matches
from gridbook.operators.master import Entries
from gridbook.operators.sequences import build_sequences


def team_list(entries: Entries) -> DataFrame:
    """Return the teams that have results, sorted by name."""
    return (
        entries.totals(["team"], {"entries": count("*")}).select("team").orderBy("team")
    )


def team_summary(
    entries: Entries, team: str | None = None, finished_pattern: str = FINISHED_STATUS
) -> DataFrame:
    """Return each team's entries, points, wins and did-not-finish (DNF) percentage, sorted by team name.

    An entry is a DNF unless its status matches `finished_pattern`. The default counts lapped cars as
    non-finishers; pass `RUNNING_STATUS` to count them as finishers.
    """
    measures = {
        "entries": count("*"),
        "total_points": F.sum("points"),
        "wins": count_if(is_win()),
        "dnf_count": count_if(~status_matches(finished_pattern)),
    }
    team_totals = entries.only(team=team).totals(["team"], measures)
    return team_totals.withColumn(
        "dnf_rate", col("dnf_count") / col("entries") * 100
    ).orderBy("team")


def team_contribution(entries: Entries, team: str | None = None) -> DataFrame:
    """Return each driver's points per team and year, with stacked-bar offsets computed in driver name order."""
    driver_points = entries.only(team=team).totals(
        ["team", "year", "driver"], {"points": F.sum("points")}
    )
    stacked = (
        build_sequences(driver_points, ["team", "year"], ["driver"])
        .running_sum(stack_end="points")
        .rows
    )
    stack_start = (col("stack_end") - col("points")).alias("stack_start")
    return stacked.select("team", "year", "driver", "points", stack_start, "stack_end")
