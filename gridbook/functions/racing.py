"""Motorsport column expressions over the raw tables: keys, wins and finishing statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    pmod,
    split_part,
    substring_index,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from gridbook.functions.parsing import parse_digits, matches_fully, null_if_empty

# Status pattern used for the published did-not-finish rate. The x is a literal, so '+1 Lap' does not match.
FINISHED_STATUS = "(?i)finished|x lap"

# Corrected pattern: matches every car still running at the finish, including lapped cars.
RUNNING_STATUS = r"(?i)\A(?:finished|lapped|\+[0-9]+ laps?)\z"


def race_key(series_id: Column, year: Column, round_no: Column) -> Column:
    """Build a race_id from the series, four-digit year and two-digit round."""
    return series_id * 1_000_000 + year * 100 + round_no


def result_key(
    series_id: Column, year: Column, round_no: Column, position: Column
) -> Column:
    """Build the result_id for a finishing position. Returns null if any component is null."""
    separator = lit("_")
    return concat(series_id, separator, year, separator, round_no, separator, position)


def season_key() -> Column:
    """Return the key shared by all races in a season: the race_id without its round."""
    return expr("race_id div 100")


def race_series() -> Column:
    """Extract the series id from race_id."""
    return expr("race_id div 1000000")


def race_year() -> Column:
    """Extract the year from race_id, for rows whose race may be missing from the calendar."""
    return (season_key() % 10_000).cast("int")


def result_series() -> Column:
    """Extract the series id from result_id. Returns null if the id has a different format."""
    series = substring_index("result_id", "_", 1)
    return when(matches_fully(series, "[0-9]{1,15}"), series.try_cast("bigint"))


def hash_bucket(key: str) -> Column:
    """Hash a key uniformly into one of a million buckets, for keys that do not encode a series."""
    return pmod(xxhash64(key), lit(1_000_000))


def result_year() -> Column:
    """Extract the year from result_id. Returns 0 if the id has a different format."""
    return zeroifnull(parse_digits(split_part("result_id", lit("_"), lit(2)), 4, 4))


def full_name() -> Column:
    """Concatenate forename and surname. Returns null if either is null."""
    return concat("forename", lit(" "), "surname")


def is_win() -> Column:
    """Return whether the entry finished first. Never null."""
    return col("position_order").eqNullSafe(1)


def is_podium() -> Column:
    """Return whether the entry placed in the top three, even if it retired. Never null."""
    return coalesce(col("position_order") <= 3, lit(False))


def is_classified() -> Column:
    """Return whether the entry was officially classified (position_text is all digits). Never null."""
    return coalesce(matches_fully(col("position_text"), "[0-9]+"), lit(False))


def status_matches(pattern: str) -> Column:
    """Return whether the status contains a match for the pattern. Never null."""
    return coalesce(col("status").rlike(pattern), lit(False))


def retirement_cause() -> Column:
    """Return the trimmed, lowercased status, or 'unknown' if it is null or blank."""
    return coalesce(lower(null_if_empty(trim("status"))), lit("unknown"))
