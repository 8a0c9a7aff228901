"""Calendar periods that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def quarter_number(date: Column) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_start(quarter_index: int) -> Column:
    """Return the UTC start timestamp of the quarter with the given index."""
    year, quarter = divmod(quarter_index, 4)
    return lit(datetime(year, 3 * quarter + 1, 1, tzinfo=timezone.utc))
