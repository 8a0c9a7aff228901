"""Change detection between the stored results and a newer version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from gridbook import schemas
from gridbook.functions.racing import season_key
from gridbook.operators.relational import join_null_safe
from gridbook.sources.scratch import materialize

# Sort order for a result's versions in the feed. The last version is current, regardless of arrival time.
PUBLICATION_ORDER = ("published_at", "message_id")

# The order in which the feed delivered its messages.
DELIVERY_ORDER = ("received_at", "message_id")

_VALUE_COLUMNS = [name for name in schemas.RESULTS.names if name != "result_id"]


def to_seed_messages(results: DataFrame) -> DataFrame:
    """Convert stored results to the feed schema. Their metadata is null, so they sort before any real message."""
    metadata_fields = (
        field
        for field in schemas.RESULT_FEED
        if field.name not in schemas.RESULTS.names
    )
    return results.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in metadata_fields}
    )


def refresh_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the results that overwriting the fetched seasons would add, remove or change, with the changed columns."""
    old, new = col("old"), col("new")
    stored_in_scope = _filter_to_fetched_seasons(stored, fetched)
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _pack_values(stored_in_scope, "old")
        .join(_pack_values(fetched, "new"), "result_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "result_id",
            change_type.alias("change_type"),
            when(change_type == "changed", _changed_columns(old, new))
            .otherwise(array())
            .alias("changed_columns"),
            old["driver_id"].alias("old_driver_id"),
            new["driver_id"].alias("new_driver_id"),
            old["points"].alias("old_points"),
            new["points"].alias("new_points"),
        )
    )


def _pack_values(results: DataFrame, alias: str) -> DataFrame:
    return results.select("result_id", struct(*_VALUE_COLUMNS).alias(alias))


def _changed_columns(old: Column, new: Column) -> Column:
    return array_compact(
        array(
            *(when(~old[name].eqNullSafe(new[name]), name) for name in _VALUE_COLUMNS)
        )
    )


def _filter_to_fetched_seasons(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    # Materializing the seasons gives Spark their size. If small, they are broadcast and the results need no shuffle.
    seasons = materialize(fetched.select(season_key().alias("season")).distinct())
    return join_null_safe(
        stored.withColumn("season", season_key()), seasons, ["season"], "left_semi"
    ).drop("season")
