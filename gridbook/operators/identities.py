"""Entity resolution: link driver ids for the same person without merging different people who share a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    left,
    length,
    lit,
    lower,
    md5,
    posexplode,
    replace,
    right,
    sequence,
    substring,
    unhex,
    zeroifnull,
)

from gridbook.operators.components import connected_components
from gridbook.operators.relational import all_not_null, join_null_safe
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import repartition_if_small

_SPELLING_KEYS = ["date_of_birth", "name"]


def resolve_driver_identities(drivers: DataFrame, results: DataFrame) -> DataFrame:
    """Map each `driver_id` to the person's lowest id, id count and total points across all their ids.

    Two ids match if they share a date of birth and their names, ignoring case and spaces, are within Levenshtein
    distance 1. Matches are transitive: each connected component is one person.
    """
    normalized_name = replace(lower(concat("forename", "surname")), lit(" "))
    normalized = drivers.select(
        "driver_id", "date_of_birth", normalized_name.alias("name")
    )
    spellings = materialize(
        normalized.filter(all_not_null(*_SPELLING_KEYS))
        .groupBy(_SPELLING_KEYS)
        .agg(F.min("driver_id").alias("node"))
    )
    points = results.groupBy("driver_id").agg(F.sum("points").alias("points"))
    resolved_ids = materialize(
        normalized.join(spellings, _SPELLING_KEYS, "left")
        .withColumn("node", coalesce("node", "driver_id"))
        .join(connected_components(_build_one_edit_edges(spellings)), "node", "left")
        .join(points, "driver_id", "left")
        .select("driver_id", coalesce("component", "node").alias("person_id"), "points")
    )
    person_totals = resolved_ids.groupBy("person_id").agg(
        count("*").alias("id_count"), zeroifnull(F.sum("points")).alias("person_points")
    )
    return join_null_safe(resolved_ids, person_totals, ["person_id"]).select(
        "driver_id", "person_id", "id_count", "person_points"
    )


def _find_match_candidates(spellings: DataFrame) -> DataFrame:
    """Find match candidates by blocking on name halves, since one edit leaves half of the shorter name intact."""
    prefix_length = floor(col("shorter") / 2)
    halves = (
        spellings.withColumn(
            "shorter", explode(array(length("name"), length("name") - 1))
        )
        .withColumn(
            "halves",
            array(
                left("name", prefix_length),
                right("name", col("shorter") - prefix_length),
            ),
        )
        .select(
            *spellings.columns, "shorter", posexplode("halves").alias("side", "half")
        )
    )
    return (
        _filter_shared_buckets(halves, ["date_of_birth", "shorter", "side", "half"])
        .select(spellings.columns)
        .distinct()
    )


def _build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges connecting all spellings within edit distance 1, without pairwise comparisons.

    Each name is split into a prefix and suffix at every position, skipping zero or one character. Two names are at
    most one edit apart if and only if they share such a pattern. All names with a pattern link to its lowest node id,
    so the cost stays linear even if a third of the drivers share a placeholder date of birth.
    """
    prefix = substring("name", 1, col("cut"))
    suffix = substring("name", col("cut") + col("width") + 1, length("name"))
    patterns = (
        repartition_if_small(materialize(_find_match_candidates(spellings)), "node")
        .withColumn("cut", explode(sequence(lit(0), length("name"))))
        .withColumn("width", explode(lit([0, 1])))
        .filter(col("cut") + col("width") <= length("name"))
        # Normalized names have no spaces, so a space is a safe delimiter. Hashing keeps patterns short for long names.
        .select(
            "node",
            "date_of_birth",
            unhex(md5(concat(prefix, lit(" "), suffix))).alias("pattern"),
        )
    )
    return _filter_shared_buckets(patterns, ["date_of_birth", "pattern"]).select(
        "first", "node"
    )


def _filter_shared_buckets(df: DataFrame, bucket_cols: list[str]) -> DataFrame:
    """Keep rows whose bucket has more than one row, adding the bucket's lowest node id as `first`."""
    buckets = df.groupBy(bucket_cols).agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    return join_null_safe(df, buckets.filter(col("size") > 1), bucket_cols)
