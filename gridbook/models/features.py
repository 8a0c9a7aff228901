"""Feature engineering helpers shared across models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    map_from_entries,
    struct,
)

from gridbook.operators.master import race_partition_key
from gridbook.operators.relational import all_not_null, join_null_safe
from gridbook.sources.sizing import is_large


def field_means(results: DataFrame) -> DataFrame:
    """Compute `field_mean`, the mean finishing position of the given results in each race."""
    return results.groupBy("race_id").agg(avg("position_order").alias("field_mean"))


def position_gain() -> Column:
    """Return the number of positions by which a result finished ahead of `field_mean`."""
    return col("field_mean") - col("position_order")


def with_gain(results: DataFrame) -> DataFrame:
    """Add a `gain` column, relative to the mean position of the given results in each race.

    For large inputs, each season's rows stay colocated for downstream aggregations.
    """
    race_means = field_means(results)
    if not is_large(results):
        return join_null_safe(results, race_means, ["race_id"]).withColumn(
            "gain", position_gain()
        )
    partition_key = race_partition_key(results).alias("block")
    race_key = struct("race_id")
    means_lookup = race_means.groupBy(partition_key).agg(
        map_from_entries(collect_list(struct(race_key, "field_mean"))).alias("means")
    )
    joined = join_null_safe(
        results.select("*", partition_key), means_lookup.hint("shuffle_hash"), ["block"]
    )
    return (
        joined.withColumn("field_mean", col("means")[race_key])
        .drop("block", "means")
        .withColumn("gain", position_gain())
    )


def prior_year_means(
    entries: DataFrame, key: str, shrinkage: float, **values: Column
) -> DataFrame:
    """Compute the mean of each value per `key` and year, using only prior years to avoid target leakage.

    Means are shrunk towards 0 with `shrinkage` as a pseudo-count, which regularises keys with little history.
    """
    yearly_totals = (
        entries.filter(all_not_null(key))
        .groupBy(key, "year")
        .agg(
            count("*").alias("entries"),
            *(F.sum(value).alias(name) for name, value in values.items()),
        )
    )
    prior_years = (
        Window.partitionBy(key)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = F.sum("entries").over(prior_years) + shrinkage
    return yearly_totals.select(
        key,
        "year",
        *(
            (F.sum(name).over(prior_years) / smoothed_count).alias(name)
            for name in values
        ),
    )
