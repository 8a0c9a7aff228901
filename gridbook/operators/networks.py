"""Connected components of the teammate graph: drivers who can be compared through a chain of teammates.

A *garage* is a (race_id, constructor_id) pair. Drivers in the same garage are teammates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from gridbook.operators.components import connected_components
from gridbook.operators.relational import all_not_null, join_null_safe
from gridbook.operators.sequences import build_sequences
from gridbook.sources.scratch import materialize


def teammate_networks(results: DataFrame, crowded_from: int = 64) -> DataFrame:
    """Return each driver's distinct teammate count, network id (the network's lowest driver_id) and network size.

    Garages with at least `crowded_from` entries are treated as hot keys and are never collected into one row or
    expanded into pairs. They are counted exactly using bitmaps, so the threshold affects only performance.
    """
    entries = results.filter(all_not_null("driver_id", "constructor_id")).select(
        struct("race_id", "constructor_id").alias("garage"), "driver_id"
    )
    hot_garages = materialize(
        entries.groupBy("garage").count().filter(col("count") >= crowded_from)
    )
    hot_entries = materialize(
        entries.join(hot_garages, "garage", "left_semi").distinct()
    )
    # Deduplicate line-ups, since the same one repeats across many races.
    line_ups = materialize(
        entries.join(hot_garages, "garage", "left_anti")
        .groupBy("garage")
        .agg(sort_array(collect_set("driver_id")).alias("line_up"))
        .select("line_up")
        .filter(size("line_up") > 1)
        .distinct()
    )

    # An edge from each driver to the garage's lowest driver_id gives the same components as edges between all pairs.
    min_driver_ids = hot_entries.groupBy("garage").agg(
        F.min("driver_id").alias("first")
    )
    edges = line_ups.select(col("line_up")[0], explode("line_up"))
    hot_edges = join_null_safe(hot_entries, min_driver_ids, ["garage"]).select(
        "first", "driver_id"
    )
    components = connected_components(edges.union(hot_edges))

    members = materialize(
        results.filter(all_not_null("driver_id"))
        .select("driver_id")
        .distinct()
        .join(components.toDF("driver_id", "network_id"), "driver_id", "left")
        .join(_count_teammates(line_ups, hot_entries), "driver_id", "left")
        .withColumns(
            {
                "teammates": zeroifnull("teammates"),
                "network_id": coalesce("network_id", "driver_id"),
            }
        )
    )
    sizes = members.groupBy("network_id").agg(count("*").alias("network_size"))
    return join_null_safe(members, sizes, ["network_id"]).select(
        "driver_id", "teammates", "network_id", "network_size"
    )


def _count_teammates(line_ups: DataFrame, hot_entries: DataFrame) -> DataFrame:
    pairs = (
        line_ups.select("line_up", explode("line_up").alias("driver_id"))
        .select(
            "driver_id",
            explode(array_remove("line_up", col("driver_id"))).alias("mate"),
        )
        .distinct()
    )
    if hot_entries.isEmpty():
        return pairs.groupBy("driver_id").agg(count("*").alias("teammates"))

    driver_index, bitmaps = _build_teammate_bitmaps(hot_entries)
    group_counts = bitmaps.groupBy("circle").agg(
        (F.sum(bitmap_count("bitmap")) - 1).alias("teammates")
    )
    hot_counts = join_null_safe(driver_index, group_counts, ["circle"]).select(
        "driver_id", "teammates"
    )
    already_counted = expr(
        "getbit(cast(conv(hex(substr(bitmap, bit div 8 + 1, 1)), 16, 10) as int), bit % 8) <=> 1"
    )
    remaining_counts = (
        pairs.join(driver_index.select("driver_id", "circle"), "driver_id", "left")
        .join(
            driver_index.select(col("driver_id").alias("mate"), "tile", "bit"),
            "mate",
            "left",
        )
        .join(bitmaps, ["circle", "tile"], "left")
        .filter(~already_counted)
        .select("driver_id", lit(1).alias("teammates"))
    )
    return (
        hot_counts.union(remaining_counts)
        .groupBy("driver_id")
        .agg(F.sum("teammates").alias("teammates"))
    )


def _build_teammate_bitmaps(hot_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a driver index (`circle`, `tile`, `bit`) and a teammate `bitmap` for each (`circle`, `tile`).

    `circle` identifies a group of drivers with the same set of hot garages, and `tile` is a bitmap bucket of 32,768
    drivers. Each garage has one bitmap per bucket. A group's bitmap is the union of its garages' bitmaps, computed
    from one representative driver, so no driver pairs are generated.
    """
    garage_set_hash = F.sum(xxhash64("garage").cast("decimal(20, 0)")).alias("circle")
    drivers = hot_entries.groupBy("driver_id").agg(
        garage_set_hash, F.min("garage").alias("first_garage"), lit(0).alias("everyone")
    )
    numbered = (
        build_sequences(drivers, ["everyone"], ["first_garage", "driver_id"])
        .numbered("number")
        .rows
    )
    index_columns = [
        bitmap_bucket_number("number").alias("tile"),
        bitmap_bit_position("number").alias("bit"),
    ]
    driver_index = materialize(numbered.select("driver_id", "circle", *index_columns))

    indexed_entries = hot_entries.join(driver_index, "driver_id")
    garage_bitmaps = indexed_entries.groupBy("garage", "tile").agg(
        bitmap_construct_agg("bit").alias("own")
    )
    representatives = (
        driver_index.groupBy("circle")
        .agg(F.min("driver_id").alias("driver_id"))
        .join(hot_entries, "driver_id")
    )
    grouped = representatives.join(materialize(garage_bitmaps), "garage").groupBy(
        "circle", "tile"
    )
    return driver_index, materialize(grouped.agg(bitmap_or_agg("own").alias("bitmap")))
