"""Flatten nested pages into the four raw tables.

`extract_entity_records` extracts and classifies everything on an entity's pages. `first_records` deduplicates that
output into the raw table, and `get_rejected_records` returns the rows to quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    lag,
    lead,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from gridbook import schemas
from gridbook.functions.parsing import (
    parse_digits,
    parse_iso_date,
    null_if_empty,
    parse_decimal,
)
from gridbook.functions.racing import race_key, result_key
from gridbook.operators.payloads import USABLE, parse_pages, record_array
from gridbook.operators.relational import find_hot_keys, join_null_safe, keep_first
from gridbook.sources.scratch import materialize
from gridbook.sources.sifting import split_by_hash_filter
from gridbook.sources.sizing import repartition_if_large

# Sort columns that define arrival order. Deduplication keeps the first record per key.
ARRIVAL_ORDER = ("season", "page_id", "record_no")

# Outcomes for usable pages. All other pages use their state as the outcome.
ACCEPTED = "accepted"
NO_KEY = "no_key"
NO_RECORDS = "no_records"

REJECTED_SCHEMA = schemas.merge_schemas(
    schemas.select_fields(
        schemas.API_PAGES, "page_id", "series_id", "season", "page_no"
    ),
    schemas.columns(record_no=schemas.INT, reason=schemas.TEXT, record=schemas.TEXT),
)


def extract_entity_records(pages: DataFrame, entity: str) -> DataFrame:
    """Return one row per record on the entity's pages, with its source location, `outcome` and raw table columns.

    `record_no` is the 1-based position within the page. A page with no records yields one row with `record_no` 0. For
    records without a key, `record` holds the declared fields as JSON.
    """
    return extract_parsed_records(
        parse_pages(pages.filter(col("entity") == entity)), entity
    )


def extract_parsed_records(parsed: DataFrame, entity: str) -> DataFrame:
    """Extract records as in `extract_entity_records`, given `parse_pages` output already filtered to the entity."""
    records = (
        _explode_results(parsed)
        if entity == "results"
        else _explode_records(parsed, record_array(entity))
    )
    columns = _COLUMN_BUILDERS[entity](col("element"))
    outcome = (
        when(col("state") != USABLE, col("state"))
        .when(col("record_no") == 0, NO_RECORDS)
        .when(col(schemas.PRIMARY_KEYS[entity]).isNull(), NO_KEY)
        .otherwise(ACCEPTED)
    )
    return (
        records.withColumns(dict(columns))
        .withColumn("outcome", outcome)
        .withColumn("record", when(col("outcome") == NO_KEY, to_json("element")))
        .select(
            "page_id",
            "series_id",
            "season",
            "page_no",
            "record_no",
            "outcome",
            "record",
            *columns,
        )
    )


def record_count() -> Column:
    """Return an expression counting the records, with or without a key, in a usable `parse_pages` row."""
    races = record_array("results")
    result_count = aggregate(
        races, lit(0), lambda acc, race: acc + zeroifnull(array_size(race["Results"]))
    )
    return when(col("entity") == "results", result_count).otherwise(col("elements"))


def get_accepted_records(records: DataFrame, entity: str) -> DataFrame:
    """Return the raw table and arrival order columns for records that have a primary key."""
    return records.filter(col("outcome") == ACCEPTED).select(
        *schemas.RAW_TABLES[entity].names, *ARRIVAL_ORDER
    )


def first_records(records: DataFrame, entity: str) -> DataFrame:
    """Build the raw table by keeping the first record per key. Nulls are never filled from later duplicates."""
    return keep_first(
        get_accepted_records(records, entity),
        [schemas.PRIMARY_KEYS[entity]],
        ARRIVAL_ORDER,
    ).drop(*ARRIVAL_ORDER)


def first_stored_records(records: DataFrame, entity: str) -> DataFrame:
    """Deduplicate as in `first_records`, optimized for stored records with few duplicate keys.

    For unique records, only the key is shuffled. They also stay in page order, so downstream aggregations by driver or
    team benefit from map-side combining.
    """
    accepted = get_accepted_records(records, entity)
    key = schemas.PRIMARY_KEYS[entity]
    duplicate_keys = materialize(
        find_hot_keys(repartition_if_large(accepted.select(key), key), [key], 1)
    )
    possible_duplicates, unique_records = split_by_hash_filter(
        accepted, duplicate_keys, key
    )
    return unique_records.union(
        keep_first(possible_duplicates, [key], ARRIVAL_ORDER)
    ).drop(*ARRIVAL_ORDER)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return skipped pages and records without a key, each with its rejection `reason`."""
    rejected = records.filter(~col("outcome").isin(ACCEPTED, NO_RECORDS))
    return rejected.withColumnRenamed("outcome", "reason").select(REJECTED_SCHEMA.names)


def flatten_drivers(pages: DataFrame) -> DataFrame:
    """Build the drivers table from each driver's earliest record."""
    return first_records(extract_entity_records(pages, "drivers"), "drivers")


def flatten_constructors(pages: DataFrame) -> DataFrame:
    """Build the constructors table. A renamed team keeps its earliest name."""
    return first_records(extract_entity_records(pages, "constructors"), "constructors")


def flatten_races(pages: DataFrame) -> DataFrame:
    """Build the races table from the calendar pages only."""
    return first_records(extract_entity_records(pages, "races"), "races")


def flatten_results(pages: DataFrame) -> DataFrame:
    """Build the results table. The key excludes the driver, so results sharing a race and position are deduplicated."""
    return first_records(extract_entity_records(pages, "results"), "results")


def discarded_results(records: DataFrame) -> DataFrame:
    """Return the records dropped from the results table, each with the driver whose record was kept instead.

    The reason is 'no_key', 'repeat' (a harmless duplicate for the same driver) or 'collision' (a key collision that
    drops a different driver's result).
    """
    first_record = min_by(
        struct("page_id", "record_no", "driver_id"), struct(*ARRIVAL_ORDER)
    )
    accepted = records.filter(col("outcome") == ACCEPTED)
    key_stats = accepted.groupBy("result_id").agg(
        first_record.alias("kept"), count("*").alias("claims")
    )
    duplicate_keys = key_stats.filter(col("claims") > 1)
    columns = ["page_id", "record_no", "result_id", "driver_id"]
    reason = when(
        col("driver_id").eqNullSafe(col("kept.driver_id")), "repeat"
    ).otherwise("collision")
    dropped_duplicates = (
        join_null_safe(accepted, duplicate_keys, ["result_id"])
        .filter(
            (col("page_id") != col("kept.page_id"))
            | (col("record_no") != col("kept.record_no"))
        )
        .select(
            *columns,
            reason.alias("reason"),
            col("kept.driver_id").alias("kept_driver_id"),
        )
    )
    null_key_records = records.filter(col("outcome") == NO_KEY).select(
        *columns, lit(NO_KEY).alias("reason")
    )
    return dropped_duplicates.unionByName(null_key_records, allowMissingColumns=True)


def driver_attribute_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, by season, of the name, nationality and number changes lost in deduplication.

    A version is valid from `from_season` (inclusive) to `until_season` (exclusive, null for the current version).
    """
    tracked_cols = ["forename", "surname", "nationality", "number"]
    driver_records = get_accepted_records(
        extract_entity_records(pages, "drivers"), "drivers"
    ).select("driver_id", *tracked_cols, *ARRIVAL_ORDER)
    # Deduplicating to one row per driver and season bounds the window partition size.
    driver_window = Window.partitionBy("driver_id").orderBy("season")
    return (
        keep_first(driver_records, ["driver_id", "season"], ARRIVAL_ORDER)
        .withColumn(
            "unchanged",
            struct(*tracked_cols).eqNullSafe(
                lag(struct(*tracked_cols)).over(driver_window)
            ),
        )
        .filter(~col("unchanged"))
        .select(
            "driver_id",
            row_number().over(driver_window).alias("version"),
            col("season").alias("from_season"),
            lead("season").over(driver_window).alias("until_season"),
            *tracked_cols,
        )
    )


def _explode_records(parsed: DataFrame, elements: Column) -> DataFrame:
    exploded = parsed.select("*", posexplode_outer(elements).alias("index", "element"))
    return exploded.withColumn("record_no", coalesce(col("index") + 1, lit(0)))


def _explode_results(parsed: DataFrame) -> DataFrame:
    def extract_race_results(race: Column) -> Column:
        race_cols = [race["season"].alias("season"), race["round"].alias("round")]
        return coalesce(
            transform(
                race["Results"],
                lambda result: struct(*race_cols, result.alias("Result")),
            ),
            array(),
        )

    return _explode_records(
        parsed, flatten(transform(record_array("results"), extract_race_results))
    )


def _driver_columns(driver: Column) -> Mapping[str, Column]:
    return {
        "driver_id": null_if_empty(driver["driverId"]),
        "number": parse_digits(driver["permanentNumber"]),
        "code": driver["code"],
        "url": driver["url"],
        "forename": driver["givenName"],
        "surname": driver["familyName"],
        "date_of_birth": parse_iso_date(driver["dateOfBirth"]),
        "nationality": driver["nationality"],
    }


def _constructor_columns(constructor: Column) -> Mapping[str, Column]:
    return {
        "constructor_id": null_if_empty(constructor["constructorId"]),
        "url": constructor["url"],
        "name": constructor["name"],
        "nationality": constructor["nationality"],
    }


def _race_columns(race: Column) -> Mapping[str, Column]:
    year, round_no = _parse_year_and_round(race)
    return {
        "race_id": race_key(col("series_id"), year, round_no),
        "year": year,
        "round": round_no,
        "circuit_id": race["Circuit"]["circuitId"],
        "name": race["raceName"],
        "date": parse_iso_date(race["date"]),
    }


def _result_columns(element: Column) -> Mapping[str, Column]:
    race_key_parts = (col("series_id"), *_parse_year_and_round(element))
    result = element["Result"]
    position = parse_digits(result["position"])
    return {
        "result_id": result_key(*race_key_parts, position),
        "race_id": race_key(*race_key_parts),
        "driver_id": result["Driver"]["driverId"],
        "constructor_id": result["Constructor"]["constructorId"],
        **{name: parse_digits(result[name]) for name in ("number", "grid", "laps")},
        "position": position,
        "position_text": result["positionText"],
        "position_order": position,
        "points": parse_decimal(result["points"]),
        "status": result["status"],
    }


def _parse_year_and_round(race: Column) -> tuple[Column, Column]:
    return parse_digits(race["season"], 4, 4), parse_digits(race["round"], 1, 2)


_COLUMN_BUILDERS = {
    "drivers": _driver_columns,
    "constructors": _constructor_columns,
    "races": _race_columns,
    "results": _result_columns,
}
