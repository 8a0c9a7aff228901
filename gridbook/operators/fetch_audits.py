"""Data quality audits for fetched pages. Ingestion skips bad pages, so only these reports reveal missing data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode_outer,
    when,
    window,
)

from gridbook import schemas
from gridbook.functions.parsing import parse_digits
from gridbook.operators.payloads import (
    BLANK,
    CONSTRUCTOR_FIELDS,
    DRIVER_FIELDS,
    FAILED,
    MALFORMED,
    USABLE,
    select_by_entity,
    build_envelope_ddl,
    parse_pages,
    record_array,
)
from gridbook.operators.relational import keep_last
from gridbook.operators.sequences import build_sequences

_REQUEST_KEYS = ["series_id", "season", "entity"]


def payload_audit(
    pages: DataFrame, seasons: Collection[int] = schemas.FETCHED_YEARS
) -> DataFrame:
    """Classify every expected (series, season, entity), fetched or not, as 'missing', 'malformed', 'empty' or 'ok'."""
    expected = (
        pages.select("series_id")
        .distinct()
        .withColumn("season", explode(lit(sorted(set(seasons))).cast("array<int>")))
        .withColumn("entity", explode(lit(list(schemas.ENTITIES))))
    )
    actual = (
        parse_pages(pages, build_envelope_ddl())
        .groupBy(_REQUEST_KEYS)
        .agg(
            count_if(col("state").isin(USABLE, MALFORMED)).alias("landed_pages"),
            count_if(col("state") == MALFORMED).alias("malformed_pages"),
            F.sum("elements").alias("elements"),
        )
    )
    count_cols = ["landed_pages", "malformed_pages", "elements"]
    state = (
        when(col("landed_pages") == 0, "missing")
        .when(col("malformed_pages") > 0, "malformed")
        .when(col("elements") == 0, "empty")
        .otherwise("ok")
    )
    return (
        expected.join(actual, _REQUEST_KEYS, "left")
        .fillna(0, count_cols)
        .select(*_REQUEST_KEYS, state.alias("state"), *count_cols)
    )


def partial_load_check(pages: DataFrame) -> DataFrame:
    """Reconcile the received record count with the source's declared total, using each page's latest usable copy."""

    def add_result_count(acc: Column, race: Column) -> Column:
        return acc + coalesce(array_size(race["Results"]), lit(0))

    result_count = aggregate(record_array("results"), lit(0), add_result_count)
    usable_pages = (
        parse_pages(pages, build_envelope_ddl(race="struct<Results: array<struct<>>>"))
        .filter(col("state") == USABLE)
        .select(
            *_REQUEST_KEYS,
            "page_no",
            "page_id",
            when(col("entity") == "results", result_count)
            .otherwise(col("elements"))
            .alias("records"),
            parse_digits(col("document.total")).cast("bigint").alias("declared"),
        )
    )
    shortfall = col("declared") - col("received")
    return (
        keep_last(usable_pages, [*_REQUEST_KEYS, "page_no"], ["page_id"])
        .groupBy(_REQUEST_KEYS)
        .agg(
            count("*").alias("pages"),
            F.sum("records").alias("received"),
            max_by("declared", "page_id").alias("declared"),
        )
        .withColumn("shortfall", when(shortfall < 0, 0).otherwise(shortfall))
        .withColumn("complete", col("shortfall").eqNullSafe(0))
    )


def payload_field_drift(pages: DataFrame) -> DataFrame:
    """Report schema drift by profiling driver and constructor fields per season, including undeclared fields."""
    declared_fields = {"drivers": DRIVER_FIELDS, "constructors": CONSTRUCTOR_FIELDS}
    record_ddl = "map<string, string>"
    parsed = parse_pages(
        pages.filter(col("entity").isin(*declared_fields)),
        build_envelope_ddl(record_ddl, record_ddl),
    )
    elements = select_by_entity(
        {entity: record_array(entity) for entity in declared_fields}
    )
    field_counts = (
        parsed.select("entity", "season", explode(elements).alias("element"))
        .select(
            "entity",
            "season",
            posexplode_outer("element").alias("index", "field", "value"),
        )
        .groupBy("entity", "season", "field")
        .agg(
            count("*").alias("present"),
            count("value").alias("filled"),
            # Count each record once: under its first field, or under a null field if it has none.
            count_if(coalesce("index", lit(0)) == 0).alias("opened"),
        )
    )
    is_declared = select_by_entity(
        {
            entity: col("field").isin(*fields)
            for entity, fields in declared_fields.items()
        }
    )
    totals = (
        build_sequences(field_counts, ["entity", "season"], ["field"])
        .total(records="opened")
        .rows
    )
    return (
        totals.filter(col("field").isNotNull())
        .drop("opened")
        .withColumn("declared", is_declared)
    )


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count total, failed, unreadable and usable requests per entity and UTC hour. Supports batch and streaming."""
    return (
        parse_pages(pages, build_envelope_ddl())
        .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"), "entity")
        .agg(
            count("*").alias("requests"),
            count_if(col("state") == FAILED).alias("failed"),
            count_if(col("state").isin(BLANK, MALFORMED)).alias("unreadable"),
            count_if(col("state") == USABLE).alias("usable"),
        )
    )
