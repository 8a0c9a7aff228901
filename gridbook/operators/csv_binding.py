"""Parse numbered CSV lines into columns using each source file's header."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from gridbook import schemas
from gridbook.functions.parsing import (
    PLAIN_DECIMAL,
    parse_csv_fields,
    parse_iso_date,
    matches_fully,
    null_if_empty,
    parse_as,
)
from gridbook.operators.master import master_results
from gridbook.operators.relational import (
    with_pushdown_barrier,
    join_null_safe,
    keep_first,
)

LINE_KEY = ("file_id", "line_no")

# Rejection reasons.
UNCLOSED_QUOTE = "unclosed_quote"
BLANK_LINE = "blank_line"
FIELD_COUNT = "field_count"
NO_KEY = "no_key"


def split_lines(lines: DataFrame) -> DataFrame:
    """Split data lines into `fields`, adding the file's `header` and a rejection `reason` for malformed lines."""
    reason = (
        when(
            col("unclosed") if "unclosed" in lines.columns else lit(False),
            UNCLOSED_QUOTE,
        )
        .when(col("line") == "", BLANK_LINE)
        .when(size("fields") != size("header"), FIELD_COUNT)
    )
    with_header = join_null_safe(
        lines.filter(col("line_no") > 1), _headers(lines).drop("entity"), ["file_id"]
    )
    return with_header.withColumn(
        "fields", with_pushdown_barrier(parse_csv_fields(col("line")))
    ).withColumn("reason", reason)


def reject_missing_keys(parsed_lines: DataFrame) -> DataFrame:
    """Mark lines with a missing primary key as rejected, preserving any existing rejection reason."""
    key = coalesce(
        *(
            when(col("entity") == entity, _text(name))
            for entity, name in schemas.PRIMARY_KEYS.items()
        )
    )
    return parsed_lines.withColumn(
        "reason", coalesce("reason", when(key.isNull(), NO_KEY))
    )


def parse_accepted_rows(parsed_lines: DataFrame, entity: str) -> DataFrame:
    """Cast the entity's accepted lines to its declared schema, with `file_id` and `line_no` as leading columns.

    Empty fields, missing columns and values that cannot be cast become null.
    """
    return _cast_fields(_text_rows(parsed_lines, entity), schemas.RAW_TABLES[entity])


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their file, line number and reason."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        *LINE_KEY, "entity", "reason", "line"
    )


def deduplicate_by_id(parsed_lines: DataFrame, entity: str) -> DataFrame:
    """Keep the first accepted line per id and cast it to the entity's schema, leaving `race_id` as a string."""
    deduplicated = keep_first(
        _text_rows(parsed_lines, entity), [schemas.PRIMARY_KEYS[entity]], LINE_KEY
    ).drop(*LINE_KEY)
    return _cast_fields(
        deduplicated,
        (field for field in schemas.RAW_TABLES[entity] if field.name != "race_id"),
    )


def master_from_rows(**tables: DataFrame) -> DataFrame:
    """Build the master table from the four entities' `deduplicate_by_id` output, joining on `race_id` as a string."""
    return _cast_fields(master_results(**tables), [schemas.RESULTS["race_id"]])


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types as the first of bigint, double, date and string to fit all non-empty values."""
    value = col("value")
    type_checks = {
        "bigint": matches_fully(value, "-?[0-9]{1,18}"),
        "double": matches_fully(value, f"NaN|{PLAIN_DECIMAL}"),
        "date": parse_iso_date(value).isNotNull(),
    }
    column_stats = (
        split_lines(lines)
        .select(
            "file_id",
            posexplode(when(col("reason").isNull(), col("fields"))).alias(
                "index", "value"
            ),
        )
        .groupBy("file_id", "index")
        .agg(
            count_if(value != "").alias("filled_values"),
            count_if(value == "").alias("empty_values"),
            *(
                bool_and(when(value != "", check)).alias(f"all_{dtype}")
                for dtype, check in type_checks.items()
            ),
        )
    )
    columns = _headers(lines).select(
        "file_id", "entity", posexplode("header").alias("index", "column_name")
    )
    inferred_type = coalesce(
        *(when(col(f"all_{dtype}"), dtype) for dtype in type_checks), lit("string")
    )
    return columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        "column_name",
        "entity",
        (col("index") + 1).alias("column_no"),
        inferred_type.alias("inferred_type"),
        zeroifnull("filled_values").alias("filled_values"),
        zeroifnull("empty_values").alias("empty_values"),
    )


def _headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") == 1).select(
        "file_id", "entity", parse_csv_fields(col("line")).alias("header")
    )


def _text_rows(parsed_lines: DataFrame, entity: str) -> DataFrame:
    accepted = parsed_lines.filter((col("entity") == entity) & col("reason").isNull())
    return accepted.select(
        *LINE_KEY,
        *(_text(name).alias(name) for name in schemas.RAW_TABLES[entity].names),
    )


def _cast_fields(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    return df.withColumns(
        {field.name: parse_as(col(field.name), field.dataType) for field in fields}
    )


def _text(column: str) -> Column:
    # `array_position` returns 0 for a missing column, and `get` returns null for the resulting index of -1.
    return null_if_empty(
        get(
            "fields",
            array_position("header", schemas.CSV_HEADERS.get(column, column)) - 1,
        )
    )
