"""Parse fetched pages once and classify them so that ingestion can skip unusable ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from gridbook import schemas
from gridbook.operators.relational import with_pushdown_barrier
from gridbook.sources.landing import HTTP_OK
from gridbook.sources.scratch import materialize
from gridbook.sources.sifting import split_by_hash_filter
from gridbook.sources.sizing import repartition_if_small

# Request outcomes. FAILED: error or timeout. BLANK: success with no body. MALFORMED: the body is not entirely valid
# JSON or lacks the entity's record array. USABLE: the record array is present, even if empty.
FAILED = "failed"
BLANK = "blank"
MALFORMED = "malformed"
USABLE = "usable"

# Wire format: the path to each entity's record array under the root field, and the fields of its elements.
# Numbers are encoded as JSON strings, so every leaf is declared as a string and cast after parsing.
ROOT_FIELD = "MRData"
RECORD_ARRAY_PATHS = {
    "drivers": "DriverTable.Drivers",
    "constructors": "ConstructorTable.Constructors",
    "races": "RaceTable.Races",
    "results": "RaceTable.Races",
}
DRIVER_FIELDS = (
    "driverId",
    "permanentNumber",
    "code",
    "url",
    "givenName",
    "familyName",
    "dateOfBirth",
    "nationality",
)
CONSTRUCTOR_FIELDS = ("constructorId", "url", "name", "nationality")
_RESULT_DDL = """struct<
    number: string, grid: string, position: string, positionText: string, points: string, laps: string, status: string,
    Driver: struct<driverId: string>, Constructor: struct<constructorId: string>>"""
_RACE_DDL = f"""struct<
    season: string, round: string, raceName: string, date: string, Circuit: struct<circuitId: string>,
    Results: array<{_RESULT_DDL}>>"""

_REQUEST_KEYS = ["series_id", "entity", "season", "page_no"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def _build_string_struct_ddl(field_names: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in field_names)}>"


def build_envelope_ddl(
    driver: str = "struct<>", constructor: str = "struct<>", race: str = "struct<>"
) -> str:
    """Build the document schema DDL from the record arrays' element types. The parser skips omitted fields."""
    return f"""struct<
        total: string,
        DriverTable: struct<Drivers: array<{driver}>>,
        ConstructorTable: struct<Constructors: array<{constructor}>>,
        RaceTable: struct<Races: array<{race}>>>"""


DOCUMENT_DDL = build_envelope_ddl(
    _build_string_struct_ddl(DRIVER_FIELDS),
    _build_string_struct_ddl(CONSTRUCTOR_FIELDS),
    _RACE_DDL,
)


def record_array(entity: str) -> Column:
    """Return the entity's record array from a parsed page."""
    return col(f"document.{RECORD_ARRAY_PATHS[entity]}")


def select_by_entity(values: Mapping[str, Column]) -> Column:
    """Select the value that matches the row's `entity`."""
    return coalesce(
        *(when(col("entity") == entity, value) for entity, value in values.items())
    )


def parse_pages(pages: DataFrame, document_ddl: str = DOCUMENT_DDL) -> DataFrame:
    """Replace each page's body with its parsed `document`, record count (`elements`) and `state`.

    Supports batch and streaming DataFrames, and never fails on a malformed body.
    """
    # Spark's parsers ignore anything after the first complete value. Wrap the body between two sentinels holding its
    # own hash, which it cannot contain. The body is well formed only if it is the sole element between them.
    sentinel = concat(lit('{"seal":'), col("seal"), lit("}"))
    wrapped_body = concat(
        lit('{"parts":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    wrapper_ddl = f"parts: array<struct<{ROOT_FIELD}: {document_ddl}, seal: bigint>>"
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    parsed = from_json(
        when(succeeded, wrapped_body),
        f"struct<{wrapper_ddl}, unread: string>",
        _STRICT_JSON_OPTIONS,
    )

    # from_json also rejects valid JSON if an element does not match the schema. Fall back to the variant parser, which
    # is half as fast but loses only that element. It rejects duplicate keys, so per-element parsing is the last resort.
    variant_fallback = try_variant_get(
        try_parse_json("typed.unread"), "$", f"struct<{wrapper_ddl}>"
    )["parts"]
    element_fallback = F.expr(
        _parse_by_element_sql(
            "typed.unread",
            StructType.fromDDL(f"struct<{wrapper_ddl}>")["parts"].dataType,
        )
    )
    parts = when(col("typed.unread").isNull(), col("typed.parts")).otherwise(
        coalesce(variant_fallback, element_fallback)
    )
    is_well_formed = F.expr(
        "array_size(parts) = 3 and get(parts, 0).seal = seal and get(parts, 2).seal = seal"
    )

    request_columns = [name for name in pages.columns if name != "body"]
    state = (
        when(~succeeded, FAILED)
        .when(col("elements").isNotNull(), USABLE)
        .when(col("has_body"), MALFORMED)
        .otherwise(BLANK)
    )
    return (
        repartition_if_small(pages, "page_id")
        .withColumn("seal", xxhash64("body"))
        .select(
            *request_columns,
            "seal",
            (col("body") != "").alias("has_body"),
            with_pushdown_barrier(parsed).alias("typed"),
        )
        .select(
            *request_columns,
            "seal",
            "has_body",
            with_pushdown_barrier(parts).alias("parts"),
        )
        .withColumn("document", when(is_well_formed, col("parts")[1][ROOT_FIELD]))
        .withColumn(
            "elements",
            select_by_entity(
                {
                    entity: array_size(record_array(entity))
                    for entity in RECORD_ARRAY_PATHS
                }
            ),
        )
        .select(*request_columns, "document", "elements", state.alias("state"))
    )


def drop_superseded_pages(pages: DataFrame) -> DataFrame:
    """Drop pages superseded by a later usable response to the same request.

    A later failed or malformed response supersedes nothing and is kept for reporting. Only responses to repeated
    requests are parsed here.
    """
    duplicate_keys = materialize(
        pages.groupBy(*_REQUEST_KEYS)
        .count()
        .filter(col("count") > 1)
        .select(*_REQUEST_KEYS)
    )
    candidates, unique_pages = split_by_hash_filter(
        pages, duplicate_keys, *_REQUEST_KEYS
    )
    usable = parse_pages(
        candidates.join(duplicate_keys, _REQUEST_KEYS, "left_semi"),
        build_envelope_ddl(),
    ).filter(col("state") == USABLE)
    latest = materialize(
        usable.groupBy(*_REQUEST_KEYS).agg(F.max("page_id").alias("latest_id"))
    )
    not_superseded = coalesce(col("page_id") >= col("latest_id"), lit(True))
    return unique_pages.union(
        candidates.join(latest, _REQUEST_KEYS, "left")
        .filter(not_superseded)
        .select(pages.columns)
    )


def _parse_by_element_sql(json_expr: str, parts_type: ArrayType) -> str:
    """Build SQL that reads a wrapped document's array elements as strings, then parses each one separately."""
    relaxed_ddl = f"struct<parts: array<{_to_string_array_type(parts_type.elementType).simpleString()}>, unread: string>"
    options = ", ".join(
        f"'{token}'" for option in _STRICT_JSON_OPTIONS.items() for token in option
    )
    part_sql = _parse_string_arrays_sql("part", parts_type.elementType)
    parsed_sql = f"if(outline.unread is null, transform(outline.parts, part -> {part_sql}), null)"
    return f"transform(array(from_json({json_expr}, '{relaxed_ddl}', map({options}))), outline -> {parsed_sql})[0]"


def _to_string_array_type(data_type: DataType) -> DataType:
    """Replace the outermost arrays in `data_type` with string arrays."""
    if isinstance(data_type, StructType):
        return schemas.columns(
            **{field.name: _to_string_array_type(field.dataType) for field in data_type}
        )
    return ArrayType(schemas.TEXT) if isinstance(data_type, ArrayType) else data_type


def _parse_string_arrays_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that parses a `_to_string_array_type` value into `data_type`. Non-object elements become null."""
    if _to_string_array_type(data_type) == data_type:
        return expr
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_parse_string_arrays_sql(f'{expr}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"named_struct({', '.join(fields)})"
    parsed_sql = f"from_json(piece, '{_to_string_array_type(data_type.elementType).simpleString()}')"
    element_sql = f"transform(array({parsed_sql}), item -> {_parse_string_arrays_sql('item', data_type.elementType)})[0]"
    return (
        f"transform({expr}, piece -> if(startswith(piece, '{{'), {element_sql}, null))"
    )
