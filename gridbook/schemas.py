"""Declared schemas of the raw tables and of the inputs that feed them."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas."""
    return StructType([field for schema in schemas for field in schema])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


DRIVERS = columns(
    driver_id=TEXT,
    number=INT,
    code=TEXT,
    url=TEXT,
    forename=TEXT,
    surname=TEXT,
    date_of_birth=DATE,
    nationality=TEXT,
)
CONSTRUCTORS = columns(constructor_id=TEXT, url=TEXT, name=TEXT, nationality=TEXT)
RACES = columns(
    race_id=BIGINT,
    series_id=BIGINT,
    year=INT,
    round=INT,
    circuit_id=TEXT,
    name=TEXT,
    date=DATE,
)
RESULTS = columns(
    result_id=TEXT,
    race_id=BIGINT,
    driver_id=TEXT,
    constructor_id=TEXT,
    number=INT,
    grid=INT,
    position=INT,
    position_text=TEXT,
    position_order=INT,
    points=DOUBLE,
    laps=INT,
    status=TEXT,
)

API_PAGES = columns(
    page_id=BIGINT,
    series_id=BIGINT,
    entity=TEXT,
    season=INT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
RESULT_FEED = merge_schemas(
    columns(message_id=BIGINT, published_at=TIMESTAMP, received_at=TIMESTAMP), RESULTS
)
CSV_LINES = columns(file_id=BIGINT, line_no=INT, entity=TEXT, line=TEXT)

RAW_TABLES = {
    "drivers": DRIVERS,
    "constructors": CONSTRUCTORS,
    "races": RACES,
    "results": RESULTS,
}
TABLES = {
    **RAW_TABLES,
    "api_pages": API_PAGES,
    "result_feed": RESULT_FEED,
    "csv_lines": CSV_LINES,
}
ENTITIES = tuple(RAW_TABLES)
PRIMARY_KEYS = {
    "drivers": "driver_id",
    "constructors": "constructor_id",
    "races": "race_id",
    "results": "result_id",
}

# A season is identified by its series and year.
SEASON_KEYS = ("series_id", "year")

# The years that a complete fetch covers.
FETCHED_YEARS = tuple(range(2018, 2025))

# Maps column names to CSV header names where they differ.
CSV_HEADERS = {"date_of_birth": "dateOfBirth"}
