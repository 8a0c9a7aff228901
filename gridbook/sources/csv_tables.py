"""Read and write RFC 4180 CSV tables, stored as one file or a directory of part files with the same header.

Each file is read by a single task. For large files, malformed files and files with differing columns, see
`gridbook.sources.csv_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from gridbook import schemas
from gridbook.functions.parsing import parse_double, parse_as
from gridbook.sources import storage
from gridbook.sources.tables import MissingTableError, RawTables

# Quoted line breaks make a file unsplittable, so each part file must be small enough for one task.
ROWS_PER_FILE = 2_000_000


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at `path`, preserving whitespace, doubling quotes and writing nulls as empty fields."""
    storage.require_replaceable(path, df)
    df.withColumnsRenamed(schemas.CSV_HEADERS).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV table into `schema` by header name, or infer the schema if none is given.

    Missing columns and unparseable values become null; extra columns are ignored. A part file with a mismatched header,
    or a line with the wrong number of fields, fails the read instead of shifting values into other columns.
    """
    csv_options = {"header": True, "escape": '"', "multiLine": True}
    df = spark.read.csv(
        path,
        **csv_options,
        mode="FAILFAST",
        enforceSchema=False,
        inferSchema=schema is None,
    )
    return (
        df
        if schema is None
        else df.select([_cast_field(field, df.columns) for field in schema])
    )


def _cast_field(field: StructField, header: list[str]) -> Column:
    matching_names = [
        name
        for name in (schemas.CSV_HEADERS.get(field.name), field.name)
        if name in header
    ]
    raw_value = col(matching_names[0]) if matching_names else lit(None).cast("string")
    # Spark writes very large and very small doubles in scientific notation.
    value = (
        parse_double(raw_value)
        if isinstance(field.dataType, DoubleType)
        else parse_as(raw_value, field.dataType)
    )
    return value.alias(field.name)


def raw_path(raw_dir: str, entity: str) -> str:
    """Return the path of an entity's raw table, which may be a single file or a directory of part files."""
    return f"{raw_dir}/{entity}.csv"


def has_raw_table(spark: SparkSession, raw_dir: str, entity: str) -> bool:
    """Return whether the raw table exists and is complete. Spark output must include a success marker."""
    path = raw_path(raw_dir, entity)
    spark_count, non_spark_count = storage.count_entries(spark, path)
    return storage.is_complete(spark, path) if spark_count else non_spark_count > 0


def require_raw_tables(spark: SparkSession, raw_dir: str) -> None:
    """Raise `MissingTableError` if any raw tables are missing or partially written, listing all of them."""
    missing = [
        entity
        for entity in schemas.ENTITIES
        if not has_raw_table(spark, raw_dir, entity)
    ]
    if missing:
        raise MissingTableError(
            f"Raw tables missing or half written in {raw_dir}: {', '.join(missing)}"
        )


def scan_raw_table(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return scan_csv(spark, raw_path(raw_dir, entity), schemas.RAW_TABLES[entity])


def scan_raw_tables(spark: SparkSession, raw_dir: str) -> RawTables:
    """Read all four raw tables, which must exist and be complete."""
    require_raw_tables(spark, raw_dir)
    return RawTables(
        *(scan_raw_table(spark, raw_dir, entity) for entity in RawTables._fields)
    )
