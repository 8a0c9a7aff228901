"""Read and write Parquet tables, each stored as a `<name>.parquet` file or directory under a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridbook import schemas
from gridbook.sources import storage


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing or its last write did not complete."""


class RawTables(NamedTuple):
    """The fact table `results` with its three dimensions."""

    drivers: DataFrame
    constructors: DataFrame
    races: DataFrame
    results: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the four raw tables."""
    return RawTables(*read_tables(spark, data_dir, *RawTables._fields))


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_local_table(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it needs no Python worker and the optimizer knows its size."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrays = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, schema=schema))


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    storage.require_replaceable(path, df)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's Parquet output. Raise `MissingTableError` if it is missing or partially written."""
    if not storage.is_complete(spark, path):
        raise MissingTableError(f"Table missing or half written: {path}")
    return spark.read.parquet(path)
