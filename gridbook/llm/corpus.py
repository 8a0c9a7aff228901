"""Helpers for reading a corpus, building document keys and passing input columns through an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from gridbook.sources.sizing import repartition_if_small
from gridbook.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Composite key that identifies and orders documents. Rows that match on both columns are duplicates.
DOC_KEY_COLUMNS = ["place", "variant"]
NULL_ID_SORT_KEY = 2**63 - 1

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return repartition_if_small(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents")),
        "doc_id",
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table from `data_dir`, preserving its stored precision."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def doc_key_exprs() -> list[Column]:
    """Build the `DOC_KEY_COLUMNS`: a nulls-last id sort key and a hash that distinguishes texts with the same id."""
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SORT_KEY))
    return [sort_key.alias("place"), xxhash64(text_or_empty()).alias("variant")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once. A direct reference inside a lambda would re-evaluate it."""
    return transform(array(value), body)[0]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def nest_row(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct and select `extra_columns` alongside it, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unnest_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `nest_row` and append `results`, replacing same-named columns in place."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )
