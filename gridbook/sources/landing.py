"""The landing zone: raw API responses, stored unmodified and partitioned by entity and season."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    raise_error,
    regexp_extract,
    xxhash64,
)

from gridbook import schemas
from gridbook.sources import storage
from gridbook.sources.scratch import materialize
from gridbook.sources.sifting import split_by_hash_filter

HTTP_OK = 200
_PARTITION_COLUMNS = ("entity", "season")

# Change detection metadata stored with each page: its source id (`offered_id`) and a hash of its body.
_MANIFEST_SCHEMA = schemas.columns(
    page_id=schemas.BIGINT, offered_id=schemas.BIGINT, body_hash=schemas.BIGINT
)

# Each new version of a page adds this offset to the previous id, so it sorts after all first versions.
_REFETCH_ID_OFFSET = 10**15


def has_content() -> Column:
    """Return a predicate for successful requests with a non-empty body, whether or not it is parseable."""
    return (col("http_status") == HTTP_OK) & (col("body") != "")


def read_pages(
    spark: SparkSession, path: str, seasons: Collection[int] | None = None
) -> DataFrame:
    """Read pages from a fetch log or landing zone. In a landing zone, the `seasons` filter prunes partitions."""
    pages = (
        spark.read.schema(schemas.API_PAGES)
        .parquet(path)
        .select(schemas.API_PAGES.names)
    )
    return pages if seasons is None else pages.filter(col("season").isin(list(seasons)))


def land_pages(pages: DataFrame, root: str) -> None:
    """Append new or changed pages that have content to the landing zone. Safe to retry after any failure.

    An existing page whose body differs from its latest version, such as a replaced JSON file, lands under a higher id.
    """
    spark = pages.sparkSession
    incoming = pages.filter(has_content()).withColumns(
        {"offered_id": col("page_id"), "body_hash": xxhash64("body")}
    )
    if storage.exists(spark, root):
        # A page stored without manifest metadata is treated as unchanged.
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(root)
        by_page = manifest.groupBy(
            coalesce("offered_id", "page_id").alias("offered_id")
        )
        latest = by_page.agg(
            F.max("page_id").alias("latest_id"),
            max_by("body_hash", "page_id").alias("latest_hash"),
        )
        # Compare only ids and hashes. Prefilter already landed pages to keep their bodies out of the join.
        ids_to_land = materialize(
            incoming.join(latest, "offered_id", "left")
            .filter(
                col("latest_id").isNull() | (col("body_hash") != col("latest_hash"))
            )
            .select(
                "offered_id",
                coalesce(col("latest_id") + _REFETCH_ID_OFFSET, "offered_id").alias(
                    "page_id"
                ),
            )
        )
        candidates, _ = split_by_hash_filter(incoming, ids_to_land, "offered_id")
        incoming = candidates.drop("page_id").join(ids_to_land, "offered_id")
    # Rebalancing splits a skewed entity or season across many tasks and avoids small files for the others.
    incoming.hint("rebalance", *_PARTITION_COLUMNS).write.mode("append").partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(root)


def scan_payloads(
    spark: SparkSession, root: str, seasons: Collection[int] | None = None
) -> DataFrame:
    """Return each landed payload verbatim, with its request metadata."""
    pages = read_pages(spark, root, seasons)
    return pages.select(
        "page_id",
        "series_id",
        "entity",
        "season",
        "page_no",
        col("body").alias("payload"),
    )


def read_documents(spark: SparkSession, root: str, series_id: int = 0) -> DataFrame:
    """Read the pages of one series from responses saved as `<root>/entity=<entity>/season=<year>/page-<n>.json`.

    `page_id` is derived from the series, season, entity and page number n, which may have up to five digits.
    """
    files = spark.read.text(root, wholetext=True, pathGlobFilter="page-*.json")
    parsed_page_no = regexp_extract(
        "_metadata.file_name", r"\Apage-([0-9]{1,5})\.json\z", 1
    ).try_cast("int")
    page_no = coalesce(
        parsed_page_no,
        raise_error(concat(lit("No page number in "), "_metadata.file_path")),
    )
    entity_no = array_position(lit(list(schemas.ENTITIES)), col("entity"))
    series = lit(series_id).cast("bigint")
    return files.select(
        (
            ((series * 10_000 + col("season")) * 10 + entity_no) * 100_000 + page_no
        ).alias("page_id"),
        series.alias("series_id"),
        "entity",
        "season",
        page_no.alias("page_no"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )
