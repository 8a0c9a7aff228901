"""Load raw CSV files of any layout into the master table used by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridbook import schemas
from gridbook.jobs.concurrency import run_concurrently
from gridbook.jobs.ingest import quarantine_path
from gridbook.operators import csv_binding
from gridbook.operators.master import Entries
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.tables import (
    MissingTableError,
    read_output_table,
    sink_parquet,
    table_path,
)


def load_csv_table(lines: DataFrame, entity: str, target: str) -> DataFrame:
    """Parse an entity's CSV lines into its declared schema, quarantining malformed lines under `target`."""
    split_df = csv_binding.split_lines(lines.filter(col("entity") == entity))
    sink_parquet(
        csv_binding.rejected_lines(split_df), quarantine_path(target, f"{entity}_lines")
    )
    return csv_binding.parse_accepted_rows(split_df, entity)


def build_master(lines: DataFrame, target: str) -> DataFrame:
    """Write and return the master table. Malformed lines and lines without an id are quarantined under `target`."""
    present_entities = {
        entity
        for (entity,) in lines.filter(col("line_no") == 1)
        .select("entity")
        .distinct()
        .collect()
    }
    missing_entities = [
        entity for entity in schemas.ENTITIES if entity not in present_entities
    ]
    if missing_entities:
        raise MissingTableError(
            f"No CSV file for the raw tables: {', '.join(missing_entities)}"
        )
    with scratch_scope(lines.sparkSession):
        # Join lines to their headers once and reuse the result for the quarantine and all four tables.
        split_df = materialize(
            csv_binding.reject_missing_keys(csv_binding.split_lines(lines))
        )
        sink_parquet(
            csv_binding.rejected_lines(split_df),
            quarantine_path(target, "master_lines"),
        )
        return sink_parquet(join_master_table(split_df), table_path(target, "master"))


def join_master_table(split_df: DataFrame) -> DataFrame:
    """Build the master table from split CSV lines.

    The dimensions are materialized first. Joining directly to their aggregations would prevent adaptive query
    execution from splitting partitions skewed by a constructor or driver with a large share of the results.
    """
    dimension_names = [entity for entity in schemas.ENTITIES if entity != "results"]
    dimensions = run_concurrently(
        split_df.sparkSession,
        dimension_names,
        lambda entity: materialize(csv_binding.deduplicate_by_id(split_df, entity)),
    )
    return csv_binding.master_from_rows(
        results=csv_binding.deduplicate_by_id(split_df, "results"), **dimensions
    )


def read_master(spark: SparkSession, target: str) -> Entries:
    """Read the denormalized master table, which the analyses can query without joins."""
    return Entries(read_output_table(spark, table_path(target, "master")))
