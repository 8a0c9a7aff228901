"""Queries that rebuild, update and validate the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.jobs import maintenance, marts
from gridbook.jobs import refresh as refresh_job
from gridbook.operators import quality, relational
from gridbook.sources import landing, tables
from gridbook.sources.scratch import scratch_path
from gridbook.sources.sizing import repartition_if_small
from gridbook.sources.tables import read_raw_tables, read_table, read_tables, table_path


def build_metric_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV, build the seven marts from those files and summarize each mart."""
    raw_dir = scratch_path(spark, "raw")
    processed_dir = scratch_path(spark, "processed")
    marts.export_raw_tables(read_raw_tables(spark, data_dir), raw_dir)
    marts.build_marts(spark, raw_dir, processed_dir)
    return marts.mart_summary(spark, processed_dir)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty target directly from the fetch log and summarize its eleven tables."""
    target_dir = scratch_path(spark, "target")
    refresh_job.refresh(spark, table_path(data_dir, "api_pages"), target_dir)
    return refresh_job.refresh_summary(spark, target_dir)


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages, refresh an empty target from the landing zone and return each table's row count."""
    landing_dir = scratch_path(spark, "landing")
    target_dir = scratch_path(spark, "target")
    landing.land_pages(read_table(spark, data_dir, "api_pages"), landing_dir)
    refresh_job.refresh(spark, landing_dir, target_dir)
    return refresh_job.refresh_summary(spark, target_dir).select(
        "table_name", "row_count"
    )


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results as a Parquet table and read them back."""
    results = repartition_if_small(read_table(spark, data_dir, "results"), "result_id")
    return tables.sink_parquet(results, scratch_path(spark, "results"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    return relational.table_row_counts(read_raw_tables(spark, data_dir)._asdict())


def merge_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first delivery of each new feed result to the stored results and return the written table."""
    stored_results, feed = read_tables(spark, data_dir, "results", "result_feed")
    return maintenance.append_results(
        stored_results, feed, scratch_path(spark, "results")
    )


def upsert_amended_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored results and return each row with its upsert outcome."""
    table = maintenance.ResultsUpsertTable(spark, scratch_path(spark, "results"))
    table.seed(read_table(spark, data_dir, "results"))
    table.upsert(read_table(spark, data_dir, "result_feed"))
    return table.read()


def replace_fetched_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results after fully overwriting every fetched season."""
    table = maintenance.PartitionedResultsTable(spark, scratch_path(spark, "results"))
    table.seed(read_table(spark, data_dir, "results"))
    table.replace_fetched_seasons(read_table(spark, data_dir, "api_pages"))
    return table.read()


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and updates that overwriting the fetched seasons would cause."""
    return maintenance.preview_fetched_seasons(
        *read_tables(spark, data_dir, "results", "api_pages")
    )


def results_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys of raw rows that fail data quality checks, then count the failures per check from that output."""
    return maintenance.audit_raw_tables(
        read_raw_tables(spark, data_dir), scratch_path(spark, "failures")
    )


def finish_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three definitions of a race finish for each constructor."""
    return quality.finish_rules_compared(read_table(spark, data_dir, "results"))


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain differences in driver points between the standings mart and the driver view."""
    return quality.standings_reconciliation(
        *read_tables(spark, data_dir, "results", "races", "drivers")
    )
