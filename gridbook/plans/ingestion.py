"""Queries over the fetched API pages and the raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.jobs import ingest, master
from gridbook.operators import csv_binding, fetch_audits, flatten
from gridbook.sources import landing
from gridbook.sources.scratch import scratch_path
from gridbook.sources.tables import read_table, sink_parquet, table_path


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the API payloads to landing directories by entity and season, then read them back as whole documents."""
    root = scratch_path(spark, "landing")
    landing.land_pages(read_table(spark, data_dir, "api_pages"), root)
    return landing.scan_payloads(spark, root)


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the response to each expected request as missing, malformed, empty or valid."""
    return fetch_audits.payload_audit(read_table(spark, data_dir, "api_pages"))


def partial_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the record count received per request with the total reported by the source."""
    return fetch_audits.partial_load_check(read_table(spark, data_dir, "api_pages"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields present in driver and constructor records per season, to detect schema drift."""
    return fetch_audits.payload_field_drift(read_table(spark, data_dir, "api_pages"))


def flatten_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API pages into the driver table, quarantining records with missing keys."""
    return _flatten_entity(spark, data_dir, "drivers")


def flatten_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API pages into the constructor table, quarantining records with missing keys."""
    return _flatten_entity(spark, data_dir, "constructors")


def flatten_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API pages into the race table, quarantining records with missing keys."""
    return _flatten_entity(spark, data_dir, "races")


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API pages into the result table, quarantining records with missing keys."""
    return _flatten_entity(spark, data_dir, "results")


def discarded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of result records dropped during ingestion."""
    return ingest.quarantine_discarded_results(
        read_table(spark, data_dir, "api_pages"), scratch_path(spark, "target")
    )


def driver_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each driver's name, nationality and number, versioned by season."""
    history = flatten.driver_attribute_history(read_table(spark, data_dir, "api_pages"))
    return sink_parquet(history, scratch_path(spark, "driver-history"))


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all API pages into four CSV tables and return the counts of rows written."""
    return ingest.ingest_raw_tables(
        spark, table_path(data_dir, "api_pages"), scratch_path(spark, "target")
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the driver CSV files with the declared schema, quarantining rejected lines."""
    return master.load_csv_table(
        read_table(spark, data_dir, "csv_lines"),
        "drivers",
        scratch_path(spark, "target"),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return csv_binding.infer_column_types(read_table(spark, data_dir, "csv_lines"))


def master_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the raw CSV files, then write and return it."""
    return master.build_master(
        read_table(spark, data_dir, "csv_lines"), scratch_path(spark, "target")
    )


def _flatten_entity(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    pages = read_table(spark, data_dir, "api_pages")
    return ingest.flatten_with_quarantine(pages, entity, scratch_path(spark, "target"))
