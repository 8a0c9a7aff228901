"""Ingest landed JSON pages into four deduplicated CSV tables.

<target>/raw/<entity>.csv              raw tables
<target>/quarantine/<entity>.parquet   skipped pages and records without a key
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridbook import schemas
from gridbook.jobs.concurrency import run_concurrently
from gridbook.operators import flatten
from gridbook.operators.payloads import (
    BLANK,
    FAILED,
    MALFORMED,
    USABLE,
    drop_superseded_pages,
    parse_pages,
)
from gridbook.operators.relational import table_row_counts, union_all
from gridbook.sources.csv_tables import (
    has_raw_table,
    raw_path,
    scan_raw_table,
    sink_csv,
)
from gridbook.sources.landing import read_pages
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.sizing import is_large
from gridbook.sources.tables import create_empty_table, sink_parquet, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingestion metrics for one entity. Its table is `replaced` if at least one page was usable."""

    replaced: bool
    accepted_records: int
    quarantined_records: int
    skipped_pages: int


def raw_dir(target: str) -> str:
    """Return the raw table directory under `target`."""
    return f"{target}/raw"


def quarantine_path(target: str, name: str) -> str:
    """Return the path of the named quarantine table under `target`."""
    return table_path(f"{target}/quarantine", name)


def ingest_raw_tables(
    spark: SparkSession,
    source: str,
    target: str,
    seasons: Collection[int] | None = None,
    latest_answers: bool = False,
) -> DataFrame:
    """Ingest the pages at `source` and return the resulting row count of each table.

    With `latest_answers`, only the latest usable response to each request is ingested.
    """
    pages = read_pages(spark, source, seasons)
    ingest_pages(drop_superseded_pages(pages) if latest_answers else pages, target)

    def read_table_or_empty(entity: str) -> DataFrame:
        if has_raw_table(spark, raw_dir(target), entity):
            return scan_raw_table(spark, raw_dir(target), entity)
        return create_empty_table(spark, schemas.RAW_TABLES[entity])

    return table_row_counts(
        run_concurrently(spark, schemas.ENTITIES, read_table_or_empty)
    )


def ingest_pages(pages: DataFrame, target: str) -> dict[str, IngestReport]:
    """Overwrite each raw table. Entities with no usable page keep their existing table, so an outage loses no data."""

    def ingest_entity(entity: str) -> DataFrame:
        records = flatten.extract_parsed_records(
            parsed_df.filter(col("entity") == entity), entity
        )
        deduplicate = flatten.first_records
        # Drivers and teams repeat every season, whereas results are rarely duplicated.
        if entity == "results" and is_large(records):
            records = materialize(records, "outcome", rebalance=False)
            deduplicate = flatten.first_stored_records
        quarantined_df = _write_quarantine(records, entity, target)
        if entity in record_counts:
            sink_csv(deduplicate(records, entity), raw_path(raw_dir(target), entity))
        return quarantined_df

    with scratch_scope(pages.sparkSession):
        # Read and parse the response bodies once for all entities; each entity then scans only its own pages.
        parsed_df = parse_pages(pages.filter(col("entity").isin(*schemas.ENTITIES)))
        parsed_df = materialize(
            parsed_df.withColumn("records", flatten.record_count()),
            "entity",
            rebalance=False,
        )
        record_counts = dict(
            parsed_df.filter(col("state") == USABLE)
            .groupBy("entity")
            .sum("records")
            .collect()
        )
        rejection_counts = _count_reasons(
            run_concurrently(pages.sparkSession, schemas.ENTITIES, ingest_entity)
        )

    reports = {
        entity: _build_report(record_counts.get(entity), rejection_counts[entity])
        for entity in schemas.ENTITIES
    }
    for entity, report in reports.items():
        is_clean = (
            report.replaced
            and not report.skipped_pages
            and not report.quarantined_records
        )
        log.log(logging.INFO if is_clean else logging.WARNING, "%s: %s", entity, report)
    return reports


def flatten_with_quarantine(pages: DataFrame, entity: str, target: str) -> DataFrame:
    """Quarantine an entity's rejected records under `target` and return its deduplicated table."""
    # Parsing is expensive, so materialize once for both the table and the quarantine.
    records = materialize(flatten.extract_entity_records(pages, entity))
    _write_quarantine(records, entity, target)
    return flatten.first_records(records, entity)


def quarantine_discarded_results(pages: DataFrame, target: str) -> DataFrame:
    """Write and return all result records dropped during ingestion, including duplicates and key collisions."""
    records = flatten.extract_entity_records(pages, "results").select(
        "result_id", "driver_id", "outcome", *flatten.ARRIVAL_ORDER
    )
    return sink_parquet(
        flatten.discarded_results(materialize(records)),
        quarantine_path(target, "discarded_results"),
    )


def _write_quarantine(records: DataFrame, entity: str, target: str) -> DataFrame:
    return sink_parquet(
        flatten.get_rejected_records(records), quarantine_path(target, entity)
    )


def _count_reasons(
    quarantine_tables: Mapping[str, DataFrame],
) -> dict[str, Counter[str]]:
    reasons_df = union_all(
        table.select(lit(entity).alias("entity"), "reason")
        for entity, table in quarantine_tables.items()
    )
    counts = {entity: Counter() for entity in quarantine_tables}
    for entity, reason, count in (
        reasons_df.groupBy("entity", "reason").count().collect()
    ):
        counts[entity][reason] = count
    return counts


def _build_report(
    record_count: int | None, rejection_counts: Counter[str]
) -> IngestReport:
    """Build an entity's report. `record_count` covers its usable pages and is `None` if there are none."""
    return IngestReport(
        replaced=record_count is not None,
        accepted_records=(record_count or 0) - rejection_counts[flatten.NO_KEY],
        quarantined_records=rejection_counts[flatten.NO_KEY],
        skipped_pages=sum(
            rejection_counts[state] for state in (FAILED, BLANK, MALFORMED)
        ),
    )
