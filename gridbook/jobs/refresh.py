"""End-to-end refresh job: landed pages to raw CSV tables to marts, resumable at any point.

The eleven tables cannot be replaced atomically, so each run records its progress as empty marker files in
`<target>/_refresh/run-<n>/`: one for the input fingerprint, one per completed step and one for the completed run.
Readers use them to detect a possible mix of old and new tables, and a restarted run uses them to skip completed steps.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from gridbook import schemas
from gridbook.jobs.ingest import ingest_pages, raw_dir
from gridbook.jobs.marts import MARTS, build_marts, mart_summary
from gridbook.operators.payloads import drop_superseded_pages
from gridbook.operators.relational import table_row_counts, union_all
from gridbook.sources import storage
from gridbook.sources.csv_tables import has_raw_table, scan_raw_tables
from gridbook.sources.landing import land_pages, read_pages
from gridbook.sources.scratch import scratch_scope
from gridbook.sources.tables import read_output_table, table_path

log = logging.getLogger(__name__)

NEVER_RUN = "never_run"
UNFINISHED = "unfinished"
FINISHED = "finished"
_INGESTED_MARKER = "raw_tables"


class UnfinishedRefreshError(RuntimeError):
    """The target's latest refresh did not finish, so its tables may be inconsistent."""


@dataclass(frozen=True)
class _RefreshRun:
    spark: SparkSession
    target: str
    number: int

    @classmethod
    def last(cls, spark: SparkSession, target: str) -> _RefreshRun:
        """Return the latest run, or run 0 with no markers if the target has never been refreshed."""
        return cls(
            spark,
            target,
            max(
                storage.list_numeric_suffixes(
                    spark, f"{target}/_refresh", prefix="run-"
                ),
                default=0,
            ),
        )

    def has(self, marker: str) -> bool:
        return storage.exists(self.spark, self._path(marker))

    def mark(self, marker: str) -> None:
        storage.touch(self.spark, self._path(marker))

    def _path(self, marker: str) -> str:
        return f"{self.target}/_refresh/run-{self.number}/{marker}"


def processed_dir(target: str) -> str:
    """Return the directory that holds the target's marts."""
    return f"{target}/processed"


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    seasons: Collection[int] | None = None,
    stop_after: str | None = None,
    latest_answers: bool = False,
) -> None:
    """Rebuild the raw tables and marts of `target` from the pages at `source`.

    An unfinished run on the same pages is resumed; otherwise everything is rebuilt. Ingestion is retried once on
    failure; marts are not retried. With `stop_after`, the run pauses after that mart and a later call completes it.

    Deduplication keeps the first record per key across all pages. With `latest_answers`, only the latest usable page
    of each request is considered.
    """
    all_marts = list(MARTS)
    selected_marts = (
        all_marts[: all_marts.index(stop_after) + 1] if stop_after else all_marts
    )
    pages = read_pages(spark, source, seasons)
    run = _resume_or_start_run(
        spark,
        target,
        f"{_fingerprint_pages(pages)}-{'latest' if latest_answers else 'all'}",
    )

    raw_path = raw_dir(target)
    processed_path = processed_dir(target)
    if not (
        run.has(_INGESTED_MARKER)
        and all(has_raw_table(spark, raw_path, entity) for entity in schemas.ENTITIES)
    ):
        with scratch_scope(spark):
            _ingest_with_retry(
                drop_superseded_pages(pages) if latest_answers else pages, target
            )
        run.mark(_INGESTED_MARKER)

    pending_marts = [
        name
        for name in selected_marts
        if not (
            run.has(name)
            and storage.is_complete(spark, table_path(processed_path, name))
        )
    ]
    if pending_marts:
        build_marts(spark, raw_path, processed_path, pending_marts, on_written=run.mark)
    if selected_marts == all_marts:
        run.mark(FINISHED)


def land_and_refresh(responses: DataFrame, landing_dir: str, target: str) -> None:
    """Land fetched responses and rebuild the target. Retried or changed responses supersede earlier ones."""
    land_pages(responses, landing_dir)
    refresh(responses.sparkSession, landing_dir, target, latest_answers=True)


def refresh_state(spark: SparkSession, target: str) -> str:
    """Return the state of the latest refresh: `FINISHED`, `UNFINISHED` (running or stopped) or `NEVER_RUN`."""
    run = _RefreshRun.last(spark, target)
    if run.number == 0:
        return NEVER_RUN
    return FINISHED if run.has(FINISHED) else UNFINISHED


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a mart, raising `UnfinishedRefreshError` unless the latest refresh has finished."""
    _require_finished(spark, target)
    return read_output_table(spark, table_path(processed_dir(target), name))


def refresh_summary(spark: SparkSession, target: str) -> DataFrame:
    """Summarise the eleven tables of a finished refresh: `layer`, row count and, for marts, measure total."""
    _require_finished(spark, target)
    raw_summary = table_row_counts(scan_raw_tables(spark, raw_dir(target))._asdict())
    processed_summary = mart_summary(spark, processed_dir(target)).withColumnRenamed(
        "mart", "table_name"
    )
    layers = {"raw": raw_summary, "processed": processed_summary}
    return union_all(
        df.select(lit(layer).alias("layer"), "*") for layer, df in layers.items()
    )


def _require_finished(spark: SparkSession, target: str) -> None:
    state = refresh_state(spark, target)
    if state != FINISHED:
        raise UnfinishedRefreshError(
            f"No finished refresh in {target} (state: {state}). Run the refresh first."
        )


def _resume_or_start_run(
    spark: SparkSession, target: str, fingerprint: str
) -> _RefreshRun:
    last_run = _RefreshRun.last(spark, target)
    if last_run.has(fingerprint) and not last_run.has(FINISHED):
        log.info("Continuing refresh %d of %s", last_run.number, target)
        return last_run
    run = _RefreshRun(spark, target, last_run.number + 1)
    run.mark(fingerprint)
    return run


def _fingerprint_pages(pages: DataFrame) -> str:
    """Fingerprint a set of pages. Responses are immutable once fetched, so their bodies need not be read."""
    page_hash = xxhash64(*(name for name in pages.columns if name != "body"))
    count, digest = pages.agg(F.count("*"), F.hex(bit_xor(page_hash))).first()
    return f"input-{count}-{digest}"


def _ingest_with_retry(pages: DataFrame, target: str) -> None:
    try:
        ingest_pages(pages, target)
    except Exception:
        log.exception("Ingestion failed; trying once more")
        ingest_pages(pages, target)
