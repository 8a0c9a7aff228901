"""Incremental updates to a results table (append, upsert and backfill), and a data quality audit of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from gridbook import schemas
from gridbook.functions.racing import season_key
from gridbook.operators import quality
from gridbook.operators.flatten import flatten_results
from gridbook.operators.relational import append_new_keys
from gridbook.operators.revisions import (
    DELIVERY_ORDER,
    PUBLICATION_ORDER,
    to_seed_messages,
    refresh_changes,
)
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.sizing import repartition_if_small
from gridbook.sources.tables import RawTables, sink_parquet
from gridbook.sources.versioned import NO_VERSION, VersionedTable
from gridbook.streaming.ledger import SeededLedger


def append_results(existing_df: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Write the existing results plus the first message delivered for each new key to `path`. Amendments are ignored."""
    return sink_parquet(
        append_new_keys(
            repartition_if_small(existing_df, "result_id"),
            feed,
            ["result_id"],
            DELIVERY_ORDER,
        ),
        path,
    )


def preview_fetched_seasons(existing_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates a backfill from `pages` would make, without committing them."""
    return refresh_changes(existing_df, materialize(flatten_results(pages)))


def audit_raw_tables(tables: RawTables, path: str) -> DataFrame:
    """Write the keys of failing rows to `path` and return counts per check. Failed checks do not abort the job."""
    return quality.summarize_audit(
        tables, sink_parquet(quality.failing_rows(tables), path)
    )


class ResultsUpsertTable:
    """A results table that applies new races, penalties and appeals as upserts.

    An upsert writes only the changed rows, alongside the existing data, so a failed write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = SeededLedger(
            spark, path, schemas.RESULT_FEED, PUBLICATION_ORDER, last_wins=True
        )

    def seed(self, results: DataFrame) -> None:
        """Initialize the table from existing results. No-op if it is already initialized."""
        self._ledger.seed(to_seed_messages(results))

    def upsert(self, feed: DataFrame) -> None:
        """Upsert the latest published message for each result, replacing the entire row on a match."""
        self._ledger.offer(feed)

    def read(self) -> DataFrame:
        """Return the results with each row's `action` since seeding: 'inserted', 'updated' or 'unchanged'."""
        value_columns = [name for name in schemas.RESULTS.names if name != "result_id"]
        action = (
            when(col("message_id").isNull(), "unchanged")
            .when(col("replaced").isNull(), "inserted")
            .when(
                struct(*value_columns)
                == struct(*(f"replaced.{name}" for name in value_columns)),
                "unchanged",
            )
            .otherwise("updated")
        )
        return self._ledger.table.read().select(
            *schemas.RESULTS.names, action.alias("action")
        )


class PartitionedResultsTable:
    """A results table partitioned by series block and year, and backfilled by season.

    A backfill writes alongside the existing data and commits atomically, so a failure at any point loses no data.
    Blocks are sized when the table is seeded and span at least `series_per_block` series.
    """

    _SCHEMA = schemas.merge_schemas(
        schemas.RESULTS, schemas.columns(origin=schemas.TEXT, season=schemas.BIGINT)
    )

    def __init__(self, spark: SparkSession, path: str, series_per_block: int = 1):
        self._table = VersionedTable(
            spark,
            path,
            self._SCHEMA,
            ["season"],
            period=col("season") % 10_000,
            position=expr("season div 10000"),
            min_block_width=series_per_block,
            members=["result_id"],
        )

    def seed(self, results: DataFrame) -> None:
        """Initialize the table from existing results. No-op if it is already initialized."""
        if self._table.latest() == NO_VERSION:
            self._table.commit(self._tagged(results, "stored"))

    def replace_fetched_seasons(self, pages: DataFrame) -> None:
        """Overwrite every season that has a result in `pages`, without reading its existing rows."""
        with scratch_scope(pages.sparkSession):
            fetched_df = self._tagged(flatten_results(pages), "fetched")
            # The first commit also scans its rows to size the blocks, so materialize to avoid reparsing the pages.
            self._table.commit(
                materialize(fetched_df)
                if self._table.latest() == NO_VERSION
                else fetched_df
            )

    def read(self) -> DataFrame:
        """Return the results with each row's `origin`: 'stored' or 'fetched'."""
        return self._table.read().drop("season")

    def _tagged(self, results: DataFrame, origin: str) -> DataFrame:
        return results.withColumns({"origin": lit(origin), "season": season_key()})
