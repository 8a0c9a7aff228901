"""Live tables built from the stream of fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook import schemas
from gridbook.operators.fetch_audits import fetch_health
from gridbook.operators.flatten import (
    ARRIVAL_ORDER,
    REJECTED_SCHEMA,
    get_accepted_records,
    extract_entity_records,
    get_rejected_records,
)
from gridbook.schemas import BIGINT, TEXT, TIMESTAMP
from gridbook.sources.scratch import materialize
from gridbook.sources.versioned import VersionedTable
from gridbook.streaming.ledger import ResultLedger
from gridbook.streaming.live_table import LiveTable

_HEALTH_SCHEMA = schemas.columns(
    hour_start=TIMESTAMP,
    entity=TEXT,
    requests=BIGINT,
    failed=BIGINT,
    unreadable=BIGINT,
    usable=BIGINT,
)


class LiveResults(LiveTable):
    """Results updated as pages arrive. Matches a batch flatten: the earliest record is kept even if it arrives late.

    Invalid pages and records with a missing key are written to `quarantine` and never fail the stream.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = schemas.merge_schemas(
            schemas.RESULTS, schemas.select_fields(REJECTED_SCHEMA, *ARRIVAL_ORDER)
        )
        self.results = ResultLedger(
            spark, f"{path}/results", schema, ARRIVAL_ORDER, last_wins=False
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", REJECTED_SCHEMA, ["page_id", "record_no"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_entity_records(stream, "results")

    def apply(self, batch: DataFrame) -> None:
        records = materialize(batch)
        self.quarantine.commit(get_rejected_records(records).distinct())
        self.results.offer(get_accepted_records(records, "results"))

    def read(self) -> DataFrame:
        return self.results.table.read().select(schemas.RESULTS.names)


class LiveFetchHealth(LiveTable):
    """Counts of failed, unreadable and usable requests per entity and hour.

    Four counters per entity and hour fit in Spark's state store. Each batch upserts only the hours that changed.
    """

    # Spark keeps one state store per shuffle partition of the stream's session, so more partitions only add overhead.
    ENOUGH_PARTITIONS = 4

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.hours = VersionedTable(
            spark, f"{path}/hours", _HEALTH_SCHEMA, ["hour_start", "entity"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return fetch_health(stream)

    def apply(self, batch: DataFrame) -> None:
        self.hours.commit(batch)

    def read(self) -> DataFrame:
        return self.hours.read()
