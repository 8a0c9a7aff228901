"""Championship standings computed from the result feed, corrected after penalties and appeals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from gridbook import schemas
from gridbook.functions.racing import is_win
from gridbook.operators.relational import all_not_null, join_null_safe, union_all
from gridbook.operators.revisions import PUBLICATION_ORDER
from gridbook.operators.sequences import build_sequences
from gridbook.schemas import BIGINT, DOUBLE, INT, SEASON_KEYS, TEXT
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.tables import create_empty_table
from gridbook.sources.versioned import VersionedTable
from gridbook.streaming.ledger import ResultLedger, apply_deltas, net_count, net_sum
from gridbook.streaming.live_table import LiveTable

_MESSAGE_SCHEMA = schemas.select_fields(
    schemas.RESULT_FEED,
    "result_id",
    *PUBLICATION_ORDER,
    "race_id",
    "driver_id",
    "position_order",
    "points",
)
_STANDINGS_SCHEMA = schemas.columns(
    series_id=BIGINT,
    year=INT,
    driver_id=TEXT,
    entries=BIGINT,
    points=DOUBLE,
    wins=BIGINT,
    rank=INT,
)


class LiveStandings(LiveTable):
    """Entries, points, wins and rank per season and driver, based on the latest published version of each result.

    Each batch retracts superseded versions and re-ranks only the affected seasons. A message whose race is missing
    from `races` is buffered until a later batch or query start finds the race. Pass a callable as `races` to reload
    the calendar each time.
    """

    def __init__(
        self, spark: SparkSession, path: str, races: DataFrame | Callable[[], DataFrame]
    ):
        super().__init__(spark, path)
        self._read_races = races if callable(races) else lambda: races
        # Store the season with each version so that it can be retracted even if the calendar changes. The year is the
        # final tiebreaker, so a message matched to a season supersedes its own unmatched copy.
        ledger_schema = schemas.merge_schemas(
            _MESSAGE_SCHEMA, schemas.select_fields(schemas.RACES, *SEASON_KEYS)
        )
        self.results = ResultLedger(
            spark,
            f"{path}/results",
            ledger_schema,
            [*PUBLICATION_ORDER, "year"],
            last_wins=True,
        )
        self.waiting = VersionedTable(
            spark, f"{path}/waiting", _MESSAGE_SCHEMA, ["message_id"]
        )
        partitioning = {"period": col("year"), "position": col("series_id")}
        self.standings = VersionedTable(
            spark,
            f"{path}/standings",
            _STANDINGS_SCHEMA,
            [*SEASON_KEYS, "driver_id"],
            **partitioning,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(_MESSAGE_SCHEMA.names)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if (
            not self.waiting.read()
            .join(self._read_races(), "race_id", "left_semi")
            .isEmpty()
        ):
            with scratch_scope(self.spark):
                self.apply(create_empty_table(self.spark, _MESSAGE_SCHEMA))
        return super().start(stream, trigger_interval)

    def apply(self, batch: DataFrame) -> None:
        messages = union_all(
            [self.prepare(batch), self.waiting.read().withColumn("waited", lit(True))]
        )
        # Filtering the calendar first lets Spark broadcast a small batch instead of shuffling every race.
        calendar = (
            self._read_races()
            .select("race_id", *SEASON_KEYS)
            .join(messages.select("race_id").distinct(), "race_id")
        )
        was_buffered = all_not_null("waited")
        has_season = all_not_null("year")
        to_process = materialize(
            join_null_safe(messages, calendar, ["race_id"], "left").filter(
                has_season | ~was_buffered
            )
        )
        self.results.offer(to_process)
        for changelog in self.results.unapplied(self.standings):
            self._update(changelog.filter(all_not_null(*self.standings.keys)))
        self.waiting.commit(
            to_process.filter(~has_season).select(_MESSAGE_SCHEMA.names).distinct(),
            replacing=to_process.filter(was_buffered),
        )

    def read(self) -> DataFrame:
        return self.standings.read()

    def _update(self, changelog: DataFrame) -> None:
        keys = self.standings.keys
        deltas = changelog.groupBy(*keys).agg(
            net_count().alias("entries"),
            net_sum(col("points")).alias("points"),
            net_count(is_win()).alias("wins"),
        )
        existing = self.standings.lookup(changelog.select(*SEASON_KEYS))
        totals = apply_deltas(existing, deltas, keys).filter(col("entries") > 0)
        ranked = (
            build_sequences(totals, SEASON_KEYS, [desc("points"), "driver_id"])
            .numbered("rank")
            .rows
        )
        self.standings.commit(
            ranked.withColumn("rank", col("rank").cast("int")), replacing=existing
        )
