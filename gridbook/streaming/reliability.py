"""Constructor reliability over a four-week sliding window, computed from the result feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window, year

from gridbook import schemas
from gridbook.functions.periods import utc_date
from gridbook.functions.racing import is_classified, hash_bucket
from gridbook.operators.relational import all_not_null
from gridbook.operators.revisions import DELIVERY_ORDER
from gridbook.schemas import BIGINT, TEXT, TIMESTAMP
from gridbook.sources.scratch import materialize
from gridbook.sources.versioned import VersionedTable
from gridbook.streaming.ledger import ResultLedger, apply_deltas, net_count
from gridbook.streaming.live_table import LiveTable

WINDOW, SLIDE = "28 days", "7 days"

_MESSAGE_SCHEMA = schemas.select_fields(
    schemas.RESULT_FEED,
    "result_id",
    *DELIVERY_ORDER,
    "published_at",
    "constructor_id",
    "position_text",
)
_WINDOWS_SCHEMA = schemas.columns(
    window_start=TIMESTAMP, constructor_id=TEXT, entries=BIGINT, finished=BIGINT
)


class LiveReliability(LiveTable):
    """The percentage of classified entries per constructor and `published_at` window.

    Results are deduplicated by keeping the earliest received message. If that message is processed out of order, the
    later one is retracted, which a streaming `dropDuplicates` cannot do.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.results = ResultLedger(
            spark, f"{path}/results", _MESSAGE_SCHEMA, DELIVERY_ORDER, last_wins=False
        )
        partitioning = {
            "period": year(utc_date(col("window_start"))),
            "position": hash_bucket("constructor_id"),
        }
        self.windows = VersionedTable(
            spark,
            f"{path}/windows",
            _WINDOWS_SCHEMA,
            ["window_start", "constructor_id"],
            **partitioning,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(_MESSAGE_SCHEMA.names)

    def apply(self, batch: DataFrame) -> None:
        self.results.offer(batch)
        keys = self.windows.keys
        for changelog in self.results.unapplied(self.windows):
            deltas = materialize(
                changelog.filter(all_not_null("constructor_id"))
                .withColumn(
                    "window_start", window("published_at", WINDOW, SLIDE)["start"]
                )
                .groupBy(*keys)
                .agg(
                    net_count().alias("entries"),
                    net_count(is_classified()).alias("finished"),
                )
            )
            self.windows.commit(
                apply_deltas(self.windows.lookup(deltas.select(*keys)), deltas, keys)
            )

    def read(self) -> DataFrame:
        non_empty_windows = self.windows.read().filter(col("entries") > 0)
        return non_empty_windows.withColumn(
            "reliability_score", col("finished") / col("entries") * 100
        )
