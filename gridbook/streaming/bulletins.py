"""Sessionize result messages into bulletins: bursts of messages that publish or revise a race's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    unix_micros,
    when,
)

from gridbook import schemas
from gridbook.functions.racing import race_series, race_year
from gridbook.operators.revisions import PUBLICATION_ORDER
from gridbook.operators.sequences import build_sequences
from gridbook.schemas import BIGINT, TIMESTAMP
from gridbook.sources.versioned import VersionedTable
from gridbook.streaming.live_table import LiveTable

_MESSAGE_SCHEMA = schemas.select_fields(
    schemas.RESULT_FEED,
    "race_id",
    "message_id",
    "result_id",
    "published_at",
    "received_at",
)
_BULLETINS_SCHEMA = schemas.columns(
    race_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    messages=BIGINT,
    result_count=BIGINT,
    delivered_at=TIMESTAMP,
)


def sessionize_bulletins(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each race's distinct messages into bulletins, starting a new one after a gap longer than `gap_minutes`."""
    gap_micros = unix_micros("published_at") - unix_micros("previous")
    is_session_start = coalesce(gap_micros > gap_minutes * 60_000_000, lit(True))
    sessionized = (
        build_sequences(messages, ["race_id"], PUBLICATION_ORDER)
        .nearby(1, lambda window: {"previous": lag("published_at").over(window)})
        .carry_forward(started_at=when(is_session_start, col("published_at")))
    )
    return sessionized.rows.groupBy("race_id", "started_at").agg(
        F.max("published_at").alias("ended_at"),
        count("*").alias("messages"),
        count_distinct("result_id").alias("result_count"),
        F.max("received_at").alias("delivered_at"),
    )


class LiveBulletins(LiveTable):
    """Bulletins per race. Each batch re-sessionizes the affected races, so a late message can merge two bulletins."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        partitioning = {"period": race_year(), "position": race_series()}
        self.messages = VersionedTable(
            spark,
            f"{path}/messages",
            _MESSAGE_SCHEMA,
            ["race_id", "message_id"],
            **partitioning,
        )
        self.bulletins = VersionedTable(
            spark,
            f"{path}/bulletins",
            _BULLETINS_SCHEMA,
            ["race_id", "started_at"],
            **partitioning,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(_MESSAGE_SCHEMA.names)

    def apply(self, batch: DataFrame) -> None:
        self.messages.commit(batch.select(_MESSAGE_SCHEMA.names).distinct())
        race_ids = batch.select("race_id")
        self.bulletins.commit(
            sessionize_bulletins(self.messages.lookup(race_ids)),
            replacing=self.bulletins.lookup(race_ids),
        )

    def read(self) -> DataFrame:
        return self.bulletins.read()
