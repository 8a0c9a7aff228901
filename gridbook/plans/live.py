"""Queries that replay the stored pages or messages in several batches and return the resulting live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbook.sources.scratch import scratch_path
from gridbook.sources.tables import read_table
from gridbook.streaming.bulletins import LiveBulletins
from gridbook.streaming.driver_marts import LiveDriverMarts
from gridbook.streaming.live_table import replay_as_stream
from gridbook.streaming.pages import LiveFetchHealth, LiveResults
from gridbook.streaming.reliability import LiveReliability
from gridbook.streaming.standings import LiveStandings


def stream_ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API pages and return the results table."""
    table = LiveResults(spark, scratch_path(spark, "live"))
    return table.catch_up(replay_as_stream(read_table(spark, data_dir, "api_pages")))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unparseable and usable requests per entity and hour."""
    stream_session = spark.newSession()
    stream_session.conf.set(
        "spark.sql.shuffle.partitions", LiveFetchHealth.ENOUGH_PARTITIONS
    )
    table = LiveFetchHealth(spark, scratch_path(spark, "live"))
    return table.catch_up(
        replay_as_stream(read_table(stream_session, data_dir, "api_pages"))
    )


def stream_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute championship standings from the feed, applying corrections from penalties and appeals."""
    table = LiveStandings(
        spark, scratch_path(spark, "live"), read_table(spark, data_dir, "races")
    )
    return table.catch_up(replay_as_stream(read_table(spark, data_dir, "result_feed")))


def stream_constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constructor's reliability over a four-week sliding window."""
    table = LiveReliability(spark, scratch_path(spark, "live"))
    return table.catch_up(replay_as_stream(read_table(spark, data_dir, "result_feed")))


def stream_race_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into bulletins: bursts of messages that issue or revise a race's results."""
    table = LiveBulletins(spark, scratch_path(spark, "live"))
    return table.catch_up(replay_as_stream(read_table(spark, data_dir, "result_feed")))


def incremental_driver_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the driver marts from the stored results, then apply the feed one quarter at a time."""
    table = LiveDriverMarts(
        spark, scratch_path(spark, "live"), read_table(spark, data_dir, "drivers")
    )
    table.seed(read_table(spark, data_dir, "results"))
    table.apply_by_quarter(read_table(spark, data_dir, "result_feed"))
    return table.read()
