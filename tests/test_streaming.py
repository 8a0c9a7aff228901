"""Tests for streaming tables covering late data, duplicates, restarts and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from gridbook import schemas
from gridbook.plans.statements import load_statement
from gridbook.sources.tables import read_table
from gridbook.sources.versioned import VersionedTable
from gridbook.streaming.bulletins import LiveBulletins, sessionize_bulletins
from gridbook.streaming.driver_marts import LiveDriverMarts
from gridbook.streaming.live_table import read_stream, replay_as_stream
from gridbook.streaming.pages import LiveFetchHealth, LiveResults
from gridbook.streaming.reliability import LiveReliability
from gridbook.streaming.standings import LiveStandings
from tests.building import (
    make_result_element,
    make_message,
    make_page,
    make_race,
    make_race_element,
    read_rows,
    result,
    write_parquet_file,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def standings(spark, path, data_dir):
    return LiveStandings(spark, path, read_table(spark, data_dir, "races"))


def driver_marts(spark, path, data_dir):
    live_table = LiveDriverMarts(spark, path, read_table(spark, data_dir, "drivers"))
    live_table.seed(read_table(spark, data_dir, "results"))
    return live_table


LIVE_TABLES = {
    "stream_ingest_results": (
        "api_pages",
        lambda spark, path, _: LiveResults(spark, path),
    ),
    "stream_fetch_health": (
        "api_pages",
        lambda spark, path, _: LiveFetchHealth(spark, path),
    ),
    "stream_season_standings": ("result_feed", standings),
    "stream_constructor_reliability": (
        "result_feed",
        lambda spark, path, _: LiveReliability(spark, path),
    ),
    "stream_race_bulletins": (
        "result_feed",
        lambda spark, path, _: LiveBulletins(spark, path),
    ),
    "incremental_driver_marts": ("result_feed", driver_marts),
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_mid_batch_crash_does_not_lose_or_duplicate_data(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    source, open_table = LIVE_TABLES[name]
    rows = read_rows(rough_dir, source)
    input_dir = tmp_path / "inbox"
    original_commit = VersionedTable.commit

    def run_stream():
        stream_df = read_stream(spark, str(input_dir), schemas.TABLES[source])
        return open_table(spark, str(tmp_path / "live"), rough_dir).catch_up(stream_df)

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    write_parquet_file(input_dir / "first.parquet", source, rows[::2])
    run_stream()
    write_parquet_file(input_dir / "second.parquet", source, rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_crash)
        run_stream()
    assert_matches_sql(run_stream(), rough_dir, load_statement(name))


def test_replay_produces_multiple_micro_batches(spark, rough_dir, tmp_path):
    live_table = LiveFetchHealth(spark, str(tmp_path))
    live_table.catch_up(
        replay_as_stream(read_table(spark, rough_dir, "api_pages"), batches=4)
    )
    assert live_table.hours.latest() == 3


def test_earlier_page_takes_precedence_even_if_it_arrives_late(spark, table, tmp_path):
    live_table = LiveResults(spark, str(tmp_path / "live"))
    late_pages = [
        make_page(
            1,
            "results",
            [
                make_race_element(
                    2020,
                    1,
                    make_result_element(1, "ada"),
                    make_result_element(None, "cy"),
                )
            ],
        ),
        make_page(3, "results", "{"),
    ]
    for pages in (
        [
            make_page(
                2,
                "results",
                [make_race_element(2020, 1, make_result_element(1, "ben"))],
            )
        ],
        late_pages,
        late_pages,
    ):
        live_table.apply(live_table.prepare(table("api_pages", pages)))
    assert_same_rows(live_table.read().select("driver_id"), [("ada",)])
    assert_same_rows(
        live_table.quarantine.read().select("page_id", "reason"),
        [(1, "no_key"), (3, "malformed")],
    )


def test_amendment_retracts_points_without_floating_point_error(spark, table, tmp_path):
    live_table = LiveStandings(
        spark, str(tmp_path / "live"), table("races", [make_race(202401)])
    )
    original = [("zoe", 0.1), ("zoe", 0.2), ("zoe", 0.0), ("ada", 0.0), ("gone", 9.0)]
    amended = [("ben", 0.1), ("ben", 0.2), ("zoe", 0.0), ("ada", 0.0), ("ben", 0.0)]
    for minute, finishing_order in enumerate([original, amended[:1], amended]):
        rows = [
            result(202401, position, driver, points=points)
            for position, (driver, points) in enumerate(finishing_order, 1)
        ]
        live_table.apply(
            table(
                "result_feed",
                [
                    make_message(10 * minute + n, row, minute)
                    for n, row in enumerate(rows)
                ],
            )
        )
    expected = [("ben", 3, 0.3, 1, 1), ("ada", 1, 0.0, 0, 2), ("zoe", 1, 0.0, 0, 3)]
    assert_same_rows(live_table.read().drop("series_id", "year"), expected)


def test_uncounted_result_version_is_not_retracted(spark, table, tmp_path):
    rows = [result(202401, 1, "ada", points=5.0), result(202402, 1, "ada", points=3.0)]
    live_table = LiveStandings(
        spark, str(tmp_path / "live"), table("races", [make_race(202401)])
    )
    live_table.apply(
        table(
            "result_feed",
            [make_message(message_id, row) for message_id, row in enumerate(rows)],
        )
    )
    live_table = LiveStandings(
        spark, live_table.path, table("races", [make_race(202401), make_race(202402)])
    )
    live_table.apply(
        table("result_feed", [make_message(9, result(202402, 1, "ben", points=3.0))])
    )
    assert_same_rows(
        live_table.read().select("driver_id", "points"), [("ada", 5.0), ("ben", 3.0)]
    )


def test_pending_results_are_counted_when_race_arrives_late(spark, table, tmp_path):
    race_rows = [make_race(202401)]
    input_dir = tmp_path / "inbox"
    live_table = LiveStandings(
        spark, str(tmp_path / "live"), lambda: table("races", race_rows)
    )
    live_table.apply(
        table(
            "result_feed",
            [
                make_message(n, result(202400 + n, 1, "ada", points=10.0**n))
                for n in (1, 2, 3)
            ],
        )
    )
    race_rows.append(make_race(202402))
    live_table.apply(
        table("result_feed", [make_message(9, result(202401, 2, "ben", points=1.0))])
    )
    assert_same_rows(
        live_table.read().select("driver_id", "points"), [("ada", 110.0), ("ben", 1.0)]
    )

    race_rows.append(make_race(202403))
    input_dir.mkdir()
    restarted_df = live_table.catch_up(
        read_stream(spark, str(input_dir), schemas.RESULT_FEED)
    )
    assert_same_rows(
        restarted_df.select("driver_id", "points"), [("ada", 1110.0), ("ben", 1.0)]
    )
    assert live_table.waiting.read().isEmpty()


def test_late_message_merges_two_bulletin_sessions(spark, table, tmp_path):
    live_table = LiveBulletins(spark, str(tmp_path / "live"))
    row = result(202401, 1, "ada")
    live_table.apply(
        table(
            "result_feed",
            [make_message(1, row, published=0), make_message(2, row, published=60)],
        )
    )
    assert live_table.read().count() == 2
    live_table.apply(
        table(
            "result_feed",
            [
                make_message(3, row, published=30, received=9_000),
                make_message(1, row, published=0),
            ],
        )
    )
    assert_same_rows(live_table.read().select("messages", "result_count"), [(3, 1)])


def test_sessionize_bulletins_handles_race_exceeding_group_row_limit(
    spark, rough_dir, tiny_tasks
):
    messages_df = read_table(spark, rough_dir, "result_feed").distinct()
    assert_matches_sql(
        sessionize_bulletins(messages_df),
        rough_dir,
        load_statement("stream_race_bulletins"),
    )


def test_batch_updates_only_affected_drivers_and_is_idempotent(
    spark, small_dir, table, tmp_path
):
    live_table = driver_marts(spark, str(tmp_path / "live"), small_dir)
    batch_df = table(
        "result_feed", [make_message(1, result(203002, 3, "eve", points=7.5))]
    )
    live_table.apply(batch_df)
    assert_same_rows(
        live_table.figures.changes(1).select("driver_id", "races_entered"),
        [("dee", 0), ("eve", 1)],
    )
    live_table.apply(batch_df)
    assert live_table.figures.changes(2).isEmpty()
    expected = [("ada", 68.0), ("ben", 55.5), ("cy", 34.0), ("eve", 7.5)]
    assert_same_rows(live_table.read().select("driver_id", "total_points"), expected)
