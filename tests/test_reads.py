"""Tests for how many rows the jobs scan, and that scan optimizations do not change results."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from gridbook.jobs import ingest
from gridbook.jobs.marts import MARTS, build_marts, export_raw_tables
from gridbook.sources.csv_tables import scan_raw_table
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from gridbook.sources.tables import RawTables, read_raw_tables, read_output_table
from gridbook.streaming.driver_marts import LiveDriverMarts
from tests.building import (
    make_result_element,
    make_message,
    make_page,
    make_race,
    make_race_element,
    result,
)
from tests.comparing import assert_same_rows


def find_scan_nodes(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return find_scan_nodes(node.executedPlan())
    if name.endswith("QueryStage"):
        return find_scan_nodes(node.plan())
    child_scans = [
        scan
        for n in range(node.children().size())
        for scan in find_scan_nodes(node.children().apply(n))
    ]
    return [node] if name.startswith("Scan") else child_scans


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that counts the rows scanned so far from files containing all the given columns."""
    scans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def collect_with_metrics(df):
        rows = original_collect(df)
        for node in find_scan_nodes(df._jdf.queryExecution().executedPlan()):
            scans.append(
                (
                    set(node.relation().schema().fieldNames()),
                    node.metrics().apply("numOutputRows").value(),
                )
            )
        return rows

    def instrument_write(original_write):
        def write(writer, *args, **options):
            collect_with_metrics(writer._df.select("*"))
            original_write(writer, *args, **options)

        return write

    monkeypatch.setattr(df_class, "collect", collect_with_metrics)
    monkeypatch.setattr(
        df_class, "isEmpty", lambda df: not collect_with_metrics(df.select("*"))
    )
    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            instrument_write(getattr(DataFrameWriter, file_format)),
        )
    return lambda *columns: sum(
        count for field_names, count in scans if field_names >= set(columns)
    )


def test_materialize_without_rebalance_supports_partition_pruning(table, rows_read):
    df = table(
        "results",
        [
            result(202401, n, "ada", grid=grid)
            for n, grid in enumerate([1, None, 2, 1, 2, 2])
        ],
    )
    materialized = materialize(
        df.withColumnRenamed("grid", "folder"), "folder", rebalance=False
    )
    assert len(materialized.filter("folder = 1").collect()) == rows_read("folder") == 2
    assert_same_rows(
        materialized.withColumnRenamed("folder", "grid").select(df.columns), df
    )
    assert (
        materialize(df.limit(0), "grid", rebalance=False).filter("grid = 1").isEmpty()
    )


def test_quarantine_and_report_do_not_scan_accepted_results(
    table, tmp_path, tiny_tasks, rows_read
):
    results = [
        *(make_result_element(n, f"d{n}") for n in range(1, 21)),
        make_result_element(3, "late"),
        make_result_element(None, "keyless"),
    ]
    pages = [
        make_page(1, "results", [make_race_element(2020, 1, *results)]),
        make_page(2, "drivers", [{"driverId": "d1"}]),
    ]
    reports = ingest.ingest_pages(table("api_pages", pages), str(tmp_path / "target"))
    assert reports["results"] == ingest.IngestReport(
        True, accepted_records=21, quarantined_records=1, skipped_pages=0
    )
    # Three scans of the accepted results (keys, unique-key rows, duplicate-key rows), plus one quarantined record.
    assert rows_read("outcome", "result_id") == 3 * 21 + 1


@pytest.mark.parametrize("max_group_rows", [3, 500_000])
def test_report_accounts_for_null_empty_and_duplicate_records(
    spark, table, tmp_path, setting, max_group_rows
):
    setting(MAX_GROUP_ROWS_KEY, max_group_rows)
    edge_case_races = [
        None,
        {"season": "2020"},
        make_race_element(2020, 2),
        make_race_element(2020, 1, make_result_element(1, "ada"), None, {}),
    ]
    # The malformed response bodies are synthetic test data.
    pages = [
        *[make_page(1, "results", edge_case_races)] * 2,
        make_page(2, "results", []),
        make_page(3, "results", "{"),
        make_page(4, "results", None),
        make_page(
            5,
            "results",
            [make_race_element(2020, 3, make_result_element(1, "ben"))],
            http_status=None,
        ),
        make_page(6, "races", edge_case_races),
        make_page(7, "drivers", []),
        make_page(8, "constructors", ""),
        *(make_page(9, entity, "{}") for entity in (None, "", "pit stops/" * 50)),
    ]
    target = str(tmp_path / "target")
    assert ingest.ingest_pages(table("api_pages", pages), target) == {
        "drivers": ingest.IngestReport(
            True, accepted_records=0, quarantined_records=0, skipped_pages=0
        ),
        "constructors": ingest.IngestReport(
            False, accepted_records=0, quarantined_records=0, skipped_pages=1
        ),
        "races": ingest.IngestReport(
            True, accepted_records=2, quarantined_records=2, skipped_pages=0
        ),
        "results": ingest.IngestReport(
            True, accepted_records=2, quarantined_records=4, skipped_pages=3
        ),
    }
    assert not any(
        report.replaced
        for report in ingest.ingest_pages(table("api_pages", []), target).values()
    )
    assert_same_rows(
        scan_raw_table(spark, ingest.raw_dir(target), "results").select("driver_id"),
        [("ada",)],
    )


@pytest.mark.parametrize(
    "names",
    [["driver_standings"], ["constructor_standings", "constructor_reliability"]],
)
def test_marts_with_shared_aggregates_scan_results_once(
    spark, small_dir, tmp_path, request, names
):
    export_raw_tables(read_raw_tables(spark, small_dir), str(tmp_path / "raw"))
    rows_read = request.getfixturevalue("rows_read")
    build_marts(spark, str(tmp_path / "raw"), str(tmp_path / "processed"), names)
    assert 0 < rows_read("result_id") <= 12
    assert rows_read("race_id", "round") == 0


@pytest.mark.parametrize("stop", [1, len(MARTS)])
def test_marts_built_in_two_runs_preserve_null_and_duplicate_rows(
    spark, table, tmp_path, stop
):
    raw_dir = str(tmp_path / "raw")
    processed_dir = str(tmp_path / "processed")
    results = [
        *[result(202401, 1, "ada", points=5.0)] * 2,
        result(202401, 2, None, points=1.0, position_text="R"),
        result(202401, 3, "unknown", position_text=None),
        result(202401, 4, "ben", None),
        result(202402, 1, "ben", "blu"),
    ]
    tables = RawTables(
        table(
            "drivers", [{"driver_id": key} for key in ("ada", "ben", "ben", None, "")]
        ),
        table(
            "constructors",
            [{"constructor_id": key} for key in ("red", "red", "blu", "idle", None)],
        ),
        table("races", [make_race(202401), {"race_id": None}]),
        table("results", results),
    )
    export_raw_tables(tables, raw_dir)
    for names in (list(MARTS)[:stop], list(MARTS)[stop:]):
        build_marts(spark, raw_dir, processed_dir, names)
    expected = {
        "driver_standings": [("ada", 10.0), ("ben", None), ("ben", None)],
        "driver_points_progression": [
            ("ada", 5.0),
            ("ada", 10.0),
            ("ben", None),
            ("ben", None),
        ],
        "constructor_standings": [("red", 11.0), ("red", 11.0), ("blu", None)],
        "constructor_reliability": [("red", 50.0), ("red", 50.0), ("blu", 100.0)],
    }
    for name, rows in expected.items():
        mart = read_output_table(spark, f"{processed_dir}/{name}.parquet")
        assert_same_rows(mart.select(mart.columns[0], MARTS[name].measure), rows)


def test_seeding_driver_aggregates_scans_results_once(
    spark, table, tmp_path, tiny_tasks, rows_read
):
    live_marts = LiveDriverMarts(
        spark, str(tmp_path / "live"), table("drivers", [{"driver_id": "ada"}])
    )
    live_marts.seed(
        table("results", [result(202401, n, "ada", points=1.0) for n in range(20)])
    )
    assert rows_read("result_id", "replaced") == 20
    assert_same_rows(
        live_marts.read().select("driver_id", "total_points"), [("ada", 20.0)]
    )


def test_batch_scans_only_messages_in_its_utc_quarter(
    spark, table, tmp_path, monkeypatch, rows_read
):
    timestamps = [
        "2024-04-01 00",
        "2024-03-31 23:59:59.999999",
        "2023-12-31 23",
        "2024-01-01 00",
        "1955-05-01 12",
    ]
    arrival_times = [
        datetime.fromisoformat(f"{timestamp}+00:00") for timestamp in timestamps
    ]
    feed = [
        {**make_message(n, result(202401, n, "ada")), "received_at": ts}
        for n, ts in enumerate(arrival_times)
    ]
    live_marts = LiveDriverMarts(spark, str(tmp_path / "live"), table("drivers", []))
    batches = []
    monkeypatch.setattr(
        live_marts,
        "apply",
        lambda batch: batches.append(sorted(row.message_id for row in batch.collect())),
    )
    live_marts.apply_by_quarter(table("result_feed", feed))
    assert batches == [[4], [2], [1, 3], [0]]
    # Each message is scanned three times: to partition the feed, to list the quarters and to process its batch.
    assert rows_read("message_id") == 3 * len(feed)


@pytest.mark.parametrize("seeded", [True, False])
def test_apply_by_quarter_handles_empty_feeds_and_null_duplicate_or_stale_messages(
    spark, table, tmp_path, seeded
):
    drivers = table("drivers", [{"driver_id": "ada"}, {"driver_id": "ben"}])
    live_marts = LiveDriverMarts(spark, str(tmp_path / "live"), drivers)
    seed_rows = [
        result(202401, 1, "ben", points=9.0),
        result(202401, 2, "ben", points=6.0),
        result(202401, 3, None),
    ]
    live_marts.seed(table("results", seed_rows if seeded else []))
    live_marts.apply_by_quarter(table("result_feed", []))
    next_quarter_offset = 60 * 24 * 60
    feed = [
        *[make_message(2, result(202401, 1, "ada", points=8.0), published=5)] * 2,
        make_message(
            1, result(202401, 1, "ben", points=1.0), received=next_quarter_offset
        ),
        make_message(3, result(202401, 2, None)),
        make_message(
            4, result(202401, 3, "ben", position=None), received=next_quarter_offset
        ),
    ]
    live_marts.apply_by_quarter(table("result_feed", feed))
    assert live_marts.figures.latest() == 2
    aggregates = live_marts.read().select(
        "driver_id", "total_points", "races_entered", "avg_position"
    )
    assert_same_rows(aggregates, [("ada", 8.0, 1, 1.0), ("ben", None, 1, None)])
