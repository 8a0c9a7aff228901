"""Tests for how the refresh job handles failures, interruptions and restarts."""

import pytest

from gridbook.jobs import marts, refresh
from gridbook.sources import landing
from gridbook.sources.tables import MissingTableError, read_raw_tables
from tests.building import (
    make_result_element,
    make_document,
    make_page,
    make_race_element,
    write_tables,
)
from tests.comparing import as_rows


@pytest.fixture
def source(tmp_path):
    pages = [
        make_page(1, "drivers", [{"driverId": "ada"}]),
        make_page(2, "constructors", [{"constructorId": "red"}]),
    ]
    for season, points in ((2020, "10"), (2021, "4")):
        pages.append(make_page(season, "races", [make_race_element(season, 1)], season))
        pages.append(
            make_page(
                -season,
                "results",
                [
                    make_race_element(
                        season, 1, make_result_element(1, "ada", points=points)
                    )
                ],
                season,
            )
        )
    return write_tables(tmp_path / "source", api_pages=pages)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def inject_failures(monkeypatch, step_name: str, num_failures: int) -> list:
    """Patch a refresh step to fail its first `num_failures` calls, and return the list that records its calls."""
    original_step = getattr(refresh, step_name)
    calls = []

    def flaky_step(*args, **kwargs):
        calls.append(args)
        if len(calls) <= num_failures:
            raise OSError("storage is away")
        return original_step(*args, **kwargs)

    monkeypatch.setattr(refresh, step_name, flaky_step)
    return calls


def read_points_efficiency(spark, target):
    return (
        refresh.read_mart(spark, target, "points_efficiency").first().points_efficiency
    )


def test_interrupted_refresh_blocks_reads_until_a_restart_completes(
    spark, source, target, tmp_path, monkeypatch
):
    assert refresh.refresh_state(spark, target) == refresh.NEVER_RUN
    refresh.refresh(spark, source, target, seasons=[2020])
    assert read_points_efficiency(spark, target) == 10

    refresh.refresh(spark, source, target, stop_after="constructor_standings")
    with pytest.raises(refresh.UnfinishedRefreshError):
        refresh.read_mart(spark, target, "driver_standings")

    (tmp_path / "target/processed/constructor_standings.parquet/_SUCCESS").unlink()
    ingest_calls = inject_failures(monkeypatch, "ingest_pages", 0)
    build_calls = inject_failures(monkeypatch, "build_marts", 0)
    refresh.refresh(spark, source, target)
    assert not ingest_calls and build_calls[0][-1] == list(marts.MARTS)[1:]
    assert read_points_efficiency(spark, target) == 7

    previous_summary = as_rows(refresh.refresh_summary(spark, target))
    refresh.refresh(spark, source, target)
    assert (
        len(ingest_calls) == 1
        and as_rows(refresh.refresh_summary(spark, target)) == previous_summary
    )


def test_restart_with_different_pages_runs_from_scratch(spark, source, target):
    refresh.refresh(
        spark, source, target, seasons=[2020], stop_after="driver_standings"
    )
    refresh.refresh(spark, source, target)
    assert (
        refresh.read_mart(spark, target, "driver_standings").first().total_points == 14
    )


def test_refetched_json_file_supersedes_previous_response(spark, target, tmp_path):
    json_dir = tmp_path / "saved"
    landing_dir = str(tmp_path / "landing")

    def write_page(entity, body):
        (json_dir / f"entity={entity}/season=2020").mkdir(parents=True, exist_ok=True)
        (json_dir / f"entity={entity}/season=2020/page-0.json").write_text(body)

    def make_results_body(*points):
        return make_document(
            "results",
            [
                make_race_element(2020, n, make_result_element(1, "ada", points=value))
                for n, value in enumerate(points)
            ],
        )

    for entity, elements in {
        "drivers": [{"driverId": "ada"}],
        "constructors": [],
        "races": [],
    }.items():
        write_page(entity, make_document(entity, elements))
    write_page("results", make_results_body("10")[:30])
    landing.land_pages(landing.read_documents(spark, str(json_dir)), landing_dir)
    for body, expected_points in [
        (make_results_body("10"), 10),
        (make_results_body("1", "4"), 5),
        ("<html>", 5),
    ]:
        write_page("results", body)
        refresh.land_and_refresh(
            landing.read_documents(spark, str(json_dir)), landing_dir, target
        )
        assert (
            refresh.read_mart(spark, target, "driver_standings").first().total_points
            == expected_points
        )

    landing.land_pages(landing.read_documents(spark, str(json_dir)), landing_dir)
    page_ids = as_rows(landing.scan_payloads(spark, landing_dir).select("page_id"))
    assert len(page_ids) == len(set(page_ids)) == 7


def test_ingestion_is_retried_once(spark, source, target, monkeypatch):
    ingest_calls = inject_failures(monkeypatch, "ingest_pages", 1)
    refresh.refresh(spark, source, target)
    assert len(ingest_calls) == 2 and read_points_efficiency(spark, target) == 7


def test_no_mart_is_built_if_ingestion_keeps_failing(
    spark, source, target, monkeypatch
):
    ingest_calls = inject_failures(monkeypatch, "ingest_pages", 9)
    build_calls = inject_failures(monkeypatch, "build_marts", 0)
    with pytest.raises(OSError):
        refresh.refresh(spark, source, target)
    assert len(ingest_calls) == 2 and not build_calls


def test_marts_are_not_retried(spark, source, target, monkeypatch):
    build_calls = inject_failures(monkeypatch, "build_marts", 1)
    with pytest.raises(OSError):
        refresh.refresh(spark, source, target)
    assert (
        len(build_calls) == 1
        and refresh.refresh_state(spark, target) == refresh.UNFINISHED
    )


def test_build_marts_rejects_partially_written_raw_table(spark, small_dir, tmp_path):
    marts.export_raw_tables(read_raw_tables(spark, small_dir), str(tmp_path / "raw"))
    (tmp_path / "raw/races.csv/_SUCCESS").unlink()
    with pytest.raises(MissingTableError, match=": races$"):
        marts.build_marts(spark, str(tmp_path / "raw"), str(tmp_path / "processed"))
    assert not (tmp_path / "processed").exists()
