"""End-to-end tests that run the CLI commands in typical usage order."""

import json
import re

import pandas as pd
import pytest

from gridbook import schemas
from gridbook.cli import main
from gridbook.jobs.maintenance import ResultsUpsertTable, PartitionedResultsTable
from gridbook.plans.statements import load_statement
from gridbook.streaming.pages import LiveResults
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_pipeline_from_api_pages_to_season_view(spark, run, sample_dir, tmp_path):
    landing = tmp_path / "landing"
    target = tmp_path / "target"
    assert run("land", f"{sample_dir}/api_pages.parquet", landing) == 0
    assert run("refresh", landing, target, "--stop-after", "driver_wins") == 0
    assert run("status", target) == 1
    assert run("refresh", landing, target) == 0
    assert run("status", target) == 0
    assert run("master", target / "raw", target) == 0
    assert run("season-view", target, tmp_path / "view", "--year", 2024) == 0
    title_fight_df = spark.read.parquet(str(tmp_path / "view/title_fight.parquet"))
    assert_same_rows(title_fight_df.select("year").distinct(), [(2024,)])

    assert run("follow-results", landing, tmp_path / "live") == 0
    assert_matches_sql(
        LiveResults(spark, str(tmp_path / "live")).read(),
        sample_dir,
        load_statement("flatten_results"),
    )


def test_upsert_and_backfill_update_stored_results(spark, run, rough_dir, tmp_path):
    upsert_path = str(tmp_path / "amended")
    partitioned_path = str(tmp_path / "by_year")
    assert run("upsert", rough_dir, upsert_path) == 0
    assert_matches_sql(
        ResultsUpsertTable(spark, upsert_path).read(),
        rough_dir,
        load_statement("upsert_amended_results"),
    )
    assert (
        run("backfill", rough_dir, f"{rough_dir}/api_pages.parquet", partitioned_path)
        == 0
    )
    assert_matches_sql(
        PartitionedResultsTable(spark, partitioned_path).read(),
        rough_dir,
        load_statement("replace_fetched_seasons"),
    )


@pytest.mark.parametrize("command", ["append", "audit", "cluster", "team-view"])
def test_data_directory_jobs_write_output(run, rough_dir, tmp_path, command):
    assert run(command, rough_dir, tmp_path) == 0
    assert list(tmp_path.glob("*.parquet/_SUCCESS"))


def test_driver_view_prints_only_selected_driver(run, small_dir, tmp_path, capsys):
    assert run("driver-view", small_dir, tmp_path, "--driver", "Ben Birch") == 0
    stdout = capsys.readouterr().out
    assert "Ben Birch" in stdout and "Ada" not in stdout


def test_accepts_single_series_csv_files_written_by_pandas(
    run, small_dir, tmp_path, capsys
):
    for entity in schemas.ENTITIES:
        entity_pdf = pd.read_parquet(f"{small_dir}/{entity}.parquet").drop(
            columns="series_id", errors="ignore"
        )
        entity_pdf.rename(columns=schemas.CSV_HEADERS).to_csv(
            tmp_path / f"{entity}.csv", index=False
        )
    assert run("marts", tmp_path, tmp_path / "marts") == 0
    assert list(
        pd.read_parquet(tmp_path / "marts/driver_standings.parquet").total_points
    ) == [68, 55.5, 34, 7.5]
    assert run("master", tmp_path, tmp_path / "target") == 0
    capsys.readouterr()
    assert run("matrix", tmp_path / "target", 2031) == 0
    cells = [
        cell.strip() for cell in re.findall(r"\|([^|\n]+)", capsys.readouterr().out)
    ]
    assert cells == ["round", "Ada Alder", "Ben Birch", "1", "18.0", "25.0"]


def test_prediction_command_prints_metrics(run, rough_dir, tmp_path, capsys):
    assert run("predict-circuit-form", rough_dir, tmp_path) == 0
    assert json.loads(capsys.readouterr().out).keys() == {
        "scored_rows",
        "error",
        "baseline_error",
    }


def test_query_does_not_overwrite_existing_output(spark, run, small_dir, tmp_path):
    args = ("query", "driver_wins", small_dir, "--output", tmp_path / "wins")
    assert (run(*args), run(*args)) == (0, 1)
    assert spark.read.parquet(str(tmp_path / "wins")).count() == 3


@pytest.mark.parametrize("command", ["ingest", "marts", "master", "refresh"])
def test_command_fails_on_missing_input(run, tmp_path, command):
    assert run(command, tmp_path / "nowhere", tmp_path / "target") == 1
