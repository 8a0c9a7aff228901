"""Command-line interface with one subcommand per job. The exit status is 0 only if the job succeeded."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridbook import schemas
from gridbook.jobs import ingest, maintenance, marts, master, refresh, views
from gridbook.models import circuit_form, outcomes, profiles, season_points
from gridbook.operators.master import Entries
from gridbook.operators.seasons import pivot_points_matrix
from gridbook.plans.catalog import QUERIES
from gridbook.session import build_session
from gridbook.sources import landing, storage
from gridbook.sources.csv_lines import read_raw_lines
from gridbook.sources.tables import (
    MissingTableError,
    read_raw_tables,
    read_table,
    read_tables,
    sink_parquet,
    table_path,
)
from gridbook.streaming.bulletins import LiveBulletins
from gridbook.streaming.driver_marts import LiveDriverMarts
from gridbook.streaming.live_table import LiveTable, read_stream
from gridbook.streaming.pages import LiveFetchHealth, LiveResults
from gridbook.streaming.reliability import LiveReliability
from gridbook.streaming.standings import LiveStandings

log = logging.getLogger("gridbook")

_PATH_HELP = {
    "source": "Parquet pages: a fetch log or a landing folder",
    "raw": "folder with drivers.csv, constructors.csv, races.csv and results.csv",
    "data": "folder of Parquet tables",
    "inbox": "folder in which Parquet files of pages or messages arrive",
    "target": "folder to write to",
}
_FORECASTS = {
    "podium": outcomes.predict_podium,
    "retirement": outcomes.predict_retirement,
    "season-points": season_points.forecast_season_points,
    "circuit-form": circuit_form.predict_circuit_form,
}
_PAGE_TABLES = {"results": LiveResults, "fetch-health": LiveFetchHealth}
_FEED_TABLES = {"reliability": LiveReliability, "bulletins": LiveBulletins}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    handler = options.pop("run")
    master_url = options.pop("master")
    try:
        result = handler(spark or build_session(master_url), **options)
        if result is not None:
            result.show(truncate=40)
    except (MissingTableError, refresh.UnfinishedRefreshError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridbook", description="Motorsport championship analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(run=handler)
        for path_arg in path_args:
            sub.add_argument(path_arg, help=_PATH_HELP[path_arg])
        return sub

    seasons_kwargs = {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "default: all",
    }
    all_answers_kwargs = {
        "dest": "latest_answers",
        "action": "store_false",
        "help": "also use answers that a later one replaced",
    }

    sub = add_command(
        "land", _land_pages, "add fetched pages to a landing folder", "source", "target"
    )
    sub.add_argument(
        "--json-series",
        type=int,
        metavar="ID",
        help="the source is this series' JSON files",
    )
    sub = add_command(
        "ingest",
        ingest.ingest_raw_tables,
        "turn pages into the raw CSV tables",
        "source",
        "target",
    )
    sub.add_argument("--seasons", **seasons_kwargs)
    sub.add_argument("--all-answers", **all_answers_kwargs)
    add_command(
        "marts",
        _build_marts,
        "build the metric marts from the raw CSV tables",
        "raw",
        "target",
    )
    sub = add_command(
        "refresh",
        _run_refresh,
        "ingest, then build the marts; continues a stopped run",
        "source",
        "target",
    )
    sub.add_argument("--seasons", **seasons_kwargs)
    sub.add_argument("--all-answers", **all_answers_kwargs)
    sub.add_argument(
        "--stop-after",
        choices=marts.MARTS,
        metavar="MART",
        help="pause once this mart is written",
    )
    add_command(
        "status",
        refresh.refresh_summary,
        "sum up a refresh; fails if it is unfinished",
        "target",
    )

    add_command(
        "master",
        _build_master,
        "join raw CSV files of any layout into the master table",
        "raw",
        "target",
    )
    sub = add_command(
        "driver-view",
        _make_view_command(views.write_driver_view),
        "write the driver analyses",
        "data",
        "target",
    )
    sub.add_argument("--driver", help="display name; default: all")
    sub = add_command(
        "team-view",
        _make_view_command(views.write_team_view),
        "write the team analyses",
        "data",
        "target",
    )
    sub.add_argument("--team", help="display name; default: all")
    sub = add_command(
        "season-view",
        _make_view_command(views.write_season_view),
        "write the season analyses",
        "data",
        "target",
    )
    sub.add_argument("--year", type=int, help="default: all")
    sub.add_argument("--series-id", type=int, help="default: all")
    sub = add_command(
        "matrix",
        _show_points_matrix,
        "print one season's points with a column per driver",
        "data",
    )
    sub.add_argument("year", type=int)
    sub.add_argument("--series-id", type=int, help="needed if there are several series")
    sub.add_argument("--drivers", nargs="+", metavar="NAME", help="default: all")

    add_command(
        "audit",
        _audit_raw_tables,
        "check the raw tables and list the failing rows",
        "data",
        "target",
    )
    add_command(
        "append",
        _append_results,
        "write the results plus those that are new in the feed",
        "data",
        "target",
    )
    add_command(
        "upsert",
        _upsert_results,
        "apply the feed's amendments to a result table",
        "data",
        "target",
    )
    add_command(
        "backfill",
        _backfill_seasons,
        "replace the fetched seasons of a result table",
        "data",
        "source",
        "target",
    )

    for name in (*_PAGE_TABLES, *_FEED_TABLES, "standings", "driver-marts"):
        lookup_args = () if name in _PAGE_TABLES | _FEED_TABLES else ("data",)
        sub = add_command(
            f"follow-{name}",
            _run_stream,
            f"keep the live {name} table current",
            "inbox",
            *lookup_args,
            "target",
        )
        sub.set_defaults(name=name)
        sub.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; default: stop when caught up",
        )
        sub.add_argument("--files-per-batch", type=int)

    for name, job in _FORECASTS.items():
        sub = add_command(
            f"predict-{name}",
            _run_forecast,
            f"train, store and evaluate the {name} model",
            "data",
            "target",
        )
        sub.set_defaults(job=job)
    add_command(
        "cluster",
        _cluster_drivers,
        "group the drivers into five types",
        "data",
        "target",
    )

    sub = add_command("query", _run_query, "run a ready-made query")
    sub.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    sub.add_argument("data", help=_PATH_HELP["data"])
    sub.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    return parser


def _land_pages(
    spark: SparkSession, source: str, target: str, json_series: int | None
) -> None:
    if json_series is None:
        landing.land_pages(landing.read_pages(spark, source), target)
    else:
        landing.land_pages(landing.read_documents(spark, source, json_series), target)


def _build_marts(spark: SparkSession, raw: str, target: str) -> DataFrame:
    marts.build_marts(spark, raw, target)
    return marts.mart_summary(spark, target)


def _run_refresh(
    spark: SparkSession, source: str, target: str, **options
) -> DataFrame | None:
    refresh.refresh(spark, source, target, **options)
    is_finished = refresh.refresh_state(spark, target) == refresh.FINISHED
    return refresh.refresh_summary(spark, target) if is_finished else None


def _build_master(spark: SparkSession, raw: str, target: str) -> DataFrame:
    return master.build_master(read_raw_lines(spark, raw), target)


def _entries(spark: SparkSession, data: str) -> Entries:
    if storage.exists(spark, table_path(data, "master")):
        return master.read_master(spark, data)
    return Entries.from_tables(**read_raw_tables(spark, data)._asdict())


def _make_view_command(
    write_view: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    return lambda spark, data, target, **selection: write_view(
        _entries(spark, data), target, **selection
    )


def _show_points_matrix(spark: SparkSession, data: str, **selection) -> None:
    pivot_points_matrix(_entries(spark, data), **selection).show(n=100, truncate=False)


def _audit_raw_tables(spark: SparkSession, data: str, target: str) -> DataFrame:
    return maintenance.audit_raw_tables(
        read_raw_tables(spark, data), table_path(target, "failing_rows")
    )


def _append_results(spark: SparkSession, data: str, target: str) -> None:
    existing_df, feed = read_tables(spark, data, "results", "result_feed")
    maintenance.append_results(existing_df, feed, table_path(target, "merged_results"))


def _upsert_results(spark: SparkSession, data: str, target: str) -> None:
    table = maintenance.ResultsUpsertTable(spark, target)
    table.seed(read_table(spark, data, "results"))
    table.upsert(read_table(spark, data, "result_feed"))


def _backfill_seasons(spark: SparkSession, data: str, source: str, target: str) -> None:
    table = maintenance.PartitionedResultsTable(spark, target)
    table.seed(read_table(spark, data, "results"))
    table.replace_fetched_seasons(landing.read_pages(spark, source))


def _run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    target: str,
    every: str | None,
    files_per_batch: int | None,
    data: str | None = None,
) -> DataFrame:
    table = _create_live_table(spark, name, target, data)
    schema = schemas.API_PAGES if name in _PAGE_TABLES else schemas.RESULT_FEED
    table.start(
        read_stream(spark, inbox, schema, files_per_batch), every
    ).awaitTermination()
    return table.read()


def _create_live_table(
    spark: SparkSession, name: str, target: str, data: str | None
) -> LiveTable:
    if name == "standings":
        return LiveStandings(spark, target, lambda: read_table(spark, data, "races"))
    if name == "driver-marts":
        table = LiveDriverMarts(spark, target, read_table(spark, data, "drivers"))
        table.seed(read_table(spark, data, "results"))
        return table
    return (_PAGE_TABLES | _FEED_TABLES)[name](spark, target)


def _run_forecast(spark: SparkSession, job: Callable, data: str, target: str) -> None:
    print(json.dumps(job(*read_tables(spark, data, "results", "races"), target).report))


def _cluster_drivers(spark: SparkSession, data: str, target: str) -> DataFrame:
    clustered_df = profiles.cluster_driver_profiles(
        read_table(spark, data, "results"), target
    )
    return sink_parquet(clustered_df, table_path(target, "profiles"))


def _run_query(
    spark: SparkSession, name: str, data: str, output: str | None
) -> DataFrame:
    result = QUERIES[name](spark, data)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)
