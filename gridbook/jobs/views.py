"""Write the tables behind the driver, team and season views, as `<target>/<table>.parquet`.

Each job returns the view's main table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gridbook.jobs.concurrency import run_concurrently
from gridbook.operators import drivers, seasons, teams
from gridbook.operators.master import Entries
from gridbook.schemas import SEASON_KEYS
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.tables import sink_parquet, table_path


def write_driver_view(
    entries: Entries, target: str, driver: str | None = None
) -> DataFrame:
    """Write the driver list with career statistics and the four detail tables, for one driver or all."""
    analyses = {
        "driver_list": drivers.driver_overview,
        "driver_yearly": drivers.driver_yearly,
        "grid_vs_finish": drivers.grid_vs_finish,
        "finish_histogram": drivers.finish_histogram,
        "best_circuits": drivers.best_circuits,
    }
    columns = [
        "result_id",
        "driver",
        "year",
        "race_name",
        "grid",
        "position_order",
        "points",
    ]
    tables = _write_view(entries.only(driver=driver), columns, analyses, target)
    return tables["driver_list"].orderBy(desc("last_year"), "driver")


def write_team_view(
    entries: Entries, target: str, team: str | None = None
) -> DataFrame:
    """Write the team list, team summary and driver contributions, for one team or all."""
    analyses = {
        "team_list": teams.team_list,
        "team_summary": teams.team_summary,
        "team_contribution": teams.team_contribution,
    }
    columns = ["team", "driver", "year", "position_order", "points", "status"]
    return _write_view(entries.only(team=team), columns, analyses, target)[
        "team_summary"
    ].orderBy("team")


def write_season_view(
    entries: Entries, target: str, year: int | None = None, series_id: int | None = None
) -> DataFrame:
    """Write the season list with its leaders, the championship standings and title fights, for one season or all."""
    analyses = {
        "season_list": seasons.season_overview,
        "season_standings": seasons.season_standings,
        "title_fight": seasons.title_fight,
    }
    columns = [*SEASON_KEYS, "round", "driver", "position_order", "points"]
    tables = _write_view(
        entries.only(year=year, series_id=series_id), columns, analyses, target
    )
    return tables["season_list"].orderBy(desc("year"), "series_id")


def _write_view(
    entries: Entries,
    columns: Sequence[str],
    analyses: Mapping[str, Callable[[Entries], DataFrame]],
    target: str,
) -> dict[str, DataFrame]:
    spark = entries.rows.sparkSession
    with scratch_scope(spark):
        # Materialize the raw table join once for all analyses of the view. A stored master table is used as is.
        shared_entries = (
            Entries(materialize(entries.select(*columns)))
            if entries.pending
            else entries
        )
        return run_concurrently(
            spark,
            analyses,
            lambda name: sink_parquet(
                analyses[name](shared_entries), table_path(target, name)
            ),
        )
