"""Tests for the driver, team and season views: hand-calculated metrics, filter arguments and write jobs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from gridbook.functions.racing import RUNNING_STATUS
from gridbook.jobs import views
from gridbook.operators import drivers, seasons, teams
from gridbook.operators.master import Entries, master_results
from gridbook.plans.statements import load_statement
from gridbook.sources.tables import read_raw_tables, read_output_table, table_path
from tests.building import result
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_raw_tables(spark, small_dir)


@pytest.fixture(scope="module")
def entries(raw):
    return Entries.from_tables(**raw._asdict())


def test_master_drops_unknown_races_but_keeps_unknown_drivers_and_teams(raw):
    master_df = master_results(**raw._asdict())
    assert master_df.count() == 11
    expected = [
        ("Ada Alder", "Redline", 25.0),
        ("Unknown Driver", "Unknown Team", 18.0),
        ("Ben Birch", "Bluewing", 0.0),
    ]
    assert_same_rows(
        master_df.filter("race_id = 203003").select("driver", "team", "points"),
        expected,
    )


def test_master_casts_string_columns_to_numeric_and_date_types(raw):
    string_value = lit(["R", "3.0", "NaN"])[col("position") - 1]
    numeric_columns = ["grid", "position_order", "points"]
    results_df = raw.results.filter("race_id = 203001").withColumns(
        dict.fromkeys(numeric_columns, string_value)
    )
    races_df = raw.races.withColumn("date", lit("2030-05-01"))
    master_df = master_results(results_df, races_df, raw.drivers, raw.constructors)
    assert_same_rows(
        master_df.select(numeric_columns), [(None, None, 0.0)] * 2 + [(3, 3, 3.0)]
    )
    assert master_df.first().date == date(2030, 5, 1)


def test_driver_overview_groups_unknown_drivers_and_counts_top_three_dnfs_as_podiums(
    entries,
):
    expected = [
        ("Ada Alder", 2031, 3, 68.0, 2, 3),
        ("Ben Birch", 2031, 4, 55.5, 2, 4),
        ("Cy Cédre", 2030, 2, 9.0, 0, 2),
        ("Unknown Driver", 2030, 2, 25.5, 0, 2),
    ]
    assert_same_rows(drivers.driver_overview(entries), expected, ordered=True)


def test_best_circuits_groups_by_race_name(entries):
    best_circuits_df = drivers.best_circuits(entries, "Ben Birch", k=2).drop("driver")
    assert_same_rows(
        best_circuits_df, [("North GP", 43.0, 1.5, 1), ("South GP", 12.5, 1.0, 2)]
    )


@pytest.mark.parametrize(
    ("worst", "bins"),
    [(20, [(1, 2), (20, 21)]), (21, [(0, 2), (20, 22)]), (40, [(0, 5), (40, 45)])],
)
def test_histogram_increases_bin_width_only_when_needed(raw, table, worst, bins):
    results_df = table(
        "results", [result(203001, 1, "ada"), result(203002, worst, "ada")]
    )
    histogram_df = drivers.finish_histogram(
        Entries.from_tables(results_df, raw.races, raw.drivers)
    )
    assert_same_rows(histogram_df.select("bin_start", "bin_end"), bins)


def test_lapped_cars_count_as_finished_only_with_running_status_pattern(entries):
    expected = [
        ("Bluewing", 5, 56.0, 1, 3, 60.0),
        ("Redline", 5, 84.0, 3, 1, 20.0),
        ("Unknown Team", 1, 18.0, 0, 1, 100.0),
    ]
    assert_same_rows(teams.team_summary(entries), expected, ordered=True)
    assert (
        teams.team_summary(entries, "Bluewing", RUNNING_STATUS).first().dnf_count == 1
    )


def test_season_standings(entries):
    expected = [
        (1, "Ada Alder", 50.0, 2),
        (2, "Ben Birch", 30.5, 1),
        (3, "Unknown Driver", 25.5, 0),
        (4, "Cy Cédre", 9.0, 0),
    ]
    assert_same_rows(
        seasons.season_standings(entries, 2030).drop("series_id", "year"),
        expected,
        ordered=True,
    )


def test_pivot_points_matrix_has_one_column_per_driver(entries):
    matrix_df = seasons.pivot_points_matrix(entries, 2030)
    assert matrix_df.columns == [
        "round",
        "Ada Alder",
        "Ben Birch",
        "Cy Cédre",
        "Unknown Driver",
    ]
    assert_same_rows(
        matrix_df,
        [(1, 25, 18, 0, 0), (2, 0, 12.5, 9, 7.5), (3, 25, 0, 0, 18)],
        ordered=True,
    )
    subset_df = seasons.pivot_points_matrix(
        entries, 2030, drivers=["Cy Cédre", "Nobody"]
    )
    assert_same_rows(subset_df, [(1, 0, 0), (2, 9, 0), (3, 0, 0)], ordered=True)


def test_pivot_points_matrix_handles_special_characters_and_case_sensitive_names(
    raw, table
):
    names = ["J. `R`", "j. `r`"]
    drivers_df = table(
        "drivers",
        [{"driver_id": name, "forename": name, "surname": "X"} for name in names],
    )
    results_df = table(
        "results",
        [result(203001 + n, 1, name, points=1.0) for n, name in enumerate(names)],
    )
    matrix_df = seasons.pivot_points_matrix(
        Entries.from_tables(results_df, raw.races, drivers_df), 2030
    )
    assert matrix_df.columns == ["round", "J. `R` X", "j. `r` X"]
    assert_same_rows(matrix_df, [(1, 1, 0), (2, 0, 1)], ordered=True)


def test_title_fight_includes_rounds_no_contender_entered(entries):
    title_fight_df = seasons.title_fight(entries, 2030, k=1).select(
        "round", "driver", "total_points"
    )
    assert_same_rows(
        title_fight_df,
        [(1, "Ada Alder", 25.0), (2, "Ada Alder", 25.0), (3, "Ada Alder", 50.0)],
    )


def test_null_series_ids_are_treated_as_one_series(raw):
    races_df = raw.races.withColumn("series_id", lit(None).cast("bigint"))
    entries = Entries.from_tables(raw.results, races_df, raw.drivers)
    assert seasons.season_cumulative(entries).count() == 14
    leaders_df = seasons.season_overview(entries).select("year", "leader")
    assert_same_rows(leaders_df, [(2031, "Ben Birch"), (2030, "Ada Alder")])


@pytest.mark.parametrize(
    ("analysis", "column", "value"),
    [
        (drivers.driver_career, "driver", "Ben Birch"),
        (drivers.driver_career, "driver", "Unknown Driver"),
        (drivers.driver_career, "driver", "Nobody"),
        (drivers.driver_yearly, "driver", "Ben Birch"),
        (drivers.grid_vs_finish, "driver", "Cy Cédre"),
        (drivers.finish_histogram, "driver", "Ben Birch"),
        (teams.team_summary, "team", "Unknown Team"),
        (teams.team_contribution, "team", "Redline"),
        (seasons.points_matrix, "year", 2030),
        (seasons.season_cumulative, "year", 2031),
        (seasons.season_overview, "series_id", 0),
    ],
)
def test_filter_argument_matches_filtering_full_result(
    entries, analysis, column, value
):
    assert_same_rows(
        analysis(entries, **{column: value}),
        analysis(entries).filter(col(column) == value),
    )


@pytest.mark.parametrize(
    ("write", "tables"),
    [
        (
            views.write_driver_view,
            ["driver_yearly", "grid_vs_finish", "finish_histogram", "best_circuits"],
        ),
        (views.write_team_view, ["team_list", "team_summary", "team_contribution"]),
        (views.write_season_view, ["season_standings", "title_fight"]),
    ],
)
def test_view_jobs_write_detail_tables(spark, rough_dir, tmp_path, write, tables):
    write(
        Entries.from_tables(**read_raw_tables(spark, rough_dir)._asdict()),
        str(tmp_path),
    )
    for name in tables:
        assert_same_rows(
            read_output_table(spark, table_path(str(tmp_path), name)),
            run_sql(rough_dir, load_statement(name)),
        )
