"""Tests that compare the marts for the small championship dataset with hand-calculated values."""

import math

import pytest

from gridbook.operators import marts
from gridbook.sources.tables import read_raw_tables
from tests.building import make_race, result
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_raw_tables(spark, small_dir)


def assert_mart(mart, expected):
    assert_same_rows(
        mart.drop("forename", "surname", "name", "series_id"), expected, ordered=True
    )


def test_driver_standings_include_all_seasons_and_unknown_races(raw):
    expected = [("ada", 68.0, 3), ("ben", 55.5, 4), ("cy", 34.0, 3), ("dee", 7.5, 1)]
    assert_mart(marts.driver_standings(raw.results, raw.drivers), expected)


def test_constructor_standings_exclude_unknown_teams_and_teams_without_results(raw):
    assert_mart(
        marts.constructor_standings(raw.results, raw.constructors),
        [("red", 109.0), ("blu", 56.0)],
    )


def test_driver_wins_exclude_winless_drivers(raw):
    assert_mart(
        marts.driver_wins(raw.results, raw.drivers), [("ada", 2), ("ben", 2), ("cy", 1)]
    )


def test_consistency_uses_stddev_and_sorts_single_entry_drivers_first(raw):
    expected = [
        ("dee", 3.0, None),
        ("ada", 4 / 3, math.sqrt(1 / 3)),
        ("ben", 1.75, math.sqrt(11 / 12)),
        ("cy", 2.0, 1.0),
    ]
    assert_mart(marts.driver_consistency(raw.results, raw.drivers), expected)


def test_consistency_is_exact_for_large_positions(raw, table):
    results = table(
        "results", [result(203001, 2_000_000_000 + n, "ada") for n in range(3)]
    )
    assert (
        marts.driver_consistency(results, raw.drivers).first().position_variance == 1.0
    )


def test_string_positions_count_only_if_numeric(raw):
    results = raw.results.withColumn("position", raw.results.position_text).filter(
        "driver_id = 'cy'"
    )
    assert_mart(marts.driver_wins(results, raw.drivers), [("cy", 1)])
    assert_mart(
        marts.driver_consistency(results, raw.drivers), [("cy", 1.5, math.sqrt(0.5))]
    )


def test_reliability_uses_position_text(raw):
    assert_mart(
        marts.constructor_reliability(raw.results, raw.constructors),
        [("red", 500 / 6), ("blu", 80.0)],
    )


def test_efficiency_denominator_includes_entries_without_points(raw):
    expected = [("ada", 68 / 3), ("ben", 13.875), ("cy", 34 / 3), ("dee", 7.5)]
    assert_mart(marts.points_efficiency(raw.results, raw.drivers), expected)


def test_progression_orders_by_round_across_seasons(raw):
    progression = marts.driver_points_progression(raw.results, raw.races, raw.drivers)
    assert progression.count() == 10
    ada = progression.filter("driver_id = 'ada'").select("round", "cumulative_points")
    assert_same_rows(ada, [(1, 25.0), (1, 43.0), (3, 68.0)])


def test_progression_by_season_resets_each_season(raw):
    ada = marts.points_progression_by_season(
        raw.results, raw.races, raw.drivers
    ).filter("driver_id = 'ada'")
    assert_same_rows(
        ada.select("year", "cumulative_points"),
        [(2030, 25.0), (2030, 50.0), (2031, 18.0)],
    )


def test_standings_by_season_exclude_unknown_races(raw):
    expected_2030 = [
        (2030, "ada", 50.0, 2),
        (2030, "ben", 30.5, 3),
        (2030, "cy", 9.0, 2),
        (2030, "dee", 7.5, 1),
    ]
    expected_2031 = [(2031, "ben", 25.0, 1), (2031, "ada", 18.0, 1)]
    assert_mart(
        marts.driver_standings_by_season(raw.results, raw.races, raw.drivers),
        expected_2030 + expected_2031,
    )
    expected_teams = [
        (2030, "red", 59.0),
        (2030, "blu", 38.0),
        (2031, "red", 25.0),
        (2031, "blu", 18.0),
    ]
    assert_mart(
        marts.constructor_standings_by_season(raw.results, raw.races, raw.constructors),
        expected_teams,
    )


def test_totals_are_null_until_first_non_null_points(raw, table):
    rows = [
        result(203001, 1, "ada"),
        result(203001, 2, "ben"),
        result(203002, 1, "ben", points=0.0),
    ]
    results = table("results", rows)
    races = table("races", [make_race(203001), make_race(203002)])
    assert_mart(
        marts.driver_standings(results, raw.drivers),
        [("ben", 0.0, 2), ("ada", None, 1)],
    )
    progression = marts.driver_points_progression(results, races, raw.drivers).select(
        "driver_id", "cumulative_points"
    )
    assert_same_rows(progression, [("ada", None), ("ben", None), ("ben", 0.0)])
