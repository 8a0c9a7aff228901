"""Tests that every query expressible in SQL matches its reference SQL on both clean and dirty data."""

import pytest

from gridbook.operators.careers import teammate_head_to_head
from gridbook.plans.catalog import QUERIES
from gridbook.plans.statements import load_statement, list_statement_names
from gridbook.sources.tables import read_tables
from tests.comparing import assert_matches_sql

SIZE_DEPENDENT_QUERIES = [
    "driver_form",
    "driver_points_progression",
    "driver_team_stints",
    "finish_histogram",
    "master_from_csv",
    "master_results",
    "payload_field_drift",
    "points_progression_by_season",
    "retirement_causes",
    "season_standings",
    "standings_with_countback",
    "team_contribution",
    "teammate_head_to_head",
    "title_fight",
]


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, load_statement(name))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(spark, rough_dir, tiny_tasks, name):
    assert_matches_sql(QUERIES[name](spark, rough_dir), rough_dir, load_statement(name))


def test_tiled_teammate_head_to_head_matches_reference_sql(spark, rough_dir):
    head_to_head_df = teammate_head_to_head(
        *read_tables(spark, rough_dir, "results", "races"), cars_per_tile=3
    )
    assert_matches_sql(
        head_to_head_df, rough_dir, load_statement("teammate_head_to_head")
    )
