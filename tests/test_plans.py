"""Tests for physical plans when no table is small enough to broadcast, and for queries on empty input."""

import re

import pytest

from gridbook import schemas
from gridbook.jobs.master import join_master_table
from gridbook.models import dominance
from gridbook.operators import flatten
from gridbook.operators.csv_binding import split_lines
from gridbook.operators.quality import failing_rows
from gridbook.plans.catalog import QUERIES
from gridbook.sources.tables import read_raw_tables, read_table
from tests.building import make_csv_lines, make_race, result, write_tables

# These queries raise an error if a raw table has no source data.
QUERIES_REQUIRING_INPUT = {"full_refresh", "master_from_csv", "refresh"}

# These queries return one row per table or check, even on empty input.
FIXED_ROW_COUNTS = {
    "build_metric_marts": 7,
    "ingest_raw_tables": 4,
    "results_quality_audit": 10,
    "table_row_counts": 4,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, [])
    )


@pytest.mark.parametrize(
    "name",
    [
        "championship_lead_history",
        "dashboard_cube",
        "driver_form",
        "master_results",
        "payload_audit",
        "title_fight",
    ],
)
def test_no_cross_join_forced_broadcast_single_partition_or_python_udf(plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Pandas", plan(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    wins_plan = plan("driver_wins")
    assert (
        "EqualTo(position,1)" in wins_plan
        and "ReadSchema: struct<driver_id:string,position:int>" in wins_plan
    )


def test_analysis_joins_only_required_dimensions(plan):
    assert "constructors.parquet" not in plan("driver_career")
    assert "drivers.parquet" not in plan("team_summary")


@pytest.mark.parametrize(
    "name", ["best_circuits", "championship_lead_history", "title_fight"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_each_page_is_parsed_once(spark, sample_dir):
    results = flatten.flatten_results(read_table(spark, sample_dir, "api_pages"))
    parse_steps = [
        line for line in physical_plan(results).splitlines() if "from_json(" in line
    ]
    fallback_parse, initial_parse = parse_steps
    assert initial_parse.count("from_json(") == 1
    assert re.search(
        r"CASE WHEN isnull\(typed#\d+\.unread\) THEN typed#\d+\.parts ELSE",
        fallback_parse,
    )


@pytest.mark.parametrize("source", ["tables", "csv"])
def test_hot_constructor_key_triggers_skew_join(spark, setting, tmp_path, source):
    rows = [
        result(202400 + n % 50, n, f"d{n}", "hot" if n % 2 else f"t{n}")
        for n in range(8000)
    ]
    lines = make_csv_lines(
        0,
        "results",
        ",".join(rows[0]),
        *(",".join(map(str, row.values())) for row in rows),
    )
    lines += make_csv_lines(
        1, "races", "race_id", *(str(202400 + n) for n in range(50))
    )
    lines += make_csv_lines(2, "drivers", "driver_id", "d0") + make_csv_lines(
        3, "constructors", "constructor_id", "hot"
    )
    dimensions = {
        "drivers": [{"driver_id": "d0"}],
        "constructors": [{"constructor_id": "hot"}],
    }
    races = [make_race(202400 + n) for n in range(50)]
    data_dir = write_tables(
        tmp_path, results=rows, races=races, csv_lines=lines, **dimensions
    )

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    for size_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        setting(f"spark.sql.adaptive.{size_key}", "4k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if source == "csv":
        master = join_master_table(
            split_lines(read_table(spark, data_dir, "csv_lines"))
        )
    else:
        master = QUERIES["master_results"](spark, data_dir)
    assert len(master.collect()) == len(rows)
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[constructor_id", physical_plan(master)
    )


def test_large_races_table_is_sort_merge_joined_on_race_id(plan, tiny_tasks):
    assert re.search(
        r"SortMergeJoin \[race_id#\d+L\], \[race_id#\d+L\]", plan("master_results")
    )


def test_audit_scans_results_once(spark, sample_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert (
        physical_plan(failing_rows(read_raw_tables(spark, sample_dir))).count(
            "results.parquet"
        )
        == 1
    )


def test_dominance_iteration_does_not_shuffle_cached_finishes(plan, monkeypatch):
    plans = []

    def capture_step_plan(start, step, tolerance):
        plans.append(physical_plan(step(start)))
        return start

    monkeypatch.setattr(dominance, "fixed_point", capture_step_plan)
    plan("driver_dominance_scores")
    join_subplan = re.search(
        r"SortMergeJoin \[id#.*?InMemoryTableScan", plans[0], re.DOTALL
    )[0]
    assert "Exchange" not in join_subplan


@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_REQUIRING_INPUT))
def test_queries_handle_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
