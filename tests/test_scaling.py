"""Tests for shuffle behavior and result correctness of the large-input query plans."""

import pytest
from pyspark.sql import DataFrameWriter

from gridbook.functions.racing import season_key
from gridbook.jobs import ingest
from gridbook.jobs.maintenance import PartitionedResultsTable
from gridbook.models import dominance, effects, elo
from gridbook.operators import drivers
from gridbook.operators.lookups import join_lookup_tables
from gridbook.operators.master import Entries
from gridbook.operators.payloads import drop_superseded_pages
from gridbook.plans.catalog import QUERIES
from gridbook.plans.statements import load_statement
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from gridbook.sources.tables import read_table
from tests.building import (
    make_result_element,
    make_page,
    make_race,
    make_race_element,
    result,
)
from tests.comparing import as_rows, assert_matches_sql, assert_same_rows


def find_exchange_nodes(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return find_exchange_nodes(node.executedPlan())
    if name.endswith("QueryStage"):
        return find_exchange_nodes(node.plan())
    child_exchanges = [
        exchange
        for i in range(node.children().size())
        for exchange in find_exchange_nodes(node.children().apply(i))
    ]
    return [node, *child_exchanges] if name == "Exchange" else child_exchanges


def find_shuffles(df, *columns):
    """Return the shuffle exchanges in the physical plan of `df` whose schema contains all of `columns`."""
    exchanges = find_exchange_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node for node in exchanges if set(columns) <= set(node.schema().fieldNames())
    ]


def count_shuffled_rows(df, column):
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_shuffles(df, column)
    )


def is_partitioned_by_season(df, column):
    (shuffle,) = find_shuffles(df, "race_id", column)
    return "div 100" in shuffle.outputPartitioning().toString()


@pytest.fixture(autouse=True)
def large_inputs(setting):
    setting(MAX_GROUP_ROWS_KEY, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.fixture
def checked(spark, league_dir, rough_dir):
    """Validate a query against its reference SQL on the dirty and league datasets, and return the league result."""

    def run_query(name):
        for data_dir in (rough_dir, league_dir):
            df = QUERIES[name](spark, data_dir)
            assert_matches_sql(df, data_dir, load_statement(name))
        return df.select("*")

    return run_query


@pytest.fixture
def compared(spark, league_dir, setting, written):
    """Compare a query's small- and large-input results on league data, and return the DataFrames the second run wrote."""

    def run_query(name):
        setting(MAX_GROUP_ROWS_KEY, 500_000)
        expected = as_rows(QUERIES[name](spark, league_dir))
        setting(MAX_GROUP_ROWS_KEY, 100)
        written.clear()
        assert_same_rows(QUERIES[name](spark, league_dir), expected)
        return written

    return run_query


def test_master_results_shuffles_results_once(checked):
    assert len(find_shuffles(checked("master_results"), "status")) == 1


@pytest.mark.parametrize("max_keys", [2, 256])
def test_lookup_matches_left_join_with_null_and_duplicate_keys(table, max_keys):
    result_keys = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (1, "unknown"),
        (2, "a"),
        (2, "a"),
        (None, "b"),
        (3, None),
    ]
    results_df = table(
        "results",
        [
            result(202401, n, driver, grid=grid)
            for n, (grid, driver) in enumerate(result_keys)
        ],
    )
    lookup_rows = [("a", "One"), ("a", "Two"), ("b", None), (None, "Nobody")]
    lookup_df = table(
        "drivers", [{"driver_id": key, "surname": name} for key, name in lookup_rows]
    ).drop("number")
    expected_df = results_df.join(lookup_df, "driver_id", "left")
    assert_same_rows(
        join_lookup_tables(
            results_df, ["grid"], {"driver_id": lookup_df}, max_keys
        ).select(expected_df.columns),
        expected_df,
    )


def test_dominance_iteration_does_not_shuffle_race_results(
    spark, league_dir, monkeypatch
):
    shuffle_counts = []

    def run_single_iteration(start, step, tolerance, **kwargs):
        shuffle_counts.extend(
            len(find_shuffles(step(start), column)) for column in ("race_id", "slots")
        )
        return materialize(start)

    monkeypatch.setattr(dominance, "fixed_point", run_single_iteration)
    QUERIES["driver_dominance_scores"](spark, league_dir)
    assert shuffle_counts == [0, 0]


def test_grid_vs_finish_shuffles_results_once(checked):
    assert len(find_shuffles(checked("grid_vs_finish"), "grid")) == 1


@pytest.mark.parametrize("name", ["grid_vs_finish", "master_results"])
def test_races_are_shuffled_once_and_not_materialized(checked, written, name):
    assert len(find_shuffles(checked(name), "race_name")) == 1
    assert not [df for df in written if "race_id" in df.columns]


@pytest.mark.parametrize(("max_keys", "max_rows"), [(2, 100), (256, 3), (256, 100)])
def test_lookup_with_group_column_in_join_key_matches_left_join(
    table, setting, max_keys, max_rows
):
    setting(MAX_GROUP_ROWS_KEY, max_rows)
    result_keys = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (1, "unknown"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (3, "a"),
    ]
    results_df = table(
        "results",
        [
            result(202401, n, driver, number=number)
            for n, (number, driver) in enumerate(result_keys)
        ],
    )
    lookup_keys = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (2, None),
        (None, "b"),
        (4, "a"),
    ]
    lookup_rows = [
        {"number": number, "driver_id": key, "surname": str(n)}
        for n, (number, key) in enumerate(lookup_keys)
    ]
    lookup_df = table("drivers", lookup_rows)
    expected_df = results_df.join(lookup_df, ["driver_id", "number"], "left")
    assert_same_rows(
        join_lookup_tables(
            results_df, ["number"], {"driver_id": lookup_df}, max_keys
        ).select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize(("max_keys", "max_rows"), [(2, 100), (256, 3), (256, 100)])
def test_lookup_with_group_derived_from_join_key_matches_left_join(
    table, setting, max_keys, max_rows
):
    setting(MAX_GROUP_ROWS_KEY, max_rows)
    results_df = table(
        "results",
        [{"race_id": key} for key in (101, 102, 103, 201, 201, 201, 202, 301, None)],
    )
    lookup_keys = (101, 101, 102, 201, 401, None)
    races_df = table(
        "races", [{"race_id": key, "name": str(n)} for n, key in enumerate(lookup_keys)]
    )
    with_season_df = results_df.withColumn("season", season_key())
    expected_df = with_season_df.join(races_df, "race_id", "left")
    actual_df = join_lookup_tables(
        with_season_df,
        ["season"],
        {"race_id": races_df},
        max_keys,
        {"race_id": [season_key()]},
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_upsert_shuffles_only_candidate_stored_rows(checked, written):
    assert count_shuffled_rows(checked("upsert_amended_results"), "status") == 32
    seed_df, _ = written[-2:]
    assert not find_shuffles(seed_df, "status")


def test_retirement_features_join_entries_in_one_shuffle(compared):
    (features_df,) = (
        df
        for df in compared("predict_retirement")
        if "driver_id_retirements" in df.columns
    )
    assert len(find_shuffles(features_df, "result_id")) == 1


def test_effects_iteration_does_not_shuffle_driver_constructor_pairs(
    spark, league_dir, monkeypatch
):
    shuffle_counts = []

    def run_single_iteration(start, step, tolerance, **kwargs):
        shuffle_counts.append(
            len(find_shuffles(step(start), "driver_id", "constructor_id"))
        )
        return start

    monkeypatch.setattr(effects, "fixed_point", run_single_iteration)
    QUERIES["driver_and_car_effects"](spark, league_dir)
    assert shuffle_counts == [0]


def test_caching_and_skew_handling_preserve_effects(table, setting):
    entries = [
        (race_id, position, (race_id + position) % 7)
        for race_id in range(202401, 202404)
        for position in range(6)
    ]
    results_df = table(
        "results",
        [
            result(race_id, position, f"d{n}", "hot" if n > 1 else f"t{n}")
            for race_id, position, n in entries
        ],
    )
    setting(MAX_GROUP_ROWS_KEY, 500_000)
    expected = as_rows(effects.driver_and_car_effects(results_df))
    setting(MAX_GROUP_ROWS_KEY, 3)
    assert_same_rows(effects.driver_and_car_effects(results_df), expected)


def test_read_after_backfill_shuffles_only_replaced_season(
    spark, table, league_dir, tmp_path
):
    results_table = PartitionedResultsTable(spark, str(tmp_path / "results"))
    results_table.seed(read_table(spark, league_dir, "results"))
    fetched_page = make_page(
        1, "results", [make_race_element(2021, 1, make_result_element(1, "new"))], 2021
    )
    results_table.replace_fetched_seasons(table("api_pages", [fetched_page]))
    assert_same_rows(
        results_table.read().groupBy("origin").count(),
        [("stored", 352), ("fetched", 1)],
    )
    assert count_shuffled_rows(results_table.read(), "status") == 32


def test_backfill_tracks_replacements_by_season_not_by_row(
    spark, table, league_dir, tmp_path
):
    results_table = PartitionedResultsTable(spark, str(tmp_path / "results"))
    results_table.seed(read_table(spark, league_dir, "results"))
    fetched_page = make_page(
        1,
        "results",
        [
            make_race_element(
                2021, 1, make_result_element(1, "new"), make_result_element(2, "newer")
            )
        ],
        2021,
    )
    results_table.replace_fetched_seasons(table("api_pages", [fetched_page]))
    assert spark.read.parquet(str(tmp_path / "results/changes/version=1")).count() == 2
    assert count_shuffled_rows(results_table.read(), "season") == 32 + 1


def test_season_progression_joins_once_and_shares_shuffle_with_name_lookup(checked):
    assert len(find_shuffles(checked("points_progression_by_season"), "result_id")) == 2


def test_page_deduplication_shuffles_only_refetched_pages(table):
    pages_df = table(
        "api_pages", [make_page(n, "results", [], page_no=n % 20) for n in range(21)]
    )
    latest_df = drop_superseded_pages(pages_df)
    assert_same_rows(latest_df.select("page_id"), [(n,) for n in range(1, 21)])
    assert count_shuffled_rows(latest_df, "body") == 2


def test_ingestion_shuffles_only_results_with_duplicate_keys(
    table, tmp_path, monkeypatch
):
    captured = []

    def fake_sink_csv(df, path):
        captured.extend(
            [count_shuffled_rows(df, "valueWithExtremumOrdering"), df.collect()]
        )

    monkeypatch.setattr(ingest, "sink_csv", fake_sink_csv)
    first_page = make_page(
        1,
        "results",
        [
            make_race_element(
                2020, 1, *(make_result_element(n, f"d{n}") for n in range(1, 9))
            )
        ],
    )
    second_page = make_page(
        2,
        "results",
        [
            make_race_element(
                2020, 1, make_result_element(3, "late"), make_result_element(9, "d9")
            )
        ],
        page_no=1,
    )
    ingest.ingest_pages(
        table("api_pages", [second_page, first_page]), str(tmp_path / "target")
    )
    shuffled_row_count, rows = captured
    assert sorted((row.position, row.driver_id) for row in rows) == [
        (n, f"d{n}") for n in range(1, 10)
    ]
    assert 1 <= shuffled_row_count <= 2


def test_teammate_head_to_head_pairs_drivers_in_one_shuffle(checked):
    assert (
        len(
            find_shuffles(checked("teammate_head_to_head"), "race_id", "constructor_id")
        )
        == 1
    )


def test_podium_features_join_entries_in_one_shuffle(compared):
    (features_df,) = (
        df for df in compared("predict_podium") if "driver_id_podiums" in df.columns
    )
    assert len(find_shuffles(features_df, "result_id")) == 1


@pytest.mark.parametrize("name", ["best_circuits", "finish_histogram"])
def test_driver_view_detail_table_shuffles_once(spark, rough_dir, league_dir, name):
    for data_dir in (rough_dir, league_dir):
        details_df = getattr(drivers, name)(
            Entries(materialize(QUERIES["master_results"](spark, data_dir)))
        )
        assert_matches_sql(details_df, data_dir, load_statement(name))
    assert len(find_shuffles(details_df)) == 1


def test_circuit_form_shuffles_entries_once_to_materialize_and_once_to_fit(compared):
    visits_df, _, affinity_df, *_ = compared("predict_circuit_form")
    assert [len(find_shuffles(df, "driver_id")) for df in (visits_df, affinity_df)] == [
        1,
        1,
    ]


def test_countback_partition_count_scales_with_input_size(
    spark, league_dir, checked, written, monkeypatch
):
    checked("standings_with_countback")
    monkeypatch.setattr(
        "gridbook.sources.sizing.input_bytes", lambda df: 20 * 1024 * 1024
    )
    ranked_df = QUERIES["standings_with_countback"](spark, league_dir)
    for df in (written[-1], ranked_df):
        assert (
            find_shuffles(df, "driver_id")[0].outputPartitioning().numPartitions() == 20
        )


def test_elo_vectorizes_pairwise_comparisons_across_arrow_batches(
    spark, table, setting, written
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    drivers_by_race = {202401: "abca", 202402: "d", 202403: "ab"}
    rows = [
        result(race_id, position, driver)
        for race_id, driver_ids in drivers_by_race.items()
        for position, driver in enumerate(driver_ids)
    ]
    ratings_df = elo.driver_elo_ratings(
        table("results", rows),
        table("races", [make_race(race_id) for race_id in drivers_by_race]),
    )
    assert_same_rows(ratings_df, [("a", 2, 1532.0), ("b", 2, 1484.0), ("c", 1, 1484.0)])
    assert (
        "lambdafunction"
        not in written[-1]._jdf.queryExecution().executedPlan().toString()
    )


def test_season_totals_are_aggregated_within_season_partitions(spark, league_dir):
    assert is_partitioned_by_season(
        QUERIES["approx_season_points_quantiles"](spark, league_dir), "points"
    )


def test_progression_mart_skew_check_scans_only_results(
    spark, league_dir, checked, monkeypatch
):
    checked("driver_points_progression")
    scanned_files = []
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "isEmpty",
        lambda df: scanned_files.extend(df.inputFiles()) or True,
    )
    QUERIES["driver_points_progression"](spark, league_dir)
    assert [file.rpartition("/")[2] for file in scanned_files] == ["results.parquet"]


def test_progression_mart_joins_races_within_season_partitions(spark, league_dir):
    _, races_join_shuffle = find_shuffles(
        QUERIES["driver_points_progression"](spark, league_dir), "result_id"
    )
    assert "div 100" in races_join_shuffle.outputPartitioning().toString()


def test_team_stints_skew_check_scans_only_results(
    spark, league_dir, checked, monkeypatch
):
    checked("driver_team_stints")
    scanned_files = []
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "isEmpty",
        lambda df: scanned_files.extend(df.inputFiles()) or True,
    )
    QUERIES["driver_team_stints"](spark, league_dir)
    assert [file.rpartition("/")[2] for file in scanned_files] == ["results.parquet"]


def test_amendment_impact_joins_unchanged_results_to_races_once(checked):
    impact_df = checked("amendment_impact")
    impact_df.collect()
    (shuffle,) = find_shuffles(impact_df, "race_id", "side")
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() == 384 + 1


def test_first_half_points_are_aggregated_within_season_partitions(
    spark, league_dir, written
):
    assert QUERIES["forecast_season_points"](spark, league_dir).count() == 48
    assert is_partitioned_by_season(written[0], "points")
