"""Tests for tables that are updated in place."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from gridbook import schemas
from gridbook.functions.racing import race_series
from gridbook.jobs.maintenance import (
    ResultsUpsertTable,
    PartitionedResultsTable,
    append_results,
    audit_raw_tables,
)
from gridbook.plans.statements import load_statement
from gridbook.sources.csv_tables import sink_csv
from gridbook.sources.tables import read_raw_tables, sink_parquet
from gridbook.sources.versioned import VersionedTable
from tests.building import (
    make_result_element,
    make_message,
    make_page,
    make_race_element,
    read_rows,
    result,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(("snapshot_every", "split"), [(2, True), (50, False)])
def test_versioned_table_upserts_and_deletes_by_key(
    spark, table, tmp_path, snapshot_every, split
):
    def make_teams(names):
        return table(
            "constructors",
            [{"constructor_id": key, "name": name} for key, name in names.items()],
        )

    schema = schemas.select_fields(schemas.CONSTRUCTORS, "constructor_id", "name")
    period = F.ascii("constructor_id") if split else None
    target, expected = (
        VersionedTable(
            spark, str(tmp_path), schema, ["constructor_id"], period, snapshot_every
        ),
        {},
    )
    assert target.read().isEmpty()
    lookup_keys = make_teams({"a": None, "c": None}).select("constructor_id")
    commits = [
        ({"a": "1", "b": "1"}, ""),
        ({"b": None, "c": "2"}, "a"),
        ({"c": "3"}, "c"),
        ({}, "b"),
        ({"a": "5"}, ""),
    ]
    for upserts, deleted_keys in commits:
        target.commit(
            make_teams(upserts), replacing=make_teams(dict.fromkeys(deleted_keys))
        )
        expected = {
            key: name for key, name in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(target.read(), expected.items())
        assert_same_rows(
            target.lookup(lookup_keys),
            [row for row in expected.items() if row[0] in "ac"],
        )


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_commit_replaces_all_rows_for_a_key(
    spark, table, tmp_path, tiny_tasks, snapshot_every
):
    def make_results(entries):
        return table(
            "results",
            [
                {"race_id": key, "driver_id": driver}
                for key in entries
                for driver in entries[key]
            ],
        )

    schema, expected = (
        schemas.select_fields(schemas.RESULTS, "race_id", "driver_id"),
        {},
    )
    target = VersionedTable(
        spark,
        str(tmp_path),
        schema,
        ["race_id"],
        None,
        snapshot_every,
        members=["driver_id"],
    )
    lookup_keys = make_results({1: "a"}).select("race_id")
    commits = [
        ({1: "abc", 2: "ab", None: "aa"}, []),
        ({1: "cd", 3: "e"}, []),
        ({1: "e"}, [2]),
        ({1: "ab"}, [1]),
    ]
    for upserts, deleted_keys in commits:
        target.commit(
            make_results(upserts),
            replacing=make_results(dict.fromkeys(deleted_keys, "a")),
        )
        expected = {
            key: drivers for key, drivers in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(
            target.read(),
            [(key, driver) for key, drivers in expected.items() for driver in drivers],
        )
        assert_same_rows(
            target.lookup(lookup_keys), [(1, driver) for driver in expected[1]]
        )


def test_compaction_skips_unchanged_partitions_and_deletes_only_its_own_commits(
    spark, table, tmp_path
):
    def open_table():
        return VersionedTable(
            spark,
            str(tmp_path / "t"),
            schemas.RESULTS,
            ["race_id"],
            None,
            2,
            race_series(),
        )

    open_table().commit(
        table(
            "results", [result(1_2024_01, 1, "first"), result(900_2024_01, 1, "quiet")]
        )
    )
    target = open_table()
    for version in range(1, 7):
        target.commit(table("results", [result(1_2024_01, 1, f"v{version}")]))
    block_dirs = {
        str(path.relative_to(tmp_path / "t"))
        for path in tmp_path.glob("t/*/version=*/block=*")
    }
    retained_dirs = [
        *(f"changes/version={n}" for n in (0, 5, 6)),
        *(f"snapshots/version={n}" for n in (4, 6)),
    ]
    assert block_dirs == {
        "changes/version=0/block=7",
        *(f"{version_dir}/block=0" for version_dir in retained_dirs),
    }
    assert_same_rows(open_table().read().select("driver_id"), [("v6",), ("quiet",)])


def test_write_refuses_to_overwrite_its_input_or_non_spark_files(table, tmp_path):
    output_dir = tmp_path / "my results"
    stored = sink_parquet(table("results", [result(202401, 1, "ada")]), str(output_dir))
    with pytest.raises(ValueError, match="read from it"):
        append_results(stored, table("result_feed", []), str(output_dir))
    (output_dir / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="Spark did not write"):
        sink_csv(table("results", []), str(output_dir))
    assert stored.count() == 1


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    target = ResultsUpsertTable(spark, str(tmp_path / "results"))
    target.seed(table("results", [result(202401, 1, "ada"), result(202401, 2, "ben")]))
    rows = [result(202401, 1, "ben"), result(202401, 2, "ben"), result(202401, 3, "cy")]
    feed = table(
        "result_feed",
        [make_message(message_id, row) for message_id, row in enumerate(rows)],
    )

    with pytest.raises(Exception, match="disk full"):
        target.upsert(
            feed.withColumn("status", raise_error("disk full").cast("string"))
        )
    assert_same_rows(
        target.read().select("driver_id", "action"),
        [("ada", "unchanged"), ("ben", "unchanged")],
    )

    stale_feed = table(
        "result_feed", [make_message(9, result(202401, 1, "ada"), published=-5)]
    )
    for batch in (feed, feed, stale_feed):
        target.upsert(batch)
        expected = [("ben", "updated"), ("ben", "unchanged"), ("cy", "inserted")]
        assert_same_rows(target.read().select("driver_id", "action"), expected)


def test_upsert_prunes_other_year_partitions(spark, table, tmp_path):
    target = ResultsUpsertTable(spark, str(tmp_path / "results"))
    target.seed(table("results", [result(202301, 1, "ada"), result(202401, 1, "ada")]))
    (prior_year_file,) = tmp_path.glob("results/**/period=2023/*.parquet")
    content = prior_year_file.read_bytes()
    prior_year_file.write_bytes(b"unreadable")
    target.upsert(table("result_feed", [make_message(1, result(202401, 1, "ben"))]))
    prior_year_file.write_bytes(content)
    assert_same_rows(
        target.read().select("driver_id", "action"),
        [("ada", "unchanged"), ("ben", "updated")],
    )


def test_upsert_prunes_other_series_blocks_in_the_same_year(spark, table, tmp_path):
    target = ResultsUpsertTable(spark, str(tmp_path / "results"))
    target.seed(
        table(
            "results",
            [result(series * 1_000_000 + 202401, 1, "ada") for series in range(200)],
        )
    )
    other_block_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("results/**/block=[1-9]/*/*.parquet")
    }
    for file in other_block_files:
        file.write_bytes(b"unreadable")
    target.upsert(table("result_feed", [make_message(1, result(202401, 1, "ben"))]))
    for file, content in other_block_files.items():
        file.write_bytes(content)
    assert len(other_block_files) == 7
    assert_same_rows(
        target.read().groupBy("action").count(), [("unchanged", 199), ("updated", 1)]
    )


def test_upsert_actions_are_independent_of_batching(spark, table, rough_dir, tmp_path):
    target = ResultsUpsertTable(spark, str(tmp_path / "results"))
    feed = read_rows(rough_dir, "result_feed")
    target.seed(read_raw_tables(spark, rough_dir).results)
    for batch_index in range(3):
        target.upsert(table("result_feed", feed[batch_index::3]))
    assert_matches_sql(
        target.read(), rough_dir, load_statement("upsert_amended_results")
    )


def test_backfill_failure_during_commit_loses_no_rows(spark, table, tmp_path):
    target = PartitionedResultsTable(spark, str(tmp_path / "results"))
    target.seed(
        table(
            "results",
            [result(series * 1_000_000 + 202101, 1, "old") for series in range(16)],
        )
    )
    pages = table(
        "api_pages",
        [
            make_page(
                1,
                "results",
                [make_race_element(2021, 2, make_result_element(1, "new"))],
                2021,
            )
        ],
    )
    target.replace_fetched_seasons(pages)
    assert [
        len(list(tmp_path.glob(f"results/changes/version={n}/block=*"))) for n in (0, 1)
    ] == [8, 1]
    failed_commit_dir = tmp_path / "results/changes/version=1"
    for file in [failed_commit_dir / "_SUCCESS", *failed_commit_dir.rglob("part-*")]:
        file.unlink()

    reopened = PartitionedResultsTable(spark, str(tmp_path / "results"))
    assert_same_rows(reopened.read().groupBy("driver_id").count(), [("old", 16)])
    reopened.replace_fetched_seasons(pages)
    assert_same_rows(
        reopened.read().groupBy("driver_id").count(), [("old", 15), ("new", 1)]
    )


def test_backfill_replaces_whole_seasons_and_preserves_other_partitions(
    spark, table, tmp_path
):
    race_ids = [1_2020_01, 1_2021_01, 1_2021_02, 2_2021_01, 9_2021_01]
    results = table("results", [result(race_id, 1, "old") for race_id in race_ids])
    target = PartitionedResultsTable(
        spark, str(tmp_path / "results"), series_per_block=5
    )
    target.seed(results)
    untouched_files = [
        *tmp_path.glob("results/**/period=2020/part-*"),
        *tmp_path.glob("results/**/block=1/*/part-*"),
    ]
    pages = [
        make_page(1, "results", [], 2020),
        make_page(
            2,
            "results",
            [make_race_element(2021, 1, make_result_element(1, "new"))],
            2021,
        ),
    ]
    for batch in (pages, pages, pages[:1]):
        target.seed(results)
        target.replace_fetched_seasons(table("api_pages", batch))
        retained = [
            (race_id, "old", "stored") for race_id in (1_2020_01, 2_2021_01, 9_2021_01)
        ]
        assert_same_rows(
            target.read().select("race_id", "driver_id", "origin"),
            [*retained, (1_2021_01, "new", "fetched")],
        )
    assert len(untouched_files) == 2 and all(file.exists() for file in untouched_files)


def test_audit_writes_the_key_of_each_failing_row(spark, small_dir, tmp_path):
    assert (
        audit_raw_tables(read_raw_tables(spark, small_dir), str(tmp_path)).count() == 10
    )
    expected = [
        ("unknown_race", "0_2099_1_1"),
        ("unknown_driver", "0_2030_3_2"),
        ("unknown_constructor", "0_2030_3_2"),
        ("missing_points", "0_2030_3_3"),
        ("race_without_results", "203004"),
        ("driver_without_results", "eve"),
        ("constructor_without_results", "idl"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("check_name", "row_key"), expected
    )
