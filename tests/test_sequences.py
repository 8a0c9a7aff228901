"""Tests comparing sliced window operations with standard window functions."""

import random

import pytest
from pyspark.sql.functions import avg, desc, lag

from gridbook.operators.sequences import SlicedSequences, build_sequences
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from tests.building import result
from tests.comparing import as_rows, assert_same_rows


@pytest.fixture
def rows(table):
    rng = random.Random(3)
    drivers = ["hot"] * 5 + [None] * 2 + ["a", "b", "c"]
    points = [None] * 6 + [1.0, -2.5]
    result_rows = [
        result(202401, n, rng.choice(drivers), points=rng.choice(points))
        for n in range(200)
    ]
    return table("results", result_rows).select("driver_id", "position", "points")


def apply_all_steps(sequences):
    def build_window_columns(window):
        return {
            "before": lag("position", 3).over(window),
            "mean": avg("points").over(window.rowsBetween(-2, 3)),
        }

    with_totals = (
        sequences.numbered("line").running_sum(so_far="points").total(overall="points")
    )
    return (
        with_totals.nearby(3, build_window_columns).carry_forward(latest="points").rows
    )


@pytest.mark.parametrize("limit", [1, 7, 60])
def test_slicing_preserves_results_and_respects_row_limit(rows, setting, limit):
    unsliced = build_sequences(rows, ["driver_id"], [desc("position")])
    assert not isinstance(unsliced, SlicedSequences)
    expected = as_rows(apply_all_steps(unsliced))

    setting(MAX_GROUP_ROWS_KEY, limit)
    sliced = build_sequences(rows, ["driver_id"], [desc("position")])
    assert isinstance(sliced, SlicedSequences)
    assert (
        max(size for _, size in sliced.frame.groupBy("_slice").count().collect())
        == limit
    )
    assert_same_rows(apply_all_steps(sliced), expected)


def test_large_input_with_small_groups_is_not_sliced_or_materialized(rows, tiny_tasks):
    sequences = build_sequences(rows, ["position"], ["points"])
    assert (
        not isinstance(sequences, SlicedSequences)
        and sequences.rows.inputFiles() == rows.inputFiles()
    )


def test_only_large_groups_are_sliced(rows, setting):
    setting(MAX_GROUP_ROWS_KEY, 60)
    assert_same_rows(
        build_sequences(rows, ["driver_id"], ["position"])
        .frame.select("driver_id")
        .distinct(),
        [("hot",)],
    )
