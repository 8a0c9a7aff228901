"""Tests that compare ratings with brute-force, pairwise reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from gridbook.models.elo import driver_elo_ratings
from gridbook.models.fixed_point import ConvergenceError, fixed_point
from gridbook.plans import learning
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from gridbook.sources.tables import read_tables
from tests.building import make_race, read_rows, result
from tests.comparing import as_rows, assert_same_rows


def best_positions(data_dir) -> dict[int, dict[str, int]]:
    positions_by_race = defaultdict(dict)
    for row in read_rows(data_dir, "results"):
        positions = positions_by_race[row["race_id"]]
        driver = row["driver_id"]
        position = row["position_order"]
        if driver is not None and position is not None:
            positions[driver] = min(position, positions.get(driver, position))
    return positions_by_race


def expected_elo(data_dir):
    positions_by_race = best_positions(data_dir)
    races_by_quarter = defaultdict(list)
    for row in read_rows(data_dir, "races"):
        if row["date"] and len(positions_by_race[row["race_id"]]) > 1:
            races_by_quarter[row["date"].year, (row["date"].month - 1) // 3].append(
                positions_by_race[row["race_id"]]
            )
    ratings, race_counts = {}, Counter()
    for quarter in sorted(races_by_quarter):
        prior_elo = defaultdict(lambda: 1500.0, ratings)
        for positions in races_by_quarter[quarter]:
            race_counts.update(positions.keys())
            for driver in positions:
                residuals = [
                    (np.sign(positions[rival] - positions[driver]) + 1) / 2
                    - 1 / (1 + 10 ** ((prior_elo[rival] - prior_elo[driver]) / 400))
                    for rival in positions
                    if rival != driver
                ]
                ratings[driver] = ratings.get(driver, 1500.0) + 32 * float(
                    np.mean(residuals)
                )
    return [(driver, race_counts[driver], rating) for driver, rating in ratings.items()]


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_elo_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        learning.driver_elo_ratings(spark, data_dir), expected_elo(data_dir)
    )


def test_elo_large_field_path_matches_brute_force(spark, rough_dir):
    ratings = driver_elo_ratings(
        *read_tables(spark, rough_dir, "results", "races"), large_field=2
    )
    assert_same_rows(ratings, expected_elo(rough_dir))


def test_elo_scales_to_fields_too_large_for_pairwise_comparison(table):
    race_ids = [202401, 202405]
    results = table(
        "results",
        [result(race_id, n, f"d{n}") for race_id in race_ids for n in range(50_000)],
    )
    ratings = driver_elo_ratings(
        results, table("races", [make_race(race_id) for race_id in race_ids])
    )
    rival_deltas = np.linspace(16, -16, 50_000)[1:]
    expected_max = 1516 + 32 * np.mean(1 - 1 / (1 + 10 ** ((rival_deltas - 16) / 400)))
    assert_same_rows(
        ratings.agg(avg("rating"), F.max("rating")), [(1500.0, float(expected_max))]
    )


@pytest.mark.parametrize(
    ("data", "group_rows"),
    [
        ("sample_dir", 500_000),
        ("rough_dir", 500_000),
        ("rough_dir", 5),
        ("league_dir", 100),
    ],
)
def test_dominance_matches_linear_system_solution(
    spark, request, setting, data, group_rows
):
    setting(MAX_GROUP_ROWS_KEY, group_rows)
    data_dir = request.getfixturevalue(data)
    races = best_positions(data_dir).values()
    index = {
        driver: n
        for n, driver in enumerate(
            sorted({driver for positions in races for driver in positions})
        )
    }
    loss_matrix = np.zeros((len(index), len(index)))
    for positions in races:
        for loser in positions:
            for winner in positions:
                loss_matrix[index[loser], index[winner]] += (
                    positions[winner] < positions[loser]
                )
    losses = loss_matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        losses > 0, loss_matrix / np.maximum(losses, 1), 1 / len(index)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T, np.full(len(index), 0.15)
    )

    drivers, actual_losses, scores = zip(
        *sorted(as_rows(learning.driver_dominance_scores(spark, data_dir)))
    )
    assert (
        list(drivers) == list(index) and list(actual_losses) == losses.ravel().tolist()
    )
    np.testing.assert_allclose(scores, expected_scores, rtol=0.001)


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_effects_match_ridge_regression_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    required_cols = ("driver_id", "constructor_id", "position_order")
    rows = [
        row
        for row in read_rows(data_dir, "results")
        if all(row[name] is not None for name in required_cols)
    ]
    positions_by_race = defaultdict(list)
    for row in rows:
        positions_by_race[row["race_id"]].append(row["position_order"])
    gains = [
        np.mean(positions_by_race[row["race_id"]]) - row["position_order"]
        for row in rows
    ]
    terms = sorted(
        {
            (kind, row[f"{kind}_id"])
            for row in rows
            for kind in ("driver", "constructor")
        }
    )
    design = np.array(
        [[row[f"{kind}_id"] == key for kind, key in terms] for row in rows], dtype=float
    )
    expected_effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(terms)), design.T @ gains
    )

    fitted = sorted(as_rows(learning.driver_and_car_effects(spark, data_dir)))
    assert [row[:3] for row in fitted] == [
        (*term, count) for term, count in zip(terms, design.sum(axis=0))
    ]
    np.testing.assert_allclose([row[3] for row in fitted], expected_effects, atol=0.02)


def test_fixed_point_raises_when_it_does_not_converge(spark):
    initial_df = spark.range(3).withColumn("value", lit(0.0))
    with pytest.raises(ConvergenceError):
        fixed_point(
            initial_df,
            lambda df: df.withColumn("value", col("value") + 1),
            tolerance=0.1,
            max_steps=3,
        )
