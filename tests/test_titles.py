"""Tests comparing estimated title probabilities with an exhaustive enumeration of season outcomes."""

import random
from collections import Counter
from itertools import product

import pytest

from gridbook.operators.titles import title_chances
from tests.building import make_race, result
from tests.comparing import as_rows, assert_same_rows


def test_title_chances_approximate_exact_probabilities_regardless_of_row_order_and_tiling(
    table,
):
    rng = random.Random(4)
    completed_races = [1_2024_01, 1_2024_02, 1_2024_04]
    scores = [
        (race_id, f"d{n}", rng.choice([0.0, 1.5, 4.0, 9.0, None]))
        for race_id in completed_races
        for n in range(12)
    ]
    scores += [
        (completed_races[0], tied_driver, 8.0)
        for tied_driver in ("twin a", "twin a", "twin b", "twin b")
    ] + [(completed_races[1], "guest", 0.0)]
    rows = [
        result(race_id, position, driver, points=points)
        for position, (race_id, driver, points) in enumerate(scores)
    ]
    rows += [
        result(1_2023_01, 1, "finished", points=1.0),
        result(1_2024_07, 1, None, points=50.0),
    ]
    races_df = table(
        "races",
        [
            make_race(1_2023_01),
            *(make_race(1_2024_00 + round_number) for round_number in range(1, 8)),
        ],
    )

    def sum_points_by_driver(race_ids):
        return {
            driver: sum(
                (p or 0.0) * race_ids.count(r) for r, d, p in scores if d == driver
            )
            for _, driver, _ in scores
        }

    exact_probs = Counter()
    for outcome in product(completed_races, repeat=3):
        final_points = sum_points_by_driver([*completed_races, *outcome])
        champions = [
            driver
            for driver in final_points
            if final_points[driver] == max(final_points.values())
        ]
        exact_probs.update(dict.fromkeys(champions, 1 / 27 / len(champions)))

    estimates = as_rows(title_chances(table("results", rows), races_df))
    assert_same_rows(
        [row[:5] for row in estimates],
        [
            (1, 2024, *driver_total, 3)
            for driver_total in sum_points_by_driver(completed_races).items()
        ],
    )
    assert (
        sum(row[5] for row in estimates) == pytest.approx(1)
        and exact_probs["twin a"] > 0
    )
    assert all(
        abs(prob - exact_probs[driver]) <= (0.02 if exact_probs[driver] else 0)
        for _, _, driver, *_, prob in estimates
    )
    assert_same_rows(
        title_chances(table("results", rows[::-1]), races_df, cards_per_tile=4),
        estimates,
    )
