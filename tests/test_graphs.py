"""Check connected components, teammate networks and identity resolution against brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest

from gridbook.operators.components import connected_components
from gridbook.operators.identities import resolve_driver_identities
from gridbook.operators.networks import teammate_networks
from gridbook.plans import insights
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from tests.building import read_rows, result
from tests.comparing import assert_same_rows


def find_component_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def expected_networks(results):
    lineups = defaultdict(set)
    teammates = {
        row["driver_id"]: set() for row in results if row["driver_id"] is not None
    }
    for row in results:
        if row["driver_id"] is not None and row["constructor_id"] is not None:
            lineups[row["race_id"], row["constructor_id"]].add(row["driver_id"])
    for lineup in lineups.values():
        for driver in lineup:
            teammates[driver] |= lineup - {driver}
    network_ids = find_component_ids(
        teammates,
        ((driver, teammate) for driver in teammates for teammate in teammates[driver]),
    )
    sizes = Counter(network_ids.values())
    return [
        (
            driver,
            len(teammates[driver]),
            network_ids[driver],
            sizes[network_ids[driver]],
        )
        for driver in teammates
    ]


def within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def expected_identities(drivers, results):
    normalized_drivers = [
        (
            row["driver_id"],
            row["date_of_birth"],
            (row["forename"] + row["surname"]).lower().replace(" ", ""),
        )
        for row in drivers
        if None not in (row["forename"], row["surname"], row["date_of_birth"])
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(normalized_drivers, 2)
        if a[1] == b[1] and within_one_edit(a[2], b[2])
    ]
    canonical_ids = find_component_ids([row["driver_id"] for row in drivers], edges)
    sizes = Counter(canonical_ids.values())
    points = defaultdict(float)
    for row in results:
        points[canonical_ids.get(row["driver_id"])] += row["points"] or 0
    return [
        (driver, canonical_id, sizes[canonical_id], points[canonical_id])
        for driver, canonical_id in canonical_ids.items()
    ]


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark, setting):
    setting(MAX_GROUP_ROWS_KEY, 40)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(1)
    edges = list(pairwise(f"chain{n:03}" for n in range(400))) + [
        ("hub", f"spoke{n}") for n in range(200)
    ]
    edges += [
        (f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(200)
    ] + [("alone", "alone")]
    rng.shuffle(edges)
    expected = find_component_ids({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "x string, y string")),
        expected.items(),
    )


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_networks_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        insights.teammate_networks(spark, data_dir),
        expected_networks(read_rows(data_dir, "results")),
    )


def test_teammate_counts_are_exact_for_large_lineups(rough_dir, table):
    results = read_rows(rough_dir, "results")
    assert_same_rows(
        teammate_networks(table("results", results), crowded_from=4),
        expected_networks(results),
    )


def test_handles_lineup_too_large_for_pairwise_join(table):
    lineup_results = [result(202401, n, f"d{n}") for n in range(60_000)]
    networks_df = teammate_networks(
        table(
            "results",
            [*lineup_results, result(202402, 1, "d7"), result(202402, 2, "guest")],
        )
    )
    counts_df = networks_df.groupBy("teammates", "network_id", "network_size").count()
    assert_same_rows(
        counts_df,
        [
            (59_999, "d0", 60_001, 59_999),
            (60_000, "d0", 60_001, 1),
            (1, "d0", 60_001, 1),
        ],
    )


def test_handles_thousands_of_drivers_in_large_overlapping_lineups(table):
    rng = random.Random(3)
    results = [
        result(202400 + n, k, f"d{k}")
        for n in range(12)
        for k in rng.sample(range(2000), 500)
    ]
    results += [result(202450, k, f"d{k}", f"team{k // 3}") for k in range(2100)]
    assert_same_rows(
        teammate_networks(table("results", results)), expected_networks(results)
    )


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_identities_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = expected_identities(
        read_rows(data_dir, "drivers"), read_rows(data_dir, "results")
    )
    assert_same_rows(insights.resolve_driver_identities(spark, data_dir), expected)


def test_matches_names_within_one_edit_for_same_birth_date(table):
    rng = random.Random(2)
    names = ["", "z", "long" * 200, "long" * 100 + "x" + "long" * 100]
    for _ in range(150):
        names.append("".join(rng.choices("abcdE 𐐜", k=rng.randint(3, 14))))
        for _ in range(rng.randint(0, 2)):
            edit_index = rng.randint(0, len(names[-1]))
            names.append(
                names[-1][:edit_index]
                + rng.choice(["", "x", "𐐯", "xy"])
                + names[-1][edit_index + rng.randint(0, 2) :]
            )
    drivers = [
        {
            "driver_id": f"d{n}",
            "forename": name[:2],
            "surname": name[2:],
            "date_of_birth": date(1900, 1, 1),
        }
        for n, name in enumerate(names)
    ]
    resolved_df = resolve_driver_identities(
        table("drivers", drivers), table("results", [])
    )
    assert_same_rows(resolved_df, expected_identities(drivers, []))
