import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridbook.llm.embedding_dedup import embedding_components
from gridbook.llm.quantisation import HammingIndex, learn_rotation
from gridbook.sources.tables import create_local_table
from tests.comparing import as_rows, assert_same_rows
from tests.llm.corpora import find_component_ids


def make_vectors_df(spark, rows):
    df = create_local_table(
        spark, "vec_id bigint, embedding array<double>", rows
    ).coalesce(2)
    return df.withColumns(
        {name: lit(name) for name in ("node", "copies", "kept", "n_links")}
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosine(rng, matrix, cosine):
    """Rotate each unit vector in a random direction so its cosine similarity to the original is `cosine`."""
    direction = rng.standard_normal(matrix.shape)
    direction = l2_normalize(
        direction - matrix * (direction * matrix).sum(axis=1, keepdims=True)
    )
    return cosine * matrix + np.sqrt(1 - cosine**2) * direction


def brute_force(ids, matrix):
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = find_component_ids(ids, np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(degree), min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(1), component_ids)
    ]


@pytest.mark.parametrize(("dimensions", "drift"), [(64, 0.0), (96, 0.7), (12, 0.0)])
def test_high_recall_at_threshold_without_false_positives(spark, dimensions, drift):
    rng = np.random.default_rng(dimensions)
    originals = l2_normalize(rng.standard_normal((1200, dimensions)) + drift)
    matrix = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:800], 0.9501),
            rotate_to_cosine(rng, originals[800:], 0.9499),
        ]
    )
    ids = list(range(len(matrix)))
    actual_degrees = np.array(
        sorted(
            as_rows(
                embedding_components(make_vectors_df(spark, list(zip(ids, matrix))))
            )
        )
    )[:, 1]
    expected_degrees = np.array(brute_force(ids, matrix))[:, 1]
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.95 * expected_degrees.sum()


def test_tiling_skewed_bucket_does_not_drop_or_duplicate_edges(spark):
    rng = np.random.default_rng(1)
    cluster = rotate_to_cosine(rng, l2_normalize(np.ones((150, 64))), 0.995)
    matrix = np.vstack(
        [cluster, cluster[:3], cluster[:3] * 2, rng.standard_normal((100, 64))]
    )
    ids = rng.permutation(len(matrix)).tolist()
    actual_df = embedding_components(
        make_vectors_df(spark, list(zip(ids, matrix))), tile_rows=16
    )
    assert_same_rows(actual_df, brute_force(ids, matrix))


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    invalid = list(enumerate(invalid_vectors * 2))
    connected = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, -0.0]),
        (None, [1.0, 0.01]),
    ]
    isolated = [(30, [1.0, 0.0, 0.0]), (31, [-1.0, 0.0]), (32, [0.5] * 5000)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in invalid + isolated] + [
        (vec_id, 4, 20, vec_id == 20) for vec_id, _ in connected
    ]
    assert_same_rows(
        embedding_components(make_vectors_df(spark, invalid + connected + isolated)),
        expected,
    )


def test_empty_input(spark):
    assert embedding_components(make_vectors_df(spark, [])).count() == 0


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    sample = l2_normalize(
        rng.standard_normal((2000, 64)) * np.linspace(0.2, 2, 64) + 0.2
    )
    centred = sample - sample.mean(axis=0)
    initial, learned = (
        learn_rotation(centred, np.random.default_rng(3), iterations)
        for iterations in (0, 20)
    )
    assert np.allclose(learned.T @ learned, np.eye(64))
    assert np.abs(centred @ learned).sum() > 1.01 * np.abs(centred @ initial).sum()
    _, sketches = HammingIndex.fit(sample, len(sample), 0.95, 0.99).encode(sample)
    assert (
        np.abs(np.unpackbits(sketches.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.06
    )
