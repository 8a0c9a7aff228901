"""Near-duplicate vector detection: Hamming search over learned binary codes, verified by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    when,
    xxhash64,
)

from gridbook.llm import arrays
from gridbook.llm.arrays import Batches
from gridbook.llm.quantisation import SKETCH_BITS, HammingIndex
from gridbook.operators.components import connected_components, merge_roots
from gridbook.operators.relational import join_null_safe
from gridbook.sources.scratch import materialize

_BATCH_VALUES = 1 << 18
_PAIRS_PER_BATCH = 1 << 17

# A tile compares two slices (sides) of a bucket. This value marks a tile that compares a slice with itself.
_BOTH_SIDES = 0


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    max_training_rows: int = 4096,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked if the index returns them as a candidate pair and their double-precision cosine similarity
    is at least `threshold`. The index is sized to reach `recall` at the threshold, with higher recall for more similar
    pairs. Its rotations are trained on at most `max_training_rows` vectors, but every vector is indexed. Buckets larger
    than `tile_rows` are split into tiles without losing any pairs. `component_id` is the minimum id in the connected
    component, and the row with that id is marked as `kept`.

    Identical vectors are always linked, without pairwise comparison. Vectors that are null, empty or zero, or contain a
    null or non-finite value, are never linked, nor are vectors of different dimensions. Every row counts as a vector,
    even if its id is duplicated. Rows with a null id are never marked as `kept`. Empty input produces empty output.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
        )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_embedding = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    cleaned = vectors.select("vec_id", valid_embedding.alias("embedding"))
    by_embedding = cleaned.dropna(subset="embedding").groupBy("embedding")
    nodes = materialize(
        by_embedding.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        ).withColumn("node", monotonically_increasing_id())
    )

    index = _fit_index(nodes, threshold, recall, max_training_rows)
    matches = materialize(_find_neighbours(nodes, index, threshold, tile_rows))
    linked_nodes = materialize(
        matches.groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
        .join(connected_components(matches.select("node", "root").distinct()), "node")
        .join(nodes.select("node", "first_id"), "node")
    )
    labelled_nodes = join_null_safe(
        linked_nodes,
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("lowest_id")),
        ["component"],
    )
    with_components = join_null_safe(
        cleaned,
        nodes.join(labelled_nodes.drop("first_id"), "node", "left"),
        ["embedding"],
        "left",
    )
    component_id = coalesce("lowest_id", "first_id", "vec_id")
    return with_components.select(
        "vec_id",
        (coalesce("copies", lit(1)) - 1 + coalesce("neighbours", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _fit_index(
    nodes: DataFrame, threshold: float, recall: float, max_rows: int
) -> HammingIndex:
    sample = (
        nodes.select("embedding")
        .orderBy(xxhash64("embedding"))
        .limit(max_rows)
        .toArrow()
    )
    matrices = [
        matrix for _, matrix in _unit_matrices(sample["embedding"].combine_chunks())
    ]
    return HammingIndex.fit(
        max(matrices, key=len, default=np.ones((1, 1))),
        nodes.count(),
        threshold,
        recall,
    )


def _find_neighbours(
    nodes: DataFrame, index: HammingIndex, threshold: float, tile_rows: int
) -> DataFrame:
    """Return rows of `node`, a partial `neighbours` count and a connected `root`. No link is double-counted."""
    encode = partial(_encode, index=index)
    codes = materialize(
        nodes.mapInArrow(
            encode, "node bigint, keys array<bigint>, sketch array<bigint>"
        )
    )
    entries = codes.select("node", "sketch", posexplode("keys").alias("table", "key"))
    slice_counts = entries.groupBy("table", "key").agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    sliced = entries.join(
        materialize(slice_counts.filter("slices > 1")), ["table", "key"], "left"
    ).fillna(1, ["slices"])

    slice_id = pmod(xxhash64("node"), "slices")
    other_slice_id = col("other")
    tiles = sliced.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    ).select(
        xxhash64(
            "table",
            "key",
            least(slice_id, other_slice_id),
            greatest(slice_id, other_slice_id),
        ).alias("tile"),
        signum(slice_id - other_slice_id).cast("int").alias("side"),
        "table",
        "node",
        "sketch",
    )
    # The hash tables hold only sketches. Full vectors are joined in only for entries with a candidate in their tile.
    candidates = _partition_by_tile(tiles).mapInArrow(
        partial(_filter_candidates, radius=index.radius), tiles.drop("sketch").schema
    )
    with_vectors = candidates.join(nodes.drop("first_id").join(codes, "node"), "node")
    rerank = partial(_rerank, radius=index.radius, threshold=threshold)
    return _partition_by_tile(with_vectors).mapInArrow(
        rerank, "node bigint, neighbours bigint, root bigint"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _unit_matrices(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and L2-normalised vectors."""
    dims = arrays.value_lengths(embeddings)
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scaling by a power of two loses no precision and keeps the norm from overflowing or underflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(batches: Batches, index: HammingIndex) -> Iterator[pa.RecordBatch]:
    def to_list_column(matrix: np.ndarray) -> pa.Array:
        return arrays.list_column(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    for batch in arrays.rebatch_by_size(batches, "embedding", _BATCH_VALUES):
        for row_indices, matrix in _unit_matrices(batch["embedding"]):
            keys, sketches = map(to_list_column, index.encode(matrix))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_indices),
                    "keys": keys,
                    "sketch": sketches,
                }
            )


def _candidate_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of row index pairs that share a tile and have sketches within Hamming distance `radius`.

    In a tile of two slices, only rows from different slices are paired.
    """
    tiles, sides = arrays.columns_to_numpy(batch, "tile", "side")
    sketch_words = (
        batch["sketch"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SKETCH_BITS // 64)
        .T.copy()
    )
    offsets = arrays.run_offsets(tiles)
    row_indices = np.arange(len(batch))
    pair_counts = offsets[1:][arrays.offsets_to_row_indices(offsets)] - row_indices - 1
    for start, end in arrays.chunk_ranges(pair_counts, _PAIRS_PER_BATCH):
        chunk_indices = row_indices[start:end]
        chunk_counts = pair_counts[start:end]
        a, b = np.repeat(chunk_indices, chunk_counts), arrays.concat_ranges(
            chunk_indices + 1, chunk_counts
        )
        within_radius = (
            sum(np.bitwise_count(word[a] ^ word[b]) for word in sketch_words) <= radius
        )
        a, b = a[within_radius], b[within_radius]
        is_tile_pair = (sides[a] == _BOTH_SIDES) | (sides[a] != sides[b])
        yield a[is_tile_pair], b[is_tile_pair]


def _filter_candidates(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, "tile", "sketch", _BATCH_VALUES):
        is_candidate = np.zeros(len(batch), bool)
        for a, b in _candidate_pairs(batch, radius):
            is_candidate[a] = is_candidate[b] = True
        yield batch.drop_columns("sketch").filter(is_candidate)


def _rerank(
    batches: Batches, radius: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles in arrays.rebatch_by_group(batches, "tile", "embedding", _BATCH_VALUES):
        for row_indices, unit_vectors in _unit_matrices(tiles["embedding"]):
            batch = tiles.drop_columns("embedding").take(row_indices)
            nodes, tables, copies = arrays.columns_to_numpy(
                batch, "node", "table", "copies"
            )
            keys = batch["keys"].flatten().to_numpy().reshape(len(batch), -1)
            neighbour_counts = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for a, b in _candidate_pairs(batch, radius):
                # Score each pair only in the first hash table where it collides, to avoid double-counting.
                is_first_collision = (keys[a] == keys[b]).argmax(axis=1) == tables[a]
                a = a[is_first_collision]
                b = b[is_first_collision]
                is_similar = _cosine_similarities(unit_vectors, a, b) >= threshold
                a, b = a[is_similar], b[is_similar]
                np.add.at(
                    neighbour_counts,
                    np.concatenate([a, b]),
                    copies[np.concatenate([b, a])],
                )
                roots = merge_roots(roots, a, b)
            result = pa.record_batch(
                {"node": nodes, "neighbours": neighbour_counts, "root": nodes[roots]}
            )
            yield result.filter(neighbour_counts > 0)


def _cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(a) * unit_vectors.shape[1] // _BATCH_VALUES
    pairs = zip(np.array_split(a, n_chunks), np.array_split(b, n_chunks))
    return np.concatenate(
        [
            np.einsum("pd,pd->p", unit_vectors[left], unit_vectors[right])
            for left, right in pairs
        ]
    )
