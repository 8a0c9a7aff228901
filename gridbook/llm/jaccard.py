"""Exact Jaccard similarity self-join on word shingles, using prefix, length and bitmap filters.

1. Deduplicate identical shingle sets.
2. Prune sets that have too many unique shingles (found in no other set) to reach the threshold.
3. Apply prefix and length filters: similar sets share one of the rarest few shingles of each, and their sizes fall in
   the same or adjacent bands. Those shingles and the band form the blocking keys. Each block (`cell`) is processed as
   one tile, or split into several if it is oversized.
4. Within a tile, the Hamming distance between two bitmap signatures gives an upper bound on the overlap (Sandes et
   al., 2020). Only pairs that can still reach the threshold are verified by intersecting their sorted arrays.

No filter introduces false negatives. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridbook.llm import arrays
from gridbook.llm.arrays import Batches
from gridbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    nest_row,
    doc_key_exprs,
    unnest_row,
    text_or_empty,
)
from gridbook.operators.components import connected_components
from gridbook.operators.relational import join_null_safe
from gridbook.sources.scratch import materialize

_SET_KEY = ["n_shingles", "set_hash"]
_PROFILE_SCHEMA = "doc_id bigint, place bigint, variant bigint, n_shingles bigint, set_hash bigint, shingles array<bigint>"
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words. Tiles are split at about `tile_sets` sets or `tile_shingles`
    shingles; these two limits affect performance but never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_sets: int = 512
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.tile_sets, self.tile_shingles) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and sizes start at 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that ties are resolved with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words yields
    a single shingle. A null or blank text has no shingles and matches nothing. Duplicate rows match like any other
    copies, a component with only null ids gets a null id, and empty input produces empty output.
    """
    return _with_representatives(docs, similarity).select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the single row with the lowest id from each component of `jaccard_components`, unchanged."""
    representatives = materialize(
        _with_representatives(docs, similarity)
        .select("leader.place", "leader.variant")
        .distinct()
    )
    return unnest_row(
        nest_row(docs, *doc_key_exprs())
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(representatives, DOC_KEY_COLUMNS, "left_semi")
    )


def bitmap_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting the bit selected by each shingle's hash."""
    n_bits = max(
        64, 1 << int(_BITS_PER_SHINGLE * np.diff(offsets).max() - 1).bit_length()
    )
    bitmaps = np.zeros((len(offsets) - 1, n_bits), bool)
    bitmaps[arrays.offsets_to_row_indices(offsets), (shingles >> 16) & (n_bits - 1)] = (
        True
    )
    return np.packbits(bitmaps, axis=1).view(np.uint64)


def overlap_bounds(
    signature: np.ndarray, other_signatures: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on a set's overlap with other sets. Each differing bit implies an unshared shingle."""
    return (
        summed_sizes
        - np.bitwise_count(signature ^ other_signatures).sum(axis=1, dtype=np.int64)
    ) // 2


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `n_shingles` and representative (`leader`), the first document in its component."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        *doc_key_exprs(),
        text_or_empty().alias("text"),
    )
    # Sample a third more shingles than the number of unique ones a set is allowed, which is enough to prune most sets.
    sample_fraction = (1 - similarity.threshold) * 4 / 3 + 0.01
    profiles = materialize(_shingle_texts(texts, similarity, sample_fraction))
    doc_ref = struct(*DOC_KEY_COLUMNS, "doc_id")
    distinct_sets = materialize(
        _with_unique_shingle_count(
            profiles.groupBy(*_SET_KEY).agg(F.min(doc_ref).alias("first")), profiles
        )
    )

    is_candidate = (col("n_shingles") > 0) & _meets_min_overlap(
        col("n_shingles") - col("lone"), similarity
    )
    candidate_keys = distinct_sets.filter(is_candidate).select(
        "first.place", "first.variant"
    )
    full_profiles = _shingle_texts(
        texts.dropDuplicates(DOC_KEY_COLUMNS).join(
            candidate_keys, DOC_KEY_COLUMNS, "left_semi"
        ),
        similarity,
        1.0,
    )
    nodes = materialize(full_profiles.withColumn("node", monotonically_increasing_id()))

    matched = nodes.select("node", *_SET_KEY, doc_ref.alias("first")).join(
        _components(nodes, similarity), "node"
    )
    representatives = join_null_safe(
        matched,
        matched.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    set_lookup = distinct_sets.join(
        representatives.select(*_SET_KEY, "leader"), _SET_KEY, "left"
    )
    representative = when(col("n_shingles") == 0, doc_ref).otherwise(
        coalesce("leader", "first")
    )
    return join_null_safe(profiles, set_lookup, _SET_KEY).select(
        "doc_id", "n_shingles", representative.alias("leader")
    )


def _meets_min_overlap(overlap: Column, similarity: SimilarityConfig) -> Column:
    """Check whether a set that shares `overlap` shingles with another could reach the threshold."""
    numerator, denominator = similarity.ratio
    return overlap * denominator >= col("n_shingles") * numerator


def _shingle_texts(
    texts: DataFrame, similarity: SimilarityConfig, sample_fraction: float
) -> DataFrame:
    """Profile each text's shingle set, listing the sorted `shingles` in the lowest `sample_fraction` of hash space."""
    max_hash = min(2**63 - 1, int(sample_fraction * 2**64) - 2**63)
    return texts.mapInArrow(
        partial(
            _build_shingle_profiles, width=similarity.shingle_words, highest=max_hash
        ),
        _PROFILE_SCHEMA,
    )


def _with_unique_shingle_count(
    distinct_sets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add `lone`, the number of a set's sampled shingles that occur in no other set."""
    unique_counts = (
        profiles.select(*_SET_KEY, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in _SET_KEY),
            F.max("set_hash").alias("last_holder"),
        )
        .filter(col("set_hash") == col("last_holder"))
        .groupBy(*_SET_KEY)
        .agg(count("*").alias("lone"))
    )
    return distinct_sets.join(unique_counts, _SET_KEY, "left").fillna(0, ["lone"])


def _components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `node` and `component` for every set with at least one match."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = (
            tiles.join(nodes.select("node", "shingles"), "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return materialize(
            tile_rows.mapInArrow(
                partial(_link_tiles, similarity=similarity), "a bigint, b bigint"
            )
        )

    assignments = _assign_cells(nodes, similarity)
    # First hash-partition oversized cells with two different salts, which connects near-duplicates in linear time.
    salted = assignments.withColumn(
        "deal", explode(sequence(lit(1), least("slices", lit(2))))
    )
    tile_id = xxhash64("cell", "deal", pmod(xxhash64("node", "cell", "deal"), "slices"))
    edges = find_edges(
        salted.select(tile_id.alias("tile"), "node", col("node").alias("component"))
    )
    components = connected_components(edges)

    oversized = assignments.filter(col("slices") > 1)
    if oversized.isEmpty():
        return components
    extra_edges = find_edges(_tiles_across_slices(oversized, components))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _assign_cells(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to cells shared with other sets, returning `node`, `cell` and the cell's `members` and `slices`."""
    postings = nodes.select("node", "n_shingles", explode("shingles").alias("shingle"))
    # Key each shingle by its lowest node id, so near-duplicates share a cell or two instead of one per shingle.
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("home")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), desc("home"))
    prefix_keys = (
        postings.join(materialize(shingle_stats.filter(col("holders") > 1)), "shingle")
        .groupBy("node", "n_shingles", "holders", "home")
        .count()
        .withColumn("from_here_on", F.sum("count").over(frequency_window))
        .filter(_meets_min_overlap(col("from_here_on"), similarity))
        .select("node", "n_shingles", "home")
        .distinct()
    )
    size_band = floor(log("n_shingles") / (1e-6 - math.log(similarity.threshold)))
    replicated = prefix_keys.withColumn("visiting", explode(lit([0, 1])))
    assignments = materialize(
        replicated.withColumn("cell", xxhash64("home", size_band - col("visiting")))
    )
    load_factor = greatest(
        count("*") / similarity.tile_sets,
        F.sum("n_shingles") / similarity.tile_shingles,
    )
    cells = (
        assignments.groupBy("cell")
        .agg(
            count("*").alias("members"),
            ceil(load_factor).alias("slices"),
            F.min("visiting").alias("only_visitors"),
        )
        .filter((col("members") > 1) & (col("only_visitors") == 0))
    )
    return materialize(
        join_null_safe(assignments, cells, ["cell"]).select(
            "node", "cell", "members", "slices"
        )
    )


def _tiles_across_slices(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair the sets outside an oversized cell's largest component with all members of the cell."""
    assignments = materialize(
        assignments.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_sizes = assignments.groupBy("cell", "component").count()
    largest = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    residual_slices = ceil(
        col("slices") * (col("members") - col("largest.count")) / col("members")
    )
    assignments = (
        assignments.join(materialize(largest), "cell")
        .withColumn("stray_slices", residual_slices)
        .filter("stray_slices > 0")
    )

    def hash_to_slice(count_column: str) -> Column:
        return pmod(xxhash64("node"), count_column)

    def explode_slices(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    residual = assignments.filter(col("component") != col("largest.component"))
    left = residual.withColumn("i", hash_to_slice("stray_slices")).withColumn(
        "j", explode_slices("slices")
    )
    right = assignments.withColumn("i", explode_slices("stray_slices")).withColumn(
        "j", hash_to_slice("slices")
    )
    return left.union(right).select(
        xxhash64("cell", "i", "j").alias("tile"), "node", "component"
    )


def _build_shingle_profiles(
    batches: Batches, width: int, highest: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_size(batches, "text", 4 * arrays.CACHE_BYTES):
        shingles, offsets = _shingle_sets(batch["text"], width)
        sampled_indices = np.flatnonzero(shingles <= highest)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
                "n_shingles": np.diff(offsets),
                "set_hash": np.diff(arrays.sizes_to_offsets(shingles)[offsets]),
                "shingles": arrays.list_column(
                    shingles[sampled_indices], np.searchsorted(sampled_indices, offsets)
                ),
            }
        )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    data, offsets = arrays.flat_bytes(pc.ascii_lower(texts))
    words = arrays.find_words(data, offsets)
    word_counts = np.diff(words.offsets)
    padding = np.maximum(width - word_counts, 0)
    padded = np.insert(
        arrays.word_hashes(data, words), np.repeat(words.offsets[1:], padding), 0
    )
    sizes = np.where(word_counts > 0, word_counts + padding - width + 1, 0)
    windows = arrays.concat_ranges(
        arrays.sizes_to_offsets(word_counts + padding)[:-1], sizes
    )
    shingles = arrays.window_hashes(padded, width).view(np.int64)[windows]
    offsets = arrays.sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        arrays.changes(shingles, arrays.offsets_to_row_indices(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _link_tiles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    ratio = similarity.ratio
    for batch in arrays.rebatch_by_group(
        batches, "tile", "shingles", similarity.tile_shingles
    ):
        tiles, nodes, components = arrays.columns_to_numpy(
            batch, "tile", "node", "component"
        )
        sets, edges = batch["shingles"], []
        shingles = sets.flatten().to_numpy()
        offsets = arrays.sizes_to_offsets(arrays.value_lengths(sets))
        for start, end in pairwise(arrays.run_offsets(tiles).tolist()):
            tile = (
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            edges += [
                (start + a, start + b)
                for a, b in _spanning_links(*tile, components[start:end].copy(), *ratio)
            ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": nodes[a], "b": nodes[b]})


def _spanning_links(
    shingles: np.ndarray,
    offsets: np.ndarray,
    components: np.ndarray,
    numerator: int,
    denominator: int,
) -> Iterator[tuple[int, int]]:
    """Yield spanning-forest edges that connect all similar sets in a tile, skipping pairs already connected."""
    sizes = np.diff(offsets)
    signatures = bitmap_signatures(shingles, offsets)
    for row in range(1, len(sizes)):
        other_rows = np.flatnonzero(components[:row] != components[row])
        summed_sizes = sizes[row] + sizes[other_rows]
        slack = overlap_bounds(
            signatures[row], signatures[other_rows], summed_sizes
        ) * (numerator + denominator)
        slack -= summed_sizes * numerator
        candidates = other_rows[slack >= 0][np.argsort(-slack[slack >= 0])]
        row_set = shingles[offsets[row] : offsets[row + 1]]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            candidate_set = shingles[offsets[candidate] : offsets[candidate + 1]]
            overlap = np.count_nonzero(
                candidate_set.take(candidate_set.searchsorted(row_set), mode="clip")
                == row_set
            )
            if (
                overlap * denominator
                >= (len(row_set) + len(candidate_set) - overlap) * numerator
            ):
                yield row, candidate
                components[components == components[row]] = components[candidate]
                candidates = candidates[components[candidates] != components[row]]
