"""Co-locate all occurrences of a repeated text window in small shards for exact matching.

A window's anchor is its minimizer: the minimum hash of its n-grams. Equal windows have equal anchors, so a window whose
anchor occurs once is unique. Other windows are routed to the shard of one text block containing their anchor. Adjacent
windows usually map to the same block and are merged into one passage, so duplicated text is shuffled roughly once.

Passages with a skewed anchor are salted across several shards. Windows that those shards leave unmatched go into
another round, anchored on the whole window. Each round leaves one representative per shard, so a few rounds resolve any
amount of skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    expr,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from gridbook.llm import arrays
from gridbook.llm.arrays import Batches
from gridbook.llm.corpus import DOC_KEY_COLUMNS, nest_row, doc_key_exprs, text_or_empty
from gridbook.operators.relational import union_all
from gridbook.sources.scratch import materialize

# Takes complete shards of passages with `shard`, `place`, `windows` and `text`. Returns two masks over their windows:
# which are duplicates, and which have no match in the shard that could represent them in a later round.
Matcher = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

# A piece is a contiguous segment of a document beginning at unit offset `start`.
_PIECE_KEY = [*DOC_KEY_COLUMNS, "start"]
_PIECE_KEY_SCHEMA = "place bigint, variant bigint, start bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for finding repeated windows of `length` units (words or bytes).

    The tuning fields affect only performance: `anchor` and `block` are sizes in units, `max_holders` limits the
    occurrences of an anchor per shard, and `batch_bytes` sets how much shard data the matcher receives per call.
    """

    length: int
    by_words: bool
    within_documents: bool
    anchor: int
    block: int
    max_holders: int
    batch_bytes: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.length or self.max_holders < 4:
            raise ValueError(
                "A window needs at least one unit, and a shard at least four holders."
            )


def with_duplicate_spans(
    docs: DataFrame, search: SearchConfig, matcher: Matcher
) -> DataFrame:
    """Return the documents nested by `nest_row`, with their `text` and the `spans` covered by duplicate windows.

    Spans are sorted, maximal `[start, end)` ranges of units. `n_removed` is the total number of units they cover.
    """
    pieces = docs.select(
        *doc_key_exprs(),
        lit(0).cast("bigint").alias("start"),
        text_or_empty().cast("binary").alias("text"),
    )
    match_shards = partial(_match_shards, search=search, matcher=matcher)
    duplicates = []
    for round_index in count():
        shards = (
            _route_passages(pieces, search, round_index)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        results = materialize(
            shards.mapInArrow(
                match_shards, f"{_PIECE_KEY_SCHEMA}, end bigint, text binary"
            )
        )
        duplicates.append(results.filter(col("text").isNull()))
        pieces = results.filter(col("text").isNotNull()).drop("end")
        if pieces.isEmpty():
            break

    merged = materialize(_merge_spans(union_all(duplicates)))
    joined = (
        nest_row(docs, *doc_key_exprs())
        .join(merged, DOC_KEY_COLUMNS, "left")
        .withColumn("text", text_or_empty("row.text"))
    )
    return joined.withColumns(
        {
            "spans": coalesce("spans", array()),
            "n_removed": coalesce("n_removed", lit(0)),
        }
    )


def map_span_gaps(
    total_units: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(1-based position, length)` to each range of `total_units` not covered by the row's `spans`."""
    starts = array_prepend("spans.end", lit(0).cast("bigint"))
    ends = array_append("spans.start", total_units.cast("bigint"))
    return zip_with(
        starts,
        ends,
        lambda start, end: slice_fn((start + 1).cast("int"), (end - start).cast("int")),
    )


def _route_passages(
    pieces: DataFrame, search: SearchConfig, round_index: int
) -> DataFrame:
    """Group windows with a repeated anchor into passages and assign each passage a `shard`."""
    find_runs = partial(
        _anchor_runs,
        search=search,
        width=search.length if round_index else search.anchor,
        seed=round_index,
    )
    runs = materialize(
        pieces.mapInArrow(
            find_runs, f"{_PIECE_KEY_SCHEMA}, offset int, windows int, anchor bigint"
        )
    )

    block_id = xxhash64(*_PIECE_KEY, expr(f"offset div {search.block}"))
    # When repeats within a document are ignored, they cannot represent each other and must stay in the same shard.
    salt_key = block_id if search.within_documents else col("place")
    frequency = count_distinct(salt_key) if round_index else F.count("*")
    # Round up to a power of two so that adjacent anchors usually get the same number of salt buckets.
    n_buckets = F.pow(2, ceil(log2(ceil(frequency / search.max_holders)))).cast(
        "bigint"
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.count("*").alias("runs"),
        F.min(block_id).alias("home"),
        n_buckets.alias("slices"),
    )
    repeated_anchors = materialize(anchor_stats.filter(col("runs") > 1).drop("runs"))

    shard = xxhash64(
        "home", "slices", pmod(xxhash64(salt_key, lit(round_index)), "slices")
    )
    route = struct(
        "offset", "windows", shard.alias("shard"), (col("slices") > 1).alias("crowded")
    )
    routes = materialize(
        runs.join(repeated_anchors, "anchor")
        .groupBy(*_PIECE_KEY)
        .agg(collect_set(route).alias("routes"))
    )
    return pieces.join(routes, _PIECE_KEY).mapInArrow(
        partial(_extract_passages, search=search),
        f"{_PIECE_KEY_SCHEMA}, shard bigint, crowded boolean, windows bigint, text binary",
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_removed"),
        )
    )


def _anchor_runs(
    batches: Batches, search: SearchConfig, width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor and start in the same block."""
    for batch in arrays.rebatch_by_size(
        batches, "text", arrays.CACHE_BYTES * (4 if search.by_words else 1)
    ):
        units, offsets = arrays.flat_bytes(batch["text"])
        if search.by_words:
            words = arrays.find_words(units, offsets)
            units = arrays.word_hashes(units, words)
            offsets = words.offsets
        hashes = arrays.window_hashes(units, width, seed)
        anchors = arrays.sliding_min(hashes, search.length - width + 1)

        window_counts = np.maximum(np.diff(offsets) - search.length + 1, 0)
        block_counts = -(-window_counts // search.block)
        is_boundary = np.zeros(len(units) + 1, bool)
        is_boundary[: len(anchors)] = arrays.changes(anchors)
        is_boundary[
            np.repeat(offsets[:-1], block_counts)
            + arrays.concat_ranges(0, block_counts) * search.block
        ] = True
        is_boundary[offsets[:-1] + window_counts] = True
        # Periodic text can repeat a window within one run. Split at the anchor's first recurrence so it counts twice.
        recurrences = np.flatnonzero(
            (hashes[search.length - width :] == anchors) & ~is_boundary[: len(anchors)]
        )
        is_boundary[
            recurrences[
                arrays.changes(
                    np.searchsorted(np.flatnonzero(is_boundary), recurrences)
                )
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] - offsets[row_indices] < window_counts[row_indices]
        row_indices, starts, sizes = (
            row_indices[in_bounds],
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in _PIECE_KEY},
                "offset": (starts - offsets[row_indices]).astype(np.int32),
                "windows": sizes.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
            }
        )


def _extract_passages(
    batches: Batches, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs in a block that are routed to the same shard, and extract their text."""
    for batch in map(
        _drop_excess_duplicates,
        arrays.rebatch_by_size(batches, "text", search.batch_bytes),
    ):
        routes = pa.RecordBatch.from_struct_array(batch["routes"].flatten())
        row_indices = np.repeat(
            np.arange(len(batch)), arrays.value_lengths(batch["routes"])
        )
        routes = routes.take(
            np.argsort(row_indices << 32 | routes["offset"].to_numpy())
        )
        offsets, window_counts, shards, is_skewed = arrays.columns_to_numpy(
            routes, "offset", "windows", "shard", "crowded"
        )
        window_offsets = arrays.sizes_to_offsets(window_counts)
        boundaries = arrays.run_offsets(
            row_indices, shards, offsets // search.block, offsets - window_offsets[:-1]
        )
        starts = boundaries[:-1]
        sizes = np.diff(window_offsets[boundaries])
        yield pa.record_batch(
            {
                **_locations(batch, row_indices[starts], offsets[starts]),
                "shard": shards[starts],
                "crowded": is_skewed[starts],
                "windows": sizes,
                "text": _extract_window_bytes(
                    batch["text"], row_indices[starts], offsets[starts], sizes, search
                ),
            }
        )


def _drop_excess_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two consecutive copies of a row. Two are enough to detect duplicates, and more only add skew."""
    copy_counts = np.diff(
        arrays.run_offsets(*arrays.columns_to_numpy(batch, *_PIECE_KEY))
    )
    return (
        batch
        if copy_counts.max() <= 2
        else batch.filter(arrays.concat_ranges(0, copy_counts) < 2)
    )


def _match_shards(
    batches: Batches, search: SearchConfig, matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (with null `text`) and pieces that need another round (with their `text`)."""
    for batch in arrays.rebatch_by_group(batches, "shard", "text", search.batch_bytes):
        window_counts, is_skewed = arrays.columns_to_numpy(batch, "windows", "crowded")
        is_duplicate, is_unmatched = matcher(batch)
        for mask, with_text in (
            (is_duplicate, False),
            (is_unmatched & np.repeat(is_skewed, window_counts), True),
        ):
            row_indices, offsets, sizes = _flagged_runs(
                mask, arrays.sizes_to_offsets(window_counts)
            )
            if len(row_indices):
                locations = _locations(batch, row_indices, offsets)
                null_text = pa.nulls(len(row_indices), pa.binary())
                text = (
                    _extract_window_bytes(
                        batch["text"], row_indices, offsets, sizes, search
                    )
                    if with_text
                    else null_text
                )
                yield pa.record_batch(
                    {
                        **locations,
                        "end": locations["start"] + sizes + search.length - 1,
                        "text": text,
                    }
                )


def _flagged_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, offset within the row and length of each run of True values in `mask`."""
    boundaries = np.union1d(arrays.run_offsets(mask), offsets)
    starts = boundaries[:-1][mask[boundaries[:-1]]]
    sizes = np.diff(boundaries)[mask[boundaries[:-1]]]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return row_indices, starts - offsets[row_indices], sizes


def _locations(
    batch: pa.RecordBatch, row_indices: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    place, variant, start = (
        column[row_indices] for column in arrays.columns_to_numpy(batch, *_PIECE_KEY)
    )
    return {"place": place, "variant": variant, "start": start + offsets}


def _extract_window_bytes(
    texts: pa.Array,
    row_indices: np.ndarray,
    window_starts: np.ndarray,
    window_counts: np.ndarray,
    search: SearchConfig,
) -> pa.Array:
    """For each selected row, extract the bytes covered by `window_counts` windows starting at `window_starts`."""
    data, offsets = arrays.flat_bytes(texts)
    starts = offsets[row_indices] + window_starts
    sizes = window_counts + search.length - 1
    if search.by_words:
        words = arrays.find_words(data, offsets)
        starts = words.starts[words.offsets[row_indices] + window_starts]
        sizes = (
            words.ends[words.offsets[row_indices] + window_starts + sizes - 1] - starts
        )
    return arrays.binary_column(
        data[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )
