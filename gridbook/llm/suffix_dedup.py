"""Remove long repeated byte strings, detected as adjacent entries in suffix arrays (Lee et al., 2022)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, octet_length, substr

from gridbook.llm import arrays
from gridbook.llm.corpus import let, unnest_row
from gridbook.llm.induced_sort import SpillWorkspace, sort_suffixes, chunk_slices
from gridbook.llm.passages import SearchConfig, map_span_gaps, with_duplicate_spans
from gridbook.sources import storage
from gridbook.sources.scratch import scratch_path

# Shard text encoding: 0 terminates the text, 1 follows each passage, and byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    max_holders: int = 512,
    memory_items: int = SpillWorkspace.memory_items,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs at another offset or in another document.

    Adds `n_bytes`, the removed `spans` of the UTF-8 text, `n_removed`, and the `kept` bytes, which are binary because
    a span may end inside a character. All occurrences are removed, including the first. Substrings are matched against
    the original input and never cross document boundaries. Nothing is removed from null or short text, duplicate rows
    match each other, and empty input produces empty output.

    The other arguments only affect performance. A shard holds at most `max_holders` blocks with the same anchor. Shards
    larger than `memory_items` bytes are sorted on disk in `spill_dir`, which defaults to the shared scratch directory
    if it is locally mounted. Without a spill directory the shards, which are bounded in size, are sorted in memory.
    """
    space = SpillWorkspace(
        memory_items, spill_dir or _mounted_scratch_folder(docs.sparkSession)
    )
    config = SearchConfig(
        length=min_bytes,
        by_words=False,
        within_documents=True,
        anchor=max(1, min_bytes * 2 // 5),
        block=4096,
        max_holders=max_holders,
        batch_bytes=1 << 21,
    )
    docs_with_spans = with_duplicate_spans(
        docs, config, partial(_repeated_windows, length=min_bytes, space=space)
    )

    def remove_spans(data: Column) -> Column:
        parts = map_span_gaps(
            F.length(data),
            lambda start, length: substr(data, start, length).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return unnest_row(
        docs_with_spans,
        n_bytes=octet_length("text").cast("bigint"),
        spans=col("spans"),
        n_removed=col("n_removed"),
        kept=let(col("text").cast("binary"), remove_spans),
    )


def _mounted_scratch_folder(spark: SparkSession) -> str | None:
    file_system, path = storage.resolve_hadoop_path(spark, scratch_path(spark, "spill"))
    if file_system.getUri().getScheme() != "file":
        return None
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().getPath()


def _repeated_windows(
    passages: pa.RecordBatch, length: int, space: SpillWorkspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that have a duplicate and of those that are first among identical windows."""
    encoded = passages["text"].dictionary_encode()
    window_counts = arrays.value_lengths(encoded.dictionary) - length + 1
    is_candidate = _may_contain_duplicates(encoded.dictionary, length)
    has_duplicate, matches_previous = np.zeros((2, window_counts.sum()), bool)
    window_mask = np.repeat(is_candidate, window_counts)
    has_duplicate[window_mask], matches_previous[window_mask] = _find_duplicate_windows(
        encoded.dictionary.filter(is_candidate), length, space
    )

    # Identical passages were sorted only once, and all of their windows are duplicates.
    passage_ids = encoded.indices.to_numpy()
    _, first_indices, passage_counts = np.unique(
        passage_ids, return_index=True, return_counts=True
    )
    windows = arrays.concat_ranges(
        arrays.sizes_to_offsets(window_counts)[passage_ids], window_counts[passage_ids]
    )
    return (
        has_duplicate[windows]
        | np.repeat(passage_counts[passage_ids] > 1, window_counts[passage_ids]),
        ~matches_previous[windows]
        & np.repeat(
            first_indices[passage_ids] == np.arange(len(passage_ids)),
            window_counts[passage_ids],
        ),
    )


def _may_contain_duplicates(passages: pa.Array, length: int) -> np.ndarray:
    """Flag passages with a repeated window hash. Many passages share only their anchor and can skip suffix sorting."""
    data, offsets = arrays.flat_bytes(passages)
    window_counts = np.diff(offsets) - length + 1
    chunk_hashes = [
        arrays.window_hashes(data[chunk.start : chunk.stop + length - 1], length)
        for chunk in chunk_slices(len(data))
    ]
    hashes = np.concatenate(chunk_hashes)[
        arrays.concat_ranges(offsets[:-1], window_counts)
    ].view(np.int64)
    id_bits = len(passages).bit_length()
    packed_keys = np.sort(
        hashes >> id_bits << id_bits
        | np.repeat(np.arange(len(passages)), window_counts)
    )
    repeats = np.flatnonzero(~arrays.changes(packed_keys >> id_bits))
    return np.isin(
        np.arange(len(passages)),
        packed_keys[np.concatenate([repeats, repeats - 1])] & (1 << id_bits) - 1,
    )


def _find_duplicate_windows(
    passages: pa.Array, length: int, space: SpillWorkspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that match either adjacent suffix array entry, and that match the previous entry."""
    data, offsets = arrays.flat_bytes(passages)
    starts = offsets + np.arange(len(offsets))
    text = space.zeros(starts[-1] + 1, np.uint16)
    for start, offset, size in zip(
        starts.tolist(), offsets.tolist(), np.diff(offsets).tolist()
    ):
        text[start : start + size] = data[offset : offset + size] + np.uint16(
            _FIRST_BYTE
        )
    text[starts[1:] - 1] = _SEPARATOR

    suffixes = sort_suffixes(text, 256 + _FIRST_BYTE, length, space)
    matches_previous = space.zeros(len(text), bool)
    has_duplicate = space.zeros(len(text), bool)
    for chunk in chunk_slices(len(text)):
        ranks = np.flatnonzero(suffixes.common[chunk] >= length) + chunk.start
        current = suffixes.positions[ranks]
        previous = suffixes.positions[ranks - 1]
        matches_previous[current] = has_duplicate[current] = has_duplicate[previous] = (
            True
        )
    windows = arrays.concat_ranges(starts[:-1], np.diff(offsets) - length + 1)
    return has_duplicate[windows], matches_previous[windows]
