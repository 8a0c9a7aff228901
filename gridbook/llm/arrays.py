"""Executor-side array helpers: size-bounded batching, ragged arrays, word splitting and rolling hashes.

Ragged data is stored as one flat array with `offsets`, where row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Text bytes per batch, chosen so that arrays using eight bytes per input byte still fit in the CPU cache.
CACHE_BYTES = 1 << 17

# Odd multipliers with well-distributed bits: the golden ratio and the first multiplier of SplitMix64.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes sum to at most `target_size`, excluding each range's last element."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist())


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_size(
    batches: Batches, column: str, target_size: int = CACHE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that `column` holds about `target_size` bytes or elements in each. Rows are never split."""
    for batch in batches:
        for start, end in chunk_ranges(value_lengths(batch[column]) + 1, target_size):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, key: str, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows presorted by `key` to about `target_size` bytes or elements of `column`. Groups are never split."""
    buffered: list[pa.RecordBatch] = []
    size, last_key = 0, None
    for batch in rebatch_by_size(batches, column, max(1, target_size // 8)):
        (keys,) = columns_to_numpy(batch, key)
        group_end = int(np.count_nonzero(keys == last_key))
        if size >= target_size and group_end < len(keys):
            yield pa.concat_batches([*buffered, batch.slice(0, group_end)])
            buffered = []
            size = 0
            batch = batch.slice(group_end)
        buffered.append(batch)
        size = size + int(value_lengths(batch[column]).sum()) + len(batch)
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (as a zero-copy view) and offsets of a string or binary column without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of ragged rows."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from ragged rows."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class WordSpans(NamedTuple):
    """Start and end positions of words in a flat byte array, with `offsets` grouping the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the spans of words delimited by space, tab, line feed, vertical tab, form feed or carriage return."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _MIX_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    return values


def word_hashes(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = words.ends - words.starts
    block_counts = (lengths + 7) >> 3
    remaining = np.repeat(lengths, block_counts) - (concat_ranges(0, block_counts) << 3)
    blocks = uint64_view[np.repeat(words.ends, block_counts) - remaining]
    blocks &= np.uint64(2**64 - 1) >> (np.maximum(8 - remaining, 0) << 3).view(
        np.uint64
    )
    blocks += remaining.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
    return np.diff(
        np.cumsum(mix64(blocks))[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
    )


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values by repeatedly doubling the window size."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    multipliers = iter(
        np.random.default_rng(seed).integers(2**63, size=128, dtype=np.uint64) * 2 + 1
    )
    hashes, current_width = values, 1
    for bit in bin(width)[3:]:
        doubled = hashes[:-current_width] * next(multipliers)
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * next(multipliers) + values[current_width:]
            current_width = current_width + 1
    return mix64(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
