"""Remove word sequences that occur in an earlier document, using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Each passage is factored greedily against the reference blocks of its shard: all passages of earlier documents that
share an anchor with it. No other text can produce a factor that reaches the minimum length.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    when,
)

from gridbook.llm import arrays
from gridbook.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, let, unnest_row
from gridbook.llm.passages import SearchConfig, map_span_gaps, with_duplicate_spans


def remove_copied_words(
    docs: DataFrame, min_words: int = 13, max_holders: int = 512
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a lower `doc_id`.

    Adds `n_words`, the removed word `spans`, `n_removed`, and the `kept` text, which preserves the whitespace after
    each remaining word. Words are delimited by ASCII whitespace and matched exactly against the original input.

    The earliest document retains all its occurrences of a sequence, and rows with the same id are not deduplicated
    against each other. Null text becomes empty, short text is unchanged, and empty input produces empty output.
    `max_holders` limits the number of documents with the same anchor in one shard and only affects performance.
    """
    config = SearchConfig(
        length=min_words,
        by_words=True,
        within_documents=False,
        anchor=min(min_words, max(5, min_words * 2 // 5)),
        block=512,
        max_holders=max_holders,
        batch_bytes=1 << 20,
    )
    docs_with_spans = with_duplicate_spans(
        docs, config, partial(_copied_windows, length=min_words)
    )

    def remove_spans(words: Column) -> Column:
        return array_join(
            flatten(map_span_gaps(size(words), partial(F.slice, words))), ""
        )

    deduped_text = let(
        regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        remove_spans,
    )
    return unnest_row(
        docs_with_spans,
        n_words=regexp_count("text", lit(WORD_PATTERN)).cast("bigint"),
        spans=col("spans"),
        n_removed=col("n_removed"),
        kept=when(col("n_removed") == 0, col("text")).otherwise(deduped_text),
    )


class Factors(NamedTuple):
    """Factor start positions and lengths in words. A word missing from the reference is a factor of length 0."""

    starts: np.ndarray
    lengths: np.ndarray


class ReferenceIndex:
    """A suffix array over blocks of words, in which a position's reference is every block with a lower owner id.

    Each block must end in a unique sentinel symbol, and `owners` must have one entry per symbol.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray) -> None:
        # Prefix doubling: level k ranks substrings of length 2 ** k. The last level has no ties, so it ranks suffixes.
        self._levels: list[np.ndarray] = []
        keys, unique_keys = symbols, ()
        while len(unique_keys) < len(symbols):
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            keys, width = ranks << 32, 1 << len(self._levels)
            keys[:-width] += ranks[width:]
            self._levels.append(ranks.astype(np.int32))
        suffix_array = np.empty(len(symbols), np.int64)
        suffix_array[self._levels[-1]] = np.arange(len(symbols))
        self._nearest = [
            _nearest_reference(order, owners)
            for order in (suffix_array, suffix_array[::-1])
        ]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest reference match starting at each position."""
        ref_positions = np.stack([nearest[positions] for nearest in self._nearest])
        lengths = np.zeros_like(ref_positions)
        for level in reversed(range(len(self._levels) - 1)):
            ranks = self._levels[level]
            lengths += (
                ranks[positions + lengths] == ranks[ref_positions + lengths]
            ) * (1 << level)
        return lengths.max(axis=0)

    def factor(self, starts: np.ndarray, ends: np.ndarray) -> Factors:
        """Greedily parse each range into consecutive longest matches, vectorized across the ranges."""
        factors = [Factors(starts[:0], starts[:0])]
        while len(starts):
            factors.append(Factors(starts, self.longest_match(starts)))
            starts = starts + np.maximum(factors[-1].lengths, 1)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return Factors(*map(np.concatenate, zip(*factors)))


def _nearest_reference(order: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each position, return the nearest preceding suffix in `order` with a lower owner id, or -1 if none exists."""
    sorted_owners = owners[order]
    previous = np.arange(len(order)) - 1
    pending = np.arange(1, len(order))
    while len(
        pending := pending[sorted_owners[previous[pending]] >= sorted_owners[pending]]
    ):
        previous[pending] = previous[previous[pending]]
        pending = pending[previous[pending] >= 0]
    nearest = np.empty_like(order)
    nearest[order] = np.append(order, -1)[previous]
    return nearest


def _copied_windows(
    passages: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows found in the reference, within or across factors, and its complement."""
    shards, doc_order, window_counts = arrays.columns_to_numpy(
        passages, "shard", "place", "windows"
    )
    # Identical passages share one block, owned by the earliest document. In later documents it is a single factor.
    encoded = passages["text"].dictionary_encode()
    block_ids = encoded.indices.to_numpy()
    owners = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(owners, block_ids, doc_order)

    word_lists = pc.ascii_split_whitespace(
        encoded.dictionary.cast(pa.string(), safe=False)
    )
    sizes = arrays.value_lengths(word_lists)
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    symbols = np.insert(
        word_ids.astype(np.int64), np.cumsum(sizes), -1 - np.arange(len(sizes))
    )
    starts = arrays.sizes_to_offsets(sizes + 1)[:-1]
    index = ReferenceIndex(symbols, np.repeat(owners, sizes + 1))

    shard_offsets = arrays.run_offsets(shards)
    target_blocks = np.unique(
        block_ids[
            owners[block_ids]
            > np.minimum.reduceat(doc_order, shard_offsets[:-1]).repeat(
                np.diff(shard_offsets)
            )
        ]
    )
    factors = index.factor(starts[target_blocks], (starts + sizes)[target_blocks])
    contained_counts = np.maximum(factors.lengths - length + 1, 0)
    has_match = np.zeros(len(symbols), bool)
    has_match[arrays.concat_ranges(factors.starts, contained_counts)] = True
    # A window that crosses the end of a factor may still match elsewhere in the reference.
    resolved_counts = np.maximum(contained_counts, 1)
    boundary_windows = arrays.concat_ranges(
        factors.starts + resolved_counts,
        np.maximum(factors.lengths - resolved_counts, 0),
    )
    has_match[boundary_windows] = index.longest_match(boundary_windows) >= length

    is_duplicate = has_match[
        arrays.concat_ranges(starts[block_ids], window_counts)
    ] | np.repeat(owners[block_ids] < doc_order, window_counts)
    return is_duplicate, ~is_duplicate
