"""Pack document chunks into sequences using shortest-pack-first histogram packing (Krell et al., 2021)."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    xxhash64,
)

from gridbook.llm.corpus import nest_row, unnest_row
from gridbook.llm.ordering import with_hash_order_offset
from gridbook.llm.tokens import ID_TYPE
from gridbook.sources.scratch import materialize
from gridbook.sources.tables import create_local_table

_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, offset bigint"


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences: `runs` of `(length, repeats)` totalling `tokens` tokens."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, n_sequences: int) -> PackingPattern:
        """Return a pattern for `n_sequences` of these sequences with `repeats` chunks of `length` tokens appended."""
        runs = Counter(dict(self.runs)) + Counter({length: repeats})
        return PackingPattern(
            self.tokens + length * repeats, tuple(runs.items()), n_sequences
        )


def pack_pieces(chunks: DataFrame, max_tokens: int) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` and the `offset` within that sequence, both contiguous from 0.

    Only the length histogram is collected to the driver, so the packing plan's size depends on `max_tokens` and not on
    the corpus. Chunks of equal length are assigned to slots in row hash order, and duplicate rows each get a slot.
    Empty input produces empty output. Raises `ValueError` if a length is null or not between 1 and `max_tokens`.
    """
    length = col("length").cast("bigint").alias("length")
    nested = materialize(
        nest_row(chunks, length, xxhash64("doc_id", "start", "length").alias("lot"))
    )
    histogram = dict(nested.groupBy("length").count().limit(max_tokens + 1).collect())
    if not all(chunk_length in range(1, max_tokens + 1) for chunk_length in histogram):
        raise ValueError(f"Pieces must have from 1 to {max_tokens} tokens.")

    slots = create_local_table(
        nested.sparkSession,
        _SLOTS_SCHEMA,
        list(_assign_slots(shortest_pack_first(histogram, max_tokens))),
    )
    with_slots = (
        with_hash_order_offset(nested, "length")
        .join(broadcast(slots), "length")
        .filter((col("ahead") >= col("first_rank")) & (col("ahead") < col("end_rank")))
    )
    return unnest_row(
        with_slots,
        sequence_id=expr("first_sequence + (ahead - first_rank) div repeats"),
        offset=expr("offset + (ahead - first_rank) % repeats * length"),
    )


def assemble_sequences(packed: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' `doc_ids`, `lengths` and concatenated, padded `ids`."""
    chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        token_ids,
        max_tokens * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        padded.alias("ids"),
    ]
    return packed.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Pack lengths in descending order into the shortest existing sequences, opening new ones when they do not fit."""
    heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0].tokens + length <= max_tokens:
                shortest, repeats = heapq.heappop(heap), 1
                n_sequences = min(shortest.sequences, remaining)
                if n_sequences < shortest.sequences:
                    heapq.heappush(
                        heap,
                        shortest._replace(sequences=shortest.sequences - n_sequences),
                    )
            else:
                shortest = PackingPattern(0, (), 0)
                repeats = min(max_tokens // length, remaining)
                n_sequences = remaining // repeats
            heapq.heappush(heap, shortest.extended(length, repeats, n_sequences))
            remaining -= repeats * n_sequences
    return sorted(heap, reverse=True)


def _assign_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Assign each run of each pattern the next range of ranks among chunks of that length."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.sequences
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.sequences
