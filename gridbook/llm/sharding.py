"""Balance shard sizes with longest-processing-time scheduling (Graham, 1969)."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, xxhash64

from gridbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    nest_row,
    doc_key_exprs,
    unnest_row,
    text_or_empty,
)
from gridbook.llm.ordering import with_hash_order_offset
from gridbook.sources.scratch import materialize

_SCHEDULE_SCHEMA = pa.schema(
    {
        "group_size": pa.int64(),
        "shards": pa.list_(pa.int32()),
        "ends": pa.list_(pa.int64()),
    }
)


def with_sharding_columns(docs: DataFrame) -> DataFrame:
    """Add the `size`, `group_key` and `row_key` columns that `assign_shards` needs to co-locate identical texts.

    The size is the text's UTF-8 byte length plus one for a separator. Null and empty texts form one group.
    """
    nested = nest_row(docs, *doc_key_exprs())
    text = text_or_empty("row.text")
    size = octet_length(text).cast("bigint") + 1
    return unnest_row(
        nested, size=size, group_key=col("variant"), row_key=xxhash64(*DOC_KEY_COLUMNS)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | str = "size",
    group_key: Column | str = "group_key",
    row_key: Column | str = "row_key",
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's index within its shard when ordered by a hash of `row_key`.

    Rows with the same `group_key` share a shard. Groups are assigned largest first to the least loaded shard, with ties
    going to the lowest shard id. The largest shard therefore exceeds the smallest by at most one group.

    Groups of equal size are interchangeable, so scheduling runs on a size histogram of fewer than sqrt(2 * total size)
    entries. A null or negative size counts as 0, null keys form a regular group, duplicate rows each get a slot, and
    empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_size = greatest(size, lit(0)).cast("bigint").alias("size")
    df = materialize(
        nest_row(
            df,
            row_size,
            xxhash64(group_key).alias("group"),
            xxhash64(row_key).alias("lot"),
        )
    )
    groups = materialize(
        df.groupBy(col("group").alias("lot")).agg(F.sum("size").alias("group_size"))
    )

    histogram = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    schedule = schedule_groups(
        zip(*(column.to_pylist() for column in histogram.columns)), num_shards
    )
    plan = [
        {
            "group_size": group_size,
            "shards": [*counts],
            "ends": [*accumulate(counts.values())],
        }
        for group_size, counts in schedule
    ]
    shard = col("shards")[F.size(F.filter("ends", lambda end: end <= col("ahead")))]
    group_shards = (
        with_hash_order_offset(groups, "group_size")
        .join(
            df.sparkSession.createDataFrame(
                pa.Table.from_pylist(plan, _SCHEDULE_SCHEMA)
            ),
            "group_size",
        )
        .select(col("lot").alias("group"), shard.alias("shard"))
    )
    assigned = materialize(df.join(group_shards, "group"))
    return unnest_row(
        with_hash_order_offset(assigned, "shard"), shard=col("shard"), slot=col("ahead")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def schedule_groups(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter[int]]]:
    """For each `(size, number of groups)`, largest size first, yield the size and the group count per shard."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, remaining in histogram:
        counts: Counter[int] = Counter()
        while remaining:
            # Shards within one group of the minimum load are filled round-robin, so assign whole rounds at once.
            candidates = [heapq.heappop(heap)]
            while (
                heap
                and len(candidates) < remaining
                and heap[0] < (candidates[0][0] + size, candidates[0][1])
            ):
                candidates.append(heapq.heappop(heap))
            rounds = remaining // len(candidates)
            if heap and size:
                rounds = min(rounds, max(1, (heap[0][0] - candidates[-1][0]) // size))
            for load, shard in candidates:
                counts[shard] += rounds
                heapq.heappush(heap, (load + rounds * size, shard))
            remaining -= rounds * len(candidates)
        yield size, counts
