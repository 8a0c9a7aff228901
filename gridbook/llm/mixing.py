"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

Each source's documents are ordered by a seeded hash, repeated for additional epochs and split into blocks. The output
blocks are allocated to sources by highest quotient, shard by shard, and a source fills each quota with its next blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from gridbook.llm.corpus import WORD_PATTERN, nest_row, unnest_row, text_or_empty
from gridbook.llm.ordering import with_hash_order_offset
from gridbook.operators.relational import join_null_safe
from gridbook.sources.scratch import materialize
from gridbook.sources.tables import create_local_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The block size is reduced until the smallest target spans this many blocks, to limit per-source rounding error.
_BLOCKS_PER_TARGET = 1000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sources in code point order,
    null last. Sources without a weight are excluded. The mix has `scale` times the corpus word count, but no source is
    read more than `max_epochs` times. A corpus with more than `max_sources` sources is rejected, because per-source
    totals are collected to the driver.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 1
    shards: int = 16
    block_words: int = 2048
    seed: int = 0
    max_sources: int = 100_000


def count_words(docs: DataFrame) -> DataFrame:
    """Add a `size` column with the word count, which is 0 for null text."""
    return docs.withColumn(
        "size", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_size`, `target`, `taken` and `spans` to rows with `doc_id`, `source` and `size`.

    `taken` is the number of words sampled from the document, including repeats. `spans` lists them as `shard`, `epoch`,
    `start` and `words`. Every shard matches the target proportions to within a block or two per source.

    Null is treated as a regular source. Documents with a null or zero size are never sampled. Duplicate rows are
    sampled consecutively, and empty input produces empty output. The result depends on the seed but not on row order.
    """
    size = greatest("size", lit(0)).cast("bigint")
    sampling_hash = _sampling_hash(size, config)
    nested = materialize(
        nest_row(
            docs,
            col("source").cast("string").alias("source"),
            size.alias("size"),
            sampling_hash,
        )
    )
    with_offsets = with_hash_order_offset(
        nested.withColumn("source_key", xxhash64("source")), "source_key", col("size")
    )
    with_quotas = join_null_safe(
        with_offsets, broadcast(_plan_source_quotas(nested, config)), ["source"]
    )

    spans_sql = f"""
        flatten(transform(sequence(0, {config.max_epochs - 1}), epoch -> filter(
            transform(quotas, (quota, shard) -> named_struct(
                'shard', shard,
                'epoch', epoch,
                'start', greatest(quota.start - ahead - epoch * source_size, 0),
                'words', least(quota.end - ahead - epoch * source_size, size)
                    - greatest(quota.start - ahead - epoch * source_size, 0))),
            span -> span.words > 0)))
    """
    return unnest_row(
        with_quotas.withColumn("spans", expr(spans_sql)),
        source_size=col("source_size"),
        target=col("target"),
        taken=aggregate("spans.words", lit(0).cast("bigint"), lambda acc, x: acc + x),
        spans=col("spans"),
    )


def mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole rows of `docs`, with one copy for each time a row is sampled.

    A document split by a quota is kept if at least half of it is sampled. Texts are read twice but never shuffled or
    materialized. Rows with no words are never sampled, and rows with the same source, id and size all get as many
    copies as the first of them.
    """
    with_sizes = count_words(nest_row(docs, "doc_id", "source", "text")).drop("text")
    has_words = col("size") > 0
    sampling_hash = _sampling_hash(col("size"), config)
    copies_and_hash = struct(
        expr("cast((2 * taken + size) div (2 * size) as int)").alias("copies"),
        sampling_hash,
    )
    # A source's last epoch ends at a cutoff hash, after which documents get one fewer copy. One row per source suffices.
    cutoffs = (
        mix_sources(with_sizes.drop("row"), config)
        .filter(has_words)
        .groupBy("source")
        .agg(F.max(copies_and_hash).alias("cut"))
    )
    copies = when(
        has_words, col("cut.copies") - (sampling_hash > col("cut.lot")).cast("int")
    )
    joined = join_null_safe(with_sizes, broadcast(materialize(cutoffs)), ["source"])
    return unnest_row(joined.select("row", explode(array_repeat(lit(0), copies))))


def capped_targets(
    weights: Sequence[Fraction], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Allocate `total` in proportion to the weights, redistributing any excess until no target exceeds its cap."""
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Allocate each seat to the highest `votes / (2 * allocated seats + 1)`, breaking ties by lowest index."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # Rounding with a slightly high divisor allocates the top quotients in bulk, leaving only a few seats for the heap.
    bulk_seats = max(0, seats - len(votes))
    allocated = [
        int(Fraction(vote) * bulk_seats / total + Fraction(1, 2)) for vote in votes
    ]
    heap = [
        (-Fraction(vote) / (2 * allocated[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        party = heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            heap, (-Fraction(votes[party]) / (2 * allocated[party] + 1), party)
        )
    return allocated


def _sampling_hash(size: Column, config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", size).alias("lot")


def _plan_source_quotas(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its size, its target and the word range that fills its quota in each shard."""
    totals = dict(
        docs.groupBy("source").sum("size").limit(config.max_sources + 1).collect()
    )
    if len(totals) > config.max_sources:
        raise ValueError(f"The corpus has more than {config.max_sources} sources.")
    sources = sorted(totals, key=lambda source: (source is None, source))
    weights_by_source = (
        config.weights(sources) if callable(config.weights) else config.weights
    )
    weights = [Fraction(weights_by_source.get(source, 0)) for source in sources]
    if (
        min([config.scale, *weights]) < 0
        or min(config.max_epochs, config.shards, config.block_words) < 1
    ):
        raise ValueError(
            "Weights and scale cannot be negative, and epochs, shards and blocks start at 1."
        )

    caps = [config.max_epochs * totals[source] for source in sources]
    targets = capped_targets(
        weights, caps, Fraction(config.scale) * sum(totals.values())
    )
    block_size = max(
        1,
        min(
            [
                config.block_words,
                *(target // _BLOCKS_PER_TARGET for target in targets if target),
            ]
        ),
    )
    n_blocks = round(sum(targets) / block_size)
    # Allocations never decrease as the seat count grows, so each shard's quotas are differences of running totals.
    cumulative = [
        sainte_lague(targets, n_blocks * shard // config.shards)
        for shard in range(config.shards + 1)
    ]
    return create_local_table(
        docs.sparkSession,
        "source string, source_size bigint, target double, quotas array<struct<start: bigint, end: bigint>>",
        [
            (
                source,
                totals[source],
                float(targets[i]),
                [
                    (a[i] * block_size, b[i] * block_size)
                    for a, b in zip(cumulative, cumulative[1:])
                ],
            )
            for i, source in enumerate(sources)
        ],
    )
