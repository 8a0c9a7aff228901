"""Generic DataFrame helpers: deduplication, unions by name, null-safe joins and row counts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to Parquet scans."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block filter pushdown, which would re-evaluate it."""
    return explode(array(expr))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return _deduplicate(rows, keys, order_by, min_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`."""
    return _deduplicate(rows, keys, order_by, max_by)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Using an aggregate reduces heavily duplicated keys map-side, before the shuffle.
    values = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_kept")
    )
    return deduplicated.select(
        [name if name in keys else f"_kept.{name}" for name in rows.columns]
    )


def merge_keep_first(
    batches: Sequence[DataFrame], keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Union batches by name and deduplicate on `keys`, preferring the earliest batch, then the first by `order_by`."""
    combined = union_all(
        batch.withColumn("_batch", lit(index)) for index, batch in enumerate(batches)
    )
    return keep_first(combined, keys, ["_batch", *order_by]).drop("_batch")


def append_new_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Append new keys, like `merge_keep_first`. `existing` must have unique keys, and only its keys are shuffled."""
    new_rows = keep_first(batch, keys, order_by).join(existing, list(keys), "left_anti")
    return union_all([existing, new_rows])


def join_null_safe(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their source rows. Null keys match each other, as they do in `groupBy`.

    Prefer this to a plain join when keys may be skewed. A plain join would reuse the aggregate's partitioning, and
    adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        aggregates.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def find_hot_keys(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys that occur in more than `threshold` rows."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > threshold)
        .select(*keys)
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
