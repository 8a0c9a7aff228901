"""Tuning heuristics based on input size. They affect the cost of a plan, never its result."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, spark_partition_id

from gridbook.sources.scratch import materialize
from gridbook.sources.storage import input_bytes, reads_at_most

MAX_GROUP_ROWS_KEY = "spark.gridbook.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000

# Approximate size of a raw table row in Parquet.
_BYTES_PER_ROW = 16

# Minimum input that justifies the overhead of a task, regardless of the group size limit.
_MIN_TASK_BYTES = 1024 * 1024

# A file is too small if it contains less than this fraction of the per-task row limit.
_MIN_FILE_FRACTION = 0.05

# By default Spark reads files in splits of at least 4 MB.
_HALF_SPLIT_BYTES = 2 * 1024 * 1024


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort or buffer."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of `df` fit in about one task, so scaling safeguards are not worth their cost."""
    return reads_at_most(df, max_group_rows(df.sparkSession) * _BYTES_PER_ROW)


def is_large(df: DataFrame) -> bool:
    """Return whether the input files of `df` are known to be too large for one task."""
    return (
        not df.isStreaming
        and input_bytes(df) > max_group_rows(df.sparkSession) * _BYTES_PER_ROW
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed twice `max_group_rows`."""
    spark = df.sparkSession
    bytes_per_task = max(2 * max_group_rows(spark) * _BYTES_PER_ROW, _MIN_TASK_BYTES)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(input_bytes(df) / bytes_per_task),
    )


def repartition_if_large(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a large input by `keys` into partitions of bounded size. The keys must not be skewed.

    Downstream aggregations and windows on these keys, or a superset of them, then need no extra shuffle.
    """
    return df.repartition(estimate_num_partitions(df), *keys) if is_large(df) else df


def can_write_without_shuffle(df: DataFrame, *partition_columns: str) -> bool:
    """Return whether `df` is large and a write partitioned by `partition_columns` avoids small files unshuffled."""
    if not is_large(df):
        return False
    (avg_rows_per_file,) = (
        df.groupBy(spark_partition_id(), *partition_columns)
        .count()
        .agg(avg("count"))
        .first()
    )
    return (avg_rows_per_file or 0) >= max_group_rows(
        df.sparkSession
    ) * _MIN_FILE_FRACTION


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a plan reads more than once, unless its input is small enough to recompute."""
    return df if is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a few small files by `key` to use all cores for costly per-row work. Larger inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = not df.isStreaming and reads_at_most(
        df, cores * _HALF_SPLIT_BYTES, max_files=cores // 2
    )
    return df.repartition(cores, key) if has_few_splits else df
