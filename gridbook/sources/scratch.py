"""Scratch space for intermediate tables, shared by all executors.

The library uses a dedicated subdirectory of `spark.checkpoint.dir`, deleted when the application exits. Nothing else in
the checkpoint directory is modified.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from gridbook.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task writes up to this many files concurrently before falling back to sorting its rows by partition column.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "32")

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    parent_dir = _scope_dir.get() or _get_application_dir(
        spark.sparkContext, _get_shared_dir(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in a long-running stream."""
    scope_path = scratch_path(spark, "scope")
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        storage.remove(spark, scope_path)


def materialize(
    rows: DataFrame, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Write `rows` to scratch space and read them back, so that they are computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get column pruning and
    accurate size statistics for choosing join strategies.

    `partition_by` partitions the output, so that filters on that column prune partitions. For a low-cardinality column,
    disable `rebalance` to write the rows from their current partitions, without a shuffle or a sort.
    """
    path = scratch_path(rows.sparkSession, "rows")
    if rebalance:
        return _write_and_reload(
            rows.hint("rebalance", partition_by) if partition_by else rows,
            path,
            partition_by,
        )
    with storage.setting(rows.sparkSession, *_CONCURRENT_WRITERS_CONF):
        return _write_and_reload(rows, path, partition_by)


def materialize_in_scope(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute()`, then delete the intermediate scratch data that it created."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest `kept` checkpoints."""

    def __init__(self, kept: int = 1) -> None:
        self._kept = kept
        self._paths: list[str] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, which may be derived from the previous checkpoint."""
        path = scratch_path(rows.sparkSession, "state")
        checkpointed_df = _write_and_reload(rows, path)
        self._paths.append(path)
        if len(self._paths) > self._kept:
            storage.remove(rows.sparkSession, self._paths.pop(0))
        return checkpointed_df


def cache_partitioned_by(
    exit_stack: ExitStack, df: DataFrame, join_key: str, num_partitions: int
) -> DataFrame:
    """Cache `df` partitioned by `join_key`, so only the other side shuffles. Lost partitions are rebuilt from `df`."""
    cached_df = (
        df.repartition(num_partitions, join_key)
        .sortWithinPartitions(join_key)
        .persist()
    )
    exit_stack.callback(cached_df.unpersist)
    # The planner relies on a cache's partitioning and ordering only after the cache is populated.
    cached_df.count()
    return cached_df


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    # Have Spark delete the query's shuffle files when it ends, rather than at a later garbage collection.
    with storage.setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@functools.cache
def _get_application_dir(context: SparkContext, shared: str) -> str:
    app_dir = f"{shared}/gridbook-{uuid.uuid4().hex}"
    file_system, hadoop_path = storage.resolve_hadoop_path(context, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir
