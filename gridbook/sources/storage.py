"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches Spark's output: part files, markers and temporary data from unfinished attempts.
_SPARK_OUTPUT_GLOB = "{part-,_}*"


def resolve_hadoop_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def count_entries(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the counts of Spark-written and other entries in a directory. A file path counts as one entry."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0, 0
    _, pattern = resolve_hadoop_path(spark, f"{path}/{_SPARK_OUTPUT_GLOB}")
    spark_count = len(file_system.globStatus(pattern))
    return spark_count, len(file_system.listStatus(hadoop_path)) - spark_count


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(hadoop_path)
    ]


def list_numeric_suffixes(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of directory entries named `<prefix><number>`, in ascending order."""
    suffixes = (
        entry.rpartition(f"/{prefix}")[2]
        for entry in glob_paths(spark, f"{path}/{prefix}*")
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, for example during a write."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def require_replaceable(path: str, df: DataFrame) -> None:
    """Raise `ValueError` if overwriting `path` would delete input files of `df` or files that Spark did not write."""
    spark = df.sparkSession
    spark_count, non_spark_count = count_entries(spark, path)
    if non_spark_count:
        raise ValueError(
            f"Not replacing {path}: it holds files that Spark did not write."
        )
    if not spark_count:
        return
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    target_prefix = f"{file_system.makeQualified(hadoop_path).toUri().getRawPath()}/"
    if any(urlparse(file).path.startswith(target_prefix) for file in df.inputFiles()):
        raise ValueError(f"Not replacing {path}: the new rows are read from it.")


def reads_at_most(df: DataFrame, max_bytes: int, max_files: int = 64) -> bool:
    """Return whether `df` reads 1 to `max_files` files totaling at most `max_bytes`. Runs no Spark job."""
    files = df.inputFiles()
    return 0 < len(files) <= max_files and _size(df.sparkSession, files) <= max_bytes


def input_bytes(df: DataFrame, max_files: int = 64) -> float:
    """Return the total input file size, estimated by sampling if there are many files. Runs no Spark job."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // max_files + 1]
    return (
        _size(df.sparkSession, sampled_files) * len(files) / max(len(sampled_files), 1)
    )


def _size(spark: SparkSession, files: list[str]) -> int:
    resolved_paths = (
        resolve_hadoop_path(spark, spark._jvm.java.net.URI(file)) for file in files
    )
    return sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )
