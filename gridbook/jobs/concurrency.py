"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Outcome = TypeVar("Outcome")


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Outcome]
) -> dict[str, Outcome]:
    """Call `action` concurrently for each name. Waits for all calls to finish, then raises the first failure, if any."""
    futures = {}
    with ThreadPoolExecutor() as pool:
        for name in names:
            # Each thread gets its own copy of the caller's scratch scope and Spark job properties.
            futures[name] = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
    return {name: future.result() for name, future in futures.items()}
