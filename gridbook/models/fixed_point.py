"""Solve x = step(x) for a vector x that lives in a DataFrame.

Plain iteration needs a pass over the data for each small gain. Anderson acceleration (Walker and Ni, 2011) mixes the
last few steps so that their residuals cancel, which here takes half to a third as many passes. Only the inner products
of those residuals leave the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    get,
    lit,
    zip_with,
)

from gridbook.sources.scratch import (
    IterationCheckpointer,
    cache_partitioned_by,
    materialize,
)

Step = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """The iteration ran out of steps before it met the tolerance."""


def fixed_point(
    start: DataFrame,
    step: Step,
    tolerance: float,
    memory: int = 8,
    max_steps: int = 300,
    partitions: int | None = None,
) -> DataFrame:
    """Iterate from `start` until `step` moves no value by more than `tolerance`, and return that last step.

    `start` has the columns `id` and `value`, and any others that should travel along. `step` maps such a table to the
    `id` and next `value` of each of its rows.

    For a long vector, give `partitions`. Each step is then stored once and cached by `id` in that many partitions,
    instead of being shuffled and written again with each of the next `memory` steps.
    """
    if partitions is None:
        store = IterationCheckpointer().materialize
        return _iterate(store(start), step, store, tolerance, memory, max_steps)
    with ExitStack() as cached:
        steps = _CachedSteps(cached, materialize(start), memory, partitions)
        return materialize(
            _iterate(steps.start, step, steps.store, tolerance, memory, max_steps)
        )


class _CachedSteps:
    """The last steps as a table each, all in one layout, so that joining them moves nothing."""

    def __init__(
        self, until: ExitStack, start: DataFrame, memory: int, partitions: int
    ):
        self._until = until
        self._memory = memory
        self._partitions = partitions
        self._files = IterationCheckpointer(memory)
        self._tables = []
        self.start = cache_partitioned_by(until, start, "id", partitions)

    def store(self, history: DataFrame) -> DataFrame:
        """Store the newest of the `steps` and `residuals`, and return the history as read from the stored tables."""
        newest = history.select(
            "id", col("steps")[0].alias("step"), col("residuals")[0].alias("residual")
        )
        self._tables.insert(
            0,
            cache_partitioned_by(
                self._until, self._files.materialize(newest), "id", self._partitions
            ),
        )
        if len(self._tables) > self._memory:
            self._tables.pop().unpersist()
        rows, ages = self.start, range(len(self._tables))
        for age, table in enumerate(self._tables):
            rows = rows.join(
                table.toDF("id", f"steps_{age}", f"residuals_{age}").hint("merge"), "id"
            )
        arrays = (
            array(*(f"{name}_{age}" for age in ages)).alias(name)
            for name in ("steps", "residuals")
        )
        return rows.select(*self.start.columns, *arrays).drop("value")


def _iterate(
    start: DataFrame,
    step: Step,
    store: Step,
    tolerance: float,
    memory: int,
    max_steps: int,
) -> DataFrame:
    nothing = array().cast("array<double>")
    state = start.withColumns({"steps": nothing, "residuals": nothing})
    if state.isEmpty():
        return state.select(start.columns)

    # Each row remembers its last steps and their residuals, newest first.
    newest = {"steps": col("stepped"), "residuals": col("stepped") - col("value")}
    remembered = {
        name: F.slice(array_prepend(name, value), 1, memory)
        for name, value in newest.items()
    }
    residuals = [get("residuals", age) for age in range(memory)]
    figures = [
        F.max(F.abs(residuals[0])).alias("largest"),
        *(
            F.sum(residuals[0] * residual).alias(f"product_{age}")
            for age, residual in enumerate(residuals)
        ),
    ]

    products = np.empty((0, 0))
    for _ in range(max_steps):
        observation = Observation()
        stepped = (
            step(state.select(start.columns)).toDF("id", "stepped").join(state, "id")
        )
        observed = (
            stepped.withColumns(remembered)
            .drop("stepped", "value")
            .observe(observation, *figures)
        )
        history = store(observed)
        measured = observation.get
        if measured["largest"] <= tolerance:
            return history.withColumn("value", col("steps")[0]).select(start.columns)

        products = np.pad(products, (1, 0))[:memory, :memory]
        products[0, :] = products[:, 0] = [
            measured[f"product_{age}"] for age in range(len(products))
        ]
        weighted = zip_with(
            "steps",
            lit(_mixing_weights(products)),
            lambda value, weight: value * weight,
        )
        state = history.withColumn(
            "value", aggregate(weighted, lit(0.0), lambda total, term: total + term)
        )
    raise ConvergenceError(
        f"Values still move by more than {tolerance} after {max_steps} steps."
    )


def _mixing_weights(products: np.ndarray) -> list[float]:
    """The weights, summing to 1, whose mix of the residuals is shortest."""
    lengths = np.sqrt(np.diag(products))
    damped = products / np.outer(lengths, lengths) + 1e-10 * np.eye(len(lengths))
    weights = np.linalg.solve(damped, 1 / lengths) / lengths
    return (weights / weights.sum()).tolist()
