"""Skew-aware window functions.

A standard window sorts each group in a single task. That is the cheapest plan until one driver, team or season is too
large for a task. `build_sequences` detects these hot keys and splits only their sorted rows into equal-sized slices.
Windows run per slice, and one summary row per slice carries state forward. The results match a standard window.

    build_sequences(entries, ["driver_id"], ["date", "result_id"]).running_sum(career_points="points").rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from gridbook.operators.relational import find_hot_keys, join_null_safe
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import repartition_if_large, is_small, max_group_rows

ColumnOrName = Column | str
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def build_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    within: DataFrame | None = None,
) -> Sequences:
    """Group `df` by `keys` and sort each group by `order`, which should be unique within the group.

    Unless the input is small, detecting skew takes an extra scan of the key columns. If `df` comes from a join, pass
    a subset of the pre-join key columns as `within` to avoid recomputing it. If `within` has no hot keys, `df` is
    repartitioned by those columns, so a later join on them needs no shuffle.
    """
    if is_small(df):
        return Sequences(df, keys, order)
    max_rows = max_group_rows(df.sparkSession)
    if within is not None and find_hot_keys(within, within.columns, max_rows).isEmpty():
        return Sequences(repartition_if_large(df, *within.columns), keys, order)
    hot_keys = find_hot_keys(df, keys, max_rows)
    if hot_keys.isEmpty():
        return Sequences(repartition_if_large(df, *keys), keys, order)
    df = materialize(df)
    hot_keys = materialize(hot_keys)
    indexed = _add_global_row_index(
        join_null_safe(df, hot_keys, keys, "left_semi"), [*keys, *order]
    )
    sliced = indexed.withColumn("_slice", expr(f"_place div {max_rows}"))
    non_skewed = Sequences(join_null_safe(df, hot_keys, keys, "left_anti"), keys, order)
    return SlicedSequences(sliced, keys, ["_place"], max_rows, non_skewed)


@dataclass(frozen=True)
class Sequences:
    """Window operations over ordered groups that each fit in one task. Chained calls share one shuffle and one sort."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.frame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a transformation that preserves all rows and columns, such as a lookup join."""
        return replace(self, frame=func(self.frame))

    def running_sum(self, **values: ColumnOrName) -> Sequences:
        """Add each value's cumulative sum through the current row. The sum is null until the first non-null value."""
        return self._with(
            {name: F.sum(value).over(self._so_far()) for name, value in values.items()}
        )

    def numbered(self, name: str) -> Sequences:
        """Add a 1-based row number within each group."""
        return self.running_sum(**{name: lit(1)})

    def carry_forward(self, **values: ColumnOrName) -> Sequences:
        """Add forward-filled columns holding the last non-null value up to and including the current row."""
        return self._with(
            {
                name: last(value, True).over(self._so_far())
                for name, value in values.items()
            }
        )

    def total(self, **values: ColumnOrName) -> Sequences:
        """Add each value's sum over the whole group."""
        unbounded_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._with(
            {
                name: F.sum(value).over(unbounded_window)
                for name, value in values.items()
            }
        )

    def nearby(self, max_offset: int, columns: WindowColumns) -> Sequences:
        """Add window columns that look at most `max_offset` rows back or ahead, such as lags and moving averages."""
        return self._with(columns(self._window()))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _with(self, columns: Mapping[str, Column]) -> Sequences:
        return replace(self, frame=self.frame.withColumns(dict(columns)))


@dataclass(frozen=True)
class SlicedSequences(Sequences):
    """Window operations over skewed groups, split into slices of at most `slice_rows` rows.

    Slices are assigned by the global row index `_place`. `others` holds the non-skewed groups.
    """

    slice_rows: int
    others: Sequences

    @property
    def rows(self) -> DataFrame:
        return self.others.rows.unionByName(self.frame.drop("_place", "_slice"))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        return replace(self, frame=func(self.frame), others=self.others.transform(func))

    def running_sum(self, **values: ColumnOrName) -> Sequences:
        frame = self._continue_across_slices(
            super().running_sum(**values),
            summaries={name: F.sum(value) for name, value in values.items()},
            fold=F.sum,
            merge=lambda slice_sum, prefix_sum: coalesce(
                prefix_sum + slice_sum, slice_sum, prefix_sum
            ),
        )
        return replace(self, frame=frame, others=self.others.running_sum(**values))

    def carry_forward(self, **values: ColumnOrName) -> Sequences:
        def last_non_null(value: ColumnOrName) -> Column:
            return max_by(value, when(isnotnull(value), col("_place")))

        frame = self._continue_across_slices(
            super().carry_forward(**values),
            summaries={name: last_non_null(value) for name, value in values.items()},
            fold=lambda summary: last(summary, True),
            merge=coalesce,
        )
        return replace(self, frame=frame, others=self.others.carry_forward(**values))

    def total(self, **values: ColumnOrName) -> Sequences:
        totals = self.frame.groupBy(*self.keys).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        # Include the slice in the join key so that skewed groups stay distributed across partitions.
        per_slice = join_null_safe(
            self.frame.select(*self.keys, "_slice").distinct(), totals, self.keys
        )
        frame = join_null_safe(self.frame, per_slice, [*self.keys, "_slice"])
        return replace(self, frame=frame, others=self.others.total(**values))

    def nearby(self, max_offset: int, columns: WindowColumns) -> Sequences:
        # Replicate boundary rows into neighbouring slices for the window, then keep each only in its original slice.
        first_slice, own_slice, last_slice = (
            expr(f"(_place + {offset}) div {self.slice_rows}")
            for offset in (-max_offset, 0, max_offset)
        )
        replicated = self.frame.withColumn(
            "_slice", explode(sequence(first_slice, last_slice))
        )
        frame = replicated.withColumns(dict(columns(self._window()))).filter(
            col("_slice") == own_slice
        )
        return replace(
            self, frame=frame, others=self.others.nearby(max_offset, columns)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _continue_across_slices(
        self,
        slice_results: Sequences,
        summaries: Mapping[str, Column],
        fold: Callable[[str], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Aggregate the `summaries` of a group's preceding slices with `fold`, then `merge` the result into each row."""
        prefix_columns = {name: f"_carried_{name}" for name in summaries}
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            self.frame.groupBy(*self.keys, "_slice")
            .agg(
                *(
                    summary.alias(prefix_columns[name])
                    for name, summary in summaries.items()
                )
            )
            .withColumns(
                {
                    column: fold(column).over(preceding_window)
                    for column in prefix_columns.values()
                }
            )
            .dropna("all", subset=list(prefix_columns.values()))
        )
        joined = join_null_safe(
            slice_results.frame,
            materialize(prefix_aggregates),
            [*self.keys, "_slice"],
            "left",
        )
        merged = joined.withColumns(
            {
                name: merge(col(name), col(column))
                for name, column in prefix_columns.items()
            }
        )
        return merged.drop(*prefix_columns.values())


def _add_global_row_index(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add `_place`, a 0-based global row index sorted by `order`, without shuffling to a single partition."""
    # Range boundaries are sampled and can change on recomputation, so materialize the ids before using them.
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets, rows_before = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, rows_before - first_id))
        rows_before += row_count
    lookup = broadcast(
        df.sparkSession.createDataFrame(offsets, "_range int, _shift bigint")
    )
    indexed = partitioned.join(lookup, "_range").withColumn(
        "_place", col("_id") + col("_shift")
    )
    return indexed.select(*df.columns, "_place")
