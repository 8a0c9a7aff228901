"""Track the current version of each result and maintain aggregates through additions and retractions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull
from pyspark.sql.types import DoubleType, StructField, StructType

from gridbook import schemas
from gridbook.functions.racing import result_series, result_year
from gridbook.operators.relational import keep_first, keep_last
from gridbook.sources.sizing import is_large
from gridbook.sources.versioned import NO_VERSION, VersionedTable

_KEY = "result_id"

# Totals are rounded to this many decimals so that retracting a value such as 0.1 leaves no floating-point error.
_DECIMALS = 10


class ResultLedger:
    """Stores the first or last row per result_id, ordered by `order_by`, across all batches.

    A commit contains only inserted and updated rows, with their previous values in `replaced`. Upserts are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order_by: Sequence[str],
        last_wins: bool,
    ):
        self._columns = schema.names
        self._values = [name for name in schema.names if name != _KEY]
        self._order_by = order_by
        self._last_wins = last_wins
        replaced_schema = schemas.columns(
            replaced=schemas.select_fields(schema, *self._values)
        )
        table_schema = schemas.merge_schemas(schema, replaced_schema)
        self.table = VersionedTable(
            spark, path, table_schema, [_KEY], result_year(), position=result_series()
        )

    def seed(self, rows: DataFrame) -> None:
        """Bootstrap the ledger from rows with unique IDs. No-op if it already has a commit."""
        if self.table.latest() == NO_VERSION:
            self._commit_new(rows)

    def offer(self, batch: DataFrame) -> None:
        """Upsert the rows of the batch that are new or supersede the stored row."""
        deduplicated = (keep_last if self._last_wins else keep_first)(
            batch.select(self._columns), [_KEY], self._order_by
        )
        if self.table.latest() == NO_VERSION:
            self._commit_new(deduplicated)
            return
        sort_key = struct(*self._order_by)
        existing_sort_key = col("standing")
        existing = self.table.lookup(batch.select(_KEY), exact=not is_large(batch))
        existing = existing.select(
            _KEY, sort_key.alias("standing"), self._remembered().alias("replaced")
        )
        supersedes = (
            sort_key > existing_sort_key
            if self._last_wins
            else sort_key < existing_sort_key
        )
        self.table.commit(
            deduplicated.join(existing, _KEY, "left").filter(
                existing_sort_key.isNull() | supersedes
            )
        )

    def unapplied(self, downstream: VersionedTable) -> Iterator[DataFrame]:
        """Yield a changelog per commit not yet applied to `downstream`: `sign` is 1 for new rows, -1 for replaced ones.

        The downstream table must commit once per changelog. Keeping the two tables' versions aligned applies every
        change exactly once, even if the job stopped between their writes.
        """
        addition = struct(lit(1).alias("sign"), struct(*self._values).alias("row"))
        retraction = struct(lit(-1).alias("sign"), col("replaced").alias("row"))
        self.table.needed_from = start_version = downstream.latest() + 1
        for version in range(start_version, self.table.latest() + 1):
            changelog = self.table.changes(version).select(
                inline(array(addition, retraction))
            )
            yield changelog.filter(col("row").isNotNull()).select("sign", "row.*")

    def _remembered(self) -> Column:
        """Return the values of a superseded row to store in the new row's `replaced` column."""
        return struct(*self._values)

    def _commit_new(self, rows: DataFrame) -> None:
        self.table.commit(
            rows.withColumn(
                "replaced", lit(None).cast(self.table.schema["replaced"].dataType)
            )
        )


class SeededLedger(ResultLedger):
    """A ledger whose `replaced` column retains the original seed row across updates, or null if there was none.

    Seed rows are identified by a null in the first `order_by` column.
    """

    def _remembered(self) -> Column:
        return when(col(self._order_by[0]).isNull(), super()._remembered()).otherwise(
            col("replaced")
        )


def net_count(condition: Column | None = None) -> Column:
    """Aggregate a changelog into the net change in the number of rows matching `condition`."""
    return F.sum(
        "sign" if condition is None else when(condition, col("sign")).otherwise(0)
    )


def net_sum(value: Column) -> Column:
    """Aggregate a changelog into the net change in the sum of `value`, treating null as 0."""
    return zeroifnull(F.sum(value * col("sign")))


def apply_deltas(
    existing: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each metric in `deltas` to the column of the same name in `existing`, per key."""

    def sum_metric(metric: StructField) -> Column:
        total = F.sum(metric.name)
        return (
            F.round(total, _DECIMALS)
            if isinstance(metric.dataType, DoubleType)
            else total
        ).alias(metric.name)

    aggregations = [
        sum_metric(field) for field in deltas.schema if field.name not in keys
    ]
    return (
        existing.select(deltas.columns)
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*aggregations)
    )
