"""A keyed, versioned Parquet table. Each commit writes a new directory, so writes cannot corrupt what readers see.

    <path>/changes/version=<n>/block=<b>/period=<p>/     rows inserted, updated or deleted by commit n
    <path>/snapshots/version=<n>/block=<b>/period=<p>/   the full partition as of commit n, to speed up reads

A partition is one (block, period) pair. A version becomes visible only once its success marker exists. Concurrent
writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, zeroifnull
from pyspark.sql.types import BooleanType, StructType

from gridbook import schemas
from gridbook.operators.relational import join_null_safe, keep_last, union_all
from gridbook.sources import storage
from gridbook.sources.sifting import split_by_hash_filter
from gridbook.sources.sizing import can_write_without_shuffle, materialize_if_large
from gridbook.sources.tables import create_empty_table

NO_VERSION = -1

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_PARTITION_COLUMNS = ["block", "period"]
_METADATA_SCHEMA = schemas.columns(
    live=BooleanType(), version=schemas.INT, block=schemas.BIGINT, period=schemas.INT
)

# The initial load is split into at least _MIN_BLOCKS blocks, or more if a block would exceed _ROWS_PER_BLOCK rows.
_MIN_BLOCKS, _ROWS_PER_BLOCK = 8, 20_000_000

# Number of files a task writes concurrently before it falls back to sorting its rows by partition.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "128")

PartitionKey = tuple[int, int]


class _Layer(NamedTuple):
    """A single write: a change set or a snapshot. A snapshot sorts after the changes of the same version."""

    version: int
    kind: str


@dataclass(eq=False)
class VersionedTable:
    """A table with one row per `keys`. The cost of commits, lookups and compaction scales with the partitions touched.

    `period` is a time bucket such as the year. `position` is a number, such as the series ID, that is range-partitioned
    into blocks. Both are derived from the key columns used for lookups. The block width is computed from the initial
    load, is at least `min_block_width`, and is stored with the table.

    If `members` is set, a key can have multiple rows, sorted by those columns. A commit replaces all rows of a key
    without reading the existing ones.

    A partition is compacted once it has `snapshot_every` commits on top of its base layer. Data superseded by the
    previous snapshot is then deleted, provided this instance wrote it and it is older than `needed_from`. Lagging by
    one snapshot gives in-flight readers time to finish.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period: Column | None = None
    snapshot_every: int = 20
    position: Column | None = None
    min_block_width: int = 16
    members: Sequence[str] = ()
    needed_from: float = field(default=math.inf, init=False)
    _shelves_of: dict[_Layer, set[PartitionKey]] = field(
        default_factory=dict, init=False
    )
    _written_here: set[_Layer] = field(default_factory=set, init=False)

    def latest(self) -> int:
        """Return the latest committed version, or `NO_VERSION` if there is none."""
        return max(
            (layer.version for layer in self._layers(_CHANGES)), default=NO_VERSION
        )

    def commit(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Atomically delete the keys in `replacing`, then upsert `rows`, which must be unique per key and member."""
        layer = _Layer(self.latest() + 1, _CHANGES)
        changes = rows.select(*self.schema.names, lit(True).alias("live"))
        if replacing is not None:
            changes = union_all(
                [changes, replacing.select(*self.keys, lit(False).alias("live"))]
            )
        self._choose_block_width(changes)
        self._write(changes, layer)

        layers_by_partition = self._stacks()
        to_compact = {
            partition: layers_by_partition[partition]
            for partition in self._shelves_of[layer]
            if len(layers_by_partition[partition]) > self.snapshot_every
        }
        if to_compact:
            self._write(
                self._current(to_compact).withColumn("live", lit(True)),
                _Layer(layer.version, _SNAPSHOTS),
            )
            self._free(
                {partition: layers[0] for partition, layers in to_compact.items()},
                min(self.needed_from, layer.version),
            )

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted by a commit. Set `needed_from` to protect older versions from cleanup."""
        layer = _Layer(version, _CHANGES)
        return self._live(
            self._read(
                (layer, partition) for partition in self._layers(_CHANGES)[layer]
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._stacks())

    def lookup(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the current rows that match `keys_df`, which has some or all of the key columns.

        With `exact=False` the result may include other current rows, which saves a shuffle if the caller joins anyway.
        """
        layers_by_partition = self._stacks()
        if not layers_by_partition:
            return self._current(layers_by_partition)
        requested_partitions = map(
            tuple, keys_df.select(*self._shelf_columns()).distinct().collect()
        )
        layers_by_partition = {
            partition: layers_by_partition[partition]
            for partition in requested_partitions
            if partition in layers_by_partition
        }
        rows = self._read(
            (layer, partition)
            for partition, layers in layers_by_partition.items()
            for layer in layers
        )
        candidates, _ = split_by_hash_filter(rows, keys_df, *self._place())
        matched = (
            join_null_safe(candidates, keys_df.distinct(), keys_df.columns, "left_semi")
            if exact
            else candidates
        )
        return self._live(
            self._newest(matched)
            if any(layers[1:] for layers in layers_by_partition.values())
            else matched
        )

    def _current(
        self, layers_by_partition: dict[PartitionKey, list[_Layer]]
    ) -> DataFrame:
        """Return the current rows of the given partitions. Only keys changed since the base layer need merging."""
        base = self._read(
            (layers[0], partition) for partition, layers in layers_by_partition.items()
        )
        if not any(layers[1:] for layers in layers_by_partition.values()):
            return self._live(base)
        changes = self._read(
            (layer, partition)
            for partition, layers in layers_by_partition.items()
            for layer in layers[1:]
        )
        changed_keys = (
            materialize_if_large(changes.select(*self.keys).distinct())
            if self.members
            else changes
        )
        candidates, unchanged = split_by_hash_filter(base, changed_keys, *self._place())
        # A single commit needs no deduplication: its rows are unique, and an upsert overrides its key's tombstone.
        latest_changes = (
            self._newest(changes)
            if any(layers[2:] for layers in layers_by_partition.values())
            else changes
        )
        return self._live(
            union_all(
                [
                    unchanged,
                    candidates.join(changed_keys, list(self.keys), "left_anti"),
                    latest_changes,
                ]
            )
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self.members:
            latest_versions = rows.groupBy(*self.keys).agg(
                F.max("version").alias("version")
            )
            return join_null_safe(
                rows, latest_versions, [*self.keys, "version"], "left_semi"
            )
        return keep_last(rows, self.keys, ["version", "live"])

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("live").select(self.schema.names)

    def _stacks(self) -> dict[PartitionKey, list[_Layer]]:
        """Map each partition to its base layer (latest snapshot or first commit), followed by any later commits."""
        layers_by_partition: dict[PartitionKey, list[_Layer]] = {}
        for layer, partitions in sorted(
            (self._layers(_CHANGES) | self._layers(_SNAPSHOTS)).items()
        ):
            for partition in partitions:
                layers_by_partition[partition] = (
                    [layer]
                    if layer.kind == _SNAPSHOTS
                    else [*layers_by_partition.get(partition, []), layer]
                )
        return layers_by_partition

    def _layers(self, kind: str) -> dict[_Layer, set[PartitionKey]]:
        """Map each completed layer of the given kind to its partitions. Partition listings are cached."""
        layers = [
            _Layer(n, kind)
            for n in storage.list_numeric_suffixes(
                self.spark, f"{self.path}/{kind}", prefix="version="
            )
        ]
        for layer in layers:
            if layer not in self._shelves_of and storage.is_complete(
                self.spark, self._folder(layer)
            ):
                listing = "\n".join(
                    storage.glob_paths(
                        self.spark, f"{self._folder(layer)}/block=*/period=*"
                    )
                )
                partitions = re.findall(
                    r"block=(-?\d+)/period=(-?\d+)$", listing, re.MULTILINE
                )
                self._shelves_of[layer] = {
                    (int(block), int(period)) for block, period in partitions
                }
        return {
            layer: self._shelves_of[layer]
            for layer in layers
            if layer in self._shelves_of
        }

    def _folder(self, layer: _Layer, partition: PartitionKey | None = None) -> str:
        layer_path = f"{self.path}/{layer.kind}/version={layer.version}"
        return (
            f"{layer_path}/block={partition[0]}/period={partition[1]}"
            if partition
            else layer_path
        )

    def _read(
        self, layer_partitions: Iterable[tuple[_Layer, PartitionKey]]
    ) -> DataFrame:
        partitions_by_layer = defaultdict(set)
        paths_by_kind = defaultdict(list)
        for layer, partition in layer_partitions:
            partitions_by_layer[layer].add(partition)
        for layer, partitions in partitions_by_layer.items():
            is_full_layer = partitions == self._shelves_of[layer]
            paths_by_kind[layer.kind] += (
                [self._folder(layer)]
                if is_full_layer
                else [self._folder(layer, key) for key in partitions]
            )
        schema = schemas.merge_schemas(self.schema, _METADATA_SCHEMA)
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/{kind}")
            .parquet(*paths)
            for kind, paths in paths_by_kind.items()
        ]
        return union_all(dfs or [create_empty_table(self.spark, schema)])

    def _write(self, rows: DataFrame, layer: _Layer) -> None:
        output_df = rows.select("*", *self._shelf_columns())
        skip_shuffle = layer == _Layer(0, _CHANGES) and can_write_without_shuffle(
            output_df, *_PARTITION_COLUMNS
        )
        if self.position is not None and not skip_shuffle:
            output_df = output_df.hint(
                "rebalance", *_PARTITION_COLUMNS
            ).sortWithinPartitions(*_PARTITION_COLUMNS, *self.keys, *self.members)
        with (
            storage.setting(rows.sparkSession, *_CONCURRENT_WRITERS_CONF)
            if skip_shuffle
            else nullcontext()
        ):
            output_df.write.parquet(
                self._folder(layer), mode="overwrite", partitionBy=_PARTITION_COLUMNS
            )
        self._written_here.add(layer)

    def _free(
        self, oldest_retained: dict[PartitionKey, _Layer], before_version: float
    ) -> None:
        for layer in [
            layer for layer in self._written_here if layer.version < before_version
        ]:
            partitions = self._shelves_of[layer]
            for partition in [
                partition
                for partition in partitions
                if partition in oldest_retained and layer < oldest_retained[partition]
            ]:
                storage.remove(self.spark, self._folder(layer, partition))
                partitions.remove(partition)
            if not partitions:
                storage.remove(self.spark, self._folder(layer))
                self._written_here.remove(layer)

    def _place(self) -> list[Column]:
        return [lit(value).cast("bigint") for value in (self.position, self.period)]

    def _shelf_columns(self) -> list[Column]:
        block = (
            lit(0)
            if self.position is None
            else floor(self.position / (self._block_width() or 1))
        )
        period = lit(0) if self.period is None else self.period
        return [zeroifnull(block).alias("block"), zeroifnull(period).alias("period")]

    def _block_width(self) -> int | None:
        return min(
            storage.list_numeric_suffixes(
                self.spark, self.path, prefix="_block-width-"
            ),
            default=None,
        )

    def _choose_block_width(self, rows: DataFrame) -> None:
        if self.position is not None and self._block_width() is None:
            row_count, position_span = rows.agg(
                count("*"), zeroifnull(F.max(self.position) - F.min(self.position)) + 1
            ).first()
            if row_count:
                width = max(
                    self.min_block_width,
                    math.ceil(
                        position_span / max(_MIN_BLOCKS, row_count / _ROWS_PER_BLOCK)
                    ),
                )
                storage.touch(self.spark, f"{self.path}/_block-width-{width}")
