"""Pack complete races into tiles so each iteration shuffles one value per driver and tile instead of every finish.

Each tile dictionary-encodes its driver ids. Finishes are sorted by race and descending position, and stored as two
arrays: `slots` holds the dictionary indices, and `marks` flags the start of each position or race.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, desc, posexplode, spark_partition_id

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEW_POSITION, _NEW_RACE = 1, 2


def pack_tiles(finishes: DataFrame) -> DataFrame:
    """Pack each partition of `finishes` (`race_id`, `id`, `position`) into a tile. Races must not span partitions."""
    sorted_finishes = finishes.sortWithinPartitions(
        "race_id", desc("position")
    ).withColumn("tile", spark_partition_id())
    return sorted_finishes.mapInArrow(
        _pack_partition,
        "tile int, slots binary, marks binary, ids array<string>, losses array<bigint>",
    )


def driver_slots(tiles: DataFrame) -> DataFrame:
    """Return one row per `tile` and driver `id`, with the driver's `slot` and `losses` in that tile."""
    exploded = tiles.select(
        "tile", posexplode(arrays_zip("ids", "losses")).alias("slot", "seat")
    )
    return exploded.select("tile", "slot", col("seat.ids").alias("id"), "seat.losses")


def sum_contributions(tiles: DataFrame, stakes: DataFrame) -> DataFrame:
    """For each tile and driver `id`, sum the `stake` of every opponent who finished behind them as `collected`."""
    return (
        tiles.groupBy("tile")
        .cogroup(stakes.groupBy("tile"))
        .applyInArrow(_sum_tile_contributions, "id string, collected double")
    )


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = list(batches)
    if not buffered:
        return
    finishes = pa.Table.from_batches(buffered)
    encoded_ids = finishes["id"].combine_chunks().dictionary_encode()
    race_ids = finishes["race_id"].to_numpy()
    positions = finishes["position"].to_numpy()
    boundaries = np.full(len(race_ids), _NEW_RACE, np.int8)
    boundaries[1:] = np.where(
        race_ids[1:] != race_ids[:-1],
        _NEW_RACE,
        (positions[1:] != positions[:-1]) * _NEW_POSITION,
    )
    slots = encoded_ids.indices.to_numpy().astype("<i4")
    num_ahead = _run_ends(boundaries == _NEW_RACE) - _run_ends(
        boundaries >= _NEW_POSITION
    )
    yield pa.record_batch(
        {
            "tile": pa.array([finishes["tile"][0].as_py()], pa.int32()),
            "slots": [slots.tobytes()],
            "marks": [boundaries.tobytes()],
            "ids": pa.ListArray.from_arrays(
                [0, len(encoded_ids.dictionary)], encoded_ids.dictionary
            ),
            "losses": [np.bincount(slots, num_ahead).astype(np.int64)],
        }
    )


def _sum_tile_contributions(tile: pa.Table, stakes: pa.Table) -> pa.Table:
    ids = tile["ids"][0].values
    slots = np.frombuffer(tile["slots"][0].as_py(), "<i4")
    boundaries = np.frombuffer(tile["marks"][0].as_py(), np.int8)
    contributions = np.zeros(len(ids))
    contributions[stakes["slot"].to_numpy()] = stakes["stake"].to_numpy()
    prefix_sums = np.concatenate([[0.0], contributions[slots].cumsum()])
    sum_behind = (
        prefix_sums[_run_starts(boundaries >= _NEW_POSITION)]
        - prefix_sums[_run_starts(boundaries == _NEW_RACE)]
    )
    return pa.table({"id": ids, "collected": np.bincount(slots, sum_behind)})


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start)[is_run_start.cumsum() - 1]


def _run_ends(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        is_run_start.cumsum()
    ]
