"""Base class and helpers for live tables: query startup, checkpointing and stream sources."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridbook.sources.scratch import scratch_path, scratch_scope
from gridbook.sources.sizing import repartition_if_small


class LiveTable(ABC):
    """A table stored under `path` and updated by a streaming query.

    Spark replays an interrupted micro-batch on restart. `apply` is idempotent, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Run every `trigger_interval` (e.g. '1 minute'), else until caught up."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(stream).awaitTermination()
        return self.read()

    def _on_batch(self, batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(schema.names)


def replay_as_stream(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as about `batches` micro-batches, in arbitrary order. For backfills and dry runs."""
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "replay")
    key = df.columns[0]
    bucket = pmod(xxhash64(key), lit(batches))
    repartition_if_small(df, key).withColumn("share", bucket).write.partitionBy(
        "share"
    ).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_stream(spark, path, df.schema, math.ceil(num_files / batches))
