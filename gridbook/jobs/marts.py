"""Build seven Parquet marts, `<processed_dir>/<mart>.parquet`, from the four raw CSV tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gridbook.jobs.concurrency import run_concurrently
from gridbook.jobs.master import load_csv_table
from gridbook.operators import marts
from gridbook.operators.relational import union_all
from gridbook.sources import storage
from gridbook.sources.csv_lines import read_csv_lines
from gridbook.sources.csv_tables import (
    raw_path,
    require_raw_tables,
    scan_raw_table,
    sink_csv,
)
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.sizing import repartition_if_small
from gridbook.sources.tables import (
    RawTables,
    read_output_table,
    sink_parquet,
    table_path,
)

log = logging.getLogger(__name__)


class MartSpec(NamedTuple):
    """A mart's build function, its inputs (raw tables or shared aggregates) and the measure totaled in its summary."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    measure: str


_DRIVER_FIGURES = "driver_figures"
_CONSTRUCTOR_FIGURES = "constructor_figures"
_CONSTRUCTOR_INPUTS = ("results", "constructors", _CONSTRUCTOR_FIGURES)
_PROGRESSION = "driver_points_progression"

# Aggregates shared by several marts, each with its raw input tables.
_SHARED_AGGREGATES = {
    _DRIVER_FIGURES: (marts.driver_figures, ("results", "drivers")),
    _CONSTRUCTOR_FIGURES: (marts.constructor_figures, ("results", "constructors")),
}

MARTS = {
    "driver_standings": MartSpec(
        marts.standings_from_figures, (_DRIVER_FIGURES,), "total_points"
    ),
    "constructor_standings": MartSpec(
        marts.constructor_standings, _CONSTRUCTOR_INPUTS, "total_points"
    ),
    "driver_wins": MartSpec(marts.wins_from_figures, (_DRIVER_FIGURES,), "wins"),
    _PROGRESSION: MartSpec(
        marts.driver_points_progression,
        ("results", "races", "drivers"),
        "cumulative_points",
    ),
    "driver_consistency": MartSpec(
        marts.consistency_from_figures, (_DRIVER_FIGURES,), "position_variance"
    ),
    "constructor_reliability": MartSpec(
        marts.constructor_reliability, _CONSTRUCTOR_INPUTS, "reliability_score"
    ),
    "points_efficiency": MartSpec(
        marts.efficiency_from_figures, (_DRIVER_FIGURES,), "points_efficiency"
    ),
}

_USED_COLUMNS = {
    "drivers": marts.DRIVER_COLUMNS,
    "constructors": marts.CONSTRUCTOR_COLUMNS,
    "races": ("race_id", "round", "name"),
    "results": (
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "position_text",
        "points",
    ),
}


def export_raw_tables(tables: RawTables, raw_dir: str) -> None:
    """Write the four raw tables as CSV, the input format of `build_marts`."""
    tables_by_name = tables._replace(
        results=repartition_if_small(tables.results, "result_id")
    )._asdict()
    run_concurrently(
        tables.results.sparkSession,
        tables_by_name,
        lambda entity: sink_csv(tables_by_name[entity], raw_path(raw_dir, entity)),
    )


def build_marts(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    mart_names: Collection[str] = tuple(MARTS),
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Overwrite the named marts. Raises `MissingTableError` before any write if a raw table is missing or incomplete.

    Lines in external CSV files that do not match their header go to `<processed_dir>/quarantine/<entity>_lines.parquet`.
    """
    require_raw_tables(spark, raw_dir)
    required_aggs = [
        agg_name
        for agg_name in _SHARED_AGGREGATES
        if any(agg_name in MARTS[name].inputs for name in mart_names)
    ]
    scan_counts = Counter(
        entity
        for agg_name, (_, inputs) in _SHARED_AGGREGATES.items()
        if agg_name in required_aggs
        for entity in inputs
    )
    if _PROGRESSION in mart_names:
        # Only this mart scans the raw tables directly. It needs an extra scan of the results to compute career lengths.
        scan_counts.update([*MARTS[_PROGRESSION].inputs, "results"])

    def load_raw_table(entity: str) -> DataFrame:
        path = raw_path(raw_dir, entity)
        # Part files written by ingestion are size-bounded and well formed. Other files are read in splits and validated.
        if storage.is_complete(spark, path):
            table = scan_raw_table(spark, raw_dir, entity)
        else:
            table = load_csv_table(
                read_csv_lines(spark, path, entity), entity, processed_dir
            )
        projected_df = table.select(*_USED_COLUMNS[entity])
        return materialize(projected_df) if scan_counts[entity] > 1 else projected_df

    def build_aggregate(agg_name: str) -> DataFrame:
        build, inputs = _SHARED_AGGREGATES[agg_name]
        return materialize(build(*(tables[entity] for entity in inputs)))

    def write_mart(name: str) -> None:
        mart = MARTS[name]
        sink_parquet(
            mart.build(*(tables[entity] for entity in mart.inputs)),
            table_path(processed_dir, name),
        )
        log.info("Wrote %s", name)
        if on_written:
            on_written(name)

    with scratch_scope(spark):
        # Parse each CSV at most once by materializing tables that several steps read.
        tables = run_concurrently(spark, _USED_COLUMNS, load_raw_table)
        tables |= run_concurrently(spark, required_aggs, build_aggregate)
        run_concurrently(spark, mart_names, write_mart)


def mart_summary(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Return the `row_count` and measure total of each written mart."""

    def summarize_mart(name: str) -> DataFrame:
        total = F.sum(MARTS[name].measure).cast("double").alias("measure_total")
        mart_df = read_output_table(spark, table_path(processed_dir, name))
        return mart_df.agg(
            lit(name).alias("mart"), count("*").alias("row_count"), total
        )

    return union_all(run_concurrently(spark, MARTS, summarize_mart).values())
