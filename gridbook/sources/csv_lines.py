"""Read CSV files as numbered lines. Supports files of any size and columns that vary between files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gridbook import schemas
from gridbook.functions.parsing import ends_inside_quotes
from gridbook.operators.relational import union_all
from gridbook.operators.sequences import build_sequences
from gridbook.sources.csv_tables import raw_path, require_raw_tables
from gridbook.sources.scratch import materialize

_LINE = ["file_id", "line_no"]
_SPLIT = ["file_id", "split"]


def read_csv_lines(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Return `file_id`, `line_no`, `entity`, `line` and `unclosed` for each record in a CSV file or directory.

    `file_id` is the file path. A record with quoted line breaks is reassembled, regardless of length, and takes the
    number of its first line. A record with an unclosed quote at end of file is returned line by line and flagged
    `unclosed`. Large files are read in splits, and only the lines that contain a quote are sorted.
    """
    lines = _read_numbered_lines(spark, path)
    record_ranges = materialize(_find_multiline_records(lines))
    line_numbers = explode(sequence("first_line", "last_line")).alias("line_no")
    multiline_keys = materialize(
        record_ranges.select("file_id", "first_line", line_numbers)
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    multiline_records = (
        lines.join(multiline_keys, _LINE)
        .groupBy("file_id", "first_line")
        .agg(record_text)
    )
    return (
        lines.join(multiline_keys, _LINE, "left_anti")
        .union(multiline_records)
        .join(record_ranges.filter(col("last_line").isNull()), "file_id", "left")
        .select(
            "file_id",
            col("line_no").cast("int"),
            lit(entity).alias("entity"),
            regexp_replace("line", r"\r\z", "").alias("line"),
            coalesce(col("line_no") >= col("first_line"), lit(False)).alias("unclosed"),
        )
    )


def read_raw_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the lines of all four raw tables, which must exist and be complete."""
    require_raw_tables(spark, raw_dir)
    return union_all(
        read_csv_lines(spark, raw_path(raw_dir, entity), entity)
        for entity in schemas.ENTITIES
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and number them within each split, offset by the line count of the file's preceding splits."""
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    split_stats = raw_lines.groupBy(_SPLIT).agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    offsets = materialize(
        split_stats.select(
            *_SPLIT, (cumulative_lines - col("last_place")).alias("shift")
        )
    )
    return raw_lines.join(offsets, _SPLIT).select(
        "file_id", (col("place") + col("shift")).alias("line_no"), "line"
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record. `last_line` is null for an unclosed record.

    Each line's ending quote state is computed for both starting states, inside and outside quotes. If the two agree,
    the line resets the state to that value. Otherwise it preserves or toggles the state, so the current state follows
    from the last reset and the number of toggles since.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    transitions = lines.filter(col("line").contains('"')).select(
        *_LINE,
        ends_inside_quotes(col("line")).alias("opens"),
        ends_inside_quotes(concat(lit('"'), "line")).alias("stays_open"),
    )
    is_open = (zeroifnull("settled") + col("flips")) % 2 == 1
    quote_states = (
        build_sequences(transitions, ["file_id"], ["line_no"])
        .running_sum(flips=(opens & ~stays_open).cast("int"))
        .carry_forward(
            settled=when(opens == stays_open, opens.cast("int") + col("flips"))
        )
        .nearby(
            1, lambda window: {"was_open": lag(is_open, default=False).over(window)}
        )
        .carry_forward(first_line=when(~col("was_open"), col("line_no")))
    )
    last_line = F.max(when(~is_open, col("line_no"))).alias("last_line")
    return (
        quote_states.rows.filter(is_open | col("was_open"))
        .groupBy("file_id", "first_line")
        .agg(last_line)
    )
