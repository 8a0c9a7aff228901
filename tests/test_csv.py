"""Tests for CSV table I/O and line parsing. The malformed lines are synthetic."""

import csv
import random
from datetime import date
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, substring_index

from gridbook import schemas
from gridbook.functions.parsing import parse_csv_fields
from gridbook.jobs import master
from gridbook.jobs.ingest import quarantine_path
from gridbook.jobs.marts import build_marts, export_raw_tables
from gridbook.operators.csv_binding import infer_column_types
from gridbook.operators.master import MASTER_COLUMNS, master_results
from gridbook.sources.csv_lines import read_csv_lines, read_raw_lines
from gridbook.sources.csv_tables import scan_csv, scan_raw_tables, sink_csv
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from gridbook.sources.tables import (
    MissingTableError,
    read_raw_tables,
    read_output_table,
)
from tests.building import make_csv_lines, result
from tests.comparing import assert_same_rows

EDGE_CASE_VALUES = [
    "a,b",
    '"',
    '""',
    ' "a" ',
    "a\nb",
    "a\r\nb",
    "a\r",
    " x ",
    "\\",
    'a\\"b',
    "#c",
    "NULL",
    "𐐜é",
    "x" * 300_000,
]


def test_edge_case_text_round_trips_through_spark_and_python_readers(
    spark, table, tmp_path
):
    rows = [
        result(202001, n, text, status=text, points=10.0 ** (n - 5))
        for n, text in enumerate(EDGE_CASE_VALUES)
    ]
    results_df = table("results", rows)
    path = tmp_path / "results.csv"
    sink_csv(table("drivers", [{"driver_id": "stale"}]), str(path))
    sink_csv(results_df.repartition(3), str(path))
    assert_same_rows(scan_csv(spark, str(path), schemas.RESULTS), results_df)

    csv.field_size_limit(1_000_000)
    statuses = []
    for part_file in path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            statuses += [row["status"] for row in csv.DictReader(file)]
    assert sorted(statuses) == sorted(EDGE_CASE_VALUES)


def test_maps_single_file_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "drivers.csv"
    path.write_text(
        'dateOfBirth,extra,number,driver_id\n2000-01-02,x,3.0,"a ""b"", c"\n2000-02-30,x,R,ben\n'
    )
    drivers_df = scan_csv(spark, str(path), schemas.DRIVERS).select(
        "driver_id", "number", "code", "date_of_birth"
    )
    assert_same_rows(
        drivers_df, [('a "b", c', 3, None, date(2000, 1, 2)), ("ben", None, None, None)]
    )


def test_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("laps,points,status\n3,0.5,Engine\n")
    assert scan_csv(spark, str(tmp_path)).dtypes == [
        ("laps", "int"),
        ("points", "double"),
        ("status", "string"),
    ]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("driver_id,code\nada,ADA\n")
    (tmp_path / "b.csv").write_text("code,driver_id\nBEN,ben\n")
    with pytest.raises(Exception, match="header"):
        scan_csv(spark, str(tmp_path), schemas.DRIVERS).collect()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \n\\é', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_parse_csv_fields_unquotes_values(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        )

    line_col = explode(lit([",".join(map(quote_field, fields)) for fields in records]))
    parsed_df = (
        spark.range(1)
        .select(line_col.alias("line"))
        .select(parse_csv_fields(col("line")))
    )
    assert [fields for (fields,) in parsed_df.collect()] == records


@pytest.mark.parametrize("split_bytes", [16, 1_000_000])
def test_lines_are_numbered_across_splits_and_quoted_line_breaks(
    spark, setting, tiny_tasks, tmp_path, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    records = {
        1: "driver_id,forename",
        2: 'ada,"one\r\n""two""\n\nthree"',
        6: "",
        7: "ben,Ben",
        8: 'cy,"C,y"',
    }
    (tmp_path / "a.csv").write_bytes("\r\n".join(records.values()).encode("utf-8-sig"))
    lines_df = read_csv_lines(spark, str(tmp_path / "a.csv"), "drivers")
    assert_same_rows(lines_df.select("line_no", "line"), records.items())


def test_quote_in_unquoted_field_does_not_start_multiline_record(spark, tmp_path):
    records = ["driver_id,forename", 'ada,6" Ada', "ben,Ben", 'cy,"C,y"']
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert_same_rows(
        read_csv_lines(spark, str(tmp_path), "drivers").select("line_no", "line"),
        enumerate(records, 1),
    )


@pytest.mark.parametrize(
    ("split_bytes", "max_group_rows"), [(4096, 3), (1_000_000, 500_000)]
)
def test_record_boundaries_match_python_csv_reader(
    spark, setting, tmp_path, split_bytes, max_group_rows
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    setting(MAX_GROUP_ROWS_KEY, max_group_rows)
    valid_lines = [f"d{n},Name" for n in range(600)]
    rng = random.Random(5)
    files = {
        "long": ['ada,"first', *["x,y"] * 9_999, 'last"', "ben,Ben"],
        "two_strays": ['ada,6" Ada', *valid_lines, 'zed,5" Zed', "end,End"],
        "stray_then_break": [
            'ada,6" Ada',
            *valid_lines,
            'ben,"two',
            'lines","and',
            '""more"""',
            "end,End",
        ],
        "noise": [
            *("".join(rng.choices('a,"', k=rng.randint(1, 7))) for _ in range(2000)),
            'a"',
            'a"',
        ],
    }
    expected = []
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
        reader = csv.reader(lines)
        boundaries = [0, *(reader.line_num for _ in reader)]
        expected += [
            (name, start + 1, "\n".join(lines[start:end]))
            for start, end in pairwise(boundaries)
        ]
    lines_df = read_csv_lines(spark, str(tmp_path), "drivers")
    assert_same_rows(
        lines_df.select(substring_index("file_id", "/", -1), "line_no", "line"),
        expected,
    )


def test_quarantines_record_with_unclosed_quote(spark, tmp_path):
    path = tmp_path / "drivers.csv"
    target = str(tmp_path / "target")
    path.write_text('driver_id,forename\nada,Ada\nben,"cut off\nnot,a driver\n')
    loaded_df = master.load_csv_table(
        read_csv_lines(spark, str(path), "drivers"), "drivers", target
    )
    assert_same_rows(loaded_df.select("driver_id"), [("ada",)])
    quarantine_df = read_output_table(spark, quarantine_path(target, "drivers_lines"))
    assert_same_rows(
        quarantine_df.select("line_no", "reason"),
        [(3, "unclosed_quote"), (4, "unclosed_quote")],
    )


def test_marts_job_reads_file_in_splits_and_quarantines_field_count_mismatches(
    spark, setting, small_dir, tmp_path
):
    tables = read_raw_tables(spark, small_dir)
    raw_dir = tmp_path / "raw"
    processed_dir = str(tmp_path / "processed")
    for entity in ("drivers", "constructors", "races"):
        sink_csv(getattr(tables, entity), str(raw_dir / f"{entity}.csv"))
    lines = ["result_id,race_id,driver_id,points,status", "r0,1,ben,2,18,Finished"]
    (raw_dir / "results.csv").write_text(
        "\n".join(lines + [f'r{n},1,ada,1,"Spun,\ntwice"' for n in range(1, 400)])
    )
    setting("spark.sql.files.maxPartitionBytes", 4096)
    build_marts(spark, str(raw_dir), processed_dir, ["driver_standings"])

    standings_df = read_output_table(spark, f"{processed_dir}/driver_standings.parquet")
    assert_same_rows(standings_df.select("driver_id", "total_points"), [("ada", 399.0)])
    quarantine_df = read_output_table(
        spark, quarantine_path(processed_dir, "results_lines")
    )
    assert_same_rows(
        quarantine_df.select(substring_index("file_id", "/", -1), "line_no"),
        [("results.csv", 2)],
    )
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(spark, str(raw_dir / "results.csv"), schemas.RESULTS).select(
            "driver_id"
        ).collect()


def test_loads_files_with_different_headers_and_quarantines_malformed_lines(
    spark, tmp_path
):
    source_dir = tmp_path / "drivers"
    target = str(tmp_path / "target")
    source_dir.mkdir()
    (source_dir / "a.csv").write_text("driver_id,number\nada,44.0\n\nben\n")
    (source_dir / "b.csv").write_text(
        "number,extra,driver_id\n99999999999,x,NULL\n1,x,cy,x\n"
    )
    loaded_df = master.load_csv_table(
        read_csv_lines(spark, str(source_dir), "drivers"), "drivers", target
    )
    assert_same_rows(
        loaded_df.select("driver_id", "number"), [("ada", 44), ("NULL", None)]
    )
    quarantine_df = read_output_table(spark, quarantine_path(target, "drivers_lines"))
    expected = [
        ("a.csv", 3, "blank_line"),
        ("a.csv", 4, "field_count"),
        ("b.csv", 3, "field_count"),
    ]
    assert_same_rows(
        quarantine_df.select(substring_index("file_id", "/", -1), "line_no", "reason"),
        expected,
    )


def test_single_nonconforming_value_widens_inferred_type(table):
    lines = make_csv_lines(
        1,
        "results",
        "a,b,c,d,e",
        "1,1,2020-01-01,2020-01-01,",
        "2,NaN,2020-01-02,2020-02-30,",
        "x",
    )
    inferred_df = infer_column_types(table("csv_lines", lines)).orderBy("column_no")
    assert [row.inferred_type for row in inferred_df.collect()] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]


def test_master_job_reads_exported_raw_tables(spark, rough_dir, tmp_path):
    raw_dir = str(tmp_path / "raw")
    target = str(tmp_path / "target")
    export_raw_tables(read_raw_tables(spark, rough_dir), raw_dir)
    master.build_master(read_raw_lines(spark, raw_dir), target)
    master_df = master.read_master(spark, target).select(*MASTER_COLUMNS)
    assert_same_rows(
        master_df, master_results(**scan_raw_tables(spark, raw_dir)._asdict())
    )


def test_master_job_error_lists_missing_tables(table, tmp_path):
    lines_df = table(
        "csv_lines",
        make_csv_lines(1, "drivers", "driver_id")
        + make_csv_lines(2, "races", "race_id"),
    )
    with pytest.raises(MissingTableError, match="constructors, results"):
        master.build_master(lines_df, str(tmp_path))
