"""Compare Spark results with expected rows or with DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridbook import schemas


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql).to_arrow_table()


def as_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a table to a list of plain tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a 1e-9 tolerance."""
    actual = as_rows(actual)
    expected = as_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the query's columns, types and rows, and its row order if it ends with ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(
        actual, expected, ordered=sql.strip().splitlines()[-1].startswith("ORDER BY")
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type).split("[")[0]
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list:
    # Floats are rounded and compared last so that floating-point error cannot reorder the rows.
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_float_keys),
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
