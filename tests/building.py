"""Factories for test input rows. Unspecified columns default to a plausible value or null."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridbook import schemas

BASE_TIME = datetime(2024, 6, 2, 12, tzinfo=timezone.utc)

_RECORD_ARRAY_PATHS = {
    "drivers": ("DriverTable", "Drivers"),
    "constructors": ("ConstructorTable", "Constructors"),
    "races": ("RaceTable", "Races"),
    "results": ("RaceTable", "Races"),
}


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_race(race_id: int, name: str | None = "Open GP", **overrides) -> dict:
    year = race_id // 100 % 10_000
    round_number = race_id % 100
    race_date = date(year, 1, 1) + timedelta(weeks=4 * round_number)
    row = {
        "race_id": race_id,
        "series_id": race_id // 1_000_000,
        "year": year,
        "round": round_number,
        "date": race_date,
    }
    return {**row, "name": name, "circuit_id": "ring", **overrides}


def result(
    race_id: int,
    finish_position: int,
    driver_id: str | None,
    constructor_id: str | None = "red",
    **overrides,
) -> dict:
    return {
        "result_id": f"{race_id // 1_000_000}_{race_id // 100 % 10_000}_{race_id % 100}_{finish_position}",
        "race_id": race_id,
        "driver_id": driver_id,
        "constructor_id": constructor_id,
        "position": finish_position,
        "position_text": str(finish_position),
        "position_order": finish_position,
        **overrides,
    }


def make_message(
    message_id: int, row: dict, published: float = 0, received: float | None = None
) -> dict:
    """Build a feed message. `published` and `received` are offsets in minutes from `BASE_TIME`."""
    return {
        **row,
        "message_id": message_id,
        "published_at": BASE_TIME + timedelta(minutes=published),
        "received_at": BASE_TIME
        + timedelta(minutes=published if received is None else received),
    }


def make_document(
    entity: str, elements: object, total: object = None, **json_kwargs
) -> str:
    table_key, array_key = _RECORD_ARRAY_PATHS[entity]
    return json.dumps(
        {"MRData": {"total": total, table_key: {array_key: elements}}}, **json_kwargs
    )


def make_page(
    page_id: int,
    entity: str,
    content: list | str | None,
    season: int = 2020,
    **overrides,
) -> dict:
    """Build a fetched page. A list is wrapped in the entity's JSON envelope; a string is used as the raw body."""
    body = make_document(entity, content) if isinstance(content, list) else content
    request = {
        "page_id": page_id,
        "series_id": 1,
        "entity": entity,
        "season": season,
        "page_no": 0,
    }
    return {
        **request,
        "fetched_at": BASE_TIME,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_result_element(position: object, driver_id: str | None, **fields) -> dict:
    """Build an element of a race's `Results` array."""
    position_str = None if position is None else str(position)
    return {
        "position": position_str,
        "Driver": {"driverId": driver_id},
        "Constructor": {"constructorId": "red"},
        **fields,
    }


def make_race_element(
    season: object, round_number: object, *results: dict, **fields
) -> dict:
    return {
        "season": str(season),
        "round": str(round_number),
        "Results": list(results),
        **fields,
    }


def make_csv_lines(file_id: int, entity: str, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "entity": entity, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
