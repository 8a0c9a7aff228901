from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from gridbook.session import build_session
from gridbook.sources.sizing import MAX_GROUP_ROWS_KEY
from gridbook.sources.tables import read_table
from tests.building import make_message, make_race, result, write_tables
from tests.championship import make_small_championship
from tests.rough_data import generate_dirty_tables


def _shared_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Most generated code runs once on a few rows, so the optimising JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest shared dataset."""
    return _shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the path to a dataset large enough for model tests."""
    return _shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Write a twelve-result championship whose expected values are computed by hand."""
    return write_tables(tmp_path_factory.mktemp("small"), **make_small_championship())


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Write tables with nulls, ties, hot keys and unusual text to a path that needs escaping."""
    return write_tables(
        tmp_path_factory.mktemp("rough data"), **generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory) -> str:
    """Write twelve synthetic seasons of four races and eight cars, with no hot keys."""
    race_keys = [
        series * 10**6 + year * 100 + n
        for series in (1, 2, 3)
        for year in range(2021, 2025)
        for n in range(1, 5)
    ]
    entries = [
        (key, position, key // 10**6 * 4 + (position * 3 + key) % 8)
        for key in race_keys
        for position in range(1, 9)
    ]
    results = [
        result(key, position, f"d{n}", f"t{n // 2}", points=8.0 - position, grid=n % 8)
        for key, position, n in entries
    ]
    return write_tables(
        tmp_path_factory.mktemp("league"),
        results=results,
        races=[make_race(key) for key in race_keys],
        drivers=[
            {"driver_id": f"d{n}", "forename": "Driver", "surname": str(n)}
            for n in range(20)
        ],
        constructors=[
            {"constructor_id": f"t{n}", "name": f"Team {n}"} for n in range(10)
        ],
        result_feed=[make_message(1, {**results[-1], "points": 99.0})],
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that builds a DataFrame from dicts using the named table's schema."""

    def make_table(name: str, rows: list[dict]):
        return read_table(
            spark, write_tables(tmp_path / uuid.uuid4().hex, **{name: rows}), name
        )

    return make_table


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(setting):
    """Treat every group of more than three rows as too large for one task."""
    setting(MAX_GROUP_ROWS_KEY, 3)
