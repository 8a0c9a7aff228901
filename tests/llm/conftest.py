from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gridbook.llm.corpus import read_documents
from tests.llm.corpora import CONFLICTING_COLUMNS

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a factory that writes `documents` as four Parquet files from tuples of its leading columns."""

    def write_corpus(rows: list[tuple]) -> str:
        table_dir = tmp_path / uuid.uuid4().hex / "documents.parquet"
        table_dir.mkdir(parents=True)
        for part in range(4):
            records = [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows[part::4]]
            pq.write_table(
                pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA),
                table_dir / f"part-{part}.parquet",
            )
        return str(table_dir.parent)

    return write_corpus


@pytest.fixture
def documents(spark, corpus_dir):
    """Return a documents factory that adds columns, each holding its own name, to expose column name collisions."""

    def make_documents(rows: list[tuple]):
        return read_documents(spark, corpus_dir(rows)).select(
            "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
        )

    return make_documents
