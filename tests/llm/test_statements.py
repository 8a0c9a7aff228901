"""Check corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from gridbook.llm import queries, statements
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_corpus

SQL_BY_QUERY = {
    queries.similar_documents: statements.SIMILAR_DOCUMENTS_SQL,
    queries.copied_words: statements.COPIED_WORDS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, corpus_dir, query):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    data_dir = corpus_dir(
        list(enumerate(texts + [text for _, text in make_edge_case_corpus()]))
    )
    connection = duckdb.connect().register(
        "documents", pq.read_table(f"{data_dir}/documents.parquet")
    )
    actual = query(spark, data_dir)
    expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
