"""Test queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logloom.llm import queries, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, generate_text, get_sample_dir

QUERY_SQL_PAIRS = [
    (queries.repeated_bytes, sql.REPEATED_BYTES_SQL),
    (queries.repeated_words, sql.REPEATED_WORDS_SQL),
    (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir()
    tmp_dir = tmp_path_factory.mktemp("odd")
    passage = generate_text("passage", 200, "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"{generate_text(1, 30)}\t{passage}\n\n{passage} end",
        "x" * 999,
        "é" * 500,
    ] * 2
    ids = range(len(texts), 0, -1)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_dir / "documents.parquet"
    )
    urls = [f"http://example.com/{page_id}" for page_id in ids]
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": texts}),
        tmp_dir / "pages.parquet",
    )
    return str(tmp_dir)


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        sql_result = conn.sql(statement)
        expected_columns = sql_result.columns
        expected_rows = sql_result.fetchall()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected_columns
    assert sort_rows(result_df.collect()) == sort_rows(expected_rows)
