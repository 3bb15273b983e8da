"""Tests for every query against its brute-force reference, using edge cases, empty tables and realistic data."""

from __future__ import annotations

from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from logloom.queries.sql import get_statements
from tests.support.background import started_cases
from tests.support.build import COLUMNS
from tests.support.compare import (
    QUERIES,
    assert_matches_expected,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def inputs(awkward_data, empty_data, sample_data):
    return {"awkward": awkward_data, "empty": empty_data, "sample": sample_data}


@pytest.fixture(scope="module")
def result_of(request, spark, inputs):
    def run_query(tables, name):
        return QUERIES[name](spark, inputs[tables].folder).toArrow()

    with started_cases(request, spark, run_query) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_query_matches_brute_force(result_of, inputs, tables, name):
    assert_matches_expected(name, result_of(tables=tables, name=name), inputs[tables])


@pytest.mark.parametrize("name", get_statements())
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_duckdb_sql(result_of, inputs, tables, name):
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.register(
                table, pq.read_table(f"{inputs[tables].folder}/{table}.parquet")
            )
        relation = connection.sql(get_statements()[name])
        expected_columns = relation.columns
        expected_rows = relation.fetchall()
    result = result_of(tables=tables, name=name)
    assert result.column_names == expected_columns
    assert_same_rows(
        collect_rows(result),
        [
            [v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row]
            for row in expected_rows
        ],
    )
