"""Compare query results against brute-force reference implementations."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame

from logloom.queries import all_queries
from tests.support import bounds, expected

QUERIES = all_queries()


def collect_rows(df):
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC regardless of the system time zone."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in table.columns))
    )


def assert_same_rows(actual_rows, expected_rows):
    actual_rows, expected_rows = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual_rows, expected_rows)
    )
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_expected(query_name, df, data):
    rows = collect_rows(df)
    if hasattr(bounds, query_name):
        getattr(bounds, query_name)(data, rows)
        return
    if df.schema.names[-1] in ("record", "overflow"):
        rows = [(*row[:-1], row[-1] and json.loads(row[-1])) for row in rows]
    assert_same_rows(rows, getattr(expected, query_name)(data))


def _normalize_value(value):
    if isinstance(value, dict):
        return json.dumps(value, sort_keys=True)
    return float(f"{value:.12g}") if isinstance(value, float) else value
