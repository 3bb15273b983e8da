"""Tests for inferring the temporal types of new fields across multiple windows."""

from __future__ import annotations

import json

from logloom.frames import create_local_df
from logloom.operators.deduce import field_candidates
from logloom.operators.windows import with_window
from logloom.schema import Schema
from logloom.sources.files import FAILED_ROW_COLUMNS
from tests.support.build import make_failed_row, field
from tests.support.compare import collect_rows


def test_infers_temporal_types_without_object_hash_or_sort_aggregate(spark, capsys):
    failed_rows = [
        make_failed_row(
            1, "t", 0, {"old": "2025-03-03", "a": ["2025-03-03"], "b": "10:00:00"}
        ),
        make_failed_row(2, "t", 1, {"b": "2025-03-03", "c": None}),
        make_failed_row(3, "t", 6, {"b": "10:00:00"}),
        make_failed_row(4, "u", 0, {"old": "2025-03-03T10:00:00Z"}),
    ]
    windowed_df = with_window(create_local_df(spark, failed_rows, FAILED_ROW_COLUMNS))
    schemas = {"t": Schema.from_json(json.dumps([field("old")])), "u": Schema()}
    candidates_df = field_candidates(windowed_df, schemas, "payload", typed_times=True)
    actual = collect_rows(
        candidates_df.orderBy("destination", "window", "keys").selectExpr(
            "keys[0]", "type"
        )
    )
    assert actual == [
        ("a", "DATE"),
        ("b", "STRING"),
        ("c", "STRING"),
        ("b", "TIME"),
        ("old", "TIMESTAMP"),
    ]
    candidates_df.explain()
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
