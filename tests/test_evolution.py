"""Tests for schema validation and evolution against a record-by-record reference implementation."""

from __future__ import annotations

import json
from itertools import product
from random import Random

import pytest

from logloom.frames import create_local_df
from logloom.functions.conformance import find_violations_by_destination
from logloom.operators.parse import parse_records
from logloom.plans.recover import recover_rows
from logloom.schema import FieldAddition, Schema
from logloom.sinks.log_table import MAX_NESTING_DEPTH
from logloom.sinks.tables import Batch
from logloom.sources.files import FAILED_ROW_COLUMNS
from tests.support import random_json, rules
from tests.support.build import entry, make_failed_row, write_tables
from tests.support.compare import QUERIES, assert_matches_expected, collect_rows
from tests.support.inputs import Inputs

FEW_KEYS = ["a", "A", "b.c", 'é"']


def test_violations_match_reference_for_random_schemas(spark):
    rng = Random(3)
    texts = [random_json.record(rng, 4, FEW_KEYS) for _ in range(1500)]
    fields_by_table = {}
    for i in range(12):
        fields_by_table[f"t{i}"] = schema = {}
        for text in rng.sample(texts, 5 * i):
            schema |= rules.widen(schema, [json.loads(text)])
    schemas = {
        name: Schema().widened(FieldAddition(k, *f) for k, f in fields.items())
        for name, fields in fields_by_table.items()
    }

    input_df = create_local_df(
        spark, product([*schemas, "none"], texts), "destination string, data string"
    )
    violations_df = parse_records(input_df.repartition(4)).select(
        "destination", "json", find_violations_by_destination(schemas)
    )
    for name, text, violations in collect_rows(violations_df):
        expected = rules.offences(json.loads(text), fields_by_table.get(name, {}))
        assert sorted(
            (violation["path"], violation["reason"]) for violation in violations
        ) == sorted(expected), (name, text)


@pytest.mark.parametrize(
    "name", ["schema_history", "recovery_audit", "schema_conflicts"]
)
def test_random_windows_are_applied_in_time_order(spark, tmp_path, name):
    rng = Random(4)
    rows = [
        make_failed_row(
            i,
            f"logs.t{i % 3}",
            rng.randrange(400),
            random_json.record(rng, 4, FEW_KEYS),
        )
        for i in range(600)
    ]
    data = Inputs(write_tables(tmp_path, failed_rows=rows))
    assert_matches_expected(name, QUERIES[name](spark, data.folder), data)


def recover(spark, warehouse, *rows):
    failed_rows = [
        make_failed_row(i, destination, 0, payload)
        for i, (destination, payload) in enumerate(rows)
    ]
    recover_rows(
        create_local_df(spark, failed_rows, FAILED_ROW_COLUMNS),
        warehouse,
        Batch("test"),
        stop_on_error=True,
    )
    return sorted(
        collect_rows(warehouse.rejected_rows.read().select("failure_id", "reason"))
    )


def test_record_exceeding_max_nesting_depth_is_rejected_and_audited(spark, warehouse):
    def make_nested_json(key, depth):
        return f'{{"{key}":[' * depth + "1" + "]}" * depth

    rows = ("logs.t", make_nested_json("a", MAX_NESTING_DEPTH)), (
        "logs.t",
        make_nested_json("b", MAX_NESTING_DEPTH + 1),
    )
    assert MAX_NESTING_DEPTH > 101 and recover(spark, warehouse, *rows) == [
        (1, "unknown_field")
    ]
    assert (
        warehouse.log_table("logs.t").read().selectExpr("to_json(entry)").first()[0]
        == rows[0][1]
    )
    assert "levels" in warehouse.recovery_audit.read().first().error


def test_loaded_values_are_cast_to_field_types(spark, warehouse):
    table = warehouse.log_table("logs.t")
    table.create(Schema().widened([FieldAddition(("text",), "STRING", "REPEATED")]))
    payload = """{"text": [1, 2.0, true, "x", null], "n": [1, 2.5], "Team": "a", "team": "b",
        "a.b": {"c d": [{}]}, "big": 9007199254740993}"""
    assert recover(spark, warehouse, ("logs.t", payload)) == []
    assert collect_rows(table.read().select("entry"))[0][0] == {
        "text": ["1", "2.0", "true", "x", None],
        "n": [1.0, 2.5],
        "Team": "a",
        "team": "b",
        "a.b": {"c d": [{"__unknown__": None}]},
        "big": 9007199254740993,
    }
