"""Tests for data type boundary values and parser edge cases."""

from __future__ import annotations

import json
from datetime import date

import pytest

from logloom.frames import create_local_df
from logloom.functions.conformance import find_violations
from logloom.operators.parse import parse_records
from logloom.plans import migrate, stored
from logloom.schema import Schema
from tests.support import rules
from tests.support.build import (
    timestamp_at,
    make_failed_row,
    field,
    make_message,
    write_tables,
)
from tests.support.compare import QUERIES, assert_matches_expected, collect_rows
from tests.support.inputs import Inputs

NUMBERS = f"""0 -0 7 2.0 12345678.0 1.5e3 15E-10 1e-9 1e28 1e29 1e400 1e-400 0.0e-50 0.1234567891 1.5{"0" * 50}
    1.{"0" * 45}1 {"9" * 29}.{"9" * 9} {"9" * 30} 9223372036854775807 9223372036854775808 {"1234567" * 6}""".split()
STRINGS = [
    *("", "x", "7", "true", "aGk=", "aGk", "aA==", "a===", "aGk=\n", "_-8="),
    *(
        "2024-02-29",
        "2025-02-29",
        "2025-04-31",
        "2025-12-31",
        " 2025-03-03",
        "0000-01-01",
        "23:59:59",
        "24:00:00",
    ),
    *(
        "2025-03-03T10:15:00.123456789+02:00",
        "2024-02-29T00:00:00Z",
        "2025-03-03 10:15:00Z",
        "0001-01-01T00:00:00Z",
    ),
]
VALUES = [*NUMBERS, *map(json.dumps, STRINGS), "true", "null", "{}", "[]"]
TYPES = "STRING BOOLEAN INTEGER FLOAT NUMERIC BYTES DATE TIME TIMESTAMP".split()


def make_schema(*fields):
    return Schema.from_json(json.dumps(fields))


def read_entries(table):
    return [
        entry
        for _, entry in sorted(collect_rows(table.read().select("source_id", "entry")))
    ]


def test_schema_violations_match_reference_rules_for_all_types_and_modes(spark):
    scalar_fields = [field(name, name) for name in TYPES] + [
        field(f"{name}S", name, mode="REPEATED") for name in TYPES
    ]
    nested_field = field(
        "inner", "RECORD", field("must", mode="REQUIRED"), field("may"), mode="REPEATED"
    )
    fields = [field("id", mode="REQUIRED"), nested_field, *scalar_fields]
    payloads = [f'{{"id":1,"{name}":{value}}}' for name in TYPES for value in VALUES]
    payloads += [
        f'{{"id":1,"{name}S":[null, {value}]}}' for name in TYPES for value in VALUES
    ]
    payloads += [
        "{}",
        '{"id":null}',
        '{"id":1,"id":null}',
        '{"id":[]}',
        '{"id":"","inner":[null,{"must":0}]}',
    ]
    payloads += [
        '{"id":1,"inner":[{"must":1},{"may":1}]}',
        '{"inner":[{"must":null,"id":1}]}',
    ]

    violations_df = parse_records(
        create_local_df(spark, zip(payloads), "data string")
    ).select("json", find_violations(make_schema(*fields)))
    for payload, actual in collect_rows(violations_df):
        expected = rules.offences(rules.parse(payload), rules.read_schema(fields))
        assert sorted(
            (violation["path"], violation["reason"]) for violation in actual
        ) == sorted(expected), payload


@pytest.mark.parametrize(
    "name",
    ["merge_messages_into_table", "salvage_failed_rows", "recover_with_typed_times"],
)
def test_jobs_distinguish_boundary_values(spark, tmp_path, name):
    insert_ids = [*NUMBERS[2:], NUMBERS[-1][:-1] + "8"]
    messages = [
        make_message(n, f'{{"insertId":{value},"timestamp":"t"}}')
        for n, value in enumerate(insert_ids)
    ]
    template = '{"timestamp":@,"a/~":[@],"protoPayload":{"metadata":{"billingDate":@,"runAt":@}}}'
    payloads = [template.replace("@", value) for value in VALUES[2:]]
    failed_rows = [
        make_failed_row(n, "enriched_logs.logs1", 6, payload)
        for n, payload in enumerate(payloads)
    ]
    for table_id, first_value in enumerate(
        ['"2025-03-03"', '"10:00:00"', '"2025-03-03T00:00:00Z"'], 1
    ):
        table_payloads = [template.replace("@", first_value), *payloads]
        failed_rows += [
            make_failed_row(
                100 * table_id + n, f"logs.t{table_id}", 6 * bool(n), payload
            )
            for n, payload in enumerate(table_payloads)
        ]
    inputs = Inputs(
        write_tables(tmp_path, log_messages=messages, failed_rows=failed_rows)
    )
    assert_matches_expected(name, QUERIES[name](spark, inputs.folder), inputs)
