"""Tests for schema parsing, serialization, conversion and evolution."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.schema import (
    SPARK_TYPES,
    FieldAddition,
    Field,
    Schema,
    SchemaError,
    join_path,
)
from tests.support.build import field


def _fields_strategy(children):
    scalar = st.tuples(st.sampled_from(list(SPARK_TYPES)), st.just(()))
    field_types = (
        scalar if children is None else scalar | st.tuples(st.just("RECORD"), children)
    )
    modes = st.sampled_from(["NULLABLE", "REQUIRED", "REPEATED"])
    field_specs = st.dictionaries(
        st.text("aA.` é", max_size=3),
        st.tuples(field_types, modes),
        min_size=1,
        max_size=3,
    )
    return field_specs.map(
        lambda specs: tuple(
            Field(name, field_type, mode, subfields)
            for name, ((field_type, subfields), mode) in specs.items()
        )
    )


SCHEMAS = st.recursive(_fields_strategy(None), _fields_strategy, max_leaves=4).map(
    Schema
)


@settings(database=None, deadline=None, derandomize=True, max_examples=50)
@given(SCHEMAS)
def test_schema_round_trips_through_all_representations(schema):
    assert Schema.from_json(schema.to_json()) == schema
    assert Schema.from_spark(schema.to_spark()) == schema
    assert Schema().widened(schema.missing_from(Schema())) == schema
    assert schema.missing_from(schema) == []


@pytest.mark.parametrize(
    "text",
    [
        "[{",
        json.dumps({"fields": []}),
        json.dumps([{"type": "STRING"}]),
        json.dumps([field("a", "DECIMAL")]),
        json.dumps([field("a", mode="SOMETIMES")]),
        json.dumps([field("a"), field("a")]),
        json.dumps([field("a", "RECORD")]),
        json.dumps([field("a", "STRING", field("b"))]),
        json.dumps([field("a", "RECORD", field("b", "TEXT"))]),
    ],
)
def test_rejects_malformed_schema_file(text):
    with pytest.raises(SchemaError):
        Schema.from_json(text)


def test_new_fields_are_appended_after_existing_siblings():
    schema = Schema.from_json(
        json.dumps([field("z", "RECORD", field("y")), field("m")])
    )
    evolved_schema = schema.widened(
        [
            FieldAddition(("a",), "INTEGER", "NULLABLE"),
            FieldAddition(("z", "b.c"), "STRING", "REPEATED"),
        ]
    )
    assert evolved_schema.paths() == ["z", "m", "a", "z.y", "z.`b.c`"]


def test_rejects_field_type_change():
    with pytest.raises(SchemaError, match="a is NULLABLE STRING"):
        Schema((Field("a", "INTEGER"),)).missing_from(Schema((Field("a", "STRING"),)))


def test_only_keys_with_a_dot_are_quoted():
    assert join_path(["a b", "c.d", ""]) == "a b.`c.d`."
