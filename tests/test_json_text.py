"""Tests for JSON parsing, normalization and editing against Python's parser on thousands of random inputs."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from logloom.frames import create_local_df
from logloom.functions.flatten import extract_json_fields, extract_json_values
from logloom.functions.json_text import (
    merge_object_in_place,
    parse_record,
    normalize_to_shape,
    parse_projected_record,
    set_top_level_fields,
)
from logloom.functions.labels import label_map, relabelled
from logloom.functions.records import as_string, string_field
from logloom.operators.unnest import explode_field_values
from tests.support import awkward, random_json, rules
from tests.support.compare import collect_rows

PROJECT_ID_PATH = "resource.labels.project_id"
TEXT = "text"


@pytest.fixture(scope="module")
def records():
    rng = Random(1)
    return [random_json.generate_log_record(rng) for _ in range(2000)] + [
        random_json.record(rng) for _ in range(1000)
    ]


@pytest.fixture(scope="module")
def texts(records):
    rng = Random(2)
    corrupted = [random_json.corrupt_text(rng, text) for text in records * 3]
    return (
        records
        + corrupted
        + [text for text in awkward.UNREADABLE if isinstance(text, str)]
    )


def evaluate(spark, texts, *columns):
    return collect_rows(
        create_local_df(spark, zip(texts), f"{TEXT} string")
        .repartition(4)
        .select(TEXT, *columns)
    )


def parse_preserving_numbers(text):
    """Parse JSON, preserving the original text of each numeric literal."""
    return json.loads(
        text,
        parse_int=lambda literal: (literal,),
        parse_float=lambda literal: (literal,),
    )


def structure(value):
    if isinstance(value, dict):
        return {key: structure(member) for key, member in value.items()}
    if isinstance(value, list):
        return list(map(structure, value))
    return None if value is None else rules.infer_value_type(value)


@pytest.mark.parametrize(
    "paths", [None, [PROJECT_ID_PATH], ["resource.labels", "a.b", PROJECT_ID_PATH]]
)
def test_parser_accepts_only_a_single_valid_json_object(spark, texts, paths):
    record = (
        parse_record(F.col(TEXT))
        if paths is None
        else parse_projected_record(F.col(TEXT), paths)
    )
    for text, is_valid, project_id in evaluate(
        spark, texts, record.isNotNull(), string_field(record, PROJECT_ID_PATH)
    ):
        expected = rules.parse(text)
        assert (is_valid, project_id) == (
            expected is not None,
            rules.string(expected, PROJECT_ID_PATH),
        ), text


def test_empty_projection_still_validates_json(spark, texts):
    for text, is_valid in evaluate(
        spark, texts, parse_projected_record(F.col(TEXT), []).isNotNull()
    ):
        assert is_valid == (rules.parse(text) is not None), text


def test_shape_normalization_preserves_structure_and_parse_failures(spark, texts):
    for text, shape in evaluate(spark, texts, normalize_to_shape(F.col(TEXT))):
        assert structure(rules.parse(shape)) == structure(rules.parse(text)), (
            text,
            shape,
        )


def test_records_that_differ_only_in_values_share_a_shape(spark):
    texts = [
        '{"a":"x","b":[3,-0.5],"t":1741000000000000000}',
        '{"a":"y\\"","b":[-40,12.75],"t":0}',
    ]
    assert {
        shape for _, shape in evaluate(spark, texts, normalize_to_shape(F.col(TEXT)))
    } == {'{"a":"11","b":[11,1.1],"t":11}'}


@pytest.mark.parametrize(
    "labels", [{}, {"a": 'new"}', "project_id": "other", "team": "é$1\\"}]
)
def test_relabelling_changes_only_labels(spark, records, labels):
    records_with_project_id = [
        text
        for text in records
        if rules.string(rules.parse(text), PROJECT_ID_PATH) is not None
    ]
    in_place = merge_object_in_place(
        F.col(TEXT), "project_id", label_map(labels)
    ).isNotNull()
    rows = evaluate(
        spark,
        records_with_project_id,
        relabelled(F.col(TEXT), label_map(labels)),
        in_place,
    )
    for text, result, _ in rows:
        expected = parse_preserving_numbers(text)
        expected["resource"]["labels"].update(labels)
        assert parse_preserving_numbers(result) == expected, text
        assert len(json.loads(result, object_pairs_hook=list)) == len(
            expected
        ), "no top-level key is repeated"
    assert (
        min(Counter(in_place for *_, in_place in rows)[flag] for flag in (True, False))
        > 100
    )


def test_top_level_fields_are_added_or_replaced(spark, records):
    updated_json = set_top_level_fields(
        F.col(TEXT), {"a": F.lit("x}"), "new": F.lit(None).cast("string")}
    )
    for text, result in evaluate(spark, records, updated_json):
        assert parse_preserving_numbers(result) == {
            **parse_preserving_numbers(text),
            "a": "x}",
            "new": None,
        }, text


@pytest.mark.parametrize("compiled_levels", [0, 1, 2, 3, 6])
def test_explode_returns_all_values_regardless_of_compiled_levels(
    spark, records, compiled_levels
):
    nested = [
        '{"a": [[{"b": "x"}, "y", []], "z", null, {}], "": {"": ["w"]}}',
        '{"a":[' * 20 + '"deep"' + "]}" * 20,
    ]
    rows = list(enumerate([*records, *nested, "{}"]))
    exploded_df = explode_field_values(
        create_local_df(spark, rows, "number int, payload string"),
        "payload",
        compiled_levels,
    )
    assert Counter(collect_rows(exploded_df.drop("payload"))) == Counter(
        (row_id, rules.format_path(keys), item if isinstance(item, str) else None)
        for row_id, text in rows
        for keys, values in rules.group_values_by_path([json.loads(text)]).items()
        for value in values
        for item in rules.get_non_null_items(value)
    )


def test_flatten_returns_all_values(spark, records):
    json_values = extract_json_values(parse_record(F.col(TEXT)), F.col(TEXT))
    texts = F.transform(
        json_values,
        lambda item: F.struct(
            item.path.alias("path"), as_string(item.value).alias("text")
        ),
    )
    string_values = F.filter(texts, lambda item: item.text.isNotNull())
    for text, fields, strings in evaluate(
        spark, records, extract_json_fields(TEXT), string_values
    ):
        values_by_path = rules.group_values_by_path([json.loads(text)])
        occurrences = {tuple(field["keys"]): field["n_occurrences"] for field in fields}
        assert occurrences == {
            keys: len(values) for keys, values in values_by_path.items()
        }
        for field in fields:
            non_null_values = [
                value
                for value in values_by_path[tuple(field["keys"])]
                if value is not None
            ]
            variants = {
                (value_type, rules.mode_of(value))
                for value in non_null_values
                for value_type in rules.types_of(value) or [None]
            }
            assert Counter(
                (variant["type"], variant["mode"]) for variant in field["variants"]
            ) == Counter(variants)
        items = [
            (rules.format_path(keys), item)
            for keys in values_by_path
            for v in values_by_path[keys]
            for item in rules.get_non_null_items(v)
        ]
        assert sorted((s["path"], s["text"]) for s in strings) == sorted(
            i for i in items if isinstance(i[1], str)
        )
