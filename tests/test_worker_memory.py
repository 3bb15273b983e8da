"""Tests that Python workers bound memory use by extracting fields from large batches of JSON shapes in slices."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from logloom.functions import flatten
from tests.support.build import make_failed_row, write_tables
from tests.support.compare import QUERIES, assert_matches_expected
from tests.support.inputs import Inputs


def test_output_slice_size_is_bounded_for_large_batches():
    def max_slice_bytes(num_records):
        payloads = [
            json.dumps({f"key{n:05d}": {name: 1 for name in "abcdefghij"}})
            for n in range(num_records)
        ]
        batch = pa.array(
            [None, *payloads, json.dumps({"long": "x" * 200_000}), None], pa.string()
        )
        slices = list(flatten._extract_fields_from_batches(iter([batch])))
        assert pa.concat_arrays(slices).equals(flatten._fields_of_slice(batch))
        return max(part.nbytes for part in slices)

    assert max_slice_bytes(10_000) < 1.1 * max_slice_bytes(2_000) < 4 * 1024 * 1024


@pytest.mark.parametrize(
    "inner",
    [
        '{"a":' * 500 + "1" + "}" * 500,
        json.dumps({"k" * 2000: {f"c{n}": 1 for n in range(500)}}),
    ],
    ids=["deep", "wide below a long key"],
)
def test_output_slice_size_is_bounded_for_shapes_with_long_paths(inner):
    def max_slice_bytes(num_records):
        batch = pa.array(
            [
                None,
                "{}",
                *(f'{{"key{n:02d}":{inner}}}' for n in range(num_records)),
                None,
            ],
            pa.string(),
        )
        slices = list(flatten._extract_fields_from_batches(iter([batch])))
        assert pa.concat_arrays(slices).equals(flatten._fields_of_slice(batch))
        return max(part.nbytes for part in slices)

    assert max_slice_bytes(20) < 1.1 * max_slice_bytes(5) < 8 * 1024 * 1024


def test_replay_processes_shapes_in_bounded_slices(spark, tmp_path, monkeypatch):
    conflicting_rows = [
        make_failed_row(0, "d.t", 0, {"a": 1}),
        make_failed_row(1, "d.t", 0, {"a": True}),
    ]
    later_rows = [
        make_failed_row(n, "d.t", 6 * n, {"a": 1, "k" * 4000: n}) for n in range(2, 600)
    ]
    inputs = Inputs(write_tables(tmp_path, failed_rows=conflicting_rows + later_rows))
    extract_fields = flatten._fields_of_slice

    def extract_fields_with_size_limit(shapes):
        if shapes.nbytes > 256 * 1024:
            raise MemoryError(f"{shapes.nbytes} bytes of shapes at once")
        return extract_fields(shapes)

    monkeypatch.setattr(flatten, "_fields_of_slice", extract_fields_with_size_limit)
    assert_matches_expected(
        "replay_rejected_rows",
        QUERIES["replay_rejected_rows"](spark, inputs.folder),
        inputs,
    )
