"""Flatten JSON records of any nesting depth.

String values are extracted from every record inside the JVM, level by level. Fields are extracted by a small
Python helper that runs only on distinct shapes, which are far fewer than records.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logloom import schema
from logloom.functions import values
from logloom.schema import (
    ARRAY,
    BOOLEAN,
    FLOAT,
    INTEGER,
    NULLABLE,
    RECORD,
    REPEATED,
    STRING,
    Keys,
    join_path,
)

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(schema)

_TYPES = {
    str: STRING,
    bool: BOOLEAN,
    int: INTEGER,
    float: FLOAT,
    dict: RECORD,
    list: ARRAY,
}
_VARIANT_TYPE = pa.struct({"type": pa.string(), "mode": pa.string()})
_FIELD_TYPE = pa.struct(
    {
        "keys": pa.list_(pa.string()),
        "path": pa.string(),
        "variants": pa.list_(_VARIANT_TYPE),
        "n_occurrences": pa.int64(),
        "n_null": pa.int64(),
        "n_arrays": pa.int64(),
    }
)
_EMPTY_VALUES_SQL = (
    "CAST(array() AS array<struct<path:string,value:variant,listed:boolean>>)"
)

# Fields use dozens of times the memory of their JSON text, so a slice holds at most this much, or one larger record.
_SLICE_BYTES = 128 * 1024

# Every path repeats its parent keys, so a deeply nested record's paths far exceed its text size and end a slice sooner.
_SLICE_PATH_BYTES = 8 * 1024 * 1024

# A value nested in this many arrays is not emitted for their path, though its members still are.
UNLISTED = 2


def extract_json_fields(json_text: Column | str) -> Column:
    """Return an array with one struct per path of a JSON object, or null if the text is null.

    `keys`, `path`   the location of the values, without array indices
    `variants`       the distinct `type` and `mode` of the non-null values. An array reports the type
                     of each non-null element, or a null type if it has none
    `n_occurrences`  the number of objects with the key; `n_null` of them hold null, `n_arrays` an array
    """
    return F.arrow_udf(
        _extract_fields_from_batches, from_arrow_type(pa.list_(_FIELD_TYPE))
    )(json_text)


def extract_json_values(
    record: Column,
    json_text: Column,
    path: Column | None = None,
    nesting: Column | int = UNLISTED,
) -> Column:
    """Return an array with the `path` and VARIANT `value` of every object member; arrays yield their elements.

    Each step expands the objects and arrays found by the previous one. The text's bracket count bounds the depth.
    For a subtree of a record, pass its `path` and its `nesting`: the number of arrays between it and the last key.
    """
    members_sql = f"""flatten(transform(map_entries({values.object_members_sql("item.value")}), member -> transform(
        coalesce({values.elements("member.value")}, array(member.value)),
        value -> struct({values.child_path_sql("item.path", "member.key")} AS path, value AS value, true AS listed))))"""
    elements_sql = f"""transform({values.elements("item.value")},
        value -> struct(item.path AS path, value AS value, false AS listed))"""
    next_level_sql = f"flatten(transform(levels[0], item -> coalesce({members_sql}, {elements_sql}, {_EMPTY_VALUES_SQL})))"
    root_sql = f"""transform(
        coalesce(IF(given.nesting = 0, {values.elements("given.record")}, NULL), array(given.record)),
        value -> struct(given.path AS path, value AS value, given.nesting < {UNLISTED} AS listed))"""
    return values.expr_with_bindings(
        f"""aggregate(
            sequence(1, given.brackets),
            array(concat({_EMPTY_VALUES_SQL}, {root_sql})),
            (levels, level) -> IF(size(levels[0]) = 0, levels, concat(array({next_level_sql}), levels)),
            levels -> filter(flatten(levels), item -> item.listed))""",
        record=record,
        path=F.lit(path).cast("string"),
        nesting=F.lit(nesting),
        brackets=F.regexp_count(json_text, F.lit(r"[{\[]")),
    )


def keys_to_path(keys: Column | str) -> Column:
    """Join an array of keys into a dotted path, backtick-quoting any key that contains a dot."""

    def quote_key(key: Column) -> Column:
        return F.when(
            key.contains("."), F.concat(F.lit("`"), key, F.lit("`"))
        ).otherwise(key)

    return F.array_join(F.transform(keys, quote_key), ".")


def _extract_fields_from_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the fields one slice at a time, so that worker memory does not grow with the batch size."""
    for texts in batches:
        lengths = pc.binary_length(texts).fill_null(0).to_pylist()
        colon_counts = pc.count_substring(texts, ":").fill_null(0).to_pylist()
        start, text_bytes, path_bytes = 0, 0, 0
        for end, (length, n_colons) in enumerate(zip(lengths, colon_counts)):
            # Upper bound: there is at most one path per colon, and no path is longer than the text.
            max_path_bytes = n_colons * length
            if text_bytes and (
                text_bytes + length > _SLICE_BYTES
                or path_bytes + max_path_bytes > _SLICE_PATH_BYTES
            ):
                yield _fields_of_slice(texts[start:end])
                start, text_bytes, path_bytes = end, 0, 0
            text_bytes = text_bytes + length
            path_bytes = path_bytes + max_path_bytes
        yield _fields_of_slice(texts[start:])


def _fields_of_slice(texts: pa.Array) -> pa.Array:
    """Extract a slice's fields, dictionary-encoding repeated texts and fields so that each is converted only once."""
    texts = texts.dictionary_encode()
    index_by_field, indices, offsets = {}, [], [0]
    for text in texts.dictionary.to_pylist():
        indices += [
            index_by_field.setdefault(field, len(index_by_field))
            for field in _collect_types_by_path(_load(text)).items()
        ]
        offsets.append(len(indices))
    fields = pa.array(
        [_summarize_field(*field) for field in index_by_field], _FIELD_TYPE
    ).take(pa.array(indices, pa.int32()))
    return pa.ListArray.from_arrays(offsets, fields).take(texts.indices)


def _collect_types_by_path(record: dict) -> dict[Keys, tuple]:
    """Collect the mode and types of every value, grouped by path."""
    occurrences_by_path: dict[Keys, list] = {}
    pending = [((), record)]
    for parent_keys, container in pending:
        if type(container) is list:
            pending += [
                (parent_keys, item) for item in container if type(item) in (dict, list)
            ]
            continue
        for key, value in container.items():
            keys = (*parent_keys, key)
            occurrences_by_path.setdefault(keys, []).append(
                _infer_mode_and_types(value)
            )
            if type(value) in (dict, list):
                pending.append((keys, value))
    return {
        keys: tuple(occurrences) for keys, occurrences in occurrences_by_path.items()
    }


def _infer_mode_and_types(value: object) -> tuple[str | None, tuple]:
    if value is None:
        return None, ()
    if type(value) is list:
        return REPEATED, tuple(
            sorted({_infer_type(item) for item in value if item is not None})
        ) or (None,)
    return NULLABLE, (_infer_type(value),)


def _infer_type(value: object) -> str:
    return (
        FLOAT
        if type(value) is int and not -(2**63) <= value < 2**63
        else _TYPES[type(value)]
    )


def _summarize_field(keys: Keys, occurrences: tuple) -> tuple:
    mode_counts = Counter(mode for mode, _ in occurrences)
    variants = list(
        dict.fromkeys(
            (value_type, mode) for mode, types in occurrences for value_type in types
        )
    )
    return (
        keys,
        join_path(keys),
        variants,
        len(occurrences),
        mode_counts[None],
        mode_counts[REPEATED],
    )


def _load(text: str) -> dict:
    record = json.loads(
        text,
        parse_int=lambda digits: int(digits) if len(digits) <= 20 else float(digits),
    )
    if "\\ud" in text or "\\uD" in text:
        # An escape may encode an unpaired surrogate, which is invalid in UTF-8. Spark reads it as `?`.
        record = json.loads(
            json.dumps(record, ensure_ascii=False).encode("utf-8", "replace")
        )
    return record
