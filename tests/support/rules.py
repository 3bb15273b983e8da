"""Record-at-a-time reference implementation of the JSON parsing, label and schema rules.

A schema is a dict mapping each field path (a tuple of keys) to its `(type, mode)`.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction

CONSTANTS = {"seal_id": "seal999", "env": "enrich"}
SCALAR_TYPES = ("STRING", "BOOLEAN", "INTEGER", "FLOAT")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class FloatLiteral(float):
    """A JSON number with a fraction or exponent that preserves its source text."""

    def __init__(self, text):
        self.text = text


def _reject_constant(constant):
    raise ValueError(constant)


def parse(payload):
    """Parse a payload into a record, or return None if it is not a valid JSON object."""
    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        record = json.loads(
            text, parse_constant=_reject_constant, parse_float=FloatLiteral
        )
    except (ValueError, TypeError):
        return None
    return record if isinstance(record, dict) else None


def get(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def string(value, path):
    field_value = get(value, path)
    return field_value if isinstance(field_value, str) else None


def as_text(value):
    if isinstance(value, FloatLiteral):
        return value.text
    return value if value is None or isinstance(value, str) else json.dumps(value)


def format_path(keys):
    return ".".join(f"`{key}`" if "." in key else key for key in keys)


def infer_value_type(value):
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int):
        return "INTEGER" if -(2**63) <= value < 2**63 else "FLOAT"
    return {
        float: "FLOAT",
        FloatLiteral: "FLOAT",
        str: "STRING",
        dict: "RECORD",
        list: "ARRAY",
    }[type(value)]


def get_non_null_items(value):
    """Return the non-null elements of an array, treating any other value as a single-element array."""
    return [
        item
        for item in (value if isinstance(value, list) else [value])
        if item is not None
    ]


def types_of(value):
    return {infer_value_type(item) for item in get_non_null_items(value)}


def mode_of(value):
    return (
        None if value is None else "REPEATED" if isinstance(value, list) else "NULLABLE"
    )


def walk_fields(value, parent=()):
    """Recursively yield (path, value) for every field, including fields of objects inside arrays."""
    if isinstance(value, list):
        for item in value:
            yield from walk_fields(item, parent)
    elif isinstance(value, dict):
        for key, member in value.items():
            yield (*parent, key), member
            yield from walk_fields(member, (*parent, key))


def group_values_by_path(records):
    values_by_path = defaultdict(list)
    for record in records:
        for keys, value in walk_fields(record):
            values_by_path[keys].append(value)
    return values_by_path


def infer_field(values, typed_times=False):
    types = set().union(*map(types_of, values))
    if typed_times and types == {"STRING"}:
        temporal_types = {
            infer_temporal_type(text)
            for value in values
            for text in get_non_null_items(value)
        }
        types = temporal_types if len(temporal_types) == 1 else types
    modes = set(map(mode_of, values)) - {None}
    if types == {"INTEGER", "FLOAT"}:
        types = {"FLOAT"}
    field_type = (
        "CONFLICT"
        if len(types) > 1 or "ARRAY" in types
        else next(iter(types), "STRING")
    )
    return field_type, "CONFLICT" if len(modes) > 1 else next(iter(modes), "NULLABLE")


def read_schema(fields, parent=()):
    schema = {}
    for field in fields:
        keys = (*parent, field["name"])
        schema[keys] = (field["type"], field["mode"])
        schema.update(read_schema(field.get("fields", []), keys))
    return schema


def accepts_value(field, value):
    field_type, mode = field
    mode_matches = isinstance(value, list) == (mode == "REPEATED")
    return value is None or (
        mode_matches
        and all(_accepts_item(field_type, item) for item in get_non_null_items(value))
    )


def _accepts_item(field_type, item):
    item_type = infer_value_type(item)
    if field_type in ("DATE", "TIME", "TIMESTAMP"):
        return item_type == "STRING" and infer_temporal_type(item) == field_type
    if field_type == "BYTES":
        return (
            item_type == "STRING"
            and len(item) % 4 == 0
            and re.fullmatch("[A-Za-z0-9+/]*={0,2}", item)
        )
    if field_type == "NUMERIC" and item_type in ("INTEGER", "FLOAT"):
        exact_value = Fraction(as_text(item))
        return abs(exact_value) < 10**29 and (exact_value * 10**9).denominator == 1
    return item_type in {"STRING": SCALAR_TYPES, "FLOAT": ("FLOAT", "INTEGER")}.get(
        field_type, (field_type,)
    )


def offences(record, schema, parent=()):
    required_paths = [
        keys
        for keys, (_, mode) in schema.items()
        if mode == "REQUIRED" and keys[:-1] == parent
    ]
    violations = {
        (format_path(keys), "missing_required")
        for keys in required_paths
        if record.get(keys[-1]) is None
    }
    for key, value in record.items():
        keys = (*parent, key)
        if keys not in schema:
            violations.add((format_path(keys), "unknown_field"))
        elif not accepts_value(schema[keys], value):
            violations.add((format_path(keys), "type_conflict"))
        elif schema[keys][0] == "RECORD":
            for item in get_non_null_items(value):
                violations |= offences(item, schema, keys)
    return violations


def widen(schema, records, typed_times=False):
    """Return the fields that a batch of records adds to the schema."""
    added_fields = {}
    for keys, values in sorted(group_values_by_path(records).items()):
        parent = schema.get(keys[:-1]) or added_fields.get(keys[:-1])
        if keys not in schema and (
            len(keys) == 1 or (parent and parent[0] == "RECORD")
        ):
            field = infer_field(values, typed_times)
            if "CONFLICT" not in field:
                added_fields[keys] = field
    parents = {keys[:-1] for keys in added_fields}
    empty_record_paths = [
        keys
        for keys, field in added_fields.items()
        if field[0] == "RECORD" and keys not in parents
    ]
    return added_fields | {
        (*keys, "__unknown__"): ("STRING", "NULLABLE") for keys in empty_record_paths
    }


def enriched(record, labels):
    merged = {**record["resource"]["labels"], **labels, **CONSTANTS}
    return {**record, "resource": {**record["resource"], "labels": merged}}


def format_labels(labels):
    return ",".join(
        f"{key}={value}"
        for key, value in sorted(labels.items())
        if isinstance(value, str)
    )


def format_record_labels(record):
    return format_labels(record["resource"]["labels"])


def instant(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None


def infer_temporal_type(text):
    if instant(f"{text}T00:00:00Z"):
        return "DATE"
    if len(text) == 8 and instant(f"2000-01-01T{text}Z"):
        return "TIME"
    return "TIMESTAMP" if instant(text) else "STRING"


def extract_date(text):
    timestamp = instant(text)
    return timestamp and timestamp.date()


def floor_time(timestamp, seconds):
    interval = timedelta(seconds=seconds)
    return EPOCH + (timestamp - EPOCH) // interval * interval


def to_microseconds(duration):
    return duration // timedelta(microseconds=1)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
