"""Validate records against schemas inside the JVM.

Most messages conform, and a regular expression built from the schema confirms that in one scan of their
text. The others, and rows that previously failed, are validated key by key by an expression that uses a
constant field lookup table, so its size does not depend on the number of tables, fields or nesting levels.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions import values
from logloom.functions.json_text import (
    STRING_PATTERN,
    is_within_length_limit,
    number_marker,
    unquote_marked_values,
    with_numbers_as_text,
)
from logloom.functions.records import object_members
from logloom.functions.times import TIME_PATTERN
from logloom.schema import (
    MIN_WINDOW,
    BOOLEAN,
    BYTES,
    DATE,
    FLOAT,
    INTEGER,
    NUMERIC,
    PLACEHOLDER,
    RECORD,
    REPEATED,
    REQUIRED,
    STRING,
    TIME,
    TIMESTAMP,
    FieldAddition,
    Field,
    Schema,
    join_path,
)

UNKNOWN_FIELD = "unknown_field"
TYPE_CONFLICT = "type_conflict"
MISSING_REQUIRED = "missing_required"

# Dates that are valid in every year, so February 29 is excluded.
_ALWAYS_VALID_DATE_PATTERN = r"(?!0000)\d{4}-(?!02-29|02-30|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"

# Patterns for the JSON literals that each scalar type is guaranteed to accept, assuming valid JSON.
_VALUE_PATTERNS = {
    STRING: r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"|(?!null)[\w.+-]++',
    BOOLEAN: "true|false",
    INTEGER: r"-?\d{1,18}+(?![\d.eE])",
    FLOAT: r"[\d-][\d.eE+-]*+",
    NUMERIC: r"-?\d{1,29}+(?:\.\d{1,9}+)?+(?![\d.eE])",
    BYTES: f'"{values.BYTES_PATTERN}"',
    DATE: f'"{_ALWAYS_VALID_DATE_PATTERN}"',
    TIME: f'"{TIME_PATTERN}"',
    TIMESTAMP: rf'"{_ALWAYS_VALID_DATE_PATTERN}T{TIME_PATTERN}(?:\.\d{{1,9}})?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"',
}

# The subset of those literals that a JSON parser reads as the field's type without conversion.
_CANONICAL_VALUE_PATTERNS = {
    STRING: STRING_PATTERN,
    BOOLEAN: _VALUE_PATTERNS[BOOLEAN],
    INTEGER: _VALUE_PATTERNS[INTEGER],
    FLOAT: r"(?!-0[^.])-?\d{1,15}+(?:\.\d{1,30}+)?+(?![\d.eE])",
}

# Maximum fields per record and nesting depth covered by the regex fast path. Other records get full validation.
_QUICK_FIELDS, _QUICK_LEVELS = 256, 16

# One map of fields per RECORD; `inside` is the index of a RECORD's own map. The first map holds the tables.
_FIELD_LOOKUP_TYPE = "array<map<string,struct<path:string,type:string,mode:string,since:bigint,inside:int>>>"

# An item is either a violation, which has a `reason`, or an object `value` to validate against the fields at `inside`.
_EMPTY_ITEMS_SQL = "CAST(array() AS array<struct<path:string,reason:string,inside:int,value:variant,pointer:string>>)"
_EMPTY_VIOLATIONS_SQL = "CAST(array() AS array<struct<path:string,reason:string>>)"


def find_violations(schema: Schema) -> Column:
    """Return the distinct `(path, reason)` schema violations, using the `record` and `json` columns.

    A key not in the schema is an `unknown_field`, even when null. A non-null value of the wrong mode or type is a
    `type_conflict`, and a REQUIRED field that is null or absent from its object is `missing_required`. Values nested
    under an invalid key are not checked. The result is empty if the record conforms, and null if the record is null.
    """
    passes_fast_path = F.col("json").rlike(
        rf"\A\s*+{_build_object_pattern(schema.fields, _QUICK_LEVELS)}"
    )
    if required := [field.name for field in schema.fields if field.mode == REQUIRED]:
        passes_fast_path &= (
            F.size(
                F.array_except(F.lit(required), F.map_keys(object_members("record")))
            )
            == 0
        )
    return (
        F.when(F.col("record").isNull(), None)
        .when(passes_fast_path, F.expr(_EMPTY_VIOLATIONS_SQL))
        .otherwise(
            _distinct_violations(_validate_nested_fields(F.lit(""), {"": schema}, {}))
        )
    )


def conforms_without_conversion(schema: Schema) -> Column:
    """Return true only if the valid `json` conforms with no type conversion. False does not imply a violation."""
    if any(field.mode == REQUIRED for field in schema.fields):
        return F.lit(False)
    text = F.col("json")
    pattern = _build_object_pattern(
        schema.fields, _QUICK_LEVELS, _CANONICAL_VALUE_PATTERNS
    )
    return (
        text.isNotNull()
        & is_within_length_limit(text)
        & text.rlike(rf"\A\s*+{pattern}")
    )


def find_violations_by_destination(
    schemas: Mapping[str, Schema],
    additions_by_table: Mapping[str, Iterable[FieldAddition]] | None = None,
) -> Column:
    """Like `find_violations`, but use the schema of each row's `destination`; an unknown table has no fields.

    Fields in `additions_by_table` apply only to rows whose `window_start` is at or after the addition's window,
    so a single pass validates each row against the schema in effect at that time.
    """
    effective_from = {
        name: {
            addition.keys: addition.window
            for addition in additions
            if addition.window != MIN_WINDOW
        }
        for name, additions in (additions_by_table or {}).items()
    }
    return F.when(
        F.col("record").isNotNull(),
        _distinct_violations(
            _validate_nested_fields(F.col("destination"), schemas, effective_from)
        ),
    )


def extract_invalid_values(schemas: Mapping[str, Schema]) -> Column:
    """Return each violation of the `destination` schema: `path`, `reason`, RFC 6901 `pointer` and the value's `json`."""
    marker = number_marker(F.col("json"))

    def to_violation_details(item: Column) -> Column:
        columns = [item[name].alias(name) for name in ("path", "reason", "pointer")]
        return F.struct(
            *columns,
            unquote_marked_values(F.to_json(item["value"]), marker).alias("json"),
        )

    return F.transform(
        _validate_nested_fields(F.col("destination"), schemas, {}, keep_values=True),
        to_violation_details,
    )


def drop_invalid_fields(schema: Schema) -> Column:
    """Build the typed entry from `record` and `json`, dropping keys that violate the schema."""

    def struct_sql(fields: tuple[Field, ...], value: str) -> str:
        pairs = [
            f"{values.sql_string_literal(field.name)}, {field_sql(field)}"
            for field in fields
        ]
        struct_args = ", ".join(pairs or [f"'{PLACEHOLDER}', CAST(NULL AS string)"])
        return f"transform(array({values.object_members_sql(value)}), m -> IF(m IS NULL, NULL, named_struct({struct_args})))[0]"

    def field_sql(field: Field) -> str:
        value = f"m[{values.sql_string_literal(field.name)}]"
        if field.mode != REPEATED:
            return element_sql(field, value)
        all_valid = f"forall({values.elements(value)}, e -> is_variant_null(e) OR {_type_check_sql(field.type, 'e')})"
        return f"IF({all_valid}, transform({values.elements(value)}, e -> {element_sql(field, 'e')}), NULL)"

    def element_sql(field: Field, value: str) -> str:
        if field.type == RECORD:
            return struct_sql(field.fields, value)
        return values.cast_variant_sql(field.type, value, "given.mark")

    return values.expr_with_bindings(
        struct_sql(schema.fields, "given.record"),
        **_record_and_marker_columns(exact_numbers=True),
    )


def has_reason(violations: Column | str, reason: str) -> Column:
    return F.exists(violations, lambda violation: violation.reason == reason)


def most_severe_violation(violations: Column) -> Column:
    """Return the most severe violation (missing field, then type conflict, then unknown field), breaking ties by path."""
    severity_order = F.lit([MISSING_REQUIRED, TYPE_CONFLICT, UNKNOWN_FIELD])
    ranked = F.transform(
        violations,
        lambda violation: F.struct(
            F.array_position(severity_order, violation.reason),
            violation.alias("offence"),
        ),
    )
    return F.array_min(ranked).offence


def _distinct_violations(items: Column) -> Column:
    return F.array_distinct(
        F.transform(items, lambda item: item.dropFields("inside", "value", "pointer"))
    )


def _build_object_pattern(
    fields: tuple[Field, ...],
    max_depth: int,
    value_patterns: Mapping[str, str] = _VALUE_PATTERNS,
) -> str:
    """Build a regex that matches a valid JSON object only if it conforms. It may miss some, e.g. with escaped keys."""
    keys_by_pattern = defaultdict(list)
    for field in fields[:_QUICK_FIELDS]:
        if field.type in value_patterns:
            pattern = value_patterns[field.type]
        elif (
            field.type == RECORD
            and max_depth > 1
            and all(child.mode != REQUIRED for child in field.fields)
        ):
            pattern = _build_object_pattern(field.fields, max_depth - 1, value_patterns)
        else:
            continue
        if field.mode == REPEATED:
            pattern = rf"\[\s*+(?:(?:{pattern}|null)[\s,]*+)*+\]"
        key = re.escape(json.dumps(field.name, ensure_ascii=False))
        keys_by_pattern[
            pattern if field.mode == REQUIRED else f"{pattern}|null"
        ].append(key)
    pairs = "|".join(
        rf"(?:{'|'.join(keys)})[\s:]++(?:{pattern})"
        for pattern, keys in keys_by_pattern.items()
    )
    return rf"\{{\s*+(?:(?:{pairs})[\s,]*+)*+\}}"


@cache
def _record_and_marker_columns(exact_numbers: bool) -> dict[str, Column]:
    record = F.col("record")
    marker = number_marker(F.col("json"))
    return {
        "record": (
            with_numbers_as_text(record, F.col("json"), marker)
            if exact_numbers
            else record
        ),
        "mark": marker,
    }


def _validate_nested_fields(
    table: Column,
    schemas: Mapping[str, Schema],
    effective_from: Mapping[str, dict],
    keep_values: bool = False,
) -> Column:
    """Validate the record breadth-first, expanding each pending item into its violations and nested records."""
    fields = [
        (len(keys), field)
        for schema in schemas.values()
        for keys, field in schema.by_keys().items()
    ]
    types = {STRING, *(field.type for _, field in fields)}
    expansion_sql = _expand_item_sql(
        sorted(types),
        "unix_seconds(window_start)" if any(effective_from.values()) else "NULL",
    )
    if any(field.mode == REQUIRED for _, field in fields):
        expansion_sql = f"concat({expansion_sql}, {_missing_fields_sql()})"
    pointer = "''" if keep_values else "NULL"
    root = _item_struct_sql(
        "NULL", "NULL", "given.records[0][given.table].inside", "given.record", pointer
    )
    return values.expr_with_bindings(
        f"""aggregate(
            sequence(1, {max((depth for depth, _ in fields), default=1)}),
            concat({_EMPTY_ITEMS_SQL}, array({root})),
            (items, level) -> flatten(transform(items, item -> IF(item.reason IS NULL, {expansion_sql}, array(item)))))""",
        table=table,
        records=F.from_json(
            F.lit(json.dumps(_build_field_lookup(schemas, effective_from))),
            _FIELD_LOOKUP_TYPE,
        ),
        **_record_and_marker_columns(exact_numbers=keep_values or NUMERIC in types),
    )


def _expand_item_sql(types: list[str], window: str) -> str:
    """Build SQL for the violations and nested records directly inside `item`. Pointers are null if the root has none."""
    members = f"""transform(map_entries({values.object_members_sql("item.value")}), pair ->
        named_struct('key', pair.key, 'value', pair.value, 'field', given.records[item.inside][pair.key]))"""
    elements = values.elements("m.value")
    pointer = "IF(item.pointer IS NULL, NULL, item.pointer || '/' || replace(replace(m.key, '~', '~0'), '/', '~1'))"

    def matches_type_sql(value: str) -> str:
        return (
            "CASE m.field.type "
            + " ".join(
                f"WHEN '{name}' THEN {_type_check_sql(name, value)}" for name in types
            )
            + " END"
        )

    def violation_sql(path: str, reason: str) -> str:
        return (
            f"array({_item_struct_sql(path, repr(reason), 'NULL', 'm.value', pointer)})"
        )

    def nested_item_sql(value: str, suffix: str = "") -> str:
        return _item_struct_sql(
            "m.field.path", "NULL", "m.field.inside", value, pointer + suffix
        )

    return f"""flatten(transform({members}, m -> CASE
        WHEN m.field IS NULL OR {window} < m.field.since
            THEN {violation_sql(values.child_path_sql("item.path", "m.key"), UNKNOWN_FIELD)}
        WHEN is_variant_null(m.value) THEN {_EMPTY_ITEMS_SQL}
        WHEN IF(m.field.mode = '{REPEATED}',
                forall({elements}, e -> is_variant_null(e) OR {matches_type_sql("e")}), {matches_type_sql("m.value")}) IS NOT TRUE
            THEN {violation_sql("m.field.path", TYPE_CONFLICT)}
        WHEN m.field.inside IS NULL THEN {_EMPTY_ITEMS_SQL}
        WHEN m.field.mode = '{REPEATED}'
            THEN filter(transform({elements}, (e, i) -> {nested_item_sql("e", " || '/' || i")}),
                e -> NOT is_variant_null(e.value))
        ELSE array({nested_item_sql("m.value")})
        END))"""


def _missing_fields_sql() -> str:
    """Build SQL for the REQUIRED fields missing from `item`."""
    value = f"{values.object_members_sql('item.value')}[field.key]"
    is_missing = f"field.value.mode = '{REQUIRED}' AND ({value} IS NULL OR is_variant_null({value}))"
    violation = _item_struct_sql(
        "field.value.path", repr(MISSING_REQUIRED), "NULL", "NULL", "NULL"
    )
    violations = f"transform(filter(map_entries(given.records[item.inside]), field -> {is_missing}), field -> {violation})"
    return f"coalesce({violations}, {_EMPTY_ITEMS_SQL})"


def _type_check_sql(field_type: str, value: str) -> str:
    """Build a SQL predicate that checks whether a non-null value is valid for `field_type`."""
    if field_type == RECORD:
        return values.is_object_sql(value)
    if field_type == STRING:
        return (
            f"(NOT {values.is_object_sql(value)} AND {values.elements(value)} IS NULL)"
        )
    return f"({values.cast_variant_sql(field_type, value, 'given.mark')} IS NOT NULL)"


def _item_struct_sql(
    path: str, reason: str, lookup_index: str, value: str, pointer: str
) -> str:
    return f"struct({path} AS path, {reason} AS reason, {lookup_index} AS inside, {value} AS value, {pointer} AS pointer)"


def _build_field_lookup(
    schemas: Mapping[str, Schema], effective_from: Mapping[str, dict]
) -> list[dict]:
    lookup = [{}]
    for name, schema in schemas.items():
        index_by_keys = {(): len(lookup)}
        lookup[0][name] = {"inside": len(lookup)}
        lookup.append({})
        for keys, _, field in schema.walk():
            if field.type == RECORD:
                index_by_keys[keys] = len(lookup)
                lookup.append({})
            lookup[index_by_keys[keys[:-1]]][field.name] = {
                "path": join_path(keys),
                "type": field.type,
                "mode": field.mode,
                "since": effective_from.get(name, {}).get(keys),
                "inside": index_by_keys.get(keys),
            }
    return lookup
