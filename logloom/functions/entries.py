"""Expressions over the typed `entry` struct of a log table."""

from __future__ import annotations

import operator
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions import values
from logloom.functions.conformance import MISSING_REQUIRED, TYPE_CONFLICT
from logloom.functions.json_text import parse_struct, with_numbers_as_text
from logloom.functions.records import let
from logloom.functions.times import TIMESTAMP_FORMAT_OPTIONS, parse_instant
from logloom.schema import (
    BYTES,
    RECORD,
    REPEATED,
    REQUIRED,
    SPARK_TYPES,
    STRING,
    TIMESTAMP,
    Field,
    Keys,
    Schema,
    SchemaError,
    join_path,
)

Fields = tuple[Field, ...]

_VIOLATIONS_TYPE = "array<struct<path:string,reason:string>>"


def build_typed_entry(schema: Schema) -> Column:
    """Build the entry of a conforming `record`. Numbers come from `json`, so text and NUMERIC fields keep every digit.

    `record` may be null for rows whose `json` passes `conforms_without_conversion`.
    """
    parse_schema = schema.changed(
        lambda _, field: replace(field, type=STRING) if field.type == BYTES else field
    )
    spark_schema = parse_schema.to_spark()
    entry = F.when(
        F.col("record").isNull(), parse_struct(F.col("json"), spark_schema)
    ).otherwise(_lossless_record().cast(spark_schema))
    return (
        entry
        if parse_schema == schema
        else let(
            entry, lambda value: cast_struct(value, parse_schema.fields, schema.fields)
        )
    )


def cast_struct(value: Column, source_fields: Fields, target_fields: Fields) -> Column:
    """Cast a struct from `source_fields` to `target_fields`. Added fields and values that fail to cast are null."""
    source_by_name = {field.name: field for field in source_fields}
    spark_types = Schema(target_fields).to_spark()

    def cast_field(field: Field) -> Column:
        if (source := source_by_name.get(field.name)) is None:
            return F.lit(None).cast(spark_types[field.name].dataType)
        child = value.getField(field.name)
        if (source.mode == REPEATED, source.type == RECORD) != (
            field.mode == REPEATED,
            field.type == RECORD,
        ):
            raise SchemaError(
                f"{field.name} cannot go from {source.mode} {source.type} to {field.mode} {field.type}"
            )
        if (source.type, source.fields) == (field.type, field.fields):
            return child
        if field.mode == REPEATED:
            return F.transform(
                child, lambda element: _cast_element(element, source, field)
            )
        return _cast_element(child, source, field)

    return F.when(
        value.isNotNull(),
        F.struct(*(cast_field(field).alias(field.name) for field in target_fields)),
    )


def find_cast_violations(
    value: Column, source_fields: Fields, target_fields: Fields, parent_keys: Keys = ()
) -> Column:
    """Return `path` and `reason` for each REQUIRED field that `cast_struct` leaves null and each value it would lose."""
    source_by_name = {field.name: field for field in source_fields}

    def check_field(field: Field) -> list[Column]:
        source = source_by_name.get(field.name)
        keys = (*parent_keys, field.name)
        child = value.getField(field.name) if source else F.lit(None)

        def violation_when(condition: Column, reason: str) -> Column:
            return F.when(
                condition,
                F.array(F.struct(F.lit(join_path(keys)), F.lit(reason))).cast(
                    _VIOLATIONS_TYPE
                ),
            )

        def check_element(element: Column) -> Column:
            if field.type == RECORD:
                return find_cast_violations(element, source.fields, field.fields, keys)
            return violation_when(
                element.isNotNull() & _cast_element(element, source, field).isNull(),
                TYPE_CONFLICT,
            )

        checks = (
            [violation_when(value.isNotNull() & child.isNull(), MISSING_REQUIRED)]
            if field.mode == REQUIRED
            else []
        )
        if source and (source.type, source.fields) != (field.type, field.fields):
            checks.append(
                _concat_arrays(F.transform(child, check_element))
                if field.mode == REPEATED
                else check_element(child)
            )
        return checks

    return _concat_arrays(
        F.array(
            F.lit(None).cast(_VIOLATIONS_TYPE),
            *(check for field in target_fields for check in check_field(field)),
        )
    )


def get_entry_field(schema: Schema, path: str, *types: str) -> Column:
    """Return the scalar at a dotted path, cast to the first of `types` (STRING by default).

    With schema evolution, a table's fields depend on its data, so a field that is missing, or has none of
    these types, reads as null instead of failing the query.
    """
    types = types or (STRING,)
    keys = tuple(path.split("."))
    fields = schema.by_keys()
    path_fields = [fields.get(keys[:depth]) for depth in range(1, len(keys) + 1)]
    is_readable = (
        all(field is not None and field.mode != REPEATED for field in path_fields)
        and path_fields[-1].type in types
    )
    value = (
        reduce(Column.getField, keys, F.col("entry")) if is_readable else F.lit(None)
    )
    return value.cast(SPARK_TYPES[types[0]])


def get_entry_timestamp(schema: Schema, path: str) -> Column:
    """Return the timestamp at a dotted path, whether stored as TIMESTAMP or STRING; otherwise null."""
    return F.coalesce(
        get_entry_field(schema, path, TIMESTAMP),
        parse_instant(get_entry_field(schema, path)),
    )


def array_size_or_zero(elements: Column) -> Column:
    return F.coalesce(F.array_size(elements), F.lit(0)).cast("bigint")


def is_populated(value: Column, fields: Fields, keys: Keys) -> Column:
    """Check whether the struct `value` has a non-null value at `keys`; for arrays, one populated element suffices."""
    field = next(field for field in fields if field.name == keys[0])

    def has_value(element: Column) -> Column:
        return (
            is_populated(element, field.fields, keys[1:])
            if keys[1:]
            else element.isNotNull()
        )

    child = value.getField(field.name)
    return F.exists(child, has_value) if field.mode == REPEATED else has_value(child)


def count_nested_values(value: Column, fields: Fields, records: bool) -> Column:
    """Count the non-null structs (if `records`) or non-null scalars at any depth in the struct `value`."""

    def count_in_field(field: Field) -> Column:
        def count_in_element(element: Column) -> Column:
            own_count = (
                element.isNotNull()
                if (field.type == RECORD) == records
                else F.lit(False)
            ).cast("bigint")
            return (
                own_count + count_nested_values(element, field.fields, records)
                if field.type == RECORD
                else own_count
            )

        child = value.getField(field.name)
        if field.mode != REPEATED:
            return count_in_element(child)
        total = F.aggregate(
            child,
            F.lit(0).cast("bigint"),
            lambda acc, element: acc + count_in_element(element),
        )
        return F.coalesce(total, F.lit(0))

    counts = [
        count_in_field(field) for field in fields if field.type == RECORD or not records
    ]
    return reduce(operator.add, counts, F.lit(0).cast("bigint"))


@cache
def _lossless_record() -> Column:
    return with_numbers_as_text(F.col("record"), F.col("json"))


def _cast_element(element: Column, source: Field, target: Field) -> Column:
    """Cast one value to the target type. Scalars are converted via their string representation."""
    if target.type == RECORD:
        return cast_struct(element, source.fields, target.fields)
    if source.type in (BYTES, TIMESTAMP):
        element = F.get_json_object(
            F.to_json(F.struct(element.alias("value")), TIMESTAMP_FORMAT_OPTIONS),
            "$.value",
        )
    return values.expr_with_bindings(
        values.cast_text_sql(target.type, "given.text"), text=element.cast("string")
    )


def _concat_arrays(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))
