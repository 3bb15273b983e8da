"""Column functions for reading and updating records stored as VARIANT JSON objects."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.schema import (
    ARRAY,
    BOOLEAN,
    FLOAT,
    INTEGER,
    NULLABLE,
    RECORD,
    REPEATED,
    STRING,
)

MEMBERS = "map<string,variant>"
ELEMENTS = "array<variant>"


def once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so Catalyst cannot inline and re-evaluate it in downstream filters."""
    return F.explode_outer(F.array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(expr), func), 0)


def object_members(record: Column | str, path: str = "") -> Column:
    """Return the object at a dotted path as a map, or null if there is no object at that path."""
    return F.try_variant_get(record, f"$.{path}" if path else "$", MEMBERS)


def as_string(value: Column) -> Column:
    """Cast a VARIANT to string only if it is a JSON string. A plain cast would also stringify numbers and objects."""
    return F.when(
        container_type(value).isNull() & (F.schema_of_variant(value) == "STRING"),
        value.cast("string"),
    )


def string_field(record: Column | str, path: str) -> Column:
    """Return the JSON string at a dotted path, or null if the path is missing or holds another type."""
    return as_string(F.try_variant_get(record, f"$.{path}", "variant"))


def merged(lower: Column, upper: Column) -> Column:
    """Merge two maps, with `upper` taking precedence on duplicate keys."""
    return let(
        upper,
        lambda overrides: F.map_concat(
            F.map_filter(lower, lambda key, _: ~F.map_contains_key(overrides, key)),
            overrides,
        ),
    )


def with_members(members: Column, replacements: Mapping[str, Column]) -> Column:
    """Return a VARIANT object with the given members added or replaced. A null replacement becomes a JSON null."""
    pairs = [
        part
        for key, value in replacements.items()
        for part in (F.lit(key), value.cast("variant"))
    ]
    return F.to_variant_object(merged(members, F.create_map(*pairs)))


def value_type(value: Column) -> Column:
    """Infer the field type of a VARIANT, returning null for a JSON null.

    A number is INTEGER only if it is written without a fraction or exponent and fits in 64 bits.
    """
    base_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    type_mapping = {
        "STRING": STRING,
        "BOOLEAN": BOOLEAN,
        "BIGINT": INTEGER,
        "DECIMAL": FLOAT,
        "DOUBLE": FLOAT,
    }
    scalar_types = F.create_map(
        *[F.lit(type_name) for pair in type_mapping.items() for type_name in pair]
    )
    return F.coalesce(container_type(value), scalar_types[base_type])


def infer_value_types(value: Column) -> Column:
    """Return the distinct types of an array's non-null elements, treating a non-array value as a single element."""
    elements = F.coalesce(value.try_cast(ELEMENTS), F.array(value))
    return F.array_distinct(F.array_compact(F.transform(elements, value_type)))


def infer_value_mode(value: Column) -> Column:
    """Return REPEATED for an array, null for a JSON null, and NULLABLE otherwise."""
    return F.when(value.try_cast(ELEMENTS).isNotNull(), REPEATED).when(
        ~F.is_variant_null(value), NULLABLE
    )


def container_type(value: Column) -> Column:
    """Return RECORD, ARRAY or null. Unlike `schema_of_variant`, this does not traverse nested values."""
    return F.when(value.try_cast("struct<>").isNotNull(), RECORD).when(
        value.try_cast(ELEMENTS).isNotNull(), ARRAY
    )
