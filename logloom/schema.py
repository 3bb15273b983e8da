"""Table schemas and their file format: a JSON list of fields with name, type, mode and nested fields."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = "STRING"
BOOLEAN = "BOOLEAN"
INTEGER = "INTEGER"
FLOAT = "FLOAT"
RECORD = "RECORD"
NUMERIC = "NUMERIC"
BYTES = "BYTES"
DATE = "DATE"
TIME = "TIME"
TIMESTAMP = "TIMESTAMP"
NULLABLE = "NULLABLE"
REQUIRED = "REQUIRED"
REPEATED = "REPEATED"

# Type aliases used in exported schema files.
_TYPE_ALIASES = {"BOOL": BOOLEAN, "INT64": INTEGER, "FLOAT64": FLOAT, "STRUCT": RECORD}

# The type of an array nested directly in another array. Not a valid field type.
ARRAY = "ARRAY"

# Placeholder field for a record with no known fields, because Parquet cannot store an empty struct.
PLACEHOLDER = "__unknown__"

SPARK_TYPES = {
    STRING: StringType(),
    BOOLEAN: BooleanType(),
    INTEGER: LongType(),
    FLOAT: DoubleType(),
    NUMERIC: DecimalType(38, 9),
    BYTES: BinaryType(),
    DATE: DateType(),
    # Stored as a validated HH:mm:ss string, which sorts chronologically.
    TIME: StringType(),
    TIMESTAMP: TimestampType(),
}

# Sentinel for a field with no batch window; sorts before every real window.
MIN_WINDOW = -(2**62)

Keys = tuple[str, ...]


class SchemaError(ValueError):
    """Raised when a schema file is malformed or incompatible with its target table."""


def join_path(keys: Iterable[str]) -> str:
    """Join keys into a dotted path, outermost first, quoting any key that contains a dot with backticks."""
    return ".".join(f"`{key}`" if "." in key else key for key in keys)


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    mode: str = NULLABLE
    fields: tuple[Field, ...] = ()
    description: str | None = None


class FieldAddition(NamedTuple):
    """A field to add. `window` is the start, in epoch seconds, of the batch window that introduced it."""

    keys: Keys
    type: str
    mode: str
    window: int = MIN_WINDOW


@dataclass(frozen=True)
class Schema:
    fields: tuple[Field, ...] = ()

    @classmethod
    def from_json(cls, text: str) -> Schema:
        try:
            return cls(_parse_fields(json.loads(text), ()))
        except json.JSONDecodeError as error:
            raise SchemaError(f"schema is not JSON: {error}") from error

    @classmethod
    def from_spark(cls, struct: StructType) -> Schema:
        return cls(tuple(_field_from_spark(field) for field in struct.fields))

    def to_json(self) -> str:
        return json.dumps([_field_to_dict(field) for field in self.fields], indent=2)

    def to_spark(self) -> StructType:
        return _to_struct(self.fields or (Field(PLACEHOLDER, STRING),))

    def walk(self) -> Iterator[tuple[Keys, int, Field]]:
        """Yield the keys, 1-based position among siblings and definition of every field, breadth-first."""
        queue = [((), self.fields)]
        for parent, fields in queue:
            for position, field in enumerate(fields, 1):
                keys = (*parent, field.name)
                yield keys, position, field
                queue.append((keys, field.fields))

    def by_keys(self) -> dict[Keys, Field]:
        return {keys: field for keys, _, field in self.walk()}

    def paths(self) -> list[str]:
        return [join_path(keys) for keys, _, _ in self.walk()]

    def widened(self, additions: Iterable[FieldAddition]) -> Schema:
        """Return a copy with the new fields appended after their existing siblings, in the given order."""
        new_fields = defaultdict(list)
        for keys, field_type, mode, _ in additions:
            new_fields[keys[:-1]].append(Field(keys[-1], field_type, mode))

        def add_fields(fields: tuple[Field, ...], parent: Keys) -> tuple[Field, ...]:
            return tuple(
                replace(field, fields=add_fields(field.fields, (*parent, field.name)))
                for field in (*fields, *new_fields[parent])
            )

        return Schema(add_fields(self.fields, ()))

    def changed(self, transform: Callable[[str, Field], Field | None]) -> Schema:
        """Return a copy with each field replaced by `transform(path, field)`, or dropped if that returns None."""

        def visit(fields: tuple[Field, ...], parent: Keys) -> tuple[Field, ...]:
            transformed = filter(
                None,
                (
                    transform(join_path((*parent, field.name)), field)
                    for field in fields
                ),
            )
            return tuple(
                replace(field, fields=visit(field.fields, (*parent, field.name)))
                for field in transformed
            )

        return Schema(visit(self.fields, ()))

    def missing_from(self, table: Schema) -> list[FieldAddition]:
        """Return the fields of this schema that `table` lacks. Raise SchemaError on a type or mode mismatch."""
        existing_fields = table.by_keys()
        additions = []
        for keys, _, field in self.walk():
            existing = existing_fields.get(keys)
            if existing is None:
                additions.append(FieldAddition(keys, field.type, field.mode))
            elif (existing.type, existing.mode) != (field.type, field.mode):
                raise SchemaError(
                    f"{join_path(keys)} is {existing.mode} {existing.type} in the table, not {field.mode} {field.type}"
                )
        return additions


def _parse_fields(items: object, parent: Keys) -> tuple[Field, ...]:
    location = join_path(parent) or "the top level"
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise SchemaError(f"{location} must hold a list of field definitions")
    fields = tuple(_parse_field(item, parent) for item in items)
    if len({field.name for field in fields}) < len(fields):
        raise SchemaError(f"{location} has two fields of one name")
    return fields


def _parse_field(item: dict, parent: Keys) -> Field:
    name = item.get("name")
    field_type = str(item.get("type"))
    mode = item.get("mode") or NULLABLE
    field_type = _TYPE_ALIASES.get(field_type, field_type)
    if not isinstance(name, str):
        raise SchemaError(
            f"a field in {join_path(parent) or 'the top level'} has no name"
        )
    keys = (*parent, name)
    if field_type not in (*SPARK_TYPES, RECORD):
        raise SchemaError(f"{join_path(keys)} has the unknown type {field_type!r}")
    if mode not in (NULLABLE, REQUIRED, REPEATED):
        raise SchemaError(f"{join_path(keys)} has the unknown mode {mode!r}")
    children = _parse_fields(item.get("fields", []), keys)
    if (field_type == RECORD) != bool(children):
        raise SchemaError(
            f"{join_path(keys)}: a RECORD needs fields, and no other type may have any"
        )
    return Field(name, field_type, mode, children, item.get("description"))


def _field_to_dict(field: Field) -> dict:
    item = {"name": field.name, "type": field.type, "mode": field.mode}
    if field.description is not None:
        item["description"] = field.description
    if field.type == RECORD:
        item["fields"] = [_field_to_dict(child) for child in field.fields]
    return item


def _to_struct(fields: tuple[Field, ...]) -> StructType:
    struct = StructType()
    for field in fields:
        element_type = (
            _to_struct(field.fields)
            if field.type == RECORD
            else SPARK_TYPES[field.type]
        )
        # Metadata holds what the Spark type cannot, including REQUIRED: Spark reads every Parquet column as nullable.
        metadata = {} if field.description is None else {"comment": field.description}
        metadata |= {"type": TIME} if field.type == TIME else {}
        metadata |= {"mode": REQUIRED} if field.mode == REQUIRED else {}
        struct.add(
            field.name,
            ArrayType(element_type) if field.mode == REPEATED else element_type,
            metadata=metadata,
        )
    return struct


def _field_from_spark(column: StructField) -> Field:
    is_repeated = isinstance(column.dataType, ArrayType)
    element_type = column.dataType.elementType if is_repeated else column.dataType
    mode = REPEATED if is_repeated else column.metadata.get("mode", NULLABLE)
    description = column.metadata.get("comment")
    if isinstance(element_type, StructType):
        return Field(
            column.name,
            RECORD,
            mode,
            Schema.from_spark(element_type).fields,
            description,
        )
    for name, spark_type in SPARK_TYPES.items():
        if element_type == spark_type:
            return Field(
                column.name,
                column.metadata.get("type", name),
                mode,
                description=description,
            )
    raise SchemaError(
        f"no field type for column {column.name} of type {element_type.simpleString()}"
    )
