"""SQL expression builders that cast strings or JSON values to a field's type, yielding null for invalid values.

These return SQL strings because they are used in large generated expressions, where each Column would cost a JVM call.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.times import DATE_PATTERN, INSTANT_PATTERN, TIME_PATTERN
from logloom.schema import (
    BOOLEAN,
    BYTES,
    DATE,
    FLOAT,
    INTEGER,
    NUMERIC,
    SPARK_TYPES,
    STRING,
    TIME,
    TIMESTAMP,
)

_BASE64 = r"[A-Za-z0-9+/]"
BYTES_PATTERN = rf"(?:{_BASE64}{{4}})*+(?:{_BASE64}{{3}}=|{_BASE64}{{2}}==)?"

_NUMBER = r"-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?"
_PATTERNS = {
    BOOLEAN: "true|false",
    INTEGER: r"-?\d+",
    FLOAT: f"{_NUMBER}|-?Infinity",
    NUMERIC: _NUMBER,
    BYTES: BYTES_PATTERN,
    DATE: DATE_PATTERN,
    TIME: TIME_PATTERN,
    TIMESTAMP: INSTANT_PATTERN,
}


def sql_string_literal(value: str) -> str:
    """Return an escaped SQL string literal. Field names come from the data, and Spark would expand `${...}` in them."""
    return (
        "'"
        + re.sub(r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", value)
        + "'"
    )


def expr_with_bindings(expression: str, **given: Column) -> Column:
    """Build a Column from SQL that references bound columns as `given.<name>`. Each binding is evaluated once."""
    bindings = F.struct(*(column.alias(name) for name, column in given.items()))
    return F.call_function(
        "transform", F.array(bindings), F.expr(f"given -> {expression}")
    )[0]


def cast_text_sql(field_type: str, text: str) -> str:
    """Return SQL that casts a string to `field_type` without trimming whitespace or rounding NUMERIC values."""
    if field_type == STRING:
        return text
    is_valid = f"{text} RLIKE " + sql_string_literal(
        rf"\A(?:{_PATTERNS[field_type]})\z"
    )
    if field_type == NUMERIC:
        int_part, fraction, exponent = (
            f"regexp_extract({text}, {sql_string_literal(_NUMBER)}, {group})"
            for group in (1, 2, 3)
        )
        n_digits = f"length(rtrim('0', {int_part} || {fraction}))"
        scale = f"{n_digits} - length({int_part}) - coalesce(try_cast({exponent} AS double), 0)"
        is_valid += f" AND ({n_digits} = 0 OR {scale} <= {SPARK_TYPES[NUMERIC].scale})"
    if field_type == BYTES:
        return f"IF({is_valid}, unbase64({text}), NULL)"
    return f"IF({is_valid}, try_cast({text} AS {SPARK_TYPES[field_type].simpleString()}), NULL)"


def cast_variant_sql(field_type: str, value: str, number_marker: str) -> str:
    """Return SQL that casts a VARIANT to a scalar type. Strings prefixed with `number_marker` are number literals."""
    variant_type = f"IF({is_object_sql(value)} OR {elements(value)} IS NOT NULL, NULL, schema_of_variant({value}))"
    text = f"CAST({value} AS string)"
    number_literal = f"IF(startswith({text}, {number_marker}), substr({text}, length({number_marker}) + 1), NULL)"
    if field_type == STRING:
        return f"IF({variant_type} IS NULL, NULL, coalesce({number_literal}, {text}))"
    if field_type in (INTEGER, FLOAT, NUMERIC):
        type_pattern = "^(BIGINT|DECIMAL|DOUBLE)" if field_type == FLOAT else "^BIGINT"
        cast_input = (
            f"IF({variant_type} RLIKE '{type_pattern}', {text}, {number_literal})"
        )
    else:
        cast_input = f"IF({variant_type} = '{BOOLEAN if field_type == BOOLEAN else STRING}', {text}, NULL)"
    return f"transform(array({cast_input}), spelling -> {cast_text_sql(field_type, 'spelling')})[0]"


def is_object_sql(value: str) -> str:
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def object_members_sql(value: str) -> str:
    return f"try_cast({value} AS map<string,variant>)"


def elements(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def child_path_sql(parent: str, key: str) -> str:
    """Return SQL that appends `key` to the dotted path `parent`, which is null at the root."""
    return f"concat_ws('.', {parent}, IF(contains({key}, '.'), concat('`', {key}, '`'), {key}))"
