"""Validate records against a table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.conformance import (
    MISSING_REQUIRED,
    TYPE_CONFLICT,
    UNKNOWN_FIELD,
    conforms_without_conversion,
    find_violations,
)
from logloom.functions.records import once
from logloom.operators.parse import with_record
from logloom.schema import Schema


def with_violations(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    """Add the schema violations as the array `offences`: empty for valid records, null for malformed rows."""
    return parsed_df.withColumn("offences", once(find_violations(schema)))


def validate_records(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    """Mark each invalid record with the `reason` and `path` of its first violation in path order.

    Rows that already have a `reason` keep it. Works on batches and streams, without a shuffle.
    """
    return mark_first_violation(parsed_df, find_violations(schema))


def validate_rewritten_records(rewritten_df: DataFrame, schema: Schema) -> DataFrame:
    """Apply `validate_records` to rows with a valid `json` but no `record`.

    Most rows conform without conversion, so they skip parsing and get a null `record`.
    """
    # In a separate column, the long regex is compiled into the task; a generator would decode it for every row.
    prechecked_df = rewritten_df.withColumn(
        "_plain", conforms_without_conversion(schema)
    )
    return validate_records(with_record(prechecked_df, unless="_plain"), schema).drop(
        "_plain"
    )


def mark_first_violation(parsed_df: DataFrame, violations: Column) -> DataFrame:
    return (
        parsed_df.withColumn(
            "_offence", once(F.when(F.col("reason").isNull(), F.array_min(violations)))
        )
        .withColumns(
            {
                "reason": F.coalesce("reason", "_offence.reason"),
                "path": F.col("_offence.path"),
            }
        )
        .drop("_offence")
    )


def has_schema_violation() -> Column:
    """Return true for rows rejected by `validate_records`, and false for all others."""
    return F.coalesce(
        F.col("reason").isin(UNKNOWN_FIELD, TYPE_CONFLICT, MISSING_REQUIRED),
        F.lit(False),
    )
