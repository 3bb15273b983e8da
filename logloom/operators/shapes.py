"""Analyze record structure once per shape instead of once per record.

A shape is a record's text with its values blanked out. Logs come from a limited number of
producers, so millions of records share a shape and are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.flatten import extract_json_fields
from logloom.functions.json_text import (
    normalize_to_shape,
    decode_utf8,
    encode_for_variant,
)
from logloom.functions.labels import (
    LABELS_TYPE,
    sort_labels_by_key,
    label_map,
    merge_labels,
    relabelled,
)
from logloom.functions.records import once
from logloom.operators.parse import parse_valid_records


def shape(column: str = "data") -> Column:
    """Return the `shape` of a binary or string column, for use as a grouping key."""
    return normalize_to_shape(decode_utf8(column)).alias("shape")


def shape_and_label_keys() -> Column:
    """Build a grouping key from a matched message's shape and project label keys, which determine its enriched shape."""
    label_keys = F.to_json(
        F.transform_values(
            sort_labels_by_key("project_labels"), lambda _, value: F.lit("")
        )
    )
    return F.concat_ws("\n", label_keys, normalize_to_shape(F.col("json"))).alias(
        "shape"
    )


def enriched_shapes(grouped_df: DataFrame, constants: Mapping[str, str]) -> DataFrame:
    """Convert each `shape_and_label_keys` value to its enriched shape, without rewriting the records themselves."""
    parts = F.split("shape", "\n", 2)
    labels = merge_labels(F.from_json(parts[0], LABELS_TYPE), label_map(constants))
    split_df = grouped_df.withColumn("_labels", once(labels)).withColumn(
        "shape", once(parts[1])
    )
    return split_df.withColumn("shape", _relabelled_shape()).drop("_labels")


def count_messages_by_shape(
    messages: DataFrame, shape_expr: Column | None = None
) -> DataFrame:
    """Count the distinct message ids per `shape` as `n_messages`.

    Ids are shuffled with a digest of their shape; the full shape is shuffled only once per task.
    """
    message_id = F.col("message_id")
    null_value = F.lit(None)
    id_and_shape_rows = F.array(
        F.struct(message_id, null_value.alias("shape")),
        F.struct(null_value.alias("message_id"), "shape"),
    )
    return (
        messages.select(message_id, shape() if shape_expr is None else shape_expr)
        .withColumn("digest", F.unhex(F.sha1("shape")))
        .select("digest", F.inline(id_and_shape_rows))
        .distinct()
        .groupBy("digest", "shape")
        .agg(F.count(message_id).alias("n_messages"))
        .groupBy("digest")
        .agg(F.max("shape").alias("shape"), F.sum("n_messages").alias("n_messages"))
        .drop("digest")
    )


def explode_shape_fields(shapes: DataFrame) -> DataFrame:
    """Explode each parseable `shape` to one row per path, with its other columns and those of `extract_json_fields`."""
    passthrough_columns = shapes.drop("shape").columns
    valid_df = parse_valid_records(shapes, "shape", paths=()).withColumn(
        "json", _json_within_limits()
    )
    return valid_df.select(*passthrough_columns, F.inline(extract_json_fields("json")))


@cache
def _relabelled_shape() -> Column:
    return once(relabelled(F.col("shape"), F.col("_labels")))


@cache
def _json_within_limits() -> Column:
    return once(encode_for_variant(F.col("json"), F.lit("")))
