"""Profile the fields observed in records, regardless of the declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.entries import is_populated
from logloom.functions.flatten import keys_to_path
from logloom.functions.labels import CONSTANT_LABELS
from logloom.functions.times import is_time_of_day, parse_date, parse_instant
from logloom.operators.deduce import resolve_mode, resolve_type
from logloom.operators.enrich import matched_records
from logloom.operators.shapes import (
    enriched_shapes,
    count_messages_by_shape,
    shape,
    shape_and_label_keys,
    explode_shape_fields,
)
from logloom.operators.unnest import explode_field_values
from logloom.schema import (
    DATE,
    NULLABLE,
    PLACEHOLDER,
    RECORD,
    STRING,
    TIME,
    TIMESTAMP,
    Schema,
    join_path,
)

# An HLL sketch with 2^12 registers has a standard error of 1.6%.
SKETCH_BITS = 12


def infer_schema(messages: DataFrame) -> DataFrame:
    """Infer each path's type and mode, or CONFLICT. A record that is always empty gets a placeholder child."""
    variants = (
        explode_shape_fields(messages.select(shape()).distinct())
        .select("keys", F.inline_outer("variants"))
        .distinct()
    )

    # Each variant also emits a row marking its parent as non-empty, which avoids a self-join and a second pass.
    keys = F.col("keys")
    null_string = F.lit(None).cast("string")
    variant = F.struct(keys, "type", "mode", F.lit(False).alias("is_child"))
    parent_marker = variant.withField(
        "keys", F.slice(keys, 1, F.size(keys) - 1)
    ).withField("is_child", F.lit(True))
    parent_marker = parent_marker.withField("type", null_string).withField(
        "mode", null_string
    )
    fields = (
        variants.select(F.inline(F.array(variant, parent_marker)))
        .filter(F.size(keys) > 0)
        .groupBy(keys_to_path(keys).alias("path"))
        .agg(
            resolve_type(F.collect_set("type")).alias("type"),
            resolve_mode(F.collect_set("mode")).alias("mode"),
            F.bool_or("is_child").alias("has_child"),
        )
    )
    placeholder_path = F.concat("path", F.lit(f".{PLACEHOLDER}"))
    placeholder = F.struct(
        placeholder_path.alias("path"),
        F.lit(STRING).alias("type"),
        F.lit(NULLABLE).alias("mode"),
    )
    is_empty_record = (F.col("type") == RECORD) & ~F.col("has_child")
    field = F.struct("path", "type", "mode")
    return fields.select(
        F.inline(
            F.when(is_empty_record, F.array(field, placeholder)).otherwise(
                F.array(field)
            )
        )
    )


def temporal_fields(messages: DataFrame, declared_schema: Schema) -> DataFrame:
    """Count the dates, times of day and timestamps in each undeclared string field, and infer its type."""
    text, n_values = F.col("text"), F.col("n_values")
    return (
        explode_field_values(messages)
        .filter(~F.col("path").isin(declared_schema.paths()))
        .groupBy("path")
        .agg(
            F.count("*").alias("n_values"),
            F.count(parse_date(text)).alias("n_date"),
            F.count_if(is_time_of_day(text)).alias("n_time"),
            F.count(parse_instant(text)).alias("n_timestamp"),
            F.bool_and(text.isNotNull()).alias("only_strings"),
        )
        .filter("only_strings")
        .drop("only_strings")
        .withColumn(
            "type",
            F.when(F.col("n_date") == n_values, DATE)
            .when(F.col("n_time") == n_values, TIME)
            .when(F.col("n_timestamp") == n_values, TIMESTAMP)
            .otherwise(STRING),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each path over deduplicated messages: occurrence, null and array counts, types and max string length."""
    n_messages = F.col("n_messages")
    count_cols = [
        F.sum(n_messages * F.col(name)).alias(name)
        for name in ("n_occurrences", "n_null", "n_arrays")
    ]
    max_lengths = (
        explode_field_values(messages)
        .groupBy("path")
        .agg(F.max(F.length("text")).cast("bigint").alias("max_length"))
    )
    return (
        explode_shape_fields(count_messages_by_shape(messages))
        .groupBy("path")
        .agg(
            F.sum(n_messages).alias("n_messages"),
            *count_cols,
            _type_list().alias("types"),
        )
        .join(max_lengths, "path", "left")
    )


def sampled_paths(messages: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Return paths with their estimated frequency and types, parsing only one in `sampling_factor` messages.

    Sampling uses a hash of the message ID, so it is deterministic and all deliveries of a message
    are included or excluded together.
    """
    sampled_messages = messages.filter(
        F.pmod(F.xxhash64("message_id"), F.lit(sampling_factor)) == 0
    )
    return (
        explode_shape_fields(count_messages_by_shape(sampled_messages))
        .groupBy("path")
        .agg(
            (F.sum("n_messages") * sampling_factor).alias("est_messages"),
            _type_list().alias("types"),
        )
    )


def text_cardinality(messages: DataFrame) -> DataFrame:
    """Count the string values at each path and estimate their cardinality with an HLL sketch."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg(text_hash, SKETCH_BITS))
    return (
        explode_field_values(messages)
        .groupBy("path")
        .agg(
            F.count("text").alias("n_values"),
            F.least(approx_distinct, F.count("text")).alias("est_distinct"),
        )
        .filter("n_values > 0")
    )


def column_name_problems(
    messages: DataFrame,
    projects: DataFrame,
    constant_labels: Mapping[str, str] = CONSTANT_LABELS,
) -> DataFrame:
    """Find keys in enriched records that contain unsafe characters or collide with a sibling after sanitization."""
    key = F.element_at("keys", -1)
    sanitized_key = F.regexp_replace(key, "[^A-Za-z0-9_]", "_")
    collision_window = Window.partitionBy(
        F.slice("keys", 1, F.size("keys") - 1), F.lower(sanitized_key)
    )
    shapes = count_messages_by_shape(
        matched_records(messages, projects), shape_and_label_keys()
    )
    return (
        explode_shape_fields(enriched_shapes(shapes, constant_labels))
        .groupBy("keys", "path")
        .agg(F.sum("n_messages").alias("n_messages"))
        .select(
            "path",
            F.lower(sanitized_key).alias("safe_name"),
            (sanitized_key != key).alias("bad_characters"),
            (F.count("*").over(collision_window) - 1).alias("n_clashes"),
            "n_messages",
        )
        .filter(F.col("bad_characters") | (F.col("n_clashes") > 0))
    )


def fill_rates(stored_logs: DataFrame) -> DataFrame:
    """Compute the populated row count and fill rate of every `entry` field in a single scan."""
    schema = Schema.from_spark(stored_logs.schema["entry"].dataType)
    fill_counts = [
        F.struct(
            F.lit(join_path(keys)).alias("path"),
            F.count_if(is_populated(F.col("entry"), schema.fields, keys)).alias(
                "n_filled"
            ),
        )
        for keys in schema.by_keys()
    ]
    return (
        stored_logs.agg(
            F.array(*fill_counts).alias("fields"), F.count("*").alias("n_rows")
        )
        .select("n_rows", F.inline("fields"))
        .select(
            "path", "n_filled", F.try_divide("n_filled", "n_rows").alias("fill_rate")
        )
    )


def _type_list() -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("variants.type")))), ","
    )
