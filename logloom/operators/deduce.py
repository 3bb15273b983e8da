"""Infer field types from records and determine which fields to add to each table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.frames import create_local_df
from logloom.functions.flatten import keys_to_path
from logloom.functions.times import infer_temporal_type
from logloom.operators.shapes import shape, explode_shape_fields
from logloom.operators.unnest import explode_field_values
from logloom.schema import (
    MIN_WINDOW,
    ARRAY,
    BOOLEAN,
    DATE,
    FLOAT,
    INTEGER,
    NULLABLE,
    PLACEHOLDER,
    RECORD,
    REPEATED,
    STRING,
    TIME,
    TIMESTAMP,
    FieldAddition,
    Keys,
    Schema,
)

CONFLICT = "CONFLICT"


def resolve_type(types: Column) -> Column:
    """Return the field type compatible with all of the distinct value types, or CONFLICT."""
    return (
        F.when(F.size(types) == 0, STRING)
        .when(F.array_contains(types, ARRAY), CONFLICT)
        .when(F.size(types) == 1, F.get(types, 0))
        .when(F.size(F.array_except(types, F.lit([INTEGER, FLOAT]))) == 0, FLOAT)
        .otherwise(CONFLICT)
    )


def resolve_mode(modes: Column) -> Column:
    """Return the single distinct mode, NULLABLE if there is none, or CONFLICT if there are several."""
    return (
        F.when(F.size(modes) > 1, CONFLICT)
        .when(F.array_contains(modes, REPEATED), REPEATED)
        .otherwise(NULLABLE)
    )


def declared_fields(spark: SparkSession, schemas: Mapping[str, Schema]) -> DataFrame:
    """Return the tables' existing fields, with the same columns as `field_candidates`."""
    rows = [
        (name, keys, MIN_WINDOW, field.type, field.mode)
        for name, schema in schemas.items()
        for keys, field in schema.by_keys().items()
    ]
    return create_local_df(
        spark,
        rows,
        "destination string, keys array<string>, window bigint, type string, mode string",
    )


def field_candidates(
    df: DataFrame,
    schemas: Mapping[str, Schema],
    column: str = "json",
    typed_times: bool = False,
) -> DataFrame:
    """Return the `keys` of new paths that have a consistent `type` and `mode`, per `destination` and `window`.

    `df` must have `destination`, the record text in `column` and, if it spans several windows, `window_start`.
    With `typed_times`, a path whose strings in the window are all dates, all times of day or all timestamps gets that
    type instead of STRING. This requires a second pass because shapes contain no values.
    """
    window = (
        F.unix_seconds("window_start")
        if "window_start" in df.columns
        else F.lit(MIN_WINDOW)
    )
    df = df.select("destination", window.alias("window"), column)
    declared_df = declared_fields(df.sparkSession, schemas)
    types = _collect_set_bitmask(
        F.col("type"), [STRING, BOOLEAN, INTEGER, FLOAT, RECORD, ARRAY]
    )
    modes = _collect_set_bitmask(F.col("mode"), [NULLABLE, REPEATED])
    fields_df = (
        explode_shape_fields(
            df.select("destination", "window", shape(column)).distinct()
        )
        .join(declared_df, ["destination", "keys"], "anti")
        .select("destination", "keys", "window", F.inline_outer("variants"))
        .groupBy("destination", "keys", "window")
        .agg(resolve_type(types).alias("type"), resolve_mode(modes).alias("mode"))
        .filter((F.col("type") != CONFLICT) & (F.col("mode") != CONFLICT))
    )
    if not typed_times:
        return fields_df
    group_keys = ["destination", "window", "path"]
    # Different keys can map to the same path only if it contains backticks.
    declared_paths_df = declared_df.select(
        "destination", keys_to_path("keys").alias("path")
    ).filter(~F.col("path").contains("`"))
    temporal_types_df = (
        explode_field_values(df, column)
        .dropna(subset="text")
        .join(declared_paths_df, ["destination", "path"], "anti")
        .withColumn("spelling", infer_temporal_type(F.col("text")))
        .groupBy(*group_keys)
        .agg(
            _collect_set_bitmask(
                F.col("spelling"), [STRING, DATE, TIME, TIMESTAMP]
            ).alias("spelt")
        )
    )
    inferred_type = F.when(F.size("spelt") == 1, F.col("spelt")[0]).otherwise(
        F.col("type")
    )
    fields_df = fields_df.withColumn("path", keys_to_path("keys")).join(
        temporal_types_df, group_keys, "left"
    )
    return fields_df.withColumn("type", inferred_type).drop("path", "spelt")


def plan_additions(
    candidates: DataFrame, schemas: Mapping[str, Schema]
) -> dict[str, list[FieldAddition]]:
    """Return the fields to add to each table when its windows are applied in time order.

    Existing fields never change. A path is added in the first window in which it is a candidate
    and its parent is a RECORD field. Instead of looping over windows, one aggregation finds every
    path's first window, and only paths seen before their parent was added are queried again.
    One row per new path is collected to the driver, since the load job must hold the table's schema anyway.
    """
    earliest_additions: dict[str, dict[Keys, FieldAddition]] = defaultdict(dict)
    pending_df = candidates
    while True:
        earliest_df = pending_df.groupBy("destination", "keys").agg(
            F.min(F.struct("window", "type", "mode")).alias("first")
        )
        for destination, keys, (window, field_type, mode) in earliest_df.collect():
            earliest_additions[destination][tuple(keys)] = FieldAddition(
                tuple(keys), field_type, mode, window
            )

        plans = {
            name: _attach_to_parents(schema, earliest_additions[name])
            for name, schema in schemas.items()
        }
        deferred_paths = [
            (name, *item)
            for name, (_, deferred) in plans.items()
            for item in deferred.items()
        ]
        if not deferred_paths:
            return {
                name: _with_placeholders(attached)
                for name, (attached, _) in plans.items()
            }

        for name, keys, _ in deferred_paths:
            del earliest_additions[name][keys]
        lower_bounds_df = create_local_df(
            candidates.sparkSession,
            deferred_paths,
            "destination string, keys array<string>, floor bigint",
        )
        pending_df = candidates.join(lower_bounds_df, ["destination", "keys"]).filter(
            F.col("window") >= F.col("floor")
        )


def _collect_set_bitmask(value: Column, choices: Sequence[str]) -> Column:
    """Compute `collect_set` using a bitmask, for a value that is null or one of a few choices.

    There is one group per window and path. Each buffers a single integer, whereas a set would make Spark sort all rows.
    """
    bitmask = F.bit_or(
        F.coalesce(
            *(
                F.when(value == choice, 1 << index)
                for index, choice in enumerate(choices)
            )
        )
    )
    decoded_values = (
        F.when(bitmask.bitwiseAND(1 << index) != 0, choice)
        for index, choice in enumerate(choices)
    )
    return F.array_compact(F.array(*decoded_values))


def _attach_to_parents(
    schema: Schema, candidates: Mapping[Keys, FieldAddition]
) -> tuple[list[FieldAddition], dict[Keys, int]]:
    """Return the candidates whose RECORD parent exists by their window, and the parent's window for those before it."""
    existing_fields = schema.by_keys()
    record_windows = {
        keys: MIN_WINDOW
        for keys, field in existing_fields.items()
        if field.type == RECORD
    }
    record_windows[()] = MIN_WINDOW
    attached, deferred = [], {}
    for keys in sorted(candidates):
        addition = candidates[keys]
        parent_window = record_windows.get(keys[:-1])
        if keys in existing_fields or parent_window is None:
            continue
        if addition.window < parent_window:
            deferred[keys] = parent_window
            continue
        attached.append(addition)
        if addition.type == RECORD:
            record_windows[keys] = addition.window
    return attached, deferred


def _with_placeholders(additions: list[FieldAddition]) -> list[FieldAddition]:
    """Add a placeholder to each RECORD with no children in its own window, and sort by window and path."""
    non_empty_parents = {
        (addition.keys[:-1], addition.window) for addition in additions
    }
    placeholders: dict[Keys, FieldAddition] = {}
    accepted_additions = []
    for addition in additions:
        keys = addition.keys
        if any(keys[:depth] in placeholders for depth in range(1, len(keys) + 1)):
            continue
        accepted_additions.append(addition)
        if addition.type == RECORD and (keys, addition.window) not in non_empty_parents:
            placeholders[(*keys, PLACEHOLDER)] = FieldAddition(
                (*keys, PLACEHOLDER), STRING, NULLABLE, addition.window
            )
    return sorted(
        [*accepted_additions, *placeholders.values()],
        key=lambda addition: (addition.window, addition.keys),
    )
