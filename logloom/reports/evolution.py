"""Preview the schema evolution that failed rows would cause, without loading any data.

A load plans new fields in memory, where it needs the schema anyway. The preview applies the same rules with
DataFrames, so it can also reveal producers that use data values as keys before those fields are added to a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.folders import Folder, encode_folder_name
from logloom.frames import materialize, union_all
from logloom.functions.flatten import keys_to_path
from logloom.operators.deduce import declared_fields, field_candidates
from logloom.schema import NULLABLE, PLACEHOLDER, RECORD, STRING, FieldAddition, Schema

_PATH_KEYS = ["destination", "keys"]


def added_fields(failed_rows: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Return the `destination`, `keys`, `window`, `type` and `mode` of each field that the failed rows add.

    Rows are applied as a single batch, or window by window if they have a `window_start`. A destination without
    a schema starts from an empty one.
    """
    existing_fields = declared_fields(failed_rows.sparkSession, schemas)
    candidates = materialize(field_candidates(failed_rows, schemas, "payload"))
    while True:
        earliest_candidates = materialize(
            _first_candidates(candidates, existing_fields)
        )
        # If a path appears before its parent is added, defer it to its next candidate window.
        deferred_paths = earliest_candidates.filter("window < floor").select(
            *_PATH_KEYS, "floor"
        )
        if deferred_paths.isEmpty():
            return _with_placeholders(
                earliest_candidates.filter("attached").drop("attached", "floor")
            )
        valid_candidates = candidates.join(deferred_paths, _PATH_KEYS, "left").filter(
            "floor IS NULL OR window >= floor"
        )
        candidates = materialize(valid_candidates.drop("floor"))


def write_schema_files(
    new_fields: DataFrame,
    schemas: Mapping[str, Schema],
    tables: Iterable[str],
    folder: Folder,
) -> None:
    """Write each table's widened schema to `<table>.json` in a new folder, keeping one schema in memory at a time."""

    def write_schema(name: str, additions: Iterable[FieldAddition]) -> None:
        (folder / f"{encode_folder_name(name)}.json").write_text(
            schemas.get(name, Schema()).widened(additions).to_json()
        )

    unchanged_tables = set(tables)
    fields_by_table = new_fields.repartition("destination").sortWithinPartitions(
        "destination", "window", "keys"
    )
    for name, fields in groupby(
        fields_by_table.toLocalIterator(), lambda field: field.destination
    ):
        write_schema(
            name,
            (
                FieldAddition(tuple(field["keys"]), field.type, field.mode)
                for field in fields
            ),
        )
        unchanged_tables.discard(name)
    for name in unchanged_tables:
        write_schema(name, ())


def merged_fields(new_fields: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Return every field of the widened schemas, with an `added` flag marking the new ones."""
    existing_fields = declared_fields(new_fields.sparkSession, schemas)
    fields = existing_fields.withColumn("added", F.lit(False)).unionByName(
        new_fields.withColumn("added", F.lit(True))
    )
    table_name = F.col("destination").alias("table_name")
    return fields.select(
        table_name, keys_to_path("keys").alias("path"), "type", "mode", "added"
    )


def field_history(new_fields: DataFrame) -> DataFrame:
    """Return each new field's window and schema `version`, which increments per table with each window that adds fields."""
    version = F.row_number().over(Window.partitionBy("destination").orderBy("window"))
    versions = (
        new_fields.select("destination", "window")
        .distinct()
        .withColumn("version", version)
    )
    window_start = F.timestamp_seconds("window").alias("window_start")
    return new_fields.join(versions, ["destination", "window"]).select(
        "destination",
        keys_to_path("keys").alias("path"),
        "type",
        "mode",
        window_start,
        "version",
    )


def _first_candidates(candidates: DataFrame, existing_fields: DataFrame) -> DataFrame:
    """Return the earliest candidate for each path.

    `attached` is true if all its ancestors are RECORDs, and `floor` is the first window in which they all exist.
    """
    earliest = candidates.groupBy(*_PATH_KEYS).agg(
        F.min(F.struct("window", "type", "mode")).alias("first")
    )
    earliest = earliest.select(*_PATH_KEYS, "first.*")
    record_fields = (
        earliest.unionByName(existing_fields)
        .filter(F.col("type") == RECORD)
        .select(*_PATH_KEYS, "window")
    )
    ancestors = F.transform("keys", lambda _, length: F.slice("keys", 1, length))
    return (
        earliest.withColumn("ancestor", F.explode(ancestors))
        .join(
            record_fields.toDF("destination", "ancestor", "since"),
            ["destination", "ancestor"],
            "left",
        )
        .groupBy(*earliest.columns)
        .agg(
            (F.count("since") == F.size("keys") - 1).alias("attached"),
            F.max("since").alias("floor"),
        )
    )


def _with_placeholders(new_fields: DataFrame) -> DataFrame:
    """Add a placeholder to each RECORD that has no children in the window in which it is added.

    A later field at the same path as a placeholder is dropped, along with its descendants.
    """
    parents = new_fields.withColumn("keys", F.slice("keys", 1, F.size("keys") - 1))
    empty_records = new_fields.filter(F.col("type") == RECORD).join(
        parents, [*_PATH_KEYS, "window"], "anti"
    )
    placeholders = empty_records.withColumns(
        {
            "keys": F.array_append("keys", PLACEHOLDER),
            "type": F.lit(STRING),
            "mode": F.lit(NULLABLE),
        }
    )
    fields = union_all([new_fields, placeholders])
    matching_prefixes = F.transform(
        "keys",
        lambda key, index: F.when(key == PLACEHOLDER, F.slice("keys", 1, index + 1)),
    )
    placeholder_paths = placeholders.select(*_PATH_KEYS, "window").toDF(
        "destination", "prefix", "since"
    )
    return (
        fields.withColumn("prefix", F.explode_outer(F.array_compact(matching_prefixes)))
        .join(placeholder_paths, ["destination", "prefix"], "left")
        .groupBy(*fields.columns)
        .agg(F.bool_or(F.col("since") < F.col("window")).alias("shut_out"))
        .filter("shut_out IS NOT TRUE")
        .drop("shut_out")
    )
