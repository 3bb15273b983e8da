"""Schema drift reports: violations of the declared schemas and the producers that cause them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.frames import create_local_df, materialize
from logloom.functions.audit import SERVICE_PATH
from logloom.functions.conformance import (
    find_violations,
    find_violations_by_destination,
)
from logloom.functions.records import string_field
from logloom.functions.times import utc_day
from logloom.operators.deduce import CONFLICT, resolve_mode, resolve_type
from logloom.operators.parse import parse_valid_records
from logloom.operators.shapes import shape, explode_shape_fields
from logloom.operators.validate import with_violations
from logloom.schema import BOOLEAN, FLOAT, INTEGER, STRING, Schema, join_path


def violations(messages: DataFrame, declared_schema: Schema) -> DataFrame:
    """Return the path and reason of each message's schema violations, deduplicated across redeliveries."""
    return (
        parse_valid_records(messages)
        .select("message_id", F.inline(find_violations(declared_schema)))
        .distinct()
    )


def drift_by_service(messages: DataFrame, declared_schema: Schema) -> DataFrame:
    """Count rejected rows and invalid paths per day, service and producer version, with the most frequent path."""
    group_cols = ["day", "service", "schema_version"]
    path, n = F.col("path"), F.col("n")

    shapes = parse_valid_records(messages, paths=[SERVICE_PATH]).select(
        utc_day("publish_time").alias("day"),
        string_field("record", SERVICE_PATH).alias("service"),
        F.col("attributes")["schema_version"].alias("schema_version"),
        shape(),
    )
    shapes = shapes.groupBy(*group_cols, "shape").agg(F.count("*").alias("n"))

    # Append a null path to every row to compute totals and per-path counts in a single pass.
    path_counts = (
        with_violations(parse_valid_records(shapes, "shape"), declared_schema)
        .withColumn("n_failed", F.when(F.size("offences") > 0, n).otherwise(0))
        .withColumn("path", F.explode(F.array_append("offences.path", None)))
        .groupBy(*group_cols, "path")
        .agg(F.sum(n).alias("n"), F.sum("n_failed").alias("n_failed"))
    )
    return path_counts.groupBy(*group_cols).agg(
        F.max(F.when(path.isNull(), n)).alias("n_rows"),
        F.max(F.when(path.isNull(), F.col("n_failed"))).alias("n_failed"),
        F.count("path").alias("n_paths"),
        F.min(F.when(path.isNotNull(), F.struct(-n, path))).path.alias("top_path"),
    )


def failure_examples(
    failed_rows: DataFrame, schemas: Mapping[str, Schema], max_examples: int = 3
) -> DataFrame:
    """Return the earliest failed rows and the total failure count for each destination, path and reason.

    Spark applies the per-group limit before the shuffle. Payloads are joined back afterwards,
    for the selected rows only.
    """
    group_cols = ["destination", "path", "reason"]
    row_violations = materialize(
        parse_valid_records(failed_rows, "payload").select(
            "destination",
            "failure_id",
            "failed_at",
            F.inline(find_violations_by_destination(schemas)),
        )
    )
    rank_window = Window.partitionBy(*group_cols).orderBy("failed_at", "failure_id")
    example_rows = materialize(
        row_violations.withColumn("example", F.row_number().over(rank_window))
        .filter(F.col("example") <= max_examples)
        .join(
            row_violations.groupBy(*group_cols).agg(F.count("*").alias("n_rows")),
            group_cols,
        )
    )
    return example_rows.join(
        failed_rows.select("failure_id", "payload"), "failure_id"
    ).select(*group_cols, "example", "failure_id", "n_rows", "payload")


def find_type_conflicts(
    failed_rows: DataFrame, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return the row count for each type and mode observed at a conflicting path.

    An existing field has a conflict if it rejects a value; a new path has one if its types or modes are incompatible.
    """
    variants = (
        explode_shape_fields(
            failed_rows.groupBy("destination", shape("payload")).count()
        )
        .select("destination", "path", "count", F.inline("variants"))
        .groupBy("destination", "path", "type", "mode")
        .agg(F.sum("count").alias("n_rows"))
    )
    schema_fields = create_local_df(
        failed_rows.sparkSession,
        [
            (table_name, join_path(keys), field.type, field.mode)
            for table_name, schema in schemas.items()
            for keys, _, field in schema.walk()
        ],
        "destination string, path string, field_type string, field_mode string",
    )

    observed_type = F.col("type")
    field_type = F.col("field_type")
    is_compatible = (F.col("mode") == F.col("field_mode")) & (
        observed_type.isNull()
        | (observed_type == field_type)
        | ((field_type == FLOAT) & (observed_type == INTEGER))
        | ((field_type == STRING) & observed_type.isin(BOOLEAN, INTEGER, FLOAT))
    )
    path_window = Window.partitionBy("destination", "path")
    has_conflict = (
        resolve_type(F.collect_set("type").over(path_window)) == CONFLICT
    ) | (resolve_mode(F.collect_set("mode").over(path_window)) == CONFLICT)
    return (
        variants.join(schema_fields, ["destination", "path"], "left")
        .withColumn(
            "disputed",
            F.when(field_type.isNull(), has_conflict).otherwise(
                F.bool_or(~is_compatible).over(path_window)
            ),
        )
        .filter("disputed")
        .select(
            "destination",
            "path",
            F.coalesce("type", F.lit("NONE")).alias("seen_type"),
            F.col("mode").alias("seen_mode"),
            "field_type",
            "field_mode",
            "n_rows",
        )
    )
