"""Maintenance and analysis queries for stored logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.frames import union_all
from logloom.functions.entries import count_nested_values, get_entry_field
from logloom.functions.labels import format_labels, or_no_labels
from logloom.plans import stored
from logloom.plans.migrate import migrate_table, read_unmigrated_rows
from logloom.plans.transfer import export_json, import_json
from logloom.queries.dataset import Dataset
from logloom.reports import access, delivery, fields
from logloom.schema import REQUIRED, TIMESTAMP, Field


def enrich_stored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the stored table with project and constant labels added, and return its rows."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.labelled_logs
    table.replace(stored.label_stored(dataset.stored, dataset.projects))
    return table.read().select(
        "row_id",
        "matched",
        format_labels(or_no_labels("entry.resource.labels")).alias("labels"),
        F.col("entry.insertId").alias("insert_id"),
        F.col("entry.resource.type").alias("resource_type"),
        F.col("entry.protoPayload.methodName").alias("method_name"),
    )


def relabel_changed_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored rows of listed projects, apply the label updates, and return the corrections."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.labelled_logs
    table.replace(
        stored.label_stored(dataset.stored, dataset.projects).filter("matched")
    )
    corrections = stored.relabel(table, dataset.updates)
    return corrections.withColumns(
        {name: format_labels(name) for name in ("old_labels", "new_labels")}
    )


def merge_messages_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a replayed subscription into the stored table, inserting only missing entries, and return the table."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.log_table()
    table.create(dataset.declared)
    stored.import_stored(dataset.stored, table)
    stored.merge_messages(dataset.messages, dataset.warehouse, table)
    return table.read().select(
        "origin",
        "source_id",
        F.col("entry.insertId").alias("insert_id"),
        F.col("entry.timestamp").alias("log_timestamp"),
        "entry.severity",
    )


def compact_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored table, rewrite it partitioned by day, and return the remaining rows."""
    dataset = Dataset(spark, data_dir)
    compacted = stored.compact(dataset.stored, dataset.warehouse).read()
    return compacted.select(
        "row_id",
        "day",
        F.col("entry.insertId").alias("insert_id"),
        "entry.severity",
        "n_copies",
    )


def export_and_reload_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table as JSON Lines, reload it into a new table, and summarise each reloaded row."""
    dataset = Dataset(spark, data_dir)
    export_path = (dataset.warehouse.folder / "export").path
    reloaded_table = dataset.warehouse.log_table("enriched_logs.reloaded")
    export_json(dataset.stored, dataset.declared, export_path)
    import_json(export_path, reloaded_table)
    entry = F.col("entry")
    schema_fields = reloaded_table.schema().fields
    return reloaded_table.read().select(
        F.col("source_id").alias("row_id"),
        entry.insertId.alias("insert_id"),
        entry.timestamp.alias("log_timestamp"),
        entry.protoPayload.requestMetadata.callerSuppliedUserAgent.alias("user_agent"),
        F.array_size(entry.protoPayload.authorizationInfo)
        .cast("bigint")
        .alias("n_checks"),
        count_nested_values(entry, schema_fields, records=False).alias("n_values"),
        count_nested_values(entry, schema_fields, records=True).alias("n_records"),
    )


def migrate_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored table to a schema with TIMESTAMP time fields, required key fields and one field dropped.

    Return one row per stored row with its migration status and, if migrated, its timestamps and new entry size.
    """
    timestamp_paths = {
        "log_time": "timestamp",
        "receive_time": "receiveTimestamp",
        "request_time": "protoPayload.requestMetadata.requestAttributes.time",
    }

    def migrate_field(path: str, field: Field) -> Field | None:
        if path == "protoPayload.authorizationInfo.resourceAttributes":
            return None
        field = (
            replace(field, type=TIMESTAMP)
            if path in timestamp_paths.values()
            else field
        )
        return (
            replace(field, mode=REQUIRED)
            if path in ("insertId", "timestamp")
            else field
        )

    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.log_table()
    target_schema = dataset.declared.changed(migrate_field)
    if table.schema() != target_schema:
        table.create(dataset.declared)
        stored.import_stored(dataset.stored, table)
        migrate_table(table, target_schema)
    migrated = table.read().select(
        F.col("source_id").alias("row_id"),
        F.lit("migrated").alias("status"),
        get_entry_field(target_schema, "insertId").alias("insert_id"),
        *(
            get_entry_field(target_schema, path, TIMESTAMP).alias(name)
            for name, path in timestamp_paths.items()
        ),
        count_nested_values(F.col("entry"), target_schema.fields, records=False).alias(
            "n_values"
        ),
        count_nested_values(F.col("entry"), target_schema.fields, records=True).alias(
            "n_records"
        ),
    )
    rejected = read_unmigrated_rows(table).select(
        F.col("source_id").alias("row_id"),
        F.col("reason").alias("status"),
        F.from_json("json", "insertId string").insertId.alias("insert_id"),
    )
    return union_all([migrated, rejected])


def reconcile_messages_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the subscription with the stored table, counting matched, unmatched and duplicate entries per day."""
    dataset = Dataset(spark, data_dir)
    return delivery.reconcile(dataset.messages, dataset.stored)


def declared_field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each declared field in the stored table."""
    return fields.fill_rates(Dataset(spark, data_dir).stored)


def denied_permissions_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permissions denied in each team's projects, with the number of callers affected."""
    dataset = Dataset(spark, data_dir)
    return access.denied_permissions(dataset.stored, dataset.listings)


def top_callers_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten principals by stored entry count across each team's projects."""
    dataset = Dataset(spark, data_dir)
    return access.top_callers(dataset.stored, dataset.listings)
