"""Schema queries: inference, field profiling, drift detection and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.frames import materialize
from logloom.operators.windows import with_window
from logloom.queries.dataset import Dataset
from logloom.reports import drift, evolution, fields
from logloom.reports.fix_plan import build_fix_plan
from logloom.sinks.tables import Batch
from logloom.sources.schemas import get_destination_tables


def deduce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of all messages without using a declared schema."""
    return fields.infer_schema(Dataset(spark, data_dir).messages)


def deduce_temporal_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which undeclared string fields contain only dates, times of day or timestamps."""
    dataset = Dataset(spark, data_dir)
    return fields.temporal_fields(dataset.messages, dataset.declared)


def sampled_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields and their estimated frequency from a 10% sample of the messages."""
    return fields.sampled_paths(Dataset(spark, data_dir).messages)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each message field: frequency, null count, types and maximum string length."""
    return fields.profile_fields(Dataset(spark, data_dir).messages)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string field, to help distinguish labels from identifiers."""
    return fields.text_cardinality(Dataset(spark, data_dir).messages)


def column_name_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in enriched records that are unsafe as column names or would collide after sanitization."""
    dataset = Dataset(spark, data_dir)
    return fields.column_name_problems(dataset.messages, dataset.projects)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each message that violate the declared schema, with the reason."""
    dataset = Dataset(spark, data_dir)
    return drift.violations(dataset.messages, dataset.declared)


def schema_drift_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise schema validation failures by day, service and producer version."""
    dataset = Dataset(spark, data_dir)
    return drift.drift_by_service(dataset.messages, dataset.declared)


def schema_fix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fields to add to the schema file so that the most messages are recovered first."""
    dataset = Dataset(spark, data_dir)
    return build_fix_plan(dataset.messages, dataset.declared)


def failed_row_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three earliest failed rows for each destination, path and failure reason."""
    dataset = Dataset(spark, data_dir)
    return drift.failure_examples(dataset.failed_rows, dataset.schemas)


def schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of fields where failed rows conflict with their table schema or each other."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.table("schema_conflicts")
    table.append(
        drift.find_type_conflicts(dataset.failed_rows, dataset.schemas),
        Batch("conflicts"),
    )
    return table.read()


def merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen each table's schema using all its failed rows as one batch, write it, and return the merged fields."""
    dataset = Dataset(spark, data_dir)
    new_fields = materialize(
        evolution.added_fields(dataset.failed_rows, dataset.schemas)
    )
    table_names = {*dataset.schemas, *get_destination_tables(dataset.failed_rows)}
    evolution.write_schema_files(
        new_fields,
        dataset.schemas,
        table_names,
        dataset.warehouse.folder / "merged_schemas",
    )
    return evolution.merged_fields(new_fields, dataset.schemas)


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window and schema version in which recovery adds each field."""
    dataset = Dataset(spark, data_dir)
    return evolution.field_history(
        materialize(
            evolution.added_fields(with_window(dataset.failed_rows), dataset.schemas)
        )
    )
