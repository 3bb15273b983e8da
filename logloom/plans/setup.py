"""Create and describe destination tables, and register them in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from logloom.frames import run_in_parallel, create_local_df
from logloom.functions.values import sql_string_literal
from logloom.plans.stored import get_entry_schema
from logloom.schema import Schema, join_path
from logloom.sinks.log_table import LogTable
from logloom.sinks.tables import Batch
from logloom.sinks.warehouse import LOG_TABLE, Warehouse

# Default description and labels for the main log table.
LOG_TABLE_DESCRIPTION = "Enriched Logs Table"
LOG_TABLE_LABELS: Mapping[str, str] = {"organization": "development"}


def create_table(
    table: LogTable,
    schema: Schema,
    description: str | None = None,
    labels: Mapping[str, str] | None = None,
) -> bool:
    """Create an empty table. If it already exists, leave its definition unchanged and return False.

    The main log table has a default description and labels. An empty Parquet file exposes the schema
    to readers that do not use this library.
    """
    if table.name == LOG_TABLE:
        description = description or LOG_TABLE_DESCRIPTION
        labels = labels or LOG_TABLE_LABELS
    created = table.create(schema, description, labels)
    if not table.batches():
        table.append_empty_file(Batch("created"))
    return created


def declare_tables(warehouse: Warehouse, schemas: Mapping[str, Schema]) -> None:
    """Ensure that each table exists and has at least the fields in its schema file."""
    run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.log_table(name).declare(schemas[name]),
        schemas,
    )


def describe_tables(spark: SparkSession, tables: Iterable[LogTable]) -> DataFrame:
    """Return one row per table and field, including nested fields, from each table's merged Parquet schema."""
    rows = []
    for table in tables:
        definition = table.versions()[-1]
        stored_schema = get_entry_schema(
            spark.read.parquet(table.generations()[-1].path, mergeSchema=True)
        )
        rows += [
            (
                table.name,
                join_path(keys),
                position,
                field.type,
                field.mode,
                definition.description,
                definition.labels,
            )
            for keys, position, field in stored_schema.walk()
        ]
    columns_ddl = "table_name string, path string, position int, type string, mode string, description string"
    return create_local_df(spark, rows, f"{columns_ddl}, labels map<string,string>")


def register_table(table: LogTable) -> None:
    """Register the table in the session catalog so it can be queried as `dataset.table`.

    Call this again after fields are added, and after a rewrite before the old directories are expired.
    `dataset.table` is a view with exactly the table's fields, description and labels. It reads from
    `dataset.table_v<n>`, an external table with schema version n that points at the table's directory.
    """
    spark, versions = table.spark, table.versions()
    dataset, _, name = table.name.rpartition(".")
    view, external_table = (
        f"{_quote_identifier(dataset)}.{_quote_identifier(name + suffix)}"
        for suffix in ("", f"_v{len(versions) - 1}")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(dataset)}")
    if not spark.catalog.tableExists(external_table):
        spark_schema = table.read([]).schema
        spark.catalog.createTable(
            external_table,
            table.generations()[-1].path,
            "parquet",
            spark_schema,
            recursiveFileLookup="true",
        )
    spark.catalog.refreshTable(external_table)

    description = versions[-1].description
    labels = versions[-1].labels
    comment_clause = (
        "" if description is None else f"COMMENT {sql_string_literal(description)}"
    )
    label_pairs = ", ".join(
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in labels.items()
    )
    properties_clause = f"TBLPROPERTIES ({label_pairs})" if label_pairs else ""
    query = f"SELECT entry.* FROM {external_table} WHERE {table.live_files_condition()}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} {comment_clause} {properties_clause} AS {query}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
