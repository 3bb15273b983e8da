"""Readers for schemas declared in a schema file or a schema table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.folders import Folder
from logloom.schema import Schema
from logloom.sources.files import read_files


def read_schema_file(spark: SparkSession, path: str) -> Schema:
    return Schema.from_json(Folder(spark, path).read_text())


def read_schema_table(spark: SparkSession, path: str) -> dict[str, Schema]:
    """Read schemas from a Parquet table of `table_name` and `schema_json`. Raise if any schema is malformed."""
    rows = read_files(spark, path, "table_name string, schema_json string").collect()
    return {name: Schema.from_json(schema_json) for name, schema_json in sorted(rows)}


def get_destination_tables(df: DataFrame) -> list[str]:
    """Return the distinct destination table names, sorted."""
    return sorted(name for (name,) in df.select("destination").distinct().collect())
