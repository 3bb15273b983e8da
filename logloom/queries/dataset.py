"""A directory of input tables, and a scratch warehouse for the jobs that read them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.projects import get_listed_labels
from logloom.schema import Schema
from logloom.session import scratch_path
from logloom.sinks.warehouse import LOG_TABLE, Warehouse
from logloom.sources import files
from logloom.sources.schemas import read_schema_table
from logloom.streaming.runner import StreamOptions


class Dataset:
    """The input tables `log_messages`, `project_listings`, `project_updates`, `failed_rows`, `stored_logs` and
    `table_schemas`, each a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def scratch(self, purpose: str) -> str:
        return scratch_path(self.spark, purpose)

    @cached_property
    def messages(self) -> DataFrame:
        return files.read_messages(self.spark, self.path("log_messages"))

    @cached_property
    def message_stream(self) -> DataFrame:
        return files.stream_messages(
            self.spark, self.path("log_messages"), backlog=True
        )

    @cached_property
    def listings(self) -> DataFrame:
        return files.read_listings(self.spark, self.path("project_listings"))

    @cached_property
    def projects(self) -> DataFrame:
        return get_listed_labels(self.listings)

    @cached_property
    def updates(self) -> DataFrame:
        return files.read_updates(self.spark, self.path("project_updates"))

    @cached_property
    def update_stream(self) -> DataFrame:
        return files.stream_updates(self.spark, self.path("project_updates"))

    @cached_property
    def failed_rows(self) -> DataFrame:
        return files.read_failed_rows(self.spark, self.path("failed_rows"))

    @cached_property
    def failed_row_stream(self) -> DataFrame:
        return files.stream_failed_rows(self.spark, self.path("failed_rows"))

    @cached_property
    def stored(self) -> DataFrame:
        return files.read_stored_logs(self.spark, self.path("stored_logs"))

    @cached_property
    def schemas(self) -> dict[str, Schema]:
        return read_schema_table(self.spark, self.path("table_schemas"))

    @property
    def declared(self) -> Schema:
        """The declared schema of the main log table."""
        return self.schemas[LOG_TABLE]

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.scratch("warehouse"))

    @property
    def to_the_end(self) -> StreamOptions:
        """Options for a new stream that processes all available input, flushes pending rows and stops."""
        return StreamOptions(self.scratch("stream"))
