"""Shared CLI options and the job context that resolves them to inputs and outputs."""

from __future__ import annotations

import argparse
from collections.abc import Mapping
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.labels import CONSTANT_LABELS
from logloom.operators.projects import get_listed_labels
from logloom.operators.windows import DEFAULT_WINDOW_MINUTES, window_seconds
from logloom.plans.stored import read_as_stored_logs
from logloom.schema import Schema
from logloom.sinks.log_table import LogTable
from logloom.sinks.warehouse import DEFAULT_DATASET, DEFAULT_TABLE, Warehouse
from logloom.sources import files
from logloom.sources.kafka import stream_topic
from logloom.sources.schemas import read_schema_file
from logloom.streaming.runner import DEFAULT_DELAY_MINUTES, StreamOptions

Option = tuple[str, dict]


class UsageError(ValueError):
    """Raised when individually valid options form an invalid combination."""


def option(flag: str, help_text: str, **kwargs) -> Option:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


def path(flag: str, help_text: str, required: bool = True) -> Option:
    return option(flag, help_text, required=required, metavar="PATH")


def flag_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


def labels(help_text: str) -> Option:
    return option(
        "--labels", help_text, nargs="*", type=_parse_label, metavar="KEY=VALUE"
    )


def _parse_label(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _parse_window_minutes(text: str) -> float:
    try:
        window_seconds(float(text))
    except (ValueError, OverflowError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return float(text)


WAREHOUSE_OPTION = path("--warehouse", "root folder of all outputs")
BATCH_INPUT_OPTION = path("--input", "file or folder of messages")
LISTING_OPTION = path("--listing", "listing of projects and their labels")
UPDATES_OPTION = path("--updates", "file or folder of project updates")
SCHEMA_FILE_OPTION = path("--schema-file", "JSON list of the table's declared fields")
CONSTANT_LABELS_OPTION = labels(
    f"labels stamped on every record (default: {' '.join(map('='.join, CONSTANT_LABELS.items()))})"
)
ATTRIBUTES_OPTION = option(
    "--attributes",
    "message attributes to copy into the record",
    nargs="+",
    default=(),
    metavar="NAME",
)
DELAY_OPTION = option(
    "--delay-minutes",
    "how late rows may arrive",
    type=float,
    default=DEFAULT_DELAY_MINUTES,
)
TABLE_OPTIONS = (
    option("--dataset", "dataset of the destination table", default=DEFAULT_DATASET),
    option("--table", "name of the destination table", default=DEFAULT_TABLE),
)
STORED_TABLE_OPTIONS = (
    path(
        "--stored",
        "Parquet table of row_id and entry (default: the table named)",
        required=False,
    ),
    *TABLE_OPTIONS,
)
STREAM_OPTIONS = (
    WAREHOUSE_OPTION,
    option(
        "--window-minutes",
        "size of a batch window",
        type=_parse_window_minutes,
        default=DEFAULT_WINDOW_MINUTES,
    ),
    option("--batch-limit", "most files, or Kafka records, per micro-batch", type=int),
    path(
        "--checkpoint",
        "where the stream keeps its progress (default: in the warehouse)",
        required=False,
    ),
    flag_option(
        "--once",
        "read what has arrived, then stop; rows that wait for later input keep waiting",
    ),
    flag_option(
        "--drain",
        "like --once, but no more input will come, so decide on all waiting rows",
    ),
)
MESSAGE_STREAM_OPTIONS = (
    path("--input", "folder of messages, or kafka://SERVERS/TOPIC"),
    *STREAM_OPTIONS,
)


class Job:
    """Job inputs and outputs resolved from parsed CLI arguments. Each property requires its corresponding options."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def table(self) -> LogTable:
        return self.warehouse.log_table(f"{self.args.dataset}.{self.args.table}")

    @property
    def existing_table(self) -> LogTable:
        if not self.table.versions():
            raise UsageError(
                f"there is no table {self.table.name} in {self.args.warehouse}"
            )
        return self.table

    @property
    def declared(self) -> Schema:
        return read_schema_file(self.spark, self.args.schema_file)

    @property
    def constants(self) -> Mapping[str, str]:
        return CONSTANT_LABELS if self.args.labels is None else dict(self.args.labels)

    @property
    def listings(self) -> DataFrame:
        return files.read_listings(self.spark, self.args.listing)

    @property
    def projects(self) -> DataFrame:
        return get_listed_labels(self.listings)

    @property
    def updates(self) -> DataFrame:
        return files.read_updates(self.spark, self.args.updates)

    @property
    def update_stream(self) -> DataFrame:
        return files.stream_updates(
            self.spark, self.args.updates, self.args.batch_limit
        )

    @property
    def stored(self) -> DataFrame:
        if self.args.stored is None:
            return read_as_stored_logs(self.existing_table)
        return files.read_stored_logs(self.spark, self.args.stored)

    @property
    def messages(self) -> DataFrame:
        return files.read_messages(self.spark, self.args.input)

    @property
    def message_stream(self) -> DataFrame:
        source_url = urlsplit(self.args.input)
        if source_url.scheme == "kafka":
            return stream_topic(
                self.spark,
                source_url.netloc,
                source_url.path.strip("/"),
                self.args.batch_limit,
            )
        return files.stream_messages(
            self.spark, self.args.input, self.args.batch_limit, backlog=self._stops
        )

    @property
    def stream_options(self) -> StreamOptions:
        """Streaming options, defaulting to a separate checkpoint per command and destination table or monitor."""
        arg_values = vars(self.args)
        name = "-".join(
            arg_values[key]
            for key in ("command", "dataset", "table", "kind")
            if key in arg_values
        )
        interval = None if self._stops else window_seconds(self.args.window_minutes)
        return StreamOptions(
            self.args.checkpoint or self.warehouse.checkpoint(name),
            interval,
            flush=self.args.drain,
        )

    @property
    def _stops(self) -> bool:
        return self.args.once or self.args.drain
