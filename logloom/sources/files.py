"""Batch and streaming readers for file sources.

Paths ending in `.json` or `.jsonl` are read as JSON Lines with base64-encoded binary columns; all others as Parquet.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from logloom.folders import Folder
from logloom.frames import RepartitionPlan, repartition_evenly, plan_repartition
from logloom.session import configure, configure_for_tables, task_slots

MESSAGE_COLUMNS = "message_id bigint, publish_time timestamp, ordering_key string, attributes map<string,string>, data binary"
FAILED_ROW_COLUMNS = (
    "failure_id bigint, destination string, failed_at timestamp, payload string"
)
LISTING_COLUMNS = "listing_id bigint, project_id string, labels map<string,string>"
UPDATE_COLUMNS = "update_id bigint, project_id string, changed_at timestamp, deleted boolean, labels map<string,string>"

BATCH_BYTES_PER_SLOT = 128 * 1024 * 1024

_READ_OPTIONS = {"recursiveFileLookup": True, "mode": "FAILFAST"}


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file, or a folder recursively. The explicit schema avoids a schema inference pass."""
    return configure(spark).read.load(
        path, _detect_format(path), schema, **_READ_OPTIONS
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    repartition_plan: RepartitionPlan | None = None,
) -> DataFrame:
    """Stream existing and new files at `path`, applying `repartition_plan` if given.

    Each micro-batch reads up to `max_files` files, or by default about one split per task slot, so
    a backlog of any size is processed in batches small enough for the cluster to cache.
    """
    reader = (
        configure(spark)
        .readStream.format(_detect_format(path))
        .schema(schema)
        .options(**_READ_OPTIONS)
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", task_slots(spark) * BATCH_BYTES_PER_SLOT
        )
    if Folder(spark, path).is_file():
        # The file source only accepts folders and glob patterns, so convert a single file path to a glob.
        path = re.sub(r"[^/]$", r"[\g<0>]", path)
    # The default maxFileAge would skip files with a timestamp more than a week older than the newest file.
    return repartition_evenly(
        reader.option("maxFileAge", "36500d").load(path), repartition_plan
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    df = read_files(spark, path, MESSAGE_COLUMNS)
    return repartition_evenly(df, _plan_parsing_tasks(df, path))


def stream_messages(
    spark: SparkSession, path: str, max_files: int | None = None, backlog: bool = False
) -> DataFrame:
    """Stream messages. Set `backlog` if only existing files will be read, to spread a small input across all cores."""
    repartition_plan = (
        _plan_parsing_tasks(read_files(spark, path, MESSAGE_COLUMNS), path)
        if backlog
        else None
    )
    return stream_files(spark, path, MESSAGE_COLUMNS, max_files, repartition_plan)


def read_failed_rows(spark: SparkSession, path: str) -> DataFrame:
    df = read_files(spark, path, FAILED_ROW_COLUMNS)
    return repartition_evenly(df, _plan_parsing_tasks(df, path))


def stream_failed_rows(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    return stream_files(spark, path, FAILED_ROW_COLUMNS, max_files)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path, LISTING_COLUMNS)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path, UPDATE_COLUMNS)


def stream_updates(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    return stream_files(spark, path, UPDATE_COLUMNS, max_files)


def read_stored_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read rows of `row_id` and a typed `entry`, inferring the schema from the files."""
    return configure_for_tables(spark).read.parquet(path)


def _detect_format(path: str) -> str:
    return "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


def _plan_parsing_tasks(df: DataFrame, path: str) -> RepartitionPlan | None:
    """Plan a repartition for Parquet, where compression leaves small inputs too few splits. JSON Lines needs none."""
    return plan_repartition(df) if _detect_format(path) == "parquet" else None
