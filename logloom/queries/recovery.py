"""Queries that recover rows rejected by their destination tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.frames import union_all
from logloom.functions.entries import (
    count_nested_values,
    get_entry_field,
    array_size_or_zero,
)
from logloom.operators.parse import UNREADABLE_REASONS
from logloom.operators.windows import summarize_batches, with_window
from logloom.plans import recover, replay, salvage
from logloom.plans.setup import declare_tables
from logloom.plans.stored import import_stored
from logloom.queries.dataset import Dataset
from logloom.schema import DATE, INTEGER, SPARK_TYPES, TIME, TIMESTAMP, Schema
from logloom.sinks.tables import Batch
from logloom.sinks.warehouse import Warehouse
from logloom.sources.files import stream_failed_rows
from logloom.streaming.load import load_stream
from logloom.streaming.recover import write_windowed_failed_rows, recover_stream

WORKERS = 3


def failed_row_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed rows into six-second windows and return one row per destination and window."""
    dataset = Dataset(spark, data_dir)
    return summarize_batches(
        write_windowed_failed_rows(
            dataset.failed_row_stream, dataset.warehouse, dataset.to_the_end
        ).read()
    )


def recover_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery job and return the destination, window and final status of each failed row."""
    dataset = _run_recovery(spark, data_dir)
    windows_df = with_window(dataset.failed_rows).select("failure_id", "window_start")
    outcomes_df = _get_recovery_outcomes(dataset.warehouse).join(
        windows_df, "failure_id"
    )
    return outcomes_df.select("failure_id", "destination", "window_start", "status")


def load_then_recover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job, recover its failed rows, and return the final outcome of each message."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse
    table = dataset.warehouse.log_table()
    load_stream(
        dataset.message_stream, warehouse, table, dataset.declared, dataset.to_the_end
    )
    if warehouse.failed_rows.batches():
        recover_stream(
            stream_failed_rows(spark, warehouse.failed_rows.folder.path),
            warehouse,
            dataset.to_the_end,
        )
    loaded_df = table.read().select(
        F.col("source_id").alias("message_id"), F.col("origin").alias("outcome")
    )
    rejected_df = warehouse.rejected_rows.read().select(
        F.col("failure_id").alias("message_id"),
        F.lit("rejected").alias("outcome"),
        "path",
        "reason",
    )
    unreadable_df = warehouse.quarantine.read().select(
        "message_id", F.lit("unreadable").alias("outcome")
    )
    return union_all([loaded_df, rejected_df, unreadable_df])


def recovery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery job and return its audit table: one row per destination and window."""
    return _run_recovery(spark, data_dir).warehouse.recovery_audit.read().drop("error")


def replay_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recovery, retry the rejected rows against the final schemas, and return the outcome of each retried row."""
    dataset = Dataset(spark, data_dir)
    declare_tables(dataset.warehouse, dataset.schemas)
    recover.recover_rows(
        with_window(dataset.failed_rows), dataset.warehouse, Batch("recovery")
    )
    replay.replay_rejected(dataset.warehouse)
    was_retried = (F.col("origin") == replay.REPLAYED) | (F.col("status") == "rejected")
    return _get_recovery_outcomes(dataset.warehouse).filter(was_retried).drop("origin")


def recover_with_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recovery with concurrent workers writing to the same tables, and return the outcome of each failed row."""
    dataset = Dataset(spark, data_dir)
    declare_tables(dataset.warehouse, dataset.schemas)
    recover.recover_with_workers(
        with_window(dataset.failed_rows), dataset.warehouse, WORKERS, Batch("recovery")
    )
    return _get_recovery_outcomes(dataset.warehouse).drop("origin")


def append_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema of a populated table, append its failed rows, and read the old and new rows together."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.log_table()
    table.create(dataset.declared)
    import_stored(dataset.stored, table)
    failed_df = dataset.failed_rows.filter(F.col("destination") == table.name)
    recover.recover_rows(
        failed_df, dataset.warehouse, Batch("recovery"), stop_on_error=True
    )

    schema = table.schema()
    permission_types = F.array()
    if ("protoPayload", "authorizationInfo", "permissionType") in schema.by_keys():
        permission_types = F.array_compact(
            "entry.protoPayload.authorizationInfo.permissionType"
        )
    return table.read().select(
        "origin",
        "source_id",
        F.col("entry.insertId").alias("insert_id"),
        "entry.severity",
        get_entry_field(schema, "resource.labels.zone", *SPARK_TYPES).alias("zone"),
        get_entry_field(schema, "protoPayload.status.code", INTEGER).alias(
            "status_code"
        ),
        array_size_or_zero(permission_types).alias("n_permission_types"),
    )


def recover_with_typed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recovery with date and time type inference, and return each failed row's status and selected time fields."""
    time_fields = {
        "log_time": ("timestamp", TIMESTAMP),
        "expire_time": ("protoPayload.metadata.expireTime", TIMESTAMP),
        "not_before": ("protoPayload.metadata.notBefore", TIMESTAMP),
        "billing_date": ("protoPayload.metadata.billingDate", DATE),
        "run_at": ("protoPayload.metadata.runAt", TIME),
    }

    def get_time_columns(schema: Schema) -> list[Column]:
        return [
            get_entry_field(schema, *field).alias(name)
            for name, field in time_fields.items()
        ]

    outcomes_df = _get_recovery_outcomes(
        _run_recovery(spark, data_dir, typed_times=True).warehouse, get_time_columns
    )
    return outcomes_df.select("failure_id", "destination", "status", *time_fields)


def salvage_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid fields of each parseable failed row, and summarize its loaded and overflow values."""
    dataset = Dataset(spark, data_dir)
    declare_tables(dataset.warehouse, dataset.schemas)
    salvage.salvage_rows(dataset.failed_rows, dataset.warehouse)
    return union_all(
        table.read().select(
            F.col("source_id").alias("failure_id"),
            F.lit(table.name).alias("destination"),
            get_entry_field(table.schema(), "severity", *SPARK_TYPES).alias("severity"),
            count_nested_values(
                F.col("entry"), table.schema().fields, records=False
            ).alias("n_kept"),
            array_size_or_zero(F.col("overflow")).alias("n_moved"),
            F.array_join(F.sort_array(F.array_distinct("overflow.path")), ",").alias(
                "moved_paths"
            ),
            salvage.overflow_as_json("overflow").alias("overflow"),
        )
        for table in dataset.warehouse.log_tables()
    )


def _run_recovery(
    spark: SparkSession, data_dir: str, typed_times: bool = False
) -> Dataset:
    dataset = Dataset(spark, data_dir)
    declare_tables(dataset.warehouse, dataset.schemas)
    recover_stream(
        dataset.failed_row_stream,
        dataset.warehouse,
        dataset.to_the_end,
        typed_times=typed_times,
    )
    return dataset


def _get_recovery_outcomes(
    warehouse: Warehouse, fields: Callable[[Schema], list[Column]] = lambda _: []
) -> DataFrame:
    """Return the current status of each failed row: `loaded`, `rejected` or `unreadable`."""
    loaded_dfs = [
        table.read().select(
            F.col("source_id").alias("failure_id"),
            F.lit(table.name).alias("destination"),
            F.lit("loaded").alias("status"),
            "origin",
            *fields(table.schema()),
        )
        for table in warehouse.log_tables()
    ]
    status = F.when(F.col("reason").isin(*UNREADABLE_REASONS), "unreadable").otherwise(
        "rejected"
    )
    rejected_df = warehouse.rejected_rows.read().select(
        "failure_id", "destination", status.alias("status"), "path", "reason"
    )
    return union_all(
        [
            rejected_df.select(
                "*", F.lit(None).cast("string").alias("origin"), *fields(Schema())
            ),
            *loaded_dfs,
        ]
    )
