"""Reload failed rows after evolving their destination schemas to include the missing fields."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import (
    run_in_parallel,
    create_local_df,
    materialize,
    temporary_intermediates,
)
from logloom.functions.conformance import find_violations_by_destination
from logloom.functions.times import utc_day
from logloom.operators.parse import UNREADABLE_REASONS, parse_records
from logloom.operators.validate import mark_first_violation
from logloom.plans.isolate import (
    FailedWindows,
    append_windows,
    summarize_error,
    failed_windows,
)
from logloom.plans.load import RECOVERED
from logloom.plans.widen import widener_for
from logloom.sinks.log_table import LogTable, SchemaEvolution
from logloom.sinks.tables import Batch
from logloom.sinks.warehouse import Warehouse, load_outcome
from logloom.sources.schemas import get_destination_tables

LOAD_FAILED = "load_failed"

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


def recover_rows(
    failed_df: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    stop_on_error: bool = False,
    typed_times: bool = False,
) -> None:
    """Evolve each `destination` schema, append the rows that conform and write the rest to `rejected_rows`.

    With a `window_start` column, a destination's windows are applied in time order: each row is validated
    against the schema as of the end of its window. All rows are validated in one pass regardless of the number
    of windows and tables, and each destination needs one schema change and one append of its own rows. Missing
    tables are created. With `typed_times`, new fields that contain only dates or times get those types.

    If a window or a whole table cannot be written, its rows are rejected as `load_failed` and the others continue,
    unless `stop_on_error` is set. Any number of jobs may recover into the same tables concurrently.
    """
    rejected_table = warehouse.rejected_rows
    # Once the rows of a failed load have been recorded as rejected, a retry must not also load them.
    failures = (
        rejected_table.notes(batch)["failures"] if rejected_table.has(batch) else {}
    )
    tables = _DestinationTables(
        warehouse, get_destination_tables(failed_df), batch, failures, stop_on_error
    )
    is_retry = (
        F.col("reason").eqNullSafe(LOAD_FAILED)
        if "reason" in failed_df.columns
        else F.lit(False)
    )

    with widener_for(
        failed_df, tables.attempt(LogTable.schema), "payload", typed_times
    ) as evolver:
        evolutions = tables.attempt(lambda table: evolver.widen(table, batch))
    violations = find_violations_by_destination(
        {name: evolution.schema for name, evolution in evolutions.items()},
        {name: evolution.added for name, evolution in evolutions.items()},
    )

    def append_to_table(table: LogTable) -> FailedWindows:
        destination_df = valid_df.filter(matches_destination(table))
        if "window_start" in destination_df.columns and not stop_on_error:
            return append_windows(destination_df, table, batch, evolutions[table.name])
        table.append_records(destination_df, batch, evolutions[table.name])
        return failed_windows(table, batch)

    with temporary_intermediates():
        parsed_df = parse_records(failed_df.withColumn("retried", is_retry), "payload")
        validated_df = partition_by_destination(
            mark_first_violation(parsed_df, violations)
        )
        valid_df = select_loadable_rows(validated_df, RECOVERED)
        validated_df = validated_df.withColumn(
            "window_error", _window_error(tables.attempt(append_to_table))
        )

        load_failed = F.col("destination").isin(list(failures)) & ~F.coalesce(
            "reason", F.lit("")
        ).isin(*UNREADABLE_REASONS)
        load_failed |= F.col("window_error").isNotNull() & F.col("reason").isNull()
        outcomes_df = validated_df.withColumn(
            "reason", F.when(load_failed, LOAD_FAILED).otherwise(F.col("reason"))
        )
        rejected_table.append(
            outcomes_df.filter(F.col("reason").isNotNull()),
            batch,
            {"failures": failures},
        )
        warehouse.recovery_audit.append(
            _build_window_audit(outcomes_df, evolutions, failures), batch
        )


def recover_with_workers(
    failed_df: DataFrame, warehouse: Warehouse, num_workers: int, batch: Batch
) -> None:
    """Hash-partition the windows across workers that recover concurrently, as separate jobs would.

    Windows are no longer applied in time order: if rows conflict on a new field's type, the
    first worker to commit determines it, and rows of the other type are rejected.
    """
    assigned_worker = F.pmod(F.xxhash64("window_start"), F.lit(num_workers))

    def run_worker(worker_id: int) -> None:
        recover_rows(
            failed_df.filter(assigned_worker == worker_id),
            warehouse,
            batch.part(f"{worker_id} of {num_workers}"),
        )

    run_in_parallel(warehouse.spark, run_worker, range(num_workers))


def partition_by_destination(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed failed rows partitioned by destination, so each table's load reads only its partition."""
    rebalance_columns = {
        "destination_folder": F.sha1("destination"),
        "day": utc_day("failed_at"),
    }
    keyed_df = parsed_df.drop("json", "record").withColumns(rebalance_columns)
    return materialize(
        keyed_df.hint("rebalance", *rebalance_columns), ["destination_folder"]
    )


def select_loadable_rows(partitioned_df: DataFrame, origin: str) -> DataFrame:
    """Return the rows from `partition_by_destination` that have no rejection `reason`, ready to append."""
    parsed_df = parse_records(
        partitioned_df.filter(F.col("reason").isNull()), "payload"
    )
    return parsed_df.withColumns(
        {"origin": F.lit(origin), "source_id": F.col("failure_id")}
    )


def matches_destination(table: LogTable) -> Column:
    return F.col("destination_folder") == F.sha1(F.lit(table.name))


@dataclass(frozen=True)
class _DestinationTables:
    """The destination tables of one batch, with per-table failure tracking."""

    warehouse: Warehouse
    names: Iterable[str]
    batch: Batch
    failures: dict[str, str]
    stop_on_error: bool

    def attempt(self, step: Callable[[LogTable], Result]) -> dict[str, Result]:
        """Run `step` in parallel on every table that has not failed, isolating errors per table."""
        results = {}

        def run_step(name: str) -> None:
            table = self.warehouse.log_table(name)
            try:
                results[name] = step(table)
            except Exception as error:
                if self.stop_on_error or table.has(self.batch):
                    raise
                _log.exception(
                    "could not load %s; its rows are kept as %s", name, LOAD_FAILED
                )
                self.failures[name] = summarize_error(error)

        run_in_parallel(
            self.warehouse.spark,
            run_step,
            [name for name in self.names if name not in self.failures],
        )
        return dict(sorted(results.items()))


def _window_error(failed_windows: Mapping[str, FailedWindows]) -> Column:
    """Return the load error for each row's destination and window, or null if the window did not fail."""
    errors = (
        F.when(
            (F.col("destination") == name) & (F.unix_seconds("window_start") == start),
            error,
        )
        for name, windows in failed_windows.items()
        for start, error in windows.items()
    )
    return F.coalesce(*errors, F.lit(None).cast("string"))


def _build_window_audit(
    outcomes_df: DataFrame,
    evolutions: Mapping[str, SchemaEvolution],
    failures: Mapping[str, str],
) -> DataFrame:
    """Build one audit row per window, even if nothing was loaded. Field counts are null if schema evolution failed.

    A `retried` row was already counted as rejected, so it is excluded from `n_in` and reduces `n_rejected` if loaded.
    """
    table_stats = [
        (name, None, None, error)
        for name, error in failures.items()
        if name not in evolutions
    ]
    for name, evolution in evolutions.items():
        added_at = [addition.window for addition in evolution.added]
        table_stats.append(
            (
                name,
                added_at,
                len(evolution.schema.paths()),
                failures.get(name, evolution.problem),
            )
        )
    stats_schema = (
        "destination string, added_at array<bigint>, n_final bigint, error string"
    )

    is_windowed = "window_start" in outcomes_df.columns
    window_start = (
        F.unix_seconds("window_start") if is_windowed else F.array_max("added_at")
    )
    n_in = F.col("n_in")
    n_loaded = F.col("n_loaded")
    n_unreadable = F.col("n_unreadable")
    return (
        outcomes_df.groupBy("destination", *(["window_start"] if is_windowed else []))
        .agg(
            F.count_if(~F.col("retried")).alias("n_in"),
            F.count_if(F.col("reason").isNull()).alias("n_loaded"),
            F.count_if(F.col("reason").isin(*UNREADABLE_REASONS)).alias("n_unreadable"),
            F.max("window_error").alias("window_error"),
        )
        .join(
            create_local_df(outcomes_df.sparkSession, table_stats, stats_schema),
            "destination",
            "left",
        )
        .withColumns(
            {
                "n_rejected": n_in - n_loaded - n_unreadable,
                "n_fields_added": F.array_size(
                    F.filter("added_at", lambda start: start == window_start)
                ).cast("bigint"),
                "n_fields": F.col("n_final")
                - F.array_size(
                    F.filter("added_at", lambda start: start > window_start)
                ),
                "outcome": load_outcome(n_in, n_loaded),
                "error": F.coalesce("window_error", "error"),
            }
        )
    )
