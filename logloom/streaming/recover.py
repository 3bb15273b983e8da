"""Group streams of failed rows into time windows and recover each window once it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.folders import encode_partition_value
from logloom.frames import ensure_parallelism
from logloom.functions.times import utc_day
from logloom.operators.windows import DEFAULT_WINDOW_MINUTES, with_window
from logloom.plans.recover import recover_rows
from logloom.sinks.tables import Batch, Table
from logloom.sinks.warehouse import Warehouse
from logloom.sources.files import FAILED_ROW_COLUMNS
from logloom.streaming.runner import DEFAULT_DELAY_MINUTES, StreamOptions, run_stream

WINDOWED_COLUMNS = f"{FAILED_ROW_COLUMNS}, window_start timestamp, window_end timestamp"


def write_windowed_failed_rows(
    failed: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    window_minutes: float = DEFAULT_WINDOW_MINUTES,
) -> Table:
    """Write every failed row with its destination and window, regardless of how late it arrives.

    The table is partitioned by destination and day, and sorted by `window_start` so that reading one batch skips
    the others. Partitioning by six-second window would create 14,400 partitions per destination per day.
    """
    columns = f"{WINDOWED_COLUMNS}, destination_folder string, day date"
    table = warehouse.table(
        "failed_row_batches",
        columns,
        ["destination_folder", "day"],
        sort_by=["window_start"],
    )
    windowed_df = with_window(failed, window_minutes).withColumns(
        {
            "destination_folder": encode_partition_value("destination"),
            "day": utc_day("window_start"),
        }
    )
    run_stream(windowed_df, table.append, options)
    return table


def recover_stream(
    failed: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    window_minutes: float = DEFAULT_WINDOW_MINUTES,
    delay_minutes: float = DEFAULT_DELAY_MINUTES,
    stop_on_error: bool = False,
    typed_times: bool = False,
) -> None:
    """Recover failed rows window by window, in time order; see `recover_rows` for the options.

    Rows are buffered until all available input is read and either the input has ended or `delay_minutes` have
    passed since their window ended. This makes the result independent of arrival order and micro-batch boundaries.
    A row that arrives after its window was recovered is not dropped: it is validated against the table's current schema.
    """
    pending_queue = warehouse.queue("open_windows", WINDOWED_COLUMNS, sparse=False)

    def recover_batch(batch_df: DataFrame, batch: Batch) -> None:
        recover_rows(
            ensure_parallelism(batch_df), warehouse, batch, stop_on_error, typed_times
        )

    def flush_closed_windows(watermark: int) -> None:
        pending_queue.release(
            "recover", f"unix_seconds(window_end) <= {watermark}", recover_batch
        )

    windowed_df = with_window(failed, window_minutes)
    run_stream(
        windowed_df,
        pending_queue.append,
        options,
        settle=flush_closed_windows,
        delay_minutes=delay_minutes,
    )
