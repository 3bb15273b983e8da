"""Group failed rows into batches using tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_MINUTES = 0.1

_ID_RANGE_BITS = 20


def window_seconds(minutes: float) -> int:
    """Convert a window size from minutes to whole seconds, rounding down."""
    seconds = int(minutes * 60)
    if seconds < 1:
        raise ValueError(f"a window of {minutes} minutes is shorter than one second")
    return seconds


def with_window(
    df: DataFrame,
    minutes: float = DEFAULT_WINDOW_MINUTES,
    time_column: str | None = "failed_at",
) -> DataFrame:
    """Add `window_start` and `window_end` of each row's epoch-aligned window.

    Uses processing time if there is no time column. The rows of a batch share a key but are never
    collected into an array, so a window does not have to fit in a single task.
    """
    timestamp = F.col(time_column) if time_column else F.current_timestamp()
    return (
        df.withColumn(
            "_window", F.window(timestamp, f"{window_seconds(minutes)} seconds")
        )
        .withColumns(
            {"window_start": F.col("_window.start"), "window_end": F.col("_window.end")}
        )
        .drop("_window")
    )


def summarize_batches(windowed_df: DataFrame) -> DataFrame:
    """Return the row count, payload size and failure ids for each destination and window.

    Only the ids of a batch are collected. They are sorted and serialized per id range, so the
    final task for a large batch only concatenates the partial strings into one output value.
    """
    batch_keys = ["destination", "window_start", "window_end"]
    ranges_df = windowed_df.groupBy(
        *batch_keys, F.shiftright("failure_id", _ID_RANGE_BITS).alias("range")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("n_bytes"),
        F.array_join(
            F.sort_array(F.collect_list("failure_id")).cast("array<string>"), ","
        ).alias("ids"),
    )
    return ranges_df.groupBy(*batch_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("range", "ids"))).ids, ","
        ).alias("failure_ids"),
    )
