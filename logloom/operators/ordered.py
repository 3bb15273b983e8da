"""Skew-resistant running aggregates that split each key across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^26 microseconds is about one minute.
DEFAULT_BUCKET_BITS = 26


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    partition_keys: Sequence[str],
    position: Column,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add the aggregate of `value` over rows with the same key and a lower position, or null if there are none.

    A window partitioned only by key would sort all rows of a hot key in one task. Instead, each window
    covers one bucket of 2^bucket_bits positions, and earlier buckets contribute partial aggregates.
    `agg_func` must therefore be able to merge its own results, like `F.sum` and `F.max`, and `position`
    must be an integer that is unique within the key. `df` is read twice.
    """
    df = df.withColumn(
        "_bucket",
        F.struct(
            F.struct(*partition_keys).alias("key"), F.shiftright(position, bucket_bits)
        ),
    )
    preceding_frame = (Window.unboundedPreceding, -1)

    cross_bucket_window = (
        Window.partitionBy("_bucket.key")
        .orderBy("_bucket")
        .rowsBetween(*preceding_frame)
    )
    preceding_totals_df = (
        df.groupBy("_bucket")
        .agg(agg_func(value).alias("_total"))
        .select(
            "_bucket",
            agg_func(F.col("_total")).over(cross_bucket_window).alias("_value"),
        )
    )

    # Each bucket gets the aggregate of earlier buckets as an extra row, which sorts first because its position is null.
    within_bucket_window = (
        Window.partitionBy("_bucket")
        .orderBy(F.asc_nulls_first("_position"))
        .rowsBetween(*preceding_frame)
    )
    return (
        df.withColumns({"_position": position, "_value": value})
        .unionByName(preceding_totals_df, allowMissingColumns=True)
        .withColumn(output_column, agg_func(F.col("_value")).over(within_bucket_window))
        .filter(F.col("_position").isNotNull())
        .drop("_bucket", "_position", "_value")
    )
