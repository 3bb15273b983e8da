"""Delivery reports: publish lag and reconciliation between the subscription and the stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize, union_all
from logloom.functions.audit import SERVICE_PATH
from logloom.functions.records import once, string_field
from logloom.functions.times import (
    LATE_AFTER_MICROS,
    micros_between,
    parse_instant,
    utc_day,
)
from logloom.operators.joins import lookup_join
from logloom.operators.ordered import with_preceding_aggregate
from logloom.operators.parse import parse_valid_records

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}

# The median calculation groups lags into buckets of 2^20 microseconds (about one second).
_LAG_BUCKET_BITS = 20


def compute_lags(messages: DataFrame) -> DataFrame:
    """Return each parseable row's `day`, `service` and `lag` (in microseconds, or null without a valid timestamp)."""
    lag = micros_between(
        parse_instant(string_field("record", "timestamp")), "publish_time"
    )
    return parse_valid_records(messages, paths=["timestamp", SERVICE_PATH]).select(
        "message_id",
        utc_day("publish_time").alias("day"),
        string_field("record", SERVICE_PATH).alias("service"),
        once(lag).alias("lag"),
    )


def daily_lag(messages: DataFrame) -> DataFrame:
    """Compute early and late counts, exact median lag and maximum lag of deduplicated messages per day and service.

    The median is computed by ranking distinct lags in buckets, so no single task holds all the lags of
    the busiest service.
    """
    group_cols = ["day", "service"]
    lag = F.col("lag")
    n = F.col("n")
    counts = materialize(
        compute_lags(messages)
        .distinct()
        .groupBy(*group_cols, "lag")
        .agg(F.count("*").alias("n"))
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    totals = counts.groupBy(*group_cols).agg(
        F.sum(n).alias("n_messages"),
        count_messages_if(lag.isNull()).alias("n_no_lag"),
        count_messages_if(lag < 0).alias("n_early"),
        count_messages_if(lag > LATE_AFTER_MICROS).alias("n_late"),
        F.max(lag).alias("max_lag_micros"),
    )
    ranked = with_preceding_aggregate(
        counts.filter(lag.isNotNull()),
        "n_below",
        F.sum,
        n,
        group_cols,
        lag,
        _LAG_BUCKET_BITS,
    )

    # A struct join key makes the join null-safe, so rows with a null service still match.
    join_key = F.struct(*group_cols).alias("key")
    median_rank = F.shiftright(F.col("n_messages") - F.col("n_no_lag") + 1, 1)
    n_below = F.coalesce("n_below", F.lit(0))
    totals = totals.select(join_key, "*")
    medians = (
        lookup_join(
            ranked.select(join_key, "lag", "n", "n_below"),
            totals.select("key", median_rank.alias("middle")),
            "key",
        )
        .filter((n_below < F.col("middle")) & (F.col("middle") <= n_below + n))
        .select("key", lag.alias("median_lag_micros"))
    )
    return totals.join(medians, "key", "left").select(
        *group_cols,
        "n_messages",
        "n_no_lag",
        "n_early",
        "n_late",
        "median_lag_micros",
        "max_lag_micros",
    )


def lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate lag quantiles per service using KLL sketches that each task builds before the shuffle.

    The sketch stores integers. `percentile_approx` would round the lag of a sentinel timestamp such as year 1.
    """
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        compute_lags(messages)
        .filter(F.col("lag").isNotNull())
        .groupBy("service")
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_bigint("lag", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("service", "n_rows", *estimates)
    )


def reconcile(messages: DataFrame, stored_logs: DataFrame) -> DataFrame:
    """Count entries per day that are only in the subscription, only in the table, in both, or duplicated in either.

    Entries are matched on the exact string values of `insertId` and `timestamp`.
    """
    published = parse_valid_records(messages, paths=["insertId", "timestamp"]).select(
        string_field("record", "insertId").alias("insertId"),
        string_field("record", "timestamp").alias("timestamp"),
        "message_id",
    )
    entries = (
        union_all(
            [
                published,
                stored_logs.select("entry.insertId", "entry.timestamp", "row_id"),
            ]
        )
        .dropna(subset=["insertId", "timestamp"])
        .groupBy("insertId", "timestamp")
        .agg(
            F.min("message_id").alias("first"),
            F.max("message_id").alias("last"),
            F.count("row_id").alias("n_stored"),
        )
    )
    in_messages = F.col("first").isNotNull()
    in_table = F.col("n_stored") > 0
    return entries.groupBy(utc_day(parse_instant(F.col("timestamp"))).alias("day")).agg(
        F.count_if(in_messages & in_table).alias("n_both"),
        F.count_if(~in_table).alias("n_only_messages"),
        F.count_if(~in_messages).alias("n_only_stored"),
        F.count_if(F.col("first") != F.col("last")).alias("n_republished"),
        F.count_if(F.col("n_stored") > 1).alias("n_stored_twice"),
    )
