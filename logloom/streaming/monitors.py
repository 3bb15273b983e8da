"""Streaming summary tables, updated incrementally from the message stream.

None of them uses a watermark: late messages are always counted under their own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.frames import cached
from logloom.functions.conformance import TYPE_CONFLICT, has_reason
from logloom.functions.records import once, string_field
from logloom.functions.times import (
    LATE_AFTER_MICROS,
    SECONDS_PER_HOUR,
    micros_between,
    parse_instant,
    window_start,
)
from logloom.operators.deliveries import deduplicate_messages
from logloom.operators.enrich import parse_with_project_id
from logloom.operators.parse import parse_records
from logloom.operators.projects import with_listed_label
from logloom.operators.shapes import shape, explode_shape_fields
from logloom.operators.validate import with_violations
from logloom.schema import Schema
from logloom.sinks.summaries import SummaryTable, sum_by
from logloom.sinks.tables import Batch
from logloom.sinks.warehouse import Warehouse
from logloom.streaming.runner import StreamOptions, run_stream

HOURLY_VALIDATION_COLUMNS = """
    hour_start timestamp, n_in bigint, n_accepted bigint, n_unknown_field bigint, n_type_conflict bigint,
    n_unreadable bigint, n_bytes bigint
"""
NEW_FIELD_COLUMNS = "path string, first_seen timestamp, last_seen timestamp, first_message_id bigint, n_rows bigint"
SEVERITY_COLUMNS = "hour_start timestamp, team string, severity string, n_messages bigint, n_late bigint"

# Number of counters in the project ID sketch; keeps its error below 0.05% of the total row count.
MAX_TRACKED_PROJECTS = 10_000
_SKETCH_COLUMNS = """
    sketch struct<sketch:binary, maxItemsTracked:int, itemDataType:string, itemDataTypeDDL:string>, n_rows bigint
"""


def track_hourly_fit(
    messages: DataFrame, declared: Schema, warehouse: Warehouse, options: StreamOptions
) -> SummaryTable:
    """Validate messages against the declared schema and count each outcome per publish hour."""
    table = warehouse.summary(
        "hourly_fit", HOURLY_VALIDATION_COLUMNS, sum_by("hour_start")
    )
    status = (
        F.when(F.col("offences").isNull(), "unreadable")
        .when(F.size("offences") == 0, "accepted")
        .when(has_reason("offences", TYPE_CONFLICT), "type_conflict")
        .otherwise("unknown_field")
    )
    counts = {
        f"n_{name}": F.when(status == name, F.col("n_in")).otherwise(0)
        for name in ("accepted", "unknown_field", "type_conflict", "unreadable")
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        shapes_df = batch_df.groupBy(
            window_start("publish_time", SECONDS_PER_HOUR).alias("hour_start"), shape()
        ).agg(
            F.count("*").alias("n_in"),
            F.sum(F.coalesce(F.length("data"), F.lit(0))).alias("n_bytes"),
        )
        table.merge(
            with_violations(parse_records(shapes_df, "shape"), declared).withColumns(
                counts
            ),
            batch,
        )

    run_stream(messages, process_batch, options)
    return table


def track_new_fields(
    messages: DataFrame, declared: Schema, warehouse: Warehouse, options: StreamOptions
) -> SummaryTable:
    """Track field paths missing from the declared schema, and append each to `field_alerts` once."""
    fields_table = warehouse.summary(
        "new_fields",
        NEW_FIELD_COLUMNS,
        lambda df: _aggregate_field_occurrences(df, "path"),
    )
    alerts_table = warehouse.table("field_alerts", NEW_FIELD_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        occurrences_df = batch_df.select(
            shape(),
            F.col("publish_time").alias("first_seen"),
            F.col("publish_time").alias("last_seen"),
            F.col("message_id").alias("first_message_id"),
            F.lit(1).alias("n_rows"),
        )
        undeclared_df = explode_shape_fields(
            _aggregate_field_occurrences(occurrences_df, "shape")
        ).filter(~F.col("path").isin(declared.paths()))
        with cached(fields_table.combine(undeclared_df)) as field_stats_df:
            # Write alerts first: once a path is merged, a retry would no longer detect it as new.
            alerts_table.append(
                field_stats_df.join(fields_table.read(), "path", "anti"), batch
            )
            fields_table.merge(field_stats_df, batch)

    run_stream(messages, process_batch, options)
    return fields_table


def track_severities(
    messages: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
) -> SummaryTable:
    """Count messages from listed projects by team, severity and event-time hour.

    Each message is counted once. Only the required columns are selected before deduplication, so no
    payload is shuffled and the state store holds only IDs.
    """
    aggregate = sum_by("hour_start", "team", "severity")
    table = warehouse.summary(
        "hourly_severities", SEVERITY_COLUMNS, aggregate, large=True
    )
    events_df = (
        parse_with_project_id(messages, "timestamp", "severity")
        .withColumn(
            "happened", once(parse_instant(string_field("record", "timestamp")))
        )
        .filter(F.col("project_id").isNotNull() & F.col("happened").isNotNull())
        .select(
            "message_id",
            "project_id",
            window_start("happened", SECONDS_PER_HOUR).alias("hour_start"),
            string_field("record", "resource.labels.team").alias("own_team"),
            string_field("record", "severity").alias("severity"),
            (micros_between("happened", "publish_time") > LATE_AFTER_MICROS)
            .cast("bigint")
            .alias("n_late"),
        )
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        totals_df = batch_df.groupBy(
            "project_id", "hour_start", "own_team", "severity"
        ).agg(F.count("*").alias("n_messages"), F.sum("n_late").alias("n_late"))
        matched_df = with_listed_label(totals_df, listings, "team").filter("listed")
        table.merge(
            matched_df.withColumn("team", F.coalesce("team", "own_team")), batch
        )

    run_stream(deduplicate_messages(events_df), process_batch, options, stateful=True)
    return table


def track_project_traffic(
    messages: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> SummaryTable:
    """Merge each batch's project IDs into one frequent-items sketch whose size is independent of project count."""
    merged_sketch = F.expr(
        f"approx_top_k_combine(sketch, {MAX_TRACKED_PROJECTS})"
    ).alias("sketch")
    batch_sketch = F.expr(
        f"approx_top_k_accumulate(project_id, {MAX_TRACKED_PROJECTS})"
    ).alias("sketch")
    table = warehouse.summary(
        "project_traffic_sketch",
        _SKETCH_COLUMNS,
        lambda df: df.agg(merged_sketch, F.sum("n_rows").alias("n_rows")),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        keyed_df = parse_with_project_id(batch_df).filter(
            F.col("project_id").isNotNull()
        )
        table.merge(keyed_df.agg(batch_sketch, F.count("*").alias("n_rows")), batch)

    run_stream(messages, process_batch, options)
    return table


def find_noisy_projects(
    sketch: DataFrame, listings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return projects with at least `min_share` of the traffic; those down to 75% of it may also be included."""
    threshold = 0.75 * min_share
    if threshold * MAX_TRACKED_PROJECTS < 20:
        raise ValueError(
            f"the sketch cannot tell projects with a share of {min_share} from the rest"
        )
    top_k_df = sketch.select(
        "n_rows",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})")),
    )
    heavy_hitters_df = top_k_df.filter(
        F.col("count") >= threshold * F.col("n_rows")
    ).select(F.col("item").alias("project_id"), F.col("count").alias("est_rows"))
    return with_listed_label(heavy_hitters_df, listings, "team").select(
        "project_id", "est_rows", "listed", "team"
    )


def _aggregate_field_occurrences(occurrences: DataFrame, group_key: str) -> DataFrame:
    earliest = F.min(F.struct("first_seen", "first_message_id"))
    return occurrences.groupBy(group_key).agg(
        earliest.first_seen.alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        earliest.first_message_id.alias("first_message_id"),
        F.sum("n_rows").alias("n_rows"),
    )
