"""Streaming enrichment jobs: static label lookup, point-in-time lookup, and buffering for unknown projects."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import (
    cached,
    materialize,
    recorded_intermediates,
    ensure_parallelism,
    union_all,
)
from logloom.functions.labels import CONSTANT_LABELS
from logloom.functions.times import add_minutes
from logloom.operators.deliveries import deduplicate_messages
from logloom.operators.enrich import (
    QUARANTINE,
    UNKNOWN_PROJECT,
    apply_labels,
    enrich,
    apply_missing_project_policy,
)
from logloom.operators.history import build_label_changes, join_labels_as_of
from logloom.operators.joins import lookup_join
from logloom.operators.parse import parse_records, promote_attributes
from logloom.operators.projects import first_appearances, get_listed_labels
from logloom.plans.enrichment import (
    EXPIRED,
    as_first_logged,
    publish_enriched,
    without_spare_bytes,
)
from logloom.sinks.queues import IncompleteDeliveryError
from logloom.sinks.tables import Batch
from logloom.sinks.warehouse import Warehouse
from logloom.sources.files import MESSAGE_COLUMNS, UPDATE_COLUMNS
from logloom.streaming.runner import DEFAULT_DELAY_MINUTES, StreamOptions, run_stream

DEFAULT_HOLD_MINUTES = 10


def enrich_stream(
    messages: DataFrame,
    projects: DataFrame | Callable[[], DataFrame],
    warehouse: Warehouse,
    options: StreamOptions,
    constants: Mapping[str, str] = CONSTANT_LABELS,
    attributes: Sequence[str] = (),
    on_missing: str = QUARANTINE,
    deduplicate: bool = False,
) -> None:
    """Append enriched records to the log and quarantine all other messages.

    `projects` is either a lookup table, snapshotted at startup, or a function that reads one for each
    batch. With `deduplicate`, each message is written once no matter how often or how late it is
    redelivered, at the cost of a shuffle and unbounded state that stores every message ID.
    """
    snapshot = materialize(projects) if isinstance(projects, DataFrame) else None

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        enriched_df = enrich(
            batch_df,
            projects() if snapshot is None else snapshot,
            constants,
            on_missing,
        )
        publish_enriched(promote_attributes(enriched_df, attributes), warehouse, batch)

    def needs_log_write(batch: Batch) -> bool:
        return not warehouse.enriched_log.has(batch)

    stream = deduplicate_messages(messages) if deduplicate else messages
    run_stream(
        stream,
        process_batch,
        options,
        stateful=deduplicate,
        reads_whole=needs_log_write,
    )


def enrich_stream_as_published(
    messages: DataFrame,
    listings: DataFrame,
    read_updates: Callable[[], DataFrame],
    warehouse: Warehouse,
    options: StreamOptions,
    constants: Mapping[str, str] = CONSTANT_LABELS,
) -> None:
    """Enrich each message with its project's labels as of its publish time.

    Each batch checks for new updates and rebuilds the lookup table only if there are any. Changes
    take effect without a restart, and late messages still get point-in-time correct labels.
    """
    label_changes, last_fingerprint, intermediates = None, None, []

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal label_changes, last_fingerprint, intermediates
        updates = read_updates()
        fingerprint = updates.agg(
            F.count("*"), F.bit_xor(F.xxhash64("update_id"))
        ).first()
        if fingerprint != last_fingerprint:
            for intermediate in intermediates:
                intermediate.remove()
            with recorded_intermediates() as intermediates:
                label_changes, last_fingerprint = (
                    build_label_changes(listings, updates),
                    fingerprint,
                )
        matched_df = apply_missing_project_policy(
            join_labels_as_of(batch_df, label_changes)
        )
        publish_enriched(apply_labels(matched_df, constants), warehouse, batch)

    run_stream(messages, process_batch, options)


def enrich_stream_with_hold(
    messages: DataFrame,
    updates: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    hold_minutes: float = DEFAULT_HOLD_MINUTES,
    delay_minutes: float = DEFAULT_DELAY_MINUTES,
    constants: Mapping[str, str] = CONSTANT_LABELS,
) -> None:
    """Enrich a stream, holding messages for unlisted projects until the project appears in `updates`.

    A held message gets the labels of its project's first update if that update is at most `hold_minutes`
    after the message; otherwise it is quarantined as `expired`. The outcome is decided once all available
    input is read and either the input has ended or the update or deadline is `delay_minutes` in the past.
    An expired message is still released if a qualifying update arrives late. Messages are buffered in a
    table rather than in a stream-stream join, whose watermark would drop late data.
    """
    job = "enrich-with-hold"
    deadline = add_minutes("publish_time", hold_minutes)
    within_deadline = F.col("changed_at") <= deadline
    hold_queue = warehouse.queue(
        "held_messages", f"{MESSAGE_COLUMNS}, project_id string"
    )
    first_updates = warehouse.summary(
        "first_updates", UPDATE_COLUMNS, first_appearances, large=True
    )
    projects = materialize(get_listed_labels(listings))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        first_updates.merge(
            batch_df.filter(F.col("update").isNotNull()).select("update.*"), batch
        )
        messages_df = batch_df.filter(F.col("update").isNull()).drop("update")
        is_unknown_project = F.col("reason").eqNullSafe(UNKNOWN_PROJECT)
        enriched_df = without_spare_bytes(
            as_first_logged(enrich(messages_df, projects, constants), warehouse, batch)
        )
        with cached(enriched_df):
            warehouse.enriched_log.append_enriched(enriched_df, batch)
            hold_queue.append(enriched_df.filter(is_unknown_project), batch)
            warehouse.quarantine.append(
                enriched_df.filter(F.col("reason").isNotNull() & ~is_unknown_project),
                batch,
            )

    def route(pending_df: DataFrame, should_dequeue: Column) -> DataFrame:
        lookup_df = first_updates.read().select(
            "project_id", "changed_at", F.struct("update_id", "labels").alias("first")
        )
        return lookup_join(pending_df, lookup_df, "project_id").withColumn(
            "leaves", should_dequeue
        )

    def deliver(dequeued_df: DataFrame, batch: Batch) -> None:
        column_mapping = {
            "update_id": "first.update_id",
            "labelled_at": "changed_at",
            "project_labels": "first.labels",
        }
        df = ensure_parallelism(dequeued_df).withColumns(
            {
                name: F.when(within_deadline, F.col(source))
                for name, source in column_mapping.items()
            }
        )
        df = parse_records(df, paths=()).withColumn(
            "reason", F.when(F.col("project_labels").isNull(), EXPIRED)
        )
        publish_enriched(apply_labels(df, constants), warehouse, batch)

    def flush_queues(cutoff_seconds: int) -> None:
        is_recoverable = (F.col("reason") == EXPIRED) & within_deadline
        is_due = F.unix_seconds(F.least("changed_at", deadline)) < cutoff_seconds
        # If a replay is delivering rows from the quarantine, defer rechecking expired messages to the next flush.
        with suppress(IncompleteDeliveryError):
            warehouse.quarantine.settle(
                job, lambda df: route(df, is_recoverable), deliver
            )
        hold_queue.settle(job, lambda df: route(df, is_due), deliver)

    combined_stream = union_all(
        [messages, updates.select(F.struct(*updates.columns).alias("update"))]
    )
    run_stream(
        combined_stream,
        process_batch,
        options,
        settle=flush_queues,
        delay_minutes=delay_minutes,
    )
