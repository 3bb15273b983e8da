"""Project label version history, and as-of joins on message publish time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize, union_all
from logloom.functions.labels import sorted_label_entries
from logloom.functions.records import once
from logloom.operators.enrich import parse_with_project_id, lookup_projects
from logloom.operators.joins import lookup_join, sample_rows
from logloom.operators.ordered import with_preceding_aggregate
from logloom.operators.projects import build_update_timeline

# Sorts the initial listing before any real timestamp in a project's history.
_LISTING_POSITION = -(2**62)

# A history of up to this many changes is joined to each of the project's messages as an array.
SHORT_HISTORY_THRESHOLD = 32


def build_label_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per maximal interval in which a project exists with the same labels.

    `valid_from` is null for the initially listed labels. `valid_to` is exclusive, and null for current labels.
    """
    position = F.col("position")
    states_df = build_update_timeline(listings, updates).select(
        "project_id",
        "changed_at",
        F.coalesce(F.unix_micros("changed_at"), F.lit(_LISTING_POSITION)).alias(
            "position"
        ),
        F.when(~F.col("deleted"), sorted_label_entries("labels")).alias("state"),
    )
    changes_df = with_preceding_aggregate(
        states_df,
        "previous",
        F.max,
        F.struct(position, "state"),
        ["project_id"],
        position,
    ).filter(~F.col("state").eqNullSafe(F.col("previous.state")))
    changes_df = materialize(
        changes_df.select(
            "project_id",
            "changed_at",
            position,
            "state",
            F.col("previous.state").isNotNull().alias("ends"),
        )
    )

    # A change ends the previous version, starts the next one, or both.
    starts_version = F.col("state").isNotNull()
    numbered_df = with_preceding_aggregate(
        changes_df,
        "n_before",
        F.sum,
        starts_version.cast("int"),
        ["project_id"],
        position,
    )
    previous_version = F.coalesce("n_before", F.lit(0)).cast("int")
    boundaries = F.array_compact(
        F.array(
            F.when(
                F.col("ends"),
                F.struct(
                    previous_version.alias("version"), F.lit(False).alias("is_start")
                ),
            ),
            F.when(
                starts_version,
                F.struct(
                    (previous_version + 1).alias("version"),
                    F.lit(True).alias("is_start"),
                ),
            ),
        )
    )
    is_start = F.col("is_start")
    return (
        numbered_df.select("project_id", "changed_at", "state", F.inline(boundaries))
        .groupBy("project_id", "version")
        .agg(
            F.max(F.when(is_start, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("changed_at"))).alias("valid_to"),
            F.map_from_entries(F.max(F.when(is_start, F.col("state")))).alias("labels"),
        )
    )


def build_label_changes(
    listings: DataFrame,
    updates: DataFrame,
    history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Materialize every project's changes for `join_labels_as_of`. `long` flags projects with a long history."""
    position = F.coalesce(
        F.unix_micros("changed_at") * 2, F.lit(_LISTING_POSITION)
    ).alias("position")
    labels = F.when(~F.col("deleted"), sorted_label_entries("labels")).alias("labels")
    long_history_projects_df = (
        updates.groupBy("project_id")
        .count()
        .filter(F.col("count") >= history_threshold)
    )
    return materialize(
        lookup_join(
            build_update_timeline(listings, updates),
            long_history_projects_df,
            "project_id",
            sample=lambda: sample_rows(updates),
        ).select(
            "project_id",
            F.struct(position, "update_id", labels).alias("change"),
            F.col("count").isNotNull().alias("long"),
        )
    )


def join_labels_as_of(messages: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply `parse_with_project_id` and add the `project_labels` and `update_id` as of each `publish_time`.

    `project_labels` is null if the project did not exist at that time. Most projects change rarely, so
    their changes are joined as a small array and filtered per message. For longer histories, messages
    and changes are unioned and sorted, so the cost scales with the sum of their counts, not the product.
    """
    histories_df = changes_df.groupBy("project_id").agg(
        F.collect_list(F.when(~F.col("long"), F.col("change"))).alias("_changes"),
        F.bool_or("long").alias("_long"),
    )
    joined_df = lookup_projects(messages, histories_df)
    latest_change = F.array_max(
        F.filter("_changes", lambda change: change.position < _message_position())
    )

    long_history_df = changes_df.filter("long")
    if not long_history_df.isEmpty():
        as_of_df = materialize(
            _get_changes_as_of(joined_df.filter("_long"), long_history_df)
        )
        joined_df = lookup_join(
            joined_df,
            as_of_df,
            "project_id",
            "publish_time",
            sample=lambda: parse_with_project_id(sample_rows(messages)),
        )
        latest_change = F.coalesce("_change", latest_change)

    return (
        joined_df.withColumn("_change", once(latest_change))
        .withColumns(
            {
                "update_id": F.col("_change.update_id"),
                "project_labels": F.map_from_entries("_change.labels"),
            }
        )
        .drop("_changes", "_long", "_change")
    )


def _get_changes_as_of(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the latest `_change` as of each distinct `project_id` and `publish_time` in `df`."""
    publish_times_df = (
        df.select("project_id", "publish_time")
        .distinct()
        .withColumn("position", _message_position())
    )
    timeline_df = materialize(
        union_all(
            [
                changes_df.select("project_id", "change.position", "change"),
                publish_times_df,
            ]
        )
    )
    as_of_df = with_preceding_aggregate(
        timeline_df,
        "_change",
        F.max,
        F.col("change"),
        ["project_id"],
        F.col("position"),
    )
    return as_of_df.filter(F.col("publish_time").isNotNull()).select(
        "project_id", "publish_time", "_change"
    )


def _message_position() -> Column:
    """Return a message's sort position. Timestamps are doubled so an update in the same microsecond sorts first."""
    return F.unix_micros("publish_time") * 2 + 1
