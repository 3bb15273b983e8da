"""Data quality reports for the project lookup: stale labels, unmatched keys and inactive projects."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.labels import or_no_labels
from logloom.operators.enrich import (
    UNKNOWN_PROJECT,
    parse_with_project_id,
    match_projects,
)
from logloom.operators.joins import lookup_join_aggregated
from logloom.operators.projects import (
    get_current_labels,
    first_appearances,
    last_updates,
    get_listed_labels,
)

SILENT_AFTER_HOURS = 72


def find_stale_labels(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each label whose value after all updates differs from the listed value."""
    listed = get_listed_labels(listings).select(
        "project_id", F.col("labels").alias("old")
    )
    project_change = (
        F.when(F.col("old").isNull(), "created")
        .when(F.col("deleted"), "deleted")
        .otherwise("kept")
    )
    updated = last_updates(updates).join(listed, "project_id", "left")
    projects = updated.select(
        "project_id",
        project_change.alias("project_change"),
        or_no_labels("old").alias("old"),
        or_no_labels(F.when(~F.col("deleted"), F.col("labels"))).alias("new"),
    )
    old_value = F.col("old")[F.col("label_key")]
    new_value = F.col("new")[F.col("label_key")]
    return (
        projects.withColumn(
            "label_key", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            "project_id",
            "label_key",
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            F.when(old_value.isNull(), "added")
            .when(new_value.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            "project_change",
        )
    )


def find_unknown_projects(
    messages: DataFrame, listings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return traffic per unlisted project key, with its likely cause: a typo (`near_match`) or a late `created_at`."""
    traffic = (
        match_projects(messages, get_listed_labels(listings))
        .filter(F.col("reason") == UNKNOWN_PROJECT)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("message_id").alias("n_messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    normalized_keys = listings.groupBy(_normalize_key("project_id").alias("loose")).agg(
        F.min("project_id").alias("near_match")
    )
    creation_times = first_appearances(updates).select(
        "project_id", F.col("changed_at").alias("created_at")
    )
    with_match = lookup_join_aggregated(
        traffic.withColumn("loose", _normalize_key("project_id")),
        normalized_keys,
        "loose",
    )
    return with_match.drop("loose").join(creation_times, "project_id", "left")


def find_silent_projects(
    messages: DataFrame,
    listings: DataFrame,
    updates: DataFrame,
    hours: int = SILENT_AFTER_HOURS,
) -> DataFrame:
    """Return the non-deleted projects with no messages in the last `hours` of the input."""
    traffic = (
        parse_with_project_id(messages)
        .groupBy("project_id")
        .agg(
            F.count_distinct("message_id").alias("n_messages"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    cutoff = messages.agg(
        F.max("publish_time") - F.make_dt_interval(hours=F.lit(hours))
    ).scalar()
    return (
        get_current_labels(listings, updates)
        .join(traffic, "project_id", "left")
        .filter(F.col("last_seen").isNull() | (F.col("last_seen") <= cutoff))
        .select(
            "project_id",
            F.col("labels")["team"].alias("team"),
            F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
            "last_seen",
        )
    )


def _normalize_key(key: str) -> Column:
    """Trim surrounding spaces and lowercase A-Z, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(key), string.ascii_uppercase, string.ascii_lowercase)
