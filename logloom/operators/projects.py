"""Build the project lookup table from the listing at job start and subsequent updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.labels import sort_labels_by_key
from logloom.operators.joins import lookup_join_aggregated


def get_listed_labels(listings: DataFrame) -> DataFrame:
    """Return one row per project with `n_listings` and the `listing_id` and unmerged `labels` of its latest listing."""
    return listings.groupBy("project_id").agg(
        F.max("listing_id").alias("listing_id"),
        F.count("*").alias("n_listings"),
        sort_labels_by_key(F.max_by("labels", "listing_id")).alias("labels"),
    )


def last_updates(updates: DataFrame) -> DataFrame:
    """Return each project's latest update by `changed_at`, then `update_id`. A row with neither counts as oldest."""
    return _deduplicate_updates(updates, ["project_id"], F.max_by)


def first_appearances(updates: DataFrame) -> DataFrame:
    """Return each project's earliest update that is not a delete."""
    return _deduplicate_updates(
        updates.filter(~F.col("deleted")), ["project_id"], F.min_by
    )


def listing_as_updates(listings: DataFrame) -> DataFrame:
    """Convert the listed labels to synthetic updates that sort before all real ones."""
    return get_listed_labels(listings).select(
        "project_id",
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(False).alias("deleted"),
        "labels",
    )


def get_current_labels(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the projects that exist after applying all updates, with their labels."""
    return (
        last_updates(listing_as_updates(listings).unionByName(updates))
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def with_listed_label(
    aggregated_df: DataFrame, listings: DataFrame, key: str
) -> DataFrame:
    """Add the project label `key` and a `listed` flag as columns of each aggregated row."""
    label = F.col("labels")[key].alias(key)
    projects = get_listed_labels(listings).select(
        "project_id", label, F.lit(True).alias("listed")
    )
    return lookup_join_aggregated(aggregated_df, projects, "project_id").withColumn(
        "listed", F.col("listed").isNotNull()
    )


def build_update_timeline(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the listing with the updates, keeping the highest `update_id` per project and timestamp."""
    return listing_as_updates(listings).unionByName(
        _deduplicate_updates(updates, ["project_id", "changed_at"], F.max_by)
    )


def _deduplicate_updates(
    updates: DataFrame,
    group_keys: list[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    update = F.struct(
        "update_id",
        "changed_at",
        "deleted",
        sort_labels_by_key("labels").alias("labels"),
    )
    selected_update = agg_func(update, F.struct("changed_at", "update_id"))
    return (
        updates.groupBy(*group_keys)
        .agg(selected_update.alias("update"))
        .select("project_id", "update.*")
    )
