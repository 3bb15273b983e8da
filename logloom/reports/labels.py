"""Reports on label coverage, label overrides, new label columns and log volume per label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.functions.labels import (
    CONSTANT_LABELS,
    label_map,
    merge_labels,
    get_resource_labels,
    sorted_label_entries,
    filter_string_labels,
)
from logloom.functions.records import (
    MEMBERS,
    as_string,
    merged,
    once,
    infer_value_mode,
    infer_value_types,
)
from logloom.functions.times import utc_day
from logloom.operators.deduce import CONFLICT, resolve_mode, resolve_type
from logloom.operators.enrich import parse_with_project_id, matched_records
from logloom.operators.joins import lookup_join_aggregated
from logloom.schema import Schema

# Label sources, from lowest to highest precedence.
RECORD = "record"
PROJECT = "project"
CONSTANT = "constant"


def compute_label_coverage(messages: DataFrame, projects: DataFrame) -> DataFrame:
    """Return, for each label key, the share of projects and of distinct messages that have a non-empty value."""
    traffic = (
        parse_with_project_id(messages)
        .groupBy("project_id")
        .agg(F.count_distinct("message_id").alias("n"))
    )
    per_project = materialize(
        projects.join(traffic, "project_id", "left").select(
            "labels", F.coalesce("n", F.lit(0)).alias("n")
        )
    )
    total_projects = per_project.agg(F.count("*")).scalar()
    total_messages = per_project.agg(F.sum("n")).scalar()
    return (
        per_project.select("n", F.explode("labels").alias("label_key", "value"))
        .filter(F.col("value") != "")
        .groupBy("label_key")
        .agg(
            F.count("*").alias("n_projects"),
            F.count_distinct("value").alias("n_values"),
            F.sum("n").alias("n_messages"),
        )
        .select(
            "label_key",
            "n_projects",
            F.try_divide("n_projects", total_projects).alias("project_share"),
            "n_values",
            "n_messages",
            F.try_divide("n_messages", total_messages).alias("message_share"),
        )
    )


def count_label_overrides(
    messages: DataFrame,
    projects: DataFrame,
    constants: Mapping[str, str] = CONSTANT_LABELS,
) -> DataFrame:
    """Count, for each label, how often one source overrides another and how often that changes the value."""
    constant_labels = label_map(constants)

    def entries_with_source(labels: Column, source: str) -> Column:
        source_col = F.lit(source).alias("loser")
        return F.transform(
            F.map_entries(labels),
            lambda entry: F.struct(
                entry.key.alias("label_key"), source_col, entry.value.alias("lost")
            ),
        )

    record_labels = F.transform_values(
        get_resource_labels("record"), lambda _, value: as_string(value)
    )
    key = F.col("label_key")
    project_value = F.when(F.col("loser") == RECORD, F.col("project_labels")[key])
    override_value = F.coalesce(constant_labels[key], project_value)
    return (
        matched_records(messages, projects)
        .select(
            "project_id",
            "project_labels",
            F.inline(
                F.concat(
                    entries_with_source(record_labels, RECORD),
                    entries_with_source(F.col("project_labels"), PROJECT),
                )
            ),
        )
        .filter(override_value.isNotNull())
        .groupBy(
            "label_key",
            "loser",
            F.when(constant_labels[key].isNotNull(), CONSTANT)
            .otherwise(PROJECT)
            .alias("winner"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("lost").eqNullSafe(override_value)).alias("n_changed"),
            F.count_distinct("project_id").alias("n_projects"),
        )
    )


def new_label_columns(
    messages: DataFrame,
    projects: DataFrame,
    declared_schema: Schema,
    constants: Mapping[str, str] = CONSTANT_LABELS,
) -> DataFrame:
    """The fields that loading enriched records would add to `resource.labels`, with their type and sources."""
    declared_labels = [
        keys[2]
        for keys in declared_schema.by_keys()
        if len(keys) == 3 and keys[:2] == ("resource", "labels")
    ]
    constant_labels = label_map(constants)
    key = F.col("label_key")
    labels = merged(
        get_resource_labels("record"),
        merge_labels("project_labels", constant_labels).cast(MEMBERS),
    )
    source = (
        F.when(F.map_contains_key(constant_labels, key), CONSTANT)
        .when(F.map_contains_key("project_labels", key), PROJECT)
        .otherwise(RECORD)
    )
    label_stats = (
        matched_records(messages, projects)
        .select(
            "publish_time",
            "project_labels",
            F.explode(labels).alias("label_key", "value"),
        )
        .filter(~key.isin(declared_labels))
        .groupBy(
            "label_key",
            source.alias("source"),
            infer_value_types(F.col("value")).alias("types"),
            infer_value_mode(F.col("value")).alias("mode"),
        )
        .agg(F.count("*").alias("n"), F.min("publish_time").alias("first_seen"))
    )
    types = F.array_distinct(F.flatten(F.collect_set("types")))
    return label_stats.groupBy("label_key").agg(
        F.sum("n").alias("n_rows"),
        *[
            F.sum(F.when(F.col("source") == name, F.col("n")).otherwise(0)).alias(
                f"n_from_{name}"
            )
            for name in (RECORD, PROJECT, CONSTANT)
        ],
        F.when(resolve_mode(F.collect_set("mode")) == CONFLICT, CONFLICT)
        .otherwise(resolve_type(types))
        .alias("type"),
        F.min("first_seen").alias("first_seen"),
    )


def daily_volume(
    messages: DataFrame,
    projects: DataFrame,
    constants: Mapping[str, str] = CONSTANT_LABELS,
) -> DataFrame:
    """Count distinct messages and their bytes per day for every string label they have after enrichment.

    Messages are pre-aggregated by project and set of record labels, so the lookup join and the label
    explode run on aggregated rows.
    """
    aggregated = (
        parse_with_project_id(messages)
        .filter(F.col("project_id").isNotNull())
        .select(
            "message_id",
            utc_day("publish_time").alias("day"),
            "project_id",
            once(
                sorted_label_entries(
                    filter_string_labels(get_resource_labels("record"))
                )
            ).alias("own"),
            F.length("data").alias("n_bytes"),
        )
        .distinct()
        .groupBy("day", "project_id", "own")
        .agg(F.count("*").alias("n_messages"), F.sum("n_bytes").alias("n_bytes"))
    )
    labelled = lookup_join_aggregated(
        aggregated, projects.select("project_id", "labels"), "project_id"
    )
    matched = materialize(labelled.filter(F.col("labels").isNotNull()))
    daily_totals = matched.groupBy("day").agg(F.sum("n_bytes").alias("day_bytes"))
    labels = merge_labels(F.map_from_entries("own"), "labels", label_map(constants))
    return (
        matched.select("*", F.explode(labels).alias("label_key", "label_value"))
        .groupBy("day", "label_key", "label_value")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_distinct("project_id").alias("n_projects"),
        )
        .join(daily_totals, "day")
        .withColumn("byte_share", F.col("n_bytes") / F.col("day_bytes"))
        .drop("day_bytes")
    )
