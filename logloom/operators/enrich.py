"""Lay project labels and constant labels over each record's own `resource.labels`."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.labels import (
    CONSTANT_LABELS,
    OWN_LABELS,
    PROJECT_KEY,
    label_map,
    merge_labels,
    get_resource_labels,
    relabelled,
    filter_string_labels,
)
from logloom.functions.records import once, string_field
from logloom.operators.joins import lookup_join, sample_rows
from logloom.operators.parse import parse_records, with_json

MISSING_PATH = "missing_path"
UNKNOWN_PROJECT = "unknown_project"

# Policies for messages whose project is not in the lookup table.
QUARANTINE = "quarantine"
KEEP = "keep"
FAIL = "fail"
ON_MISSING_POLICIES = (QUARANTINE, KEEP, FAIL)


def enrich(
    messages: DataFrame,
    projects: DataFrame,
    constants: Mapping[str, str] = CONSTANT_LABELS,
    on_missing: str = QUARANTINE,
) -> DataFrame:
    """Return every message of a batch or stream with either its enriched `json` or a failure `reason`."""
    return apply_labels(match_projects(messages, projects, on_missing), constants)


def parse_with_project_id(messages: DataFrame, *paths: str) -> DataFrame:
    """Parse the labels and any additional `paths` of each message, and add its `project_id`.

    A parseable record without a string at `resource.labels.project_id` gets a failure `reason`.
    """
    return (
        parse_records(messages, paths=[OWN_LABELS, *paths])
        .withColumn(
            "project_id", once(string_field("record", f"{OWN_LABELS}.{PROJECT_KEY}"))
        )
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("project_id").isNull(), MISSING_PATH)),
        )
    )


def lookup_projects(messages: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join the output of `parse_with_project_id` to a lookup table with one row per `project_id`.

    A parseable message has the same bytes in `json` and `data`, so only one of the two is shuffled.
    """
    parsed_df = parse_with_project_id(messages).withColumn(
        "data", F.when(F.col("json").isNull(), F.col("data"))
    )
    joined_df = lookup_join(
        parsed_df,
        lookup_df,
        "project_id",
        sample=lambda: parse_with_project_id(sample_rows(messages)),
    )
    return joined_df.withColumn(
        "data", F.coalesce("data", F.col("json").cast(messages.schema["data"].dataType))
    )


def match_projects(
    messages: DataFrame, projects: DataFrame, on_missing: str = QUARANTINE
) -> DataFrame:
    """Add `project_id` and `project_labels` from a table with one non-null `labels` map per project.

    `project_labels` is null if and only if the project is unknown. Such a row gets a failure `reason`
    (`quarantine`), passes through (`keep`) or fails the job (`fail`).
    """
    labels_df = projects.select("project_id", F.col("labels").alias("project_labels"))
    return apply_missing_project_policy(
        lookup_projects(messages, labels_df), on_missing
    )


def matched_records(messages: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the messages of known projects with their `project_labels`."""
    return match_projects(messages, projects, KEEP).filter(
        F.col("project_labels").isNotNull()
    )


def apply_missing_project_policy(
    df: DataFrame, on_missing: str = QUARANTINE
) -> DataFrame:
    """Apply the `on_missing` policy to the rows that have a project key but no `project_labels`."""
    if on_missing not in ON_MISSING_POLICIES:
        raise ValueError(
            f"on_missing must be one of {ON_MISSING_POLICIES}, not {on_missing!r}"
        )
    if on_missing == KEEP:
        return df
    on_missing_expr = F.lit(UNKNOWN_PROJECT)
    if on_missing == FAIL:
        on_missing_expr = F.raise_error(
            F.concat(F.lit("unknown project: "), "project_id")
        )
    return df.withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("project_labels").isNull(), on_missing_expr)),
    )


def apply_labels(
    matched_df: DataFrame, constants: Mapping[str, str] = CONSTANT_LABELS
) -> DataFrame:
    """Enrich the `json` of rows with no failure `reason`; failed rows keep only their raw bytes.

    Project labels override the record's own labels, including `project_id`. Constants override both.
    """
    return with_json(matched_df, _enriched_json(tuple(constants.items())))


def enriched_string_labels(constants: Mapping[str, str] = CONSTANT_LABELS) -> Column:
    """Return the string labels that a matched row will have after enrichment."""
    return merge_labels(
        filter_string_labels(get_resource_labels("record")),
        "project_labels",
        label_map(constants),
    )


def enriched_label(key: str, constants: Mapping[str, str] = CONSTANT_LABELS) -> Column:
    """Return the string label `key` that a matched row will have after enrichment, or null."""
    if key in constants:
        return F.lit(constants[key])
    return F.coalesce(
        F.col("project_labels")[key], string_field("record", f"{OWN_LABELS}.{key}")
    )


@cache
def _enriched_json(constants: tuple[tuple[str, str], ...]) -> Column:
    return relabelled(
        F.col("json"), merge_labels("project_labels", label_map(dict(constants)))
    )
