"""Expressions for extracting, merging and formatting label maps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.json_text import (
    merge_object_in_place,
    transform_json,
    parse_projected_record,
)
from logloom.functions.records import (
    MEMBERS,
    as_string,
    object_members,
    merged,
    with_members,
)

LABELS_TYPE = "map<string,string>"

# The path to a record's labels, and the label key that identifies its project.
OWN_LABELS = "resource.labels"
PROJECT_KEY = "project_id"

# Default labels that enrichment adds to every record unless the job overrides them.
CONSTANT_LABELS: Mapping[str, str] = {"seal_id": "seal999", "env": "enrich"}


def label_map(labels: Mapping[str, str]) -> Column:
    return F.create_map(
        *[F.lit(text) for pair in labels.items() for text in pair]
    ).cast(LABELS_TYPE)


def or_no_labels(labels: Column | str) -> Column:
    return F.coalesce(labels, label_map({}))


def merge_labels(*label_maps: Column | str) -> Column:
    """Merge label maps, with later maps taking precedence. Null maps are treated as empty."""
    return reduce(merged, map(or_no_labels, label_maps))


def get_resource_labels(record: Column | str) -> Column:
    """A record's `resource.labels`, whose values may be any JSON."""
    return object_members(record, OWN_LABELS)


def filter_string_labels(labels: Column) -> Column:
    """Keep only the labels whose values are JSON strings."""
    return F.map_filter(
        F.transform_values(labels, lambda _, value: as_string(value)),
        lambda _, text: text.isNotNull(),
    )


def relabelled(json: Column, labels: Column) -> Column:
    """Upsert `labels` into the JSON text of a record that has a project key. No other value changes.

    Usually only the few bytes of the label object are replaced. If text search cannot safely locate
    that object, the whole record is rebuilt at several times the cost.
    """

    def upsert_labels(record: Column) -> Column:
        all_labels = F.to_variant_object(
            merged(get_resource_labels(record), labels.cast(MEMBERS))
        )
        resource = with_members(
            object_members(record, "resource"), {"labels": all_labels}
        )
        return with_members(object_members(record), {"resource": resource})

    return F.coalesce(
        merge_object_in_place(json, PROJECT_KEY, labels),
        transform_json(json, upsert_labels),
    )


def sorted_label_entries(labels: Column | str) -> Column:
    """Return the labels as an array sorted by key, which unlike a map can be compared and grouped."""
    return F.sort_array(F.map_entries(labels))


def sort_labels_by_key(labels: Column | str) -> Column:
    """Return the labels as a non-null map sorted by key, so that equal label sets produce the same record shape."""
    return F.map_from_entries(sorted_label_entries(or_no_labels(labels)))


def format_labels(labels: Column | str) -> Column:
    """Format labels as comma-separated `key=value` pairs sorted by key. For display only: nothing is escaped."""
    return F.array_join(
        F.transform(
            sorted_label_entries(labels),
            lambda label: F.concat_ws("=", label.key, label.value),
        ),
        ",",
    )


@cache
def json_labels_text(json: str) -> Column:
    """Apply `format_labels` to the string labels in a record's JSON text, without materializing other fields."""
    return format_labels(
        filter_string_labels(
            get_resource_labels(parse_projected_record(F.col(json), [OWN_LABELS]))
        )
    )
