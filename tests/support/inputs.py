"""Load the Parquet tables in a data folder into plain Python objects."""

from __future__ import annotations

import json
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import rules

MAIN_TABLE = "enriched_logs.logs1"


class Inputs:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table):
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def messages(self):
        rows = self.rows("log_messages")
        for row in rows:
            row.record = rules.parse(row.data)
            row.key = rules.string(row.record, "resource.labels.project_id")
            row.day = row.publish_time.date()
            row.enriched = (
                rules.enriched(row.record, self.listed[row.key])
                if row.key in self.listed
                else None
            )
        return rows

    @cached_property
    def readable(self):
        return [row for row in self.messages if row.record is not None]

    @cached_property
    def keyed(self):
        return [row for row in self.messages if row.key is not None]

    @cached_property
    def matched(self):
        return [row for row in self.messages if row.enriched is not None]

    @cached_property
    def listings(self):
        return sorted(self.rows("project_listings"), key=lambda row: row.listing_id)

    @cached_property
    def listed(self):
        return {row.project_id: row.labels or {} for row in self.listings}

    @cached_property
    def updates(self):
        """Updates grouped by project ID, ordered by change time and then update ID."""
        rows = sorted(
            self.rows("project_updates"),
            key=lambda row: (row.changed_at, row.update_id),
        )
        for row in rows:
            row.labels = row.labels or {}
        return dict(rules.group_by(rows, lambda row: row.project_id))

    @cached_property
    def current(self):
        labels_by_project = self.listed | {
            key: None if latest.deleted else latest.labels
            for key, (*_, latest) in self.updates.items()
        }
        return {
            key: labels
            for key, labels in labels_by_project.items()
            if labels is not None
        }

    @cached_property
    def failed(self):
        rows = sorted(
            self.rows("failed_rows"), key=lambda row: (row.failed_at, row.failure_id)
        )
        for row in rows:
            row.record = rules.parse(row.payload)
            row.window = rules.floor_time(row.failed_at, 6)
        return rows

    @cached_property
    def stored(self):
        rows = self.rows("stored_logs")
        for row in rows:
            row.key = rules.get(row.entry, "resource.labels.project_id")
            record_labels = rules.get(row.entry, "resource.labels") or {}
            row.own = {
                key: value for key, value in record_labels.items() if value is not None
            }
        return rows

    @cached_property
    def schema_files(self):
        return {
            row.table_name: json.loads(row.schema_json)
            for row in self.rows("table_schemas")
        }

    @cached_property
    def schemas(self):
        return {
            name: rules.read_schema(fields)
            for name, fields in self.schema_files.items()
        }

    @property
    def declared(self):
        return self.schemas[MAIN_TABLE]

    def team(self, project_id):
        return self.listed.get(project_id, {}).get("team")


def distinct(messages):
    return list({row.message_id: row for row in messages}.values())
