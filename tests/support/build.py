"""Build small input tables for tests. All data is synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 3, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_LABELS = pa.map_(pa.string(), pa.string())


def field(name, field_type="STRING", *children, mode="NULLABLE"):
    return {
        "name": name,
        "type": field_type,
        "mode": mode,
        **({"fields": list(children)} if children else {}),
    }


def _make_record_field(name, *children, mode="NULLABLE"):
    return field(
        name,
        "RECORD",
        *(field(c) if isinstance(c, str) else c for c in children),
        mode=mode,
    )


AUDIT_FIELDS = [
    field("insertId"),
    field("logName"),
    _make_record_field(
        "protoPayload",
        _make_record_field("authenticationInfo", "principalEmail"),
        _make_record_field(
            "authorizationInfo",
            field("granted", "BOOLEAN"),
            "permission",
            _make_record_field("resourceAttributes", "__unknown__"),
            mode="REPEATED",
        ),
        "methodName",
        _make_record_field("requestMetadata", "callerIp", "callerSuppliedUserAgent"),
        "serviceName",
    ),
    _make_record_field(
        "resource",
        _make_record_field("labels", "method", "project_id", "service"),
        "type",
    ),
    field("severity"),
    field("timestamp"),
]


def _to_arrow_struct(fields):
    def to_arrow_field(spec):
        scalar_types = {"STRING": pa.string(), "BOOLEAN": pa.bool_()}
        element_type = (
            _to_arrow_struct(spec["fields"])
            if spec["type"] == "RECORD"
            else scalar_types[spec["type"]]
        )
        return spec["name"], (
            pa.list_(element_type) if spec["mode"] == "REPEATED" else element_type
        )

    return pa.struct(map(to_arrow_field, fields))


COLUMNS = {
    "log_messages": {
        "message_id": pa.int64(),
        "publish_time": _TIME,
        "ordering_key": pa.string(),
        "attributes": _LABELS,
        "data": pa.binary(),
    },
    "project_listings": {
        "listing_id": pa.int64(),
        "project_id": pa.string(),
        "labels": _LABELS,
    },
    "project_updates": {
        "update_id": pa.int64(),
        "project_id": pa.string(),
        "changed_at": _TIME,
        "deleted": pa.bool_(),
        "labels": _LABELS,
    },
    "failed_rows": {
        "failure_id": pa.int64(),
        "destination": pa.string(),
        "failed_at": _TIME,
        "payload": pa.string(),
    },
    "stored_logs": {"row_id": pa.int64(), "entry": _to_arrow_struct(AUDIT_FIELDS)},
    "table_schemas": {"table_name": pa.string(), "schema_json": pa.string()},
}


def timestamp_at(seconds=0.0, **timedelta_kwargs):
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def entry(project, labels=None, **members):
    """Build a log entry for a project, with optional extra labels and top-level fields."""
    return {
        "resource": {"type": "t", "labels": {"project_id": project, **(labels or {})}},
        **members,
    }


def make_message(message_id, data, publish_time=START, router=None, attributes=None):
    if isinstance(data, dict):
        data = json.dumps(data, ensure_ascii=False)
    return (
        message_id,
        publish_time,
        router,
        attributes,
        data.encode() if isinstance(data, str) else data,
    )


def make_failed_row(failure_id, destination, seconds, payload):
    return (
        failure_id,
        destination,
        timestamp_at(seconds),
        json.dumps(payload) if isinstance(payload, dict) else payload,
    )


def append_parquet_file(data_dir, table_name, rows):
    """Atomically add one Parquet file to a table's directory, as a producer would, and return the directory path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = COLUMNS[table_name]
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / f".{file_index:04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        staging_path,
    )
    # The streaming file source processes files in modification time order.
    os.utime(staging_path, (timestamp_at(file_index).timestamp(),) * 2)
    staging_path.rename(table_dir / staging_path.name[1:])
    return str(table_dir)


def write_tables(data_dir, **tables):
    """Write the input tables to `data_dir` and return its path.

    Omitted tables are empty, except `table_schemas`, which defaults to the main table's schema.
    """
    tables.setdefault(
        "table_schemas", [("enriched_logs.logs1", json.dumps(AUDIT_FIELDS))]
    )
    for table_name in COLUMNS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
