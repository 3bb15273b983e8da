"""Brute-force expected results for queries with exact output. Each function is named after its query."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

from tests.support import rules
from tests.support.inputs import MAIN_TABLE, distinct
from tests.support.rules import (
    CONSTANTS,
    as_text,
    get,
    group_by,
    format_labels,
    offences,
    format_path,
    format_record_labels,
    string,
)

PRINCIPAL = "protoPayload.authenticationInfo.principalEmail"
SERVICE = "protoPayload.serviceName"
METADATA = "protoPayload.metadata"


def _get_rejection_reason(row, data):
    if row.record is None:
        return "unreadable"
    return (
        "missing_path"
        if row.key is None
        else None if row.key in data.listed else "unknown_project"
    )


def _count_distinct(items):
    return len(set(items) - {None})


def _get_typed_value(record, schema, path, *types):
    field = schema.get(tuple(path.split(".")))
    return (
        get(record, path)
        if field and field[0] in types and field[1] == "NULLABLE"
        else None
    )


def _get_parse_error(row):
    """Return the reason a message failed to parse, or None if it parsed."""
    if row.record is None:
        return (
            "bad_json"
            if row.data is None or row.data.decode(errors="ignore").encode() == row.data
            else "bad_utf8"
        )
    return None


def parse_messages(data):
    return [(m.message_id, _get_parse_error(m), m.record) for m in data.messages]


def enrich_logs(data):
    return [(m.message_id, m.publish_time, m.key, m.enriched) for m in data.matched]


def enrich_stream_to_log(data):
    return [
        (m.message_id, m.key, format_record_labels(m.enriched), m.enriched)
        for m in data.matched
    ]


def enrich_stream_exactly_once(data):
    return [
        (
            m.message_id,
            m.publish_time,
            m.enriched is not None,
            m.enriched and format_record_labels(m.enriched),
        )
        for m in distinct(data.messages)
    ]


def enrich_stream_with_current_labels(data):
    matched = (m for m in data.keyed if m.key in data.current)
    return [
        (
            m.message_id,
            m.key,
            format_record_labels(rules.enriched(m.record, data.current[m.key])),
        )
        for m in matched
    ]


def enrich_stream_with_refresh(data):
    for m in data.keyed:
        prior_updates = [
            update
            for update in data.updates.get(m.key, [])
            if update.changed_at <= m.publish_time
        ]
        update_id, labels = None, data.listed.get(m.key)
        if prior_updates:
            update_id = prior_updates[-1].update_id
            labels = None if prior_updates[-1].deleted else prior_updates[-1].labels
        if labels is None:
            yield m.message_id, m.key, update_id, "unknown_project", None
        else:
            yield m.message_id, m.key, update_id, "enriched", format_record_labels(
                rules.enriched(m.record, labels)
            )


def hold_for_new_projects_stream(data):
    for m in data.keyed:
        first_update = next(
            (update for update in data.updates.get(m.key, []) if not update.deleted),
            None,
        )
        deadline = m.publish_time + timedelta(minutes=10)
        if m.key in data.listed or (
            first_update and first_update.changed_at <= m.publish_time
        ):
            continue
        if first_update and first_update.changed_at <= deadline:
            labels = format_record_labels(rules.enriched(m.record, first_update.labels))
            yield m.message_id, m.key, "released", first_update.changed_at, labels
        else:
            yield m.message_id, m.key, "expired", deadline, None


def message_dead_letters(data):
    for m in data.messages:
        if reason := _get_parse_error(m) or _get_rejection_reason(m, data):
            yield m.message_id, reason, m.key, None if m.data is None else len(m.data)


def promote_attributes(data):
    for m in data.readable:
        region, version = (
            (m.attributes or {}).get(name) for name in ("region", "schema_version")
        )
        record = {
            **m.record,
            "attribute_region": region,
            "attribute_schema_version": version,
        }
        yield m.message_id, region, version, len(record), record


def enrich_keep_unmatched(data):
    for m in data.keyed:
        record = rules.enriched(m.record, data.listed.get(m.key, {}))
        yield m.message_id, m.key, m.key in data.listed, format_record_labels(
            record
        ), record


def enrich_all_or_nothing(data):
    for key, rows in group_by(data.messages, lambda m: (m.ordering_key, m.day)).items():
        rejected = sorted(
            (m.publish_time, m.message_id, _get_rejection_reason(m, data))
            for m in rows
            if _get_rejection_reason(m, data)
        )
        yield *key, len(rows), len(rejected), *(
            rejected[0][1:] if rejected else (None, None)
        ), (0 if rejected else len(rows))


def replay_unknown_projects(data):
    for m in data.keyed:
        if m.key in data.listed:
            continue
        if m.key in data.current:
            yield m.message_id, m.key, "enriched", format_record_labels(
                rules.enriched(m.record, data.current[m.key])
            )
        else:
            yield m.message_id, m.key, (
                "deleted" if m.key in data.updates else "unknown"
            ), None


def route_logs_by_team(data):
    partitions = group_by(
        data.matched,
        lambda m: (string(m.enriched, "resource.labels.team") or None, m.day),
    )
    return [
        (*key, len(rows), len(distinct(rows)), _count_distinct(m.key for m in rows))
        for key, rows in partitions.items()
    ]


def create_log_tables(data):
    for name, schema in data.schemas.items():
        table_metadata = (
            ("Enriched Logs Table", "development")
            if name == MAIN_TABLE
            else (None, None)
        )
        for siblings in group_by(schema, lambda keys: keys[:-1]).values():
            yield from (
                (name, format_path(keys), n, *schema[keys], *table_metadata)
                for n, keys in enumerate(siblings, 1)
            )


def load_stream_to_table(data):
    paths = (
        "insertId",
        "logName",
        "severity",
        "timestamp",
        "resource.labels.project_id",
        PRINCIPAL,
    )
    for m in data.readable:
        if not offences(m.record, data.declared):
            auth_checks = get(m.record, "protoPayload.authorizationInfo") or []
            n_granted = sum(get(check, "granted") is True for check in auth_checks)
            yield *(as_text(get(m.record, path)) for path in paths), len(
                auth_checks
            ), n_granted


def _widen_schema(schema, records):
    return schema | rules.widen(schema, records)


def load_stream_with_recovery(data):
    schema = _widen_schema(data.declared, [m.record for m in data.readable])
    for m in data.messages:
        if m.record is None:
            yield m.message_id, "unreadable", False
        else:
            route = "failed" if offences(m.record, data.declared) else "direct"
            yield m.message_id, route, not offences(m.record, schema)


def load_then_recover_stream(data):
    schema = _widen_schema(data.declared, [m.record for m in data.readable])
    for m in data.messages:
        if m.record is None:
            yield m.message_id, "unreadable", None, None
        elif violations := offences(m.record, schema):
            yield m.message_id, "rejected", *min(violations)
        else:
            yield m.message_id, (
                "recovered" if offences(m.record, data.declared) else "direct"
            ), None, None


def enrich_and_load_stream(data):
    schema = _widen_schema(data.declared, [m.enriched for m in data.matched])
    for m in data.messages:
        labels = (
            string(m.enriched, f"resource.labels.{key}")
            for key in ("team", "env", "seal_id")
        )
        loaded = m.enriched is not None and not offences(m.enriched, schema)
        yield m.message_id, _get_rejection_reason(
            m, data
        ) or "enriched", *labels, loaded


def enrich_and_load_backfill(data):
    schema = _widen_schema(data.declared, [m.enriched for m in data.matched])
    string_paths = [
        "insertId",
        *(
            f"resource.labels.{key}"
            for key in ("project_id", "team", "cost-center", "seal_id")
        ),
    ]
    for record in (
        m.enriched for m in data.matched if not offences(m.enriched, schema)
    ):
        latency = _get_typed_value(
            record, schema, "httpRequest.latency", "INTEGER", "FLOAT"
        )
        yield (
            *(
                as_text(_get_typed_value(record, schema, path, *rules.SCALAR_TYPES))
                for path in string_paths
            ),
            _get_typed_value(record, schema, "protoPayload.status.code", "INTEGER"),
            None if latency is None else float(latency),
        )


def failed_row_batches_stream(data):
    for (destination, start), rows in group_by(
        data.failed, lambda f: (f.destination, f.window)
    ).items():
        n_bytes = sum(len((f.payload or "").encode()) for f in rows)
        failure_ids = ",".join(map(str, sorted(f.failure_id for f in rows)))
        yield destination, start, start + timedelta(seconds=6), len(
            rows
        ), n_bytes, failure_ids


def _simulate_recovery(data, typed_times=False):
    """Yield (destination, window start, added fields, evolved schema, row statuses) per window, in time order."""
    schemas = defaultdict(dict, data.schemas)
    for (destination, start), rows in group_by(
        data.failed, lambda f: (f.destination, f.window)
    ).items():
        added_fields = rules.widen(
            schemas[destination], [f.record for f in rows], typed_times
        )
        schema = schemas[destination] = schemas[destination] | added_fields
        statuses = [
            (
                f,
                (
                    "unreadable"
                    if f.record is None
                    else "rejected" if offences(f.record, schema) else "loaded"
                ),
            )
            for f in rows
        ]
        yield destination, start, added_fields, schema, statuses


def recover_failed_rows(data):
    return [
        (f.failure_id, f.destination, f.window, status)
        for *_, rows in _simulate_recovery(data)
        for f, status in rows
    ]


def _parse_temporal_fields(record, schema, **paths):
    parsers = {"TIMESTAMP": rules.instant, "DATE": date.fromisoformat, "TIME": str}
    candidates = [
        (field_type, get(record, path), schema.get(tuple(path.split("."))))
        for field_type in paths
        for path in paths[field_type]
    ]
    return [
        (
            parsers[field_type](text)
            if isinstance(text, str) and field[0] == field_type
            else None
        )
        for field_type, text, field in candidates
    ]


def recover_with_typed_times(data):
    timestamp_paths = ["timestamp", f"{METADATA}.expireTime", f"{METADATA}.notBefore"]
    paths = {
        "TIMESTAMP": timestamp_paths,
        "DATE": [f"{METADATA}.billingDate"],
        "TIME": [f"{METADATA}.runAt"],
    }
    for *_, schema, rows in _simulate_recovery(data, typed_times=True):
        for f, status in rows:
            yield f.failure_id, f.destination, status, *_parse_temporal_fields(
                f.record if status == "loaded" else {}, schema, **paths
            )


def load_with_exported_schema(data):
    field_types = {
        "checksum": "NUMERIC",
        "spanId": "BYTES",
        METADATA: "RECORD",
        f"{METADATA}.billingDate": "DATE",
    }
    field_types |= {f"{METADATA}.runAt": "TIME", f"{METADATA}.notBefore": "TIMESTAMP"}
    field_types |= (
        {"receiveTimestamp": "TIMESTAMP"}
        if ("receiveTimestamp",) in data.declared
        else {}
    )
    schema = data.declared | {
        tuple(path.split(".")): (field_type, "NULLABLE")
        for path, field_type in field_types.items()
    }
    schema |= {
        ("insertId",): ("STRING", "REQUIRED"),
        ("timestamp",): ("TIMESTAMP", "REQUIRED"),
    }
    for m in data.messages:
        reasons = (
            ["unreadable"]
            if m.record is None
            else [reason for _, reason in offences(m.record, schema)]
        )
        record = {} if reasons else m.record
        checksum = (
            None
            if record.get("checksum") is None
            else Decimal(as_text(record["checksum"]))
        )
        temporal_values = _parse_temporal_fields(
            record,
            schema,
            TIMESTAMP=["timestamp", "receiveTimestamp"],
            DATE=[f"{METADATA}.billingDate"],
        )
        temporal_values += _parse_temporal_fields(
            record,
            schema,
            TIME=[f"{METADATA}.runAt"],
            TIMESTAMP=[f"{METADATA}.notBefore"],
        )
        yield m.message_id, min(reasons, default="loaded"), as_text(
            record.get("insertId")
        ), *temporal_values, checksum


def _iter_rescued_fields(record, schema, parent=(), pointer=""):
    """Yield (JSON pointer, path, value) for each rescued field, and None for each non-null scalar that fits the schema."""
    for key, value in record.items():
        keys = (*parent, key)
        field_pointer = f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}"
        if keys not in schema or not rules.accepts_value(schema[keys], value):
            yield field_pointer, format_path(keys), value
            continue
        for index, item in enumerate(value if isinstance(value, list) else [value]):
            item_pointer = (
                f"{field_pointer}/{index}" if isinstance(value, list) else field_pointer
            )
            yield from (
                _iter_rescued_fields(item, schema, keys, item_pointer)
                if isinstance(item, dict)
                else [None] * (item is not None)
            )


def salvage_failed_rows(data):
    for f in (f for f in data.failed if f.record is not None):
        schema = data.schemas.get(f.destination, {})
        fields = list(_iter_rescued_fields(f.record, schema))
        rescued = list(filter(None, fields))
        overflow = {pointer: value for pointer, _, value in rescued}
        severity = (
            None
            if "/severity" in overflow
            else as_text(
                _get_typed_value(f.record, schema, "severity", *rules.SCALAR_TYPES)
            )
        )
        paths = ",".join(sorted({path for _, path, _ in rescued}))
        yield f.failure_id, f.destination, severity, len(fields) - len(rescued), len(
            rescued
        ), paths, overflow


def migrate_log_table(data):
    for row in data.rows("stored_logs"):
        paths = (
            "timestamp",
            "receiveTimestamp",
            "protoPayload.requestMetadata.requestAttributes.time",
        )
        insert_id, raw_timestamps = row.entry["insertId"], [
            get(row.entry, path) for path in paths
        ]
        if insert_id is None or raw_timestamps[0] is None:
            yield row.row_id, "missing_required", insert_id, *[None] * 5
        elif any(
            text is not None and rules.instant(text) is None for text in raw_timestamps
        ):
            yield row.row_id, "type_conflict", insert_id, *[None] * 5
        else:
            for check in rules.get_non_null_items(
                get(row.entry, "protoPayload.authorizationInfo")
            ):
                del check["resourceAttributes"]
            values = [
                item
                for _, value in rules.walk_fields(row.entry)
                for item in rules.get_non_null_items(value)
            ]
            n_records = sum(isinstance(value, dict) for value in values)
            yield row.row_id, "migrated", insert_id, *map(
                rules.instant, raw_timestamps
            ), len(values) - n_records, n_records


def recovery_audit(data):
    for destination, start, added_fields, schema, rows in _simulate_recovery(data):
        status_counts = Counter(status for _, status in rows)
        outcome = (
            "complete"
            if status_counts["loaded"] == len(rows)
            else "partial" if status_counts["loaded"] else "failed"
        )
        counts = (
            len(rows),
            status_counts["loaded"],
            status_counts["rejected"],
            status_counts["unreadable"],
        )
        yield destination, start, *counts, len(added_fields), len(schema), outcome


def replay_rejected_rows(data):
    windows = list(_simulate_recovery(data))
    final_schemas = {destination: schema for destination, _, _, schema, _ in windows}
    for f in (f for *_, rows in windows for f, status in rows if status == "rejected"):
        violations = offences(f.record, final_schemas[f.destination])
        yield f.failure_id, f.destination, *(
            ("rejected", *min(violations)) if violations else ("loaded", None, None)
        )


def schema_history(data):
    versions = Counter()
    for destination, start, added_fields, _, _ in _simulate_recovery(data):
        versions[destination] += bool(added_fields)
        yield from (
            (destination, format_path(keys), *field, start, versions[destination])
            for keys, field in added_fields.items()
        )


def merge_schema(data):
    for name in {*data.schemas, *(f.destination for f in data.failed)}:
        schema = data.schemas.get(name, {})
        merged = _widen_schema(
            schema, [f.record for f in data.failed if f.destination == name]
        )
        yield from (
            (name, format_path(keys), *field, keys not in schema)
            for keys, field in merged.items()
        )


def append_with_new_fields(data):
    failed = [
        f for f in data.failed if f.destination == MAIN_TABLE and f.record is not None
    ]
    schema = _widen_schema(data.declared, [f.record for f in failed])
    rows = [("stored", row.row_id, row.entry) for row in data.stored]
    rows += [
        ("recovered", f.failure_id, f.record)
        for f in failed
        if not offences(f.record, schema)
    ]
    paths = ("insertId", "severity", "resource.labels.zone")
    for origin, source_id, record in rows:
        values = (
            _get_typed_value(record, schema, path, *rules.SCALAR_TYPES)
            for path in paths
        )
        auth_checks = get(record, "protoPayload.authorizationInfo") or []
        status_code = _get_typed_value(
            record, schema, "protoPayload.status.code", "INTEGER"
        )
        yield origin, source_id, *map(as_text, values), status_code, sum(
            get(c, "permissionType") is not None for c in auth_checks
        )


def enrich_stored_logs(data):
    for row in data.stored:
        matched = row.key in data.listed
        labels = (
            {**row.own, **data.listed[row.key], **CONSTANTS} if matched else row.own
        )
        passthrough_values = (
            get(row.entry, path)
            for path in ("insertId", "resource.type", "protoPayload.methodName")
        )
        yield row.row_id, matched, format_labels(labels), *passthrough_values


def relabel_changed_projects(data):
    for row in data.stored:
        if row.key in data.listed and row.key in data.current:
            old, new = (
                {**row.own, **snapshot[row.key], **CONSTANTS}
                for snapshot in (data.listed, data.current)
            )
            if old != new:
                yield row.row_id, row.key, format_labels(old), format_labels(new)


def _get_dedup_key(record):
    return as_text(record.get("insertId")), as_text(record.get("timestamp"))


def merge_messages_into_table(data):
    existing_keys = {_get_dedup_key(row.entry) for row in data.stored}
    yield from (
        ("stored", row.row_id, *_get_dedup_key(row.entry), row.entry["severity"])
        for row in data.stored
    )
    for m in sorted(data.readable, key=lambda m: (m.publish_time, m.message_id)):
        dedup_key = _get_dedup_key(m.record)
        if (
            not offences(m.record, data.declared)
            and None not in dedup_key
            and dedup_key not in existing_keys
        ):
            existing_keys.add(dedup_key)
            yield "inserted", m.message_id, *dedup_key, as_text(
                m.record.get("severity")
            )


def compact_log_table(data):
    rows_by_key = group_by(
        data.stored,
        lambda row: (
            row.row_id
            if None in _get_dedup_key(row.entry)
            else _get_dedup_key(row.entry)
        ),
    )
    for rows in rows_by_key.values():
        row = max(rows, key=lambda row: row.row_id)
        yield row.row_id, rules.extract_date(row.entry["timestamp"]), row.entry[
            "insertId"
        ], row.entry["severity"], len(rows)


def export_and_reload_json_files(data):
    for row in data.stored:
        values = [
            item
            for _, value in rules.walk_fields(row.entry)
            for item in rules.get_non_null_items(value)
        ]
        n_records = sum(isinstance(value, dict) for value in values)
        auth_checks = get(row.entry, "protoPayload.authorizationInfo")
        user_agent = get(
            row.entry, "protoPayload.requestMetadata.callerSuppliedUserAgent"
        )
        n_checks = None if auth_checks is None else len(auth_checks)
        yield row.row_id, *_get_dedup_key(row.entry), user_agent, n_checks, len(
            values
        ) - n_records, n_records


def reconcile_messages_with_table(data):
    published = group_by(
        data.readable,
        lambda m: (string(m.record, "insertId"), string(m.record, "timestamp")),
    )
    stored_counts = Counter(_get_dedup_key(row.entry) for row in data.stored)
    dedup_keys = [key for key in {*published, *stored_counts} if None not in key]
    for day, day_keys in group_by(
        dedup_keys, lambda key: rules.extract_date(key[1])
    ).items():
        presence_counts = Counter(
            (key in published, key in stored_counts) for key in day_keys
        )
        n_republished = sum(
            len(distinct(published.get(key, []))) > 1 for key in day_keys
        )
        n_duplicated = sum(stored_counts[key] > 1 for key in day_keys)
        yield day, presence_counts[True, True], presence_counts[
            True, False
        ], presence_counts[False, True], n_republished, n_duplicated


def declared_field_fill_rates(data):
    fill_counts = Counter()
    for row in data.stored:
        fill_counts.update(
            {
                keys
                for keys, value in rules.walk_fields(row.entry)
                if rules.get_non_null_items(value)
            }
        )
    return [
        (
            format_path(k),
            fill_counts[k],
            fill_counts[k] / len(data.stored) if data.stored else None,
        )
        for k in data.declared
    ]


def denied_permissions_by_team(data):
    auth_checks = [
        (row, c)
        for row in data.stored
        for c in rules.get_non_null_items(
            get(row.entry, "protoPayload.authorizationInfo")
        )
    ]
    for key, pairs in group_by(
        auth_checks, lambda pair: (data.team(pair[0].key), pair[1]["permission"])
    ).items():
        denied = [row for row, check in pairs if check["granted"] is not True]
        if denied:
            n_callers = _count_distinct(get(row.entry, PRINCIPAL) for row in denied)
            n_projects = _count_distinct(row.key for row in denied)
            yield *key, len(pairs), len(denied), len(denied) / len(
                pairs
            ), n_callers, n_projects


def top_callers_by_team(data):
    eligible_rows = [
        row
        for row in data.stored
        if data.team(row.key) and get(row.entry, PRINCIPAL) is not None
    ]
    for team, rows in group_by(eligible_rows, lambda row: data.team(row.key)).items():
        callers = group_by(rows, lambda row: get(row.entry, PRINCIPAL)).items()
        for rank, (principal, calls) in enumerate(
            sorted(callers, key=lambda item: (-len(item[1]), item[0]))[:10], 1
        ):
            yield team, rank, principal, len(calls), _count_distinct(
                row.key for row in calls
            ), len(calls) / len(rows)


def project_labels_snapshot(data):
    return [
        (
            key,
            rows[-1].listing_id,
            len(rows),
            len(data.listed[key]),
            format_labels(data.listed[key]),
        )
        for key, rows in group_by(data.listings, lambda row: row.project_id).items()
    ]


def upsert_project_labels_stream(data):
    for key, labels in data.current.items():
        last_update = data.updates.get(key, [None])[-1]
        yield key, format_labels(
            labels
        ), last_update and last_update.update_id, last_update and last_update.changed_at


def project_label_history(data):
    for key in {*data.listed, *data.updates}:
        labels_by_time = {None: data.listed.get(key)}
        labels_by_time |= {
            update.changed_at: None if update.deleted else update.labels
            for update in data.updates.get(key, [])
        }
        versions, previous_labels = [], None
        for changed_at, labels in labels_by_time.items():
            if labels != previous_labels:
                if previous_labels is not None:
                    versions[-1][3] = changed_at
                if labels is not None:
                    versions.append(
                        [
                            key,
                            len(versions) + 1,
                            changed_at,
                            None,
                            format_labels(labels),
                        ]
                    )
                previous_labels = labels
        yield from map(tuple, versions)


def stale_label_diff(data):
    for key in {*data.listed, *data.current}:
        old = data.listed.get(key, {})
        new = data.current.get(key, {})
        project_status = (
            "created"
            if key not in data.listed
            else "deleted" if key not in data.current else "kept"
        )
        for label in {*old, *new}:
            if old.get(label) != new.get(label):
                change_type = (
                    "added"
                    if label not in old
                    else "removed" if label not in new else "changed"
                )
                yield key, label, old.get(label), new.get(
                    label
                ), change_type, project_status


def unknown_projects_report(data):
    def normalize_key(key):
        return re.sub("[A-Z]", lambda match: match[0].lower(), key.strip(" "))

    projects_by_normalized_key = group_by(data.listed, normalize_key)
    for key, rows in group_by(
        (m for m in data.keyed if m.key not in data.listed), lambda m: m.key
    ).items():
        publish_times = [m.publish_time for m in rows]
        created_at = min(
            (u.changed_at for u in data.updates.get(key, []) if not u.deleted),
            default=None,
        )
        near_match = min(projects_by_normalized_key[normalize_key(key)], default=None)
        yield key, len(rows), len(distinct(rows)), min(publish_times), max(
            publish_times
        ), near_match, created_at


def silent_projects(data):
    messages_by_project = group_by(data.keyed, lambda m: m.key)
    max_publish_time = max((m.publish_time for m in data.messages), default=None)
    for key, labels in data.current.items():
        last_seen = max(
            (m.publish_time for m in messages_by_project[key]), default=None
        )
        if last_seen is None or last_seen <= max_publish_time - timedelta(hours=72):
            yield key, labels.get("team"), len(
                distinct(messages_by_project[key])
            ), last_seen


def label_coverage(data):
    message_counts = Counter(m.key for m in distinct(data.matched))
    label_rows = [
        (label, key, value)
        for key, labels in data.listed.items()
        for label, value in labels.items()
        if value
    ]
    for label, rows in group_by(label_rows, lambda row: row[0]).items():
        n_messages = sum(message_counts[key] for _, key, _ in rows)
        share = n_messages / message_counts.total() if message_counts else None
        yield label, len(rows), len(rows) / len(data.listed), _count_distinct(
            row[2] for row in rows
        ), n_messages, share


def _iter_label_sources(data, message):
    record_labels = message.record["resource"]["labels"]
    labels_by_source = {
        "record": record_labels,
        "project": data.listed[message.key],
        "constant": CONSTANTS,
    }
    for label in message.enriched["resource"]["labels"]:
        yield label, [
            (source, labels[label])
            for source, labels in labels_by_source.items()
            if label in labels
        ]


def label_override_report(data):
    overrides = defaultdict(list)
    for m in data.matched:
        for label, (*overridden, (final_source, final_value)) in _iter_label_sources(
            data, m
        ):
            for source, value in overridden:
                overrides[label, source, final_source].append(
                    (m.key, value != final_value)
                )
    return [
        (
            *key,
            len(rows),
            sum(changed for _, changed in rows),
            _count_distinct(project for project, _ in rows),
        )
        for key, rows in overrides.items()
    ]


def enrichment_schema_impact(data):
    undeclared_labels = defaultdict(list)
    for m in data.matched:
        for label, candidates in _iter_label_sources(data, m):
            if ("resource", "labels", label) not in data.declared:
                undeclared_labels[label].append((*candidates[-1], m.publish_time))
    for label, rows in undeclared_labels.items():
        sources, values, publish_times = zip(*rows)
        field_type, mode = rules.infer_field(values)
        counts = map(sources.count, ("record", "project", "constant"))
        yield label, len(rows), *counts, (
            "CONFLICT" if mode == "CONFLICT" else field_type
        ), min(publish_times)


def log_volume_by_label(data):
    for day, messages in group_by(distinct(data.matched), lambda m: m.day).items():
        total_bytes = sum(len(m.data) for m in messages)
        messages_by_label = defaultdict(list)
        for m in messages:
            for label, value in m.enriched["resource"]["labels"].items():
                if isinstance(value, str):
                    messages_by_label[label, value].append(m)
        for label, rows in messages_by_label.items():
            n_bytes = sum(len(m.data) for m in rows)
            yield day, *label, len(rows), n_bytes, _count_distinct(
                m.key for m in rows
            ), n_bytes / total_bytes


def deduce_schema(data):
    values_by_path = rules.group_values_by_path(m.record for m in data.readable)
    parents = {keys[:-1] for keys in values_by_path}
    for keys, values in values_by_path.items():
        field = rules.infer_field(values)
        yield format_path(keys), *field
        if field[0] == "RECORD" and keys not in parents:
            yield f"{format_path(keys)}.__unknown__", "STRING", "NULLABLE"


def _is_date(text):
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False


def deduce_temporal_types(data):
    for keys, values in rules.group_values_by_path(
        m.record for m in data.readable
    ).items():
        items = [item for value in values for item in rules.get_non_null_items(value)]
        if (
            keys not in data.declared
            and items
            and all(isinstance(text, str) for text in items)
        ):
            counts = {
                "DATE": sum(map(_is_date, items)),
                "TIME": sum(
                    rules.instant(f"2000-01-01T{text}Z") is not None and len(text) == 8
                    for text in items
                ),
                "TIMESTAMP": sum(rules.instant(text) is not None for text in items),
            }
            inferred_type = next(
                (name for name, n in counts.items() if n == len(items)), "STRING"
            )
            yield format_path(keys), len(items), *counts.values(), inferred_type


def _group_messages_by_path(messages, get_record):
    messages_by_path = defaultdict(list)
    for m in messages:
        for keys in {keys for keys, _ in rules.walk_fields(get_record(m))}:
            messages_by_path[keys].append(m)
    return messages_by_path


def field_profile(data):
    messages = distinct(data.readable)
    messages_by_path = _group_messages_by_path(messages, lambda m: m.record)
    for keys, values in rules.group_values_by_path(m.record for m in messages).items():
        modes = Counter(map(rules.mode_of, values))
        types = ",".join(sorted(set().union(*map(rules.types_of, values))))
        lengths = [
            len(item)
            for value in values
            for item in rules.get_non_null_items(value)
            if isinstance(item, str)
        ]
        counts = (
            len(messages_by_path[keys]),
            len(values),
            modes[None],
            modes["REPEATED"],
        )
        yield format_path(keys), *counts, types, max(lengths, default=None)


def column_name_problems(data):
    messages_by_path = _group_messages_by_path(
        distinct(data.matched), lambda m: m.enriched
    )
    sanitized_names = {
        keys: re.sub("[^A-Za-z0-9_]", "_", keys[-1]) for keys in messages_by_path
    }
    name_counts = Counter(
        (keys[:-1], name.lower()) for keys, name in sanitized_names.items()
    )
    for keys, name in sanitized_names.items():
        n_collisions = name_counts[keys[:-1], name.lower()] - 1
        if n_collisions or name != keys[-1]:
            yield format_path(keys), name.lower(), name != keys[-1], n_collisions, len(
                messages_by_path[keys]
            )


def schema_violations(data):
    return [
        (m.message_id, *violation)
        for m in distinct(data.readable)
        for violation in offences(m.record, data.declared)
    ]


def schema_drift_by_service(data):
    def get_group_key(m):
        return (
            m.day,
            string(m.record, SERVICE),
            (m.attributes or {}).get("schema_version"),
        )

    for key, rows in group_by(data.readable, get_group_key).items():
        violations = [offences(m.record, data.declared) for m in rows]
        path_counts = Counter(
            path for row_violations in violations for path, _ in row_violations
        )
        yield *key, len(rows), sum(map(bool, violations)), len(path_counts), min(
            path_counts, key=lambda p: (-path_counts[p], p), default=None
        )


def schema_fix_plan(data):
    violations = (offences(m.record, data.declared) for m in distinct(data.readable))
    missing_paths = [
        {path for path, _ in row_violations}
        for row_violations in violations
        if {reason for _, reason in row_violations} == {"unknown_field"}
    ]
    step = 0
    while fixable_counts := Counter(
        path for paths in missing_paths if len(paths) == 1 for path in paths
    ):
        best_path = min(fixable_counts, key=lambda path: (-fixable_counts[path], path))
        missing_paths = [
            paths - {best_path} for paths in missing_paths if paths != {best_path}
        ]
        step += 1
        yield step, best_path, fixable_counts[best_path], len(missing_paths)


def failed_row_examples(data):
    rows_by_violation = defaultdict(list)
    for f in data.failed:
        for violation in offences(f.record or {}, data.schemas.get(f.destination, {})):
            rows_by_violation[f.destination, *violation].append(f)
    for key, rows in rows_by_violation.items():
        yield from (
            (*key, n, f.failure_id, len(rows), f.payload)
            for n, f in enumerate(rows[:3], 1)
        )


def _has_schema_conflict(field, values):
    return (
        "CONFLICT" in rules.infer_field(values)
        if field is None
        else not all(rules.accepts_value(field, v) for v in values)
    )


def schema_conflicts(data):
    for destination, rows in group_by(data.failed, lambda f: f.destination).items():
        schema, variant_counts = data.schemas.get(destination, {}), Counter()
        for f in rows:
            pairs = [
                (keys, value)
                for keys, value in rules.walk_fields(f.record)
                if value is not None
            ]
            variant_counts.update(
                {
                    (k, t, rules.mode_of(v))
                    for k, v in pairs
                    for t in rules.types_of(v) or ["NONE"]
                }
            )
        conflicting_paths = {
            keys
            for keys, values in rules.group_values_by_path(
                f.record for f in rows
            ).items()
            if _has_schema_conflict(schema.get(keys), values)
        }
        for (keys, *variant), n in variant_counts.items():
            if keys in conflicting_paths:
                yield destination, format_path(keys), *variant, *schema.get(
                    keys, (None, None)
                ), n


def load_audit_stream(data):
    def get_load_status(m):
        if m.record is None:
            return "unreadable"
        return min(
            (reason for _, reason in offences(m.record, data.declared)),
            default="accepted",
        )

    for hour, rows in group_by(
        data.messages, lambda m: rules.floor_time(m.publish_time, 3600)
    ).items():
        status_counts = Counter(map(get_load_status, rows))
        counts = (
            status_counts[status]
            for status in ("accepted", "unknown_field", "type_conflict", "unreadable")
        )
        yield hour, len(rows), *counts, sum(len(m.data or b"") for m in rows)


def new_field_alerts_stream(data):
    for keys, rows in _group_messages_by_path(
        data.readable, lambda m: m.record
    ).items():
        if keys not in data.declared:
            occurrences = sorted((m.publish_time, m.message_id) for m in rows)
            yield format_path(keys), occurrences[0][0], occurrences[-1][0], occurrences[
                0
            ][1], len(rows)


def lag_of(message):
    event_time = rules.instant(message.record.get("timestamp"))
    return event_time and rules.to_microseconds(message.publish_time - event_time)


def severity_by_team_stream(data):
    def get_group_key(m):
        hour = rules.floor_time(rules.instant(m.record["timestamp"]), 3600)
        return (
            hour,
            string(m.enriched, "resource.labels.team"),
            string(m.record, "severity"),
        )

    groups = group_by(
        (m for m in distinct(data.matched) if lag_of(m) is not None), get_group_key
    )
    return [
        (*key, len(rows), sum(lag_of(m) > 60e6 for m in rows))
        for key, rows in groups.items()
    ]


def delivery_lag_by_service(data):
    for key, rows in group_by(
        distinct(data.readable), lambda m: (m.day, string(m.record, SERVICE))
    ).items():
        lags = sorted(lag for lag in map(lag_of, rows) if lag is not None)
        counts = (
            len(rows),
            len(rows) - len(lags),
            sum(lag < 0 for lag in lags),
            sum(lag > 60e6 for lag in lags),
        )
        yield *key, *counts, *(
            (lags[(len(lags) - 1) // 2], lags[-1]) if lags else (None, None)
        )
