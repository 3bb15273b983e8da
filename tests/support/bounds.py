"""Assertions for queries with approximate or timing-dependent output. Each check is named after its query."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from logloom.reports.anomalies import MIN_SCORE
from tests.support import rules
from tests.support.expected import PRINCIPAL, SERVICE, lag_of
from tests.support.inputs import distinct


def _is_within_tolerance(estimate, exact_count):
    return estimate >= 1 and abs(estimate - exact_count) <= max(3, 0.1 * exact_count)


def approx_field_cardinality(data, rows):
    strings_by_path = {
        rules.format_path(keys): strings
        for keys, values in rules.group_values_by_path(
            m.record for m in data.readable
        ).items()
        if (
            strings := [
                item
                for value in values
                for item in rules.get_non_null_items(value)
                if isinstance(item, str)
            ]
        )
    }
    assert sorted((path, n) for path, n, _ in rows) == sorted(
        (path, len(strings)) for path, strings in strings_by_path.items()
    )
    assert all(
        _is_within_tolerance(estimate, len(set(strings_by_path[path])))
        for path, _, estimate in rows
    )


def approx_callers_by_label(data, rows):
    callers = defaultdict(list)
    for m in data.matched:
        if (principal := rules.string(m.record, PRINCIPAL)) is not None:
            for label in data.listed[m.key].items():
                callers[*label, m.day].append(principal)
                callers[*label, None].append(principal)
    assert Counter(row[:4] for row in rows) == Counter(
        (*key, len(principals)) for key, principals in callers.items()
    )
    assert all(_is_within_tolerance(row[4], len(set(callers[row[:3]]))) for row in rows)


def approx_lag_quantiles(data, rows):
    messages_with_lag = (m for m in data.readable if lag_of(m) is not None)
    by_service = rules.group_by(
        messages_with_lag, lambda m: rules.string(m.record, SERVICE)
    )
    assert Counter(row[:2] for row in rows) == Counter(
        (name, len(messages)) for name, messages in by_service.items()
    )
    for service, n, *estimates in rows:
        lags = sorted(map(lag_of, by_service[service]))
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in lags[
                    max(math.floor((q - 0.002) * n) - 1, 0) : math.ceil((q + 0.002) * n)
                    + 1
                ]
            )


def approx_noisy_projects_stream(data, rows):
    message_counts = Counter(m.key for m in data.keyed)
    total = message_counts.total()
    reported_keys = [row[0] for row in rows]
    assert len(set(reported_keys)) == len(reported_keys)
    assert {key for key, n in message_counts.items() if n >= 0.01 * total} <= set(
        reported_keys
    )
    for key, estimate, is_listed, team in rows:
        assert (
            message_counts[key] >= 0.005 * total
            and abs(estimate - message_counts[key]) <= 0.005 * total
        )
        assert (is_listed, team) == (key in data.listed, data.team(key))


def sampled_schema(data, rows):
    path_counts = Counter()
    type_counts = defaultdict(Counter)
    for m in distinct(data.readable):
        values_by_path = {
            rules.format_path(keys): values
            for keys, values in rules.group_values_by_path([m.record]).items()
        }
        path_counts.update(values_by_path.keys())
        for path, values in values_by_path.items():
            type_counts[path].update(set().union(*map(rules.types_of, values)))
    assert (
        {path for path, n in path_counts.items() if n >= 200}
        <= {row[0] for row in rows}
        <= set(path_counts)
    )
    for path, estimate, types in rows:
        assert (
            estimate % 10 == 0
            and abs(estimate - path_counts[path])
            <= 18 * math.sqrt(path_counts[path]) + 30
        )
        common_types = {name for name, n in type_counts[path].items() if n >= 200}
        assert common_types <= set(types.split(",")) - {""} <= set(type_counts[path])


def suggest_team_labels(data, rows):
    message_counts = Counter(m.key for m in distinct(data.matched))
    teams = {key: data.team(key) or None for key in message_counts}
    assert Counter(row[:3] for row in rows) == Counter(
        (key, teams[key], n) for key, n in message_counts.items()
    )
    team_sizes = Counter(team for team in teams.values() if team)
    for _, team, _, suggested, confidence in rows:
        candidates = team_sizes - Counter([team])
        assert (
            (suggested in candidates and 0 <= confidence <= 1)
            if candidates
            else (suggested, confidence) == (None, None)
        )

    held_out = [
        (team, suggested) for _, team, n, suggested, _ in rows if team and n >= 5
    ]
    if len(held_out) >= 50:
        majority_baseline = max(Counter(team for team, _ in held_out).values())
        assert sum(
            team == suggested for team, suggested in held_out
        ) - majority_baseline >= 0.2 * len(held_out)


def recover_with_concurrent_writers(data, rows):
    failures_by_id = {f.failure_id: f for f in data.failed}
    assert sorted(row[:2] for row in rows) == sorted(
        (f.failure_id, f.destination) for f in data.failed
    )
    deterministic_schemas = {}
    for table_name, table_failures in rules.group_by(
        data.failed, lambda f: f.destination
    ).items():
        # If all of a field's values infer to the same type, it doesn't matter which worker adds it. A field with
        # the placeholder's name may have been added as a STRING before any of its values arrived.
        schema = data.schemas.get(table_name, {})
        values_by_path = rules.group_values_by_path(f.record for f in table_failures)
        added_fields = rules.widen(schema, [f.record for f in table_failures])
        for keys in added_fields:
            values_by_path[keys] += [""] if keys[-1] == "__unknown__" else []
        deterministic_schemas[table_name] = schema | {
            keys: field
            for keys, field in added_fields.items()
            if all(rules.infer_field([v]) == field for v in values_by_path[keys])
        }
    for failure_id, destination, status, *_ in rows:
        record = failures_by_id[failure_id].record
        assert (status == "unreadable") == (record is None)
        assert status != "rejected" or rules.offences(
            record, deterministic_schemas[destination]
        )


def unusual_project_activity(data, rows):
    hourly_counts = Counter()
    for m in distinct(data.keyed):
        hour = rules.floor_time(m.publish_time, 3600)
        hourly_counts.update(
            [("project", m.key, hour), ("team", data.team(m.key), hour)]
        )
    assert (
        len({row[:3] for row in rows}) == len(rows) <= max(2, 0.01 * len(hourly_counts))
    ), "alerts must be rare"
    assert all(
        row[3] == hourly_counts[row[:3]] and row[-2] >= MIN_SCORE and row[-1]
        for row in rows
    )
