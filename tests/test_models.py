"""Tests for the team suggestion and anomaly detection models, using synthetic activity with known ground truth."""

from __future__ import annotations

from tests.support.build import timestamp_at, entry, make_message, write_tables
from tests.support.compare import QUERIES, collect_rows


def make_api_call_entry(project, method, granted=True, **labels):
    payload = {
        "serviceName": method[0],
        "methodName": method,
        "authorizationInfo": [{"granted": granted}],
    }
    return entry(project, labels, protoPayload=payload)


def test_team_suggestions_use_activity_without_label_leakage(spark, tmp_path):
    def get_suggestions(case_name, subject_team):
        service_by_project = {f"p{n}": "ab"[n % 2] for n in range(10)} | {
            "subject": "a",
            "unlabelled": "b",
            "stranger": "z",
        }
        labels_by_project = {
            f"p{n}": {"team": f"team-{'ab'[n % 2]}"} for n in range(10)
        } | {"subject": {"team": subject_team}}
        records = [
            make_api_call_entry(project, f"{service}{n % 2}", team=subject_team)
            for project, service in service_by_project.items()
            for n in range(6)
        ]
        data_dir = write_tables(
            tmp_path / case_name,
            log_messages=[make_message(i, record) for i, record in enumerate(records)],
            project_listings=[
                (i, project, labels_by_project.get(project))
                for i, project in enumerate(service_by_project)
            ],
        )
        return {
            row[0]: row[3:]
            for row in collect_rows(QUERIES["suggest_team_labels"](spark, data_dir))
        }

    baseline = get_suggestions("right", "team-a")
    mislabelled = get_suggestions("wrong", "team-b")
    assert (
        baseline["subject"] == mislabelled["subject"]
        and baseline["subject"][0] == "team-a"
    )
    assert baseline["unlabelled"][0] == "team-b"
    assert baseline["stranger"] == ("team-a", 6 / 11)


def test_flags_only_injected_anomalies(spark, tmp_path):
    projects = [f"p{n}" for n in range(20)]

    def make_baseline_calls(hour):
        steady_calls = [
            make_api_call_entry(project, "read")
            for project in projects
            for _ in range(5)
        ]
        return (
            steady_calls
            + [make_api_call_entry("bursty", "read")] * (1, 100)[hour % 2]
            + [make_api_call_entry("large", "read")] * 200
        )

    calls_by_hour = [
        make_baseline_calls(0),
        make_baseline_calls(1) + [make_api_call_entry("p1", "read")] * 100,
        make_baseline_calls(2) + [make_api_call_entry("p2", "read", granted=False)] * 8,
        make_baseline_calls(3) + [make_api_call_entry("p3", "wipe")] * 8,
        make_baseline_calls(4)[:-199],
        make_baseline_calls(5)[:-300],
    ]
    history = [
        {**record, "timestamp": timestamp_at(hours=hour).isoformat()}
        for hour in range(-400, 0)
        for record in make_baseline_calls(hour)
    ]
    records = [
        (hour, record) for hour, calls in enumerate(calls_by_hour) for record in calls
    ]
    messages = [
        make_message(i, record, timestamp_at(hours=hour))
        for i, (hour, record) in enumerate(records)
    ]
    data_dir = write_tables(
        tmp_path,
        stored_logs=list(enumerate(history)),
        log_messages=messages + messages[:1] * 200,
        project_listings=[
            (n, project, {"team": f"t{n % 2}"}) for n, project in enumerate(projects)
        ],
    )
    anomalies_df = QUERIES["unusual_project_activity"](spark, data_dir).select(
        "scope", "name", "hour_start", "reasons"
    )
    assert sorted(collect_rows(anomalies_df)) == [
        ("project", "large", timestamp_at(hours=4), "volume_drop"),
        ("project", "large", timestamp_at(hours=5), "volume_drop"),
        ("project", "p1", timestamp_at(hours=1), "volume_surge"),
        ("project", "p2", timestamp_at(hours=2), "denials"),
        ("project", "p3", timestamp_at(hours=3), "new_methods"),
        ("team", "t0", timestamp_at(hours=2), "denials"),
        ("team", "t1", timestamp_at(hours=3), "new_methods"),
    ]
