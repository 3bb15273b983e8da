"""Tests for job guarantees: idempotent reruns, failure handling, refreshes and side outputs."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logloom.folders import encode_folder_name
from logloom.frames import create_local_df
from logloom.functions.labels import json_labels_text
from logloom.operators.enrich import FAIL, enrich
from logloom.operators.windows import window_seconds, with_window
from logloom.plans import recover, stored, transfer
from logloom.queries.dataset import Dataset
from logloom.reports import access
from logloom.sinks import log_table
from logloom.sinks.tables import Batch, RowCountMismatchError
from logloom.sources import files
from logloom.sources.kafka import as_messages, topic_options
from logloom.streaming import monitors
from logloom.streaming.enrich import enrich_stream_as_published, enrich_stream_with_hold
from logloom.streaming.recover import recover_stream
from logloom.streaming.runner import StreamOptions
from tests.support import awkward, expected, rules
from tests.support.build import (
    append_parquet_file,
    timestamp_at,
    entry,
    make_failed_row,
    make_message,
    write_tables,
)
from tests.support.compare import QUERIES, assert_same_rows, collect_rows


@pytest.fixture
def data(spark, awkward_data):
    return Dataset(spark, awkward_data.folder)


def collect_sorted_column(df, column):
    return sorted(value for (value,) in collect_rows(df.select(column)))


def read_logged_teams(warehouse):
    team = F.regexp_extract(json_labels_text("record"), "team=(.*)", 1)
    return sorted(
        collect_rows(warehouse.enriched_log.read().select("message_id", team))
    )


def wait_until(condition, job):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline and not (job.done() and job.result() is None)
        time.sleep(0.2)


def test_unknown_project_raises_in_fail_mode(data):
    with pytest.raises(Exception, match="unknown project"):
        enrich(data.messages, data.projects, on_missing=FAIL).collect()


def test_enrich_supports_streaming_dataframes(data, awkward_data, tmp_path):
    enriched_df = enrich(data.message_stream, data.projects).filter("reason IS NULL")
    writer = enriched_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    output_df = data.spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_column(output_df, "message_id") == sorted(
        m.message_id for m in awkward_data.matched
    )


def test_running_stream_picks_up_label_changes(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        log_messages=[make_message(1, entry("p"))],
        project_listings=[(1, "p", {"team": "old"})],
    )
    data = Dataset(spark, data_dir)
    options = StreamOptions(warehouse.checkpoint("job"), interval_seconds=1)

    def load_updates():
        return files.read_updates(spark, data.path("project_updates"))

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            enrich_stream_as_published,
            data.message_stream,
            data.listings,
            load_updates,
            warehouse,
            options,
        )
        try:
            wait_until(warehouse.enriched_log.batches, job)
            append_parquet_file(
                data_dir,
                "project_updates",
                [(1, "p", timestamp_at(10), False, {"team": "new"})],
            )
            append_parquet_file(
                data_dir,
                "log_messages",
                [
                    make_message(2, entry("p"), timestamp_at(10)),
                    make_message(3, entry("p"), timestamp_at(9)),
                ],
            )
            wait_until(lambda: len(warehouse.enriched_log.batches()) == 2, job)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert read_logged_teams(warehouse) == [(1, "old"), (2, "new"), (3, "old")]


@pytest.mark.parametrize("order", [1, -1])
def test_enrich_with_hold_is_independent_of_update_order(
    spark, tmp_path, warehouse, order
):
    data_dir = write_tables(
        tmp_path,
        log_messages=[make_message(1, entry("soon")), make_message(2, entry("tardy"))],
    )

    def append_and_run(update, flush):
        append_parquet_file(data_dir, "project_updates", [update])
        data = Dataset(spark, data_dir)
        options = StreamOptions(warehouse.checkpoint("job"), flush=flush)
        enrich_stream_with_hold(
            data.message_stream, data.update_stream, data.listings, warehouse, options
        )
        return read_logged_teams(warehouse), collect_sorted_column(
            warehouse.quarantine.read(), "reason"
        )

    first = (2, "soon", timestamp_at(90), False, {"team": "first"})
    second = (1, "soon", timestamp_at(100), False, {"team": "second"})
    *earlier, last = [(3, "other", timestamp_at(days=1), True, None), second, first][
        ::order
    ]
    assert [append_and_run(update, flush=False) for update in earlier] == [([], [])] * 2
    assert append_and_run(last, flush=True) == ([(1, "first")], ["expired"])
    late_update = 4, "tardy", timestamp_at(600), False, {"team": "late"}
    assert append_and_run(late_update, flush=True) == ([(1, "first"), (2, "late")], [])


@pytest.mark.parametrize("order", [1, -1])
def test_window_recovery_is_order_independent_and_keeps_late_rows(
    spark, tmp_path, warehouse, order
):
    table = warehouse.log_table("logs.t")

    def append_and_run(failure_id, seconds, payload, flush):
        input_dir = append_parquet_file(
            tmp_path,
            "failed_rows",
            [make_failed_row(failure_id, table.name, seconds, payload)],
        )
        options = StreamOptions(warehouse.checkpoint("job"), flush=flush)
        recover_stream(files.stream_failed_rows(spark, input_dir), warehouse, options)
        return collect_sorted_column(table.read(), "source_id")

    *earlier, last = [(1, 0, {"a": 1}), (3, 100, {"b": 1}), (2, 1, {"a": 1.5})][::order]
    assert [append_and_run(*row, flush=False) for row in earlier] == [[], []]
    assert append_and_run(*last, flush=True) == [1, 2, 3]
    assert append_and_run(4, 2, {"c": True}, flush=True) == [1, 2, 3, 4]
    assert [field.type for field in table.schema().fields] == [
        "FLOAT",
        "INTEGER",
        "BOOLEAN",
    ]
    audit_df = warehouse.recovery_audit.read().select(
        "window_start", "n_in", "n_fields_added", "outcome"
    )
    assert sorted(collect_rows(audit_df)) == [
        (timestamp_at(0), 3, 2, "complete"),
        (timestamp_at(96), 1, 1, "complete"),
    ]


def test_recovery_stream_reads_backlog_before_closing_windows_by_wall_clock(
    spark, tmp_path, warehouse
):
    for failure_id, (seconds, value) in enumerate([(0, 1), *[(500, 2)] * 4, (1, 1.5)]):
        input_dir = append_parquet_file(
            tmp_path,
            "failed_rows",
            [make_failed_row(failure_id, "logs.t", seconds, {"a": value})],
        )
    stream = files.stream_failed_rows(spark, input_dir, max_files=1)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            recover_stream,
            stream,
            warehouse,
            StreamOptions(warehouse.checkpoint("job"), 1),
            0.1,
            0.01,
        )
        try:
            wait_until(warehouse.recovery_audit.batches, job)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_column(
        warehouse.log_table("logs.t").read(), "source_id"
    ) == list(range(6))


def test_concurrent_workers_preserve_all_fields_and_rows(spark, warehouse):
    failed_rows = [
        make_failed_row(n, "logs.t", 6 * n, {f"own{n}": n, "shared": {f"own{n}": [n]}})
        for n in range(24)
    ]
    windowed_df = with_window(
        create_local_df(spark, failed_rows, files.FAILED_ROW_COLUMNS)
    )
    recover.recover_with_workers(windowed_df, warehouse, 4, Batch("job"))
    table = warehouse.log_table("logs.t")
    loaded = sorted(collect_rows(table.read().select("source_id", F.to_json("entry"))))
    assert [(n, json.loads(text)) for n, text in loaded] == [
        (row[0], json.loads(row[3])) for row in failed_rows
    ]
    assert len(table.versions()) == 4


def test_alerts_once_per_new_field_path(spark, data, tmp_path, warehouse):
    for message_id, record in enumerate([{"a": 1}, {"a": 2, "b": {"c": None}}]):
        stream = files.stream_messages(
            spark,
            append_parquet_file(
                tmp_path, "log_messages", [make_message(message_id, record)]
            ),
        )
        monitors.track_new_fields(
            stream, data.declared, warehouse, StreamOptions(warehouse.checkpoint("job"))
        )
    assert collect_sorted_column(warehouse.table("field_alerts").read(), "path") == [
        "a",
        "b",
        "b.c",
    ]


def test_merge_messages_is_idempotent(data, awkward_data, warehouse):
    table = warehouse.log_table()
    stored.import_stored(data.stored, table)
    for batch_id in range(2):
        stored.merge_messages(data.messages, warehouse, table, Batch("job", batch_id))
    assert table.read().count() == len(
        list(expected.merge_messages_into_table(awkward_data))
    )


def test_relabel_is_idempotent_and_preserves_other_fields(data, warehouse):
    table = warehouse.labelled_logs
    table.replace(stored.label_stored(data.stored, data.projects))
    assert not stored.relabel(table, data.updates).isEmpty()
    batches = table.batches()
    assert stored.relabel(table, data.updates).isEmpty() and table.batches() == batches
    non_label_fields = F.col("entry").dropFields("resource.labels")
    assert_same_rows(
        collect_rows(table.read().select("row_id", non_label_fields)),
        collect_rows(data.stored.select("row_id", non_label_fields)),
    )


def test_relabelling_one_project_rewrites_only_one_file(spark, tmp_path, warehouse):
    rows = [(n, entry(f"p{n}")) for n in range(100)]
    listings = [(n, f"p{n}", {"team": "old"}) for n in range(100)]
    data = Dataset(
        spark, write_tables(tmp_path, stored_logs=rows, project_listings=listings)
    )
    table = warehouse.labelled_logs
    table.replace(stored.label_stored(data.stored, data.projects))
    for project in ("p1", "p2", "p1"):
        files_before = set(table.read().inputFiles())
        update = (
            1,
            project,
            timestamp_at(),
            False,
            {"team": f"new {table.batches()[0]}"},
        )
        stored.relabel(table, create_local_df(spark, [update], files.UPDATE_COLUMNS))
        assert (
            len(files_before ^ set(table.read().inputFiles())) == 2 < len(files_before)
        )
    assert collect_sorted_column(
        table.read().filter("entry.resource.labels.team != 'old'"), "row_id"
    ) == [1, 2]
    assert table.read().count() == 100
    assert [Path(path).name for path in warehouse.superseded_paths()] == [
        "batch=rewrite-00000001"
    ]


def test_compaction_is_idempotent_and_leaves_table_unchanged_on_failure(
    data, warehouse, monkeypatch
):
    table = stored.compact(data.stored, warehouse)
    compacted_entries = dict(collect_rows(table.read().select("row_id", "entry")))
    assert all(
        entry == compacted_entries.get(row_id, entry)
        for row_id, entry in collect_rows(data.stored)
    )
    assert collect_sorted_column(
        stored.compact(table.read(), warehouse).read(), "row_id"
    ) == sorted(compacted_entries)

    deduplicate = stored.without_copies
    monkeypatch.setattr(
        stored, "without_copies", lambda df: deduplicate(df).filter("row_id > 0")
    )
    with pytest.raises(RowCountMismatchError):
        stored.compact(data.stored, warehouse)
    assert collect_sorted_column(table.read(), "row_id") == sorted(compacted_entries)


def test_json_export_round_trips_and_import_is_atomic(data, warehouse, tmp_path):
    export_dir = str(tmp_path / "export")
    transfer.export_json(data.stored, data.declared, export_dir)
    transfer.import_json(export_dir, warehouse.log_table())
    assert_same_rows(
        collect_rows(warehouse.log_table().read().select("source_id", "entry")),
        collect_rows(data.stored),
    )
    with pytest.raises(FileExistsError):
        transfer.export_json(data.stored, data.declared, export_dir)

    Path(export_dir, "rows", "stray.json").write_text('{"row_id": 999, "entry": {}}\n')
    with pytest.raises(RowCountMismatchError):
        transfer.import_json(export_dir, warehouse.log_table("logs.second"))
    assert warehouse.log_table("logs.second").read().isEmpty()


def test_window_sizes_are_truncated_to_whole_seconds():
    assert [window_seconds(minutes) for minutes in (0.1, 0.25, 0.11, 1 / 60)] == [
        6,
        15,
        6,
        1,
    ]
    with pytest.raises(ValueError, match="shorter than one second"):
        window_seconds(0.01)


def test_windows_use_processing_time_without_time_column(spark):
    before = time.time()
    ((start, end),) = collect_rows(
        with_window(spark.range(1), time_column=None).select(
            "window_start", "window_end"
        )
    )
    assert (
        start.timestamp() % 6 == 0
        and start.timestamp() <= time.time()
        and before < end.timestamp()
    )


def test_merged_schema_files_list_existing_fields_first(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(Dataset, "scratch", lambda _, purpose: str(tmp_path / purpose))
    fields = collect_rows(QUERIES["merge_schema"](spark, awkward_data.folder))
    written_schemas = {
        file.stem: json.loads(file.read_text())
        for file in tmp_path.glob("warehouse/merged_schemas/*.json")
    }
    written_fields = [
        (name, rules.format_path(keys), *field)
        for name in written_schemas
        for keys, field in rules.read_schema(written_schemas[name]).items()
    ]
    assert_same_rows(
        written_fields, [(encode_folder_name(name), *rest) for name, *rest, _ in fields]
    )
    declared_names = [
        field["name"] for field in awkward_data.schema_files[awkward.MAIN]
    ]
    assert [field["name"] for field in written_schemas[awkward.MAIN]][
        : len(declared_names)
    ] == declared_names


def test_daily_caller_sketches_merge_over_date_range(spark, tmp_path):
    calls = [(day, f"user{n}") for day in range(4) for n in range(day, day + 3)]
    payloads = [
        (day, {"authenticationInfo": {"principalEmail": user}}) for day, user in calls
    ]
    messages = [
        make_message(n, entry("p", protoPayload=payload), timestamp_at(days=day))
        for n, (day, payload) in enumerate(payloads)
    ]
    data = Dataset(
        spark,
        write_tables(
            tmp_path,
            log_messages=messages,
            project_listings=[(1, "p", {"team": "red"})],
        ),
    )
    date_range = timestamp_at(days=1).date(), timestamp_at(days=2).date()
    estimates_df = access.estimate_callers(
        access.daily_caller_sketches(data.messages, data.projects), *date_range
    )
    counts = collect_rows(estimates_df.select("day", "n_rows", "est_principals"))
    assert set(counts) == {(date_range[0], 3, 3), (date_range[1], 3, 3), (None, 6, 4)}


def test_kafka_options_limit_offsets_per_trigger(spark):
    assert (
        0 < int(topic_options(spark, "broker", "topic")["maxOffsetsPerTrigger"]) < 10**8
    )
    assert topic_options(spark, "broker", "topic", 5)["maxOffsetsPerTrigger"] == "5"


def test_kafka_records_are_converted_to_messages(spark):
    kafka_schema = """key binary, value binary, partition int, offset bigint, timestamp timestamp,
        headers array<struct<key:string,value:binary>>"""
    records = [
        (b"r", b"{}", 0, 5, timestamp_at(), [("region", b"old"), ("region", b"north")]),
        (None, None, 1, 5, timestamp_at(), None),
    ]
    assert collect_rows(as_messages(create_local_df(spark, records, kafka_schema))) == [
        (5, timestamp_at(), "r", {"region": "north"}, b"{}"),
        (2**48 + 5, timestamp_at(), None, None, None),
    ]
