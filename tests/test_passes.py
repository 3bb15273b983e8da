"""Tests that batches are not rescanned for metrics observed on write. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import pytest
from logloom.queries.dataset import Dataset
from logloom.streaming.enrich import enrich_stream
from logloom.streaming.runner import StreamOptions
from tests.support.build import append_parquet_file, entry, make_message, write_tables
from tests.support.compare import assert_same_rows, collect_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

CLEAN = [
    make_message(1, entry("p")),
    make_message(1, entry("p")),
    make_message(None, entry("p"), None),
    make_message(2, entry("p", new=1)),
]
SCHEMA_MISMATCHED = [
    make_message(1, entry("p", severity=[])),
    make_message(None, entry("p", severity={})),
]
UNMATCHED = [make_message(3, entry("unlisted")), make_message(4, {})]
UNREADABLE = [make_message(5, b"\xff"), make_message(6, b""), make_message(7, None)]
MIXED = CLEAN + SCHEMA_MISMATCHED + UNMATCHED + UNREADABLE


def dataset(spark, data_dir, messages):
    return Dataset(
        spark,
        write_tables(
            data_dir, log_messages=messages, project_listings=[(1, "p", {"team": "t"})]
        ),
    )


def run_with_deduplication(data, warehouse):
    options = StreamOptions(warehouse.checkpoint("job"))
    enrich_stream(
        data.message_stream, data.projects, warehouse, options, deduplicate=True
    )


def assert_ids(table, expected_ids):
    assert_same_rows(
        collect_rows(table.read().select("message_id")),
        [(message_id,) for message_id in expected_ids],
    )


def read_audit_counts(warehouse):
    return collect_rows(
        warehouse.load_audit.read().select("n_received", "n_loaded", "n_refused")
    )


def stop(*_, **__):
    raise OSError("stopped")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_does_not_call_count_or_is_empty(
    spark, setting, tmp_path, warehouse, broadcast_limit
):
    data = dataset(spark, tmp_path, (CLEAN + UNMATCHED + UNREADABLE) * 2)
    with setting(
        BROADCAST_THRESHOLD_KEY, broadcast_limit
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(data.message_stream), "count", stop)
        patch.setattr(type(data.message_stream), "isEmpty", stop)
        run_with_deduplication(data, warehouse)

    assert_ids(warehouse.enriched_log, [1, 2, None])
    assert_ids(warehouse.quarantine, [3, 4, 5, 6, 7])


@pytest.mark.parametrize("stopped_after", [None, "enriched_log", "quarantine"])
def test_deduplicates_ids_from_fully_quarantined_batch(
    spark, tmp_path, warehouse, stopped_after
):
    data = dataset(spark, tmp_path, UNMATCHED + UNREADABLE)
    if stopped_after:
        sink = getattr(warehouse, stopped_after)
        original_append = sink.append
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped"
        ):
            patch.setattr(
                sink,
                "append",
                lambda *args, **kwargs: stop(original_append(*args, **kwargs)),
            )
            run_with_deduplication(data, warehouse)
    run_with_deduplication(data, warehouse)

    append_parquet_file(tmp_path, "log_messages", CLEAN + UNMATCHED + UNREADABLE)
    run_with_deduplication(data, warehouse)
    assert_ids(warehouse.enriched_log, [1, 2, None])
    assert_ids(warehouse.quarantine, [3, 4, 5, 6, 7])
