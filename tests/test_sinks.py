"""Tests for table, queue and summary sinks under retries, failures and concurrent writes."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logloom.folders import Folder, encode_folder_name
from logloom.frames import create_local_df
from logloom.schema import FieldAddition, Schema
from logloom.sinks.summaries import SummaryTable, sum_by
from logloom.sinks.tables import Batch, ConcurrentRewriteError
from logloom.sinks.warehouse import Warehouse
from tests.support.build import timestamp_at
from tests.support.compare import collect_rows


def ids(table):
    return sorted(row.id for row in table.read().collect())


def refuse(_):
    raise RuntimeError("refused")


def test_append_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    assert table.append(spark.range(2), Batch("job", 0))
    assert not table.append(spark.range(5), Batch("job", 0))
    assert table.append(spark.range(1), Batch("other", 0))
    assert ids(table) == [0, 0, 1]


def test_empty_side_output_creates_no_batch_folder(spark, warehouse):
    queue = warehouse.queue("side", "id bigint")
    assert not queue.append(spark.range(5).filter("id < 0"), Batch("job"))
    assert queue.folder.exists() and queue.folder.names() == [] and ids(queue) == []


def test_consolidate_compacts_only_newly_appended_batches(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    for batch_id in range(6):
        table.append(spark.range(batch_id, batch_id + 1), Batch("job", batch_id))
        if batch_id % 3 == 2:
            table.consolidate()
    assert not table.append(spark.range(9), Batch("job", 5))
    assert table.batches() == [Batch("rewrite", 0), Batch("rewrite", 1)] and ids(
        table
    ) == list(range(6))


def test_queue_release_resumes_after_crash_without_copying_rows(spark, warehouse):
    queue = warehouse.queue("waiting", "id bigint")
    target = warehouse.table("target", "id bigint")
    queue.append(spark.range(4), Batch("job", 0))
    with pytest.raises(RuntimeError):
        queue.release("job", "id < 2", lambda df, batch: refuse(df))
    assert warehouse.superseded_paths() == [] and not list(
        Path(queue.folder.path).glob("*/_leaving")
    )
    queue.append(spark.range(1), Batch("job", 1))
    queue.release("job", "id = 3", target.append)
    assert (ids(queue), ids(target)) == ([0, 2], [0, 1, 3])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    table.append(spark.range(2), Batch("job", 0))
    with pytest.raises(RuntimeError):
        table.append(spark.range(5), Batch("job", 1), check=refuse)
    with pytest.raises(RuntimeError):
        table.replace(spark.range(5), check=refuse)
    assert ids(table) == [0, 1]
    assert spark.read.parquet(table.folder.path).count() == 2


def test_rewrite_preserves_concurrent_appends_and_reader_snapshots(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    table.append(spark.range(2), Batch("job", 0))
    snapshot_df = table.read()

    def filter_with_concurrent_append(df):
        table.append(spark.range(7, 8), Batch("job", 1))
        return df.filter("id > 0")

    table.rewrite(filter_with_concurrent_append)
    assert ids(table) == [1, 7]
    assert snapshot_df.count() == 2
    assert [Path(path).name for path in warehouse.superseded_paths()] == [
        "batch=job-00000000"
    ]


def test_second_concurrent_rewrite_to_commit_is_rejected(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    with pytest.raises(ConcurrentRewriteError):
        table.replace(spark.range(5), check=lambda _: table.replace(spark.range(1)))
    assert ids(table) == [0]


def test_publish_returns_false_on_rename_conflict(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path / "target"))
    assert folder.publish(lambda staging: (staging / "file").write_text("first"))
    original_exists = Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self: self.path != folder.path and original_exists(self),
    )
    assert not folder.publish(lambda staging: (staging / "file").write_text("second"))
    assert (folder / "file").read_text() == "first"


def test_schema_evolution_replans_after_concurrent_update(spark, warehouse):
    table = warehouse.log_table()
    concurrent_writer = Warehouse(spark, warehouse.folder.path).log_table()

    def propose_additions(schema):
        concurrent_writer.declare(
            Schema().widened([FieldAddition(("both",), "INTEGER", "NULLABLE")])
        )
        return [
            FieldAddition((key,), "STRING", "NULLABLE")
            for key in ("both", "mine")
            if key not in schema.paths()
        ]

    table.widen(Batch("job"), propose_additions)
    assert [
        (field.name, field.type) for field in concurrent_writer.schema().fields
    ] == [("both", "INTEGER"), ("mine", "STRING")]


def test_queue_settle_reuses_routing_decisions_after_crash(spark, warehouse):
    queue = warehouse.queue("waiting", "id bigint")
    target = warehouse.table("target", "id bigint")
    queue.append(spark.range(4), Batch("job"))

    def deliver_and_crash(df, batch):
        refuse(target.append(df, batch))

    with pytest.raises(RuntimeError):
        queue.settle(
            "job",
            lambda df: df.withColumn("leaves", F.when(df.id < 2, True)),
            deliver_and_crash,
        )
    for _ in range(2):
        queue.settle(
            "job", lambda df: df.withColumn("leaves", df.id.isin(0, 3)), target.append
        )
    assert (ids(queue), ids(target)) == ([2], [0, 1, 3])
    assert queue.batches() == [Batch("rewrite", 1)]


@pytest.mark.parametrize("max_pending", [0, 2])
def test_summary_merge_is_idempotent_per_batch(spark, warehouse, max_pending):
    table = SummaryTable(
        warehouse.folder / "sums", "id bigint, n bigint", sum_by("id"), max_pending
    )
    for batch_id in range(5):
        for _ in range(2):
            table.merge(
                spark.range(batch_id % 2 + 1).withColumn("n", F.lit(1)),
                Batch("job", batch_id),
            )
        assert len(table.batches()) <= max_pending + 1
    assert sorted(collect_rows(table.read())) == [(0, 5), (1, 2)]


def test_enriched_log_writes_one_json_line_per_record(spark, warehouse):
    text = '{\r\n "a": [1.0, 340282366920938463463374607431768211456],\n "b": "line\\nbreak"}'
    df = create_local_df(
        spark,
        [(1, timestamp_at(0.000001), text)],
        "message_id bigint, publish_time timestamp, json string",
    )
    log = warehouse.enriched_log
    log.append_enriched(df, Batch("job"))
    written = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(log.folder.path).glob("*/day=*/part-*")
    )
    (line,) = written.splitlines()
    envelope = {"message_id": 1, "publish_time": "2025-03-03T00:00:00.000001Z"}
    assert json.loads(line) == {**envelope, "record": json.loads(text)}
    ((publish_time, record),) = collect_rows(
        log.read().select("publish_time", "record")
    )
    assert (publish_time, json.loads(record)) == (
        timestamp_at(0.000001),
        json.loads(text),
    )


def test_encoded_folder_names_are_unique_and_path_safe():
    names = [
        "",
        ".",
        "..",
        "../x",
        "_hidden",
        "a/b",
        "a~2Fb",
        "*",
        "é",
        "é" * 200,
        "é" * 201,
    ]
    folders = [encode_folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert not any(
        folder[0] in "._" or set(folder) & set("/*") or len(folder) > 255
        for folder in folders
    )
