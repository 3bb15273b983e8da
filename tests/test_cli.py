"""End-to-end tests for every CLI command, chained as an operator would run them."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.cli import main
from logloom.cli.commands import COMMANDS
from tests.support.build import (
    AUDIT_FIELDS,
    append_parquet_file,
    timestamp_at,
    entry,
    field,
    make_message,
    write_tables,
)
from tests.support.compare import collect_rows


@pytest.fixture
def run(spark, tmp_path, warehouse, capsys):
    """Provide a CLI runner that expands `{name}` path placeholders and returns the command's stdout."""
    data_dir = write_tables(
        tmp_path / "input data",
        log_messages=[
            make_message(
                1,
                entry("p", insertId="a", timestamp="t"),
                attributes={"region": "north"},
            ),
            make_message(2, entry("new", extra=1), router="other"),
            make_message(3, "junk", router="other"),
        ],
        project_listings=[(1, "p", {"team": "red"})],
        project_updates=[
            (1, "new", timestamp_at(5), False, {"team": "blue"}),
            (2, "p", timestamp_at(5), False, {"team": "pink"}),
        ],
        stored_logs=[
            (7, entry("p", insertId="b", timestamp="t")),
            (8, entry("p", insertId="b", timestamp="t")),
        ],
    )
    (tmp_path / "schema.json").write_text(json.dumps(AUDIT_FIELDS))
    paths = {path.stem: path for path in Path(data_dir).iterdir()} | {
        "data": data_dir,
        "tmp": tmp_path,
    }

    def run_command(line):
        argv = [arg.format(**paths) for arg in line.split()]
        takes_warehouse = any(flag == "--warehouse" for flag, _ in COMMANDS[argv[0]][1])
        main(argv + ["--warehouse", warehouse.folder.path] * takes_warehouse, spark)
        return capsys.readouterr().out

    return run_command


def read_logged_values(warehouse, json_path="$.resource.labels.team"):
    return sorted(
        collect_rows(
            warehouse.enriched_log.read().select(
                "message_id", F.get_json_object("record", json_path)
            )
        )
    )


def read_loaded_rows(table):
    return sorted(collect_rows(table.read().select("source_id", "origin")))


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: logloom {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "recover --input {failed_rows} --window-minutes 0.01",
        "enrich --input {log_messages} --labels novalue",
        "create-table --schema-file {tmp}/broken.json",
        "monitor fit --input {log_messages}",
        "show-schema",
    ],
)
def test_invalid_options_exit_before_writing(run, tmp_path, warehouse, line):
    (tmp_path / "broken.json").write_text('[{"name": "a", "type": "RECORD"}]')
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert not warehouse.folder.exists()


def test_create_load_recover_and_query_with_sql(run, spark, warehouse):
    table = warehouse.log_table("audit.events")
    table_args = "--dataset audit --table events"
    run(
        f"create-table {table_args} --schema-file {{tmp}}/schema.json --description Events --labels owner=ops"
    )
    assert pq.read_table(table.folder.path).schema.field("entry").type.names == [
        f["name"] for f in AUDIT_FIELDS
    ]
    run(f"register-table {table_args}")
    run(
        f"load {table_args} --input {{log_messages}} --schema-file {{tmp}}/schema.json --once"
    )
    run("recover --input {tmp}/warehouse/failed_rows --schemas {table_schemas} --drain")
    run(f"create-table {table_args} --schema-file {{tmp}}/schema.json")
    run(f"register-table {table_args}")

    assert read_loaded_rows(table) == [(1, "direct"), (2, "recovered")]
    added_field = {"name": "extra", "type": "INTEGER", "mode": "NULLABLE"}
    assert json.loads(run(f"show-schema {table_args}")) == [*AUDIT_FIELDS, added_field]
    assert collect_rows(
        spark.sql("SELECT insertId, extra FROM audit.events ORDER BY extra")
    ) == [("a", None), (None, 1)]
    assert spark.catalog.getTable("audit.events").description == "Events"
    assert ("owner", "ops") in collect_rows(
        spark.sql("SHOW TBLPROPERTIES audit.events")
    )


def test_enrich_with_constant_labels_and_replay(run, warehouse):
    for _ in range(2):
        run(
            "enrich --input {log_messages} --listing {project_listings} --labels env=test --attributes region --once"
        )
    ((_, record),) = read_logged_values(warehouse, "$")
    labels = {"team": "red", "env": "test"}
    assert json.loads(record) == entry(
        "p", labels, insertId="a", timestamp="t", attribute_region="north"
    )
    run("replay-unknown --updates {project_updates}")
    assert read_logged_values(warehouse) == [(1, "red"), (2, "blue")]
    assert "/quarantine/batch=" in run("list-superseded")


@pytest.mark.parametrize(
    ("lines", "teams"),
    [
        (
            ["follow-labels {labels} --once", "enrich {input} --deduplicate --once"],
            [(1, "pink"), (2, "blue")],
        ),
        (["enrich-as-published {input} {labels} --once"], [(1, "red")]),
        (["enrich-with-hold {input} {labels} --drain"], [(1, "red"), (2, "blue")]),
        (["enrich-strictly {input} --listing {project_listings}"], [(1, "red")]),
    ],
)
def test_enrichment_commands_assign_expected_teams(run, warehouse, lines, teams):
    for line in lines:
        line = line.replace(
            "{labels}", "--listing {project_listings} --updates {project_updates}"
        )
        run(line.replace("{input}", "--input {log_messages}"))
    assert read_logged_values(warehouse) == teams


@pytest.mark.parametrize(
    ("line", "new_field"),
    [
        ("load --recover --attributes region --once", "attribute_region"),
        ("enrich-and-load --listing {project_listings} --once", "resource.labels.team"),
        ("backfill --listing {project_listings}", "resource.labels.seal_id"),
    ],
)
def test_load_commands_evolve_table_schema(run, warehouse, line, new_field):
    run(line + " --input {log_messages} --schema-file {tmp}/schema.json")
    assert (
        warehouse.log_table().read().filter(f"entry.{new_field} IS NOT NULL").count()
        == 1
    )


def test_import_merge_and_copy_a_table(run, warehouse):
    run("import-stored --stored {stored_logs}")
    run("merge --input {log_messages}")
    run("export-json --output {tmp}/export")
    run("import-json --input {tmp}/export --table copy")
    assert read_loaded_rows(warehouse.log_table()) == [
        (1, "inserted"),
        (7, "stored"),
        (8, "stored"),
    ]
    copied_df = warehouse.log_table("enriched_logs.copy").read()
    assert collect_rows(copied_df.orderBy("source_id").select("entry.insertId")) == [
        ("b",),
        ("b",),
        ("a",),
    ]
    run("compact")
    compacted_df = (
        warehouse.table("compacted_logs").read().select("entry.insertId", "n_copies")
    )
    assert sorted(collect_rows(compacted_df)) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("seconds_between", [0, -100])
def test_compaction_keeps_latest_load_regardless_of_file_mtime(
    run, spark, warehouse, tmp_path, seconds_between
):
    table = warehouse.log_table(f"enriched_logs.t{-seconds_between}")
    touched_files = set()
    table_args = f"--table t{-seconds_between}"
    for i, severity in enumerate(["old", "older", "new"]):
        rows = [(9 - i, entry("p", insertId="a", timestamp="t", severity=severity))]
        run(
            f"import-stored {table_args} --stored {append_parquet_file(tmp_path / severity, 'stored_logs', rows)}"
        )
        for file in set(Path(table.folder.path).rglob("*.parquet")) - touched_files:
            os.utime(file, (timestamp_at(i * seconds_between).timestamp(),) * 2)
            touched_files.add(file)
    for lines in (["compact"], ["consolidate", "compact"]):
        for line in lines:
            run(line if line == "consolidate" else f"{line} {table_args}")
        assert collect_rows(
            warehouse.table("compacted_logs")
            .read()
            .select("entry.severity", "n_copies")
        ) == [("new", 3)]

    run(f"compact {table_args} --in-place")
    run(f"register-table {table_args}")
    assert collect_rows(spark.table(table.name).select("severity")) == [("new",)]
    assert (
        read_loaded_rows(table) == [(7, "stored")]
        and run("list-superseded").count(table.folder.path) == 4
    )


def test_salvage_then_migrate(run, warehouse, tmp_path):
    run("load --input {log_messages} --schema-file {tmp}/schema.json --once")
    run("salvage --input {tmp}/warehouse/failed_rows")
    assert read_loaded_rows(warehouse.log_table()) == [(1, "direct"), (2, "salvaged")]
    (tmp_path / "new.json").write_text(json.dumps([field("insertId", mode="REQUIRED")]))
    run("migrate --schema-file {tmp}/new.json")
    assert collect_rows(warehouse.log_table().read().select("entry")) == [
        ({"insertId": "a"},)
    ]


def test_accepts_json_lines_input(run, warehouse, tmp_path):
    encoded_payload = base64.b64encode(json.dumps(entry("p")).encode()).decode()
    envelope = {
        "message_id": 9,
        "publish_time": "2025-03-03T00:00:00Z",
        "data": encoded_payload,
    }
    (tmp_path / "messages.jsonl").write_text(json.dumps(envelope))
    (tmp_path / "projects.json").write_text(
        json.dumps({"listing_id": 1, "project_id": "p", "labels": {"team": "tan"}})
    )
    run("enrich --input {tmp}/messages.jsonl --listing {tmp}/projects.json --once")
    assert read_logged_values(warehouse) == [(9, "tan")]


def test_maintain_stored_logs(run, warehouse):
    run("label-stored --stored {stored_logs} --listing {project_listings}")
    run("relabel --updates {project_updates}")
    run("compact --stored {stored_logs}")
    assert collect_rows(
        warehouse.labelled_logs.read().select("entry.resource.labels.team")
    ) == [("pink",), ("pink",)]
    assert collect_rows(
        warehouse.table("compacted_logs").read().select("row_id", "n_copies")
    ) == [(8, 2)]


def test_monitor_route_and_query(run, warehouse, tmp_path):
    input_args = "--input {log_messages} --schema-file {tmp}/schema.json --listing {project_listings}"
    for monitor in ("fit", "new-fields", "severities", "traffic"):
        run(f"monitor {monitor} --once {input_args}")
    assert collect_rows(
        warehouse.table("hourly_fit").read().select("n_in", "n_accepted")
    ) == [(3, 1)]
    assert collect_rows(warehouse.table("new_fields").read().select("path")) == [
        ("extra",)
    ]
    run("batch-failures --input {failed_rows} --once")
    run("route --input {log_messages} --listing {project_listings}")
    assert collect_rows(warehouse.team_logs.read().select("team")) == [("red",)]
    assert "team=red" in run("query project_labels_snapshot --data-dir {data}")
    run("query message_dead_letters --data-dir {data} --output {tmp}/result")
    assert sorted(pq.read_table(tmp_path / "result")["reason"].to_pylist()) == [
        "bad_json",
        "unknown_project",
    ]
