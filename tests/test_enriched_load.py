"""Tests for the fast path for loading enriched records. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import functions as F

from logloom.frames import create_local_df
from logloom.functions.entries import build_typed_entry
from logloom.operators.parse import with_record
from logloom.operators.validate import validate_records, validate_rewritten_records
from logloom.queries.dataset import Dataset
from logloom.schema import Schema
from tests.support.build import entry, field, make_message, write_tables
from tests.support.compare import collect_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

MESSAGES = [
    make_message(1, entry("p")),
    make_message(1, entry("p", severity=[])),
    make_message(None, entry("p")),
    make_message(None, entry("p", severity={})),
    make_message(2, entry("p", severity=2.50)),
    make_message(3, entry("unlisted")),
    make_message(4, b"\xff"),
]


def dataset(spark, data_dir):
    return Dataset(
        spark,
        write_tables(
            data_dir, log_messages=MESSAGES, project_listings=[(1, "p", {"team": "t"})]
        ),
    )


def assert_loaded_or_quarantined(warehouse):
    loaded = collect_rows(
        warehouse.log_table()
        .read()
        .select("source_id", "entry.resource.labels.team", "entry.severity")
    )
    assert sorted(loaded, key=str) == [
        (1, "t", None),
        (2, "t", "2.5"),
        (None, "t", None),
    ]
    quarantined = [bytes(row.data) for row in warehouse.quarantine.read().collect()]
    assert sorted(quarantined) == sorted(MESSAGES[i][-1] for i in (1, 3, 5, 6))


def test_fast_path_matches_full_validation_without_variant_parsing(spark, warehouse):
    scalars = [
        field("s"),
        field("S", "INTEGER"),
        field("f", "FLOAT"),
        field("b", "BOOLEAN"),
        field("d", "DATE"),
    ]
    nested = [
        field("r", "RECORD", *scalars),
        field("l", "RECORD", *scalars, mode="REPEATED"),
    ]
    fields = [
        *scalars,
        *nested,
        field("_corrupt_record"),
        field("é.\\u", mode="REPEATED"),
    ]
    values = r"""null true 0 -0 -0.0 7 0.1 1e2 9007199254740993 9223372036854775808 "" "NaN" "2025-03-03" "é😀\n\ud800"
        [] [null] ["x",null] {} {"s":"x","s":null} {"f":3,"S":4} [{"b":false},null,{}] {"new":1}""".split()
    texts = [
        f"{{{json.dumps(f['name'], ensure_ascii=False)} : {value}}}"
        for f, value in product(fields, values)
    ]
    texts += ['{"r":{"s":"x"},"r":{"b":true}}', "\n{ }\n", None]
    schema = Schema.from_json(json.dumps(fields))
    input_df = create_local_df(
        spark, [(text, None) for text in texts], "json string, reason string"
    ).repartition(2)

    def collect_results(validated_df):
        typed_entry = F.when(
            F.col("reason").isNull(), F.to_json(build_typed_entry(schema))
        )
        return sorted(
            collect_rows(validated_df.select("json", "reason", "path", typed_entry)),
            key=str,
        )

    fast_path_df = validate_rewritten_records(input_df, schema)
    assert collect_results(fast_path_df) == collect_results(
        validate_records(with_record(input_df), schema)
    )
    assert fast_path_df.filter("reason IS NULL AND record IS NULL").count() > 30
