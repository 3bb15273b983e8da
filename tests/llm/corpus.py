"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq

from logloom.frames import create_local_df

SYLLABLES = {
    "aa": "ka ki ku ma mi mo na nu ta to".split(),
    "bb": "brel dorf gesch hütt lich pfer schw ung".split(),
    "cc": "да ло ми ре сто ка ну вер".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "node",
    "pack",
    "row",
    "row_key",
    "bucket",
    "score",
    "leaks",
    "edits",
    "fingerprint",
    "rate",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "\x00\x00",
    "12345 !!!",
    "naïve 😀 ÉCOLE x y\x0bz\x0cw\r\nv",
]


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_test_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to test for column name collisions."""
    rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_local_df(
        spark,
        rows,
        ", ".join([schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]),
    )


def get_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_rows(table_name, *columns):
    table = pq.read_table(
        f"{get_sample_dir()}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(node_ids, edges):
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(members) for node, members in components.items()}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
