"""Migrate a destination table to a schema that retypes, requires or drops fields, which additive evolution cannot do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.folders import Folder
from logloom.frames import create_local_df, union_all
from logloom.functions.conformance import most_severe_violation
from logloom.functions.entries import find_cast_violations, cast_struct
from logloom.functions.records import once
from logloom.functions.times import TIMESTAMP_FORMAT_OPTIONS
from logloom.schema import Schema
from logloom.sinks.log_table import LogTable
from logloom.sinks.tables import Batch, Table, expect_row_count

# `json` holds the full entry in the old schema.
UNMIGRATED_COLUMNS = (
    "origin string, source_id bigint, day date, json string, path string, reason string"
)


def migrate_table(table: LogTable, schema: Schema) -> bool:
    """Rewrite the table with `schema`. Return False and change nothing if it already has that schema.

    Scalars are cast via their string representation. Rows that fail a cast or lack a REQUIRED field are quarantined
    (see `read_unmigrated_rows`). Readers see the old table until both outputs are written and their row counts add up
    to the original. Before migrating, stop all jobs that write to the table at a batch boundary.
    """
    old_schema, entry = table.schema(), F.col("entry")
    if schema == old_schema:
        return False
    new_entry = cast_struct(entry, old_schema.fields, schema.fields)
    violation = most_severe_violation(
        find_cast_violations(entry, old_schema.fields, schema.fields)
    )

    def write_migrated_rows(df: DataFrame, target: Table) -> None:
        validated_df = df.withColumn("offence", once(violation))
        batch = Batch("migrated")
        entry_json = F.to_json(
            entry, {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}
        ).alias("json")
        unmigrated_table = _get_unmigrated_table(target.folder)
        unmigrated_table.append(
            validated_df.filter(F.col("offence").isNotNull()).select(
                "*", entry_json, "offence.*"
            ),
            batch,
        )
        migrated_df = (
            validated_df.filter(F.col("offence").isNull())
            .withColumn("entry", new_entry)
            .drop("offence")
        )
        target.append(
            migrated_df,
            batch,
            check=expect_row_count(df.count() - unmigrated_table.read().count()),
        )

    table.migrate(schema, write_migrated_rows)
    return True


def read_unmigrated_rows(table: LogTable) -> DataFrame:
    """Return the rows quarantined by any migration of the table, with the `path` and `reason` of their violation."""
    unmigrated_dfs = [
        _get_unmigrated_table(folder).read() for folder in table.generations()[1:]
    ]
    return union_all(
        [create_local_df(table.spark, [], UNMIGRATED_COLUMNS), *unmigrated_dfs]
    )


def _get_unmigrated_table(generation: Folder) -> Table:
    return Table(generation / "_unmigrated", UNMIGRATED_COLUMNS, sparse=True)
