"""Export and import log tables as JSON Lines with a schema file.

<folder>/rows/           one line per row: {"row_id": ..., "entry": {...}}
<folder>/schema.json     the schema of `entry`
<folder>/manifest.json   the export ID and row count
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.folders import Folder
from logloom.functions.times import TIMESTAMP_FORMAT_OPTIONS
from logloom.plans.stored import arrival_day, get_entry_schema
from logloom.schema import Schema, SchemaError
from logloom.sinks.log_table import LogTable, SchemaEvolution
from logloom.sinks.tables import Batch, expect_row_count

IMPORTED = "imported"


def export_json(stored_df: DataFrame, schema: Schema, path: str) -> None:
    """Export (`row_id`, `entry`) rows to a new directory, published atomically once complete."""
    if get_entry_schema(stored_df).missing_from(schema):
        raise SchemaError(
            "the rows have fields that the schema file would not describe"
        )

    def write_export(staging: Folder) -> None:
        stored_df.select("row_id", "entry").write.options(
            **TIMESTAMP_FORMAT_OPTIONS
        ).json((staging / "rows").path)
        (staging / "schema.json").write_text(schema.to_json())
        (staging / "manifest.json").write_json(
            {"id": uuid.uuid4().hex, "n_rows": stored_df.count()}
        )

    if not Folder(stored_df.sparkSession, path).publish(write_export):
        raise FileExistsError(path)


def import_json(path: str, table: LogTable) -> None:
    """Append an export to a table idempotently. A malformed line or missing row fails the load and commits no rows."""
    folder = Folder(table.spark, path)
    schema = Schema.from_json((folder / "schema.json").read_text())
    manifest = (folder / "manifest.json").read_json()
    read_schema = StructType().add("row_id", "long").add("entry", schema.to_spark())
    exported_df = table.spark.read.schema(read_schema).json(
        (folder / "rows").path, mode="FAILFAST"
    )
    table.declare(schema)
    table.append_entries(
        exported_df.withColumns(
            {
                "origin": F.lit(IMPORTED),
                "source_id": F.col("row_id"),
                "day": arrival_day(schema),
            }
        ),
        Batch(IMPORTED).part(manifest["id"]),
        SchemaEvolution(schema),
        check=expect_row_count(manifest["n_rows"]),
    )
