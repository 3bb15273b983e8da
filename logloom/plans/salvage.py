"""Load the valid fields of failed rows without schema changes, storing the rest in an overflow column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import run_in_parallel, temporary_intermediates
from logloom.functions.conformance import drop_invalid_fields, extract_invalid_values
from logloom.operators.parse import parse_records
from logloom.plans.recover import (
    matches_destination,
    select_loadable_rows,
    partition_by_destination,
)
from logloom.schema import REQUIRED, SchemaError
from logloom.sinks.intake import new_input
from logloom.sinks.tables import Batch
from logloom.sinks.warehouse import Warehouse
from logloom.sources.schemas import get_destination_tables

SALVAGED = "salvaged"


def salvage_rows(
    failed_df: DataFrame, warehouse: Warehouse, batch: Batch | None = None
) -> None:
    """Append every parseable row to its `destination`, moving values that violate the schema to `overflow`.

    This also handles type conflicts that schema evolution cannot resolve. Missing tables are created with no fields,
    and malformed rows go to `rejected_rows`. Tables with REQUIRED fields raise `SchemaError`, as those could be null.
    """
    for batch_df, input_batch in new_input(
        "salvage", failed_df, warehouse.folder, batch
    ):
        with temporary_intermediates():
            _salvage(
                partition_by_destination(parse_records(batch_df, "payload", paths=())),
                warehouse,
                input_batch,
            )


def overflow_as_json(overflow: Column | str) -> Column:
    """Serialize `overflow` as a JSON object that maps each key's pointer to its value."""

    def format_member(item: Column) -> Column:
        return F.concat(
            F.btrim(F.to_json(F.array(item.pointer)), F.lit("[]")),
            F.lit(":"),
            item.json,
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(overflow, format_member), ","), F.lit("}")
    )


def _salvage(partitioned_df: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    loadable_df = select_loadable_rows(partitioned_df, SALVAGED)

    def append_to_table(name: str) -> None:
        table = warehouse.log_table(name)
        evolution = table.widen(batch, lambda _: ())
        if any(field.mode == REQUIRED for field in evolution.schema.by_keys().values()):
            raise SchemaError(
                f"{name} has REQUIRED fields, so parts of records cannot be loaded into it"
            )
        output_columns = {
            "entry": drop_invalid_fields(evolution.schema),
            "overflow": extract_invalid_values({name: evolution.schema}),
        }
        table.append_entries(
            loadable_df.filter(matches_destination(table)).withColumns(output_columns),
            batch,
            evolution,
        )

    run_in_parallel(
        warehouse.spark, append_to_table, get_destination_tables(partitioned_df)
    )
    warehouse.rejected_rows.append(
        partitioned_df.filter(F.col("reason").isNotNull()), batch
    )
