"""Maintain the label lookup table from a stream of project updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.projects import last_updates, listing_as_updates
from logloom.sinks.summaries import SummaryTable
from logloom.sinks.warehouse import Warehouse
from logloom.sources.files import UPDATE_COLUMNS
from logloom.streaming.runner import StreamOptions, run_stream


def stream_label_updates(
    updates: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
) -> None:
    """Initialize the table from the project listing, then upsert each batch of updates.

    The latest update per project is kept regardless of arrival order. Deleted projects remain as
    tombstones, so that an older, late-arriving update cannot restore them.
    """
    table = _get_label_table(warehouse)
    if not table.batches():
        table.replace(listing_as_updates(listings))
    run_stream(updates, table.merge, options)


def read_active_projects(warehouse: Warehouse) -> DataFrame:
    """Return the current lookup table, with one row per non-deleted project."""
    table = _get_label_table(warehouse)
    batches = table.batches()
    if not batches:
        raise FileNotFoundError(
            f"no label table at {table.folder.path}; follow the project updates first"
        )
    return table.read(batches).filter(~F.col("deleted")).drop("deleted")


def _get_label_table(warehouse: Warehouse) -> SummaryTable:
    return warehouse.summary("project_labels", UPDATE_COLUMNS, last_updates, large=True)
