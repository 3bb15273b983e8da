"""Append many windows of rows at once, without letting one that cannot be written hold up the others."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.folders import Folder
from logloom.session import scratch_path
from logloom.sinks.log_table import LogTable, SchemaEvolution
from logloom.sinks.tables import Batch

# The error of each window that was left out, by its start in epoch seconds.
FailedWindows = dict[int, str]

_FAILED_WINDOWS_KEY = "failed_windows"

_log = logging.getLogger(__name__)


def append_windows(
    rows: DataFrame, table: LogTable, batch: Batch, widening: SchemaEvolution
) -> FailedWindows:
    """Append fitting records with a `window_start`. If that fails, append all windows but those that are to blame.

    These are found by writing halves of the rows to scratch space, and are noted with the batch, so a retry returns
    them again. A failure that no window is to blame for, such as a full disk under the table, is raised.
    """
    try:
        table.append_records(rows, batch, widening)
    except Exception:
        if table.has(batch) or _get_trial_write_error(rows.limit(0), table, widening):
            raise
        if not (failed := _find_unwritable_windows(rows, table, widening)):
            raise
        _log.exception("could not load %d windows of %s", len(failed), table.name)
        others = rows.filter(~F.unix_seconds("window_start").isin(list(failed)))
        table.append_records(
            others, batch, widening, {_FAILED_WINDOWS_KEY: list(failed.items())}
        )
    return failed_windows(table, batch)


def failed_windows(table: LogTable, batch: Batch) -> FailedWindows:
    """The windows that were left out of a batch of the table, by this attempt or an earlier one."""
    return dict(table.notes(batch).get(_FAILED_WINDOWS_KEY, ()))


def summarize_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]


def _find_unwritable_windows(
    rows: DataFrame, table: LogTable, widening: SchemaEvolution
) -> FailedWindows:
    if not (error := _get_trial_write_error(rows, table, widening)):
        return {}
    start = F.unix_seconds("window_start")
    first, last = rows.agg(F.min(start), F.max(start)).first()
    if first == last:
        return {first: error}
    early = start <= (first + last) // 2
    before, after = (
        _find_unwritable_windows(rows.filter(half), table, widening)
        for half in (early, ~early)
    )
    return before | after


def _get_trial_write_error(
    rows: DataFrame, table: LogTable, widening: SchemaEvolution
) -> str | None:
    folder = Folder(table.spark, scratch_path(table.spark, "trial"))
    try:
        LogTable(folder, table.name).append_records(rows, Batch("trial"), widening)
    except Exception as error:
        return summarize_error(error)
    finally:
        folder.remove()
    return None
