"""The warehouse layout and the schemas of tables shared between jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.folders import Folder, encode_folder_name
from logloom.session import configure_for_tables
from logloom.sinks.buckets import BucketedTable
from logloom.sinks.json_log import JsonLog, TeamLogs
from logloom.sinks.log_table import LogTable
from logloom.sinks.queues import Queue
from logloom.sinks.summaries import CombineFn, SummaryTable
from logloom.sinks.tables import Table
from logloom.sources.files import FAILED_ROW_COLUMNS, MESSAGE_COLUMNS

DEFAULT_DATASET = "enriched_logs"
DEFAULT_TABLE = "logs1"
LOG_TABLE = f"{DEFAULT_DATASET}.{DEFAULT_TABLE}"

# If a destination table rejected the message, `json` is the enriched record and `path` is the offending key.
QUARANTINE_COLUMNS = f"""
    {MESSAGE_COLUMNS}, reason string, project_id string, update_id bigint, destination string, path string, json string
"""
REJECTED_ROW_COLUMNS = (
    f"{FAILED_ROW_COLUMNS}, window_start timestamp, reason string, path string"
)
LOAD_AUDIT_COLUMNS = """
    load string, destination string, n_received bigint, n_loaded bigint, n_refused bigint,
    n_fields_added bigint, error string
"""
RECOVERY_AUDIT_COLUMNS = """
    destination string, window_start timestamp, n_in bigint, n_loaded bigint, n_rejected bigint, n_unreadable bigint,
    n_fields_added bigint, n_fields bigint, outcome string, error string
"""

# Number of micro-batches between rewrites of a large summary table.
MAX_PENDING_BATCHES = 30


class Warehouse:
    """The tables under one root folder, which must be on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_for_tables(spark)
        self.folder = Folder(spark, root)
        self._log_tables: dict[str, LogTable] = {}

        self.enriched_log = JsonLog(self.folder / "enriched_log")
        self.team_logs = TeamLogs(self.folder / "team_logs")
        self.quarantine = self.queue("quarantine", QUARANTINE_COLUMNS)
        self.failed_rows = Table(
            self.folder / "failed_rows", REJECTED_ROW_COLUMNS, sparse=True
        )
        self.rejected_rows = self.queue("rejected_rows", REJECTED_ROW_COLUMNS)
        self.labelled_logs = BucketedTable(self.folder / "labelled_logs", "project_id")
        self.load_audit = self.table("load_audit", LOAD_AUDIT_COLUMNS)
        self.recovery_audit = self.summary(
            "recovery_audit", RECOVERY_AUDIT_COLUMNS, _aggregate_audit_by_window
        )

    def table(
        self,
        name: str,
        columns: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        return Table(
            self.folder / encode_folder_name(name), columns, partition_by, sort_by
        )

    def queue(self, name: str, columns: str, sparse: bool = True) -> Queue:
        return Queue(self.folder / encode_folder_name(name), columns, sparse=sparse)

    def summary(
        self, name: str, columns: str, combine: CombineFn, large: bool = False
    ) -> SummaryTable:
        return SummaryTable(
            self.folder / encode_folder_name(name),
            columns,
            combine,
            MAX_PENDING_BATCHES if large else 0,
        )

    def log_table(self, name: str = LOG_TABLE) -> LogTable:
        """Return the destination table named `dataset.table`, which may not exist yet."""
        return self._log_tables.setdefault(
            name, LogTable(self.folder / "tables" / encode_folder_name(name), name)
        )

    def log_tables(self) -> list[LogTable]:
        """Return all existing destination tables."""
        folders = [
            self.folder / "tables" / name for name in (self.folder / "tables").names()
        ]
        return [
            self.log_table(name)
            for folder in folders
            if (name := LogTable.name_at(folder)) is not None
        ]

    def superseded_paths(self) -> list[str]:
        """Return the batch folders superseded by a rewrite, across all tables."""
        # Any other table may be a queue, which must retain its superseded folders until delivery completes.
        other_tables = [
            Queue(self.folder / name)
            for name in self.folder.names()
            if name != self.labelled_logs.folder.name
        ]
        tables = [self.labelled_logs, *other_tables, *self.log_tables()]
        return [path for table in tables for path in table.superseded_paths()]

    def consolidate(self) -> None:
        """Compact the small batches appended by streams. `failed_rows` is skipped because it is a streaming source."""
        shared_tables = [
            self.enriched_log,
            self.quarantine,
            self.rejected_rows,
            self.load_audit,
            self.recovery_audit,
        ]
        for table in [*shared_tables, *self.log_tables()]:
            table.consolidate()

    def checkpoint(self, job: str) -> str:
        return (self.folder / "checkpoints" / encode_folder_name(job)).path


def load_outcome(n_in: Column, n_loaded: Column) -> Column:
    return (
        F.when(n_loaded == n_in, "complete")
        .when(n_loaded == 0, "failed")
        .otherwise("partial")
    )


def _aggregate_audit_by_window(audit: DataFrame) -> DataFrame:
    """Aggregate audit rows by destination and window, since late rows and replays cause multiple loads per window."""
    count_columns = ("n_in", "n_loaded", "n_rejected", "n_unreadable", "n_fields_added")
    return audit.groupBy("destination", "window_start").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("n_fields").alias("n_fields"),
        load_outcome(F.sum("n_in"), F.sum("n_loaded")).alias("outcome"),
        F.max("error").alias("error"),
    )
