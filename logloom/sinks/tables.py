"""Parquet tables with idempotent writes, so a retried job never duplicates rows.

    <table>/batch=<writer>-<number>/     rows appended by one micro-batch or batch job
    <table>/batch=rewrite-<number>/      rows that replace the batches marked as `absorbed` in its metadata

Spark writes the files to a staging folder, which a rename commits. An existing batch is never written
again, and nothing is overwritten or deleted, so files never disappear during a running query.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.folders import Folder
from logloom.frames import create_local_df, to_struct_type

_PREFIX = "batch="
_NOTES = "_notes.json"
_REWRITE = "rewrite"

# Validates the staged rows before they are committed, and raises to abort the write.
WriteCheck = Callable[[DataFrame], None]


class ConcurrentRewriteError(RuntimeError):
    """Another job rewrote the table first. Nothing was changed; retry the operation."""


class RowCountMismatchError(RuntimeError):
    """The written row count does not match the input. The write was not committed."""


def expect_row_count(expected: int, count_column: Column | None = None) -> WriteCheck:
    """Return a write check that the row count, or the sum of `count_column` if given, equals `expected`."""

    def check(written_df: DataFrame) -> None:
        actual = (
            written_df.count()
            if count_column is None
            else written_df.agg(F.sum(count_column)).first()[0] or 0
        )
        if actual != expected:
            raise RowCountMismatchError(f"expected {expected} rows but wrote {actual}")

    return check


@dataclass(frozen=True, order=True)
class Batch:
    """Identifies one write. Each writer uses increasing batch numbers and reuses the same number on retry."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:08d}"

    @classmethod
    def parse(cls, name: str) -> Batch:
        writer, _, number = name.rpartition("-")
        return cls(writer, int(number))

    def part(self, label: str) -> Batch:
        """Return an identifier for one of several writes that this batch makes to the same table."""
        return Batch(
            f"{self.writer}.{hashlib.sha256(label.encode()).hexdigest()[:16]}",
            self.number,
        )


class TableSnapshot(NamedTuple):
    """A point-in-time view of a table: live and superseded batches, and the latest rewrite with its metadata."""

    live: list[Batch]
    superseded: list[Batch]
    rewrite: Batch | None
    notes: dict

    @property
    def n_written(self) -> int:
        """The total number of batches ever written. It does not decrease when superseded folders are expired."""
        return self.notes.get("n_absorbed", 0) + len(self.live)

    def rewritten_for(self, step: Batch | None) -> bool:
        return step is not None and self.notes.get("step") == str(step)


class Table:
    """A Parquet table. If `columns` is not declared, it uses the schema of its latest batch.

    A `sparse` table receives a small fraction of a large input. Its rows are rebalanced before
    writing to avoid one small file per input split, and empty batches create no folder.
    """

    # Whether to rebalance rows by the partition columns before appending.
    gathers_partitions = True

    def __init__(
        self,
        folder: Folder,
        columns: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        sparse: bool = False,
    ):
        self.folder = folder
        self.spark = folder.spark
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.sparse = sparse
        self._columns = columns

    @cached_property
    def columns(self) -> StructType | None:
        return None if self._columns is None else to_struct_type(self._columns)

    def has(self, batch: Batch) -> bool:
        return self._folder_of(batch).exists()

    def notes(self, batch: Batch) -> dict:
        return (self._folder_of(batch) / _NOTES).read_json()

    def batches(self) -> list[Batch]:
        """Return the table's live batches."""
        return self._listing().live

    def superseded_paths(self) -> list[str]:
        """Return the folders that new readers no longer need, so the storage owner can expire them."""
        return [self._folder_of(batch).path for batch in self._listing().superseded]

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        batches = self.batches() if batches is None else batches
        schema = self._read_columns(batches)
        if not batches:
            return create_local_df(self.spark, [], schema)
        return self._load(
            [path for batch in batches for path in self._paths_of(batch)],
            schema,
            self._root.path,
        )

    def append(
        self,
        rows: DataFrame,
        batch: Batch,
        notes: dict | None = None,
        check: WriteCheck | None = None,
        n_rows: int | None = None,
    ) -> bool:
        """Append rows as `batch`. Return False if it already exists, or if the table is sparse and `rows` is empty.

        Pass `n_rows`, if known, to skip the Spark job that a sparse table runs to check for empty input.
        """
        if (
            self.sparse
            and not self.has(batch)
            and (rows.isEmpty() if n_rows is None else n_rows == 0)
        ):
            self.folder.create()
            return False
        return self._folder_of(batch).publish(
            lambda staging: self._fill(staging, rows, notes or {}, check)
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        check: WriteCheck | None = None,
    ) -> None:
        """Atomically replace the rows with `transform(rows)`. Readers see the old rows until the commit."""
        snapshot = self._listing()
        rows = transform(self.read(snapshot.live))
        self._supersede(
            snapshot, lambda staging, notes: self._fill(staging, rows, notes, check)
        )

    def replace(self, rows: DataFrame, check: WriteCheck | None = None) -> None:
        """Like `rewrite`, but with rows that do not depend on the existing data."""
        self._supersede(
            self._listing(),
            lambda staging, notes: self._fill(staging, rows, notes, check),
        )

    def consolidate(self) -> None:
        """Compact the batches appended since the last rewrite into one with large files. Concurrent appends are safe.

        Earlier rewrites are not reread, so a daily run processes one day of rows and produces one folder per day.
        """
        snapshot = self._listing()
        uncompacted = snapshot._replace(
            live=[batch for batch in snapshot.live if batch.writer != _REWRITE]
        )
        if len(uncompacted.live) > 1:
            rows = self.read(uncompacted.live).hint("rebalance", *self.partition_by)
            self._supersede(
                uncompacted, lambda staging, notes: self._fill(staging, rows, notes)
            )

    def live_files_condition(self) -> str:
        """Return a SQL predicate matching rows in the current live batches and in any appended later."""
        snapshot = self._listing()
        extract_template = (
            f"regexp_extract(_metadata.file_path, '.*/{_PREFIX}([^/]*)-([0-9]+)/', %d)"
        )
        writer = extract_template % 1
        number = f"try_cast({extract_template % 2} AS bigint)"
        high_water_marks = snapshot.notes.get("absorbed", {})
        superseded_conditions = [
            f"{writer} = '{name}' AND {number} <= {last}"
            for name, last in high_water_marks.items()
        ]
        is_newer_rewrite = f"{writer} = '{_REWRITE}' AND {number} > {snapshot.rewrite.number if snapshot.rewrite else -1}"
        return f"NOT ({' OR '.join([is_newer_rewrite, *superseded_conditions])})"

    @property
    def _root(self) -> Folder:
        """The folder that contains the batches."""
        return self.folder

    def _supersede(
        self,
        snapshot: TableSnapshot,
        write_batch: Callable[[Folder, dict], None],
        step: Batch | None = None,
    ) -> None:
        """Commit the next rewrite. Batches appended after `snapshot` was taken remain live."""
        high_water_marks = {
            **snapshot.notes.get("absorbed", {}),
            **{batch.writer: batch.number for batch in snapshot.live},
        }
        target = self._folder_of(
            Batch(_REWRITE, snapshot.rewrite.number + 1 if snapshot.rewrite else 0)
        )
        notes = {
            "absorbed": high_water_marks,
            "n_absorbed": snapshot.n_written,
            "step": step and str(step),
        }
        if not target.publish(lambda staging: write_batch(staging, notes)):
            raise ConcurrentRewriteError(self.folder.path)

    def _listing(self) -> TableSnapshot:
        batches = sorted(
            Batch.parse(name.removeprefix(_PREFIX))
            for name in self._root.names(_PREFIX)
        )
        latest_rewrite = max(
            (batch for batch in batches if batch.writer == _REWRITE), default=None
        )
        snapshot = TableSnapshot(
            [], [], latest_rewrite, self.notes(latest_rewrite) if latest_rewrite else {}
        )
        high_water_marks = snapshot.notes.get("absorbed", {})
        for batch in batches:
            (
                snapshot.live
                if batch.number > high_water_marks.get(batch.writer, -1)
                else snapshot.superseded
            ).append(batch)
        return snapshot

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns, filling any missing ones with nulls."""
        if self.columns is None:
            return rows
        input_columns = set(rows.columns)
        nulls = {
            column.name: F.lit(None).cast(column.dataType)
            for column in self.columns
            if column.name not in input_columns
        }
        return rows.withColumns(nulls).select(*self.columns.names)

    def _fill(
        self,
        staging: Folder,
        rows: DataFrame,
        notes: dict,
        check: WriteCheck | None = None,
    ) -> None:
        rows = self._conform(rows)
        self._write_files(rows, staging.path)
        (staging / _NOTES).write_json({**notes, "columns": rows.schema.jsonValue()})
        if check is not None:
            check(self._load([staging.path], rows.schema, staging.path))

    def _write_files(self, rows: DataFrame, path: str) -> None:
        if self.sparse or (self.partition_by and self.gathers_partitions):
            # Unlike a repartition, a rebalance coalesces small partitions and splits skewed ones.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.partitionBy(*self.partition_by).parquet(path)

    def _load(self, paths: list[str], columns: StructType, base_path: str) -> DataFrame:
        if self.partition_by:
            return self.spark.read.load(
                paths, "parquet", columns, basePath=base_path
            ).select(*columns.names)
        return self.spark.read.load(paths, "parquet", columns)

    def _read_columns(self, batches: Sequence[Batch]) -> StructType:
        if self.columns is not None:
            return self.columns
        if not batches:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return StructType.fromJson(self.notes(batches[-1])["columns"])

    def _paths_of(self, batch: Batch) -> list[str]:
        return [self._folder_of(batch).path]

    def _folder_of(self, batch: Batch) -> Folder:
        return self._root / f"{_PREFIX}{batch}"
