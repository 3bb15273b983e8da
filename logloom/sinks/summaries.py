"""Summary tables that a stream updates incrementally by merging in each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.folders import Folder
from logloom.sinks.tables import Batch, Table

CombineFn = Callable[[DataFrame], DataFrame]


def sum_by(*keys: str) -> CombineFn:
    """Return a combine function that groups by `keys` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.drop(*keys).columns]
    )


class SummaryTable(Table):
    """A table with one row per key, aggregated by `combine`, which must be able to re-aggregate its own output.

    A table too large to rewrite every few seconds accumulates up to `max_pending` batches as small
    files, which are merged on read. The cost of a batch then scales with its size, not the table's.
    """

    def __init__(
        self, folder: Folder, columns: str, combine: CombineFn, max_pending: int = 0
    ):
        super().__init__(folder, columns)
        self.combine = combine
        self.max_pending = max_pending

    def merge(self, rows: DataFrame, batch: Batch) -> None:
        """Merge rows into the table. Idempotent per batch."""
        snapshot = self._listing()
        if self.has(batch) or snapshot.rewritten_for(batch):
            return
        rows = self._conform(rows)
        if 0 < len(snapshot.live) <= self.max_pending:
            self.append(self.combine(rows), batch)
            return
        merged_df = self.combine(super().read(snapshot.live).unionByName(rows))
        self._supersede(
            snapshot,
            lambda staging, notes: self._fill(staging, merged_df, notes),
            step=batch,
        )

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        batches = self.batches() if batches is None else batches
        rows = super().read(batches)
        return self._conform(self.combine(rows)) if len(batches) > 1 else rows
