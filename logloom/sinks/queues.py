"""Queue tables that hold pending rows, such as those awaiting project labels, and deliver them exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logloom.folders import Folder, encode_folder_name
from logloom.frames import cached
from logloom.sinks.tables import Batch, TableSnapshot, Table

_LEAVING = "_leaving/rows"
_DELIVERED = "_delivered"

RouteFn = Callable[[DataFrame], DataFrame]
DeliverFn = Callable[[DataFrame, Batch], None]


class IncompleteDeliveryError(RuntimeError):
    """A different job was interrupted while delivering rows from the queue and must be rerun first."""


class Queue(Table):
    def settle(
        self,
        job: str,
        route: RouteFn,
        deliver: DeliverFn,
        update_remaining: bool = False,
    ) -> None:
        """Dequeue the rows that `route` flags in the boolean `leaves` column and pass them to `deliver`.

        The routing result is persisted before delivery, so after a crash the same `job` redelivers
        the same rows under the same batch name, even if the inputs of `route` have changed.
        If no rows are flagged, the table is left unchanged, unless `update_remaining` is set to
        persist the changes that `route` made to the remaining rows.
        """
        snapshot = self._deliver_last(job, deliver)
        if not snapshot.live:
            return
        pending_df = self.read(snapshot.live)
        routed_df = route(pending_df)
        if (pending_df if update_remaining else routed_df.filter("leaves")).isEmpty():
            return

        def write_batch(staging: Folder, notes: dict) -> None:
            dequeued_df = routed_df.filter("leaves").drop("leaves")
            remaining_df = routed_df.filter("leaves IS NOT TRUE")
            self._fill(
                staging,
                remaining_df,
                {**notes, "job": job, "leaving": dequeued_df.schema.jsonValue()},
            )
            dequeued_df.write.parquet((staging / _LEAVING).path)

        with cached(routed_df):
            self._supersede(snapshot, write_batch)
        self._deliver_last(job, deliver)

    def release(self, job: str, condition: str, deliver: DeliverFn) -> None:
        """Like `settle`, but with a SQL predicate on the rows alone, persisted instead of the dequeued rows."""
        snapshot = self._deliver_last(job, deliver)
        pending_df = self.read(snapshot.live)
        if pending_df.filter(condition).isEmpty():
            return
        remaining_df = pending_df.filter(f"({condition}) IS NOT TRUE")
        delivery_metadata = {
            "job": job,
            "batches": [str(batch) for batch in snapshot.live],
            "condition": condition,
        }
        self._supersede(
            snapshot,
            lambda staging, notes: self._fill(
                staging, remaining_df, notes | delivery_metadata
            ),
        )
        self._deliver_last(job, deliver)

    def consolidate(self) -> None:
        if not self._is_unsettled(self._listing()):
            super().consolidate()

    def superseded_paths(self) -> list[str]:
        return [] if self._is_unsettled(self._listing()) else super().superseded_paths()

    def _is_unsettled(self, snapshot: TableSnapshot) -> bool:
        return (
            "job" in snapshot.notes
            and not (self._folder_of(snapshot.rewrite) / _DELIVERED).exists()
        )

    def _deliver_last(self, job: str, deliver: DeliverFn) -> TableSnapshot:
        snapshot = self._listing()
        if self._is_unsettled(snapshot):
            notes = snapshot.notes
            folder = self._folder_of(snapshot.rewrite)
            if notes["job"] != job:
                raise IncompleteDeliveryError(
                    f"run {notes['job']} again: it left {self.folder.path} unsettled"
                )
            if "condition" in notes:
                dequeued_df = self.read(
                    [Batch.parse(name) for name in notes["batches"]]
                ).filter(notes["condition"])
            else:
                reader = self.spark.read.schema(StructType.fromJson(notes["leaving"]))
                dequeued_df = reader.parquet((folder / _LEAVING).path)
            deliver(
                dequeued_df,
                Batch(
                    f"settled.{encode_folder_name(self.folder.name)}",
                    snapshot.rewrite.number,
                ),
            )
            (folder / _DELIVERED).write_text("")
        return snapshot
