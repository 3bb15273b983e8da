"""Run a stream through a micro-batch handler, giving each batch a stable ID so that retries are idempotent."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.folders import Folder
from logloom.frames import cached, temporary_intermediates
from logloom.sinks.tables import Batch

# Allowed lateness: how long past a row's event time a long-running job waits for it.
DEFAULT_DELAY_MINUTES = 1.0

# In epoch seconds; later than any row's timestamp.
MAX_WATERMARK = 2**62

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming job.

    If `interval_seconds` is set, the job triggers a micro-batch at that interval until stopped. Otherwise it
    processes the available input and returns. In that mode, `flush` marks the input as complete, so jobs that
    wait for late data finalise all their buffered rows. Without `flush`, all of those rows stay buffered.
    """

    checkpoint: str
    interval_seconds: int | None = None
    flush: bool = True


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    options: StreamOptions,
    stateful: bool = False,
    settle: Callable[[int], None] | None = None,
    delay_minutes: float = 0,
    reads_whole: Callable[[Batch], bool] = lambda _: False,
) -> None:
    """Call `process_batch` on every micro-batch, and `settle` periodically or at the end of the input.

    `settle` receives a watermark in epoch seconds, before which all rows have been read: the last time the stream
    was caught up minus `delay_minutes`, or `MAX_WATERMARK`. Event times are not used, so backlog order has no
    effect. Since rows are buffered for `delay_minutes` anyway, `settle` runs at most twice in that period.

    A batch is identified by the query ID and batch ID. Retries keep the same identifier, while batches
    from a job with a new checkpoint cannot collide with those of an earlier job.

    Each batch of a `stateful` stream is materialised first, unless `reads_whole` says `process_batch` will scan it fully.
    """
    metadata = Folder(stream.sparkSession, options.checkpoint) / "metadata"

    @temporary_intermediates()
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(metadata.read_json()["id"], batch_id)
        _log.info("batch %s", batch)
        if not stateful:
            process_batch(batch_df, batch)
            return
        # State is committed only if the whole batch is computed, which a retry would skip if its outputs exist.
        with cached(batch_df):
            if not reads_whole(batch):
                batch_df.count()
            process_batch(batch_df, batch)

    def start_query(**trigger: object) -> StreamingQuery:
        writer = stream.writeStream.option("checkpointLocation", options.checkpoint)
        return writer.trigger(**trigger).foreachBatch(on_batch).start()

    def run_available_now() -> None:
        query = start_query(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    interval = options.interval_seconds
    if interval is None:
        run_available_now()
        if settle is not None and options.flush:
            with temporary_intermediates():
                settle(MAX_WATERMARK)
        return

    interval_trigger = {"processingTime": f"{interval} seconds"}
    active_query = start_query(**interval_trigger)
    try:
        while settle is not None and not active_query.awaitTermination(
            max(interval, delay_minutes * 60 / 2)
        ):
            caught_up_at = time.time() - interval
            if (
                active_query.lastProgress is None
                or active_query.status["isDataAvailable"]
            ):
                # The lag of a busy stream is unknown, so drain its backlog before advancing the watermark.
                _stop_between_batches(active_query, interval)
                run_available_now()
                active_query = start_query(**interval_trigger)
            with temporary_intermediates():
                settle(int(caught_up_at - delay_minutes * 60))
        active_query.awaitTermination()
    finally:
        active_query.stop()


def _stop_between_batches(query: StreamingQuery, timeout_seconds: float) -> None:
    """Stop the query once it is idle or the timeout expires. An interrupted batch is retried on restart."""
    deadline = time.monotonic() + timeout_seconds
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
