"""Deduplicate the messages of an at-least-once stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_messages(stream: DataFrame) -> DataFrame:
    """Keep the first row for each `message_id`, regardless of the delay between deliveries.

    The state store retains every id indefinitely because any watermark would drop late messages. Spark
    does no partial aggregation before this shuffle, so each Arrow batch is deduplicated first. This
    limits skew: a message that is constantly redelivered contributes only one row per batch.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["message_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        ["message_id"]
    )
