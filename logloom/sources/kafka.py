"""Kafka source for the message stream. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import configure, task_slots

MESSAGES_PER_SLOT = 100_000

_OFFSET_BITS = 48


def stream_topic(
    spark: SparkSession, servers: str, topic: str, max_messages: int | None = None
) -> DataFrame:
    reader = (
        configure(spark)
        .readStream.format("kafka")
        .options(**topic_options(spark, servers, topic, max_messages))
    )
    return as_messages(reader.load())


def topic_options(
    spark: SparkSession, servers: str, topic: str, max_messages: int | None = None
) -> dict[str, str]:
    """Return options to read from the earliest offset, capping micro-batches at `max_messages` or a cacheable size."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(
            max_messages or task_slots(spark) * MESSAGES_PER_SLOT
        ),
    }


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records from one topic to the message schema, deriving `message_id` from partition and offset."""
    reversed_headers = F.reverse("headers")

    def get_last_header(key: Column) -> Column:
        return F.struct(
            key,
            F.filter(reversed_headers, lambda header: header.key == key)[0].value.cast(
                "string"
            ),
        )

    headers = F.transform(F.array_distinct("headers.key"), get_last_header)
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.map_from_entries(headers).alias("attributes"),
        F.col("value").alias("data"),
    )
