"""Deduplicate crawl payloads using WARC revisit records, and resolve revisits back to their original responses.

Records use the row schema that `warc` reads and writes. To handle skew, only headers are grouped by digest, so even a
payload that makes up a third of the crawl is pre-aggregated before the shuffle and salted in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.llm.warc import record_id, sha1_digest
from logloom.operators.joins import lookup_join

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Below this size, a payload takes little more space than the revisit headers that would replace it.
MIN_PAYLOAD_BYTES = 1000


def deduplicate(records: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Keep one response per distinct payload of at least `min_bytes`, and convert its duplicates to revisit records.

    The record with the largest `page_id` remains a response; nulls sort lowest, and the record id breaks ties. A
    revisit keeps its URL, date and HTTP headers, drops its payload, and gets a new id and headers that reference the
    original. Rows that share a record id are treated the same way. Other records and columns pass through unchanged,
    and empty input returns an empty result.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    # SHA-1 has published collisions, so also compare a second hash.
    payload_hashes = {"digest": sha1_digest("payload"), "guard": F.xxhash64("payload")}
    headers = materialize(
        records.filter(is_eligible & F.col("record_id").isNotNull()).select(
            F.struct("page_id", "record_id", "url", "date").alias("capture"),
            *(value.alias(name) for name, value in payload_hashes.items()),
        )
    )
    originals = headers.groupBy(*payload_hashes).agg(
        F.max("capture").alias("original"), F.count("*").alias("captures")
    )
    duplicates = (
        lookup_join(headers, originals.filter("captures > 1"), *payload_hashes)
        .filter("capture.record_id != original.record_id")
        .groupBy(F.col("capture.record_id").alias("repeat_id"), "guard")
        .agg(
            F.max(F.col("original").withField("digest", F.col("digest"))).alias(
                "original"
            )
        )
    )

    original = F.col("original")
    revisit_columns = {
        "record_type": F.lit("revisit"),
        "record_id": record_id("repeat_id", original["record_id"]),
        "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "payload_digest": original["digest"],
        "refers_to": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
        "payload": F.lit(b""),
    }
    keyed_records = records.select(
        "record_id", payload_hashes["guard"], F.struct("*")
    ).toDF("repeat_id", "guard", "row")
    input_columns = {name: F.col("row")[name] for name in records.columns}
    updated_columns = {
        name: F.when(original.isNotNull(), value).otherwise(input_columns[name])
        for name, value in revisit_columns.items()
    }
    joined = keyed_records.join(duplicates, ["repeat_id", "guard"], "left")
    return joined.select(
        *(
            value.alias(name)
            for name, value in (input_columns | updated_columns).items()
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("page_id", "payload")
) -> DataFrame:
    """Add or replace `original`, a struct of the given columns from the response that each revisit refers to.

    Not every crawler sets `refers_to`, and deduplicating merged crawls can turn the referenced response into a revisit
    too. In those cases, fall back to the response with the same `payload_digest` and the largest `page_id`.

    `original` is null for other record types and for unresolved revisits. `records` is scanned more than once, so
    materialize it first if it is read directly from archives.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    id_column = F.col("record_id")
    records = records.drop("original")
    responses = records.filter(F.col("record_type") == "response")
    by_id = responses.select(
        id_column.alias("refers_to"), id_column.alias("named")
    ).distinct()
    by_digest = responses.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", id_column)).alias("equal")
    )
    originals = responses.groupBy(id_column).agg(
        F.max(F.struct(*columns)).alias("original")
    )

    revisits = records.filter(is_revisit).select(
        "refers_to", "payload_digest", F.struct("*").alias("row")
    )
    targets = lookup_join(
        lookup_join(revisits, by_id, "refers_to"), by_digest, "payload_digest"
    )
    targets = targets.select(
        "row", F.coalesce("named", "equal.record_id").alias("record_id")
    )
    resolved = lookup_join(targets, originals, "record_id").select("row.*", "original")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
