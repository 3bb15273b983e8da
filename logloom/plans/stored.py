"""Jobs on stored logs: label enrichment and correction, merging replayed messages, and compaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.frames import cached, materialize, temporary_intermediates
from logloom.functions.entries import (
    get_entry_field,
    get_entry_timestamp,
    build_typed_entry,
)
from logloom.functions.labels import (
    CONSTANT_LABELS,
    label_map,
    merge_labels,
    sorted_label_entries,
)
from logloom.functions.times import utc_day
from logloom.operators.joins import bloom_prefilter, lookup_join
from logloom.operators.ordered import with_preceding_aggregate
from logloom.operators.parse import parse_records
from logloom.operators.projects import last_updates
from logloom.operators.validate import validate_records
from logloom.schema import Schema
from logloom.sinks.buckets import BucketedTable
from logloom.sinks.intake import new_input
from logloom.sinks.log_table import LogTable, SchemaEvolution
from logloom.sinks.tables import Batch, Table, expect_row_count
from logloom.sinks.warehouse import Warehouse

STORED, INSERTED = "stored", "inserted"
NO_IDENTITY = "no_identity"

# Number of low-order bits of a row's batch position that hold the row index; the upper bits hold the writer task ID.
_ROW_BITS = 33


def get_entry_schema(stored: DataFrame) -> Schema:
    return Schema.from_spark(stored.schema["entry"].dataType)


def arrival_day(schema: Schema) -> Column:
    """Return an imported entry's partition date: the UTC day of `receiveTimestamp`, falling back to `timestamp`."""
    return utc_day(
        F.coalesce(
            get_entry_timestamp(schema, "receiveTimestamp"),
            get_entry_timestamp(schema, "timestamp"),
        )
    )


def import_stored(
    stored: DataFrame, table: LogTable, batch: Batch | None = None
) -> None:
    """Append (`row_id`, `entry`) rows from an existing table, skipping files that were already imported."""
    schema = get_entry_schema(stored)
    table.declare(schema)
    metadata_columns = {
        "origin": F.lit(STORED),
        "source_id": F.col("row_id"),
        "day": arrival_day(schema),
    }
    for batch_df, input_batch in new_input(STORED, stored, table.folder, batch):
        table.append_entries(
            batch_df.withColumns(metadata_columns), input_batch, SchemaEvolution(schema)
        )


def read_as_stored_logs(table: LogTable) -> DataFrame:
    """Read a destination table as (`row_id`, `entry`) rows, with IDs assigned in load order."""
    return _assign_row_ids(table.read()).select("row_id", "entry")


def _assign_row_ids(rows: DataFrame) -> DataFrame:
    """Add `row_id` in load order. Only writer tasks are ranked, per sequence number, to avoid a single-task sort."""
    position = F.col("loaded.position")
    task = F.struct(
        "loaded.sequence",
        "loaded.batch",
        F.shiftright(position, _ROW_BITS).alias("number"),
    )
    rows = rows.withColumn("task", task)
    rank = F.row_number().over(Window.partitionBy("task.sequence").orderBy("task"))
    tasks_df = materialize(
        rows.select("task")
        .distinct()
        .select("task", "task.sequence", rank.alias("rank"))
    )
    task_counts_df = tasks_df.groupBy("sequence").count()
    task_counts_df = with_preceding_aggregate(
        task_counts_df,
        "n_before",
        F.sum,
        F.col("count"),
        [],
        F.col("sequence"),
        bucket_bits=12,
    )
    first_id = F.shiftleft(
        F.coalesce("n_before", F.lit(0)) + F.col("rank") - 1, _ROW_BITS
    )
    task_offsets_df = tasks_df.join(task_counts_df, "sequence").select(
        "task", first_id.alias("first_id")
    )
    row_id = F.col("first_id") + position % (1 << _ROW_BITS)
    return (
        lookup_join(rows, task_offsets_df, "task")
        .withColumn("row_id", row_id)
        .drop("task", "first_id")
    )


def label_stored(
    stored: DataFrame,
    projects: DataFrame,
    constant_labels: Mapping[str, str] = CONSTANT_LABELS,
) -> DataFrame:
    """Enrich typed rows. `entry.resource.labels` becomes a map; rows of unknown projects keep their own.

    The original `project_id` and `own_labels` are kept beside the entry, so that labels can be
    corrected later even where the overlay replaced them.
    """
    labels_struct = F.col("entry.resource.labels")
    label_names = stored.select(labels_struct).schema[0].dataType.names
    map_args = [
        arg
        for name in label_names
        for arg in (F.lit(name), labels_struct.getField(name).cast("string"))
    ]
    resource_labels = F.when(
        labels_struct.isNotNull(),
        F.map_filter(F.create_map(*map_args), lambda _, value: value.isNotNull()),
    )
    joined_df = lookup_join(
        stored.withColumns(
            {"project_id": labels_struct.project_id, "own_labels": resource_labels}
        ),
        projects.select("project_id", "labels"),
        "project_id",
    )
    is_matched = F.col("labels").isNotNull()
    enriched_labels = F.when(
        is_matched, merge_labels("own_labels", "labels", label_map(constant_labels))
    ).otherwise(F.col("own_labels"))
    return joined_df.select(
        "row_id",
        "project_id",
        "own_labels",
        is_matched.alias("matched"),
        F.col("entry").withField("resource.labels", enriched_labels).alias("entry"),
    )


def relabel(
    table: BucketedTable,
    updates: DataFrame,
    constant_labels: Mapping[str, str] = CONSTANT_LABELS,
) -> DataFrame:
    """Apply each project's latest update to the enriched rows of a `label_stored` table.

    Returns the corrections, computed from the label columns alone. Only buckets with corrections are
    rewritten. Rows of deleted projects keep their labels.
    """
    latest_labels_df = (
        last_updates(updates).filter(~F.col("deleted")).select("project_id", "labels")
    )
    old_labels = F.col("entry.resource.labels")
    new_labels = F.when(
        F.col("matched") & F.col("labels").isNotNull(),
        merge_labels("own_labels", "labels", label_map(constant_labels)),
    )

    corrections_df = materialize(
        lookup_join(table.read(), latest_labels_df, "project_id")
        .select(
            "row_id",
            "project_id",
            old_labels.alias("old_labels"),
            new_labels.alias("new_labels"),
        )
        .filter(
            sorted_label_entries("old_labels") != sorted_label_entries("new_labels")
        )
    )

    def apply_corrections(rows: DataFrame) -> DataFrame:
        entry = F.col("entry").withField(
            "resource.labels", F.coalesce(new_labels, old_labels)
        )
        return (
            lookup_join(rows, latest_labels_df, "project_id")
            .withColumn("entry", entry)
            .select(*rows.columns)
        )

    if not corrections_df.isEmpty():
        table.update(corrections_df, apply_corrections)
    return corrections_df


def merge_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    table: LogTable,
    batch: Batch | None = None,
) -> None:
    """Run an insert-only merge: add log entries missing from the table and leave existing rows unchanged.

    The merge key is (`insertId`, `timestamp`). If several messages share a key, the earliest is
    kept. Messages that are malformed, violate the schema or have a null key are quarantined.
    """
    for batch_df, input_batch in new_input("merge", messages, table.folder, batch):
        with temporary_intermediates():
            _merge(batch_df, warehouse, table, input_batch.part(table.name))


def _merge(
    messages: DataFrame, warehouse: Warehouse, table: LogTable, batch: Batch
) -> None:
    evolution = table.decided_for(batch) or SchemaEvolution(table.schema())
    merge_keys = {
        "insert_id": get_entry_field(evolution.schema, "insertId"),
        "log_timestamp": get_entry_field(evolution.schema, "timestamp"),
    }
    is_valid = F.col("reason").isNull()
    has_null_key = F.col("insert_id").isNull() | F.col("log_timestamp").isNull()
    validated_df = (
        validate_records(parse_records(messages), evolution.schema)
        .withColumn("entry", F.when(is_valid, build_typed_entry(evolution.schema)))
        .withColumns(merge_keys)
        .withColumn("reason", F.coalesce("reason", F.when(has_null_key, NO_IDENTITY)))
        .withColumns(
            {"data": F.when(~is_valid, F.col("data")), "destination": F.lit(table.name)}
        )
        .drop("record", "json")
    )
    with cached(validated_df):
        # Deduplicate on the key columns alone, then fetch full entries only for the selected messages.
        deliveries_df = (
            validated_df.filter(is_valid)
            .groupBy(*merge_keys, "publish_time", "message_id")
            .count()
        )
        existing_keys_df = (
            table.read().withColumns(merge_keys).select(*merge_keys).distinct()
        )
        new_message_ids_df = materialize(
            deliveries_df.groupBy(*merge_keys)
            .agg(F.min(F.struct("publish_time", "message_id", "count")).alias("first"))
            .join(existing_keys_df, list(merge_keys), "anti")
            .select("first.message_id", "first.count")
        )
        metadata_columns = {
            "origin": F.lit(INSERTED),
            "source_id": F.col("message_id"),
            "day": utc_day("publish_time"),
        }
        candidates_df = bloom_prefilter(
            validated_df.filter(is_valid), new_message_ids_df, "message_id"
        )
        inserts_df = (
            lookup_join(candidates_df, new_message_ids_df, "message_id")
            .withColumns(metadata_columns)
            .select(*metadata_columns, "entry", "count")
        )
        deduplicated_df = (
            inserts_df.filter("count > 1")
            .dropDuplicates(["source_id"])
            .hint("rebalance", "day")
        )
        table.append_entries(
            inserts_df.filter("count = 1").unionByName(deduplicated_df),
            batch,
            evolution,
        )
        warehouse.quarantine.append(validated_df.filter(~is_valid), batch)


def without_copies(stored: DataFrame) -> DataFrame:
    """Deduplicate on `insertId` and `timestamp`, keeping the row with the highest `row_id`.

    Adds `n_copies`, the number of input rows each row represents. The few duplicated keys are found from those
    columns alone and partially aggregated before the shuffle, so a heavily duplicated entry does not cause skew.
    """
    dedup_keys = {"_id": F.col("entry.insertId"), "_time": F.col("entry.timestamp")}
    keyed_df = stored.drop("n_copies").withColumns(dedup_keys)
    key_stats_df = keyed_df.groupBy(*dedup_keys).agg(
        F.max("row_id").alias("_kept"), F.count("*").alias("n_copies")
    )
    return (
        lookup_join(
            keyed_df,
            materialize(key_stats_df.filter("n_copies > 1").dropna()),
            *dedup_keys,
        )
        .filter("_kept IS NULL OR _kept = row_id")
        .withColumn("n_copies", F.coalesce("n_copies", F.lit(1)))
        .drop(*dedup_keys, "_kept")
    )


def compact(
    stored: DataFrame, warehouse: Warehouse, name: str = "compacted_logs"
) -> Table:
    """Write deduplicated rows partitioned by the `day` of their timestamp, which is null for invalid timestamps.

    The table is replaced only if the output reconciles with the input row count.
    """
    table = warehouse.table(name, partition_by=["day"])
    day = utc_day(get_entry_timestamp(get_entry_schema(stored), "timestamp"))
    deduplicated_df = without_copies(stored.select("row_id", "entry")).withColumn(
        "day", day
    )
    table.replace(
        deduplicated_df, check=expect_row_count(stored.count(), F.col("n_copies"))
    )
    return table


def compact_in_place(table: LogTable) -> None:
    """Rewrite a destination table in place as one batch, keeping the most recently loaded row for each entry."""
    with temporary_intermediates():
        table.rewrite(
            lambda rows: without_copies(_assign_row_ids(rows)).hint("rebalance", "day")
        )
