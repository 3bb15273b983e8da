"""CLI command handlers. Each passes its options to a library job, and its docstring is used as the help text."""

from __future__ import annotations

from collections.abc import Callable

from logloom.cli.options import (
    ATTRIBUTES_OPTION,
    BATCH_INPUT_OPTION,
    CONSTANT_LABELS_OPTION,
    DELAY_OPTION,
    LISTING_OPTION,
    MESSAGE_STREAM_OPTIONS,
    SCHEMA_FILE_OPTION,
    STORED_TABLE_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTIONS,
    UPDATES_OPTION,
    WAREHOUSE_OPTION,
    Job,
    Option,
    UsageError,
    labels,
    option,
    path,
    flag_option,
)
from logloom.operators.enrich import ON_MISSING_POLICIES, QUARANTINE
from logloom.plans import enrichment, replay, setup, stored, transfer
from logloom.plans import load as load_plans
from logloom.plans.migrate import migrate_table
from logloom.plans.salvage import salvage_rows
from logloom.queries import all_queries
from logloom.sources.files import read_failed_rows, stream_failed_rows
from logloom.sources.schemas import read_schema_table
from logloom.streaming import enrich as enrich_streams
from logloom.streaming import load as load_streams
from logloom.streaming import monitors
from logloom.streaming.labels import stream_label_updates, read_active_projects
from logloom.streaming.recover import write_windowed_failed_rows, recover_stream

CommandHandler = Callable[[Job], None]
COMMANDS: dict[str, tuple[CommandHandler, tuple[Option, ...]]] = {}

FAILED_ROWS_OPTION = path(
    "--input", "folder of failed rows, such as WAREHOUSE/failed_rows"
)


def command(*options: Option) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(
    WAREHOUSE_OPTION,
    SCHEMA_FILE_OPTION,
    *TABLE_OPTIONS,
    option("--description", "what the table holds"),
    labels("the table's labels"),
)
def create_table(job: Job) -> None:
    """Create an empty destination table from its schema file.

    An existing table is left unchanged.
    """
    setup.create_table(
        job.table, job.declared, job.args.description, dict(job.args.labels or ())
    )


@command(WAREHOUSE_OPTION, *TABLE_OPTIONS)
def register_table(job: Job) -> None:
    """Register a destination table with Spark SQL using its current schema."""
    setup.register_table(job.existing_table)


@command(WAREHOUSE_OPTION, *TABLE_OPTIONS)
def show_schema(job: Job) -> None:
    """Print a destination table's current schema in the JSON schema file format."""
    print(job.existing_table.schema().to_json())


@command(
    *MESSAGE_STREAM_OPTIONS,
    path(
        "--listing",
        "project listing to load at the start (default: the table of follow-labels)",
        required=False,
    ),
    CONSTANT_LABELS_OPTION,
    ATTRIBUTES_OPTION,
    option(
        "--on-missing",
        "what becomes of a message of an unknown project",
        choices=ON_MISSING_POLICIES,
        default=QUARANTINE,
    ),
    flag_option(
        "--deduplicate", "write each message once, however often it is delivered"
    ),
)
def enrich(job: Job) -> None:
    """Add project and constant labels to a stream of messages and append them to the enriched log."""
    enrich_streams.enrich_stream(
        job.message_stream,
        (
            job.projects
            if job.args.listing
            else lambda: read_active_projects(job.warehouse)
        ),
        job.warehouse,
        job.stream_options,
        job.constants,
        job.args.attributes,
        job.args.on_missing,
        job.args.deduplicate,
    )


@command(
    *MESSAGE_STREAM_OPTIONS, LISTING_OPTION, UPDATES_OPTION, CONSTANT_LABELS_OPTION
)
def enrich_as_published(job: Job) -> None:
    """Enrich each message with its project's labels as of the publish time."""
    enrich_streams.enrich_stream_as_published(
        job.message_stream,
        job.listings,
        lambda: job.updates,
        job.warehouse,
        job.stream_options,
        job.constants,
    )


@command(
    *MESSAGE_STREAM_OPTIONS,
    LISTING_OPTION,
    UPDATES_OPTION,
    CONSTANT_LABELS_OPTION,
    option(
        "--hold-minutes",
        "how long a message may wait",
        type=float,
        default=enrich_streams.DEFAULT_HOLD_MINUTES,
    ),
    DELAY_OPTION,
)
def enrich_with_hold(job: Job) -> None:
    """Enrich a stream, buffering messages from new projects while waiting for their labels."""
    enrich_streams.enrich_stream_with_hold(
        job.message_stream,
        job.update_stream,
        job.listings,
        job.warehouse,
        job.stream_options,
        job.args.hold_minutes,
        job.args.delay_minutes,
        job.constants,
    )


@command(*STREAM_OPTIONS, LISTING_OPTION, UPDATES_OPTION)
def follow_labels(job: Job) -> None:
    """Maintain the label lookup table from a stream of project updates."""
    stream_label_updates(
        job.update_stream, job.listings, job.warehouse, job.stream_options
    )


@command(
    *MESSAGE_STREAM_OPTIONS,
    SCHEMA_FILE_OPTION,
    *TABLE_OPTIONS,
    ATTRIBUTES_OPTION,
    flag_option("--recover", "add the fields that refused rows need"),
)
def load(job: Job) -> None:
    """Append streaming records that match the declared schema to a table and quarantine the rest."""
    load_streams.load_stream(
        job.message_stream,
        job.warehouse,
        job.table,
        job.declared,
        job.stream_options,
        job.args.recover,
        job.args.attributes,
    )


@command(
    *MESSAGE_STREAM_OPTIONS,
    LISTING_OPTION,
    SCHEMA_FILE_OPTION,
    *TABLE_OPTIONS,
    CONSTANT_LABELS_OPTION,
    ATTRIBUTES_OPTION,
)
def enrich_and_load(job: Job) -> None:
    """Enrich a stream and load it into a table, adding a schema field for each new label."""
    load_streams.enrich_and_load(
        job.message_stream,
        job.projects,
        job.warehouse,
        job.table,
        job.declared,
        job.stream_options,
        job.constants,
        job.args.attributes,
    )


@command(
    BATCH_INPUT_OPTION,
    WAREHOUSE_OPTION,
    LISTING_OPTION,
    SCHEMA_FILE_OPTION,
    *TABLE_OPTIONS,
    CONSTANT_LABELS_OPTION,
)
def backfill(job: Job) -> None:
    """Enrich and load a backlog of messages as one batch.

    Reruns process only new files.
    """
    load_plans.backfill(
        job.messages,
        job.projects,
        job.warehouse,
        job.table,
        job.declared,
        job.constants,
    )


@command(
    FAILED_ROWS_OPTION,
    *STREAM_OPTIONS,
    path(
        "--schemas",
        "Parquet table of table_name and schema_json to start from",
        required=False,
    ),
    DELAY_OPTION,
    flag_option(
        "--stop-on-error",
        "stop if a table cannot be loaded, instead of keeping its rows and going on",
    ),
    flag_option(
        "--typed-times",
        "make new fields that hold only dates, times of day or timestamps typed columns",
    ),
)
def recover(job: Job) -> None:
    """Batch failed rows in short windows, evolve their destination schemas and reload them."""
    if job.args.schemas:
        setup.declare_tables(
            job.warehouse, read_schema_table(job.spark, job.args.schemas)
        )
    recover_stream(
        stream_failed_rows(job.spark, job.args.input, job.args.batch_limit),
        job.warehouse,
        job.stream_options,
        job.args.window_minutes,
        job.args.delay_minutes,
        job.args.stop_on_error,
        job.args.typed_times,
    )


@command(FAILED_ROWS_OPTION, WAREHOUSE_OPTION)
def salvage(job: Job) -> None:
    """Load failed rows without schema evolution, storing nonconforming fields in the overflow column."""
    salvage_rows(read_failed_rows(job.spark, job.args.input), job.warehouse)


@command(FAILED_ROWS_OPTION, *STREAM_OPTIONS)
def batch_failures(job: Job) -> None:
    """Write a stream of failed rows partitioned by destination and window, without loading them."""
    failed_df = stream_failed_rows(job.spark, job.args.input, job.args.batch_limit)
    write_windowed_failed_rows(
        failed_df, job.warehouse, job.stream_options, job.args.window_minutes
    )


@command(WAREHOUSE_OPTION)
def replay_rejected(job: Job) -> None:
    """Load rejected rows that now match their table's schema, and retry failed loads."""
    replay.replay_rejected(job.warehouse)


@command(WAREHOUSE_OPTION, UPDATES_OPTION, CONSTANT_LABELS_OPTION)
def replay_unknown(job: Job) -> None:
    """Replay quarantined messages into the enriched log if their project is now known."""
    replay.replay_unknown_projects(job.warehouse, job.updates, job.constants)


@command(BATCH_INPUT_OPTION, WAREHOUSE_OPTION, LISTING_OPTION, CONSTANT_LABELS_OPTION)
def enrich_strictly(job: Job) -> None:
    """Publish a router's daily batch only if every message in it can be enriched."""
    enrichment.publish_clean_batches(
        job.messages, job.projects, job.warehouse, job.constants
    )


@command(BATCH_INPUT_OPTION, WAREHOUSE_OPTION, LISTING_OPTION, CONSTANT_LABELS_OPTION)
def route(job: Job) -> None:
    """Write enriched records partitioned by day and team, overwriting the days present in the input."""
    enrichment.route_by_team(job.messages, job.projects, job.warehouse, job.constants)


@command(
    path("--stored", "Parquet table of row_id and entry"),
    WAREHOUSE_OPTION,
    *TABLE_OPTIONS,
)
def import_stored(job: Job) -> None:
    """Append the rows of an existing Parquet table to a destination table."""
    stored.import_stored(job.stored, job.table)


@command(BATCH_INPUT_OPTION, WAREHOUSE_OPTION, *TABLE_OPTIONS)
def merge(job: Job) -> None:
    """Insert entries from a replayed subscription that are not already in the table."""
    stored.merge_messages(job.messages, job.warehouse, job.existing_table)


@command(
    *STORED_TABLE_OPTIONS, WAREHOUSE_OPTION, LISTING_OPTION, CONSTANT_LABELS_OPTION
)
def label_stored(job: Job) -> None:
    """Write a copy of stored rows, with project and constant labels, to labelled_logs."""
    job.warehouse.labelled_logs.replace(
        stored.label_stored(job.stored, job.projects, job.constants)
    )


@command(WAREHOUSE_OPTION, UPDATES_OPTION, CONSTANT_LABELS_OPTION)
def relabel(job: Job) -> None:
    """Update rows in labelled_logs whose project labels have changed."""
    stored.relabel(job.warehouse.labelled_logs, job.updates, job.constants)


@command(
    *STORED_TABLE_OPTIONS,
    WAREHOUSE_OPTION,
    flag_option("--in-place", "rewrite the destination table itself"),
)
def compact(job: Job) -> None:
    """Deduplicate stored rows and write them to compacted_logs, partitioned by day."""
    if not job.args.in_place:
        stored.compact(job.stored, job.warehouse)
    elif job.args.stored:
        raise UsageError("--in-place works on a destination table, not on --stored")
    else:
        stored.compact_in_place(job.existing_table)


@command(WAREHOUSE_OPTION)
def consolidate(job: Job) -> None:
    """Merge the small batches that streams have appended to each table. Safe to run while streams are active."""
    job.warehouse.consolidate()


@command(WAREHOUSE_OPTION, SCHEMA_FILE_OPTION, *TABLE_OPTIONS)
def migrate(job: Job) -> None:
    """Rewrite a destination table with a schema that changes field types, makes fields required or drops them.

    Stop the jobs that write to the table first.
    """
    migrate_table(job.existing_table, job.declared)


@command(
    WAREHOUSE_OPTION,
    *STORED_TABLE_OPTIONS,
    path("--output", "new folder for the export"),
)
def export_json(job: Job) -> None:
    """Export stored rows as JSON Lines with their schema file."""
    stored_df = job.stored
    transfer.export_json(stored_df, stored.get_entry_schema(stored_df), job.args.output)


@command(
    path("--input", "folder written by export-json"), WAREHOUSE_OPTION, *TABLE_OPTIONS
)
def import_json(job: Job) -> None:
    """Atomically load an export into a destination table."""
    transfer.import_json(job.args.input, job.table)


@command(
    option(
        "kind",
        "what to keep track of",
        choices=("fit", "new-fields", "severities", "traffic"),
    ),
    *MESSAGE_STREAM_OPTIONS,
    path("--schema-file", "declared schema, for fit and new-fields", required=False),
    path("--listing", "project listing, for severities", required=False),
)
def monitor(job: Job) -> None:
    """Maintain a summary table of the message stream."""
    kind = job.args.kind
    output_args = (job.warehouse, job.stream_options)
    if kind == "traffic":
        monitors.track_project_traffic(job.message_stream, *output_args)
    elif kind == "severities":
        if not job.args.listing:
            raise UsageError(f"{kind} needs --listing")
        monitors.track_severities(job.message_stream, job.listings, *output_args)
    else:
        if not job.args.schema_file:
            raise UsageError(f"{kind} needs --schema-file")
        run_monitor = (
            monitors.track_hourly_fit if kind == "fit" else monitors.track_new_fields
        )
        run_monitor(job.message_stream, job.declared, *output_args)


@command(
    option("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME"),
    path("--data-dir", "folder of the input tables"),
    path(
        "--output",
        "new Parquet folder for the result (default: print its first rows)",
        required=False,
    ),
)
def query(job: Job) -> None:
    """Run a report, or a whole job in scratch space, on a directory of input tables."""
    result_df = all_queries()[job.args.name](job.spark, job.args.data_dir)
    if job.args.output:
        result_df.write.parquet(job.args.output)
    else:
        result_df.show(truncate=60)


@command(WAREHOUSE_OPTION)
def list_superseded(job: Job) -> None:
    """Print the directories that have been superseded by rewrites and can be expired."""
    for folder in job.warehouse.superseded_paths():
        print(folder)
