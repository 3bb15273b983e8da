"""The typed destination table, with additive schema evolution."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.folders import Folder
from logloom.frames import to_struct_type
from logloom.functions.entries import build_typed_entry
from logloom.schema import REQUIRED, FieldAddition, Schema, SchemaError, join_path
from logloom.sinks.tables import (
    Batch,
    WriteCheck,
    ConcurrentRewriteError,
    TableSnapshot,
    Table,
)

# Spark processes nested types recursively and overflows the stack on much deeper ones, so they cannot be columns.
MAX_NESTING_DEPTH = 110

_METADATA_COLUMNS = """
    overflow array<struct<path: string, reason: string, pointer: string, json: string>>,
    loaded struct<sequence: bigint, batch: string, position: bigint>,
    day date
"""


@dataclass(frozen=True)
class SchemaEvolution:
    """The schema that a batch is validated against, and the fields that the batch added."""

    schema: Schema
    added: tuple[FieldAddition, ...] = ()

    @property
    def problem(self) -> str | None:
        too_deep = any(
            len(addition.keys) > MAX_NESTING_DEPTH for addition in self.added
        )
        return (
            f"records with more than {MAX_NESTING_DEPTH} levels cannot be stored"
            if too_deep
            else None
        )

    def to_notes(self) -> dict:
        return {"schema": self.schema.to_json(), "added": self.added}

    @classmethod
    def from_notes(cls, notes: dict) -> SchemaEvolution:
        added = tuple(
            FieldAddition(tuple(keys), *rest) for keys, *rest in notes["added"]
        )
        return cls(Schema.from_json(notes["schema"]), added)


@dataclass(frozen=True)
class TableDefinition:
    """One version of a table's definition. `generation` names the data folder after a migration."""

    widening: SchemaEvolution
    batch: str | None = None
    description: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)
    generation: str | None = None


class LogTable(Table):
    """A table of `origin`, `source_id` and the typed record `entry`, partitioned by arrival `day`.

    `overflow` holds the parts of a salvaged record that do not fit in `entry`, and `loaded` gives the load order.

    Definitions are stored under `_schema/version=<n>/`, each with a `schema.json` field list. A version
    can be committed only once, so if two writers evolve the schema concurrently, one succeeds and the
    other retries against the new version. Existing files are not rewritten and return null for new fields.
    """

    # Rows arrive roughly in time order, so each task writes few day partitions and a shuffle would not help.
    gathers_partitions = False

    def __init__(self, folder: Folder, name: str):
        super().__init__(folder, partition_by=["day"])
        self.name = name
        self._versions: list[TableDefinition] = []

    @staticmethod
    def name_at(folder: Folder) -> str | None:
        """Return the name of the table in `folder`, or None if there is no table."""
        first_version_folder = LogTable(folder, "")._version_folder(0)
        return (
            (first_version_folder / "definition.json").read_json()["name"]
            if first_version_folder.exists()
            else None
        )

    def versions(self) -> list[TableDefinition]:
        """Return all definitions, oldest first, or an empty list if the table does not exist."""
        versions = list(self._versions)
        while (folder := self._version_folder(len(versions))).exists():
            notes = (folder / "definition.json").read_json()
            properties = (
                notes["batch"],
                notes["description"],
                notes["labels"],
                notes["generation"],
            )
            versions.append(
                TableDefinition(SchemaEvolution.from_notes(notes), *properties)
            )
        self._versions = versions
        return versions

    def schema(self) -> Schema:
        """Return the current schema, which is empty if the table does not exist. Other errors propagate."""
        versions = self.versions()
        return versions[-1].widening.schema if versions else Schema()

    def create(
        self,
        schema: Schema,
        description: str | None = None,
        labels: Mapping[str, str] | None = None,
    ) -> bool:
        """Create an empty table. Return False and change nothing if it already exists."""
        return self._publish(
            0,
            TableDefinition(
                SchemaEvolution(schema), None, description, dict(labels or {})
            ),
        )

    def declare(self, schema: Schema) -> None:
        """Create the table, or add any fields of the declared schema that it is missing."""

        def find_new_fields(current_schema: Schema) -> list[FieldAddition]:
            added = schema.missing_from(current_schema)
            new_keys = {addition.keys for addition in added}
            for keys, _, mode, _ in added:
                if mode == REQUIRED and keys[:-1] not in new_keys:
                    raise SchemaError(
                        f"the table's rows lack the REQUIRED field {join_path(keys)}; migrate it instead"
                    )
            return added

        if not self.create(schema):
            self.widen(None, find_new_fields)

    def widen(
        self,
        batch: Batch | None,
        find_new_fields: Callable[[Schema], Sequence[FieldAddition]],
    ) -> SchemaEvolution:
        """Add the fields that `find_new_fields` returns for the current schema, creating the table if needed."""
        while True:
            versions = self.versions()
            latest = (
                versions[-1] if versions else TableDefinition(SchemaEvolution(Schema()))
            )
            added = tuple(find_new_fields(latest.widening.schema))
            evolution = SchemaEvolution(latest.widening.schema.widened(added), added)
            if versions and not added:
                return evolution
            if self._publish(
                len(versions),
                replace(latest, widening=evolution, batch=batch and str(batch)),
            ):
                return evolution

    def migrate(
        self, schema: Schema, write: Callable[[DataFrame, Table], None]
    ) -> None:
        """Copy the rows into a new generation using `write`, then atomically switch to it and to `schema`.

        The generation name is a hash of the table state and the schema, so a retry finds its earlier output.
        """
        versions = self.versions()
        batches = self.batches()
        generation = hashlib.sha256(
            f"{len(versions)} {batches} {schema.to_json()}".encode()
        ).hexdigest()[:32]
        write(
            self.read(batches),
            Table(
                self._folder_of_generation(generation), partition_by=self.partition_by
            ),
        )
        definition = replace(
            versions[-1],
            widening=SchemaEvolution(schema),
            batch=None,
            generation=generation,
        )
        if self.batches() != batches or not self._publish(len(versions), definition):
            raise ConcurrentRewriteError(self.folder.path)

    def generations(self) -> list[Folder]:
        """Return the data folder of every generation, ending with the current one."""
        names = dict.fromkeys(
            [None, *(version.generation for version in self.versions())]
        )
        return [self._folder_of_generation(name) for name in names]

    def superseded_paths(self) -> list[str]:
        migrated_paths = [
            (folder / name).path
            for folder in self.generations()[:-1]
            for name in folder.names("batch=")
        ]
        return migrated_paths + super().superseded_paths()

    def decided_for(self, batch: Batch) -> SchemaEvolution | None:
        """Return the schema evolution from an earlier attempt at `batch`, if any. A retry must validate against it."""
        if self.has(batch):
            return SchemaEvolution.from_notes(self.notes(batch))
        return next(
            (
                version.widening
                for version in self.versions()
                if version.batch == str(batch)
            ),
            None,
        )

    def append_entries(
        self,
        rows: DataFrame,
        batch: Batch,
        evolution: SchemaEvolution,
        check: WriteCheck | None = None,
        notes: dict | None = None,
    ) -> bool:
        """Append rows whose `entry` matches `evolution.schema`, and store that schema in the batch metadata.

        The rows get a higher sequence number than every previously committed batch, regardless of clock time.
        """
        load_metadata = F.struct(
            F.lit((len(self.versions()) << 32) + self._listing().n_written)
            .cast("bigint")
            .alias("sequence"),
            F.lit(str(batch)).alias("batch"),
            F.monotonically_increasing_id().alias("position"),
        )
        return self.append(
            rows.withColumn("loaded", load_metadata),
            batch,
            evolution.to_notes() | (notes or {}),
            check,
        )

    def append_empty_file(self, batch: Batch) -> bool:
        """Write an empty Parquet file so that external readers can infer the schema."""

        def write_batch(staging: Folder) -> None:
            self.read([]).drop("day").write.parquet((staging / "day=1970-01-01").path)

        return self._folder_of(batch).publish(write_batch)

    def append_records(
        self,
        rows: DataFrame,
        batch: Batch,
        evolution: SchemaEvolution,
        notes: dict | None = None,
    ) -> bool:
        """Append rows whose `record` (with its text in `json`) is known to conform to `evolution.schema`."""
        return self.append_entries(
            rows.withColumn("entry", build_typed_entry(evolution.schema)),
            batch,
            evolution,
            notes=notes,
        )

    @property
    def _root(self) -> Folder:
        """The data folder according to the cached definitions, which every listing, read and append refreshes first."""
        versions = self._versions or self.versions()
        return self._folder_of_generation(versions[-1].generation if versions else None)

    def _listing(self) -> TableSnapshot:
        self.versions()
        return super()._listing()

    def _folder_of_generation(self, name: str | None) -> Folder:
        return self.folder if name is None else self.folder / "_generations" / name

    def _conform(self, rows: DataFrame) -> DataFrame:
        metadata_schema = to_struct_type(_METADATA_COLUMNS)
        input_columns = set(rows.columns)
        nulls = {
            column.name: F.lit(None).cast(column.dataType)
            for column in metadata_schema
            if column.name not in input_columns
        }
        return rows.withColumns(nulls).select(
            "origin", "source_id", "entry", *metadata_schema.names
        )

    def _read_columns(self, batches: Sequence[Batch]) -> StructType:
        columns = (
            StructType()
            .add("origin", "string")
            .add("source_id", "long")
            .add("entry", self.schema().to_spark())
        )
        return StructType([*columns, *to_struct_type(_METADATA_COLUMNS)])

    def _publish(self, version: int, definition: TableDefinition) -> bool:
        def write_definition(staging: Folder) -> None:
            (staging / "schema.json").write_text(definition.widening.schema.to_json())
            properties = {
                name: getattr(definition, name)
                for name in ("batch", "description", "labels", "generation")
            }
            (staging / "definition.json").write_json(
                {"name": self.name, **properties, **definition.widening.to_notes()}
            )

        return self._version_folder(version).publish(write_definition)

    def _version_folder(self, version: int) -> Folder:
        return self.folder / "_schema" / f"version={version:06d}"
