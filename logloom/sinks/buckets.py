"""A bucketed table that supports updating the rows of a few keys without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.folders import Folder
from logloom.sinks.tables import Batch, Table, expect_row_count

BUCKETS = 32


class BucketedTable(Table):
    """A table partitioned by a hash of `key`. A rewrite may reference unchanged buckets from earlier batches."""

    def __init__(self, folder: Folder, key: str):
        super().__init__(folder, partition_by=["bucket"])
        self._bucket = F.pmod(F.hash(key), F.lit(BUCKETS))

    def update(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically apply `transform`, which must preserve the row count, to the buckets containing `keys`."""
        listing = self._listing()
        affected_buckets = [
            bucket for (bucket,) in keys.select(self._bucket).distinct().collect()
        ]
        affected_df = self.read(listing.live).filter(
            F.col("bucket").isin(affected_buckets)
        )
        folders = [
            folder for batch in listing.live for folder in self._bucket_folders(batch)
        ]
        reused_buckets = {
            "borrowed": [
                folder
                for folder in folders
                if int(folder.rpartition("=")[2]) not in affected_buckets
            ]
        }
        row_count_check = expect_row_count(affected_df.count())
        self._supersede(
            listing,
            lambda staging, metadata: self._fill(
                staging,
                transform(affected_df),
                metadata | reused_buckets,
                row_count_check,
            ),
        )

    def superseded_paths(self) -> list[str]:
        live_paths = [
            path for batch in self.batches() for path in self._paths_of(batch)
        ]
        return [
            path
            for path in super().superseded_paths()
            if not any(live_path.startswith(path) for live_path in live_paths)
        ]

    def _bucket_folders(self, batch: Batch) -> list[str]:
        """Return the batch's bucket folders relative to the table root, including those reused from earlier batches."""
        batch_folder = self._folder_of(batch)
        return [
            f"{batch_folder.name}/{name}" for name in batch_folder.names("bucket=")
        ] + self.notes(batch).get("borrowed", [])

    def _paths_of(self, batch: Batch) -> list[str]:
        return [
            (self.folder / name).path for name in self._bucket_folders(batch)
        ] or super()._paths_of(batch)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self._bucket)
