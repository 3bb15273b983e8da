"""Directory operations and atomic publishing on Hadoop-compatible file systems."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MAX_NAME_LENGTH = 120


def encode_folder_name(text: str) -> str:
    """Encode text as a non-hidden directory name, escaping unsafe bytes as `~XX` to avoid collisions."""
    unsafe_pattern = rb"^[._]|[^A-Za-z0-9._-]"
    name = (
        re.sub(
            unsafe_pattern, lambda match: b"~%02X" % match[0][0], text.encode()
        ).decode()
        or "~"
    )
    if len(name) > _MAX_NAME_LENGTH:
        return f"{name[: _MAX_NAME_LENGTH // 2]}~~{hashlib.sha256(text.encode()).hexdigest()}"
    return name


def encode_partition_value(text: Column | str) -> Column:
    """Encode a string column as a bounded-length ASCII partition value. Rows should also retain the original value."""
    # Escape a leading underscore to avoid colliding with Spark's null partition name, __HIVE_DEFAULT_PARTITION__.
    encoded = F.regexp_replace(
        F.replace(F.url_encode(text), F.lit("%"), F.lit("~")), "^_", "~5F"
    )
    shortened = F.concat_ws(
        "~~", F.substring(encoded, 1, _MAX_NAME_LENGTH // 2), F.sha2(text, 256)
    )
    return F.when(F.length(encoded) > _MAX_NAME_LENGTH, shortened).otherwise(encoded)


class Folder:
    """A Hadoop path wrapper with the metadata operations that sinks need. All data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since one Py4J call per entry would take seconds in a directory with many batches.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_json(self) -> dict:
        return json.loads(self.read_text())

    def write_json(self, value: dict) -> None:
        self.write_text(json.dumps(value))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by the current run."""
        self._fs.delete(self._path, True)

    def move_to(self, target: Folder) -> None:
        target.parent.create()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, write_fn: Callable[[Folder], None]) -> bool:
        """Create this directory atomically. Return False if it exists or a concurrent writer commits first.

        `write_fn` writes to a hidden sibling staging directory, which is committed with a single rename.
        Readers never see partial output, and existing data is never overwritten. The file system must
        support atomic directory renames, which Spark's streaming checkpoints also rely on.
        """
        if self.exists():
            return False
        staging = self.parent / f"_staging-{uuid.uuid4().hex}"
        write_fn(staging)
        if self.exists():
            return False
        # If another writer commits first, the rename either fails or moves staging into the target as a hidden child.
        return (
            self._fs.rename(staging._path, self._path)
            and not (self / staging.name).exists()
        )

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, name: str):
        """Look up a class in the session's JVM. PySpark has no file system API, so Hadoop's is used via Py4J."""
        return getattr(self.spark._jvm, name)
