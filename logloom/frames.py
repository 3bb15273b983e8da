"""Helpers for caching, materializing and collecting DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import NamedTuple, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.folders import Folder
from logloom.session import scratch_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

# Roughly 2,000 messages in Parquet, enough parsing work to justify the overhead of a task.
MIN_BYTES_PER_TASK = 256 * 1024

# About one second of message processing. Spark packs files of this size into evenly sized tasks.
ROWS_PER_SMALL_FILE = 20_000

_intermediate_folders: ContextVar[list[Folder]] = ContextVar("intermediates")


class TooManyRowsError(ValueError):
    """Raised when a result expected to be small metadata, such as a list of classes, exceeds its row limit."""


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = to_struct_type(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising TooManyRowsError instead of silently truncating if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"more than {limit} {description}")
    return collected


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def write_with_counts(
    rows: DataFrame, write_fn: Callable[[DataFrame], bool], **conditions: Column
) -> dict[str, int]:
    """Call `write_fn(rows)` and count the rows matching each of `conditions` in the same pass.

    Return an empty dict if `write_fn` returns False, e.g. when the batch is already committed. `write_fn` must read the
    rows once without shuffling them, because Spark only avoids double-counting retried tasks in a job's final stage.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    return observation.get if write_fn(observed_df) else {}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for multiple writes. Lineage is kept, so blocks are recomputed after an executor loss.

    Uses DISK_ONLY because in-memory blocks cannot be evicted while they are being read, which would
    leave the reading tasks without execution memory for aggregation.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), even_splits: bool = False
) -> DataFrame:
    """Write an intermediate result as Parquet to the shared checkpoint directory and read it back.

    With `even_splits`, rows per file are capped so downstream tasks are balanced even if the write was skewed.
    """
    folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "intermediate"))
    _intermediate_folders.get([]).append(folder)
    options = {"maxRecordsPerFile": ROWS_PER_SMALL_FILE} if even_splits else {}
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def recorded_intermediates() -> Iterator[list[Folder]]:
    """Track the directories that `materialize` creates within the block. The caller is responsible for cleanup."""
    folders: list[Folder] = []
    token = _intermediate_folders.set(folders)
    try:
        yield folders
    finally:
        _intermediate_folders.reset(token)


@contextmanager
def temporary_intermediates() -> Iterator[None]:
    """Delete the block's `materialize` output on exit, so long-running jobs do not accumulate intermediate files."""
    with recorded_intermediates() as folders:
        try:
            yield
        finally:
            for folder in folders:
                folder.remove()


def get_input_bytes(rows: DataFrame, up_to: int) -> int:
    """Sum the sizes of the DataFrame's input files, stopping early once the total reaches `up_to` bytes."""
    total_bytes = 0
    for file in rows.inputFiles():
        total_bytes += Folder(rows.sparkSession, unquote(file)).size()
        if total_bytes >= up_to:
            break
    return total_bytes


class RepartitionPlan(NamedTuple):
    """Plan for splitting a small input into `tasks` partitions, in chunks of `run_length` consecutive rows."""

    tasks: int
    run_length: int


def plan_repartition(rows: DataFrame) -> RepartitionPlan | None:
    """Return a repartition plan if the input has too few splits for its size, otherwise None."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    splits = rows.rdd.getNumPartitions()
    if splits >= cores:
        return None
    tasks = min(
        cores,
        get_input_bytes(rows, up_to=cores * MIN_BYTES_PER_TASK) // MIN_BYTES_PER_TASK,
    )
    return (
        RepartitionPlan(tasks, rows.count() // (tasks * len(rows.inputFiles())) + 1)
        if tasks > splits
        else None
    )


def repartition_evenly(rows: DataFrame, plan: RepartitionPlan | None) -> DataFrame:
    """Repartition Parquet input evenly in chunks of consecutive rows.

    Like a file split, each chunk spans few days, which keeps the number of output files low.
    """
    if plan is None:
        return rows
    return rows.repartitionById(
        plan.tasks, (F.col("_metadata.row_index") / plan.run_length).cast("int")
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small Parquet input to use more cores. Large inputs have enough splits and are not shuffled."""
    return repartition_evenly(rows, plan_repartition(rows))


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
