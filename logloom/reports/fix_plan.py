"""Rank the fields to add to a schema file by the number of failing messages that each one fixes."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.frames import create_local_df, materialize
from logloom.functions.conformance import TYPE_CONFLICT, has_reason
from logloom.operators.parse import parse_valid_records
from logloom.operators.shapes import count_messages_by_shape
from logloom.operators.validate import with_violations
from logloom.schema import Schema

# Ranking moves from Spark jobs to the driver once the sets of missing paths hold at most this many paths in total.
MAX_IN_MEMORY_PATHS = 200_000

Step = tuple[str, int]


def build_fix_plan(
    messages: DataFrame,
    declared_schema: Schema,
    max_in_memory_paths: int = MAX_IN_MEMORY_PATHS,
) -> DataFrame:
    """Order the undeclared paths greedily: each step adds the path that fixes the most remaining messages.

    A message is fixed once all its outermost undeclared paths are added. Messages with a type
    conflict cannot be fixed this way and are excluded. Spark aggregates the messages to one count per
    set of missing paths, and plans steps on that table until it is small enough to collect to the driver.
    """
    groups = materialize(
        with_violations(
            parse_valid_records(count_messages_by_shape(messages), "shape"),
            declared_schema,
        )
        .filter((F.size("offences") > 0) & ~has_reason("offences", TYPE_CONFLICT))
        .groupBy(F.sort_array("offences.path").alias("needs"))
        .agg(F.sum("n_messages").alias("n"))
    )
    path_count_expr = F.coalesce(F.sum(F.size("needs")), F.lit(0))
    n_paths, n_messages = groups.agg(path_count_expr, F.sum("n")).first()

    steps: list[Step] = []
    while n_paths > max_in_memory_paths and (next_steps := _plan_next_steps(groups)):
        steps += next_steps
        groups = materialize(
            _remove_added_paths(groups, [path for path, _ in next_steps])
        )
        (n_paths,) = groups.agg(path_count_expr).first()
    if n_paths <= max_in_memory_paths:
        steps += _plan_remaining_steps(groups.collect())

    cumulative_fixed = accumulate(n for _, n in steps)
    rows = [
        (rank, *step, n_messages - total)
        for rank, (step, total) in enumerate(zip(steps, cumulative_fixed), 1)
    ]
    return create_local_df(
        messages.sparkSession,
        rows,
        "step int, path string, n_rescued bigint, n_remaining bigint",
    )


def _plan_next_steps(groups: DataFrame, max_steps: int = 1000) -> list[Step]:
    """Return the top paths, up to and including the first that shares a set with another and so changes the ranking."""
    is_single_path = F.size("needs") == 1
    top_paths = (
        groups.select(
            F.explode("needs").alias("path"),
            F.when(is_single_path, F.col("n")).alias("n"),
            (~is_single_path).alias("shared"),
        )
        .groupBy("path")
        .agg(F.sum("n").alias("n"), F.bool_or("shared").alias("shared"))
        .filter(F.col("n").isNotNull())
        .orderBy(F.desc("n"), "path")
        .take(max_steps)
    )
    first_shared_index = next(
        (index for index, row in enumerate(top_paths) if row.shared), len(top_paths)
    )
    return [(row.path, row.n) for row in top_paths[: first_shared_index + 1]]


def _remove_added_paths(groups: DataFrame, added_paths: list[str]) -> DataFrame:
    return (
        groups.groupBy(F.array_except("needs", F.lit(added_paths)).alias("needs"))
        .agg(F.sum("n").alias("n"))
        .filter(F.size("needs") > 0)
    )


def _plan_remaining_steps(groups: Iterable[tuple[list[str], int]]) -> list[Step]:
    gain: Counter[str] = Counter()
    groups_by_path = defaultdict(list)
    for paths, n in groups:
        missing_paths = set(paths)
        for path in paths:
            groups_by_path[path].append((missing_paths, n))
        if len(missing_paths) == 1:
            gain[paths[0]] += n

    # Gains only increase, so a path's latest heap entry is popped before its stale ones.
    heap = sorted((-n, path) for path, n in gain.items())
    steps = []
    while heap:
        _, path = heapq.heappop(heap)
        if path not in groups_by_path:
            continue
        steps.append((path, gain[path]))
        for missing_paths, n in groups_by_path.pop(path):
            missing_paths.remove(path)
            if len(missing_paths) == 1:
                (remaining_path,) = missing_paths
                gain[remaining_path] += n
                heapq.heappush(heap, (-gain[remaining_path], remaining_path))
    return steps
