"""Partition the cells of an index into tiles small enough for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.operators.joins import lookup_join


def group_by_tile(
    df: DataFrame, cell_cols: Sequence[str], id_col: str, tile_size: int
) -> GroupedData:
    """Group rows so that each pair of a `probing` row and a `listed` row in the same cell is in exactly one group.

    The boolean columns `probing` and `listed` mark probe rows and indexed rows; a row may have both roles. Each group
    has at most about `tile_size` rows per role: an oversized cell is hash-partitioned on `id_col`, and each pair of a
    probe partition and an index partition becomes a group.
    """
    partition_counts_df = df.groupBy(*cell_cols).agg(
        *(
            F.ceil(F.count_if(role) / tile_size).alias(f"{role}_parts")
            for role in ("listed", "probing")
        )
    )
    oversized_cells_df = materialize(
        partition_counts_df.filter("listed_parts > 1 OR probing_parts > 1")
    )
    num_index_partitions, num_probe_partitions = (
        F.greatest(name, F.lit(1)) for name in ("listed_parts", "probing_parts")
    )
    index_partition, probe_partition = (
        F.pmod(F.xxhash64(id_col), count)
        for count in (num_index_partitions, num_probe_partitions)
    )

    def get_tile_ids(role: str, start: Column, count: Column, step: Column) -> Column:
        return F.when(
            F.col(role), F.sequence(start, start + (count - 1) * step, step)
        ).otherwise(F.array())

    index_tiles = get_tile_ids(
        "listed", index_partition, num_probe_partitions, num_index_partitions
    )
    probe_tiles = get_tile_ids(
        "probing",
        probe_partition * num_index_partitions,
        num_index_partitions,
        F.lit(1).cast("long"),
    )
    return (
        lookup_join(df, oversized_cells_df, *cell_cols)
        .withColumn("tile", F.explode(F.array_union(index_tiles, probe_tiles)))
        .withColumn(
            "listed",
            F.col("listed") & (F.col("tile") % num_index_partitions == index_partition),
        )
        .withColumn(
            "probing",
            F.col("probing")
            & (F.floor(F.col("tile") / num_index_partitions) == probe_partition),
        )
        .drop("listed_parts", "probing_parts")
        .groupBy(*cell_cols, "tile")
    )
