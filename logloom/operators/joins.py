"""The skew-aware lookup join that every job uses to enrich log rows with project data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.frames import get_input_bytes, materialize
from logloom.session import broadcast_limit

# Fraction of rows sampled to detect hot keys. The sample affects only the plan, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01

# A table whose files are smaller than the broadcast limit by this factor is safely within the limit.
_BROADCAST_SAFETY_FACTOR = 4

# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    sample: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Left join to a lookup table that has at most one row per join key.

    No broadcast is forced: Spark checks the table against `spark.sql.autoBroadcastJoinThreshold`.
    If the table may exceed it, causing a shuffle join, hot keys are salted across all shuffle
    partitions. If the join keys are expensive to compute, the caller can supply a cheaper
    `sample` of them. A stream cannot be sampled; join a large table inside `foreachBatch`.
    """
    if df.isStreaming or is_broadcastable(lookup_df):
        return df.join(lookup_df, list(join_keys), "left")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_hashes = find_hot_key_hashes(
        sample() if sample else sample_rows(df), join_keys, num_partitions
    )
    if not hot_key_hashes:
        return df.join(lookup_df, list(join_keys), "left")

    # Salt by input partition id, which is stable across task retries and also spreads out exact duplicates.
    is_hot_key = F.xxhash64(*join_keys).isin(hot_key_hashes)
    salt = F.when(is_hot_key, F.spark_partition_id() % num_partitions).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot_key, num_partitions - 1).otherwise(0))
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_salt", F.explode(salts)),
            [*join_keys, "_salt"],
            "left",
        )
        .drop("_salt")
    )


def lookup_join_aggregated(
    aggregated_df: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Apply `lookup_join` to aggregated rows. If they need sampling, materialize them to avoid recomputation."""
    return (
        aggregated_df.join(lookup_df, list(join_keys), "left")
        if is_broadcastable(lookup_df)
        else lookup_join(materialize(aggregated_df), lookup_df, *join_keys)
    )


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefilter unmatched rows so that a later join does not shuffle them. Matching rows are always kept.

    Applies a Bloom filter of the lookup table's keys without shuffling `df`. The false positive rate is 5% at ten
    million keys, and higher beyond that. A broadcastable table needs no filter, since its join has no shuffle.
    """
    if is_broadcastable(lookup_df):
        return df
    word_index = F.pmod(F.xxhash64(*join_keys), F.lit(_BLOOM_FILTER_WORDS))
    # The shift amount is taken modulo 64.
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(*join_keys, F.lit(n))
        )
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the input files of `df` are well within the broadcast limit, or False if it has none."""
    limit = broadcast_limit(df.sparkSession) // _BROADCAST_SAFETY_FACTOR
    return 0 < get_input_bytes(df, up_to=limit) < limit


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)


def find_hot_key_hashes(
    sample: DataFrame, join_keys: Sequence[str], num_partitions: int
) -> list[int]:
    """Return the hashes of keys that exceed one partition's share of the rows (always fewer than `num_partitions`)."""
    # Also count every row under a null key to get the total in the same pass.
    hashes_df = sample.select(
        F.explode(F.array(F.xxhash64(*join_keys), F.lit(None))).alias("key")
    )
    counts = dict(
        hashes_df.groupBy("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(num_partitions + 1)
    )
    total = counts.pop(None, 0)
    return [key for key, count in counts.items() if count * num_partitions > total]
