"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in a similar order. Each vector's signature is its nearest
pivots, sorted by distance, and the vector is added to the inverted lists of the first few. Vectors that share a list
and enough pivots become candidate pairs, which are verified by exact cosine similarity (Amato and Savino, "Approximate
Similarity Search in Metric Spaces Using Inverted Files"; Tellez, Chávez and Navarro, "Succinct Nearest Neighbor
Search"). False negatives are possible, but false positives are not.

A large cluster of near-duplicates is almost certain to be sampled, and gets a pivot at its centroid. The vectors within
half the threshold angle of a pivot form its core. By the triangle inequality they all match each other and never match
another core, so their links are counted without pairwise comparison, and only non-core vectors probe the lists.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.llm.arrays import PAIR_BATCH_SIZE, batches, parent_indices, concat_ranges
from logloom.llm.components import UnionFind, connected_components
from logloom.llm.tiles import group_by_tile
from logloom.operators.joins import lookup_join

MIN_COSINE = 0.98

_SEARCH_RESULT_SCHEMA = "key string, node long, parent long, n_links long"
# In radians; well above the floating-point error of a computed angle.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Increasing `lists` or decreasing `shared` raises both recall and cost."""

    # Bounds on the pivot sample size, which is otherwise the square root of the vector count.
    min_pivots: int = 32
    max_pivots: int = 16_384
    # Signature length in pivots. A vector is added to the inverted lists of the first `lists` of them.
    # By default, both values scale with the number of pivots.
    described: int | None = None
    lists: int | None = None
    # Number of pivots in each list key. With 2 (and `lists=6`), lists stay short up to many billions of vectors.
    pivots_per_list: int = 1
    # Minimum number of signature pivots that a candidate pair must share.
    shared: int = 4
    tile_rows: int = 4096

    def sized_for(self, n_pivots: int) -> PivotIndex:
        """Return a copy with defaults for `lists` and `described` derived from `n_pivots`.

        With more pivots, similar vectors agree less on the ranking of the nearest ones. This scaling gives about 99%
        recall for pairs at a cosine similarity of 0.981, even when unrelated vectors have a similarity of 0.9.
        """
        lists = self.lists or min(
            math.ceil(2.4 * max(n_pivots, 32) ** 0.2), self.described or math.inf
        )
        return replace(
            self, lists=lists, described=self.described or max(3 * lists, 12)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors` (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension are linked if their cosine similarity, in double precision, is at least
    `min_cosine`. `n_links` counts a vector's direct links, `component_id` is the minimum id in its connected component,
    and `kept` marks the vector with that id. A row has no links, and is kept, if its id or label is null or its vector
    is null, empty, zero or has a null or non-finite element. Duplicate rows are all returned and link to each other. If
    two different vectors have the same minimum id, their components are merged. Other columns are ignored, and empty
    input gives empty output.

    Exact duplicates are indexed once, with a count, and the cost of a dense near-duplicate cluster is linear in its
    size. Tasks emit only link counts and spanning edges, never all pairs.
    """
    keyed = vectors.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    ).withColumn("key", _exact_duplicate_key())
    distinct = materialize(
        keyed.filter(F.col("key").isNotNull())
        .groupBy("key", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    edges = materialize(_find_similarity_edges(distinct, min_cosine, index))
    components = (
        distinct.join(
            edges.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "key",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_id = F.coalesce("component", "vec_id")
    return lookup_join(keyed.select("vec_id", "key"), components, "key").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _exact_duplicate_key() -> Column:
    """Return a 128-bit hash of the label and embedding, or null for a row that cannot be linked."""
    finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return F.when(
        valid,
        F.concat_ws(
            "-",
            *(F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in (0, 1)),
        ),
    )


def _find_similarity_edges(
    distinct: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    max_angle = math.acos(min(min_cosine, 1))
    separation = min(2 * max_angle, math.pi / 4)
    core_radius = (separation - max_angle) / 2 - _ROUNDING_TOLERANCE
    pivots = _choose_pivots(distinct, min_cosine, separation, index)
    index = index.sized_for(len(pivots))
    broadcast_pivots = distinct.sparkSession.sparkContext.broadcast(pivots)
    min_shared = min(index.shared, len(pivots))

    def assign_pivots(vectors: pa.Array) -> pa.Array:
        return _assign_pivots(
            vectors, broadcast_pivots.value, index.described, core_radius
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, min_cosine, index.lists, min_shared)

    signature = F.arrow_udf(assign_pivots, "pivots array<int>, in_core boolean")(
        "embedding"
    )
    indexed = materialize(
        distinct.withColumns(
            {
                "pivots": signature["pivots"],
                "in_core": signature["in_core"],
                "length": F.size("embedding"),
            }
        )
    )
    rank_sets = combinations(
        range(min(index.lists, len(pivots))), min(index.pivots_per_list, len(pivots))
    )
    list_keys = F.array(
        *(
            F.sort_array(F.array(*(F.col("pivots")[rank] for rank in ranks)))
            for ranks in rank_sets
        )
    )
    postings = indexed.withColumn(
        "list", F.explode(list_keys.cast("array<array<int>>"))
    ).withColumns({"listed": F.lit(True), "probing": ~F.col("in_core")})
    tiles = group_by_tile(postings, ["label", "length", "list"], "key", index.tile_rows)
    return tiles.applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA).unionByName(
        _build_core_edges(indexed)
    )


def _build_core_edges(indexed: DataFrame) -> DataFrame:
    core_keys = ["label", "length", "pivot"]
    members = indexed.filter("in_core").withColumn("pivot", F.col("pivots")[0])
    cores = members.groupBy(*core_keys).agg(
        F.min("node").alias("parent"), F.sum("copies").alias("size")
    )
    return lookup_join(members, cores, *core_keys).selectExpr(
        "key", "node", "parent", "size - copies AS n_links"
    )


def _choose_pivots(
    distinct: DataFrame, min_cosine: float, separation: float, index: PivotIndex
) -> np.ndarray:
    """Sample pivots more than `separation` radians apart, each recentred on its near-duplicates in the sample."""
    sample_size = min(
        max(math.isqrt(distinct.count()), index.min_pivots), index.max_pivots
    )
    sample = _normalize_rows(
        _to_scaled_matrix(
            distinct.orderBy("key").limit(sample_size).toArrow()["embedding"]
        )
    )
    pivots = _deduplicate_pivots(sample, separation)
    for batch in batches(np.full(len(pivots), len(sample)), PAIR_BATCH_SIZE):
        pivots[batch] += (pivots[batch] @ sample.T >= max(min_cosine, 0)) @ sample
    return _deduplicate_pivots(_normalize_rows(pivots), separation).astype(np.float32)


def _deduplicate_pivots(unit_vectors: np.ndarray, separation: float) -> np.ndarray:
    """Drop rows within `separation` radians of an earlier row; near-duplicates would rank such pivots arbitrarily."""
    keep_mask = np.ones(len(unit_vectors), bool)
    for batch in batches(
        np.full(len(unit_vectors), len(unit_vectors)), PAIR_BATCH_SIZE
    ):
        keep_mask[batch] = ~np.tril(
            unit_vectors[batch] @ unit_vectors.T >= math.cos(separation),
            batch.start - 1,
        ).any(axis=1)
    return unit_vectors[keep_mask]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix. Rows are scaled by powers of two, which is exact, so squaring cannot overflow."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_pivots(
    vectors: pa.Array, pivots: np.ndarray, k: int, core_radius: float
) -> pa.Array:
    """Return each vector's `k` nearest `pivots`, sorted by distance, and an `in_core` flag for the nearest one."""
    k = min(k, len(pivots))
    nearest = np.zeros((len(vectors), k), np.int32)
    cosines = np.zeros(len(vectors))
    for batch in batches(np.full(len(vectors), max(pivots.shape)), PAIR_BATCH_SIZE):
        matrix = _normalize_rows(_to_scaled_matrix(vectors[batch]))[
            :, : pivots.shape[1]
        ]
        distances = -matrix.astype(np.float32) @ pivots[:, : matrix.shape[1]].T
        top_k = np.argpartition(distances, k - 1)[:, :k]
        nearest[batch] = np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(distances, top_k, 1)), 1
        )
        top_pivots = _normalize_rows(pivots[nearest[batch, 0]].astype(float))
        cosines[batch] = np.einsum("ij,ij->i", matrix, top_pivots[:, : matrix.shape[1]])
    signatures = pa.FixedSizeListArray.from_arrays(nearest.ravel(), k).cast(
        pa.list_(pa.int32())
    )
    return pa.StructArray.from_arrays(
        [signatures, np.arccos(cosines.clip(-1, 1)) <= core_radius],
        ["pivots", "in_core"],
    )


def _search_tile(
    tile: pa.Table, min_cosine: float, n_lists: int, min_shared: int
) -> pa.Table:
    """Compute the link counts and spanning edges for one tile.

    To avoid double counting, a pair is compared only in the lowest inverted list that contains both vectors. The
    `listed` side is the core member if there is one, otherwise the vector with the lower key.
    """
    tile = tile.sort_by("key")
    matrix = _to_scaled_matrix(tile["embedding"])
    duplicate_counts = tile["copies"].to_numpy()
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    pivots = np.asarray(pc.list_flatten(tile["pivots"])).reshape(len(tile), -1)
    unique_pivots, local_ids = np.unique(pivots, return_inverse=True)
    indexed_rows = np.flatnonzero(tile["listed"])
    probe_rows = np.flatnonzero(tile["probing"])
    in_core = tile["in_core"].to_numpy()[indexed_rows]

    col_idx = np.arange(len(indexed_rows))[:, None]
    in_signature, in_lower_list = np.zeros(
        (2, len(unique_pivots), len(indexed_rows)), np.uint8
    )
    in_signature[local_ids[indexed_rows], col_idx] = 1
    list_key = tile["list"][0].as_py()
    list_pivots = pivots[indexed_rows, :n_lists]
    in_lower_list[local_ids[indexed_rows, :n_lists], col_idx] = (
        list_pivots < max(list_key)
    ) & ~np.isin(list_pivots, list_key)

    union_find = UnionFind(tile["node"].to_numpy())
    n_links = np.zeros(len(tile), np.int64)
    for batch in batches(np.full(len(probe_rows), len(indexed_rows)), PAIR_BATCH_SIZE):
        probes = probe_rows[batch]
        n_shared = in_signature[local_ids[probes]].sum(axis=1, dtype=np.uint16)
        is_candidate = (n_shared >= min_shared) & ~in_lower_list[
            local_ids[probes, :n_lists]
        ].any(axis=1)
        is_candidate &= in_core | (indexed_rows < probes[:, None])
        probe_mask = is_candidate.any(axis=1)
        indexed_mask = is_candidate.any(axis=0)
        left = probes[probe_mask]
        right = indexed_rows[indexed_mask]
        cosines = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        )
        is_match = is_candidate[np.ix_(probe_mask, indexed_mask)] & (
            cosines >= min_cosine
        )
        n_links[left] += is_match @ duplicate_counts[right]
        n_links[right] += duplicate_counts[left] @ is_match
        left_idx, right_idx = np.nonzero(is_match)
        union_find.link(left[left_idx], right[right_idx])
    edges = {
        "key": tile["key"],
        "node": tile["node"],
        "parent": union_find.smallest(),
        "n_links": n_links,
    }
    return pa.table(edges).filter(n_links > 0)
