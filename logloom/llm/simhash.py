"""Near-duplicate document detection using SimHash and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each segment therefore
has a hash table, each fingerprint probes it with the small Hamming ball around its own segment, and the candidates are
verified on all 64 bits (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"). The
search has no false negatives.

Each table is partitioned into cells by the leading bits of its segment. Flips of those bits determine which cells a
fingerprint is routed to, and flips of the remaining bits are enumerated within the task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize, union_all
from logloom.llm.arrays import (
    KeyIndex,
    count_set_bits,
    parent_indices,
    concat_ranges,
    xxh64,
)
from logloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from logloom.llm.texts import ASCII_LOWER, Words, map_texts, window_counts
from logloom.llm.tiles import group_by_tile
from logloom.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 100_000

_MAX_RADIUS = 2


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Nulls and texts without words hash to zero.
    """
    return map_texts(text, partial(_compute_fingerprints, width=shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`. Only `doc_id` and `text` are read.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    id in the connected component. Texts are never truncated; null and empty texts have fingerprint zero and are matched
    like any other. A row with a null id matches nothing and has a null component. Duplicate rows are preserved, and an
    id that is the minimum for two fingerprints merges their groups. Empty input returns an empty result.

    Fingerprints are deduplicated before the search, and tasks emit only spanning edges rather than all pairs.
    """
    fingerprints = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            compute_simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, tile_rows)
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return lookup_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    # The id set grows with the corpus, so use a sort-merge join instead of a broadcast.
    canonical_ids = (
        groups.filter("doc_id = component_id").select("doc_id").hint("merge")
    )
    canonical_docs = docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(canonical_docs)


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges between `node`s with the same connectivity as all `fingerprint` pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    segments = _plan_segments(
        max_distance, cell_bits=max(2, (2 * nodes.count() // tile_rows).bit_length())
    )
    routed = union_all(
        _route_to_cells(nodes, segment_id, segment)
        for segment_id, segment in enumerate(segments)
    )

    def find_tile_edges(key: tuple, tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile, segments[key[0].as_py()], key[1].as_py(), max_distance
        )

    return group_by_tile(
        routed, ["segment", "cell"], "fingerprint", tile_rows
    ).applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.split(texts, ASCII_LOWER)
    shingle_counts = np.maximum(
        window_counts(words.bounds, width), np.diff(words.bounds) > 0
    )
    text_indices = parent_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + width, words.bounds[1:][text_indices])
    hash_bytes = (
        xxh64(words.data, words.offset(starts), words.offset(ends) - 1)
        .astype("<u8")
        .view(np.uint8)
    )
    bit_counts = np.hstack(
        [
            count_set_bits(hash_bytes[byte::8], text_indices, len(texts))
            for byte in range(8)
        ]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


@dataclass(frozen=True)
class _Segment:
    """A bit range starting at `shift`: the low `key_bits` are the lookup key, the next `cell_bits` are the cell id."""

    shift: int
    key_bits: int
    cell_bits: int
    radius: int


def _plan_segments(max_distance: int, cell_bits: int) -> list[_Segment]:
    """Split the 64 bits into segments so that any pair within `max_distance` is within the radius of at least one."""
    n_segments = max_distance // (_MAX_RADIUS + 1) + 1
    segments = []
    for segment_id in range(n_segments):
        start = 64 * segment_id // n_segments
        end = 64 * (segment_id + 1) // n_segments
        prefix_bits = min(cell_bits, end - start)
        segments.append(
            _Segment(
                start,
                end - start - prefix_bits,
                prefix_bits,
                (max_distance - segment_id) // n_segments,
            )
        )
    return segments


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the lowest `n_bits` bits."""
    return [
        sum(1 << bit for bit in flips)
        for n_flips in range(radius + 1)
        for flips in combinations(range(n_bits), n_flips)
    ]


def _route_to_cells(nodes: DataFrame, segment_id: int, segment: _Segment) -> DataFrame:
    """Index each fingerprint in its own cell and route it as a probe to the cells within the segment's radius.

    For each pair of different cells, only the lower one probes the higher.
    """
    own_cell = F.shiftrightunsigned(
        "fingerprint", segment.shift + segment.key_bits
    ).bitwiseAND((1 << segment.cell_bits) - 1)
    return (
        nodes.withColumn(
            "mask",
            F.explode(F.lit(_hamming_ball_masks(segment.cell_bits, segment.radius))),
        )
        .withColumns(
            {"segment": F.lit(segment_id), "cell": own_cell.bitwiseXOR(F.col("mask"))}
        )
        .filter(F.col("cell") >= own_cell)
        .withColumns({"listed": F.col("mask") == 0, "probing": F.lit(True)})
        .drop("mask")
    )


def _search_tile(
    tile: pa.Table, segment: _Segment, cell: int, max_distance: int
) -> pa.Table:
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    keys = (fingerprints >> segment.shift) & ((1 << segment.key_bits) - 1)
    cells = (fingerprints >> (segment.shift + segment.key_bits)) & (
        (1 << segment.cell_bits) - 1
    )
    indexed_rows = np.flatnonzero(tile["listed"])
    probe_rows = np.flatnonzero(tile["probing"])
    cell_distances = np.bitwise_count(cells[probe_rows] ^ cell)
    probes_by_flip_count = [
        probe_rows[cell_distances + n_flips <= segment.radius]
        for n_flips in range(segment.radius + 1)
    ]

    index = KeyIndex(keys[indexed_rows])
    union_find = UnionFind(tile["node"].to_numpy())
    for mask in _hamming_ball_masks(segment.key_bits, segment.radius):
        probes = probes_by_flip_count[mask.bit_count()]
        for probe_indices, match_indices in index.matches(keys[probes] ^ mask):
            left = probes[probe_indices]
            right = indexed_rows[match_indices]
            within_distance = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_find.link(left[within_distance], right[within_distance])
    return pa.table(union_find.stars())
