"""Spark plan shared by both exact substring deduplication operators: co-locate equal windows without shuffling them all.

A window is a fixed number of units (bytes or words) of one document. Its anchor is a shorter substring determined
only by the window's content, so equal windows have equal anchors. Documents are partitioned into packs by id, and
anchors into shards by hash.

1. Packs send their anchor hashes to the shards, which report back those that occur more than once (hits).
2. Packs send the text around those anchors as snippets. A `Matcher` finds the equal windows among a shard's snippets.
3. A frequent anchor would skew its shard, so its snippets are partitioned by text hash instead and deduplicated.
   The distinct snippets are then exploded into single windows, reshuffled, and matched in a second pass.
4. Every occurrence of a window after the first is sent back to its pack and removed.

Hashes are used only for routing; removal is decided by comparing the text itself. Pack and shard sizes stay constant
as the corpus grows. Equal anchors and snippets are combined before each shuffle, and again while a shard reads them.
All steps read one shuffle of the documents and are deterministic, so Spark can recompute a lost executor's partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    KeyIndex,
    batches,
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    lists,
    merge_spans,
    mix64,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    xxh64,
)
from logloom.llm.bundles import build_bundles, bundle_schema, unbundle
from logloom.llm.texts import Bytes, Words

_ANCHORS_SCHEMA = bundle_schema(tag="int", count="short", indexed="boolean")
_HITS_SCHEMA = bundle_schema(tag="int", frequent="boolean")
_SNIPPETS_SCHEMA = bundle_schema(
    with_text=True,
    lane="byte",
    pack="int",
    first="int",
    count="int",
    doc_id="long",
    lead="short",
)
_REPEATS_SCHEMA = bundle_schema(first="int", count="int")
_RESULT_SCHEMA = (
    "doc_id long, size long, spans array<struct<start: long, end: long>>, kept binary"
)

_SNIPPET_BATCH_SIZE = 1 << 16
_SLAB_BYTES = 1 << 18
# Each shard is sub-partitioned into lanes for matching. Snippets of frequent anchors get a dedicated lane.
_LANES, _CROWDED = 128, -1
_LOW_32_BITS_MASK = 0xFFFF_FFFF

Settled = TypeVar("Settled")
# The destination shard of each record, and the records themselves.
RoutedRecords = tuple[np.ndarray, pa.Table]


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and buffering settings. They do not affect the result.

    The records a pack sends to one shard form one bundle, so bundles shrink as the shard count grows: total shuffle
    volume is twice the text size while bundles are full, and under six times with one record per bundle. Doubling the
    pack or shard size doubles the corpus size at which that happens. Packs are cheaper to enlarge, since a task
    processes a pack one chunk at a time, whereas it needs up to about fifteen bytes of memory per byte of its shard.
    """

    pack_bytes: int = 8 << 20
    part_bytes: int = 1 << 20
    shard_bytes: int = 8 << 20
    # An anchor with more occurrences than this threshold (at most 32,766) is frequent.
    frequent: int = 4096
    # Buffer size at which a task combines its input or flushes its output.
    buffer_bytes: int = 24 << 20


class WindowRuns(NamedTuple):
    """Runs of `count` consecutive windows starting at `first` that share anchor `key`, located at `first + lead`."""

    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    key: np.ndarray

    def take(self, rows: np.ndarray | slice) -> WindowRuns:
        return WindowRuns(*(column[rows] for column in self))

    @staticmethod
    def concatenated(parts: Iterable[WindowRuns]) -> WindowRuns:
        return WindowRuns(*map(np.concatenate, zip(*parts)))


class _PackChunk(NamedTuple):
    """Consecutive documents of a pack, with their units and their start offset within the pack."""

    docs: pa.Table
    units: Bytes | Words
    start: int


class Matcher(Protocol):
    """Strategy for byte-level or word-level matching. Positions are unit offsets into the concatenated texts."""

    length: int
    within_documents: bool

    def units(self, texts: pa.ChunkedArray) -> Bytes | Words:
        """Tokenize the texts into units (bytes or words)."""

    def anchors(self, units: Bytes | Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes to index and the hashes that only probe the index."""

    def runs(
        self, units: Bytes | Words, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> WindowRuns:
        """Return the windows whose anchor is indexed and occurs more than once."""

    def window_classes(
        self, snippets: Bytes | Words, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a small class id for each window of the snippets, in order. Ids match iff the windows are equal."""


def remove_duplicate_spans(
    docs: DataFrame, matcher: Matcher, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return `doc_id`, `size` in units, the removed `spans` of units and the `kept` bytes for every row of `docs`."""
    if matcher.length < 2:
        raise ValueError("a window must be at least two units long")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    total_bytes = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_packs = max(4 * parallelism, -(-total_bytes // config.pack_bytes))
    n_shards = max(2 * parallelism, -(-total_bytes // config.shard_bytes))

    def get_searchable_chunks(pack: pa.Table) -> Iterator[_PackChunk]:
        return _split_pack(pack.filter(pc.is_valid(pack["doc_id"])), matcher, config)

    def emit_anchors(key: tuple, pack: pa.Table) -> pa.Table:
        return pa.table(
            build_bundles(
                key[0].as_py(),
                *_count_anchors(get_searchable_chunks(pack), matcher, n_shards, config),
            )
        )

    def find_hits(
        key: tuple, anchors: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for hits in _find_anchor_hits(map(unbundle, anchors), config):
            yield build_bundles(
                key[0].as_py(), hits["sender"].to_numpy(), hits.drop_columns("sender")
            )

    def emit_snippets(key: tuple, pack: pa.Table, hits: pa.Table) -> pa.Table:
        pack_id = key[0].as_py()
        routed = _coalesce_batches(
            _extract_snippets(
                pack_id, get_searchable_chunks(pack), unbundle(hits), matcher, n_shards
            ),
            config,
        )
        return pa.Table.from_batches(
            [build_bundles(pack_id, shards, snippets) for shards, snippets in routed]
        )

    def match_snippets(
        key: tuple, snippets: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shards, records in _coalesce_batches(
            _match_shard_windows(map(unbundle, snippets), matcher, n_shards, config),
            config,
        ):
            yield build_bundles(key[0].as_py(), shards, records)

    def match_windows(
        key: tuple, windows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, duplicates in _coalesce_batches(
            _match_shard_windows(map(unbundle, windows), matcher, n_shards, config),
            config,
        ):
            yield build_bundles(
                key[0].as_py(),
                duplicates["pack"].to_numpy(),
                duplicates.select(["first", "count"]),
            )

    def remove_spans(pack: pa.Table, duplicate_bundles: pa.Table) -> pa.Table:
        duplicates = unbundle(duplicate_bundles)
        return pa.concat_tables(
            _remove_chunk_spans(chunk, duplicates, matcher)
            for chunk in _split_pack(pack, matcher, config)
        )

    pack_id = F.pmod(
        F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n_packs)
    ).cast("int")
    packs = docs.withColumn("pack", pack_id).groupBy("pack")
    anchors = packs.applyInArrow(emit_anchors, _ANCHORS_SCHEMA).groupBy("receiver")
    hits = anchors.applyInArrow(find_hits, _HITS_SCHEMA).groupBy("receiver")
    snippets = (
        packs.cogroup(hits)
        .applyInArrow(emit_snippets, _SNIPPETS_SCHEMA)
        .groupBy("receiver")
    )
    windows = snippets.applyInArrow(match_snippets, _SNIPPETS_SCHEMA).groupBy(
        "receiver"
    )
    duplicates = windows.applyInArrow(match_windows, _REPEATS_SCHEMA).groupBy(
        "receiver"
    )
    return packs.cogroup(duplicates).applyInArrow(remove_spans, _RESULT_SCHEMA)


def find_anchor_runs(
    hashes: np.ndarray, hashes_per_window: int, window_starts: np.ndarray
) -> WindowRuns:
    """Anchor each window at its minimizer, and merge consecutive windows with the same anchor into runs.

    The minimizer is the leftmost minimum of the `hashes_per_window` hashes from the window's start, compared by their
    upper 32 bits. `window_starts` must be ascending.
    """
    minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    anchors = minimizers.astype(np.uint32)[window_starts]
    bounds = find_run_offsets(anchors)
    run_starts = window_starts[bounds[:-1]]
    anchors = anchors[bounds[:-1]]
    return WindowRuns(
        run_starts, np.diff(bounds), anchors - run_starts, hashes[anchors]
    )


def _split_pack(
    pack: pa.Table, matcher: Matcher, config: PartitionConfig
) -> Iterator[_PackChunk]:
    """Yield one or more chunks in the sort order that defines pack positions for every step. Null ids sort last."""
    pack = pack.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    start = 0
    sizes = pc.binary_length(pack["text"]).fill_null(0).to_numpy()
    for rows in list(batches(sizes, config.part_bytes)) or [slice(0)]:
        units = matcher.units(pack["text"][rows])
        yield _PackChunk(pack[rows], units, start)
        start += int(units.bounds[-1])


def _coalesce_batches(
    routed: Iterable[RoutedRecords], config: PartitionConfig
) -> Iterator[RoutedRecords]:
    """Coalesce records into fewer, larger batches so that each bundle holds more of them."""
    shards, tables = [], []
    for batch_shards, batch in routed:
        if sum(table.nbytes for table in tables) > config.buffer_bytes:
            yield np.concatenate(shards), pa.concat_tables(tables)
            shards, tables = [], []
        shards.append(batch_shards)
        tables.append(batch)
    yield np.concatenate(shards), pa.concat_tables(tables)


def _hashes_to_addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map hashes to a shard (upper 32 bits) and a tag (lower 32 bits). Collisions only cause false-positive hits."""
    hashes = mix64(hashes)
    return (
        ((hashes >> 32) * n_shards >> 32 << 32) | (hashes & _LOW_32_BITS_MASK)
    ).astype(np.int64)


def _count_anchors(
    chunks: Iterable[_PackChunk],
    matcher: Matcher,
    n_shards: int,
    config: PartitionConfig,
) -> RoutedRecords:
    """Count the occurrences of each distinct anchor in a pack and route the counts to their shards."""

    def encode_with_probe_bit(chunk: _PackChunk) -> np.ndarray:
        indexed, probes = (
            _hashes_to_addresses(hashes, n_shards)
            for hashes in matcher.anchors(chunk.units)
        )
        return np.concatenate([2 * indexed, 2 * probes + 1])

    encoded = np.sort(
        np.concatenate([encode_with_probe_bit(chunk) for chunk in chunks])
    )
    bounds = find_run_offsets(encoded >> 1)
    encoded = encoded[bounds[:-1]]
    counts = np.minimum(np.diff(bounds), config.frequent + 1).astype(np.int16)
    return encoded >> 33, pa.table(
        {
            "tag": (encoded >> 1).astype(np.int32),
            "count": counts,
            "indexed": encoded % 2 == 0,
        }
    )


def _combine_incrementally(
    tables: Iterable[pa.Table],
    combine: Callable[[pa.Table], tuple[Settled, pa.Table]],
    buffer_bytes: int,
) -> Generator[Settled, None, pa.Table]:
    """Combine tables in bounded memory, yielding the results `combine` resolves and returning the pending rows."""
    buffered, new_bytes = [], 0
    for table in tables:
        buffered.append(table)
        new_bytes += table.nbytes
        if new_bytes > max(buffer_bytes, buffered[0].nbytes):
            resolved, pending = combine(pa.concat_tables(buffered))
            buffered, new_bytes = [pending], 0
            yield resolved
    return pa.concat_tables(buffered)


def _find_anchor_hits(
    tables: Iterable[pa.Table], config: PartitionConfig
) -> Iterator[pa.Table]:
    """Yield each pack's anchor hits, flagging the frequent ones."""

    def sum_counts_by_tag(anchors: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        anchors = anchors.take(np.argsort(anchors["tag"].to_numpy()))
        bounds = find_run_offsets(anchors["tag"].to_numpy())
        return (
            anchors,
            bounds,
            np.add.reduceat(anchors["count"].to_numpy(), bounds[:-1], dtype=np.int64),
        )

    def select_hits(
        anchors: pa.Table,
        bounds: np.ndarray,
        is_hit: np.ndarray,
        is_frequent: np.ndarray,
    ) -> pa.Table:
        flagged = anchors.select(["sender", "tag"]).append_column(
            "frequent", [np.repeat(is_frequent, np.diff(bounds))]
        )
        return flagged.filter(np.repeat(is_hit, np.diff(bounds)))

    def resolve_frequent_anchors(anchors: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Emit frequent anchors early, since counts only grow, and collapse each to one row with a saturated count."""
        anchors, bounds, counts = sum_counts_by_tag(anchors)
        is_frequent = counts > config.frequent
        collapsed = anchors.take(bounds[:-1][is_frequent])
        collapsed = collapsed.set_column(
            1, "count", [np.full(len(collapsed), config.frequent + 1, np.int16)]
        )
        pending = anchors.filter(np.repeat(~is_frequent, np.diff(bounds)))
        return select_hits(anchors, bounds, is_frequent, is_frequent), pa.concat_tables(
            [pending, collapsed]
        )

    anchors, bounds, counts = sum_counts_by_tag(
        (
            yield from _combine_incrementally(
                tables, resolve_frequent_anchors, config.buffer_bytes
            )
        )
    )
    is_indexed = np.logical_or.reduceat(anchors["indexed"].to_numpy(), bounds[:-1])
    is_frequent = counts > config.frequent
    yield select_hits(
        anchors, bounds, is_frequent | (is_indexed & (counts > 1)), is_frequent
    )


def _extract_snippets(
    pack_id: int,
    chunks: Iterable[_PackChunk],
    hits: pa.Table,
    matcher: Matcher,
    n_shards: int,
) -> Iterator[RoutedRecords]:
    """Extract and route a pack's snippets, deduplicating each batch before the shuffle."""
    hit_addresses = (hits["sender"].to_numpy().astype(np.int64) << 32) | hits[
        "tag"
    ].to_numpy().view(np.uint32)
    hit_index = KeyIndex(hit_addresses)
    frequent_index = KeyIndex(hit_addresses[hits["frequent"].to_numpy()])
    for docs, units, chunk_start in chunks:
        all_runs = matcher.runs(
            units,
            lambda hashes: hit_index.contains(_hashes_to_addresses(hashes, n_shards)),
        )
        for batch_start in range(0, len(all_runs.first) + 1, _SNIPPET_BATCH_SIZE):
            runs = all_runs.take(slice(batch_start, batch_start + _SNIPPET_BATCH_SIZE))
            doc_ids = docs["doc_id"].to_numpy()[
                np.searchsorted(units.bounds, runs.first, "right") - 1
            ]
            texts = _slice_units(units, runs.first, runs.count + matcher.length - 1)
            snippets = _build_snippet_table(
                (pack_id << 32) + chunk_start + runs.first,
                runs.count,
                doc_ids,
                runs.lead,
                texts,
            )
            duplicates, is_distinct = _deduplicate_snippets(snippets, matcher, n_shards)
            yield duplicates

            snippets = snippets.filter(is_distinct)
            addresses = _hashes_to_addresses(runs.key[is_distinct], n_shards)
            is_frequent = frequent_index.contains(addresses)
            addresses[is_frequent] = _texts_to_addresses(
                snippets["text"].filter(is_frequent), n_shards
            )
            yield _route_snippets(snippets, addresses, is_frequent)


def _slice_units(
    units: Bytes | Words, positions: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    starts = units.offset(positions)
    ends = units.offset(positions + lengths)
    data = memoryview(units.data)
    joined = b"".join(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return from_byte_buffer(joined, lengths_to_offsets(ends - starts))


def _build_snippet_table(
    locations: np.ndarray,
    counts: np.ndarray,
    doc_ids: np.ndarray,
    anchor_offsets: np.ndarray,
    texts: pa.Array,
) -> pa.Table:
    """Build snippets of `counts` windows. A location encodes the pack id (upper 32 bits) and position (lower 32)."""
    int_columns = {
        "pack": locations >> 32,
        "first": locations & _LOW_32_BITS_MASK,
        "count": counts,
    }
    int_columns = {
        name: values.astype(np.int32) for name, values in int_columns.items()
    }
    return pa.table(
        {
            **int_columns,
            "doc_id": doc_ids,
            "lead": anchor_offsets.astype(np.int16),
            "text": texts,
        }
    )


def _encode_locations(snippets: pa.Table) -> np.ndarray:
    return (snippets["pack"].to_numpy().astype(np.int64) << 32) | snippets[
        "first"
    ].to_numpy()


def _texts_to_addresses(texts: pa.Array | pa.ChunkedArray, n_shards: int) -> np.ndarray:
    data, bounds = to_byte_buffer(texts)
    return _hashes_to_addresses(xxh64(data, bounds[:-1], bounds[1:]), n_shards)


def _route_snippets(
    snippets: pa.Table, addresses: np.ndarray, is_frequent: np.ndarray | bool = False
) -> RoutedRecords:
    lanes = np.where(is_frequent, _CROWDED, addresses % _LANES)
    return addresses >> 32, snippets.add_column(0, "lane", [lanes.astype(np.int8)])


def _route_known_duplicates(
    locations: np.ndarray, counts: np.ndarray | int, n_shards: int
) -> RoutedRecords:
    """Forward known duplicate windows as snippets with empty text, routed through one shard per pack."""
    starts, ends = merge_spans(locations, locations + counts)
    zeros = np.zeros_like(starts)
    empty_texts = from_byte_buffer(b"", np.zeros(len(starts) + 1, np.int64))
    return _route_snippets(
        _build_snippet_table(starts, ends - starts, zeros, zeros, empty_texts),
        (starts >> 32) % n_shards << 32,
    )


def _has_earlier_duplicate(
    classes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, matcher: Matcher
) -> np.ndarray:
    """Flag rows whose class contains a smaller id or, with `within_documents`, the same id at an earlier position."""
    is_duplicate = np.zeros(len(classes), bool)
    for sort_key in (
        [doc_ids, positions.astype(np.int64)] if matcher.within_documents else [doc_ids]
    ):
        class_min = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(class_min, classes[~is_duplicate], sort_key[~is_duplicate])
        is_duplicate |= sort_key > class_min[classes]
    return is_duplicate


def _deduplicate_snippets(
    snippets: pa.Table, matcher: Matcher, n_shards: int
) -> tuple[RoutedRecords, np.ndarray]:
    """Return the routed duplicates (snippets that equal an earlier one or have empty text) and a mask of the rest."""
    classes = snippets["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    locations = _encode_locations(snippets)
    is_duplicate = _has_earlier_duplicate(
        classes, snippets["doc_id"].to_numpy(), locations, matcher
    )
    is_duplicate |= pc.binary_length(snippets["text"]).to_numpy() == 0
    return (
        _route_known_duplicates(
            locations[is_duplicate],
            snippets["count"].to_numpy()[is_duplicate],
            n_shards,
        ),
        ~is_duplicate,
    )


def _match_shard_windows(
    tables: Iterable[pa.Table], matcher: Matcher, n_shards: int, config: PartitionConfig
) -> Iterator[RoutedRecords]:
    """Emit a shard's duplicate windows, and reroute the windows of frequent anchors for a second pass."""

    def split_duplicates(snippets: pa.Table) -> tuple[RoutedRecords, pa.Table]:
        duplicates, is_distinct = _deduplicate_snippets(snippets, matcher, n_shards)
        return duplicates, snippets.filter(is_distinct)

    duplicates, snippets = split_duplicates(
        (
            yield from _combine_incrementally(
                tables, split_duplicates, config.buffer_bytes
            )
        )
    )
    yield duplicates

    frequent_snippets = snippets.filter(pc.equal(snippets["lane"], _CROWDED))
    for rows in batches(frequent_snippets["count"].to_numpy(), _SNIPPET_BATCH_SIZE):
        duplicates, windows = split_duplicates(
            _explode_windows(frequent_snippets[rows], matcher)
        )
        yield duplicates
        yield _route_snippets(windows, _texts_to_addresses(windows["text"], n_shards))

    # Equal windows share a lane, so lanes can be matched in small, independent batches.
    snippets = snippets.sort_by("lane")[len(frequent_snippets) :]
    lane_bytes = np.bincount(
        snippets["lane"].to_numpy(), pc.binary_length(snippets["text"]).to_numpy()
    )
    lane_bounds = lengths_to_offsets(np.bincount(snippets["lane"].to_numpy()))
    batch_bounds = (
        lane_bounds[[lanes.start, lanes.stop]]
        for lanes in batches(lane_bytes.astype(int), _SLAB_BYTES)
    )
    duplicate_locations = [
        _find_duplicate_windows(snippets[start:end], matcher)
        for start, end in batch_bounds
    ]
    yield _route_known_duplicates(
        np.concatenate([np.zeros(0, np.int64), *duplicate_locations]), 1, n_shards
    )


def _explode_windows(snippets: pa.Table, matcher: Matcher) -> pa.Table:
    """Explode snippets into one row per window."""
    units = matcher.units(snippets["text"])
    counts = snippets["count"].to_numpy()
    parent_rows = parent_indices(counts)
    window_offsets = concat_ranges(0, counts)
    doc_ids = snippets["doc_id"].to_numpy()[parent_rows]
    anchor_offsets = snippets["lead"].to_numpy()[parent_rows] - window_offsets
    texts = _slice_units(
        units, units.bounds[parent_rows] + window_offsets, matcher.length
    )
    return _build_snippet_table(
        _encode_locations(snippets)[parent_rows] + window_offsets,
        np.ones_like(window_offsets),
        doc_ids,
        anchor_offsets,
        texts,
    )


def _find_duplicate_windows(snippets: pa.Table, matcher: Matcher) -> np.ndarray:
    """Return the locations of windows that duplicate an earlier window in these snippets."""
    counts = snippets["count"].to_numpy()
    classes = matcher.window_classes(
        matcher.units(snippets["text"]), snippets["lead"].to_numpy()
    )
    locations = concat_ranges(_encode_locations(snippets), counts)
    return locations[
        _has_earlier_duplicate(
            classes,
            np.repeat(snippets["doc_id"].to_numpy(), counts),
            locations,
            matcher,
        )
    ]


def _remove_chunk_spans(
    chunk: _PackChunk, duplicates: pa.Table, matcher: Matcher
) -> pa.Table:
    """Remove duplicate spans from one chunk, given the duplicate windows of its whole pack."""
    docs, units, chunk_start = chunk
    run_starts = duplicates["first"].to_numpy().astype(np.int64) - chunk_start
    in_chunk = (0 <= run_starts) & (run_starts < units.bounds[-1])
    run_starts = run_starts[in_chunk]
    counts = duplicates["count"].to_numpy()[in_chunk]
    # Put the document index in the upper 32 bits so that spans never merge across documents.
    run_starts |= (np.searchsorted(units.bounds, run_starts, "right") - 1) << 32
    starts, ends = merge_spans(run_starts, run_starts + counts + matcher.length - 1)
    doc_indices = starts >> 32
    starts = starts & _LOW_32_BITS_MASK
    ends = ends & _LOW_32_BITS_MASK
    spans = pa.StructArray.from_arrays(
        [starts - units.bounds[doc_indices], ends - units.bounds[doc_indices]],
        ["start", "end"],
    )
    span_bounds = np.searchsorted(doc_indices, np.arange(len(docs) + 1))

    data, bounds = to_byte_buffer(docs["text"])
    byte_starts = units.source_offset(starts)
    byte_ends = np.minimum(units.source_offset(ends), bounds[doc_indices + 1])
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_texts = from_byte_buffer(
        data[keep_mask],
        bounds - lengths_to_offsets(byte_ends - byte_starts)[span_bounds],
    ).cast(pa.binary())
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": np.diff(units.bounds),
            "spans": lists(spans, span_bounds),
            "kept": pc.if_else(pc.is_valid(docs["text"]), kept_texts, None),
        }
    )
