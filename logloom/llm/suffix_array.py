"""Remove byte substrings that already occur in an earlier document, using suffix arrays.

Suffixes are partitioned by the minimizer of their prefix, i.e. the substring with the smallest hash. Suffixes with the
same prefix therefore land in the same shard, and suffixes whose minimizer occurs in no other document need no sorting.
Each shard builds its suffix array by bucket-pointer refinement (Schürmann and Stoye, "An Incomplex Algorithm for Fast
Suffix Array Construction"), only to the depth needed to detect a duplicate. See `repeats` for the Spark plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    pack_byte_windows,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from logloom.llm.repeats import (
    PartitionConfig,
    WindowRuns,
    find_anchor_runs,
    remove_duplicate_spans,
)
from logloom.llm.texts import Bytes, window_counts

MIN_BYTES = 50

_GRAM_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every byte that is part of a `min_bytes`-byte substring also found in a document with a smaller id.

    For each row of `docs` (`doc_id`, `text`; other columns are ignored) the result has `doc_id`, `n_bytes`, `spans`
    (the maximal removed ranges, as `start` and exclusive `end` UTF-8 byte offsets) and `kept`. The `kept` column is
    binary because a span boundary can fall inside a multi-byte character. Substrings are matched against the original
    input and never cross document boundaries, regardless of document length.

    Null text has zero bytes and stays null. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Empty input returns an empty result.
    """
    return remove_duplicate_spans(
        docs, _SuffixMatcher(min_bytes), layout
    ).withColumnRenamed("size", "n_bytes")


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first `depth` bytes, and the bucket pointer of each suffix.

    A bucket holds the suffixes that compare equal so far, and a suffix's pointer is the last index of its bucket.
    Initial buckets are formed by q-gram. A bucket whose suffixes share `sorted_depth` bytes is sorted by the pointers
    of the suffixes starting up to `sorted_depth` bytes later. Pointers are updated in place, so each pass builds on
    the previous one and doubles the depth; singleton buckets are skipped. The order of suffixes shorter than `depth`
    is unspecified.
    """
    qgrams = pack_byte_windows(data, min(_GRAM_BYTES, depth))
    suffixes = np.argsort(qgrams)
    pointers = np.full(len(data) + depth, -1)

    def refine_buckets(
        indices: np.ndarray, sorted_keys: np.ndarray, sorted_depth: int
    ) -> None:
        bucket_bounds = find_run_offsets(sorted_keys)
        bucket_sizes = np.diff(bucket_bounds)
        pointers[suffixes[indices]] = np.repeat(
            indices[bucket_bounds[1:] - 1], bucket_sizes
        )
        indices = indices[np.repeat(bucket_sizes > 1, bucket_sizes)]
        if sorted_depth < depth and len(indices):
            offset = min(sorted_depth, depth - sorted_depth)
            tied_suffixes = suffixes[indices]
            keys = (
                pointers[tied_suffixes] * len(pointers)
                + pointers[tied_suffixes + offset]
            )
            order = np.argsort(keys)
            suffixes[indices] = tied_suffixes[order]
            refine_buckets(indices, keys[order], sorted_depth + offset)

    refine_buckets(np.arange(len(data)), qgrams[suffixes], min(_GRAM_BYTES, depth))
    return suffixes, pointers[: len(data)]


@dataclass(frozen=True)
class _SuffixMatcher:
    length: int
    within_documents = False

    def units(self, texts: pa.ChunkedArray) -> Bytes:
        return Bytes(*to_byte_buffer(texts))

    def anchors(self, units: Bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimizers as anchors, deduplicated within each document."""
        runs = self._minimizer_runs(units)
        doc_indices = np.searchsorted(units.bounds, runs.first, "right")
        order = np.argsort(runs.key, kind="stable")
        return (
            runs.key[order[find_run_offsets(runs.key[order], doc_indices[order])[:-1]]],
            runs.key[:0],
        )

    def runs(
        self, units: Bytes, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> WindowRuns:
        runs = self._minimizer_runs(units)
        return runs.take(is_hit(runs.key))

    def window_classes(self, snippets: Bytes, anchor_offsets: np.ndarray) -> np.ndarray:
        _, pointers = sort_suffixes(snippets.data, self.length)
        return pointers[
            concat_ranges(
                snippets.bounds[:-1], window_counts(snippets.bounds, self.length)
            )
        ]

    def _minimizer_runs(self, units: Bytes) -> WindowRuns:
        # A half-window minimizer is long enough to avoid chance matches and short enough for many windows to share.
        width = self.length // 2
        counts = window_counts(units.bounds, self.length)
        mask_run_lengths = np.column_stack(
            [counts, np.diff(units.bounds) - counts]
        ).ravel()
        is_window_start = np.repeat(
            np.arange(len(mask_run_lengths)) % 2 == 0, mask_run_lengths
        )
        run_batches = []
        for start in range(0, len(units.data) + 1, _WINDOW_BATCH_SIZE):
            end = start + _WINDOW_BATCH_SIZE
            hashes = _rolling_hashes(units.data[start : end + self.length], width)
            runs = find_anchor_runs(
                hashes,
                self.length - width + 1,
                np.flatnonzero(is_window_start[start:end]),
            )
            run_batches.append(runs._replace(first=runs.first + start))
        return WindowRuns.concatenated(run_batches)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` bytes."""
    qgram_size = min(_GRAM_BYTES, width)
    qgram_hashes = mix64(pack_byte_windows(data, qgram_size))
    hashes = np.zeros(max(len(data) - width + 1, 0), np.uint64)
    for shift in [*range(0, width - qgram_size, qgram_size), width - qgram_size]:
        hashes += qgram_hashes[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes
