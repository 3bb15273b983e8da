"""Remove duplicate word sequences, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the window length, which are indexed. Every window contains
at least one full block, so probing the index with every shingle of that length matches each later occurrence of a
window to a block in its first occurrence. Matches are extended word by word in both directions, and overlapping
extensions are merged into maximal exact duplicates. See `repeats` for the Spark plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import parent_indices, concat_ranges
from logloom.llm.repeats import (
    PartitionConfig,
    WindowRuns,
    find_anchor_runs,
    remove_duplicate_spans,
)
from logloom.llm.texts import Words, window_counts

MIN_WORDS = 20

# Sentinel that sorts after every block hash, because block hashes never have the highest bit set.
_NO_MATCH = np.iinfo(np.uint64).max


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every word that is part of a `min_words`-word sequence with an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower position in the same document. Words
    are split on ASCII whitespace and matched exactly against the original input, regardless of text length. For each
    row of `docs` (`doc_id`, `text`; other columns are ignored) the result has `doc_id`, `n_words`, `spans` (the maximal
    removed ranges, as `start` and exclusive `end` word offsets) and `text`, without the removed words and their
    trailing whitespace.

    Null text has zero words and stays null. Rows with the same id are ordered by text, so a duplicate row counts as a
    later occurrence. Rows with a null id are excluded from matching. Empty input returns an empty result.
    """
    deduplicated_df = remove_duplicate_spans(docs, _BlockMatcher(min_words), layout)
    return deduplicated_df.select(
        "doc_id",
        F.col("size").alias("n_words"),
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


@dataclass(frozen=True)
class _BlockMatcher:
    length: int
    within_documents = True

    @property
    def block(self) -> int:
        return (self.length + 1) // 2

    def units(self, texts: pa.ChunkedArray) -> Words:
        return Words.split(texts)

    def anchors(self, units: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = self._rolling(units)
        is_aligned = concat_ranges(0, counts) % self.block == 0
        return hashes[is_aligned], hashes[~is_aligned]

    def runs(
        self, units: Words, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> WindowRuns:
        """Group windows into runs by anchor. A window with several index hits uses the one with the smallest hash."""
        hashes, counts = self._rolling(units)
        hit_hashes = np.full(units.bounds[-1], _NO_MATCH, np.uint64)
        hit_mask = is_hit(hashes)
        hit_hashes[concat_ranges(units.bounds[:-1], counts)[hit_mask]] = hashes[
            hit_mask
        ]
        window_starts = concat_ranges(
            units.bounds[:-1], window_counts(units.bounds, self.length)
        )
        runs = find_anchor_runs(hit_hashes, self.length - self.block + 1, window_starts)
        return runs.take(runs.key != _NO_MATCH)

    def window_classes(self, snippets: Words, anchor_offsets: np.ndarray) -> np.ndarray:
        """Return an equivalence class id for each window.

        All matches of a block are extended together rather than pairwise; each additional word refines the classes.
        """
        word_ids, vocabulary = snippets.encoded()
        starts = snippets.bounds[:-1]
        ends = snippets.bounds[1:]

        def refine_classes(class_ids: np.ndarray, offset: int) -> np.ndarray:
            positions = starts + anchor_offsets + offset
            next_word_ids = np.where(
                (starts <= positions) & (positions < ends),
                word_ids.take(positions, mode="clip"),
                len(vocabulary),
            )
            return _dense_ids(class_ids * (len(vocabulary) + 1) + next_word_ids)

        max_extension = self.length - self.block
        right_classes = list(
            accumulate(
                range(self.length),
                refine_classes,
                initial=np.zeros(len(anchor_offsets), np.int64),
            )
        )
        left_classes = list(
            accumulate(
                range(-1, -max_extension - 1, -1),
                refine_classes,
                initial=right_classes[self.block],
            )
        )

        counts = window_counts(snippets.bounds, self.length)
        snippet_indices = parent_indices(counts)
        left_lengths = anchor_offsets[snippet_indices] - concat_ranges(0, counts)
        left_ids = np.array(left_classes)[left_lengths, snippet_indices]
        right_ids = np.array(right_classes)[self.length - left_lengths, snippet_indices]
        return _dense_ids(
            (left_lengths * len(anchor_offsets) + left_ids) * len(anchor_offsets)
            + right_ids
        )

    def _rolling(self, units: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = units.shingles(self.block)
        return hashes >> 1, counts


def _dense_ids(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
