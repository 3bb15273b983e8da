"""Detect benchmark contamination in documents using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even when the item is
fully contained. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., "Internet-Scale Domain
Search"). For each partition, document signatures are computed over passages of a matching size. The containment
threshold then gives a lower bound on the probability that a signature value matches, and hence a minimum match count
that a contained item reaches with high probability, even if it is scattered across the document. Candidates are
verified against the exact shingle sets.

An item shorter than a shingle is treated as a single shingle of its own width and looked up directly.

Text is tokenized into lowercase runs of letters and digits, so matching ignores case, punctuation and whitespace. In
scripts written without spaces between words, each character counts as a word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    lists,
    mix64,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from logloom.llm.texts import Words, map_texts, broadcast_model

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Approximate upper limit on the benchmark text in each broadcast index.
BLOCK_BYTES = 16 << 20

_NUM_PERMUTATIONS = 64
_MAX_FALSE_NEGATIVE_RATE = 1e-4
# Per-item signature overhead, counted towards the block size in addition to the text.
_ITEM_BYTES = 128
_MATCH_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese"
# Japanese long-vowel and voicing marks are listed explicitly because they belong to no single script.
_UNSPACED_CHAR_PATTERN = (
    "[ーｰﾞﾟ" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS.split()) + "]"
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
    output: str = "leaks",
) -> DataFrame:
    """Add or replace the `output` column with the sorted (`item_id`, `containment`) matches for each full `text`.

    `benchmark` must have `item_id` and `text` columns. Containment is the fraction of an item's distinct shingles found
    in the document and must be at least `min_containment`. At exactly that threshold, the false negative rate is at
    most 1 in 10,000. An item shorter than a shingle matches wherever its words appear consecutively and is never
    missed. Documents and items whose text is null or has no words never match. Duplicate items are reported once, and
    a null `item_id` is treated like any other. Each row of `docs` is evaluated independently of other rows and columns.

    The corpus is not shuffled. A benchmark larger than `block_bytes` is split into blocks, with one pass per block.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = -(
        -(items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 1)
        // block_bytes
    )
    docs = docs.withColumn(output, F.array().cast(_MATCHES_SCHEMA))
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        index = broadcast_model(
            docs.sparkSession,
            ContainmentIndex(block_items, shingle_words, min_containment),
        )
        docs = docs.withColumn(
            output, F.sort_array(F.concat(output, _search_index(index)))
        )
        if block + 1 < n_blocks:
            docs = materialize(docs)
            index.unpersist()
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows in which `flag_contamination` finds a match and return the rest unchanged."""
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    flagged = flag_contamination(
        docs, benchmark, shingle_words, min_containment, output=temp_col
    )
    return flagged.filter(F.size(temp_col) == 0).drop(temp_col)


def _search_index(index: Broadcast) -> Column:
    return map_texts("text", lambda texts: index.value.search(texts), _MATCHES_SCHEMA)


@dataclass(frozen=True)
class _MinHashPartition:
    """Items of similar size, their signatures in item order, and the minimum number of matching signature values."""

    passage: int
    items: np.ndarray
    signatures: KeyIndex
    agreements: int


@dataclass(frozen=True)
class _ShortItemPartition:
    """Items of exactly `width` words (shorter than a shingle) and their hashes."""

    width: int
    items: np.ndarray
    hashes: KeyIndex


class ContainmentIndex:
    """MinHash index for one block of items, partitioned by distinct shingle count in powers of two."""

    def __init__(self, items: pa.Table, shingle_words: int, min_containment: float):
        self._ids = items["item_id"].to_pylist()
        self._words = _words(items["text"])
        self._width = shingle_words
        self._threshold = min_containment
        hashes, counts = self._words.shingles(shingle_words)
        indexed_items = np.flatnonzero(counts)
        signatures = _compute_signatures(
            hashes, lengths_to_offsets(counts)[indexed_items]
        )
        sizes = np.array(
            [
                len(self._words.shingle_set(item, shingle_words))
                for item in indexed_items
            ],
            int,
        )
        exponents = np.ceil(np.log2(sizes)).astype(int)
        self._partitions = []
        for exponent in np.unique(exponents).tolist():
            mask = exponents == exponent
            passage_size = 2 << exponent
            min_size = sizes[mask].min()
            # The item's minimum-hash shingle must occur in the document and also be the minimum of its passage.
            match_prob = min_containment * min_size / (min_size + passage_size - 1)
            key_index = KeyIndex(_keys(signatures[mask]))
            self._partitions.append(
                _MinHashPartition(
                    passage_size,
                    indexed_items[mask],
                    key_index,
                    _min_signature_matches(match_prob),
                )
            )
        self._widths = np.minimum(np.diff(self._words.bounds), shingle_words)
        self._short_partitions = []
        for width in np.setdiff1d(self._widths, [0, shingle_words]).tolist():
            short_items = np.flatnonzero(self._widths == width)
            hashes, counts = self._words.shingles(width)
            self._short_partitions.append(
                _ShortItemPartition(
                    width,
                    short_items,
                    KeyIndex(hashes[lengths_to_offsets(counts)[short_items]]),
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items contained in each text, with their containment scores."""
        words = _words(texts)
        candidates = np.union1d(self._candidates(words), self._short_candidates(words))
        text_idx, item_idx = np.divmod(candidates, max(len(self._ids), 1))
        matches = []
        match_counts = np.zeros(len(texts), int)
        offsets = find_run_offsets(text_idx)
        for start, end in zip(offsets, offsets[1:]):
            widths = self._widths[item_idx[start:end]].tolist()
            text_shingles = {
                width: words.shingle_set(text_idx[start], width)
                for width in set(widths)
            }
            for candidate, width in zip(item_idx[start:end], widths):
                item_shingles = self._words.shingle_set(candidate, width)
                if (
                    containment := len(item_shingles & text_shingles[width])
                    / len(item_shingles)
                ) >= self._threshold:
                    matches.append((self._ids[candidate], containment))
                    match_counts[text_idx[start]] += 1
        return lists(pa.array(matches, _MATCH_TYPE), lengths_to_offsets(match_counts))

    def _candidates(self, words: Words) -> np.ndarray:
        """Return sorted candidate pairs, encoded as `text_idx * number of items + item_idx`."""
        hashes, counts = words.shingles(self._width)
        candidates = [np.zeros(0, int)]
        prev_starts = None
        signatures = None
        for partition in self._partitions:
            passage_counts = -(-counts // partition.passage)
            text_idx = parent_indices(passage_counts)
            starts = (
                lengths_to_offsets(counts)[text_idx]
                + concat_ranges(0, passage_counts) * partition.passage
            )
            # Passages are nested, so only the shortest need signatures computed from the shingles.
            if signatures is None:
                signatures = _compute_signatures(hashes, starts)
            else:
                signatures = np.minimum.reduceat(
                    signatures, np.searchsorted(prev_starts, starts)
                )
            prev_starts = starts
            signature_matches = np.zeros(0, int)
            for query_idx, row_idx in partition.signatures.matches(_keys(signatures)):
                pairs = (
                    text_idx[query_idx // _NUM_PERMUTATIONS] * len(self._ids)
                    + partition.items[row_idx // _NUM_PERMUTATIONS]
                )
                signature_matches = np.union1d(
                    signature_matches,
                    pairs * _NUM_PERMUTATIONS + row_idx % _NUM_PERMUTATIONS,
                )
            pairs, match_counts = np.unique(
                signature_matches // _NUM_PERMUTATIONS, return_counts=True
            )
            candidates.append(pairs[match_counts >= partition.agreements])
        return np.sort(np.concatenate(candidates))

    def _short_candidates(self, words: Words) -> np.ndarray:
        """Return sorted candidate pairs for items shorter than a shingle, encoded as in `_candidates`."""
        candidates = np.zeros(0, int)
        for partition in self._short_partitions:
            hashes, counts = words.shingles(partition.width)
            text_idx = parent_indices(counts)
            for query_idx, row_idx in partition.hashes.matches(hashes):
                candidates = np.union1d(
                    candidates,
                    text_idx[query_idx] * len(self._ids) + partition.items[row_idx],
                )
        return candidates


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words.folded(
        pc.replace_substring_regex(texts, _UNSPACED_CHAR_PATTERN, r" \0 ")
    )


def _compute_signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute one MinHash signature row for each segment of shingle hashes."""
    hashes = hashes.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    return np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )


def _keys(signatures: np.ndarray) -> np.ndarray:
    """Flatten signatures into lookup keys in row-major order, tagging each value with its permutation index."""
    return (signatures | (np.arange(_NUM_PERMUTATIONS) << 32)).ravel()


def _min_signature_matches(match_prob: float) -> int:
    """Return the highest match count threshold that stays within `_MAX_FALSE_NEGATIVE_RATE`, but at least 1."""
    n = _NUM_PERMUTATIONS
    cdf = accumulate(
        math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k) for k in range(n)
    )
    return max(1, sum(probability <= _MAX_FALSE_NEGATIVE_RATE for probability in cdf))
