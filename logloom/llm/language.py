"""Language identification with bit-sliced Bloom filters over n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
bit-sliced, so one probe returns a bitmask of all languages that contain an n-gram. A text's hits are counted per
language and corrected for each filter's false positive rate, and the highest-scoring language is predicted.

N-grams are taken over the UTF-8 bytes of the lowercased letters, with word separators collapsed to a single space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.frames import collect_at_most, create_local_df
from logloom.llm.arrays import (
    GOLDEN_RATIO_64,
    count_set_bits,
    pack_byte_windows,
    parent_indices,
)
from logloom.llm.columns import uniform
from logloom.llm.texts import (
    LETTERS,
    SPACE,
    Words,
    map_texts,
    iter_text_chunks,
    broadcast_model,
)

UNDETERMINED = "und"
SAMPLE_TEXTS = 2000
MIN_SCORE = 0.2

# With 2 ** 22 slots a filter takes 512 KiB, so the broadcast model stays within 256 MiB.
MAX_LANGUAGES = 512
_HASH_BITS = 22
_NUM_HASHES = 2
_NGRAM_SIZES = (3, 4, 6)
# An n-gram is characteristic of a language if its frequency there is at least this fraction of its maximum frequency
# across languages.
_TYPICAL = 0.25
_POSITIONS_AT_ONCE = 1 << 16
_PORTIONS_AT_ONCE = 64


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending number of training texts.

    The filter for language `i` is stored in bit `i % 8` of row `i // 8` of `slices`.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's `lang` and `score`, the estimated fraction of its n-grams characteristic of `lang`."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, text_idx in _extract_ngrams(texts):
            span = slice(text_idx[0], text_idx[-1] + 1)
            slots, text_idx = _hash_to_slots(ngrams), text_idx - span.start
            totals[span, 0] += np.bincount(text_idx)
            for row, filters in enumerate(self.slices):
                masks = np.bitwise_and.reduce([filters.take(slot) for slot in slots])
                hits[span, row] += count_set_bits(
                    masks, text_idx, span.stop - span.start
                )

        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        corrected = np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        # Append a zero column for `UNDETERMINED`, selected only if the text has no letters or the model no languages.
        scores = np.column_stack(
            [np.where(has_letter[:, None], corrected, -1), np.zeros(len(texts))]
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["lang", "score"]
        )


def fit_language_filters(
    labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS
) -> LanguageFilters:
    """Fit the filters on `text` and `lang`, sampling up to roughly `sample_texts` distinct texts per language.

    Rows with a null in either column are dropped, and duplicates count once. Empty input gives a model with no
    languages.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("lang", "text").dropna()
    lang_counts_df = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = sorted(
        collect_at_most(lang_counts_df, MAX_LANGUAGES, "languages"),
        key=lambda row: (-row.texts, row.lang),
    )
    rates = [
        (row.lang, lang_id, sample_texts / max(row.texts, 1))
        for lang_id, row in enumerate(lang_counts)
    ]
    sample = (
        labelled.join(
            F.broadcast(
                create_local_df(spark, rates, "lang string, number int, rate double")
            ),
            "lang",
        )
        .filter(uniform("text") < F.col("rate"))
        .select("number", "text")
        .distinct()
    )
    ngram_counts = (
        sample.mapInArrow(_count_ngrams, "number int, gram long, n long")
        .groupBy("number", "gram")
        .sum("n")
    )
    ngram_counts = ngram_counts.toDF("number", "gram", "n")
    frequency = F.col("n") / F.col("total")
    selected_ngrams = (
        ngram_counts.join(
            F.broadcast(ngram_counts.groupBy("number").agg(F.sum("n").alias("total"))),
            "number",
        )
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= _TYPICAL * F.col("highest"))
    )
    # Aggregate the filters by 64-bit word so that no single task processes an entire language.
    bitmasks = selected_ngrams.select("number", "gram").mapInArrow(
        _build_bitset_words, "number int, word int, bits long"
    )
    words = (
        bitmasks.groupBy("number", "word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )

    slices = np.zeros((-(-len(lang_counts) // 8), 1 << _HASH_BITS), np.uint8)
    fill_ratios = np.zeros(len(lang_counts))
    for lang_id in range(len(lang_counts)):
        lang_words = words.filter(pc.field("number") == lang_id)
        packed = np.zeros((1 << _HASH_BITS) // 64, "<i8")
        packed[lang_words["word"]] = lang_words["bits"]
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        slices[lang_id // 8] |= bits << (lang_id % 8)
        fill_ratios[lang_id] = np.count_nonzero(bits) / (len(bits) + 1)
    return LanguageFilters(
        [row.lang for row in lang_counts], slices, fill_ratios**_NUM_HASHES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), based only on each row's full `text`.

    The result is `und` and 0 if the text is null or has no letters, or if the model has no languages. Ties are broken
    in favour of the language with the most training texts. Does not shuffle.
    """
    prediction = _predict_language(docs, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose `text` scores at least `min_score` (must be positive) for a known language."""
    return docs.filter(_predict_language(docs, filters)["score"] >= min_score)


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return map_texts(
        "text",
        lambda texts: broadcast_filters.value.predict(texts),
        "lang string, score double",
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of byte n-grams packed into integers, along with their text indices in ascending order."""
    words = Words.folded(texts, LETTERS)
    offsets = words.offset(words.bounds)
    data = np.insert(words.data, offsets[:-1], SPACE)
    text_idx = parent_indices(np.diff(offsets) + 1)
    for start in range(0, len(data), _POSITIONS_AT_ONCE):
        windows = pack_byte_windows(data[start : start + _POSITIONS_AT_ONCE + 8])
        for width in _NGRAM_SIZES:
            end_text_idx = text_idx[
                start + width - 1 : start + width - 1 + _POSITIONS_AT_ONCE
            ]
            in_same_text = text_idx[start : start + len(end_text_idx)] == end_text_idx
            if in_same_text.any():
                yield windows[: len(end_text_idx)][in_same_text] >> (
                    64 - 8 * width
                ), end_text_idx[in_same_text]


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    slots = []
    for _ in range(_NUM_HASHES):
        ngrams = (ngrams ^ (ngrams >> 32)) * GOLDEN_RATIO_64
        slots.append((ngrams >> (64 - _HASH_BITS)).view(np.int64))
    return slots


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_id in pc.unique(batch["number"]):
            texts = batch["text"].filter(pc.equal(batch["number"], lang_id))
            ngram_chunks = (
                ngrams
                for chunk in iter_text_chunks(texts)
                for ngrams, _ in _extract_ngrams(chunk)
            )
            while buffered := list(islice(ngram_chunks, _PORTIONS_AT_ONCE)):
                ngrams, counts = np.unique(
                    np.concatenate(buffered).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "number": pa.repeat(lang_id, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _build_bitset_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slots in _hash_to_slots(batch["gram"].to_numpy().view(np.uint64)):
            word, bit = np.divmod(slots, 64)
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "word": word.astype(np.int32),
                    "bits": 1 << bit,
                }
            )
