"""Flat byte and word array representations of text, and helpers to build them from Spark columns."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    GOLDEN_RATIO_64,
    batches,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
    concat_ranges,
    xxh64,
)

# Tasks process text in chunks of this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20

SPACE = ord(" ")


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


_ASCII = [chr(code) for code in range(128)]
VERBATIM = _build_translation_table(string.whitespace, lower=False)
ASCII_LOWER = _build_translation_table(string.whitespace, lower=True)
LETTERS = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalpha()), lower=True
)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(char for char in _ASCII if not char.isalnum()), lower=True
)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `CHUNK_BYTES`, without splitting any text."""
    for chunk_slice in batches(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
    ):
        yield texts[chunk_slice]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a text column in chunks, as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition.

    Spark itself uses cloudpickle only for functions, not for broadcast variables.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@dataclass(frozen=True)
class Bytes:
    """A batch of texts stored as a flat byte array."""

    data: np.ndarray
    bounds: np.ndarray

    def offset(self, positions: np.ndarray) -> np.ndarray:
        return positions

    def source_offset(self, positions: np.ndarray) -> np.ndarray:
        return positions


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. `data` holds each word followed by one space; `bounds` are word offsets."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    source_offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes = VERBATIM) -> Words:
        """Map each byte through `translation_table` and split on spaces. Null text yields no words."""
        source, source_bounds = to_byte_buffer(texts)
        data = np.insert(
            np.frombuffer(source.tobytes().translate(translation_table), np.uint8),
            source_bounds[1:],
            SPACE,
        )
        keep_mask = data != SPACE
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        inserted_spaces = np.arange(len(source_bounds))
        bounds = np.searchsorted(starts, source_bounds + inserted_spaces)
        offsets = np.append(0, np.cumsum(ends - starts + 1))
        source_offsets = np.append(
            starts - np.repeat(inserted_spaces[:-1], np.diff(bounds)), len(source)
        )
        return cls(data[keep_mask], bounds, offsets, source_offsets)

    @classmethod
    def folded(
        cls, texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS
    ) -> Words:
        """Tokenize text in any script into lowercase words, dropping punctuation and symbols."""
        return cls.split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "
            ),
            translation_table,
        )

    def offset(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the given words in `data`."""
        return self.offsets[positions]

    def source_offset(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the given words in the original texts."""
        return self.source_offsets[positions]

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary (entries keep their trailing space)."""
        encoded_words = from_byte_buffer(self.data, self.offsets).dictionary_encode()
        return encoded_words.indices.to_numpy(), encoded_words.dictionary

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every `width`-word shingle, and the number of shingles per text."""
        word_ids, vocabulary = self.encoded()
        data, bounds = to_byte_buffer(vocabulary)
        word_hashes = xxh64(data, bounds[:-1], bounds[1:])[word_ids]
        rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + word_hashes[shift : shift + len(rolling_hashes)]
            )
        counts = window_counts(self.bounds, width)
        return mix64(rolling_hashes[concat_ranges(self.bounds[:-1], counts)]), counts

    def shingle_set(self, text_index: int, width: int) -> set[bytes]:
        """Return the distinct shingles of one text as raw bytes."""
        offsets = self.offsets[
            self.bounds[text_index] : self.bounds[text_index + 1] + 1
        ]
        data = self.data[offsets[0] : offsets[-1]].tobytes()
        offsets = (offsets - offsets[0]).tolist()
        return {data[start:end] for start, end in zip(offsets, offsets[width:])}


def window_counts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of `width` units in each text."""
    return np.maximum(np.diff(bounds) - width + 1, 0)
