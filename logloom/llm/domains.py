"""A lightweight text classifier that predicts domain probabilities, trained on a labelled table."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.llm.arrays import to_byte_buffer, lists, parent_indices, find_run_offsets
from logloom.llm.texts import Words, map_texts

SAMPLE_ROWS = 8000
VOCABULARY_SIZE = 256

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation, "\n")
_L2_PENALTY = 1e-4
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on binary bag-of-words, text length, lexical diversity and character class features."""

    domains: list[str]
    vocabulary: pa.Array
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return domain probabilities per text, summing to 1 if there are any domains. Nulls are treated as empty."""
        return _softmax(
            _extract_features(texts, self.vocabulary) @ self.weights + self.bias
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DomainClassifier:
    """Train a classifier on up to `sample_rows` rows of `labels` (`doc_id`, `domain`) joined to their texts in `docs`.

    Rows with nulls are dropped and the rest are deduplicated. Only the sample's features are collected to the driver.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "domain"]
    sampled_labels = (
        labels.select("doc_id", "domain")
        .dropna()
        .distinct()
        .orderBy(*sort_keys)
        .limit(sample_rows)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = materialize(
        labelled_docs.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
    )
    domain_counts = dict(sorted(sample.groupBy("domain").count().collect()))
    vocabulary = _select_vocabulary(sample, domain_counts, vocabulary_size)
    n_features = _extract_features(pa.array([""]), vocabulary).shape[1]

    def featurize(texts: pa.Array) -> pa.Array:
        return lists(
            _extract_features(texts, vocabulary).ravel(),
            np.arange(len(texts) + 1) * n_features,
        )

    table = sample.select(
        "doc_id",
        "domain",
        map_texts("text", featurize, "array<float>").alias("features"),
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    inputs = np.asarray(pc.list_flatten(table["features"])).reshape(
        len(table), n_features
    )
    targets = np.asarray(table["domain"])[:, None] == np.array(
        list(domain_counts), object
    )
    return DomainClassifier(
        list(domain_counts), vocabulary, *_fit_softmax_regression(inputs, targets)
    )


def _select_vocabulary(
    sample: DataFrame, domain_counts: dict[str, int], limit: int
) -> pa.Array:
    """Select the top `limit` words by the chi-square statistic of their per-domain document frequencies."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        text_idx, word_ids, dictionary = _word_presence(Words.folded(texts))
        return lists(
            dictionary.take(word_ids).cast(pa.binary()),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    chi_square = F.count("*") * 0.0
    for domain, count in domain_counts.items():
        expected = F.count("*") * (count / sum(domain_counts.values()))
        chi_square += (F.count_if(F.col("domain") == domain) - expected) ** 2 / expected
    words = sample.select(
        "domain",
        F.explode_outer(
            map_texts("text", extract_distinct_words, "array<binary>")
        ).alias("word"),
    )
    ranked = (
        words.dropna()
        .groupBy("word")
        .agg(chi_square.alias("surprise"))
        .orderBy(F.desc("surprise"), "word")
    )
    return pa.array([bytes(row.word) for row in ranked.take(limit)], pa.large_binary())


def _word_presence(words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted distinct (text index, word ID) pairs and the dictionary that maps IDs to words."""
    word_ids, dictionary = words.encoded()
    pairs = np.sort((parent_indices(np.diff(words.bounds)) << 32) | word_ids)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs.astype(np.int32), dictionary


def _extract_features(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    words = Words.folded(texts)
    text_idx, word_ids, dictionary = _word_presence(words)
    # Out-of-vocabulary words map to an extra last column, which is dropped from the result.
    presence = np.zeros((len(texts), len(vocabulary) + 1), np.float32)
    presence[
        text_idx,
        pc.index_in(dictionary, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()[word_ids],
    ] = 1

    data, offsets = to_byte_buffer(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.bounds)
    histograms = np.bincount(
        parent_indices(n_bytes) * 256 + data, minlength=len(texts) * 256
    ).reshape(-1, 256)
    char_ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / (n_bytes + 1)
        for chars in _CHARACTER_CLASSES
    ]
    type_token_ratio = np.bincount(text_idx, minlength=len(texts)) / (n_words + 1)
    return np.column_stack(
        [
            presence[:, :-1],
            np.log1p(n_words),
            (n_words + 1) ** -0.5,
            type_token_ratio,
            *char_ratios,
        ]
    ).astype("f4")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias by Nesterov accelerated gradient descent, preconditioned with Böhning's Hessian bound."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    n = max(len(inputs), 1)
    preconditioner = np.linalg.inv(
        inputs.T @ inputs / (2 * n) + _L2_PENALTY * np.eye(inputs.shape[1])
    )
    weights = prev_weights = np.zeros((inputs.shape[1], targets.shape[1]))
    for iteration in range(_TRAINING_STEPS):
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets) / n
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - preconditioner @ gradient, weights
    return weights[:-1], weights[-1]
