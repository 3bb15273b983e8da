"""Test byte- and word-level exact substring deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logloom.llm import queries
from logloom.llm.repeats import PartitionConfig
from logloom.llm.substrings import remove_repeated_words
from logloom.llm.suffix_array import remove_repeated_bytes, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_final_plan,
    create_test_df,
    sort_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

SMALL_LAYOUT = PartitionConfig(
    pack_bytes=20_000, part_bytes=500, frequent=3, buffer_bytes=1
)


def brute_force_repeats(rows, tokenize, length, within_documents):
    """Return (doc ID, token count, removed spans, retained tokens) for each row. Tokens are bytes or words."""
    first_occurrences, results = {}, []
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )
    for row_index, (doc_id, text) in enumerate(sorted_rows):
        tokens = tokenize((text or "").encode())
        removal_mask = bytearray(len(tokens))
        for start in range(len(tokens) - length + 1 if doc_id is not None else 0):
            location = (row_index, start) if within_documents else doc_id
            if (
                first_occurrences.setdefault(tokens[start : start + length], location)
                != location
            ):
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                [(run[0], run[-1] + 1) for run in runs],
                None if text is None else retained,
            )
        )
    return results


def words_of(data):
    return tuple(data.split())


def make_edge_case_rows():
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:90_000] + "é" + long_text[90_000:],
        "a" * 300,
        "a" * 80,
        "a " * 200,
    ]
    texts += [
        f"{generate_text(n, rng.randrange(30))}\n{passage}  {generate_text(-n, rng.randrange(30))}"
        for n in range(1, 40)
    ]
    texts += [" ".join(long_text.split()[100 * n : 100 * n + n]) for n in range(15, 25)]
    texts += [f"<{long_text[500 * n : 500 * n + n]}>" for n in range(45, 55)]
    texts += [" ".join(rng.choices(["x", "ü"], [9, 1], k=80)) for _ in range(30)]
    # The block's first occurrence has different surrounding text from the other two, which share a full window.
    texts += [
        f"{generate_text(seed, 6)} {generate_text('block', 12)} {generate_text(seed * 2, 6)}"
        for seed in "abb"
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, passage),
        (None, generate_text(7, 40)),
        (2**62, generate_text(7, 40)),
        *[(600, generate_text(8, 40))] * 2,
    ]


@pytest.mark.parametrize(
    "length, layout",
    [(50, PartitionConfig()), (50, SMALL_LAYOUT), (7, PartitionConfig())],
)
def test_byte_deduplication_matches_brute_force(spark, setting, length, layout):
    rows = make_edge_case_rows()
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        actual = remove_repeated_bytes(
            create_test_df(spark, rows), length, layout
        ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            list(map(tuple, r.spans)),
            None if r.kept is None else list(r.kept),
        )
        for r in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_repeats(rows, bytes, length, within_documents=False)
    )


@pytest.mark.parametrize(
    "length, layout",
    [(20, PartitionConfig()), (20, SMALL_LAYOUT), (3, PartitionConfig())],
)
def test_word_deduplication_matches_brute_force(spark, setting, length, layout):
    rows = make_edge_case_rows()
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        actual = remove_repeated_words(
            create_test_df(spark, rows), length, layout
        ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.spans)),
            None if row.text is None else row.text.encode().split(),
        )
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_repeats(rows, words_of, length, within_documents=True)
    )


def test_preserves_whitespace_around_retained_words(spark):
    docs_df = create_test_df(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\nz\n")])
    assert (
        remove_repeated_words(docs_df, 3).filter("doc_id = 2").first().text
        == " x\n\ny\nz\n"
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_test_df(spark, [])).collect() == []


@given(st.text("ab\0", max_size=120).map(str.encode), st.integers(1, 60))
def test_suffixes_are_sorted_and_share_pointer_iff_prefixes_match(data, depth):
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    full_windows = [
        (data[start : start + depth], pointers[start])
        for start in suffixes
        if start + depth <= len(data)
    ]
    assert full_windows == sorted(full_windows)
    assert (
        len(set(full_windows))
        == len({prefix for prefix, _ in full_windows})
        == len({pointer for _, pointer in full_windows})
    )


def test_byte_query_on_sample_data_scans_input_once(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_repeats(
            read_sample_rows("documents", "doc_id", "text"), bytes, 50, False
        )
    ]
    result_df = queries.repeated_bytes(spark, get_sample_dir())
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert get_final_plan(result_df).count("FileScan") == 1


def test_word_query_on_sample_data(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(b" ".join(retained)).hexdigest(),
        )
        for doc_id, n_words, _, retained in brute_force_repeats(
            read_sample_rows("documents", "doc_id", "text"), words_of, 20, True
        )
    ]
    assert sort_rows(
        queries.repeated_words(spark, get_sample_dir()).collect()
    ) == sort_rows(expected)
