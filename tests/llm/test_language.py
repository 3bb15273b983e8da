from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import queries
from logloom.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    get_final_plan,
    create_test_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def filters(spark):
    """Fit filters for eleven languages so that the bitmasks span more than one byte."""
    rows = [
        (language, generate_text(n, 100, language))
        for language in SYLLABLES
        for n in range(20 + 10 * (language == "bb"))
    ]
    rows += [(f"x{letter}", f"{letter * 5} {letter * 9}") for letter in "αβγδεζηθ"]
    return fit_language_filters(
        create_test_df(
            spark,
            [*rows, rows[0], (None, "qqq"), ("zz", None), ("aa", "")],
            LABELLED_SCHEMA,
        )
    )


def test_handles_edge_case_rows(spark, filters):
    expected = {
        None: "und",
        "": "und",
        "12 !? 😀 \u0301": "und",
        "θθθθθθ": "xθ",
        "ααααα": "xα",
        "中": "bb",
        "q": "bb",
    }
    expected |= {
        generate_text("new", 8, language).upper(): language for language in SYLLABLES
    }
    expected[generate_text(1, 20_000, "aa") + " " + generate_text(1, 60_000, "cc")] = (
        "cc"
    )
    rows = [(None, text) for text in expected] * 2
    predictions = identify_languages(create_test_df(spark, rows), filters).collect()
    assert [row.lang_pred for row in predictions] == [*expected.values()] * 2
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_unknown_languages_are_rejected_without_a_shuffle(spark, filters):
    docs = create_test_df(
        spark,
        [(1, generate_text(99, 30)), (2, "quite obviously plain words"), (3, None)],
    )
    filtered_df = filter_known_languages(docs, filters)
    assert filtered_df.collect() == docs.take(1)
    assert "Exchange" not in get_final_plan(filtered_df)


def test_score_corrects_for_false_positives_in_saturated_filter():
    noise = (np.random.default_rng(0).random((1, 1 << 22)) < 0.7).astype(np.uint8)
    text = pa.array(
        [" ".join(generate_text(0, 3000, language) for language in SYLLABLES)]
    )
    assert (
        LanguageFilters(["noise"], noise, np.zeros(1)).predict(text)[0]["score"].as_py()
        > 0.4
    )
    assert (
        LanguageFilters(["noise"], noise, np.array([0.49]))
        .predict(text)[0]["score"]
        .as_py()
        < 0.1
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = fit_language_filters(create_test_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(create_test_df(spark, [(1, "words")]), empty_filters)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_test_df(spark, []), empty_filters).collect() == []


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, get_sample_dir()).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
