from __future__ import annotations

import pytest

import corpus_pipeline
from logloom.frames import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)
# Synthetic address, not real PII.
EMAIL_ADDRESS = "kim.7@mail.example.com"


def write_side_tables(spark, data_dir, benchmark_rows, label_rows):
    create_test_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    create_test_df(
        spark, label_rows, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows followed by the output rows of each pipeline stage."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    write_side_tables(
        spark,
        data_dir,
        [(1, BENCHMARK_ITEM), (2, None)],
        [(n, 1, n % 2) for n in range(30)] + [(31, None, None)],
    )
    texts = {n: generate_text(n, 80) + " insult" * 3 * (n % 2) for n in range(60)}
    texts |= {100 + n: text for n, text in enumerate(EDGE_CASE_TEXTS[:3])}
    texts |= {
        200: texts[0].upper(),
        201: f"{generate_text(201, 90)} {BENCHMARK_ITEM}",
        202: f"{generate_text(202, 90)} {EMAIL_ADDRESS}",
    }
    texts |= {203: generate_text(203, 3000), None: generate_text("anonymous", 80)}
    rows = [(doc_id, text, "aa", "web", None) for doc_id, text in texts.items()]
    rows += [
        rows[2],
        (300, generate_text(300, 80), None, None, None),
        (301, generate_text(301, 80, "cc"), None, "web", 1),
    ]
    stage_dfs = [create_test_df(spark, rows, DOCS_SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_filter_drops_only_expected_documents(stages):
    ids = [{row.doc_id for row in rows} for rows in stages]
    assert [before - after for before, after in zip(ids, ids[1:5])] == [
        {100, 101, 102, 301},
        {200},
        {201},
        set(),
    ]
    assert len(stages[2]) == len(ids[2]) == len(stages[1]) - 2


def test_redacts_pii_and_updates_n_chars(stages):
    before, after = ({row.doc_id: row.text for row in rows} for rows in stages[3:5])
    assert [doc_id for doc_id in after if after[doc_id] != before[doc_id]] == [
        202
    ] and EMAIL_ADDRESS not in after[202]
    assert all(row.n_chars == len(row.text) for row in stages[4])


def test_mixture_samples_cleaned_texts_and_favours_non_toxic_ones(stages):
    cleaned, mixture = stages[4:]
    assert {row.text for row in mixture} <= {row.text for row in cleaned}
    assert (
        sum("insult" in row.text for row in mixture) <= 8
        and sum("insult" not in row.text for row in mixture) >= 34
    )


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark):
    docs_df = create_test_df(
        spark,
        [(1, "words", None, None, None), (2, "123", None, None, None)],
        DOCS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == [1]


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    write_side_tables(spark, tmp_path, [], [])
    create_test_df(spark, [], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
