from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import queries
from logloom.llm.domains import fit_classifier
from logloom.llm.mixing import (
    MissedTargets,
    fit_mixture,
    sample_mixture,
    build_mixing_plan,
    tempered_source_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    get_final_plan,
    create_test_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, domain string"
DOMAINS = ["aa"] * 6 + ["bb"] * 3 + ["cc"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (
            n,
            generate_text(n, 40 + n % 50, DOMAINS[n % 10]),
            ["big", "big", "small"][n % 3],
        )
        for n in range(600)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (700, "x" * 2_000_000, "big"),
    ]
    return create_test_df(spark, rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        *((n, DOMAINS[n % 10]) for n in range(300)),
        (0, "aa"),
        (None, "aa"),
        (5, None),
        (9999, "lost"),
    ]
    return fit_classifier(
        docs, create_test_df(spark, labels, LABELS_SCHEMA), sample_rows=200
    )


def compute_token_shares(plan, weight_column="rate"):
    """Return the weighted share of tokens for each domain and source."""
    totals = Counter()
    for row in plan:
        for group, fraction in [*row.posteriors.items(), (row.source, 1)]:
            totals[group] += row[weight_column] * row.n_tokens * fraction
    n_tokens = sum(row.n_tokens for row in plan)
    return {group: total / n_tokens for group, total in totals.items()}


def test_classifies_held_out_and_mixed_domain_texts(classifier):
    assert classifier.domains == list(SYLLABLES)
    posteriors = classifier.posteriors(
        pa.array([generate_text(f"new {n}", 60, DOMAINS[n % 10]) for n in range(100)])
    )
    assert [
        classifier.domains[index] for index in posteriors.argmax(axis=1)
    ] == DOMAINS * 10
    mixed_texts = pa.array(
        [
            generate_text(1, n, "aa") + " " + generate_text(1, 60 - n, "bb")
            for n in range(60)
        ]
    )
    assert classifier.posteriors(mixed_texts)[:, :2].min(axis=1).max() > 0.25


def test_expected_and_sampled_token_shares_meet_targets(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        {"aa": 2, "bb": 5, "cc": 3, "unknown": 9},
        {"big": 1, "small": 1},
    )
    plan_df = build_mixing_plan(docs, mixture)
    plan = plan_df.collect()
    targets = {"aa": 0.2, "bb": 0.5, "cc": 0.3, "big": 0.5, "small": 0.5, None: 0}
    assert compute_token_shares(plan) == pytest.approx(targets, abs=0.001)
    assert compute_token_shares(plan, "n_copies") == pytest.approx(targets, abs=0.05)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in plan)
    assert all(row.n_copies == 0 for row in plan if not row.text)
    total_tokens = sum(row.n_tokens for row in plan)
    assert mixture.totals["domain", "cc"] == pytest.approx(
        (0.3 * total_tokens, compute_token_shares(plan)["cc"] * total_tokens)
    )
    assert (
        "Exchange" not in get_final_plan(plan_df)
        and get_final_plan(plan_df).count("ArrowEvalPython") == 1
    )

    copies = Counter(
        (row.doc_id, row.text, row["copy"])
        for row in sample_mixture(docs, mixture).collect()
    )
    assert copies == Counter(
        (row.doc_id, row.text, copy_index)
        for row in plan
        for copy_index in range(row.n_copies)
    )


def test_unreachable_target_is_capped_at_max_rate(docs, classifier):
    plan = build_mixing_plan(
        docs, fit_mixture(docs, classifier, {"cc": 1}, max_rate=2)
    ).collect()
    assert {
        row.rate for row in plan if row.posteriors["cc"] > 0.9 and row.n_tokens
    } == {2}
    assert compute_token_shares(plan)["aa"] < 0.01


@pytest.mark.filterwarnings("error::logloom.llm.mixing.MissedTargets")
def test_upsamples_rare_domain_to_meet_target(docs, classifier):
    targets = {"aa": 0.05, "bb": 0.03, "cc": 0.92}
    actual = compute_token_shares(
        build_mixing_plan(docs, fit_mixture(docs, classifier, targets)).collect()
    )
    assert {domain: actual[domain] for domain in targets} == pytest.approx(
        targets, abs=0.001
    )


def test_upsamples_tiny_source_to_meet_target(spark, classifier):
    rows = [(1, "word " * 100_000, "huge"), (2, "word ", "tiny")]
    docs = create_test_df(spark, rows, DOCS_SCHEMA)
    plan = build_mixing_plan(
        docs, fit_mixture(docs, classifier, {}, tempered_source_weights(docs, 0.7))
    ).collect()
    assert compute_token_shares(plan)["tiny"] == pytest.approx(
        compute_temperature_shares(rows)["tiny"], rel=0.001
    )


def test_warns_on_missed_targets(docs, classifier):
    with pytest.warns(
        MissedTargets,
        match=r"domain cc wants \d+ tokens and can expect \d+; \d of the sources",
    ):
        fit_mixture(docs, classifier, {"cc": 1}, {"small": 1}, max_rate=1)


def test_computes_weight_for_each_source_with_text(spark):
    docs = create_test_df(
        spark,
        [(1, "x" * 16, "a"), (2, "x" * 3, "b"), (3, "x", None), (4, None, "c")],
        DOCS_SCHEMA,
    )
    assert dict(tempered_source_weights(docs, 0.5).collect()) == pytest.approx(
        {"a": 4, "b": 3**0.5, None: 1}
    )


def compute_temperature_shares(rows):
    bytes_by_source = Counter()
    for _, text, source in rows:
        bytes_by_source[source] += len(text.encode())
    total_weight = sum(size**0.7 for size in bytes_by_source.values())
    return {
        source: size**0.7 / total_weight for source, size in bytes_by_source.items()
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_meets_per_source_targets_with_a_thousand_sources(
    spark, classifier, setting, broadcast_limit
):
    sources = [None, "", *(f"site {n}" for n in range(997))] * 3 + ["big"] * 1500
    rows = [
        (n, generate_text(n, 30 + n % 20, list(SYLLABLES)[n // 999 % 3]), source)
        for n, source in enumerate(sources)
    ]
    docs = create_test_df(spark, rows, DOCS_SCHEMA)
    domain_targets = {"aa": 0.5, "bb": 0.3, "cc": 0.2}
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        plan_df = build_mixing_plan(
            docs,
            fit_mixture(
                docs, classifier, domain_targets, tempered_source_weights(docs, 0.7)
            ),
        )
        plan = plan_df.collect()
    assert plan_df.columns == [
        *docs.columns,
        "n_tokens",
        "posteriors",
        "n_copies",
    ] and len(plan) == len(rows)
    assert compute_token_shares(plan) == pytest.approx(
        domain_targets | compute_temperature_shares(rows), rel=0.003
    )


def test_fits_sources_with_negligible_individual_shares(spark, classifier):
    rows = [(n, "word " * (5 + n % 10), f"site {n}") for n in range(4000)]
    docs = create_test_df(spark, rows, DOCS_SCHEMA)
    plan = build_mixing_plan(
        docs, fit_mixture(docs, classifier, {}, tempered_source_weights(docs, 0.7))
    ).collect()
    assert compute_token_shares(plan) == pytest.approx(
        {**compute_token_shares(plan), **compute_temperature_shares(rows)}, rel=0.001
    )


def test_empty_labels_give_uniform_rates_and_empty_input_returns_no_rows(
    spark, docs, classifier
):
    untrained_classifier = fit_classifier(
        docs, create_test_df(spark, [], LABELS_SCHEMA)
    )
    plan = build_mixing_plan(
        docs, fit_mixture(docs, untrained_classifier, {"aa": 1})
    ).collect()
    assert {row.n_copies for row in plan if row.n_tokens} == {1}
    empty_df = create_test_df(spark, [], DOCS_SCHEMA)
    assert (
        sample_mixture(
            empty_df,
            fit_mixture(
                empty_df, classifier, {"aa": 1}, tempered_source_weights(empty_df, 0.5)
            ),
        ).collect()
        == []
    )


def test_query_on_sample_data(spark):
    plan = queries.mixing_rates(spark, get_sample_dir()).toPandas()
    word_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    assert dict(zip(plan.doc_id, plan.n_tokens)) == word_counts
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        assert np.average(
            plan[f"p_{domain}"] * plan.rate, weights=plan.n_tokens
        ) == pytest.approx(weight, abs=0.002)
