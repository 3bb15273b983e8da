"""Test the containment search against a brute-force comparison of every document and benchmark item."""

from __future__ import annotations

import re

import pytest

from logloom.llm import queries
from logloom.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_final_plan,
    create_test_df,
    sort_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, width):
    words = tokenize(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_contamination(docs, items):
    widths = {text: min(len(tokenize(text)), 5) for _, text in items if tokenize(text)}
    items = [
        (item_id, shingles(text, widths[text]))
        for item_id, text in set(items)
        if text in widths
    ]
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(shingles(text, width) for width in set(widths.values()))
        )
        scores = [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in items
        ]
        yield doc_id, sorted(
            item_score for item_score in scores if item_score[1] >= 0.8
        )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 5000])
def test_matches_brute_force_for_full_partial_split_and_reformatted_items(
    spark, block_bytes
):
    items = [
        (size, generate_text(f"item {size}", size, "bb"))
        for size in (5, 6, 9, 14, 21, 24, 37, 54, 104, 300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 80_000) + " " + items[3][1],
        generate_text("anonymous", 20),
    ]
    for size, item in items:
        words, min_words = item.split(), 4 + -(-(size - 4) * 4 // 5)
        for variant in (
            words,
            words[:min_words],
            words[: min_words - 1],
            [f"“{word.upper()}”," for word in words],
        ):
            texts.append(
                " ".join(
                    [
                        generate_text(size, 300 + size),
                        *variant,
                        generate_text(-size, 200),
                    ]
                )
            )
        texts.append(
            " ".join(
                [*words[: size // 2], generate_text(size, 2000), *words[size // 2 :]]
            )
        )
    docs = [*enumerate(texts), (None, items[4][1]), (7, texts[7])]
    items += [
        items[0],
        (None, generate_text("anonymous", 20)),
        (1, None),
        (2, ""),
        (3, "one"),
    ]

    flagged_rows = flag_contamination(
        create_test_df(spark, docs),
        create_test_df(spark, items, ITEMS_SCHEMA),
        block_bytes=block_bytes,
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.leaks))) for row in flagged_rows]
    assert sort_rows(actual) == sort_rows(brute_force_contamination(docs, items))
    assert 35 <= sum(bool(leaks) for _, leaks in actual) <= len(docs) - 15


@pytest.mark.parametrize("longest", [4, 6])
def test_items_shorter_than_a_shingle_require_full_match(spark, longest):
    items = [
        (size, " ".join(f"word{size}x{n}" for n in range(size)))
        for size in range(1, longest + 1)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for size, item in items:
        padding = [generate_text(size, 3000), generate_text(-size, 50)]
        texts += [
            item,
            f" “{item.upper()}”, ".join(padding),
            f" {item}s ".join(padding),
            item.replace(" ", " and "),
        ]
    docs = list(enumerate(texts))
    items = [*items, (10, items[1][1]), (11, "?!")]
    flagged_rows = flag_contamination(
        create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.leaks))) for row in flagged_rows]
    assert sort_rows(actual) == sort_rows(brute_force_contamination(docs, items))
    assert sum(bool(leaks) for _, leaks in actual) == 2 * longest + 1


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # Synthetic questions, each paired with padding characters from the same script.
    cases = [
        ("哪一条河流经过这座古老的城市", "请问"),
        ("このコーヒーはどこで作られましたか", "さて"),
        ("แมวชอบกินอะไร", "ถาม"),
    ]
    items = [(n, item) for n, (item, _) in enumerate(cases)]
    docs = [(n, padding + item + padding) for n, (item, padding) in enumerate(cases)]
    docs += [
        (10 + n, padding + item[:7] + padding)
        for n, (item, padding) in enumerate(cases)
    ]
    flagged_rows = flag_contamination(
        create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert {row.doc_id: row.leaks for row in flagged_rows if row.leaks} == {
        n: [(n, 1.0)] for n, _ in items
    }


def test_preserves_clean_rows_without_a_shuffle(spark):
    docs = create_test_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50)), (3, None)]
    )
    clean_df = drop_contaminated(
        docs, create_test_df(spark, [(1, generate_text(2, 15))], ITEMS_SCHEMA)
    )
    assert clean_df.collect() == docs.filter("doc_id != 2").collect()
    assert (
        "Exchange" not in get_final_plan(clean_df)
        and get_final_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_test_df(spark, [(1, generate_text(1, 50))]),
            create_test_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            create_test_df(spark, []),
            create_test_df(spark, [(1, generate_text(2, 15))], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_query_on_sample_data(spark):
    reference = brute_force_contamination(
        read_sample_rows("documents", "doc_id", "text"),
        read_sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (doc_id, bool(leaks), ",".join(str(item_id) for item_id, _ in leaks))
        for doc_id, leaks in reference
    ]
    actual = (
        queries.benchmark_leaks(spark, get_sample_dir())
        .select("doc_id", "contaminated", "items")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected) and any(
        row.contaminated for row in actual
    )
