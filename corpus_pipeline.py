"""Build a training mixture from raw documents: filter by language, deduplicate, decontaminate, pseudonymize and mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the full output of the previous stage and `sf_dir` contains
the auxiliary tables `benchmark` and `labels`. Stage outputs are materialized as Parquet in the shared checkpoint
directory, so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input
columns, including any extra ones. Texts are never truncated, and an empty input produces an empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.llm.decontamination import drop_contaminated
from logloom.llm.language import fit_language_filters, filter_known_languages
from logloom.llm.mixing import sample_mixture
from logloom.llm.pii import pseudonymize
from logloom.llm.queries import get_pii_key, fit_quality_mixture, read_table
from logloom.llm.simhash import drop_near_duplicates
from logloom.session import open_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the `lang` labels and drop documents that match none of them.

    Null texts and texts with no letters are dropped. Filtering depends only on the text, so duplicate rows and nulls in
    other columns are preserved. If there are no language labels to fit on, every text containing a letter is kept.
    """
    filters = fit_language_filters(docs)
    return (
        filter_known_languages(docs, filters)
        if filters.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id in each near-duplicate cluster.

    Rows with a null id are always kept. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of other columns. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`. No rows are dropped, and null text remains null."""
    return pseudonymize(docs, get_pii_key(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to upweight high-quality text and small sources, returning one row per `copy`.

    Null and empty texts are dropped, a null source counts as its own source, and duplicate rows are sampled
    identically. Adds or replaces the columns `n_tokens`, `posteriors`, `rate`, `n_copies` and `copy`.
    """
    return sample_mixture(
        docs, fit_quality_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, benchmark.parquet and labels.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(open_session("corpus"), arguments.data_dir).write.parquet(arguments.output_dir)
