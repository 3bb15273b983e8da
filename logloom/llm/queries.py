"""Corpus operators with their production settings, each exposed as a function of `(spark, data_dir)`.

`data_dir` holds `documents`, `benchmark`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`. A query returns
one row per input row; where the operator outputs a full text, the query returns counts and a digest of it.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.frames import materialize, ensure_parallelism
from logloom.llm import warc
from logloom.llm.decontamination import flag_contamination
from logloom.llm.domains import fit_classifier
from logloom.llm.embeddings import find_near_duplicate_vectors
from logloom.llm.language import fit_language_filters, identify_languages
from logloom.llm.mixing import (
    Mixture,
    fit_mixture,
    build_mixing_plan,
    tempered_source_weights,
)
from logloom.llm.pii import pseudonymize
from logloom.llm.revisits import deduplicate, resolve_revisits
from logloom.llm.simhash import find_near_duplicate_groups
from logloom.llm.substrings import remove_repeated_words
from logloom.llm.suffix_array import remove_repeated_bytes
from logloom.session import scratch_path

DOMAIN_WEIGHTS = {"high_quality": 0.92, "low_quality": 0.05, "toxic": 0.03}
SOURCE_EXPONENT = 0.7

# Spark config key for the pseudonymization secret. If unset, anyone can reproduce the pseudonyms with the public key.
PII_KEY_CONF = "spark.logloom.pii.secret"
PUBLIC_PII_KEY = "logloom"

_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def get_pii_key(spark: SparkSession) -> str:
    return spark.conf.get(PII_KEY_CONF, PUBLIC_PII_KEY)


def fit_quality_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that favour high-quality text and small sources.

    `labels` provides `quality` and `toxic` for a subset of the documents.
    """
    quality = F.col("quality")
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(quality == 1, "high_quality")
        .when(quality == 0, "low_quality")
    )
    classifier = fit_classifier(docs, labels.select("doc_id", domain.alias("domain")))
    return fit_mixture(
        docs, classifier, DOMAIN_WEIGHTS, tempered_source_weights(docs, SOURCE_EXPONENT)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return counts and a digest of the remaining words joined by spaces."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, read them back, and resolve each revisit to its response."""
    archive_dir = scratch_path(spark, "archives")
    responses = warc.build_response_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    warc.write_archives(deduplicate(responses), archive_dir)

    payload_stats = {
        "size": F.length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_stats)
    records = materialize(
        records.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to",
            "payload_digest",
            *payload_stats,
        )
    )
    return resolve_revisits(records, ["page_id", *payload_stats]).select(
        "page_id",
        F.coalesce("original.size", "size").alias("payload_bytes"),
        F.coalesce("original.sha1", "sha1").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label edges at a cosine similarity threshold of 0.98, its group, and a keep flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posteriors, sampling rate and number of copies under `fit_quality_mixture`."""
    docs = read_table(spark, data_dir, "documents")
    plan = build_mixing_plan(
        docs, fit_quality_mixture(docs, read_table(spark, data_dir, "labels"))
    )
    posteriors = (
        F.coalesce(F.col("posteriors")[name], F.lit(0.0)).alias(f"p_{name}")
        for name in DOMAIN_WEIGHTS
    )
    return plan.select("doc_id", "source", "n_tokens", *posteriors, "rate", "n_copies")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is marked `held_out` and excluded from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII mentions replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pii_key(spark), kinds_column="kinds").select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("kinds")), ",").alias("kinds"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment score."""
    flagged_docs = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
