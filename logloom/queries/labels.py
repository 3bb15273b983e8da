"""Project label queries: the lookup table, its history, and the impact of enrichment on the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.labels import format_labels
from logloom.operators.history import build_label_history
from logloom.queries.dataset import Dataset
from logloom.reports import labels, projects, teams
from logloom.streaming.labels import stream_label_updates, read_active_projects


def project_labels_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table, built from the latest listing of each project."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.table("listed_labels")
    table.replace(dataset.projects)
    return table.read().select(
        "project_id",
        "listing_id",
        "n_listings",
        F.size("labels").cast("bigint").alias("n_labels"),
        format_labels("labels").alias("labels"),
    )


def upsert_project_labels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of project updates into the lookup table and return the active projects."""
    dataset = Dataset(spark, data_dir)
    stream_label_updates(
        dataset.update_stream, dataset.listings, dataset.warehouse, dataset.to_the_end
    )
    return read_active_projects(dataset.warehouse).select(
        "project_id", format_labels("labels").alias("labels"), "update_id", "changed_at"
    )


def project_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each project's labels."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse.table("label_history")
    table.replace(build_label_history(dataset.listings, dataset.updates))
    return table.read().withColumn("labels", format_labels("labels"))


def stale_label_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are stale in the listing taken at job start."""
    dataset = Dataset(spark, data_dir)
    return projects.find_stale_labels(dataset.listings, dataset.updates)


def unknown_projects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project keys with no match in the lookup table, with their traffic and the likely cause."""
    dataset = Dataset(spark, data_dir)
    return projects.find_unknown_projects(
        dataset.messages, dataset.listings, dataset.updates
    )


def silent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active projects with no messages for three days, a sign of broken log routing."""
    dataset = Dataset(spark, data_dir)
    return projects.find_silent_projects(
        dataset.messages, dataset.listings, dataset.updates
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of projects and messages covered by each label."""
    dataset = Dataset(spark, data_dir)
    return labels.compute_label_coverage(dataset.messages, dataset.projects)


def label_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels enrichment overwrites and how often their values actually change."""
    dataset = Dataset(spark, data_dir)
    return labels.count_label_overrides(dataset.messages, dataset.projects)


def enrichment_schema_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label fields that enrichment would add to the declared schema."""
    dataset = Dataset(spark, data_dir)
    return labels.new_label_columns(
        dataset.messages, dataset.projects, dataset.declared
    )


def log_volume_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message and byte counts per label value, for chargeback to teams and cost centres."""
    dataset = Dataset(spark, data_dir)
    return labels.daily_volume(dataset.messages, dataset.projects)


def suggest_team_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a team for each project, based on the activity of other projects that have a team label."""
    dataset = Dataset(spark, data_dir)
    return teams.suggest_teams(dataset.messages, dataset.listings)
