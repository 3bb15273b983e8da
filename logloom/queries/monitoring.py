"""Monitoring queries for the message stream: schema conformance, schema drift, delivery lag and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.queries.dataset import Dataset
from logloom.reports import access, anomalies, delivery
from logloom.streaming import monitors


def load_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of messages that conform to the declared schema, with rejection reasons for the rest."""
    dataset = Dataset(spark, data_dir)
    return monitors.track_hourly_fit(
        dataset.message_stream, dataset.declared, dataset.warehouse, dataset.to_the_end
    ).read()


def new_field_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field paths missing from the declared schema, with their first-seen and last-seen times."""
    dataset = Dataset(spark, data_dir)
    return monitors.track_new_fields(
        dataset.message_stream, dataset.declared, dataset.warehouse, dataset.to_the_end
    ).read()


def severity_by_team_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct messages per team, severity and event-time hour."""
    dataset = Dataset(spark, data_dir)
    return monitors.track_severities(
        dataset.message_stream, dataset.listings, dataset.warehouse, dataset.to_the_end
    ).read()


def approx_noisy_projects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the projects that send at least 1% of all messages, using a fixed-size sketch."""
    dataset = Dataset(spark, data_dir)
    sketch_table = monitors.track_project_traffic(
        dataset.message_stream, dataset.warehouse, dataset.to_the_end
    )
    return monitors.find_noisy_projects(sketch_table.read(), dataset.listings)


def delivery_lag_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery lag to the subscription per day and service."""
    return delivery.daily_lag(Dataset(spark, data_dir).messages)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag quantiles per service, for choosing window sizes and watermark delays."""
    return delivery.lag_quantiles(Dataset(spark, data_dir).messages)


def approx_callers_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the principals per project label, and estimate daily and overall distinct counts."""
    dataset = Dataset(spark, data_dir)
    sketch_table = dataset.warehouse.table("caller_sketches")
    sketch_table.replace(
        access.daily_caller_sketches(dataset.messages, dataset.projects)
    )
    return access.estimate_callers(sketch_table.read())


def unusual_project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit project and team activity baselines on the stored logs, and flag anomalous hours in the messages."""
    dataset = Dataset(spark, data_dir)
    baseline = anomalies.fit_baseline(dataset.stored, dataset.listings)
    sums_table = dataset.warehouse.table("usual_activity")
    methods_table = dataset.warehouse.table("usual_methods")
    sums_table.replace(baseline.sums)
    methods_table.replace(baseline.methods)
    return anomalies.detect_anomalous_hours(
        dataset.messages,
        dataset.listings,
        anomalies.Baseline(sums_table.read(), methods_table.read()),
    )
