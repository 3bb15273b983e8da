"""Access reports: caller activity and permission denials across projects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.audit import AUTHORIZATION_INFO_PATH, PRINCIPAL_PATH, is_denial
from logloom.functions.records import string_field
from logloom.functions.times import utc_day
from logloom.operators.enrich import parse_with_project_id
from logloom.operators.joins import lookup_join_aggregated
from logloom.operators.projects import with_listed_label
from logloom.reports.fields import SKETCH_BITS


def denied_permissions(stored_logs: DataFrame, listings: DataFrame) -> DataFrame:
    """Count checks, denials and affected principals and projects for each team and permission with a denial."""
    is_denied, n = F.col("denied"), F.col("n")
    check_counts = (
        stored_logs.select(
            F.col("entry.resource.labels.project_id"),
            F.col(f"entry.{PRINCIPAL_PATH}").alias("principal"),
            F.explode(f"entry.{AUTHORIZATION_INFO_PATH}").alias("check"),
        )
        .filter(F.col("check").isNotNull())
        .withColumn("denied", is_denial(F.col("check")))
        .groupBy(
            "project_id",
            "check.permission",
            "denied",
            F.when(is_denied, F.col("principal")).alias("principal"),
        )
        .agg(F.count("*").alias("n"))
    )
    n_denied = F.sum(F.when(is_denied, n))
    return (
        with_listed_label(check_counts, listings, "team")
        .groupBy("team", "permission")
        .agg(
            F.sum(n).alias("n_checks"),
            n_denied.alias("n_denied"),
            (n_denied / F.sum(n)).alias("denied_share"),
            F.count_distinct("principal").alias("n_principals"),
            F.count_distinct(F.when(is_denied, F.col("project_id"))).alias(
                "n_projects"
            ),
        )
        .filter(F.col("n_denied").isNotNull())
    )


def top_callers(
    stored_logs: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each team's most active principals. Spark applies the per-team limit before the final shuffle."""
    call_counts = (
        stored_logs.groupBy(
            F.col("entry.resource.labels.project_id"),
            F.col(f"entry.{PRINCIPAL_PATH}").alias("principal"),
        )
        .agg(F.count("*").alias("n"))
        .filter(F.col("principal").isNotNull())
    )
    team_calls = with_listed_label(call_counts, listings, "team").filter(
        F.col("team") != ""
    )
    rank_window = Window.partitionBy("team").orderBy(F.desc("n_rows"), "principal")
    return (
        team_calls.groupBy("team", "principal")
        .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_projects"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(team_calls.groupBy("team").agg(F.sum("n").alias("n_team")), "team")
        .withColumn("team_share", F.try_divide("n_rows", "n_team"))
        .select("team", "rank", "principal", "n_rows", "n_projects", "team_share")
    )


def daily_caller_sketches(messages: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute a row count and an HLL sketch of principals per project label and day, for `estimate_callers`."""
    call_counts = (
        parse_with_project_id(messages, PRINCIPAL_PATH)
        .withColumns(
            {
                "day": utc_day("publish_time"),
                "principal": string_field("record", PRINCIPAL_PATH),
            }
        )
        .groupBy("project_id", "day", "principal")
        .agg(F.count("*").alias("n"))
        .dropna()
    )
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("principal"), SKETCH_BITS)
    return (
        lookup_join_aggregated(
            call_counts, projects.select("project_id", "labels"), "project_id"
        )
        .select(
            "day",
            "principal",
            "n",
            F.explode("labels").alias("label_key", "label_value"),
        )
        .groupBy("label_key", "label_value", "day")
        .agg(F.sum("n").alias("n_rows"), sketch.alias("principals"))
    )


def estimate_callers(
    sketches: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate distinct principals per label and day in an inclusive date range. A null `day` marks the range total."""
    day_with_rollup = F.explode(F.array("day", F.lit(None)))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("principals"))
    return (
        sketches.filter(
            F.col("day").between(
                F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date")
            )
        )
        .withColumn("day", day_with_rollup)
        .groupBy("label_key", "label_value", "day")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("est_principals"))
    )
