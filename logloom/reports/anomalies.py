"""Detect hourly anomalies in volume, denials and method usage for each subject (a project or a team).

Traffic is bursty, so volume is compared on a log scale with the subject's own active hours.
Denials and previously unseen methods are modelled as Poisson counts at the subject's baseline rates. An hour
is flagged only if a deviation is both significant and large, since at high counts even small ones are significant.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.functions.audit import AUTHORIZATION_INFO_PATH, METHOD_PATH, is_denial
from logloom.functions.records import string_field
from logloom.functions.times import SECONDS_PER_HOUR, parse_instant, window_start
from logloom.operators.enrich import parse_with_project_id
from logloom.operators.joins import lookup_join
from logloom.operators.projects import with_listed_label

# Minimum deviation from the expected count, in standard deviations and as a ratio. An anomaly must meet both.
MIN_SCORE, MIN_RATIO = 4.0, 4.0

# Prior weights, in rows and hours, for smoothing a subject's baseline towards the average of its scope.
PRIOR_ROWS, PRIOR_HOURS = 20, 20

# Minimum share of active hours for a subject's empty hours to be scored, and the pseudocount for an empty hour.
STEADY_SHARE, SILENCE = 0.98, 0.5

_SUBJECT_KEYS = ["scope", "name"]


class Baseline(NamedTuple):
    """Historical activity per subject (`scope`, `name`): totals over its active hours and the methods it has used."""

    sums: DataFrame
    methods: DataFrame


def fit_baseline(stored_logs: DataFrame, listings: DataFrame) -> Baseline:
    """Fit each subject's baseline from the stored rows that have a valid timestamp."""
    events = stored_logs.select(
        "entry.resource.labels.project_id",
        window_start(parse_instant(F.col("entry.timestamp")), SECONDS_PER_HOUR).alias(
            "hour_start"
        ),
        F.col(f"entry.{METHOD_PATH}").alias("method"),
        F.exists(f"entry.{AUTHORIZATION_INFO_PATH}", is_denial).alias("denied"),
    )
    activity = materialize(_aggregate_activity(events, listings)).filter(
        F.col("hour_start").isNotNull()
    )
    method_counts = activity.groupBy(*_SUBJECT_KEYS, "method").agg(
        F.sum("n").alias("n")
    )
    singleton_counts = method_counts.groupBy(*_SUBJECT_KEYS).agg(
        F.count_if(F.col("n") == 1).alias("used_once")
    )
    totals = (
        activity.groupBy(*_SUBJECT_KEYS, "hour_start")
        .agg(F.sum("n").alias("n"), F.sum("n_denied").alias("n_denied"))
        .groupBy(*_SUBJECT_KEYS)
        .agg(
            F.sum("n").alias("rows"),
            F.sum("n_denied").alias("denied"),
            F.count("*").alias("hours"),
            (
                F.timestamp_diff("HOUR", F.min("hour_start"), F.max("hour_start")) + 1
            ).alias("span"),
            F.sum(F.log("n")).alias("logs"),
            F.sum(F.log("n") ** 2).alias("squares"),
        )
    )
    return Baseline(
        totals.join(singleton_counts, _SUBJECT_KEYS), method_counts.drop("n")
    )


def detect_anomalous_hours(
    messages: DataFrame, listings: DataFrame, baseline: Baseline
) -> DataFrame:
    """Return anomalous hours by publish time, with observed and expected counts, a `score` and the `reasons`.

    Expected volume is scaled by the traffic of all subjects in that hour, so daily seasonality and overall
    growth are not flagged. Hours with no messages are also scored for subjects that are almost always active.
    """
    active_hours = materialize(_hourly_counts(messages, listings, baseline.methods))
    hourly_stats = materialize(
        _with_baseline_rates(
            _fill_missing_hours(active_hours, baseline.sums), baseline.sums
        )
    )
    n = F.col("n_messages")
    log_mean = F.col("log_mean")
    traffic_level = F.sum(F.when(n > 0, F.log(n) - log_mean).otherwise(0)) / (
        F.count_if(n > 0) + PRIOR_HOURS
    )
    traffic_levels = hourly_stats.groupBy("scope", "hour_start").agg(
        traffic_level.alias("level")
    )
    expected = {
        "messages": F.exp(log_mean + F.col("level")),
        "denied": n * F.col("denial_rate"),
        "new_methods": n * F.col("novelty_rate"),
    }

    ratio = F.greatest(n, F.lit(SILENCE)) / expected["messages"]
    scores_by_reason = {
        "volume_surge": F.when(ratio >= MIN_RATIO, F.log(ratio) / F.col("log_spread")),
        "volume_drop": F.when(
            ratio <= 1 / MIN_RATIO, -F.log(ratio) / F.col("log_spread")
        ),
        "denials": _poisson_residual(F.col("n_denied"), expected["denied"]),
        "new_methods": _poisson_residual(
            F.col("n_new_methods"), expected["new_methods"]
        ),
    }
    reasons = F.concat_ws(
        ",",
        *[
            F.when(score >= MIN_SCORE, reason)
            for reason, score in scores_by_reason.items()
        ],
    )
    count_cols = [
        column
        for metric, expected_count in expected.items()
        for column in (
            f"n_{metric}",
            F.round(expected_count, 3).alias(f"expected_{metric}"),
        )
    ]
    score = F.round(F.greatest(*scores_by_reason.values()), 3)
    return (
        lookup_join(hourly_stats, traffic_levels, "scope", "hour_start")
        .select(
            *_SUBJECT_KEYS,
            "hour_start",
            *count_cols,
            score.alias("score"),
            reasons.alias("reasons"),
        )
        .filter(F.col("reasons") != "")
    )


def _aggregate_activity(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Count events and denials by hour and method, per project and per team where the project has one."""
    project_counts = (
        events.filter(F.col("project_id").isNotNull())
        .groupBy(
            "project_id", "hour_start", F.coalesce("method", F.lit("")).alias("method")
        )
        .agg(F.count("*").alias("n"), F.count_if("denied").alias("n_denied"))
    )
    names_by_scope = F.create_map(
        F.lit("project"), "project_id", F.lit("team"), F.nullif("team", F.lit(""))
    )
    return (
        with_listed_label(project_counts, listings, "team")
        .select(
            "hour_start",
            "method",
            "n",
            "n_denied",
            F.explode(names_by_scope).alias(*_SUBJECT_KEYS),
        )
        .filter(F.col("name").isNotNull())
        .groupBy(*_SUBJECT_KEYS, "hour_start", "method")
        .agg(F.sum("n").alias("n"), F.sum("n_denied").alias("n_denied"))
    )


def _hourly_counts(
    messages: DataFrame, listings: DataFrame, known_methods: DataFrame
) -> DataFrame:
    auth_checks = F.try_variant_get(
        "record", f"$.{AUTHORIZATION_INFO_PATH}", "array<struct<granted:boolean>>"
    )
    events = parse_with_project_id(
        messages, METHOD_PATH, AUTHORIZATION_INFO_PATH
    ).select(
        "message_id",
        "project_id",
        window_start("publish_time", SECONDS_PER_HOUR).alias("hour_start"),
        string_field("record", METHOD_PATH).alias("method"),
        F.exists(auth_checks, is_denial).alias("denied"),
    )
    return (
        _aggregate_activity(events.distinct(), listings)
        .join(
            known_methods.withColumn("known", F.lit(True)),
            [*_SUBJECT_KEYS, "method"],
            "left",
        )
        .groupBy(*_SUBJECT_KEYS, "hour_start")
        .agg(
            F.sum("n").alias("n_messages"),
            F.sum("n_denied").alias("n_denied"),
            F.sum(F.when(F.col("known"), 0).otherwise(F.col("n"))).alias(
                "n_new_methods"
            ),
        )
    )


def _fill_missing_hours(active_hours: DataFrame, totals: DataFrame) -> DataFrame:
    """Zero-fill missing hours between the first and last message, for subjects that are almost always active."""
    start, end = active_hours.agg(
        *(agg_func(F.unix_seconds("hour_start")) for agg_func in (F.min, F.max))
    ).first()
    epoch_seconds = F.sequence(
        F.lit(start).cast("bigint"), F.lit(end).cast("bigint"), F.lit(SECONDS_PER_HOUR)
    )
    steady_subjects = totals.filter(
        (F.col("hours") >= PRIOR_HOURS)
        & (F.col("hours") >= STEADY_SHARE * F.col("span"))
    )
    time_spine = steady_subjects.select(
        *_SUBJECT_KEYS,
        F.explode(F.transform(epoch_seconds, F.timestamp_seconds)).alias("hour_start"),
    )
    return active_hours.join(time_spine, time_spine.columns, "full").fillna(0)


def _with_baseline_rates(hourly_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each subject's baseline volume and rates, falling back on scope averages when it has little or no history."""
    stat_cols = totals.drop(*_SUBJECT_KEYS).columns
    scope_totals = totals.groupBy("scope").agg(
        *[F.sum(name).alias(f"all_{name}") for name in stat_cols]
    )

    def smoothed_mean(sum_col: str, count_col: str, prior: int) -> Column:
        return (
            F.col(sum_col) + prior * F.col(f"all_{sum_col}") / F.col(f"all_{count_col}")
        ) / (F.col(count_col) + prior)

    log_mean = smoothed_mean("logs", "hours", PRIOR_HOURS)
    # Use the Poisson variance as a lower bound: counts vary at least that much, however stable the history.
    log_variance = F.greatest(
        smoothed_mean("squares", "hours", PRIOR_HOURS) - log_mean**2, F.exp(-log_mean)
    )

    # Busy subjects do not skew the join, as each has one row per hour. With only two scopes, the broadcast is small.
    joined = (
        hourly_counts.join(totals, _SUBJECT_KEYS, "left")
        .fillna(0, stat_cols)
        .join(F.broadcast(scope_totals), "scope", "left")
    )
    return joined.select(
        *hourly_counts.columns,
        log_mean.alias("log_mean"),
        F.sqrt(log_variance).alias("log_spread"),
        F.greatest(
            smoothed_mean("denied", "rows", PRIOR_ROWS), 1 / F.col("all_rows")
        ).alias("denial_rate"),
        # Good-Turing: estimate the probability of an unseen method from the number of methods used exactly once.
        ((F.col("used_once") + 1) / (F.col("rows") + 1)).alias("novelty_rate"),
    )


def _poisson_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is like a z-score but stays meaningful for small expected counts."""
    deviance = 2 * (
        observed * F.log(F.try_divide(observed, expected)) - (observed - expected)
    )
    return F.when(observed >= MIN_RATIO * expected, F.sqrt(deviance))
