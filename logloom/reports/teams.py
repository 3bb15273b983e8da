"""Suggest a project's team from its log activity, using a count-based naive Bayes model.

The model is additive, so a labelled project's contribution can be subtracted from it. This gives
leave-one-out predictions for every project from a single training pass. Weights and scores are
integers, so the subtraction is exact and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.functions.audit import METHOD_PATH, PRINCIPAL_PATH, SERVICE_PATH
from logloom.functions.records import string_field
from logloom.operators.enrich import parse_with_project_id
from logloom.operators.joins import lookup_join, lookup_join_aggregated
from logloom.operators.projects import get_listed_labels

# Record fields used as activity features. Labels are excluded.
FEATURES = (SERVICE_PATH, METHOD_PATH, PRINCIPAL_PATH)

# Cap each project's weight at this many messages, so a high-volume project does not dominate its team.
MAX_WEIGHT = 10

# Pseudo-count, in messages, that smooths each team's feature distribution towards the overall distribution.
SMOOTHING = 300

_WEIGHT_SCALE = 1_000_000


def suggest_teams(messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the `team`, `suggested_team` and `confidence` (0 to 1) for each listed project with messages."""
    counts = materialize(_feature_counts(messages))
    projects = materialize(_summarize_projects(counts, listings))
    weights = materialize(
        lookup_join(counts.filter(F.col("feature").isNotNull()), projects, "project_id")
        .filter(F.col("n_messages").isNotNull())
        .select(
            "project_id",
            "team",
            "own_weight",
            "feature",
            _feature_weight(F.col("n")).alias("weight"),
        )
    )
    fallback_team, fallback_share = _fallback_team(projects)
    return projects.join(
        _select_best_team(_score_candidate_teams(weights, projects)),
        "project_id",
        "left",
    ).select(
        "project_id",
        "team",
        "n_messages",
        F.coalesce("suggested_team", fallback_team).alias("suggested_team"),
        F.coalesce("confidence", fallback_share).alias("confidence"),
    )


def _feature_counts(messages: DataFrame) -> DataFrame:
    """Count distinct messages per project and feature. The row with a null feature holds the project total."""
    features = F.array(
        *[
            F.concat(F.lit(f"{path}="), string_field("record", path))
            for path in FEATURES
        ]
    )
    return (
        parse_with_project_id(messages, *FEATURES)
        .filter(F.col("project_id").isNotNull())
        .select("message_id", "project_id", F.array_compact(features).alias("features"))
        .distinct()
        .select(
            "project_id", F.explode(F.array_append("features", None)).alias("feature")
        )
        .groupBy("project_id", "feature")
        .agg(F.count("*").alias("n"))
    )


def _summarize_projects(counts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the `team` (null if unlabelled) and total feature weight of each listed project with messages."""
    is_total = F.col("feature").isNull()
    return (
        counts.groupBy("project_id")
        .agg(
            F.max(F.when(is_total, F.col("n"))).alias("n_messages"),
            F.sum(F.when(is_total, 0).otherwise(F.col("n"))).alias("n_features"),
        )
        .join(get_listed_labels(listings), "project_id")
        .select(
            "project_id",
            F.nullif(F.col("labels")["team"], F.lit("")).alias("team"),
            "n_messages",
            _feature_weight(F.col("n_features")).alias("own_weight"),
        )
    )


def _feature_weight(count: Column) -> Column:
    return F.ceil(
        count * (_WEIGHT_SCALE * F.least(F.lit(1), MAX_WEIGHT / F.col("n_messages")))
    )


def _fit_model(weights: DataFrame, projects: DataFrame) -> DataFrame:
    """Sum each feature's weight over the labelled projects, both overall and per team that has the feature."""
    is_labelled = F.col("team").isNotNull()
    candidate = F.col("team").alias("candidate")
    team_aggs = F.sum("own_weight").alias("team_weight"), F.count("*").alias(
        "team_size"
    )
    team_stats = F.struct("candidate", "shared", "team_weight", "team_size")
    team_feature_weights = (
        weights.filter(is_labelled)
        .groupBy(candidate, "feature")
        .agg(F.sum("weight").alias("shared"))
    )
    return (
        lookup_join_aggregated(
            team_feature_weights,
            projects.filter(is_labelled).groupBy(candidate).agg(*team_aggs),
            "candidate",
        )
        .groupBy("feature")
        .agg(
            F.sum("shared").alias("feature_weight"),
            F.collect_list(team_stats).alias("teams"),
        )
    )


def _score_candidate_teams(weights: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute the `lift` of shared features for each project and each team whose other projects share any with it.

    The row with a null `candidate` holds the total weight of the project's features seen in any other labelled project.
    """
    is_labelled = F.col("team").isNotNull()
    weight = F.col("weight")
    total_weight = projects.filter(is_labelled).agg(F.sum("own_weight")).scalar()
    background_weight = _leave_one_out(F.col("feature_weight"), weight, is_labelled)
    background_prob = background_weight / _leave_one_out(
        total_weight, F.col("own_weight"), is_labelled
    )
    team_feature_weight = _leave_one_out(
        F.col("shared"), weight, F.col("team") == F.col("candidate")
    )
    lift = F.round(
        weight
        * F.log1p(team_feature_weight / (SMOOTHING * _WEIGHT_SCALE * background_prob))
    ).cast("bigint")
    return (
        lookup_join(weights, _fit_model(weights, projects), "feature")
        .filter(background_weight > 0)
        .select("*", F.inline(F.array_append("teams", None)))
        .filter(F.col("candidate").isNull() | (team_feature_weight > 0))
        .groupBy(
            "project_id", "team", "own_weight", "candidate", "team_weight", "team_size"
        )
        .agg(F.sum(lift).alias("lift"), F.sum(weight).alias("weight"))
    )


def _select_best_team(scores: DataFrame) -> DataFrame:
    """Return the most likely team and its probability. The features are correlated, so scores are averaged over them."""

    def compute_loss(entry: Column) -> Column:
        is_own_team = entry.candidate == F.col("team")
        log_prior = _WEIGHT_SCALE * F.log(
            _leave_one_out(entry.team_size, F.lit(1), is_own_team)
        )
        team_weight = _leave_one_out(
            entry.team_weight, F.col("own_weight"), is_own_team
        )
        log_normalizer = F.col("known_weight") * F.log1p(
            team_weight / (SMOOTHING * _WEIGHT_SCALE)
        )
        return F.struct(
            (F.round(log_normalizer - log_prior) - entry.lift).alias("loss"),
            entry.candidate.alias("candidate"),
        )

    candidate_stats = F.when(
        F.col("candidate").isNotNull(),
        F.struct("candidate", "lift", "team_weight", "team_size"),
    )
    best = F.get("ranking", 0)
    softmax_denominator = F.aggregate(
        "ranking",
        F.lit(0.0),
        lambda acc, x: acc
        + F.exp((best.loss - x.loss) / (_WEIGHT_SCALE * len(FEATURES))),
    )
    return (
        scores.groupBy("project_id", "team", "own_weight")
        .agg(
            F.collect_list(candidate_stats).alias("options"),
            F.max("weight").alias("known_weight"),
        )
        .withColumn("ranking", F.sort_array(F.transform("options", compute_loss)))
        .select(
            "project_id",
            best.candidate.alias("suggested_team"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )


def _leave_one_out(total: Column, contribution: Column, is_included: Column) -> Column:
    return total - F.when(is_included, contribution).otherwise(0)


def _fallback_team(projects: DataFrame) -> tuple[Column, Column]:
    """Return the largest team, excluding the project itself, and its share. Used when a project shares no features."""
    labelled = projects.filter(F.col("team").isNotNull())
    largest_teams = (
        labelled.groupBy("team").count().orderBy(F.desc("count"), "team").take(2)
    )
    if not largest_teams:
        return F.lit(None).cast("string"), F.lit(None).cast("double")
    candidates = [
        F.struct(
            (F.col("team").eqNullSafe(team).cast("bigint") - size).alias("minus_size"),
            F.lit(team).alias("team"),
        )
        for team, size in largest_teams
    ]
    best = F.array_min(F.array(*candidates))
    n_other_projects = labelled.agg(F.count("*")).scalar() - F.col(
        "team"
    ).isNotNull().cast("int")
    has_fallback = best.minus_size < 0
    return F.when(has_fallback, best.team), F.when(
        has_fallback, F.try_divide(-best.minus_size, n_other_projects)
    )
