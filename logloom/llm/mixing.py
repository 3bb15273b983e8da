"""Resample a corpus to target mixture weights, with soft assignment of documents to domains.

A document contributes to each domain in proportion to its posterior, and to its source in full. With
`A[group, document]` the tokens that a document contributes to a domain or source, the sampling rates `r` solve

    minimise  |A r - targets|²  subject to  0 <= r, and r <= max_rate if the caller sets one

by projected gradient descent, initialised with uniform rates so that they change no more than necessary. Errors are
preconditioned with the inverse of the group overlap matrix, so small and large groups converge at a similar speed.

Per-document rates are never collected or rewritten: a step holds one value per group, and a document's rate is
recomputed by replaying the steps on its memberships. Each iteration is one aggregation over a narrow table, with a line
search over several step sizes.

Source cardinality can be as high as the document count, so per-source targets and steps stay in a DataFrame. Sources
are disjoint, so they can be eliminated from each step's linear system: only the small domain block is solved in memory.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.frames import create_local_df, materialize
from logloom.functions.records import let, once
from logloom.llm.arrays import lists
from logloom.llm.columns import uniform
from logloom.llm.domains import DomainClassifier
from logloom.llm.texts import Words, map_texts
from logloom.operators.joins import lookup_join

# Fitting stops once every group is within this tolerance, or the loss stops improving. Domain errors are relative to
# the total token budget. Source errors are relative to their own target, since each of many sources is a tiny fraction.
TOLERANCE = 5e-4
MAX_ITERATIONS = 40

_STEP_SIZES = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 10.0, 30.0)
_MIN_IMPROVEMENT = 0.01
# Ridge regularisation prevents extreme rates when the classifier cannot distinguish between domains.
_RIDGE = 1e-3
# Inline the steps as a map literal for up to this many sources, and use a join above that. The rates are identical.
_MAX_INLINE_SOURCES = 64


class MissedTargets(UserWarning):
    """Warning issued when the fitted rates miss a domain or source target by more than `TOLERANCE`."""


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps with one value per classifier domain and one per source."""

    classifier: DomainClassifier
    # One row per source that has tokens: `source`, `steps`, and its target (`wanted`) and `expected` token counts.
    sources: DataFrame
    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    # Target and expected token counts for each domain that has a target, keyed by ("domain", name).
    totals: Mapping[tuple[str, str], tuple[float, float]] | None = None


class _FitMetrics(NamedTuple):
    """Loss, errors and gradient for one set of sampling rates."""

    loss: float
    domain_errors: np.ndarray
    domain_gradient: np.ndarray
    sources_missed: int


def tempered_source_weights(docs: DataFrame, exponent: float) -> DataFrame:
    """Return a `weight` for each `source` that has text, including null: its size in bytes raised to `exponent`.

    An exponent below 1 upweights small sources.
    """
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(F.octet_length("text")).alias("size"))
        .filter("size > 0")
    )
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    max_rate: float = math.inf,
) -> Mixture:
    """Fit sampling rates on all of `docs` (`text`, `source`), for a budget of `epochs` times their token count.

    Tokens are whitespace-separated words. `source_weights` may be a DataFrame (`source`, `weight`) of any size, and
    null is treated as a regular source. Each set of weights is normalized to sum to 1 over the groups that have tokens;
    unlisted groups get 0. A set whose total weight is zero imposes no targets.

    Rates are unbounded by default. Targets that conflict, or that are infeasible under `max_rate`, are approximated,
    and any miss is reported in a `MissedTargets` warning with the target and expected token counts.
    """
    if not isinstance(source_weights, DataFrame):
        source_weights = create_local_df(
            docs.sparkSession,
            (source_weights or {}).items(),
            "source string, weight double",
        )
    weights = materialize(
        source_weights.groupBy(_source_join_key().alias("key")).agg(
            F.sum("weight").alias("weight")
        )
    )
    if (
        min([*domain_weights.values(), epochs, max_rate - epochs]) < 0
        or not weights.filter("weight < 0").isEmpty()
    ):
        raise ValueError(
            "weights must not be negative, and epochs must be from 0 to max_rate"
        )
    memberships = materialize(
        docs.select("source", _domain_membership(classifier).alias("member"))
    )
    memberships = memberships.filter("member.n_tokens > 0").withColumn(
        "key", _source_join_key()
    )
    n_domains = len(classifier.domains)

    # Using one domain's posteriors as the rates gives that domain's overlap with every group.
    source_overlaps = _source_totals(
        memberships, F.array_append("member.posteriors", 1.0), n_domains + 1, n_domains
    )
    sources = materialize(source_overlaps.join(weights, "key", "left")).withColumn(
        "tokens", F.col("totals")[n_domains]
    )
    overlap, source_correction, total_weight = _collect_aggregates(
        sources,
        _build_matrix_expr(
            "sum(totals[{row}][{column}])", n_domains + 1, n_domains + 1
        ),
        _build_matrix_expr(
            "sum(tokens[{row}] * tokens[{column}] / element_at(tokens, -1))",
            n_domains + 1,
            n_domains + 1,
        ),
        F.sum("weight"),
    )
    token_counts = overlap[-1]
    budget = epochs * overlap[-1, -1]
    targets = budget * _target_proportions(
        [domain_weights.get(name, 0) for name in classifier.domains], token_counts[:-1]
    )
    target_idx = np.flatnonzero(~np.isnan(targets))

    # Eliminating the sources leaves the Schur complement of their diagonal block. They drop out if they have no targets.
    damping = 1 / (1 + _RIDGE) if total_weight else 0.0
    preconditioner = np.linalg.inv(
        (overlap + _RIDGE * np.diag(token_counts) - damping * source_correction)[
            np.ix_(target_idx, target_idx)
        ]
    )
    source_tokens = F.col("tokens")[n_domains]
    sources = sources.withColumns(
        {
            "wanted": F.try_divide(
                F.coalesce("weight", F.lit(0.0)) * float(budget),
                F.lit(float(total_weight)),
            ),
            "expected": source_tokens * float(epochs),
            "scale": damping / source_tokens,
            "steps": F.array().cast("array<double>"),
            "totals": F.array(
                F.transform("tokens", lambda tokens: tokens * float(epochs))
            ),
        }
    )

    mixture = Mixture(classifier, sources, float(epochs), float(max_rate))
    (metrics,) = _compute_fit_metrics(sources, 1, targets, preconditioner)
    for _ in range(MAX_ITERATIONS):
        if (
            np.abs(metrics.domain_errors).max(initial=0) <= TOLERANCE * budget
            and not metrics.sources_missed
        ):
            break
        gradient = np.zeros(n_domains)
        gradient[target_idx] = metrics.domain_gradient
        candidates = _evaluate_step_sizes(memberships, mixture, gradient)
        candidate_metrics = _compute_fit_metrics(
            candidates, len(_STEP_SIZES), targets, preconditioner
        )
        best = int(np.argmin([candidate.loss for candidate in candidate_metrics]))
        if candidate_metrics[best].loss > (1 - _MIN_IMPROVEMENT) * metrics.loss:
            break
        metrics = candidate_metrics[best]
        step_size = _STEP_SIZES[best]
        sources = candidates.withColumns(
            {
                "steps": F.array_append("steps", step_size * F.col("gradient")),
                "expected": F.col("totals")[best][n_domains],
            }
        )
        mixture = replace(
            mixture,
            sources=sources,
            steps=(*mixture.steps, (step_size * gradient).tolist()),
        )
    target_tokens = targets[target_idx].tolist()
    expected_tokens = (targets[target_idx] + metrics.domain_errors).tolist()
    totals = {
        ("domain", classifier.domains[i]): pair
        for i, pair in zip(target_idx, zip(target_tokens, expected_tokens))
    }
    messages = [
        f"domain {name} wants {target:.0f} tokens and can expect {expected:.0f}"
        for (_, name), (target, expected) in totals.items()
        if abs(expected - target) > TOLERANCE * budget
    ]
    if metrics.sources_missed:
        messages.append(
            f"{metrics.sources_missed} of the sources miss their targets, see `Mixture.sources`"
        )
    if messages:
        warnings.warn("; ".join(messages), MissedTargets, stacklevel=2)
    return replace(
        mixture,
        sources=sources.select("source", "steps", "wanted", "expected"),
        totals=totals,
    )


def build_mixing_plan(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace `n_tokens`, `posteriors` (by domain), `rate` and `n_copies`, whose expected value is the rate.

    The random draw depends only on `seed`, `doc_id` and `text`, so duplicate rows get the same result, and null is
    treated as a regular value. Texts are not truncated; null and empty texts have zero tokens and zero copies. For a
    source not seen during fitting, the rate depends only on the domains. Does not shuffle unless the source table is
    too large to broadcast.
    """
    membership = _domain_membership(mixture.classifier)
    steps_col = _unused_column_name(docs)
    domains = F.lit(mixture.classifier.domains).cast("array<string>")
    rate = let(
        membership,
        lambda m: F.when(
            m["n_tokens"] > 0, _sampling_rate(mixture, m, steps_col)
        ).otherwise(0.0),
    )
    plan = _with_source_steps(docs, mixture.sources, steps_col).withColumns(
        {
            "n_tokens": membership["n_tokens"],
            "posteriors": F.map_from_arrays(domains, membership["posteriors"]),
            "rate": rate,
        }
    )
    return plan.drop(steps_col).withColumn(
        "n_copies", F.floor(F.col("rate") + uniform(F.lit(seed), "doc_id", "text"))
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row of `build_mixing_plan` `n_copies` times, adding a zero-based `copy` index."""
    copy_indices = F.slice(
        F.sequence(F.lit(0), "n_copies"), 1, F.col("n_copies").cast("int")
    )
    return build_mixing_plan(docs, mixture, seed).withColumn(
        "copy", F.explode(copy_indices)
    )


def _domain_membership(classifier: DomainClassifier) -> Column:
    """Return a struct with each text's `n_tokens` and domain `posteriors`."""

    def classify(texts: pa.Array) -> pa.Array:
        posteriors = lists(
            classifier.posteriors(texts).ravel(),
            np.arange(len(texts) + 1) * len(classifier.domains),
        )
        return pa.StructArray.from_arrays(
            [np.diff(Words.split(texts).bounds), posteriors], ["n_tokens", "posteriors"]
        )

    return map_texts("text", classify, "n_tokens long, posteriors array<double>")


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (max(map(len, df.columns)) + 1)


def _with_source_steps(
    docs: DataFrame, sources: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the gradient steps for each row's source, or null if the source is not in `sources`."""
    join_key = f"{output_col}_"
    steps_df = sources.select(
        _source_join_key().alias(join_key), F.col("steps").alias(output_col)
    )
    rows = steps_df.take(_MAX_INLINE_SOURCES + 1)
    if len(rows) > _MAX_INLINE_SOURCES:
        return lookup_join(
            docs.withColumn(join_key, _source_join_key()), steps_df, join_key
        ).drop(join_key)
    steps_map = F.create_map(
        *(F.lit(item) for key, steps in rows for item in (key, np.array(steps, float)))
    )
    return docs.withColumn(
        output_col,
        F.try_element_at(
            steps_map.cast("map<string, array<double>>"), _source_join_key()
        ),
    )


def _target_proportions(weights: list[float], token_counts: np.ndarray) -> np.ndarray:
    """Return each group's target proportion of the mixture, or NaN if it has no target."""
    weights = np.where(token_counts > 0, weights, np.nan)
    return weights / (np.nansum(weights) or np.nan)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.transform(left, lambda x, i: x * right[i]), F.lit(0.0), lambda acc, x: acc + x
    )


def _rate_decrement(
    domain_step: Column, source_step: Column, membership: Column
) -> Column:
    """Return the amount that one gradient step subtracts from a document's sampling rate."""
    return _dot(membership["posteriors"], domain_step) + F.coalesce(
        source_step, F.lit(0.0)
    )


def _clip_rate(rate: Column, mixture: Mixture) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(mixture.max_rate))


def _sampling_rate(
    mixture: Mixture, membership: Column, source_steps_col: str
) -> Column:
    steps = F.array(*(F.lit(np.array(step)) for step in mixture.steps)).cast(
        "array<array<double>>"
    )
    decrements = F.transform(
        steps,
        lambda step, i: _rate_decrement(step, F.get(source_steps_col, i), membership),
    )
    return F.aggregate(
        decrements,
        F.lit(mixture.start),
        lambda rate, decrement: _clip_rate(rate - decrement, mixture),
    )


def _evaluate_step_sizes(
    memberships: DataFrame, mixture: Mixture, gradient: np.ndarray
) -> DataFrame:
    """Return the sources with their `gradient`, derived from the domain gradient, and `totals` for each step size."""
    error = F.coalesce(F.col("expected") - F.col("wanted"), F.lit(0.0))
    sources = mixture.sources.withColumn(
        "gradient", F.col("scale") * (error - _dot(F.lit(gradient), F.col("tokens")))
    )
    membership = F.col("member")
    decrement = _rate_decrement(F.lit(gradient), F.col("gradient"), membership)
    state = F.struct(
        _sampling_rate(mixture, membership, "steps").alias("rate"),
        decrement.alias("pull"),
    )
    rates = let(
        state,
        lambda s: F.array(
            *(
                _clip_rate(s.rate - step_size * s.pull, mixture)
                for step_size in _STEP_SIZES
            )
        ),
    )
    memberships = lookup_join(
        memberships, sources.select("key", "steps", "gradient"), "key"
    )
    totals = _source_totals(memberships, rates, len(_STEP_SIZES), len(gradient))
    return materialize(totals.join(sources.drop("source", "totals"), "key"))


def _source_totals(
    memberships: DataFrame, rates: Column, n_candidates: int, n_domains: int
) -> DataFrame:
    """Aggregate `totals` by source: for each candidate in `rates`, the expected tokens per domain and then overall."""
    tokens = F.transform(
        F.array_append("member.posteriors", 1.0),
        lambda weight: weight * F.col("member.n_tokens"),
    )
    return (
        memberships.select("source", tokens.alias("tokens"), once(rates).alias("rates"))
        .groupBy("source")
        .agg(
            _build_matrix_expr(
                "sum(rates[{row}] * tokens[{column}])", n_candidates, n_domains + 1
            ).alias("totals")
        )
        .withColumn("key", _source_join_key())
    )


def _compute_fit_metrics(
    sources: DataFrame,
    n_candidates: int,
    targets: np.ndarray,
    preconditioner: np.ndarray,
) -> list[_FitMetrics]:
    """Compute the fit metrics for each candidate in the `totals` column of `sources`."""
    error_sql = "coalesce(element_at(totals[{row}], -1) - wanted, 0)"
    size_sql = "if(wanted > 0, wanted, element_at(tokens, -1))"
    totals, source_correction, source_losses, missed_counts = _collect_aggregates(
        sources,
        _build_matrix_expr(
            "sum(totals[{row}][{column}])", n_candidates, len(targets) + 1
        ),
        _build_matrix_expr(
            f"sum(scale * {error_sql} * tokens[{{column}}])",
            n_candidates,
            len(targets) + 1,
        ),
        _build_matrix_expr(f"sum(scale * pow({error_sql}, 2))", n_candidates, 1),
        _build_matrix_expr(
            f"count_if(abs({error_sql}) > {TOLERANCE} * {size_sql})", n_candidates, 1
        ),
    )
    target_idx = np.flatnonzero(~np.isnan(targets))
    errors = totals[:, target_idx] - targets[target_idx]
    residuals = errors - source_correction[:, target_idx]
    gradients = residuals @ preconditioner
    losses = source_losses.ravel() + (residuals * gradients).sum(axis=1)
    return list(
        map(_FitMetrics, losses, errors, gradients, map(int, missed_counts.ravel()))
    )


def _build_matrix_expr(template: str, n_rows: int, n_columns: int) -> Column:
    """Build an array of arrays from a SQL template with `{row}` and `{column}` placeholders."""
    rows = (
        ", ".join(
            template.format(row=row, column=column) for column in range(n_columns)
        )
        for row in range(n_rows)
    )
    return F.array(*(F.expr(f"array({row})") for row in rows))


def _collect_aggregates(df: DataFrame, *aggregates: Column) -> list[np.ndarray]:
    """Collect global aggregates as NumPy arrays. A sum over empty input is 0."""
    return [
        np.nan_to_num(np.array(value, float)) for value in df.agg(*aggregates).first()
    ]
