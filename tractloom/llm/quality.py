"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, a document of strength ``a`` is preferred to one of strength ``b`` with
probability ``1 / (1 + exp(b - a))``. Here the strength is a weighted sum of features, so the weights
are fitted with logistic loss on each pair's feature differences. Newton's method minimizes the loss over
all pairs; in each iteration the tasks sum the gradient and Hessian, and only the totals are collected.

Preferences rank documents but do not define a decision threshold. The threshold is an exact quantile of
the strengths of all documents.

The ``described`` argument is a feature table: ``doc_id`` and ``features``, a fixed-length array of values
from 0 to 1, such as ``text_features`` returns for any text, including null or empty text. Materialize this
table first, since it is read several times. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, floor, rand

from tractloom.errors import InputError
from tractloom.functions.values import double_literal
from tractloom.llm.matrices import aggregate_vectors
from tractloom.operators.quantiles import Quantile, exact_cuts
from tractloom.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from tractloom.storage.scratch import (
    materialize,
    materialize_and_measure,
    releasing_steps,
)

_OPPONENTS_PER_POOL = 16
_MAX_ITERATIONS = 100
# Newton's method has converged once the predicted decrease in mean loss falls below this value.
_CONVERGENCE_TOLERANCE = 1e-9
_BINS_PER_STRENGTH = 32


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the minimum strength of a high-quality document."""

    weights: np.ndarray
    threshold: float


@releasing_steps()
def train_quality(
    described: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> QualityModel:
    """Train on the ``quality`` labels and set the threshold at the ``drop_share`` quantile of all strengths.

    ``drop_share`` defaults to the fraction that misclassifies the fewest labeled documents. Unless the labels
    include both classes, all documents tie at the threshold and are classified as high quality.
    """
    weights = fit_ranking(described, sample_preference_pairs(labels))
    strengths = materialize(
        described.select("doc_id", strength(weights).alias("strength"))
    )
    fraction = (
        estimate_low_quality_fraction(strengths, labels)
        if drop_share is None
        else drop_share
    )
    return QualityModel(weights, compute_strength_quantile(strengths, fraction))


def score_quality(
    described: DataFrame,
    model: QualityModel,
    pass_mark: float = 0.5,
    into: str = "quality",
) -> DataFrame:
    """Add or replace column ``into`` with a score from 0 to 1. High-quality documents score at least ``pass_mark``.

    The score is the probability of being preferred to a reference document, chosen so that a document at the
    threshold scores ``pass_mark``. Equal features get equal scores. All rows and other columns are preserved.
    """
    if not 0 < pass_mark < 1:
        raise InputError("the pass mark must lie between 0 and 1")
    odds_against = (1 - pass_mark) * exp(model.threshold - strength(model.weights))
    return described.withColumn(into, pass_mark / (pass_mark + odds_against))


def strength(weights: np.ndarray) -> Column:
    """Return the weighted sum of the ``features`` column."""
    terms = (
        f"{double_literal(weight)} * features[{index}]"
        for index, weight in enumerate(weights)
    )
    return expr(" + ".join(["0D", *terms]))


def sample_preference_pairs(
    labels: DataFrame, pairs_per_label: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``(winner, loser)`` by pairing each id in the majority ``quality`` class with sampled minority ids.

    Labels other than 0 and 1 and those with a null id are ignored. An id with conflicting labels counts as
    low quality. The result is deterministic for a given seed, regardless of partitioning.
    """
    resolved, metrics = materialize_and_measure(
        _resolve_labels(labels), n_good="count_if(good)", n_poor="count_if(NOT good)"
    )
    is_minority = col("good") == (metrics["n_good"] < metrics["n_poor"])
    n_pools = max(min(metrics["n_good"], metrics["n_poor"]) // _OPPONENTS_PER_POOL, 1)
    pools = (
        resolved.filter(is_minority)
        .groupBy(expr(f"pmod(xxhash64(doc_id), {n_pools}) AS pool"))
        .agg(expr("sort_array(collect_list(doc_id)) AS rivals"))
    )
    majority_rows = resolved.filter(~is_minority).selectExpr(
        "*", f"explode(sequence(1, {pairs_per_label:d})) AS turn"
    )
    return (
        majority_rows.selectExpr(
            "*", f"pmod(xxhash64({seed:d}L, turn, doc_id), {n_pools}) AS pool"
        )
        .join(broadcast_if_small(pools, n_pools), "pool")
        .selectExpr(
            "doc_id",
            "good",
            f"rivals[int(pmod(xxhash64(doc_id, turn, {seed:d}L), size(rivals)))] AS rival",
        )
        .selectExpr(
            "IF(good, doc_id, rival) AS winner", "IF(good, rival, doc_id) AS loser"
        )
    )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "try_cast(quality AS double) AS grade")
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND grade IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(expr("min(grade) = 1 AS good"))


@releasing_steps()
def fit_ranking(
    described: DataFrame, pairs: DataFrame, ridge: float = 1e-4
) -> np.ndarray:
    """Fit the weights that minimize the mean pairwise loss plus ``ridge / 2`` times their squared L2 norm.

    ``pairs`` holds ``winner`` and ``loser`` ids and may contain duplicate or conflicting pairs. Pairs with
    an unknown or null id are ignored. Documents are deduplicated by id, keeping the smallest feature array.
    With no pairs, the weights are empty and every strength is 0.
    """
    if ridge <= 0:
        raise InputError("the ridge must be positive")
    differences, metrics = materialize_and_measure(
        _compute_feature_differences(described, pairs),
        n_pairs="count(*)",
        width="coalesce(max(size(difference)), 0)",
    )
    width = metrics["width"]
    weights = np.zeros(width)
    step = np.zeros(width)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        sums = aggregate_vectors(
            differences,
            width,
            partial(_compute_loss_terms, weights=candidate),
            (width + 1, width + 1),
        )
        means = sums / max(metrics["n_pairs"], 1)
        loss = means[0, 0] + ridge / 2 * candidate @ candidate
        gradient = means[0, 1:] + ridge * candidate
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(means[1:, 1:] + ridge * np.eye(width), gradient)
        if -gradient @ step / 2 < _CONVERGENCE_TOLERANCE:
            return weights + step
    raise ArithmeticError(f"the ranking did not converge in {_MAX_ITERATIONS} steps")


def _compute_feature_differences(described: DataFrame, pairs: DataFrame) -> DataFrame:
    """Subtract the loser's features from the winner's for each pair, salting hot document ids in the joins."""
    pairs = materialize(
        pairs.dropna(subset=["winner", "loser"]).select(
            "winner", "loser", rand(0).alias("draw")
        )
    )
    pair_counts = (
        pairs.selectExpr("stack(2, winner, loser) AS doc_id").groupBy("doc_id").count()
    )
    deduplicated = described.groupBy("doc_id").agg(F.min("features").alias("features"))
    matched = materialize(deduplicated.join(pair_counts, "doc_id"))
    hot_keys = find_hot_keys(matched, ["doc_id"], "count")
    for side in ("winner", "loser"):
        features = matched.selectExpr("doc_id", f"features AS of_{side}")
        pairs = salted_join(
            pairs.withColumnRenamed(side, "doc_id"),
            features,
            ["doc_id"],
            hot_keys,
            "draw",
        ).drop("doc_id")
    return pairs.selectExpr(
        "zip_with(of_winner, of_loser, (better, worse) -> better - worse) AS difference"
    )


def _compute_loss_terms(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a matrix with the summed loss at ``[0, 0]``, gradient at ``[0, 1:]`` and Hessian at ``[1:, 1:]``."""
    losses = np.logaddexp(0, -differences @ weights)
    error_probs = -np.expm1(-losses)
    terms = np.zeros((len(weights) + 1, len(weights) + 1))
    terms[0] = losses.sum(), *(-error_probs @ differences)
    terms[1:, 1:] = (differences.T * error_probs * (1 - error_probs)) @ differences
    return terms


def estimate_low_quality_fraction(strengths: DataFrame, labels: DataFrame) -> Fraction:
    """Estimate the fraction of lowest-strength documents to drop to minimize errors against the labels.

    Ties are resolved by choosing the cutoff in the middle of their strength range. Only a histogram is
    collected. Its size is bounded because the ridge penalty limits the weights and therefore the strengths.
    """
    binned = strengths.groupBy(
        "doc_id", floor(col("strength") * _BINS_PER_STRENGTH).alias("bin")
    ).count()
    histogram = (
        binned.join(_resolve_labels(labels), "doc_id", "left")
        .groupBy("bin")
        .agg(F.sum("count"), expr("count_if(good) - count_if(NOT good)"))
    )
    bins, n_documents, costs = (
        column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
    )
    if not len(bins):
        return Fraction(0)
    # There is a candidate cutoff before each bin and one after the last.
    n_below, errors = (
        np.append(0, np.cumsum(counts)) for counts in (n_documents, costs)
    )
    lower_bins = np.append(bins[0], bins)
    upper_bins = np.append(bins, bins[-1])
    best_cutoffs = np.flatnonzero(errors == errors.min())
    midpoint = (lower_bins[best_cutoffs[0]] + upper_bins[best_cutoffs[-1]]) / 2
    return Fraction(
        int(n_below[best_cutoffs[np.searchsorted(upper_bins[best_cutoffs], midpoint)]]),
        int(n_below[-1]),
    )


def compute_strength_quantile(
    strengths: DataFrame, fraction: float | Fraction
) -> float:
    """Return a threshold with ``fraction`` of all strengths below it, or 0 for empty input.

    The threshold is the midpoint of the two adjacent strengths. If they tie, it equals that strength, so
    tied documents get the same classification.
    """
    if not 0 <= fraction <= 1:
        raise InputError("the share to drop must lie between 0 and 1")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    quantiles = {
        "below": Quantile(numerator, denominator),
        "above": Quantile(numerator, denominator, beyond=True),
    }
    bounds = exact_cuts(strengths, [], "strength", quantiles)
    return bounds.selectExpr("coalesce(below / 2 + above / 2, below + 1, 0D)").first()[
        0
    ]
