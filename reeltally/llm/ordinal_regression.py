"""The cumulative-link (proportional odds) model on sparse binary features.

A row's score is the sum of its features' weights, and
``P(level <= k) = sigmoid(thresholds[k] - score)`` with increasing thresholds.
"""

import numpy as np

from reeltally.llm.arrays import lengths_to_offsets

MAX_ITERATIONS = 100
TOLERANCE = 1e-3
# Newton steps are clipped to this size because the quadratic approximation only holds locally.
MAX_STEP = 1.0
EPSILON = 1e-12


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def fit_cumulative_link(
    rows: np.ndarray,
    features: np.ndarray,
    levels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that minimize the negative log-likelihood plus an L1 ``penalty``.

    Row ``rows[i]`` has feature ``features[i]``. ``levels`` holds each row's level, and every level
    from 0 to the maximum must occur. Uses coordinate descent with Newton steps.
    """
    cum_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.concatenate(
        ([-np.inf], np.log(cum_probs / (1 - cum_probs)), [np.inf])
    )
    weights = np.zeros(n_features)
    scores = np.zeros(len(levels))
    offsets = lengths_to_offsets(np.bincount(features, minlength=n_features))
    rows_by_feature = np.split(rows[np.argsort(features, kind="stable")], offsets[1:])[
        :-1
    ]

    for _ in range(MAX_ITERATIONS):
        previous = scores.copy(), thresholds[1:-1].copy()
        gradients, _ = _score_derivatives(thresholds, levels, scores)
        for feature, feature_rows in enumerate(rows_by_feature):
            if weights[feature] or abs(gradients[feature_rows].sum()) > penalty:
                step = _weight_step(
                    weights[feature],
                    thresholds,
                    levels[feature_rows],
                    scores[feature_rows],
                    penalty,
                )
                weights[feature] += step
                scores[feature_rows] += step
        for index in range(1, len(thresholds) - 1):
            thresholds[index] += _threshold_step(index, thresholds, levels, scores)
        if (
            np.abs(
                np.append(scores - previous[0], thresholds[1:-1] - previous[1])
            ).max()
            < TOLERANCE
        ):
            break
    return weights, thresholds[1:-1]


def _score_derivatives(
    thresholds: np.ndarray, levels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's loss with respect to its score."""
    upper = sigmoid(thresholds[levels + 1] - scores)
    lower = sigmoid(thresholds[levels] - scores)
    return 1 - upper - lower, upper * (1 - upper) + lower * (1 - lower)


def _weight_step(
    weight: float,
    thresholds: np.ndarray,
    levels: np.ndarray,
    scores: np.ndarray,
    penalty: float,
) -> float:
    gradients, hessians = _score_derivatives(thresholds, levels, scores)
    hessian = hessians.sum() + EPSILON
    unpenalized = weight - gradients.sum() / hessian
    soft_thresholded = np.sign(unpenalized) * max(
        abs(unpenalized) - penalty / hessian, 0
    )
    return min(max(soft_thresholded - weight, -MAX_STEP), MAX_STEP)


def _threshold_step(
    index: int, thresholds: np.ndarray, levels: np.ndarray, scores: np.ndarray
) -> float:
    """Return a Newton step clipped to at most half the distance to a neighboring threshold."""
    is_adjacent = (levels == index - 1) | (levels == index)
    levels = levels[is_adjacent]
    scores = scores[is_adjacent]
    likelihood = (
        sigmoid(thresholds[levels + 1] - scores)
        - sigmoid(thresholds[levels] - scores)
        + EPSILON
    )
    cdf = sigmoid(thresholds[index] - scores)
    gradients = np.where(levels < index, 1, -1) * cdf * (1 - cdf) / likelihood
    step = gradients.sum() / (
        abs(np.sum(gradients * (gradients - 1 + 2 * cdf))) + EPSILON
    )
    max_decrease, max_increase = np.minimum(
        np.diff(thresholds[index - 1 : index + 2]) / 2, MAX_STEP
    )
    return min(max(step, -max_decrease), max_increase)
