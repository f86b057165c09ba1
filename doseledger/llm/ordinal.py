"""Cumulative-link (proportional odds) regression on sparse features. With two grades it is logistic regression.

All grades share one weight per feature and differ only in their ordered thresholds:
P(grade > g) = sigmoid(weights . x - thresholds[g]).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_PRIOR_EXAMPLES = 5.0


class Features(NamedTuple):
    """A sparse COO matrix with ``texts`` rows. Each entry is the ``value`` of hashed feature ``ids[column]`` in ``row``."""

    ids: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    texts: int


class OrdinalModel(NamedTuple):
    """Ordinal regression parameters. ``ids`` is sorted, and features not in it have zero weight."""

    ids: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def untrained(cls, n_grades: int) -> "OrdinalModel":
        """Return a model that predicts all grades with equal probability."""
        n_below = np.arange(1, n_grades)
        return cls(
            np.zeros(0, np.int32), np.zeros(0), np.log(n_below / (n_grades - n_below))
        )

    def tails(self, features: Features) -> np.ndarray:
        """Return each text's tail probabilities: P(grade >= 1), P(grade >= 2), and so on."""
        indices = np.searchsorted(self.ids, features.ids)
        weights = np.append(self.weights, 0.0)[indices] * (
            np.append(self.ids, 0)[indices] == features.ids
        )
        scores = np.bincount(
            features.row,
            weights[features.column] * features.value,
            minlength=features.texts,
        )
        return sigmoid(scores[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def fit_ordinal(
    features: Features,
    label_weights: np.ndarray,
    ridge: float,
    max_features: int = 2**15,
) -> OrdinalModel:
    """Fit by penalised maximum likelihood. ``label_weights[text, grade]`` is a text's sample weight for that grade.

    Most words are uninformative, and under a uniform penalty their noise would accumulate in long texts. Each
    feature's prior scale therefore depends on how far the mean grade of its texts is from the overall mean, and only
    the ``max_features`` with the strongest association are selected. A featureless pseudo-example covering all grades
    keeps the thresholds finite when a grade has no examples.
    """
    n_grades = label_weights.shape[1]
    prior_scale, importance = _association_scores(features, label_weights)
    selected = np.sort(np.argsort(-importance, kind="stable")[:max_features])
    column_map = np.full(len(features.ids), -1, np.int32)
    column_map[selected] = np.arange(len(selected))
    entry_idx = np.flatnonzero((column_map >= 0)[features.column])
    row = features.row[entry_idx].astype(np.int64)
    column = column_map[features.column[entry_idx]].astype(np.int64)
    value = features.value[entry_idx] * prior_scale[selected][column]
    label_weights = np.vstack([label_weights, np.full(n_grades, 1 / n_grades)])

    def to_thresholds(raw_cuts: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw_cuts[:1], np.logaddexp(0.0, raw_cuts[1:])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, raw_cuts = np.split(params, [len(selected)])
        margins = np.bincount(
            row, weights[column] * value, minlength=len(label_weights)
        )[:, None] - to_thresholds(raw_cuts)
        # P(g) = sigmoid(margin[g - 1]) * sigmoid(-margin[g]) * sigmoid(raw_cuts[g]); the last factor is 1 - exp(-gap).
        above = label_weights[:, 1:]
        below = label_weights[:, :-1]
        interior = label_weights[:, 1:-1].sum(axis=0)
        loss = (
            above * np.logaddexp(0.0, -margins) + below * np.logaddexp(0.0, margins)
        ).sum()
        loss += (
            interior @ np.logaddexp(0.0, -raw_cuts[1:])
            + ridge * _dot(weights, weights) / 2
        )
        grad_margins = below * sigmoid(margins) - above * sigmoid(-margins)
        grad_cuts = -np.cumsum(grad_margins.sum(axis=0)[::-1])[::-1]
        grad_cuts[1:] = grad_cuts[1:] * sigmoid(raw_cuts[1:]) - interior * sigmoid(
            -raw_cuts[1:]
        )
        grad_weights = (
            np.bincount(
                column, grad_margins.sum(axis=1)[row] * value, minlength=len(selected)
            )
            + ridge * weights
        )
        return loss, np.append(grad_weights, grad_cuts)

    weights, raw_cuts = np.split(
        _minimise_lbfgs(loss_and_gradient, np.zeros(len(selected) + n_grades - 1)),
        [len(selected)],
    )
    return OrdinalModel(
        features.ids[selected], weights * prior_scale[selected], to_thresholds(raw_cuts)
    )


def _association_scores(
    features: Features, label_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's squared shift in mean grade, shrunk for rare features, and that score times its support."""
    grade = (
        label_weights
        @ np.linspace(0, 1, label_weights.shape[1])
        / label_weights.sum(axis=1)
    )
    centred = (grade - grade.sum() / max(len(grade), 1)).astype(np.float32)
    support, weighted_sum = np.zeros((2, len(features.ids)), np.float32)
    value = features.value.astype(np.float32, copy=False)
    np.add.at(support, features.column, value)
    np.add.at(weighted_sum, features.column, value * centred[features.row])
    squared_shift = (weighted_sum / (support + _PRIOR_EXAMPLES)).astype(float) ** 2
    return squared_shift, squared_shift * support


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, max_iter: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise ``objective`` from ``x`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), np.ones(1) + np.linalg.norm(gradient))
        )
        direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
            )
        while (trial := objective(x + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction = direction / 2
        if _dot(direction, trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        x, improvement, (loss, gradient) = x + direction, loss - trial[0], trial
        if improvement <= tolerance * loss:
            break
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose result varies with thread count and whose threads stall under load."""
    return (left * right).sum()
