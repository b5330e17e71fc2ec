"""Logistic regression on hashed text features, for a bounded sample that is held in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_FEATURES = 1 << 20

_NEWTON_STEPS = 25
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``N_FEATURES`` columns, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``weights`` holds the selected features, then the dense inputs, then the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        feature_weights = np.zeros(N_FEATURES, np.float32)
        feature_weights[self.features] = self.weights[: len(self.features)]
        text_margins = np.bincount(
            sparse.rows, feature_weights[sparse.features] * sparse.values, sparse.n_rows
        )
        return _sigmoid(
            text_margins
            + dense @ self.weights[len(self.features) : -1]
            + self.weights[-1]
        )


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression to binary (0/1) ``labels``, ignoring rows labelled NaN.

    Only the ``n_features`` most informative features are used. The ridge penalty of each is relaxed by
    its log-count ratio, as in Wang and Manning, "Baselines and Bigrams" (2012), so that a few rare,
    highly predictive words can outweigh a long benign text.
    """
    features, log_ratios = _select_features(sparse, labels, n_features)
    column_index = np.full(N_FEATURES, -1, np.int32)
    column_index[features] = np.arange(len(features))
    is_selected = column_index[sparse.features] >= 0
    inputs = np.zeros((sparse.n_rows, len(features) + dense.shape[1] + 1), np.float32)
    inputs[sparse.rows[is_selected], column_index[sparse.features[is_selected]]] = (
        sparse.values[is_selected]
    )
    inputs[:, len(features) : -1], inputs[:, -1] = dense, 1
    penalties = penalty / np.append(log_ratios**2, np.ones(dense.shape[1] + 1))
    return LinearModel(features, _fit_newton(inputs, labels, penalties))


def _select_features(
    sparse: SparseRows, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-squared statistic, and the log ratio of their rates in the two classes."""
    n_neg, n_pos = ((labels == label).sum() for label in (0, 1))
    if not n_neg or not n_pos:
        return np.empty(0, np.intp), np.empty(0)
    neg, pos = (
        np.bincount(
            sparse.features[(labels == label)[sparse.rows]], minlength=N_FEATURES
        )
        for label in (0, 1)
    )
    candidates = np.flatnonzero(pos * n_neg != neg * n_pos)
    neg = neg[candidates]
    pos = pos[candidates]
    pos_rate = n_pos / (n_neg + n_pos)
    top = np.argsort(
        -((pos - pos_rate * (neg + pos)) ** 2) / (neg + pos), kind="stable"
    )[:n_features]
    return candidates[top], np.log(
        (pos[top] / pos_rate + 1) / (neg[top] / (1 - pos_rate) + 1)
    )


def _fit_newton(
    inputs: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the penalised log loss with Newton's method, halving any step that does not reduce the loss."""
    is_labelled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights.astype(np.float32)
        return (
            is_labelled @ (np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights.astype(np.float32))
        gradient = (is_labelled * (predicted - targets)).astype(
            np.float32
        ) @ inputs + penalties * weights
        std_devs = np.sqrt(is_labelled * predicted * (1 - predicted))
        hessian = np.diag(penalties)
        for start in range(0, len(inputs), _BATCH_ROWS):
            scaled = (
                inputs[start : start + _BATCH_ROWS]
                * std_devs[start : start + _BATCH_ROWS, None]
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        while step @ gradient > 1e-2 and loss(weights - step) >= loss(weights):
            step /= 2
        if step @ gradient <= 1e-2:
            break
        weights -= step
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
