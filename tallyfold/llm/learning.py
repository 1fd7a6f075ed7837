"""Shared classifier utilities: bounded sampling and lightweight optimisers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import require_columns
from tallyfold.runtime.workspace import stage


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the majority 0/1 ``label`` per ``doc_id``, dropping nulls, other values and ties."""
    require_columns(labels, ["doc_id", label_col], "the labels")
    return (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
        .filter("share != 0.5")
        .selectExpr("doc_id", "int(share > 0.5) AS label")
    )


def bounded_sample(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``sample_key``, which is uniform in [0, 1).

    Rows that are very unlikely to be selected are filtered out at the scan, so the final step does
    not receive ``limit`` rows from every task. The remaining rows are materialised; otherwise Spark
    would defer computing their columns until that step.
    """
    threshold = (limit + 10 * limit**0.5 + 10) / max(df.count(), 1)
    return stage(df.filter(sample_key < threshold)).orderBy(sample_key).limit(limit)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit ridge logistic regression by damped Newton steps; return coefficients, intercept last."""
    design_matrix = np.c_[features, np.ones(len(features))]
    penalty = np.r_[np.full(features.shape[1], ridge), 1e-3]

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        log_loss = weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss.sum() + penalty @ candidate**2 / 2

    coefficients = np.zeros(len(penalty))
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (probs - targets)) + penalty * coefficients
        )
        scaled = design_matrix * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        if gradient @ step < 1e-3:
            break
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    return coefficients


def predict_log_odds(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Predict log-odds using coefficients from :func:`fit_logistic`."""
    return features @ coefficients[:-1] + coefficients[-1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter array."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
