"""Scoring and fitting for logistic regression without an intercept."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.numbers import finite_or_default_sql, logistic
from millrace.sources.scratch import materialize

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-16
_LOSS_TOLERANCE = 1e-12
_BACKTRACKING_STEP_SIZES = 0.5 ** np.arange(1, 41)


@dataclass(frozen=True)
class LogisticFit:
    """The maximum-likelihood weights and their mean negative log-likelihood on the training rows."""

    row_count: int
    weights: Mapping[str, float]
    log_loss: float | None


@dataclass(frozen=True)
class _LossEvaluation:
    """The mean loss, gradient and Hessian at a given weight vector."""

    row_count: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def with_logistic_score(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add the logit `z` and its `probability`. Both are null if any feature is null, NaN or infinite."""
    z = " + ".join(
        f"{float(weight)!r}D * {finite_or_default_sql(name)}"
        for name, weight in weights.items()
    )
    return df.selectExpr("*", f"{z} AS z").withColumn("probability", logistic(col("z")))


class _LossEvaluator:
    """Evaluates the log loss on labelled rows with finite features, using one aggregation per call."""

    def __init__(self, df: DataFrame, label: str, features: list[str]):
        # Negate the features of positive rows so that the loss is the same function of the logit for both classes.
        signed_features = (
            f"double({name}) * (1 - 2 * {label}) AS {name}" for name in features
        )
        self._rows = materialize(df.selectExpr(*signed_features))
        self._features = features

    def _sum(self, weights: np.ndarray) -> str:
        return " + ".join(
            f"{float(weight)!r}D * {name}"
            for name, weight in zip(self._features, weights)
        )

    @staticmethod
    def _mean_loss(z: str) -> str:
        return f"avg(greatest({z}, 0D) + log1p(exp(-abs({z}))))"

    def losses(self, candidates: list[np.ndarray]) -> np.ndarray:
        return np.array(
            self._rows.selectExpr(
                *(self._mean_loss(self._sum(weights)) for weights in candidates)
            ).first()
        )

    def surface(self, weights: np.ndarray) -> _LossEvaluation:
        num_features = len(self._features)
        pairs = combinations_with_replacement(self._features, 2)
        row_count, *means = (
            self._rows.selectExpr("*", f"{self._sum(weights)} AS _z")
            .withColumn("_error", logistic(col("_z")))
            .selectExpr(
                "count(*)",
                self._mean_loss("_z"),
                *(f"avg(_error * {name})" for name in self._features),
                *(f"avg(_error * (1 - _error) * {a} * {b})" for a, b in pairs),
            )
            .first()
        )
        stats = np.array(means, dtype=float)
        upper = np.zeros((num_features, num_features))
        upper[np.triu_indices(num_features)] = stats[1 + num_features :]
        return _LossEvaluation(
            row_count,
            stats[0],
            stats[1 : 1 + num_features],
            upper + np.triu(upper, 1).T,
        )


def _newton_step(current: _LossEvaluation) -> np.ndarray:
    """Solve for the Newton step with diagonal preconditioning, using least squares to handle collinear features."""
    if not (np.isfinite(current.hessian).all() and np.isfinite(current.gradient).all()):
        return np.zeros_like(current.gradient)
    scale = np.sqrt(np.diag(current.hessian))
    scale[scale == 0] = 1.0
    return (
        -np.linalg.lstsq(
            current.hessian / np.outer(scale, scale),
            current.gradient / scale,
            rcond=None,
        )[0]
        / scale
    )


def fit_logistic(df: DataFrame, label: str, start: Mapping[str, float]) -> LogisticFit:
    """Fit an unregularized model to labelled rows with finite features, from the initial weights in `start`.

    Newton's method reaches the exact optimum in a few passes regardless of feature scale, whereas
    gradient descent needs dozens. If a step overshoots, which outliers can cause, a backtracking
    line search evaluates many smaller steps in one pass and picks the best.
    """
    evaluator = _LossEvaluator(df, label, list(start))
    weights = np.array(list(start.values()), dtype=float)
    current = evaluator.surface(weights)
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(current)
        if not -current.gradient @ step > _CONVERGENCE_TOLERANCE:
            weights = weights + step
            break
        candidate = evaluator.surface(weights + step)
        if not candidate.loss <= current.loss * (1 + _LOSS_TOLERANCE):
            losses = evaluator.losses(
                [weights + step_size * step for step_size in _BACKTRACKING_STEP_SIZES]
            )
            if not (losses < current.loss).any():
                break
            step = step * _BACKTRACKING_STEP_SIZES[np.nanargmin(losses)]
            candidate = evaluator.surface(weights + step)
        weights, current = weights + step, candidate
    log_loss = float(current.loss) if current.row_count else None
    return LogisticFit(current.row_count, dict(zip(start, weights.tolist())), log_loss)
