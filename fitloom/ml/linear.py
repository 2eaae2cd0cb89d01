"""Linear regression.

Spark aggregates the rows into `Moments`, with the target last. The cost of solving depends only on the feature count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    concat,
    count,
    covar_pop,
    expr,
    lit,
    regr_slope,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from fitloom.functions.arrays import array_literal, array_sum
from fitloom.functions.numeric import ColumnLike, quoted, zero_below
from fitloom.ml.blocks import Block, RowBlocks
from fitloom.ml.moments import Moments, compute_vector_moments
from fitloom.ml.outcomes import EmptyTrainingSetError, bounded_iterations
from fitloom.ml.stages import Predictor, Regressor, NamedParam

# Standardised features are treated as collinear when a covariance eigenvalue is below this fraction of the largest.
_COLLINEARITY_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-14
_MAX_CODEGEN_TERMS = 64


class LinearCoefficients(NamedTuple):
    intercept: float
    weights: np.ndarray


def fit_least_squares(moments: Moments) -> LinearCoefficients:
    """Fit ordinary least squares. Collinear features, such as a full one-hot encoding, give the minimum-norm fit."""
    scaled_cov = moments.inputs_standardised().covariance
    weights = (
        np.linalg.pinv(scaled_cov[:-1, :-1], _COLLINEARITY_TOLERANCE, hermitian=True)
        @ scaled_cov[:-1, -1]
    )
    return _fit_intercept(moments, weights * moments.inverse_deviation[:-1])


def has_unique_fit(moments: Moments) -> bool:
    eigenvalues = np.linalg.eigvalsh(moments.inputs_standardised().covariance[:-1, :-1])
    return bool(eigenvalues[0] > _COLLINEARITY_TOLERANCE * eigenvalues[-1])


def fit_elastic_net(
    moments: Moments, l1: float = 0.0, l2: float = 0.0, sweeps: int = 100_000
) -> LinearCoefficients:
    """Minimise MSE / 2 + l1 * sum(|w|) + l2 * sum(w**2) / 2.

    The intercept is not penalised, and weights eliminated by the L1 penalty are exactly 0.
    """
    hessian = moments.covariance[:-1, :-1] + l2 * np.eye(len(moments.mean) - 1)
    target_cov = moments.covariance[:-1, -1]
    if not l1:
        return _fit_intercept(
            moments, np.linalg.pinv(hessian, hermitian=True) @ target_cov
        )
    weights = np.zeros(len(target_cov))
    for _ in bounded_iterations(sweeps, "coordinate descent"):
        prev_weights = weights.copy()
        for i in np.flatnonzero(np.diag(hessian)):
            weights[i] = 0.0
            residual = target_cov[i] - hessian[i] @ weights
            if abs(residual) > l1:
                weights[i] = (residual - np.copysign(l1, residual)) / hessian[i, i]
        if np.allclose(weights, prev_weights, rtol=1e-13, atol=1e-13):
            break
    return _fit_intercept(moments, weights)


def _fit_intercept(moments: Moments, weights: np.ndarray) -> LinearCoefficients:
    return LinearCoefficients(
        float(moments.mean[-1] - moments.mean[:-1] @ weights), weights
    )


def mean_squared_error(moments: Moments, coefs: LinearCoefficients) -> float:
    residual = np.append(coefs.weights, -1.0)
    return float(
        max(residual @ moments.covariance @ residual, 0.0)
        + (coefs.intercept + moments.mean @ residual) ** 2
    )


def descent_step(
    moments: Moments, coefs: LinearCoefficients, step_size: float, l2: float = 0.0
) -> LinearCoefficients:
    """Take one gradient descent step on MSE + l2 * sum(w**2) for the data summarised by `moments`."""
    residual = np.append(coefs.weights, -1.0)
    mean_error = coefs.intercept + moments.mean @ residual
    half_gradient = (
        moments.covariance[:-1] @ residual
        + mean_error * moments.mean[:-1]
        + l2 * coefs.weights
    )
    return LinearCoefficients(
        float(coefs.intercept - 2 * step_size * mean_error),
        coefs.weights - 2 * step_size * half_gradient,
    )


def fit_lines_by_group(
    df: DataFrame,
    x: ColumnLike,
    y: ColumnLike,
    group_cols: Sequence[str],
    least_span: float,
) -> DataFrame:
    """Fit one least-squares line per group, for any number of groups.

    The slope is 0 where the range of x is less than `least_span`.
    """
    slope = when(F.max(x) - F.min(x) >= least_span, regr_slope(y, x)).otherwise(0.0)
    # After an exact fit, the residual variance is only rounding error, which the square root would magnify.
    residual_variance = zero_below(
        var_pop(y) - slope * covar_pop(y, x), 1e-13 * var_pop(y)
    )
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        sqrt(residual_variance).alias("rmse"),
    )


class LeastSquares(Regressor):
    """Single-pass linear regression with optional ridge, lasso or elastic net regularisation."""

    l1 = NamedParam(
        "weight of the sum of absolute weights, beside half the mean squared error", 0.0
    )
    l2 = NamedParam("weight of half the sum of squared weights", 0.0)

    def _fit(self, df: DataFrame) -> LinearModel:
        params = self.settings
        moments = compute_vector_moments(
            self._examples(df), concat("features", array("label"))
        )
        coefs = (
            fit_elastic_net(moments, params.l1, params.l2)
            if params.l1 or params.l2
            else fit_least_squares(moments)
        )
        return LinearModel(**self._columns(), **coefs._asdict())


class StableLeastSquares(Regressor):
    """Least squares using tall-skinny QR (TSQR), for nearly collinear features such as high-degree polynomials.

    Using the covariance matrix would square the condition number. Without a unique solution, all predictions are null.
    """

    def _fit(self, df: DataFrame) -> LinearModel:
        r_factor = RowBlocks(self._examples(df)).sum(_RFactor.of)
        if r_factor is None:
            raise EmptyTrainingSetError
        inputs = r_factor.matrix[:, :-1]
        target = r_factor.matrix[:, -1]
        column_norms = np.maximum(np.linalg.norm(inputs, axis=0), np.finfo(float).tiny)
        solution, _, rank, _ = np.linalg.lstsq(
            inputs / column_norms, target, _ROUNDING_TOLERANCE
        )
        if rank < len(solution):
            return LinearModel(
                **self._columns(), intercept=None, weights=np.zeros(len(solution) - 1)
            )
        solution /= column_norms
        return LinearModel(
            **self._columns(), intercept=float(solution[0]), weights=solution[1:]
        )


@dataclass(frozen=True)
class _RFactor:
    """The R factor from the QR factorisation of rows (1, features, label). `+` returns R for the combined rows."""

    matrix: np.ndarray

    @classmethod
    def of(cls, block: Block) -> _RFactor:
        augmented = np.column_stack(
            [np.ones(len(block["label"])), block["features"], block["label"]]
        )
        return cls(np.linalg.qr(augmented, "r"))

    def __add__(self, other: _RFactor) -> _RFactor:
        return _RFactor(np.linalg.qr(np.vstack([self.matrix, other.matrix]), "r"))


class LinearModel(Predictor):
    intercept = NamedParam("prediction at the origin")
    weights = NamedParam("one weight per feature")

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        if len(params.weights) <= _MAX_CODEGEN_TERMS:
            dot_product = expr(
                " + ".join(
                    f"{quoted(params.features)}[{i}] * {weight}D"
                    for i, weight in enumerate(params.weights)
                )
            )
        else:
            dot_product = array_sum(
                zip_with(
                    params.features,
                    array_literal(params.weights),
                    lambda value, weight: value * weight,
                )
            )
        return df.withColumn(params.output, lit(params.intercept) + dot_product)
