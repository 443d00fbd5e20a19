"""Linear regression with Huber loss, which is robust to outliers such as mistyped prices.

The loss is quadratic for small residuals and linear for large ones. The moments of the low outliers, inliers
and high outliers therefore give its value, gradient and Hessian in one pass. Newton's method converges in
about ten passes, whereas a first-order method needs several times as many. Features are whitened using the
exact moments, so extreme values cause no loss of precision.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, expr, lit, signum, when

from flatworth.errors import EmptyInput, ModelFitError
from flatworth.frames import cached
from flatworth.functions.prices import weighted_sum
from flatworth.models.linear import Coefficients
from flatworth.models.moments import moments
from flatworth.schemas import FEATURES

# The loss is linear for residuals larger than this multiple of the error scale.
HUBER_THRESHOLD = 1.35

_TERM_COLUMNS = [f"term_{i}" for i in range(len(FEATURES) + 1)]
_MAX_PASSES = 300
_MIN_DAMPING = 1e-9
# Relative improvements below the tolerance may be lost to rounding. An objective below the threshold is a perfect fit.
_ROUNDING_TOLERANCE = 1e-8
_ZERO_ERROR_THRESHOLD = 1e-6


class RobustFit(NamedTuple):
    """Huber fit result. ``objective`` is the mean of ``s + s * H(e / s)`` for residuals e, scale s and Huber loss H."""

    n_rows: int
    coefficients: Coefficients
    error_scale: float
    objective: float


class _ObjectiveState(NamedTuple):
    """The objective and its derivatives for the parameters ``at``: centered intercept, weights and error scale."""

    at: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    stiffness: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return a damped Newton step, limited so that the error scale shrinks by at most a factor of 10."""
        hessian = self.curvature + damping * self.stiffness
        scaling = np.sqrt(
            np.where(np.diag(self.stiffness) > 0, np.diag(self.stiffness), 1)
        )
        step = (
            -np.linalg.lstsq(
                hessian / np.outer(scaling, scaling),
                self.gradient / scaling,
                rcond=1e-13,
            )[0]
            / scaling
        )
        return step * min(1, 0.9 * self.at[-1] / -step[-1]) if step[-1] < 0 else step


def fit_huber(encoded_df: DataFrame, tolerance: float = 1e-10) -> RobustFit:
    """Jointly fit the coefficients and error scale on all rows. Raises ``ModelFitError`` on non-convergence."""
    with cached(encoded_df.select(*FEATURES, "price")) as df:
        stats = moments(df)
        if stats.n == 0:
            raise EmptyInput("there are no rows to fit")
        stats.warn_if_collinear()
        whitened_df = df.select(lit(1.0), *stats.whitened(FEATURES), "price").toDF(
            *_TERM_COLUMNS, "price"
        )
        q1, median, q3 = df.agg(
            approx_percentile("price", [0.25, 0.5, 0.75], 100)
        ).collect()[0][0]
        initial_params = np.array(
            [median, *np.zeros(len(FEATURES)), max((q3 - q1) / 2, 1)], float
        )
        optimum = _minimize(
            lambda params: _evaluate_objective(whitened_df, params),
            initial_params,
            tolerance,
        )
    weights = optimum.at[1:-1] @ stats.whitening
    coefficients = Coefficients.of(optimum.at[0] - weights @ stats.mean[:-1], weights)
    return RobustFit(stats.n, coefficients, float(optimum.at[-1]), optimum.value)


def _minimize(
    evaluate: Callable[[np.ndarray], _ObjectiveState],
    initial_params: np.ndarray,
    tolerance: float,
) -> _ObjectiveState:
    """Run Newton's method, increasing the damping after a rejected step and decreasing it after an accepted one.

    Converges only when the expected decrease from a full step is negligible or the residuals are nearly zero.
    """
    state, damping = evaluate(initial_params), 1e-3
    for _ in range(_MAX_PASSES):
        expected_decrease = -state.gradient @ state.step(_MIN_DAMPING)
        is_stalled = damping > 1 / _MIN_DAMPING
        if (
            expected_decrease
            <= (_ROUNDING_TOLERANCE if is_stalled else tolerance) * state.value
            or state.value <= _ZERO_ERROR_THRESHOLD
        ):
            return state
        if is_stalled:
            raise ModelFitError(
                f"the robust fit is stuck at {state.value}, about {expected_decrease} above its minimum"
            )
        candidate = evaluate(state.at + state.step(damping))
        if candidate.value < state.value:
            state = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping *= 10
    raise ModelFitError(f"the robust fit did not settle in {_MAX_PASSES} passes")


def _evaluate_objective(whitened_df: DataFrame, params: np.ndarray) -> _ObjectiveState:
    """Compute the objective, gradient and Hessian at ``params`` in a single pass over the data."""
    scale = float(params[-1])
    residuals_df = whitened_df.withColumn(
        "error", weighted_sum(col("price"), (-params[:-1]).tolist(), _TERM_COLUMNS)
    )
    outlier_sign = (
        when(F.abs("error") > HUBER_THRESHOLD * scale, signum("error"))
        .otherwise(0)
        .cast("int")
    )
    products_sql = ", ".join(
        f"sum({a} * {b})"
        for a, b in combinations_with_replacement([*_TERM_COLUMNS, "error"], 2)
    )
    sums = np.zeros((3, len(params), len(params)))
    upper = np.triu_indices(len(params))
    for group, values in (
        residuals_df.groupBy(outlier_sign + 1)
        .agg(expr(f"array({products_sql})"))
        .collect()
    ):
        sums[group][upper] = sums[group].T[upper] = values
    low_sums, inlier_sums, high_sums = sums
    n_outliers = low_sums[0, 0] + high_sums[0, 0]
    n = inlier_sums[0, 0] + n_outliers
    signed_sums = high_sums[0] - low_sums[0]
    inlier_sse = inlier_sums[-1, -1]

    value = (
        n * scale
        + inlier_sse / scale
        + 2 * HUBER_THRESHOLD * signed_sums[-1]
        - HUBER_THRESHOLD**2 * scale * n_outliers
    )
    gradient = -2 * (inlier_sums[-1] / scale + HUBER_THRESHOLD * signed_sums)
    gradient[-1] = n - inlier_sse / scale**2 - HUBER_THRESHOLD**2 * n_outliers
    scale_factors = np.append(np.ones(len(params) - 1), 1 / scale)
    hessian = 2 / scale * inlier_sums * np.outer(scale_factors, scale_factors)
    # Damp using the curvature the objective would have if every listing were an inlier.
    damping_matrix = np.diag(np.full(len(params), 2 * n / scale))
    damping_matrix[:-1, :-1] = (
        2 / scale * (low_sums + inlier_sums + high_sums)[:-1, :-1]
    )
    return _ObjectiveState(
        params, float(value / n), gradient / n, hessian / n, damping_matrix / n
    )
