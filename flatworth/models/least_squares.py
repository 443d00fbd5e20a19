"""Exact ordinary and regularized least-squares fits, computed from :class:`Moments` aggregated by Spark.

The objective and results match Spark ML's ``LinearRegression``, which rescans the data for every fit.
"""

import math
from fractions import Fraction

import numpy as np

from flatworth.errors import EmptyInput, ModelFitError
from flatworth.models.exact import (
    symmetric_elimination,
    to_fractions,
    minimize_l1_quadratic,
)
from flatworth.models.linear import Coefficients, FitSettings
from flatworth.models.moments import Moments

# Collinear features allow many solutions. This tiny ridge penalty selects the one with the smallest weights.
_TIE_BREAK_EPSILON = Fraction(1, 2**200)


def least_squares(data: Moments) -> Coefficients | None:
    """Fit ordinary least squares with an intercept. Return ``None`` if the solution is not unique."""
    return fit_linear(data, FitSettings()) if np.diag(data.whitening).all() else None


def standard_errors(data: Moments) -> Coefficients:
    """Return the classical standard error of each :func:`least_squares` coefficient."""
    elimination, (*pivots, sse) = symmetric_elimination(data.sums)
    if not all(pivots) or data.n <= len(pivots):
        raise ModelFitError(
            f"standard errors need a unique fit and over {len(pivots)} rows; there are {data.n} rows"
        )
    inverse_diagonal = (elimination[:-1, :-1].T ** 2 / pivots).sum(axis=1)
    return Coefficients(
        *map(math.sqrt, inverse_diagonal * sse / (data.n - len(pivots)))
    )


def fit_linear(data: Moments, settings: FitSettings) -> Coefficients:
    """Minimize :func:`objective` for any number of features. Constant features get a weight of 0."""
    if data.n == 0:
        raise EmptyInput("there are no rows to fit")
    nonconstant = np.flatnonzero(data.deviation[:-1])
    gram = data.scatter if settings.fit_intercept else data.sums[1:, 1:]
    l1, l2 = _penalties(data, settings)
    ridge = np.diag(data.scatter)[nonconstant] * (
        Fraction(l2) or _TIE_BREAK_EPSILON * bool(data.is_collinear)
    )
    hessian = gram[np.ix_(nonconstant, nonconstant)] + np.diag(ridge)

    weights = data.mean[:-1] * 0
    weights[nonconstant] = minimize_l1_quadratic(
        hessian,
        gram[nonconstant, -1],
        to_fractions(l1 * data.deviation[nonconstant]) * data.n,
    )
    return Coefficients.of(
        data.mean[-1] - weights @ data.mean[:-1] if settings.fit_intercept else 0,
        weights,
    )


def objective(
    data: Moments, settings: FitSettings, coefficients: Coefficients
) -> float:
    """Return half the mean squared error plus the elastic-net penalty on the standardized weights."""
    l1, l2 = _penalties(data, settings)
    scaled = coefficients.weights * data.deviation[:-1]
    return float(
        sum_squared_errors(data, coefficients) / data.n / 2
        + l1 * np.abs(scaled).sum()
        + l2 * (scaled @ scaled) / 2
    )


def sum_squared_errors(data: Moments, coefficients: Coefficients) -> float:
    """Return the sum of squared errors for arbitrary coefficients on the rows summarized by ``data``."""
    contrast = to_fractions([*coefficients, -1.0])
    return float(contrast @ data.sums @ contrast)


def root_mean_squared_error(data: Moments, coefficients: Coefficients) -> float:
    """Return the RMSE on the rows summarized by ``data``."""
    return math.sqrt(sum_squared_errors(data, coefficients) / data.n)


def _penalties(data: Moments, settings: FitSettings) -> tuple[float, float]:
    """Return the L1 and L2 strengths. As in Spark ML, L2 is divided by the label's standard deviation."""
    price_scale = float(data.deviation[-1] or abs(data.mean[-1]) or 1)
    l1_ratio = settings.elastic_net_param
    return (
        settings.reg_param * l1_ratio,
        settings.reg_param * (1 - l1_ratio) / price_scale,
    )
