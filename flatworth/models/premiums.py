"""Ridge regression with one price premium per city and per street name.

There is one unknown per category, so the solver state is a DataFrame with one row per category. Listings are
aggregated by address once, and conjugate gradient iterations run on the result as joins and aggregations.

After eliminating the intercept, floor and rooms exactly, the premiums u satisfy S u = b. Here b is each
category's sum of residuals under the baseline fit, and S u = (n + penalty) u + pull - projection. ``pull`` is the
off-diagonal term: the count-weighted sum of the premiums of categories that share an address with the category.
``projection`` is the component explained by the three unpenalized terms.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from flatworth.errors import EmptyInput, ModelFitError
from flatworth.frames import create_small_dataframe
from flatworth.functions.prices import weighted_sum
from flatworth.models.least_squares import fit_linear, sum_squared_errors
from flatworth.models.linear import FitSettings
from flatworth.models.moments import moments
from flatworth.operators.dictionary import (
    CATEGORY_KEY,
    unpivot_categories,
    build_category_lookups,
)
from flatworth.scaling.lookup import join_lookups
from flatworth.scaling.sizing import Measured, checkpoint_frame, pin, stored
from flatworth.schemas import NAME_COLUMNS

PARAMETER_FIELDS = {
    "feature": "string",
    "category": "string",
    "n_rows": "bigint",
    "coefficient": "double",
}

_NUMERIC_FEATURES = ("floor", "rooms")
# Per-category or per-address sums of the unpenalized terms: the constant 1 and the whitened floor and rooms.
_UNPENALIZED_TERMS = ("n", "floor", "rooms")
_MAX_ITERATIONS = 1000
_CHECKPOINT_INTERVAL = 6


def fit_premiums(
    valid_df: DataFrame, penalty: float = 10.0, tolerance: float = 5e-5
) -> DataFrame:
    """Minimize the squared errors plus ``penalty`` times the squared premiums; return one row per parameter.

    Iteration stops once the objective is guaranteed to be within a relative ``tolerance`` of the minimum.
    """
    stats = moments(valid_df, [*_NUMERIC_FEATURES, "price"])
    if stats.n == 0:
        raise EmptyInput("there are no rows to fit")
    stats.warn_if_collinear()
    # The terms are orthogonal with a mean square of 1, so the inverse Gram matrix is I / n.
    gram_inverse = np.eye(len(_UNPENALIZED_TERMS)) / stats.n
    baseline = fit_linear(stats, FitSettings())
    terms = dict(zip(_UNPENALIZED_TERMS, [lit(1), *stats.whitened(_NUMERIC_FEATURES)]))
    residuals_df = valid_df.withColumn(
        "target", col("price") - baseline.prediction(_NUMERIC_FEATURES)
    ).withColumns(terms)
    addresses_df = checkpoint_frame(
        residuals_df.groupBy(*NAME_COLUMNS).agg(*_sum_aggregates())
    )
    solution = _NormalEquations(addresses_df, gram_inverse, penalty).solve(
        sum_squared_errors(stats, baseline), tolerance
    )

    projection = gram_inverse @ solution.totals["premium_terms"]
    weight_correction = projection[1:] @ stats.whitening
    intercept = baseline.intercept - projection[0] + weight_correction @ stats.mean[:-1]
    coef_floor, coef_rooms = baseline.weights - weight_correction
    unpenalized = {"intercept": intercept, "floor": coef_floor, "rooms": coef_rooms}
    rows = [(name, "", stats.n, value) for name, value in unpenalized.items()]
    return create_small_dataframe(valid_df.sparkSession, PARAMETER_FIELDS, rows).union(
        solution.frame.select(*CATEGORY_KEY, "n", "premium")
    )


@dataclass(frozen=True, eq=False)
class _NormalEquations:
    """The linear system S u = b. ``inverse`` is the inverse Gram matrix of the unpenalized terms."""

    addresses: DataFrame
    inverse: np.ndarray
    penalty: float

    def solve(self, baseline_sse: float, tolerance: float) -> Measured:
        """Solve by preconditioned conjugate gradients. The Chronopoulos-Gear variant needs one pass per iteration."""
        initial_cols = {
            "residual": col("target"),
            **dict.fromkeys(["premium", "direction", "effect"], lit(0.0)),
        }
        state = pin(
            unpivot_categories(self.addresses)
            .groupBy(*CATEGORY_KEY)
            .agg(*_sum_aggregates())
            .withColumns(initial_cols)
        )
        inner_products = _inner_products()
        rho = np.inf
        step_size = 1.0
        for iteration in range(1, _MAX_ITERATIONS + 1):
            state = pin(self._with_pull(state), **inner_products)
            sums = state.totals
            # The penalty makes the objective strongly convex, so the residual norm bounds the optimality gap.
            if sums["residual_squares"] / self.penalty <= tolerance * max(
                baseline_sse - sums["gain"], 1
            ):
                return state

            # Each feature's premiums sum to 0 at the optimum. Enforcing this removes the two slowest-converging modes.
            shifts = {
                name: sums[f"{name}_guesses"] / sums[f"n_{name}"]
                for name in NAME_COLUMNS
            }
            projection = self.inverse @ sums["guess_terms"]
            quadratic_form = (
                sums["progress"]
                + sums["pull_energy"]
                - projection @ sums["guess_terms"]
            )
            quadratic_form -= self.penalty * sum(
                shifts[name] * sums[f"{name}_guesses"] for name in NAME_COLUMNS
            )
            beta = sums["progress"] / rho
            rho = sums["progress"]
            step_size = float(rho / (quadratic_form - beta * rho / step_size))
            updated_df = self._step(state.frame, shifts, projection, beta, step_size)
            state = state.view(
                updated_df
                if iteration % _CHECKPOINT_INTERVAL
                else stored(updated_df, "premiums")
            )
        raise ModelFitError(f"the premiums did not settle in {_MAX_ITERATIONS} steps")

    def _with_pull(self, state: Measured) -> DataFrame:
        """Add the diagonally preconditioned residual (``guess``) and its off-diagonal product (``pull``)."""
        state_df = state.frame.withColumn(
            "guess", col("residual") / (col("n") + self.penalty)
        )
        lookups = build_category_lookups(
            state.view(state_df.select(*CATEGORY_KEY, "guess")), "guess", "guess"
        )
        pairs_df = unpivot_categories(
            join_lookups(self.addresses.select(*NAME_COLUMNS, "n"), lookups)
        )
        paired_value = _select_by_feature(
            city=col("street_guess"), street=col("city_guess")
        )
        return state_df.join(
            pairs_df.groupBy(*CATEGORY_KEY).agg(
                F.sum(col("n") * paired_value).alias("pull")
            ),
            CATEGORY_KEY,
        )

    def _step(
        self,
        state_df: DataFrame,
        shifts: dict,
        projection: np.ndarray,
        beta: float,
        step_size: float,
    ) -> DataFrame:
        """Update the search ``direction`` and ``effect`` (S times the direction), then the premiums and residuals."""
        shifted_df = state_df.withColumn("shift", _select_by_feature(**shifts))
        effect_weights = [1.0, -self.penalty, beta, *(-projection).tolist()]
        direction_updates = {
            "direction": weighted_sum(
                col("guess"), [-1.0, beta], ["shift", "direction"]
            ),
            "effect": weighted_sum(
                col("residual"),
                effect_weights,
                ["pull", "shift", "effect", *_UNPENALIZED_TERMS],
            ),
        }
        solution_updates = {
            "premium": col("premium") + col("direction") * step_size,
            "residual": col("residual") - col("effect") * step_size,
        }
        return (
            shifted_df.withColumns(direction_updates)
            .withColumns(solution_updates)
            .drop("guess", "pull", "shift")
        )


def _sum_aggregates() -> list[Column]:
    return [F.sum(column).alias(column) for column in (*_UNPENALIZED_TERMS, "target")]


def _select_by_feature(city: Column | float, street: Column | float) -> Column:
    return when(col("feature") == "city", city).otherwise(street)


def _inner_products() -> dict[str, Column]:
    """Return the aggregate expressions over all categories needed for one iteration."""
    premium = col("premium")
    residual = col("residual")
    preconditioned = col("guess")
    is_feature = {name: col("feature") == name for name in NAME_COLUMNS}
    return {
        "residual_squares": F.sum(residual * residual),
        "gain": F.sum(premium * (col("target") + residual)),
        "progress": F.sum(preconditioned * residual),
        "pull_energy": F.sum(preconditioned * col("pull")),
        "guess_terms": array(
            *(F.sum(preconditioned * col(term)) for term in _UNPENALIZED_TERMS)
        ),
        "premium_terms": array(
            *(F.sum(premium * col(term)) for term in _UNPENALIZED_TERMS)
        ),
        **{
            f"{name}_guesses": F.sum(when(is_feature[name], preconditioned))
            for name in NAME_COLUMNS
        },
        **{f"n_{name}": count_if(is_feature[name]) for name in NAME_COLUMNS},
    }
