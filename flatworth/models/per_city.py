"""Per-city price models, fitted in a single aggregation."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    shiftright,
    sqrt,
    when,
)

from flatworth.frames import alias_columns
from flatworth.models.exact import symmetric_elimination, solve
from flatworth.scaling.sizing import pin
from flatworth.session import add_library_to_worker_path

# A difference of doubles below this fraction of its operands is unreliable due to catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-6
_FIT_COLUMNS = ["intercept", "coef_floor", "coef_rooms", "rmse"]
_HALF_BITS = 32

# Covariances are named by the initials of their two columns.
_COVARIANCES = {
    "ff": ("floor", "floor"),
    "fr": ("floor", "rooms"),
    "fp": ("floor", "price"),
    "rr": ("rooms", "rooms"),
    "rp": ("rooms", "price"),
    "pp": ("price", "price"),
}


def fit_city_models(valid_df: DataFrame, min_rows: int = 30) -> DataFrame:
    """Regress price on floor and rooms for each city with at least ``min_rows`` rows; return coefficients and RMSE.

    The normal equations are solved in closed form from covariances, so memory use is independent of
    city size. The fit is null if floor or rooms is constant, or if the two are collinear.
    Only cities whose fit is sensitive to rounding, e.g. due to an extreme outlier, are rescanned and fitted exactly.
    """
    covariances_df = valid_df.groupBy("city").agg(
        count("*").alias("n_rows"),
        ((F.min("floor") < F.max("floor")) & (F.min("rooms") < F.max("rooms"))).alias(
            "both_vary"
        ),
        *(avg(column).alias(column) for column in ("floor", "rooms", "price")),
        *alias_columns({name: covar_pop(*pair) for name, pair in _COVARIANCES.items()}),
    )
    city_fits = pin(
        _fit_in_doubles(covariances_df.where(col("n_rows") >= min_rows)),
        n_doubtful=count_if("doubtful"),
    )
    stable_fits_df = city_fits.frame.where(~col("doubtful")).drop("doubtful")
    if not city_fits.totals["n_doubtful"]:
        return stable_fits_df
    unstable_cities = city_fits.subset(
        city_fits.frame.where("doubtful").select(col("city").alias("doubtful"))
    )
    listings_df = valid_df.select("city", "floor", "rooms", "price")
    refit_df = listings_df.join(
        unstable_cities.for_join(), col("city").eqNullSafe(col("doubtful")), "semi"
    )
    return stable_fits_df.unionByName(_fit_exactly(refit_df))


def _fit_in_doubles(covariances_df: DataFrame) -> DataFrame:
    ff, fr, fp, rr, rp, pp = map(col, _COVARIANCES)
    determinant = ff * rr - fr * fr
    divisor = when(
        col("both_vary") & (determinant > ff * rr * _CONDITIONING_THRESHOLD),
        determinant,
    )
    coef_floor = (rr * fp - fr * rp) / divisor
    coef_rooms = (ff * rp - fr * fp) / divisor
    intercept = col("price") - coef_floor * col("floor") - coef_rooms * col("rooms")
    mse = pp - coef_floor * fp - coef_rooms * rp
    is_unstable = col("both_vary") & coalesce(
        mse <= pp * _CONDITIONING_THRESHOLD, lit(True)
    )
    fit_cols = alias_columns(
        dict(zip(_FIT_COLUMNS, [intercept, coef_floor, coef_rooms, sqrt(mse)]))
    )
    return covariances_df.select(
        "city", "n_rows", *fit_cols, is_unstable.alias("doubtful")
    )


def _fit_exactly(listings_df: DataFrame) -> DataFrame:
    """Fit each city with exact arithmetic, splitting prices into high and low bits to avoid decimal overflow."""
    add_library_to_worker_path(listings_df.sparkSession)
    price_parts = shiftright("price", _HALF_BITS), col("price").bitwiseAND(
        (1 << _HALF_BITS) - 1
    )
    terms = [
        term.cast("decimal(14,0)")
        for term in (lit(1), col("floor"), col("rooms"), *price_parts)
    ]
    sums = array(*(F.sum(a * b) for a, b in combinations_with_replacement(terms, 2)))
    city_sums_df = listings_df.groupBy("city").agg(
        count("*").alias("n_rows"), sums.alias("sums")
    )
    return city_sums_df.mapInArrow(
        _solve_cities,
        f"city string, n_rows bigint, {' double, '.join(_FIT_COLUMNS)} double",
    )


def _solve_cities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = pa.array(
            map(_solve_city, batch["sums"].to_pylist()),
            pa.struct(dict.fromkeys(_FIT_COLUMNS, pa.float64())),
        )
        yield pa.record_batch(
            [batch["city"], batch["n_rows"], *fits.flatten()],
            ["city", "n_rows", *_FIT_COLUMNS],
        )


def _solve_city(sums: list) -> tuple[float, ...] | None:
    upper = np.zeros((5, 5), dtype=object)
    upper[np.triu_indices(5)] = [Fraction(total) for total in sums]
    recombination = np.eye(4, 5, dtype=object)
    recombination[3, 3:] = 1 << _HALF_BITS, 1
    gram = recombination @ (upper + np.triu(upper, 1).T) @ recombination.T
    xtx, xty = gram[:3, :3], gram[:3, 3]
    if not all(symmetric_elimination(xtx)[1]):
        return None
    weights = solve(xtx, xty)
    return *map(float, weights), math.sqrt((gram[3, 3] - weights @ xty) / gram[0, 0])
