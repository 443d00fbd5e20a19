"""Iterative sigma clipping to remove price outliers per city.

A single aggregation handles cities that clearly have no outliers, including nearly all misspelled ones. Of the rest,
cities whose distinct prices fit in one task are clipped in memory, and larger ones use distributed passes until
they converge. Both paths use integer arithmetic, so a price exactly on a bound is always retained.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
)

from flatworth.frames import alias_columns, union_all
from flatworth.functions.conditions import filled
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, checkpoint_frame, pin, stored
from flatworth.session import get_max_task_rows

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_DEVIATIONS = 3

_CLIPPED = "n_rows bigint, n_kept bigint, n_rounds int, mean_price double, min_price bigint, max_price bigint"
_HALF_BITS = 32


def clip_until_stable(listings: DataFrame) -> DataFrame:
    """Per city, iteratively drop prices more than three standard deviations from the mean, and summarize the rest."""
    price_counts = pin(
        listings.where(filled(["city", "price"]))
        .groupBy("city", "price")
        .agg(count("*").alias("n"))
    )
    initial_stats_df = _summarize_by_city(
        price_counts.frame, n_rows=F.sum("n"), n_rounds=lit(0)
    )
    city_stats = pin(initial_stats_df.withColumn("stable", _is_clearly_stable()))
    candidate_cities = city_stats.subset(
        city_stats.frame.where(~col("stable")).select("city", "n_prices")
    )
    candidates_df = join_lookup(price_counts.frame, candidate_cities, ["city"])
    fits_task = col("n_prices") <= get_max_task_rows(listings.sparkSession)
    reports = [
        _build_report(city_stats.frame.where("stable")),
        _clip_in_tasks(candidates_df.where(fits_task)),
    ]
    if not price_counts.fits_task:
        reports.append(
            _clip_iteratively(
                checkpoint_frame(candidates_df.where(~fits_task).drop("n_prices"))
            )
        )
    return union_all(reports)


def _summarize_by_city(prices: DataFrame, **extra_aggs: Column) -> DataFrame:
    price_aggs = {
        "n_prices": count("*"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
    }
    return prices.groupBy("city").agg(
        *alias_columns({"sums": _power_sums(), **price_aggs, **extra_aggs})
    )


def _is_clearly_stable() -> Column:
    """Check whether a city's summary statistics rule out outliers, with a margin for floating-point error.

    None of n values can be more than sqrt(n - 1) standard deviations from the mean, so rare cities are always stable.
    """
    n, total, upper_sq, cross_term, lower_sq = (
        col("sums")[i].cast("double") for i in range(5)
    )
    mean = total / n
    mean_square = (
        upper_sq * 4.0**_HALF_BITS + 2 * cross_term * 2.0**_HALF_BITS + lower_sq
    ) / n
    max_deviation = greatest(col("max_price") - mean, mean - col("min_price"))
    margin = 1e-12 * (upper_sq * 4.0**_HALF_BITS + lower_sq) / n
    within_bounds = max_deviation**2 + margin < CLIP_DEVIATIONS**2 * (
        mean_square - mean**2
    )
    return (col("n_prices") == 1) | (n <= CLIP_DEVIATIONS**2 + 1) | within_bounds


def _build_report(stats_df: DataFrame) -> DataFrame:
    n_kept = col("sums")[0].cast("bigint")
    total = col("sums")[1].cast("double")
    report_df = stats_df.withColumns({"n_kept": n_kept, "mean_price": total / n_kept})
    return report_df.select(
        "city", "n_rows", "n_kept", "n_rounds", "mean_price", "min_price", "max_price"
    )


def _compute_price_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the lowest and highest integer prices within ``CLIP_DEVIATIONS`` standard deviations of the mean."""
    scaled_half_width = math.isqrt(CLIP_DEVIATIONS**2 * (n * sum_squares - total**2))
    return max(-((scaled_half_width - total) // n), -(2**63)), min(
        (total + scaled_half_width) // n, 2**63 - 1
    )


def _clip_city(prices: np.ndarray, counts: np.ndarray) -> dict:
    """Sigma-clip ascending distinct prices. The retained slice is contiguous, so prefix sums give its moments."""
    values = prices.astype(object)
    weights = counts.astype(object)
    prefix_sums = [
        np.concatenate([[0], np.cumsum(weights * values**power)]) for power in range(3)
    ]
    start, end, n_rounds = 0, len(prices), 0
    while True:
        n, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        low, high = _compute_price_bounds(n, total, sum_squares)
        retained_range = max(start, np.searchsorted(prices, low)), min(
            end, np.searchsorted(prices, high, side="right")
        )
        if retained_range == (start, end):
            break
        (start, end), n_rounds = retained_range, n_rounds + 1
    return {
        "n_rows": prefix_sums[0][-1],
        "n_kept": n,
        "n_rounds": np.int32(n_rounds),
        "mean_price": total / n,
        "min_price": prices[start],
        "max_price": prices[end - 1],
    }


def _clip_in_tasks(prices: DataFrame) -> DataFrame:
    @arrow_udf(_CLIPPED)
    def clip_prices(values: pa.Array, counts: pa.Array) -> pa.Array:
        city_arrays = zip(
            values.to_numpy(zero_copy_only=False), counts.to_numpy(zero_copy_only=False)
        )
        return pa.array([_clip_city(*arrays) for arrays in city_arrays])

    grouped_df = prices.groupBy("city").agg(
        sort_array(collect_list(struct("price", "n"))).alias("prices")
    )
    return grouped_df.select(
        "city", clip_prices("prices.price", "prices.n").alias("clipped")
    ).select("city", "clipped.*")


def _clip_iteratively(prices: DataFrame) -> DataFrame:
    @arrow_udf("low bigint, high bigint")
    def compute_bounds(sums: pa.Array) -> pa.Array:
        bounds = []
        for city_sums in sums.to_pylist():
            n, total, upper_sq, cross_term, lower_sq = map(int, city_sums)
            low, high = _compute_price_bounds(
                n,
                total,
                (upper_sq << 2 * _HALF_BITS)
                + (2 * cross_term << _HALF_BITS)
                + lower_sq,
            )
            bounds.append({"low": low, "high": high})
        return pa.array(bounds)

    has_outliers = (col("min_price") < col("limits.low")) | (
        col("max_price") > col("limits.high")
    )
    within_bounds = col("price").between(
        greatest("min_price", "limits.low"), least("max_price", "limits.high")
    )

    def summarize(retained_df: DataFrame, **extra_aggs: Column) -> Measured:
        stats_df = (
            _summarize_by_city(retained_df, **extra_aggs)
            .withColumn("limits", compute_bounds("sums"))
            .withColumn("removes", has_outliers)
        )
        return pin(stats_df, n_open=count_if("removes"))

    city_stats = summarize(prices, n_rows=F.sum("n"), n_rounds=lit(0))
    converged_dfs = []
    while city_stats.totals["n_open"]:
        retained_df = join_lookup(prices, city_stats, ["city"]).where(
            col("removes") & within_bounds
        )
        if city_stats.totals["n_open"] < city_stats.n_rows:
            converged_dfs.append(city_stats.frame.where(~col("removes")))
            prices = stored(retained_df.select(*prices.columns), "unsettled-prices")
        city_stats = summarize(
            retained_df, n_rows=F.max("n_rows"), n_rounds=F.max("n_rounds") + 1
        )
    return _build_report(union_all([*converged_dfs, city_stats.frame]))


def _power_sums() -> Column:
    """Aggregate the count, sum and sum of squares, the last in three terms as a squared bigint can overflow a decimal."""
    n = col("n").cast("decimal(38,0)")
    price = col("price")
    upper = shiftright(price, _HALF_BITS)
    lower = price.bitwiseAND(2**_HALF_BITS - 1)
    return array(
        *map(
            F.sum,
            [n, n * price, n * upper * upper, n * upper * lower, n * lower * lower],
        )
    )
