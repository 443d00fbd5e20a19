"""Overflow-safe price arithmetic that does not rely on database rounding."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when

from flatworth.functions.conditions import quoted_col

_LONG_LIMIT = 2.0**63


def round_price(price_col: str) -> Column:
    """Round half to even and cast to bigint, returning null on 64-bit overflow."""
    rounded = rint(price_col)
    return when(
        (rounded >= -_LONG_LIMIT) & (rounded < _LONG_LIMIT), rounded.cast("bigint")
    )


def decimal_sum(price_col: str) -> Column:
    """Sum the column as a decimal, since a bigint sum can overflow on a large table."""
    return F.sum(col(price_col).cast("decimal(38,0)"))


def weighted_sum(
    intercept: Column | float, weights: Iterable[Column | float], columns: Iterable[str]
) -> Column:
    """Return ``intercept`` plus the weighted sum of the columns, accumulated from left to right."""
    return sum(
        (
            quoted_col(name) * weight
            for weight, name in zip(weights, columns, strict=True)
        ),
        lit(intercept),
    )
