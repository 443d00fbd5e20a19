"""Imputation of missing floor and rooms values in requests, using medians by location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from flatworth.frames import alias_columns
from flatworth.functions.conditions import filled
from flatworth.scaling.lookup import Lookup, join_lookups
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import measure, pin
from flatworth.schemas import NAME_COLUMNS

IMPUTED_COLUMNS = ("floor", "rooms")

# Grouping keys for each fallback level, from most to least specific.
_IMPUTATION_GROUP_KEYS = {"address": ["city", "street"], "city": ["city"], "all": []}


def typical_numbers(valid_listings: DataFrame, min_listings: int = 30) -> DataFrame:
    """Compute the lower medians of floor and rooms per address and city with enough listings, and globally (``all``)."""

    def build_group_key(basis: str, keys: list[str]) -> Column:
        key_columns = (
            col(name) if name in keys else lit(None).alias(name)
            for name in NAME_COLUMNS
        )
        return struct(lit(basis).alias("basis"), *key_columns)

    group_keys = ["basis", *NAME_COLUMNS]
    grouping_sets = array(
        *(build_group_key(*level) for level in _IMPUTATION_GROUP_KEYS.items())
    )
    by_address = valid_listings.unpivot(
        list(NAME_COLUMNS), list(IMPUTED_COLUMNS), "number", "value"
    ).groupBy(*NAME_COLUMNS, "number", "value")
    exploded = by_address.count().select(
        inline(grouping_sets), "number", "value", "count"
    )
    counts = pin(
        exploded.groupBy(*group_keys, "number", "value").agg(F.sum("count").alias("n"))
    )
    running_counts = {
        "n_below": RunningAggregate("sum", "n", "before"),
        "n_all": RunningAggregate("sum", "n", "all"),
    }
    lower_halves = with_running(
        counts, [*group_keys, "number"], ["value"], **running_counts
    ).where(
        (2 * col("n_below") < col("n_all"))
        & ((col("n_all") >= min_listings) | (col("basis") == "all"))
    )
    medians = {
        column: F.max(when(col("number") == column, col("value")))
        for column in IMPUTED_COLUMNS
    }
    return lower_halves.groupBy(*group_keys).agg(*alias_columns(medians))


def impute_numeric_features(requests: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill nulls from stored :func:`typical_numbers` and add the most specific ``basis`` (null if nothing was missing)."""
    medians_struct = struct("basis", *IMPUTED_COLUMNS)
    basis = col("basis")
    sized_medians = measure(
        medians,
        **{
            column: F.max(when(basis == "all", col(column)))
            for column in IMPUTED_COLUMNS
        },
    )
    lookups = [
        Lookup(
            sized_medians.subset(
                medians.where(basis == level).select(
                    *keys, medians_struct.alias(f"_by_{level}")
                )
            ),
            keys,
        )
        for level, keys in _IMPUTATION_GROUP_KEYS.items()
        if keys
    ]
    global_medians = {
        column: lit(sized_medians.totals[column]).cast("int")
        for column in IMPUTED_COLUMNS
    }
    best_match = coalesce(
        "_by_address",
        "_by_city",
        struct(lit("all").alias("basis"), *alias_columns(global_medians)),
    )
    imputed = {
        column: coalesce(column, best_match[column]) for column in IMPUTED_COLUMNS
    }
    imputed["basis"] = when(~filled(IMPUTED_COLUMNS), best_match["basis"])
    return (
        join_lookups(requests, lookups)
        .withColumns(imputed)
        .select(*requests.columns, "basis")
    )
