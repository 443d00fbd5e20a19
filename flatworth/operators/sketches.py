"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    when,
    xxhash64,
)

from flatworth.frames import alias_columns
from flatworth.functions.conditions import filled
from flatworth.operators.training_data import WINDOW_DAYS
from flatworth.scaling.sizing import pin
from flatworth.schemas import NAME_COLUMNS


def estimate_price_quantiles(
    listings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate price percentiles per city and overall, with a rank error of at most ``relative_error``."""
    approx_prices = approx_percentile(
        "price",
        [percentile / 100 for percentile in percentiles],
        round(1 / relative_error),
    )
    segment = when(isnull("city"), "all").otherwise("city")
    return (
        listings.where(filled(["city", "price"]))
        .rollup("city")
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), approx_prices).alias("prices"),
        )
        .select("*", explode("prices").alias("percent", "approx_price"))
        .select(segment.alias("segment"), "city", "percent", "n_rows", "approx_price")
    )


def estimate_distinct_names_by_window(
    listings: DataFrame, window_days: int = WINDOW_DAYS, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct city, street and address counts for the sliding window ending on each load date.

    Builds one HyperLogLog sketch per day, with a standard error of 0.8% at 14 bits.
    Windows merge the daily sketches, so each listing is read only once.
    """
    feature_columns = {"city": ["city"], "street": ["street"], "address": NAME_COLUMNS}
    sketch_aggs = {
        feature: hll_sketch_agg(xxhash64(*columns), precision_bits)
        for feature, columns in feature_columns.items()
    }
    daily_sketches = (
        listings.where(filled(NAME_COLUMNS))
        .groupBy("created_at")
        .agg(count("*").alias("n_rows"), *alias_columns(sketch_aggs))
    )
    windows = (
        daily_sketches.withColumn(
            "window_end",
            explode(sequence("created_at", date_add("created_at", window_days - 1))),
        )
        .groupBy("window_end")
        .agg(
            F.max("created_at").alias("last_load"),
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(feature)).alias(feature)
                for feature in feature_columns
            ),
        )
    )
    load_date_windows = windows.where(col("window_end") == col("last_load"))
    estimates = load_date_windows.unpivot(
        ["window_end", "n_rows"], list(feature_columns), "feature", "approx_distinct"
    )
    return estimates.select("window_end", "feature", "n_rows", "approx_distinct")


def summarize_frequent_items(
    counts: DataFrame, key_columns: Sequence[str], capacity: int
) -> DataFrame:
    """Sum the counts in ``n`` by key and reduce them to a Misra-Gries summary of at most ``capacity`` keys.

    ``counts`` may include earlier summaries. After any number of merges, a key's count is never
    overestimated, and is underestimated by at most 1 / (capacity + 1) of the total count.
    """
    ranked = (
        counts.groupBy(*key_columns)
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), *key_columns)
    )
    top_items = pin(ranked.limit(capacity + 1), lowest=F.min("n"))
    decrement = top_items.totals["lowest"] if top_items.n_rows > capacity else 0
    return top_items.frame.withColumn("n", col("n") - decrement).where(col("n") > 0)
