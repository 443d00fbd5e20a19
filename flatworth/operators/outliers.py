"""Price outlier detection using per-city interquartile range (IQR) fences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flatworth.functions.conditions import filled
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.quantiles import compute_exact_quantiles
from flatworth.scaling.sizing import Measured, pin

IQR_MULTIPLIER = 1.5


def compute_city_fences(listings: DataFrame) -> Measured:
    """Compute each city's ``low_fence`` (Q1 - 1.5 * IQR) and ``high_fence`` (Q3 + 1.5 * IQR) from exact quartiles."""
    priced = listings.where(filled(["city", "price"]))
    quartiles = compute_exact_quantiles(
        priced, ["city"], "price", {"q1": 0.25, "q3": 0.75}, large_groups=True
    )
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    return pin(
        quartiles.select(
            "city", (q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence")
        )
    )


def flag_outliers(listings: DataFrame, fences: Measured) -> DataFrame:
    """Add the city's fences and a ``verdict``: low, high, ok, or unknown if the price or fences are missing."""
    outlier_status = (
        when(~filled(["price", "low_fence"]), "unknown")
        .when(col("price") < col("low_fence"), "low")
        .when(col("price") > col("high_fence"), "high")
        .otherwise("ok")
    )
    return join_lookup(listings, fences, ["city"]).withColumn("verdict", outlier_status)
