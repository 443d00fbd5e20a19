"""Evaluate predictions against asking prices. All metrics are computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    grouping_id,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from flatworth.frames import alias_columns
from flatworth.models.linear import ModelFamily
from flatworth.scaling.sizing import pin

# Segment names for a cube over city and rooms, indexed by Spark's grouping id.
_SEGMENTS = ["city_rooms", "city", "rooms", "all"]


def regression_metrics(prediction_col: str = "prediction") -> dict[str, Column]:
    """Build the aggregates ``n_rows``, ``bias``, ``rmse``, ``mae`` and ``r2``. R2 is null if all prices are equal."""
    residual = col("price") - col(prediction_col)
    mse = avg(residual * residual)
    return {
        "n_rows": count("*"),
        "bias": avg(residual),
        "rmse": sqrt(mse),
        "mae": avg(F.abs(residual)),
        "r2": when(
            F.min("price") < F.max("price"), 1 - try_divide(mse, var_pop("price"))
        ),
    }


def evaluate(
    scored_df: DataFrame, group_cols: Sequence[str] = (), **extra_metrics: Column
) -> DataFrame:
    """Compute :func:`regression_metrics` and any ``extra_metrics``, overall or per group."""
    return scored_df.groupBy(*group_cols).agg(
        *alias_columns({**regression_metrics(), **extra_metrics})
    )


def evaluate_segments(scored_df: DataFrame) -> DataFrame:
    """Compute metrics by city and rooms, by city, by rooms and overall; ``segment`` names the grouping level."""
    metrics = regression_metrics()
    segment = get(lit(_SEGMENTS), grouping_id().cast("int")).alias("segment")
    return (
        scored_df.cube("city", "rooms")
        .agg(segment, *alias_columns(metrics))
        .select("segment", "city", "rooms", *metrics)
    )


def compare_models(models: ModelFamily, listings: DataFrame) -> DataFrame:
    """Evaluate every model on the same listings. ``is_best`` marks the lowest RMSE, with ties broken by highest id."""
    best_model_id = max_by("model_id", struct(-col("rmse"), "model_id"))
    report = pin(evaluate(models.score(listings), ["model_id"]), best=best_model_id)
    return report.frame.withColumn(
        "is_best", col("model_id").eqNullSafe(report.totals["best"])
    )
