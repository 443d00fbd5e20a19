"""Streaming jobs on the listings topic for model error monitoring and incremental training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flatworth.functions.conditions import filled
from flatworth.functions.times import to_calendar_date
from flatworth.models.least_squares import (
    fit_linear,
    least_squares,
    root_mean_squared_error,
)
from flatworth.models.linear import LinearModel, FitSettings
from flatworth.models.moments import Moments, moments
from flatworth.models.store import load_model_metadata, save_coefficients, save_model
from flatworth.operators.codec import decode
from flatworth.operators.dictionary import INDEX_COLUMNS, Dictionary
from flatworth.schemas import PRICED_FLAT_SCHEMA
from flatworth.sources.merge_table import MergeTable
from flatworth.sources.topics import Topic
from flatworth.streaming.runner import Batch, StreamOptions, start_job, subscribe

_ERROR_SUMS = {
    "n_rows": "bigint",
    "n_unlisted": "bigint",
    "error": "double",
    "absolute": "double",
    "squared": "double",
}
_PRICE_STATS = {
    "mean_price": "double",
    "scatter": "double",
    "min_price": "bigint",
    "max_price": "bigint",
}


class DailyModelError:
    """A model's error metrics on new listings, aggregated by send date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark,
            path,
            {"sent_date": "date", **_ERROR_SUMS, **_PRICE_STATS},
            _merge_daily_stats,
        )

    def follow(
        self, source: Topic, model: LinearModel, options: StreamOptions
    ) -> StreamingQuery:
        """Score each batch's complete listings and merge their daily aggregates into the table."""
        error = col("price") - model.coefficients.prediction()
        agg_exprs = [
            count("*").alias("n_rows"),
            count_if("unlisted").alias("n_unlisted"),
            F.sum(error).alias("error"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
            avg("price").alias("mean_price"),
            (var_pop("price") * count("*")).alias("scatter"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        ]

        def update_metrics(batch: Batch) -> dict[str, int]:
            indexed_df = model.dictionary.look_up(batch.rows).withColumn(
                "unlisted", ~filled(INDEX_COLUMNS)
            )
            daily_stats_df = (
                model.dictionary.fill_unknown(indexed_df)
                .groupBy("sent_date")
                .agg(*agg_exprs)
            )
            return {"days": self._table.merge(daily_stats_df, batch.delivery)}

        return start_job(
            "daily model error",
            _read_complete_listings(source, options),
            options,
            update_metrics,
        )

    def read(self) -> DataFrame:
        """Return daily bias, RMSE, MAE, R2 and the number of listings with a city or street unknown to the model."""
        n_rows = col("n_rows")
        return self._table.read().select(
            "sent_date",
            "n_rows",
            "n_unlisted",
            (col("error") / n_rows).alias("bias"),
            sqrt(col("squared") / n_rows).alias("rmse"),
            (col("absolute") / n_rows).alias("mae"),
            when(
                col("min_price") < col("max_price"),
                1 - try_divide("squared", "scatter"),
            ).alias("r2"),
        )


def fit_incrementally(
    source: Topic, dictionary: Dictionary, model_path: str, options: StreamOptions
) -> StreamingQuery:
    """After each batch, save a least-squares model fitted on all complete listings streamed so far.

    The model's ``notes`` hold the cumulative moments and the last batch's delivery id, so one atomic save both
    updates the model and marks the batch as processed. They also include ``n_rows``, ``rmse`` and ``is_unique``.
    """

    def update_model(batch: Batch) -> dict[str, int]:
        metadata = load_model_metadata(source.spark, model_path) or {}
        if metadata.get("delivery") == batch.delivery:
            return {"learned": 0}
        batch_moments = moments(dictionary.encode(batch.rows))
        if batch_moments.n:
            total_moments = (
                Moments.from_json(metadata["moments"]) + batch_moments
                if "moments" in metadata
                else batch_moments
            )
            coefficients = fit_linear(total_moments, FitSettings())
            updated_metadata = {
                "delivery": batch.delivery,
                "moments": total_moments.to_json(),
                "n_rows": total_moments.n,
                "rmse": root_mean_squared_error(total_moments, coefficients),
                "is_unique": least_squares(total_moments) is not None,
            }
            save_fn = save_coefficients if "moments" in metadata else save_model
            save_fn(LinearModel(coefficients, dictionary, updated_metadata), model_path)
        return {"learned": batch_moments.n}

    return start_job(
        "incremental fit",
        _read_complete_listings(source, options),
        options,
        update_model,
    )


def _read_complete_listings(source: Topic, options: StreamOptions) -> DataFrame:
    listings_df = decode(subscribe(source, options), PRICED_FLAT_SCHEMA).where(
        filled(PRICED_FLAT_SCHEMA)
    )
    return listings_df.select(
        to_calendar_date("sent_at").alias("sent_date"), *PRICED_FLAT_SCHEMA
    )


def _merge_daily_stats(parts: DataFrame) -> DataFrame:
    """Merge per-batch aggregates by day. ``scatter`` is the within-batch plus between-batch sum of squares."""
    day_window = Window.partitionBy("sent_date")
    n_rows = col("n_rows")
    mean = col("mean_price")
    return (
        parts.withColumn(
            "day_mean",
            F.sum(n_rows * mean).over(day_window) / F.sum(n_rows).over(day_window),
        )
        .groupBy("sent_date")
        .agg(
            *(F.sum(name).alias(name) for name in _ERROR_SUMS),
            F.max("day_mean").alias("mean_price"),
            F.sum(col("scatter") + n_rows * (mean - col("day_mean")) ** 2).alias(
                "scatter"
            ),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )
