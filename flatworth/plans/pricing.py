"""Batch scoring and evaluation of the saved models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from flatworth.models.evaluation import compare_models, evaluate_segments
from flatworth.models.linear import ModelFamily
from flatworth.models.pricing import (
    compute_legacy_prices,
    get_most_underpriced,
    add_price_ranges,
    reprice,
)
from flatworth.models.spark_ml import ExportedModel
from flatworth.models.store import load_model, save_model
from flatworth.operators.imputation import (
    IMPUTED_COLUMNS,
    impute_numeric_features,
    typical_numbers,
)
from flatworth.operators.marts import add_comparable_prices
from flatworth.operators.quality import compute_feature_drift
from flatworth.plans.inputs import (
    RUN_DATE,
    materialize_as_table,
    load_decoded_requests,
    load_priceable_requests,
    load_recent_listings,
    saved_models,
)
from flatworth.scaling.sizing import pin
from flatworth.schemas import FLAT_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_table

log = logging.getLogger(__name__)


def score_listings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored listings with the current model and materialize the result."""
    return materialize_as_table(
        reprice(
            read_table(spark, data_dir, "flats"),
            saved_models(spark, data_dir).current(),
        ),
        "repriced",
    )


def most_underpriced_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten recent listings per city that are priced furthest below their predicted price."""
    return get_most_underpriced(
        load_recent_listings(spark, data_dir, run_date),
        saved_models(spark, data_dir).current(),
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Evaluate every saved model version on recent listings and flag the best one."""
    models = saved_models(spark, data_dir).family()
    return compare_models(models, load_recent_listings(spark, data_dir, run_date)).drop(
        "bias"
    )


def evaluate_by_segment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the current model's error metrics by city, by room count, by both and overall."""
    return evaluate_segments(
        saved_models(spark, data_dir)
        .current()
        .score(load_recent_listings(spark, data_dir, run_date))
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model version to a directory, reload it, and score all priceable requests with each version."""
    work_dir = new_workspace_path(spark, "models")
    loaded_models = {}
    for model_id, model in saved_models(spark, data_dir).versions().items():
        save_model(model, f"{work_dir}/{model_id}")
        loaded_models[model_id] = load_model(spark, f"{work_dir}/{model_id}")
    predictions = ModelFamily.of(loaded_models).score(
        load_priceable_requests(spark, data_dir)
    )
    return predictions.select("model_id", "msg_offset", "prediction")


def spark_ml_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model and its labels for Spark ML, then score priceable requests using only the export."""
    path = new_workspace_path(spark, "spark-ml-model")
    ExportedModel.of(spark, saved_models(spark, data_dir).current()).save(path)
    predictions = ExportedModel.load(spark, path).transform(
        load_priceable_requests(spark, data_dir)
    )
    return predictions.select("msg_offset", "prediction")


def price_range_for_requests(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each priceable request and add a prediction interval based on the model's recent residuals."""
    model = saved_models(spark, data_dir).current()
    price_ranges = add_price_ranges(
        load_priceable_requests(spark, data_dir),
        load_recent_listings(spark, data_dir, run_date),
        model,
    )
    return price_ranges.select(
        "msg_offset", "prediction", "price_low", "price_high", "n_errors"
    )


def impute_missing_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Materialize median floor and room counts by location, impute missing values, and score all readable requests."""
    medians = materialize_as_table(
        typical_numbers(load_recent_listings(spark, data_dir, run_date)),
        "typical-numbers",
    )
    readable_requests = (
        load_decoded_requests(spark, data_dir)
        .where("readable")
        .select("msg_offset", *FLAT_SCHEMA)
    )
    requests = pin(
        readable_requests,
        **{column: count_if(isnull(column)) for column in IMPUTED_COLUMNS},
    )
    imputed_counts = (
        [0, 0]
        if medians.isEmpty()
        else [requests.totals[column] for column in IMPUTED_COLUMNS]
    )
    log.info("filled in %d floors and %d room counts", *imputed_counts)
    predictions = (
        saved_models(spark, data_dir)
        .current()
        .score(impute_numeric_features(requests.frame, medians))
    )
    return predictions.select("msg_offset", *IMPUTED_COLUMNS, "basis", "prediction")


def comparable_price(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Price each readable request without a model, using the median price of comparable recent listings."""
    requests = load_decoded_requests(spark, data_dir).where("readable")
    priced_requests = add_comparable_prices(
        requests, load_recent_listings(spark, data_dir, run_date)
    )
    return priced_requests.select(
        "msg_offset", "id", "basis", "n_comparables", "median_price"
    )


def score_requests_batch_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy scorer's prediction for each request alongside the correct prediction."""
    return compute_legacy_prices(
        load_decoded_requests(spark, data_dir), saved_models(spark, data_dir).current()
    )


def request_feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure daily feature drift between requests and the training data."""
    return compute_feature_drift(
        load_priceable_requests(spark, data_dir),
        load_recent_listings(spark, data_dir, run_date),
    )
