"""Batch scoring: repricing, underpriced listings and prediction intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
)

from flatworth.functions.conditions import filled
from flatworth.functions.prices import round_price
from flatworth.functions.times import truncate_to_hour
from flatworth.models.linear import LinearModel
from flatworth.operators.dictionary import (
    INDEX_COLUMNS,
    count_categories,
    build_category_lookups,
    rank_categories,
)
from flatworth.scaling.lookup import join_lookup, join_lookups
from flatworth.scaling.quantiles import compute_exact_quantiles
from flatworth.scaling.sizing import checkpoint_frame, pin
from flatworth.schemas import FLAT_SCHEMA, PRICED_FLAT_SCHEMA

# The legacy scorer passed features in this order, although the weights expect the order of ``schemas.FEATURES``.
LEGACY_FEATURE_ORDER = ("city_index", "street_index", "floor", "rooms")

_BUCKETS_PER_RANK = 4


def reprice(listings_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``prediction``, the rounded ``recommended_price`` and ``price_gap`` (asking price minus prediction)."""
    gap = col("price") - col("prediction")
    return model.score(listings_df).withColumns(
        {"recommended_price": round_price("prediction"), "price_gap": gap}
    )


def get_most_underpriced(
    valid_df: DataFrame, model: LinearModel, per_city: int = 10
) -> DataFrame:
    """Return the top ``per_city`` distinct listings in each city by ``discount`` (prediction minus price).

    A first pass hashes each city's listings into buckets, so duplicates share a bucket. The top ``per_city`` bucket
    maxima belong to distinct listings, so the smallest is a safe threshold for pruning rows before the shuffle.
    """
    discount = col("discount")
    scored_df = model.score(
        valid_df.where(col("price") > 0).select(*PRICED_FLAT_SCHEMA)
    )
    underpriced_df = scored_df.withColumn(
        "discount", col("prediction") - col("price")
    ).where(discount > 0)

    bucket = pmod(F.hash(*PRICED_FLAT_SCHEMA), lit(_BUCKETS_PER_RANK * per_city))
    bucket_max_df = underpriced_df.groupBy("city", bucket).agg(
        F.max(discount).alias("discount")
    )
    threshold = get(sort_array(collect_list(discount), asc=False), per_city - 1)
    thresholds = pin(
        bucket_max_df.groupBy("city")
        .agg(threshold.alias("bar"))
        .where(isnotnull("bar"))
    )
    candidates_df = (
        join_lookup(underpriced_df, thresholds, ["city"])
        .where(discount >= coalesce("bar", discount))
        .distinct()
    )

    rank_window = Window.partitionBy("city").orderBy(
        desc(discount), "price", "street", "floor", "rooms"
    )
    ranked_df = candidates_df.withColumn(
        "rank_no", row_number().over(rank_window)
    ).where(col("rank_no") <= per_city)
    return ranked_df.select(
        "city", "rank_no", "street", "floor", "rooms", "price", "prediction", "discount"
    )


def add_price_ranges(
    requests_df: DataFrame,
    valid_df: DataFrame,
    model: LinearModel,
    min_errors: int = 30,
) -> DataFrame:
    """Add ``prediction`` and an empirical 90% prediction interval from ``price_low`` to ``price_high``.

    The interval is based on the model's ``n_errors`` residuals for recent listings with the same room count.
    It falls back to all listings if that group has fewer than ``min_errors`` rows.
    """
    # Emit each residual twice: under its room count, and under a null key for the overall quantiles.
    residuals_df = model.score(valid_df).select(
        explode(array("rooms", lit(None))).alias("rooms"),
        (col("price") - col("prediction")).alias("error"),
    )
    quantiles = pin(
        compute_exact_quantiles(
            residuals_df,
            ["rooms"],
            "error",
            {"low": 0.05, "high": 0.95},
            large_groups=True,
        ),
        **{
            f"overall_{name}": F.max(when(isnull("rooms"), col(name)))
            for name in ("low", "high", "n_rows")
        },
    )

    def coalesce_with_overall(name: str) -> Column:
        return coalesce(name, lit(quantiles.totals[f"overall_{name}"]))

    room_quantiles = quantiles.view(quantiles.frame.where(col("n_rows") >= min_errors))
    return join_lookup(model.score(requests_df), room_quantiles, ["rooms"]).select(
        *requests_df.columns,
        "prediction",
        (col("prediction") + coalesce_with_overall("low")).alias("price_low"),
        (col("prediction") + coalesce_with_overall("high")).alias("price_high"),
        coalesce(coalesce_with_overall("n_rows"), lit(0)).alias("n_errors"),
    )


def compute_legacy_prices(requests_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return both the legacy and the correct prediction for decoded requests, to measure the legacy scorer's error.

    The legacy scorer reindexed categories for each hourly batch and passed the features in the wrong order.
    """
    scored_df = checkpoint_frame(
        model.score(
            requests_df.select(
                "msg_offset",
                truncate_to_hour("sent_at").alias("batch_hour"),
                *FLAT_SCHEMA,
            )
        )
    )
    counts = pin(count_categories(scored_df, ["batch_hour"]))
    labels = counts.derive(rank_categories(counts, ["batch_hour"]))
    encoded_df = join_lookups(
        scored_df.where(filled(FLAT_SCHEMA)),
        build_category_lookups(labels, "category_index", "index", ["batch_hour"]),
    )
    legacy_prediction = model.coefficients.prediction(LEGACY_FEATURE_ORDER).alias(
        "legacy_prediction"
    )
    return encoded_df.select(
        "msg_offset", "batch_hour", *INDEX_COLUMNS, legacy_prediction, "prediction"
    )
