"""Market data marts: aggregates by address and by week, and approximate statistics over the full history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from flatworth.frames import union_all
from flatworth.functions.times import to_calendar_date
from flatworth.operators.codec import decode
from flatworth.operators.marts import (
    RollingPriceMart,
    aggregate_address_prices,
    aggregate_weekly_prices,
)
from flatworth.operators.point_in_time import compute_point_in_time_features
from flatworth.operators.sketches import (
    estimate_distinct_names_by_window,
    estimate_price_quantiles,
)
from flatworth.plans.inputs import (
    LOAD_DATE,
    REPLAY_BATCHES,
    RUN_DATE,
    materialize_as_table,
    load_decoded_requests,
)
from flatworth.schemas import PRICED_FLAT_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_messages, read_table, replay_topic
from flatworth.sources.tables import SnapshotTable
from flatworth.streaming.layers import LayeredListings
from flatworth.streaming.runner import StreamOptions


def street_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the listing count, mean price and median price by city and street."""
    return materialize_as_table(
        aggregate_address_prices(read_table(spark, data_dir, "flats")), "street-prices"
    )


def refresh_price_mart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Build the four-week price mart for ``run_date``, then refresh it for each day through ``load_date``."""
    topic_listings = decode(
        read_messages(spark, data_dir, "listings"), PRICED_FLAT_SCHEMA
    )
    topic_listings = topic_listings.select(
        *PRICED_FLAT_SCHEMA, to_calendar_date("sent_at").alias("created_at")
    )
    listings = read_table(spark, data_dir, "flats").unionByName(topic_listings)
    mart = RollingPriceMart(
        SnapshotTable(spark, new_workspace_path(spark, "price-mart"))
    )
    for day_offset in range((load_date - run_date).days + 1):
        mart.refresh(listings, run_date + timedelta(day_offset))
    return mart.read()


def raw_to_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process stored and streamed listings through the raw and cleaned layers, and return the price mart."""
    work_dir = new_workspace_path(spark, "layers")
    layers = LayeredListings(spark, work_dir)
    source = replay_topic(spark, data_dir, "listings", REPLAY_BATCHES)
    layers.follow(
        read_table(spark, data_dir, "flats"),
        source,
        StreamOptions(f"{work_dir}/checkpoint"),
    ).awaitTermination()
    return layers.mart()


def point_in_time_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize four-week price features for each request's city and address, as of the request time."""
    end_of_day = date_add("created_at", 1).cast("timestamp_ntz")
    stored_listings = read_table(spark, data_dir, "flats").withColumn(
        "known_at", end_of_day
    )
    topic_listings = decode(
        read_messages(spark, data_dir, "listings"), PRICED_FLAT_SCHEMA
    ).withColumn("known_at", col("sent_at"))
    return materialize_as_table(
        compute_point_in_time_features(
            load_decoded_requests(spark, data_dir),
            union_all([stored_listings, topic_listings]),
        ),
        "market-features",
    )


def city_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly median prices and trend metrics by city and room count."""
    return aggregate_weekly_prices(read_table(spark, data_dir, "flats"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per city and overall in a single pass."""
    return estimate_price_quantiles(read_table(spark, data_dir, "flats"))


def approx_dictionary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cities, streets and addresses in each four-week window."""
    return estimate_distinct_names_by_window(read_table(spark, data_dir, "flats"))
