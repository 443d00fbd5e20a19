"""Streaming commands that consume topics and maintain a table. Their docstrings are used as CLI help text."""

from argparse import Namespace

from pyspark.sql import SparkSession

from flatworth.cli.addresses import open_listings, open_topic
from flatworth.cli.commands import build_stream_options
from flatworth.models.store import load_model
from flatworth.schemas import REQUEST_SCHEMA
from flatworth.sources.tables import ParquetTable, quarantine_table
from flatworth.streaming.intake import archive_messages, raw_layer
from flatworth.streaming.layers import LayeredListings
from flatworth.streaming.learning import DailyModelError
from flatworth.streaming.listings import CurrentListings, HourlyCityPrices
from flatworth.streaming.matching import RequestMatches
from flatworth.streaming.requests import (
    DEMAND_WINDOW,
    TopRequestedAddresses,
    count_demand,
    deduplicate_requests,
)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's messages to the raw layer without decoding them."""
    topic = open_topic(spark, args.topic)
    archive_messages(
        [topic], raw_layer(spark, args.into), build_stream_options(args)
    ).awaitTermination()


def current_listings(spark: SparkSession, args: Namespace) -> None:
    """Maintain one row per listing with its latest price by send time."""
    topic = open_topic(spark, args.topic)
    quarantine = quarantine_table(spark, args.quarantine)
    CurrentListings(spark, args.into).follow(
        topic, quarantine, build_stream_options(args)
    ).awaitTermination()


def layers(spark: SparkSession, args: Namespace) -> None:
    """Maintain the raw, cleaned and mart layers from the stored listings and the listings topic."""
    listings_df = open_listings(spark, args.table).read()
    topic = open_topic(spark, args.topic)
    LayeredListings(spark, args.into).follow(
        listings_df, topic, build_stream_options(args)
    ).awaitTermination()


def hourly_prices(spark: SparkSession, args: Namespace) -> None:
    """Aggregate counts and prices of new listings by city and hour."""
    HourlyCityPrices(spark, args.into).follow(
        open_topic(spark, args.topic), build_stream_options(args)
    ).awaitTermination()


def model_error(spark: SparkSession, args: Namespace) -> None:
    """Track a linear model's daily prediction error on new listings."""
    topic = open_topic(spark, args.topic)
    model = load_model(spark, args.model)
    DailyModelError(spark, args.into).follow(
        topic, model, build_stream_options(args)
    ).awaitTermination()


def unique_requests(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate requests, regardless of how late a duplicate arrives."""
    output_table = ParquetTable(spark, args.into, REQUEST_SCHEMA)
    deduplicate_requests(
        open_topic(spark, args.topic), output_table, build_stream_options(args)
    ).awaitTermination()


def demand(spark: SparkSession, args: Namespace) -> None:
    """Count requests per city in one-hour sliding windows."""
    output_table = ParquetTable(spark, args.into, DEMAND_WINDOW)
    count_demand(
        open_topic(spark, args.topic),
        output_table,
        build_stream_options(args),
        args.delay,
    ).awaitTermination()


def busiest_addresses(spark: SparkSession, args: Namespace) -> None:
    """Maintain a summary of the most frequently requested addresses."""
    TopRequestedAddresses(spark, args.into).follow(
        open_topic(spark, args.topic), build_stream_options(args)
    ).awaitTermination()


def match_replies(spark: SparkSession, args: Namespace) -> None:
    """Join requests to their replies to report latency and unanswered requests."""
    requests_topic = open_topic(spark, args.requests_topic)
    replies_topic = open_topic(spark, args.replies_topic)
    RequestMatches(spark, args.into).follow(
        requests_topic, replies_topic, build_stream_options(args)
    ).awaitTermination()
