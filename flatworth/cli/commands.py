"""Ingestion, training, scoring and maintenance commands. Their docstrings are used as CLI help text."""

import inspect
import logging
from argparse import Namespace
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from flatworth.cli.addresses import open_listings, open_replies, open_topic
from flatworth.errors import ConfigurationError
from flatworth.functions.conditions import filled
from flatworth.functions.times import utc_today
from flatworth.models.spark_ml import (
    ExportedModel,
    has_string_indexers,
    from_spark_ml,
    to_spark_ml,
)
from flatworth.models.store import ModelStore, load_any_model, load_model, save_model
from flatworth.models.training import train_model
from flatworth.models.trees import boosted_trees, random_forest, train_and_evaluate
from flatworth.operators.dictionary import Dictionary
from flatworth.operators.listings import backfill_days
from flatworth.operators.marts import RollingPriceMart
from flatworth.operators.training_data import read_pinned_window, in_training_window
from flatworth.plans.catalog import PLANS
from flatworth.schemas import NAME_COLUMNS
from flatworth.sources import compaction
from flatworth.sources.tables import SnapshotTable, listings_table, quarantine_table
from flatworth.streaming.intake import ingest_listings
from flatworth.streaming.publishing import send_listings, send_requests
from flatworth.streaming.runner import StreamOptions
from flatworth.streaming.scoring import score_requests, make_fixed_model_pricer
from flatworth.streaming.service import PriceService

log = logging.getLogger(__name__)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send every row of a table to a topic, as listings or as price requests."""
    send = send_listings if args.kind == "listings" else send_requests
    send(open_listings(spark, args.table).read(), open_topic(spark, args.topic))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the listings topic into the listings table."""
    topic = open_topic(spark, args.topic)
    listings = open_listings(spark, args.table)
    quarantine = quarantine_table(spark, args.quarantine)
    ingest_listings(
        topic, listings, quarantine, build_stream_options(args), args.date
    ).awaitTermination()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the price model."""
    listings = open_listings(spark, args.table, with_further_columns=True)
    if args.method == "linear":
        train_model(listings, args.model, _run_date(args), args.window_days)
    else:
        regressor = (
            random_forest(args.seed)
            if args.method == "forest"
            else boosted_trees(args.seed)
        )
        train_and_evaluate(
            read_pinned_window(listings, _run_date(args), args.window_days),
            regressor,
            args.model,
        )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score price requests from a topic with a saved model."""
    score_requests(
        open_topic(spark, args.topic),
        make_fixed_model_pricer(load_any_model(spark, args.model)),
        open_topic(spark, args.replies_topic),
        open_replies(spark, args.replies_table),
        quarantine_table(spark, args.quarantine),
        build_stream_options(args),
        args.date,
    ).awaitTermination()


def serve(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, retraining and scoring once or, with --cadence, concurrently until one of them fails."""
    service = PriceService(
        open_topic(spark, args.listings_topic),
        open_topic(spark, args.requests_topic),
        open_topic(spark, args.replies_topic),
        open_listings(spark, args.table),
        open_replies(spark, args.replies_table),
        quarantine_table(spark, args.quarantine),
        ModelStore(spark, args.models),
        args.checkpoint,
        args.date,
    )
    if args.cadence:
        with service.running(args.cadence, args.retrain_every):
            spark.streams.awaitAnyTermination()
    else:
        service.run_once()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite whole days in a listings directory with the topic's retained messages for those days."""
    if args.table.startswith("db:"):
        raise ConfigurationError(
            "only a listings folder can be backfilled, not a database table"
        )
    messages_df = open_topic(spark, args.topic).read()
    listings = listings_table(spark, args.table)
    log.info(
        "wrote %d rows",
        backfill_days(messages_df, listings, args.sent_from, args.sent_before),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a listings directory. Safe to run while the ingestion job is appending."""
    if args.table.startswith("db:"):
        raise ConfigurationError(
            "only a listings folder can be compacted, not a database table"
        )
    compaction.compact(listings_table(spark, args.table), args.target_bytes)


def refresh_mart(spark: SparkSession, args: Namespace) -> None:
    """Refresh the rolling price mart as of a run date."""
    mart = RollingPriceMart(SnapshotTable(spark, args.mart), args.window_days)
    mart.refresh(open_listings(spark, args.table).read(), _run_date(args))


def export_model(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model to a new directory in Spark ML format, with its labels as a table or as indexers."""
    model = load_model(spark, args.model)
    exported_model = (
        to_spark_ml(spark, model)
        if args.with_indexers
        else ExportedModel.of(spark, model)
    )
    exported_model.save(args.spark_ml)


def import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a Spark ML model into a model directory. If it has no labels, fit them on the table's training window."""
    pipeline_model = PipelineModel.load(args.spark_ml)
    dictionary = None
    if ExportedModel.is_at(spark, args.spark_ml):
        dictionary = ExportedModel.load(spark, args.spark_ml).dictionary
    elif args.trained_on and not has_string_indexers(pipeline_model):
        listings_df = open_listings(spark, args.trained_on).read()
        dictionary = Dictionary.fit(
            listings_df.where(
                in_training_window(_run_date(args), args.window_days)
                & filled(NAME_COLUMNS)
            )
        )
    save_model(from_spark_ml(spark, pipeline_model, dictionary), args.model)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a data directory and show or save its result."""
    date_kwargs = {
        name: value
        for name in ("run_date", "load_date")
        if (value := getattr(args, name))
    }
    if unsupported := [
        name
        for name in date_kwargs
        if name not in inspect.signature(PLANS[args.name]).parameters
    ]:
        raise ConfigurationError(f"{args.name} takes no {' or '.join(unsupported)}")
    result_df = PLANS[args.name](spark, args.data, **date_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def build_stream_options(args: Namespace) -> StreamOptions:
    """Build streaming query options from the parsed CLI arguments."""
    return StreamOptions(args.checkpoint, args.cadence, args.start)


def _run_date(args: Namespace) -> date:
    return args.date or utc_today()
