"""Service monitoring: prices, demand, model error and reply delivery."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.frames import create_small_dataframe
from flatworth.models.linear import COEFFICIENT_FIELDS
from flatworth.models.store import load_model, load_model_metadata
from flatworth.operators.replies import find_reply_mismatches, repair_table
from flatworth.plans.inputs import REPLAY_BATCHES, saved_models
from flatworth.schemas import REQUEST_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import (
    read_messages,
    read_table,
    replay_topic_in_order,
    replay_topic,
)
from flatworth.sources.tables import ParquetTable, SnapshotTable
from flatworth.streaming.learning import DailyModelError, fit_incrementally
from flatworth.streaming.listings import HourlyCityPrices
from flatworth.streaming.matching import RequestMatches
from flatworth.streaming.requests import (
    DEMAND_WINDOW,
    TopRequestedAddresses,
    count_demand,
    deduplicate_requests,
)
from flatworth.streaming.runner import StreamOptions


def hourly_city_prices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate listing counts and prices by city and hour from the listings stream."""
    work_dir = new_workspace_path(spark, "hourly-prices")
    hourly_prices = HourlyCityPrices(spark, f"{work_dir}/hours")
    source = replay_topic(spark, data_dir, "listings", REPLAY_BATCHES)
    hourly_prices.follow(
        source, StreamOptions(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return hourly_prices.read()


def live_model_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the current model's daily error metrics from the listings stream."""
    work_dir = new_workspace_path(spark, "model-error")
    daily_errors = DailyModelError(spark, f"{work_dir}/days")
    source = replay_topic(spark, data_dir, "listings", REPLAY_BATCHES)
    model = saved_models(spark, data_dir).current()
    daily_errors.follow(
        source, model, StreamOptions(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return daily_errors.read()


def incremental_fit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model incrementally on the listings topic; return nulls if the solution is not unique."""
    work_dir = new_workspace_path(spark, "incremental-fit")
    source = replay_topic(spark, data_dir, "listings", REPLAY_BATCHES)
    model = saved_models(spark, data_dir).current()
    fit_incrementally(
        source,
        model.dictionary,
        f"{work_dir}/model",
        StreamOptions(f"{work_dir}/checkpoint"),
    ).awaitTermination()
    metadata = load_model_metadata(spark, f"{work_dir}/model") or {
        "n_rows": 0,
        "is_unique": False,
    }
    fit_schema = {**COEFFICIENT_FIELDS, "rmse": "double"}
    fit_values = [None] * len(fit_schema)
    if metadata["is_unique"]:
        fit_values = [
            *load_model(spark, f"{work_dir}/model").coefficients,
            metadata["rmse"],
        ]
    return create_small_dataframe(
        spark, {"n_rows": "bigint", **fit_schema}, [(metadata["n_rows"], *fit_values)]
    )


def drop_resent_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream."""
    work_dir = new_workspace_path(spark, "unique-requests")
    sink = ParquetTable(spark, f"{work_dir}/passed", REQUEST_SCHEMA)
    source = replay_topic(spark, data_dir, "requests", REPLAY_BATCHES)
    deduplicate_requests(
        source, sink, StreamOptions(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return sink.read()


def request_demand_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per city in one-hour sliding windows, each finalized 30 minutes after it ends."""
    work_dir = new_workspace_path(spark, "demand")
    sink = ParquetTable(spark, f"{work_dir}/windows", DEMAND_WINDOW)
    for source in replay_topic_in_order(spark, data_dir, "requests", REPLAY_BATCHES):
        count_demand(
            source, sink, StreamOptions(f"{work_dir}/checkpoint")
        ).awaitTermination()
    return sink.read()


def approx_busiest_addresses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses (at least 0.1% of all requests) using a fixed-size sketch."""
    work_dir = new_workspace_path(spark, "busiest-addresses")
    top_addresses = TopRequestedAddresses(spark, f"{work_dir}/summary")
    source = replay_topic(spark, data_dir, "requests", REPLAY_BATCHES)
    top_addresses.follow(
        source, StreamOptions(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return top_addresses.read()


def match_requests_to_replies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its first reply within ten minutes and compute latency; unmatched requests get nulls."""
    work_dir = new_workspace_path(spark, "matches")
    matches = RequestMatches(spark, work_dir)
    requests, replies = (
        replay_topic(spark, data_dir, topic_name, REPLAY_BATCHES)
        for topic_name in ("requests", "replies")
    )
    matches.follow(
        requests, replies, StreamOptions(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return matches.read()


def reconcile_reply_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies whose counts differ between the topic and the table."""
    return find_reply_mismatches(
        read_messages(spark, data_dir, "replies"),
        read_table(spark, data_dir, "stored_replies"),
    )


def repair_stored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the replies table, backfilled from the topic and deduplicated."""
    table = SnapshotTable(spark, new_workspace_path(spark, "replies"))
    table.replace(read_table(spark, data_dir, "stored_replies"))
    repair_table(read_messages(spark, data_dir, "replies"), table)
    return table.read()
