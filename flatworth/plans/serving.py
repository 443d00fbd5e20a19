"""Streaming jobs that score price requests, standalone or as part of the full service."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatworth.frames import create_small_dataframe
from flatworth.models.store import ModelStore
from flatworth.models.training import REPORT_SCHEMA
from flatworth.operators.listings import filter_by_sent_time
from flatworth.plans.inputs import LOAD_DATE, saved_models
from flatworth.schemas import STORED_REPLY_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_messages, read_table, replay_topic
from flatworth.sources.tables import Table, quarantine_table, replies_table
from flatworth.sources.topics import FolderTopic
from flatworth.streaming.runner import StreamOptions
from flatworth.streaming.scoring import (
    score_requests,
    make_fixed_model_pricer,
    make_point_in_time_pricer,
)
from flatworth.streaming.service import PriceService

MID_WEEK = datetime(2025, 4, 3, 12)

_VERSION = {
    "run_date": "date",
    **REPORT_SCHEMA,
    "serving_rmse": "double",
    "promoted": "boolean",
}


def score_requests_stream(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Score the request stream with the current model, write replies to a topic and a table, and return the table."""
    work_dir = new_workspace_path(spark, "score")
    replies = replies_table(spark, f"{work_dir}/replies")
    score_requests(
        replay_topic(spark, data_dir, "requests"),
        make_fixed_model_pricer(saved_models(spark, data_dir).current()),
        FolderTopic(spark, "replies", f"{work_dir}/replies-topic"),
        replies,
        quarantine_table(spark, f"{work_dir}/quarantine"),
        StreamOptions(f"{work_dir}/checkpoint"),
        load_date,
    ).awaitTermination()
    return replies.read().select(*STORED_REPLY_SCHEMA)


def score_with_model_swap_stream(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Score each request with the latest model version as of its send time."""
    work_dir = new_workspace_path(spark, "model-swap")
    store = saved_models(spark, data_dir).copy_to(
        ModelStore(spark, f"{work_dir}/models")
    )
    replies = replies_table(spark, f"{work_dir}/replies")
    score_requests(
        replay_topic(spark, data_dir, "requests"),
        make_point_in_time_pricer(store),
        None,
        replies,
        quarantine_table(spark, f"{work_dir}/quarantine"),
        StreamOptions(f"{work_dir}/checkpoint"),
        load_date,
    ).awaitTermination()
    return _read_traced_replies(replies)


def price_service_end_to_end(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Ingest the listings topic into a copy of the listings table, retrain, and score every request."""
    topics = (replay_topic(spark, data_dir, name) for name in ("listings", "requests"))
    service = PriceService.in_folder(
        new_workspace_path(spark, "service"), *topics, load_date
    )
    service.listings.append(read_table(spark, data_dir, "flats"))
    n_train = service.models.load(service.run_once()).notes["n_train"]
    replies = _read_traced_replies(service.replies).withColumn(
        "n_train", lit(n_train).cast("bigint")
    )
    return replies.select("msg_offset", "id", "n_train", "prediction")


def continuous_retrain_and_serve(
    spark: SparkSession,
    data_dir: str,
    load_date: date = LOAD_DATE,
    pauses: Sequence[datetime] = (MID_WEEK,),
) -> DataFrame:
    """Replay the retained messages into a running service and report which model scored each request.

    The loader, trainer and scorer run concurrently without restarts. The replay waits for them to catch up at each
    timestamp in ``pauses``, so every request is scored by the latest version promoted as of the preceding pause.
    """
    work_dir = new_workspace_path(spark, "live-service")
    listings, requests = (
        FolderTopic(spark, name, f"{work_dir}/{name}-topic")
        for name in ("listings", "requests")
    )
    service = PriceService.in_folder(work_dir, listings, requests, load_date)
    service.listings.append(read_table(spark, data_dir, "flats"))
    with service.running(
        cadence="250 milliseconds", retrain_every="500 milliseconds"
    ) as queries:
        for period in pairwise([None, *pauses, None]):
            requests.restore(
                filter_by_sent_time(read_messages(spark, data_dir, "requests"), *period)
            )
            queries.scorer.processAllAvailable()
            listings.restore(
                filter_by_sent_time(read_messages(spark, data_dir, "listings"), *period)
            )
            queries.loader.processAllAvailable()
            queries.trainer.processAllAvailable()
    return _read_traced_replies(service.replies)


def gated_retraining_stream(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE, days: int = 7
) -> DataFrame:
    """Replay daily runs up to ``load_date`` and report each version's settings, test errors and promotion status."""
    work_dir = new_workspace_path(spark, "daily-retraining")
    listings, requests = (
        FolderTopic(spark, name, f"{work_dir}/{name}-topic")
        for name in ("listings", "requests")
    )
    service = PriceService.in_folder(work_dir, listings, requests)
    service.listings.append(read_table(spark, data_dir, "flats"))
    daily_cutoffs = [
        datetime.combine(load_date - timedelta(days_ago), time())
        for days_ago in reversed(range(days))
    ]
    rows = []
    for since, until in pairwise([None, *daily_cutoffs]):
        listings.restore(
            filter_by_sent_time(
                read_messages(spark, data_dir, "listings"), since, until
            )
        )
        metadata = service.models.notes(
            replace(service, today=until.date()).load_and_retrain()
        )
        record = {
            **metadata,
            **metadata["settings"],
            "run_date": date.fromisoformat(metadata["run_date"]),
        }
        rows.append([record[name] for name in _VERSION])
    return create_small_dataframe(spark, _VERSION, rows)


def _read_traced_replies(replies: Table) -> DataFrame:
    return replies.read().select(
        col("request_offset").alias("msg_offset"),
        col("id").cast("bigint"),
        "model_id",
        col("exact_prediction").alias("prediction"),
    )
