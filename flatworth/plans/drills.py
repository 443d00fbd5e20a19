"""Recovery drills: inject a failure mid-batch, restart the job, and show that no records are lost or duplicated."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from flatworth.frames import union_all
from flatworth.operators.codec import decode
from flatworth.operators.listings import filter_by_sent_time
from flatworth.plans.inputs import LOAD_DATE, saved_models
from flatworth.schemas import PRICED_FLAT_SCHEMA, REPLY_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_messages, replay_topic
from flatworth.sources.tables import ParquetTable, quarantine_table, replies_table
from flatworth.sources.topics import FolderTopic
from flatworth.streaming.intake import ingest_listings
from flatworth.streaming.runner import BatchReport, StreamOptions
from flatworth.streaming.scoring import score_requests, make_fixed_model_pricer

OUTAGE_START = datetime(2025, 4, 3)


class PlannedOutage(RuntimeError):
    """A failure injected by a recovery drill."""


class UnreachableTopic(FolderTopic):
    """A topic that simulates a broker outage by failing on every send."""

    def send(self, messages: DataFrame, delivery: str | None = None) -> int:
        raise PlannedOutage(f"{self.name} is unreachable")


def stop_before_progress_is_recorded(report: BatchReport) -> None:
    """Fail the job after a batch is written but before Spark commits it. Use as an ``on_batch`` callback."""
    raise PlannedOutage(f"{report.job} stops after writing batch {report.batch_id}")


def await_outage(query: StreamingQuery) -> None:
    """Wait for the query to terminate, ignoring a simulated outage and re-raising any other failure."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedOutage.__name__ not in str(error):
            raise


def ingest_listings_restart(
    spark: SparkSession, data_dir: str, outage_start: datetime = OUTAGE_START
) -> DataFrame:
    """Fail ingestion after a write, publish the remaining messages, restart twice, and return each message's outcome."""
    workspace = new_workspace_path(spark, "ingest-drill")
    topic = FolderTopic(spark, "listings", f"{workspace}/topic")
    listings = ParquetTable(
        spark, f"{workspace}/listings", {"msg_offset": "bigint", **PRICED_FLAT_SCHEMA}
    )
    quarantine = quarantine_table(spark, f"{workspace}/quarantine")
    messages = read_messages(spark, data_dir, "listings")

    topic.restore(filter_by_sent_time(messages, None, outage_start))
    failure_options = StreamOptions(
        f"{workspace}/checkpoint", on_batch=stop_before_progress_is_recorded
    )
    await_outage(ingest_listings(topic, listings, quarantine, failure_options))
    topic.restore(filter_by_sent_time(messages, outage_start, None))
    for _ in range(2):
        ingest_listings(
            topic, listings, quarantine, StreamOptions(failure_options.checkpoint)
        ).awaitTermination()

    stored_listings = listings.read().select(
        "msg_offset", lit("stored").alias("outcome"), *PRICED_FLAT_SCHEMA
    )
    return union_all(
        [
            stored_listings,
            quarantine.read().select("msg_offset", col("reason").alias("outcome")),
        ]
    )


def score_requests_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the scoring job between its table and topic writes, restart it, and return the replies in both sinks."""
    workspace = new_workspace_path(spark, "score-drill")
    source = replay_topic(spark, data_dir, "requests")
    pricer = make_fixed_model_pricer(saved_models(spark, data_dir).current())
    table = replies_table(spark, f"{workspace}/replies")
    quarantine = quarantine_table(spark, f"{workspace}/quarantine")

    def start_scoring_query(topic: FolderTopic) -> StreamingQuery:
        return score_requests(
            source,
            pricer,
            topic,
            table,
            quarantine,
            StreamOptions(f"{workspace}/checkpoint"),
            LOAD_DATE,
        )

    await_outage(
        start_scoring_query(UnreachableTopic(spark, "replies", f"{workspace}/topic"))
    )
    topic = FolderTopic(spark, "replies", f"{workspace}/topic")
    start_scoring_query(topic).awaitTermination()

    topic_replies = _select_sink_replies(
        "topic", decode(topic.read(), REPLY_SCHEMA), "msg_key"
    )
    return topic_replies.unionByName(
        _select_sink_replies("table", table.read(), "request_offset")
    )


def _select_sink_replies(
    sink: str, replies: DataFrame, request_offset: str
) -> DataFrame:
    return replies.select(
        lit(sink).alias("sink"),
        col(request_offset).cast("bigint").alias("msg_offset"),
        *(col(name).cast(data_type) for name, data_type in REPLY_SCHEMA.items()),
    )
