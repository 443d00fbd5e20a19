"""Message ingestion jobs: the listings loader, strict validation, the raw archive and the load log."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from flatworth.frames import cached, union_all
from flatworth.functions.times import truncate_to_hour, to_calendar_date, utc_today
from flatworth.operators.codec import decode
from flatworth.operators.validation import (
    ValidationRule,
    filter_valid,
    rejected,
    screen,
    build_storage_rules,
)
from flatworth.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA, Fields
from flatworth.sources.tables import ParquetTable, Table
from flatworth.sources.topics import Topic
from flatworth.streaming.runner import Batch, StreamOptions, start_job, subscribe

RAW_MESSAGE = {"topic": "string", **MESSAGE_SCHEMA, "sent_date": "date"}
LOAD_LOG = {
    "topic": "string",
    "batch_id": "bigint",
    "hour_start": "timestamp_ntz",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
}


class IngestSource(NamedTuple):
    """A source topic with its payload schema and validation rules."""

    topic: Topic
    fields: Fields
    rules: Sequence[ValidationRule]

    def stream(self, options: StreamOptions) -> DataFrame:
        """Stream decoded messages with their validation results and a ``topic`` name column."""
        return screen(
            decode(_subscribe_with_topic_name(self.topic, options), self.fields),
            self.rules,
        ).drop("msg_key", "readable")


@contextmanager
def sorted_out(batch: Batch, quarantine: Table) -> Iterator[tuple[DataFrame, int]]:
    """Quarantine a batch's invalid messages, then yield the valid messages and the rejected count."""
    with cached(batch.rows) as messages:
        yield filter_valid(messages), quarantine.append(
            rejected(messages), batch.delivery
        )


def add_created_at(df: DataFrame, load_date: date | Column | None) -> DataFrame:
    """Add ``created_at`` from a fixed load date or a column expression, defaulting to today in UTC."""
    return df.withColumn(
        "created_at", lit(utc_today() if load_date is None else load_date)
    )


def ingest_listings(
    source: Topic,
    listings: Table,
    quarantine: Table,
    options: StreamOptions,
    load_date: date | Column | None = None,
) -> StreamingQuery:
    """Store each listing message once, as sent. Quarantine it if it is malformed or a name does not fit the table."""

    def write_batch(batch: Batch) -> dict[str, int]:
        with sorted_out(batch, quarantine) as (valid_df, n_rejected):
            return {
                "stored": listings.append(
                    add_created_at(valid_df, load_date), batch.delivery
                ),
                "rejected": n_rejected,
            }

    return start_job(
        "ingest listings",
        IngestSource(source, LISTING_SCHEMA, build_storage_rules()).stream(options),
        options,
        write_batch,
    )


def validate_messages(
    sources: Sequence[IngestSource],
    tables_by_topic: Mapping[str, Table],
    quarantine: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Write valid messages as typed rows to their topic's table, and quarantine the rest."""

    def route_batch(batch: Batch) -> dict[str, int]:
        with sorted_out(batch, quarantine) as (valid_df, n_rejected):
            counts = {"rejected": n_rejected}
            for topic_name, table in tables_by_topic.items():
                counts[topic_name] = table.append(
                    valid_df.where(col("topic") == topic_name), batch.delivery
                )
        return counts

    return start_job(
        "validate messages",
        union_all(source.stream(options) for source in sources),
        options,
        route_batch,
    )


def raw_layer(spark: SparkSession, path: str) -> ParquetTable:
    """Return the archive of undecoded messages, partitioned by topic and send date."""
    return ParquetTable(spark, path, RAW_MESSAGE, ["topic", "sent_date"])


def archive_messages(
    topics: Sequence[Topic], archive: Table, options: StreamOptions
) -> StreamingQuery:
    """Copy every message, unchanged, into the :func:`raw_layer` partition for its send date."""

    def write_batch(batch: Batch) -> dict[str, int]:
        return {"archived": archive.append(batch.rows, batch.delivery)}

    messages = union_all(_subscribe_with_topic_name(topic, options) for topic in topics)
    return start_job(
        "archive messages",
        messages.withColumn("sent_date", to_calendar_date("sent_at")),
        options,
        write_batch,
    )


def log_loads(
    sources: Sequence[IngestSource], load_log: Table, options: StreamOptions
) -> StreamingQuery:
    """Append ``LOAD_LOG`` rows with input and valid message counts by topic, batch and hour sent."""

    def log_batch_metrics(batch: Batch) -> dict[str, int]:
        metrics_df = batch.rows.groupBy(
            "topic", truncate_to_hour("sent_at").alias("hour_start")
        ).agg(
            count("*").alias("rows_in"),
            count_if(isnull("reason")).alias("rows_out"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        return {
            "log entries": load_log.append(
                metrics_df.withColumn("batch_id", lit(batch.batch_id)), batch.delivery
            )
        }

    streams = (
        source.stream(options).select("topic", "msg_offset", "sent_at", "reason")
        for source in sources
    )
    return start_job("log loads", union_all(streams), options, log_batch_metrics)


def summarize_loads(load_log: DataFrame, group_col: str) -> DataFrame:
    """Aggregate the load log by topic and ``group_col`` (``hour_start`` or ``batch_id``)."""
    return load_log.groupBy("topic", group_col).agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_out").alias("rows_out"),
        (F.sum("rows_in") - F.sum("rows_out")).alias("rows_rejected"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def _subscribe_with_topic_name(topic: Topic, options: StreamOptions) -> DataFrame:
    return subscribe(topic, options).withColumn("topic", lit(topic.name))
