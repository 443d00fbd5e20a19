"""Reconciliation and repair of the replies table against the replies topic."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from flatworth.frames import union_all
from flatworth.functions.conditions import filled
from flatworth.functions.prices import round_price
from flatworth.functions.times import to_calendar_date
from flatworth.operators.codec import decode
from flatworth.scaling.sizing import observe_metrics
from flatworth.schemas import REPLY_SCHEMA, STORED_REPLY_SCHEMA
from flatworth.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class RepairResult(NamedTuple):
    """The number of rows inserted and removed by a repair."""

    n_inserted: int
    n_removed: int


def cast_to_stored_schema(replies: DataFrame) -> DataFrame:
    """Cast ``id`` to string and round ``prediction`` to whole units to match the table schema."""
    return replies.withColumns(
        {"id": col("id").cast("string"), "prediction": round_price("prediction")}
    )


def find_reply_mismatches(messages: DataFrame, stored_replies: DataFrame) -> DataFrame:
    """Return the (id, rounded prediction) pairs whose counts differ between the topic and the table."""
    n_topic = col("n_topic")
    n_table = col("n_table")
    mismatch_type = (
        when(n_table == 0, "topic_only")
        .when(n_topic == 0, "table_only")
        .otherwise("count_differs")
    )
    mismatches = _count_by_sink(messages, stored_replies).where(n_topic != n_table)
    return mismatches.select(
        *REPLY_SCHEMA, n_topic, n_table, mismatch_type.alias("finding")
    )


def repair_table(messages: DataFrame, table: SnapshotTable) -> RepairResult:
    """Atomically insert the replies found only in the topic and deduplicate the table.

    Rows with a null id or prediction cannot be identified as duplicates and are left unchanged.
    """
    stored_replies = table.read()
    n_table = col("n_table")
    merged = _count_by_sink(messages, stored_replies).withColumn(
        "created_at", coalesce("stored_on", "sent_on")
    )
    repaired, metrics = observe_metrics(
        union_all([merged, stored_replies.where(~filled(REPLY_SCHEMA))]),
        n_inserted=count_if(n_table == 0),
        n_removed=F.sum(when(n_table > 1, n_table - 1)),
    )
    table.replace(repaired.select(*STORED_REPLY_SCHEMA))
    result = RepairResult(metrics.get["n_inserted"], metrics.get["n_removed"] or 0)
    log.info("replies table: %d rows inserted, %d removed", *result)
    return result


def _count_by_sink(messages: DataFrame, stored_replies: DataFrame) -> DataFrame:
    """Count each (id, prediction) pair in both sinks. A union and one aggregation avoids join skew on hot ids."""
    topic_replies = cast_to_stored_schema(decode(messages, REPLY_SCHEMA)).select(
        *REPLY_SCHEMA, to_calendar_date("sent_at").alias("sent_on")
    )
    return (
        union_all([topic_replies, stored_replies.select(*STORED_REPLY_SCHEMA)])
        .where(filled(REPLY_SCHEMA))
        .groupBy(*REPLY_SCHEMA)
        .agg(
            count("sent_on").alias("n_topic"),
            count_if(isnull("sent_on")).alias("n_table"),
            F.min("sent_on").alias("sent_on"),
            F.min("created_at").alias("stored_on"),
        )
    )
