"""Match the request stream to the reply stream.

Spark's stream-stream join is unsuitable: it needs a watermark, which drops late messages, and it joins
every request to every reply for a hot id. Instead, messages are stored in a table partitioned by date. Each
batch looks up its match candidates there, and one ordered scan per id finds each request's next reply.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flatworth.frames import union_all
from flatworth.functions.conditions import filled
from flatworth.functions.times import (
    to_calendar_date,
    clamped_date_from_unix_day,
    seconds_between,
    time_bucket_index,
)
from flatworth.operators.codec import decode
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import Measured, pin
from flatworth.schemas import REPLY_SCHEMA
from flatworth.sources.merge_table import MergeTable
from flatworth.sources.tables import ParquetTable
from flatworth.sources.topics import Topic
from flatworth.streaming.runner import Batch, StreamOptions, start_job, subscribe

_EVENT = {
    "is_reply": "boolean",
    "msg_offset": "bigint",
    **REPLY_SCHEMA,
    "sent_at": "timestamp_ntz",
    "sent_date": "date",
}
_MATCHED_REPLY = {
    "reply_offset": "bigint",
    "prediction": "double",
    "wait_seconds": "double",
}
_MATCH = {"msg_offset": "bigint", "id": "bigint", **_MATCHED_REPLY}


class RequestMatches:
    """Matches each request that has an id to the earliest reply sent within ``patience_seconds`` after it, if any."""

    def __init__(self, spark: SparkSession, path: str, max_wait_seconds: int = 600):
        self._seen = ParquetTable(
            spark, f"{path}/messages", {"batch_id": "bigint", **_EVENT}, ["sent_date"]
        )
        self._matches = MergeTable(
            spark, f"{path}/matches", _MATCH, _keep_earliest_reply
        )
        self.patience_seconds = max_wait_seconds

    def follow(
        self, requests_topic: Topic, replies_topic: Topic, options: StreamOptions
    ) -> StreamingQuery:
        """Record each request immediately and update its match whenever a reply with an earlier event time arrives."""
        requests_df = decode(
            subscribe(requests_topic, options), {"id": "bigint"}
        ).where(isnotnull("id"))
        replies_df = decode(subscribe(replies_topic, options), REPLY_SCHEMA).where(
            filled(REPLY_SCHEMA)
        )
        derived_columns = {
            "is_reply": isnotnull("prediction"),
            "sent_date": to_calendar_date("sent_at"),
        }
        events_df = (
            union_all([requests_df, replies_df])
            .withColumns(derived_columns)
            .select(*_EVENT)
        )
        return start_job("match requests", events_df, options, self._update)

    def read(self) -> DataFrame:
        """Return the matches as of the last batch. Reply columns are null for unmatched requests."""
        return self._matches.read()

    def _update(self, batch: Batch) -> dict[str, int]:
        margin_days = math.ceil(
            timedelta(seconds=self.patience_seconds) / timedelta(days=1)
        )
        days = collect_set(unix_date("sent_date"))
        new_events = pin(
            batch.rows,
            near_days=flatten(
                transform(
                    days, lambda day: sequence(day - margin_days, day + margin_days)
                )
            ),
        )
        if new_events.n_rows:
            events = (
                pin(
                    new_events.frame.unionByName(
                        self._neighbours(new_events, batch.batch_id)
                    )
                )
                if batch.batch_id
                else new_events
            )
            self._seen.append(
                new_events.frame.withColumn("batch_id", lit(batch.batch_id)),
                batch.delivery,
            )
            self._matches.merge(self._next_replies(events), batch.delivery)
        return {"messages": new_events.n_rows}

    def _neighbours(self, new_events: Measured, batch_id: int) -> DataFrame:
        """Return match candidates from earlier batches: messages with the same id in the same or an adjacent time bucket."""
        days = sorted(set(new_events.totals["near_days"]))
        snapshot_df = self._seen.freeze(
            clamped_date_from_unix_day(days[0]), "sent_date"
        )
        history_df = snapshot_df.where(
            unix_date("sent_date").isin(days) & (col("batch_id") < batch_id)
        )

        time_bucket = time_bucket_index("sent_at", self.patience_seconds)
        candidate_buckets = array(
            time_bucket, time_bucket + when(col("is_reply"), -1).otherwise(1)
        )
        join_keys_df = new_events.frame.select(
            "id",
            (~col("is_reply")).alias("is_reply"),
            explode(candidate_buckets).alias("slot"),
        )
        lookup = pin(join_keys_df.distinct().withColumn("is_wanted", lit(True)))
        return (
            join_lookup(
                history_df.withColumn("slot", time_bucket), lookup, join_keys_df.columns
            )
            .where("is_wanted")
            .select(*_EVENT)
        )

    def _next_replies(self, events: Measured) -> DataFrame:
        next_reply = RunningAggregate(
            "min",
            when(col("is_reply"), struct("sent_at", "msg_offset", "prediction")),
            "after",
        )
        paired_df = with_running(
            events, ["id"], ["sent_at", "is_reply", "msg_offset"], reply=next_reply
        )
        wait_seconds = seconds_between("sent_at", "reply.sent_at")
        requests_df = paired_df.where(~col("is_reply"))
        return requests_df.withColumn(
            "reply", when(wait_seconds <= self.patience_seconds, col("reply"))
        ).select(
            "msg_offset",
            "id",
            col("reply.msg_offset").alias("reply_offset"),
            "reply.prediction",
            wait_seconds.alias("wait_seconds"),
        )


def _keep_earliest_reply(matches: DataFrame) -> DataFrame:
    reply = when(
        isnotnull("reply_offset"), struct("wait_seconds", "reply_offset", "prediction")
    )
    return (
        matches.groupBy("msg_offset", "id")
        .agg(F.min(reply).alias("best"))
        .select("msg_offset", "id", "best.*")
    )
