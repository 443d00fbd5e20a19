"""Streaming jobs on the requests topic: deduplication, demand by city and most requested addresses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from flatworth.frames import cached, create_small_dataframe
from flatworth.functions.conditions import filled
from flatworth.functions.times import from_instant, to_instant
from flatworth.operators.codec import decode
from flatworth.operators.sketches import summarize_frequent_items
from flatworth.scaling.sizing import pin
from flatworth.schemas import NAME_COLUMNS, REQUEST_SCHEMA
from flatworth.sources.tables import SnapshotTable, Table
from flatworth.sources.topics import Topic
from flatworth.streaming.runner import Batch, StreamOptions, start_job, subscribe

DEMAND_WINDOW = {
    "city": "string",
    "window_start": "timestamp_ntz",
    "n_requests": "bigint",
}

_ADDRESS = {name: REQUEST_SCHEMA[name] for name in NAME_COLUMNS}


def deduplicate_requests(
    source: Topic, output_table: Table, options: StreamOptions
) -> StreamingQuery:
    """Append each parseable request once, however late its duplicates arrive. Requests with a null id are all kept.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines
    them map-side. A request is new if its first and last batch timestamps are equal.
    """
    parsed_df = (
        decode(subscribe(source, options), REQUEST_SCHEMA)
        .where("readable")
        .select(*REQUEST_SCHEMA)
    )
    flagged_df = (
        parsed_df.where(isnotnull("id"))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*REQUEST_SCHEMA)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    # Requests with a null id bypass the aggregation, so they add nothing to the state store.
    deduplicated_df = (
        flagged_df.where("is_new")
        .drop("is_new")
        .unionByName(parsed_df.where(isnull("id")))
    )
    return start_job(
        "drop resent requests",
        deduplicated_df,
        options,
        _make_append_handler(output_table),
        "update",
    )


def count_demand(
    source: Topic,
    output_table: Table,
    options: StreamOptions,
    watermark_delay: str = "30 minutes",
) -> StreamingQuery:
    """Count requests per city in one-hour windows sliding every 15 minutes, and append each window once.

    A window is finalized and its state evicted once event time is ``watermark_delay`` past its end.
    """
    # Filter out messages without a city only after aggregating, because they also advance the watermark.
    counts_df = (
        decode(subscribe(source, options), {"city": "string"})
        .select("city", to_instant("sent_at").alias("sent"))
        .withWatermark("sent", watermark_delay)
        .groupBy("city", window("sent", "1 hour", "15 minutes"))
        .agg(count("city").alias("n_requests"))
        .where(col("n_requests") > 0)
        .select(
            "city", from_instant("window.start").alias("window_start"), "n_requests"
        )
    )
    return start_job(
        "count demand", counts_df, options, _make_append_handler(output_table)
    )


class TopRequestedAddresses:
    """The most requested addresses, tracked in a persisted frequent-items sketch of at most ``capacity`` counters."""

    def __init__(self, spark: SparkSession, path: str, capacity: int = 2000):
        self._summary = SnapshotTable(spark, path)
        self.capacity = capacity

    def follow(self, source: Topic, options: StreamOptions) -> StreamingQuery:
        """Merge each batch into the sketch."""
        addresses_df = (
            decode(subscribe(source, options), _ADDRESS)
            .where(filled(NAME_COLUMNS))
            .select(*NAME_COLUMNS)
        )
        return start_job("busiest addresses", addresses_df, options, self._update)

    def read(self, min_share: float = 0.001) -> DataFrame:
        """Return addresses guaranteed to have at least ``min_share`` of requests. Undercounts by less than n_total / capacity."""
        n_total = self._summary.facts().get("n_total", 0)
        counters_df = (
            self._summary.read()
            if n_total
            else create_small_dataframe(
                self._summary.spark, {**_ADDRESS, "n": "bigint"}
            )
        )
        frequent_df = counters_df.where(
            col("n") >= min_share * n_total
        ).withColumnRenamed("n", "approx_requests")
        return frequent_df.withColumn("n_total", lit(n_total).cast("bigint"))

    def _update(self, batch: Batch) -> dict[str, int]:
        metadata = self._summary.facts()
        if metadata.get("delivery") == batch.delivery:
            return {"counted": 0}
        batch_counts = pin(
            batch.rows.groupBy(*NAME_COLUMNS).agg(count("*").alias("n")),
            n_requests=F.sum("n"),
        )
        n_requests = batch_counts.totals["n_requests"] or 0
        counts_df = (
            batch_counts.frame.unionByName(self._summary.read())
            if metadata
            else batch_counts.frame
        )
        updated_metadata = {
            "delivery": batch.delivery,
            "n_total": metadata.get("n_total", 0) + n_requests,
        }
        self._summary.replace(
            summarize_frequent_items(counts_df, NAME_COLUMNS, self.capacity),
            updated_metadata,
        )
        return {"counted": n_requests}


def _make_append_handler(table: Table) -> Callable[[Batch], dict[str, int]]:
    def append_batch(batch: Batch) -> dict[str, int]:
        # Force evaluation: Spark commits state only for computed batches, and the table skips batches already written.
        with cached(batch.rows) as batch_df:
            return {
                "appended": (
                    table.append(batch_df, batch.delivery) if batch_df.count() else 0
                )
            }

    return append_batch
