"""Tables updated incrementally from the listings topic: current listings and hourly prices by city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from flatworth.functions.conditions import filled
from flatworth.functions.times import truncate_to_hour
from flatworth.operators.codec import decode
from flatworth.operators.listings import LISTING_KEY
from flatworth.operators.validation import build_completeness_rules
from flatworth.schemas import LISTING_SCHEMA
from flatworth.sources.merge_table import MergeTable
from flatworth.sources.tables import Table
from flatworth.sources.topics import Topic
from flatworth.streaming.intake import IngestSource, sorted_out
from flatworth.streaming.runner import Batch, StreamOptions, start_job, subscribe

_CURRENT_LISTING = {
    **LISTING_SCHEMA,
    "last_offset": "bigint",
    "first_sent_at": "timestamp_ntz",
    "last_sent_at": "timestamp_ntz",
    "n_messages": "bigint",
}
_CITY_HOUR = {
    "city": "string",
    "hour_start": "timestamp_ntz",
    "n_listings": "bigint",
    "total": "decimal(38,0)",
    "min_price": "bigint",
    "max_price": "bigint",
}


class CurrentListings:
    """One row per listing with its latest price by event time, regardless of message arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _CURRENT_LISTING, _merge_listings)

    def follow(
        self, source: Topic, quarantine: Table, options: StreamOptions
    ) -> StreamingQuery:
        """Upsert each batch of listings and quarantine incomplete messages."""
        sent_at = col("sent_at")
        offset = col("msg_offset")
        audit_columns = {
            "last_offset": offset,
            "first_sent_at": sent_at,
            "last_sent_at": sent_at,
            "n_messages": lit(1),
        }

        def upsert_batch(batch: Batch) -> dict[str, int]:
            with sorted_out(batch, quarantine) as (valid_df, n_rejected):
                return {
                    "written": self._table.merge(
                        valid_df.withColumns(audit_columns), batch.delivery
                    ),
                    "rejected": n_rejected,
                }

        return start_job(
            "upsert listings",
            IngestSource(
                source, LISTING_SCHEMA, build_completeness_rules(LISTING_SCHEMA)
            ).stream(options),
            options,
            upsert_batch,
        )

    def read(self) -> DataFrame:
        """Return the listings as of the last batch."""
        return self._table.read()


class HourlyCityPrices:
    """Listing counts and price statistics per city and event-time hour. Late messages update their original hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _CITY_HOUR, _merge_hourly_stats)

    def follow(self, source: Topic, options: StreamOptions) -> StreamingQuery:
        """Merge each batch into the hourly aggregates, skipping messages without a city or price."""
        schema = {name: LISTING_SCHEMA[name] for name in ("city", "price")}
        valid_df = decode(subscribe(source, options), schema).where(filled(schema))
        updates_df = valid_df.select(
            "city",
            truncate_to_hour("sent_at").alias("hour_start"),
            lit(1).alias("n_listings"),
            *(col("price").alias(name) for name in ("total", "min_price", "max_price")),
        )

        def merge_batch(batch: Batch) -> dict[str, int]:
            return {"written": self._table.merge(batch.rows, batch.delivery)}

        return start_job("hourly city prices", updates_df, options, merge_batch)

    def read(self) -> DataFrame:
        """Return the hourly statistics as of the last batch."""
        mean_price = (col("total").cast("double") / col("n_listings")).alias(
            "mean_price"
        )
        return self._table.read().select(
            "city", "hour_start", "n_listings", mean_price, "min_price", "max_price"
        )


def _merge_listings(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy(*LISTING_KEY).agg(
        F.max(struct("last_sent_at", "last_offset", "price")).alias("latest"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.sum("n_messages").alias("n_messages"),
    )
    return merged_df.select(*LISTING_KEY, "latest.*", "first_sent_at", "n_messages")


def _merge_hourly_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "hour_start").agg(
        F.sum("n_listings").alias("n_listings"),
        F.sum("total").alias("total"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
