"""An incremental job that maintains the raw, cleaned and mart layers.

Writes to each layer are idempotent, so replaying a batch that failed between layers completes the remaining ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from flatworth.frames import cached, union_all
from flatworth.functions.hashing import key_hash
from flatworth.operators.codec import decode
from flatworth.operators.listings import LISTING_KEY, validate_and_clean
from flatworth.operators.validation import (
    ValidationRule,
    filter_valid,
    build_completeness_rules,
    rejected,
)
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.quantiles import compute_exact_quantiles
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import (
    Measured,
    checkpoint_frame,
    pin,
    repartition_by_size,
)
from flatworth.scaling.skew import HASHED_KEY_COLUMN, split_by_keys
from flatworth.schemas import (
    LISTING_SCHEMA,
    MESSAGE_SCHEMA,
    NAME_COLUMNS,
    PRICED_FLAT_SCHEMA,
)
from flatworth.sources.merge_table import MergeTable
from flatworth.sources.tables import ParquetTable, SnapshotTable
from flatworth.sources.topics import Topic
from flatworth.streaming.runner import Batch, StreamOptions, start_job, subscribe

_CLEANED_LISTING = {
    "source": "string",
    **LISTING_SCHEMA,
    "sent_at": "timestamp_ntz",
    "msg_offset": "bigint",
}
_REJECTED_RECORD = {
    "source": "string",
    "field": "string",
    "reason": "string",
    "msg_offset": "bigint",
    "payload": "string",
}
_PRICE_STATS = {
    "n_listings": "bigint",
    "n_streamed": "bigint",
    "mean_price": "double",
    "median_price": "double",
}


class LayeredListings:
    """A raw table for each source, one ``cleaned`` table of current listings, and a price mart by address."""

    def __init__(self, spark: SparkSession, path: str):
        self.raw_flats = SnapshotTable(spark, f"{path}/raw/flats")
        self.raw_messages = ParquetTable(spark, f"{path}/raw/messages", MESSAGE_SCHEMA)
        self.cleaned = MergeTable(
            spark, f"{path}/cleaned", _CLEANED_LISTING, _deduplicate_listings
        )
        self._rejected_flats = SnapshotTable(spark, f"{path}/rejected/flats")
        self._rejected_messages = ParquetTable(
            spark, f"{path}/rejected/messages", _REJECTED_RECORD
        )
        self._ranked_flats = SnapshotTable(spark, f"{path}/ranked/flats")
        mart_schema = {
            **dict.fromkeys(NAME_COLUMNS, "string"),
            "batch_id": "bigint",
            **_PRICE_STATS,
        }
        self._mart = MergeTable(spark, f"{path}/mart", mart_schema, _get_latest_prices)

    def follow(
        self, flats_df: DataFrame, source: Topic, options: StreamOptions
    ) -> StreamingQuery:
        """Run the initial load of ``flats_df`` if needed, then stream ``source`` through all layers."""
        if not self._rejected_flats.facts():
            self._load_flats(flats_df)
        return start_job(
            "data layers", subscribe(source, options), options, self._load_batch
        )

    def mart(self) -> DataFrame:
        """Return the total and streamed listing counts and the mean and median price for each address."""
        return self._mart.read().drop("batch_id")

    def rejected(self) -> DataFrame:
        """Return the rejected rows and messages, each with its ``source``, ``field`` and ``reason``."""
        return union_all([self._rejected_messages.read(), self._rejected_flats.read()])

    def _load_flats(self, flats_df: DataFrame) -> None:
        """Run the initial load. Rejected rows are written last, so their table also serves as the completion marker."""
        self.raw_flats.replace(flats_df)
        rules = [
            ValidationRule(name, "missing", isnull(name)) for name in PRICED_FLAT_SCHEMA
        ]
        validated_df = validate_and_clean(
            self.raw_flats.read().withColumn("payload", lit(None)), rules
        ).drop("payload")
        validated_df = validated_df.withColumn("source", lit("flats"))
        null_message_cols = dict.fromkeys(["id", "sent_at", "msg_offset"], lit(None))
        listings_df = (
            filter_valid(validated_df).select("source", *PRICED_FLAT_SCHEMA).distinct()
        )
        self.cleaned.add_final(listings_df.withColumns(null_message_cols), "flats")
        median_candidates_df = self._stored_prices().where(col("off_centre") <= 1)
        self._mart.merge(
            _aggregate_address_prices(
                median_candidates_df, self._listings_from("messages"), batch_id=-1
            ),
            "flats",
        )
        self._rejected_flats.replace(rejected(validated_df))

    def _load_batch(self, batch: Batch) -> dict[str, int]:
        n_messages = self.raw_messages.append(batch.rows, batch.delivery)
        validated_df = validate_and_clean(
            decode(
                repartition_by_size(batch.rows, n_messages, "msg_offset"),
                LISTING_SCHEMA,
            ),
            build_completeness_rules(LISTING_SCHEMA),
        )
        with cached(validated_df.withColumn("source", lit("messages"))) as messages:
            n_rejected = self._rejected_messages.append(
                rejected(messages), batch.delivery
            )
            self.cleaned.merge(filter_valid(messages), batch.delivery)
            affected_keys = pin(
                filter_valid(messages)
                .select(key_hash(NAME_COLUMNS).alias(HASHED_KEY_COLUMN))
                .distinct()
            )
        # A median cannot be updated incrementally, so recompute the aggregates for the addresses in this batch.
        streamed_df, _ = split_by_keys(
            self._listings_from("messages"), NAME_COLUMNS, affected_keys
        )
        streamed_df = checkpoint_frame(streamed_df)
        rank_bounds = pin(
            streamed_df.groupBy(key_hash(NAME_COLUMNS).alias("address_hash")).agg(
                (count("*") + 1).alias("reach")
            )
        )
        stored_df = join_lookup(self._stored_prices(), rank_bounds, ["address_hash"])
        median_candidates_df = checkpoint_frame(
            stored_df.where(col("off_centre") <= col("reach"))
        )
        self._mart.merge(
            _aggregate_address_prices(
                median_candidates_df, streamed_df, batch.batch_id
            ),
            batch.delivery,
        )
        return {
            "messages": n_messages,
            "rejected": n_rejected,
            "addresses": affected_keys.n_rows,
        }

    def _listings_from(self, source: str) -> DataFrame:
        return (
            self.cleaned.read()
            .where(col("source") == source)
            .select(*NAME_COLUMNS, "price")
        )

    def _stored_prices(self) -> DataFrame:
        """Return the ranked prices of the cleaned flats. These rows are immutable, so they are ranked only once."""
        if not self._ranked_flats.facts():
            self._ranked_flats.replace(_rank_prices(self._listings_from("flats")))
        return self._ranked_flats.read()


def _deduplicate_listings(rows: DataFrame) -> DataFrame:
    """Keep the latest record per listing and source. Stored flats have no ID, so their key includes the price."""
    grouped = rows.groupBy(
        *LISTING_KEY, "source", when(col("source") == "flats", col("price"))
    )
    latest_df = grouped.agg(
        F.max(struct("sent_at", "msg_offset", "price")).alias("latest")
    )
    return latest_df.select("source", *LISTING_KEY, "latest.*")


def _rank_prices(flats_df: DataFrame) -> DataFrame:
    """Rank prices within each address and add the address's row count and price total.

    ``off_centre`` is the absolute difference between the number of rows ranked below and above each price.
    """
    # The leading hash lets Spark sort on a single number instead of comparing strings.
    ranked_df = with_running(
        Measured(
            flats_df.withColumn("address_hash", key_hash(NAME_COLUMNS)),
            flats_df.count(),
        ),
        ["address_hash", *NAME_COLUMNS],
        ["price"],
        n_below=RunningAggregate.count("before"),
        n_stored=RunningAggregate.count("all"),
        stored_total=RunningAggregate("sum", col("price").cast("double"), "all"),
    )
    return ranked_df.withColumn(
        "off_centre", F.abs(2 * col("n_below") + 1 - col("n_stored"))
    ).drop("n_below")


def _aggregate_address_prices(
    median_candidates_df: DataFrame, streamed_df: DataFrame, batch_id: int
) -> DataFrame:
    """Compute each address's mart row from all its streamed listings and its stored prices near the median.

    With n streamed listings, a stored price with ``off_centre`` above n + 1 cannot cross the median. There are
    equally many such prices on each side, so excluding them does not change the median.
    """
    streamed_cols = {
        "streamed_total": col("price").cast("double"),
        "n_streamed": lit(1),
    }
    aggregations = {
        "n_stored": F.max,
        "stored_total": F.max,
        **dict.fromkeys(streamed_cols, F.sum),
    }
    listings_df = union_all(
        [median_candidates_df, streamed_df.withColumns(streamed_cols)]
    ).fillna(0, list(aggregations))
    stats_df = compute_exact_quantiles(
        listings_df, NAME_COLUMNS, "price", {"median_price": 0.5}, aggregations
    )
    n_listings = col("n_stored") + col("n_streamed")
    total_price = col("stored_total") + col("streamed_total")
    return stats_df.withColumns(
        {
            "batch_id": lit(batch_id),
            "n_listings": n_listings,
            "mean_price": total_price / n_listings,
        }
    )


def _get_latest_prices(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*NAME_COLUMNS)
        .agg(F.max(struct("batch_id", *_PRICE_STATS)).alias("newest"))
        .select(*NAME_COLUMNS, "newest.*")
    )
