"""Listing message processing: the clean layer, price history and daily partition backfills.

Ids are not unique across producers, so listings use a composite key of id, city, street, floor and rooms.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    length,
    octet_length,
    struct,
)

from flatworth.frames import cached
from flatworth.functions.conditions import filled
from flatworth.functions.text import is_blank, normalize_padding
from flatworth.functions.times import to_calendar_date, timestamp_literal
from flatworth.operators.codec import decode
from flatworth.operators.validation import (
    ValidationRule,
    filter_valid,
    build_completeness_rules,
    rejected,
    screen,
    build_storage_rules,
)
from flatworth.scaling.running import OrderedGroups, RunningAggregate
from flatworth.scaling.sizing import pin
from flatworth.schemas import (
    LISTING_SCHEMA,
    MAX_NAME_LENGTH,
    NAME_COLUMNS,
    REQUEST_SCHEMA,
)
from flatworth.sources.tables import ParquetTable, SnapshotTable

log = logging.getLogger(__name__)

LISTING_KEY = list(REQUEST_SCHEMA)


def build_clean_layer(
    messages: DataFrame, clean_table: SnapshotTable, rejects_table: SnapshotTable
) -> None:
    """Overwrite ``clean_table`` with each listing's latest valid message, and ``rejects_table`` with rejects and reasons.

    A valid message has all six fields, a positive price, and names within the length limit after normalizing padding.
    """
    validated = validate_and_clean(
        decode(messages, LISTING_SCHEMA), build_completeness_rules(LISTING_SCHEMA)
    )
    with cached(validated.drop("msg_key", "readable")) as cached_df:
        n_rejected = rejects_table.replace(
            rejected(cached_df).select("msg_offset", "field", "reason", "payload")
        )
        listings = (
            filter_valid(cached_df)
            .groupBy(*LISTING_KEY)
            .agg(F.max(struct("sent_at", "msg_offset", "price")).alias("latest"))
            .select(
                "latest.msg_offset",
                *LISTING_KEY,
                "latest.price",
                to_calendar_date("latest.sent_at").alias("created_at"),
            )
        )
        n_listings = clean_table.replace(listings)
    log.info("cleaned layer: %d listings, %d messages rejected", n_listings, n_rejected)


def validate_and_clean(
    listings: DataFrame, base_rules: Sequence[ValidationRule]
) -> DataFrame:
    """Apply ``base_rules``, check for blank or overlong names and non-positive prices, then normalize name padding.

    Spark inlines the rules into every downstream filter, so they only normalize names that may be too long.
    """

    def is_too_long(name: str) -> Column:
        return (octet_length(name) > MAX_NAME_LENGTH) & (
            length(normalize_padding(name)) > MAX_NAME_LENGTH
        )

    rules = [
        *base_rules,
        *(ValidationRule(name, "empty", is_blank(name)) for name in NAME_COLUMNS),
        *(ValidationRule(name, "too_long", is_too_long(name)) for name in NAME_COLUMNS),
        ValidationRule("price", "not_positive", col("price") <= 0),
    ]
    return screen(listings, rules).withColumns(
        {name: normalize_padding(name) for name in NAME_COLUMNS}
    )


def build_price_history(messages: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history with ``valid_from`` and ``valid_to`` (null for the current version).

    Messages are ordered by event time rather than arrival order. Each price change starts a new version.
    """
    order_by = ["sent_at", "msg_offset"]
    events = pin(
        decode(messages, LISTING_SCHEMA)
        .where(filled(LISTING_SCHEMA))
        .select(*order_by, *LISTING_SCHEMA)
    )
    price_changes = (
        OrderedGroups.of(events, LISTING_KEY, order_by)
        .with_running(
            previous=RunningAggregate("max", struct(*order_by, "price"), "before"),
            post_no=RunningAggregate.count("before"),
            n_posts=RunningAggregate.count("all"),
        )
        .where(~equal_null("previous.price", "price"))
        .with_running(
            n_earlier=RunningAggregate.count("before"),
            next=RunningAggregate("min", struct("post_no", "sent_at"), "after"),
        )
    )
    return price_changes.rows().select(
        "msg_offset",
        *LISTING_SCHEMA,
        (col("n_earlier") + 1).alias("version_no"),
        col("sent_at").alias("valid_from"),
        col("next.sent_at").alias("valid_to"),
        (coalesce("next.post_no", "n_posts") - col("post_no")).alias("n_messages"),
    )


def backfill_days(
    messages: DataFrame,
    listings_table: ParquetTable,
    sent_from: datetime | None = None,
    sent_before: datetime | None = None,
) -> int:
    """Backfill the listings table from the messages in a time range and return the number of rows written.

    Every daily partition with a valid message in the range is overwritten, so the range
    should cover whole days. Other partitions are untouched, and the operation is idempotent.
    """
    validated = screen(
        decode(filter_by_sent_time(messages, sent_from, sent_before), LISTING_SCHEMA),
        build_storage_rules(),
    )
    return listings_table.replace_partitions(
        filter_valid(validated).withColumn("created_at", to_calendar_date("sent_at"))
    )


def filter_by_sent_time(
    messages: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the messages with ``sent_at`` in ``[start, end)``; ``None`` leaves that side unbounded."""
    if start is not None:
        messages = messages.where(col("sent_at") >= timestamp_literal(start))
    if end is not None:
        messages = messages.where(col("sent_at") < timestamp_literal(end))
    return messages
