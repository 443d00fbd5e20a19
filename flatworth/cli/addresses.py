"""Resolve command-line addresses to topics and tables."""

from pyspark.sql import SparkSession

from flatworth.errors import ConfigurationError
from flatworth.schemas import STORED_LISTING_SCHEMA, STORED_REPLY_SCHEMA
from flatworth.sources.database import Database, DatabaseTable
from flatworth.sources.tables import Table, listings_table, replies_table
from flatworth.sources.topics import FolderTopic, KafkaTopic, Topic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://HOST:PORT/NAME`` or in a directory."""
    prefix, _, topic_name = address.rstrip("/").rpartition("/")
    if not address.startswith("kafka://"):
        return FolderTopic(spark, topic_name, address)
    if not prefix.startswith("kafka://"):
        raise ConfigurationError(
            f"{address} names no topic; write kafka://HOST:PORT/NAME"
        )
    return KafkaTopic(spark, topic_name, prefix.removeprefix("kafka://"))


def open_listings(
    spark: SparkSession, address: str, with_further_columns: bool = False
) -> Table:
    """Open the listings table at ``db:NAME`` or in a directory, whose files may have extra feature columns."""
    if address.startswith("db:"):
        return DatabaseTable(
            spark,
            Database.from_environment(),
            address.removeprefix("db:"),
            STORED_LISTING_SCHEMA,
        )
    table = listings_table(spark, address)
    return table.with_stored_columns() if with_further_columns else table


def open_replies(spark: SparkSession, address: str) -> Table:
    """Open the replies table at ``db:NAME`` or in a directory. The latter also stores request and model lineage."""
    if address.startswith("db:"):
        return DatabaseTable(
            spark,
            Database.from_environment(),
            address.removeprefix("db:"),
            STORED_REPLY_SCHEMA,
        )
    return replies_table(spark, address)
