"""Producer plans: build street lists and publish table rows to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, json_object_keys

from flatworth.operators.codec import decode
from flatworth.operators.street_feed import build_street_lists
from flatworth.plans.inputs import load_street_archive
from flatworth.schemas import LISTING_SCHEMA, REQUEST_SCHEMA, Fields
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_table
from flatworth.sources.topics import FolderTopic
from flatworth.streaming.publishing import send_listings, send_requests


def street_lists_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the street list for each name service call, falling back to the archive for failed calls."""
    return build_street_lists(
        read_table(spark, data_dir, "street_feed"), load_street_archive(spark, data_dir)
    )


def publish_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored listing, then read back and decode the messages."""
    topic = FolderTopic(spark, "listings", new_workspace_path(spark, "listings-topic"))
    send_listings(read_table(spark, data_dir, "flats"), topic)
    return _read_decoded_messages(topic, LISTING_SCHEMA)


def publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a price request for every stored flat, then read back and decode the messages."""
    topic = FolderTopic(spark, "requests", new_workspace_path(spark, "requests-topic"))
    send_requests(read_table(spark, data_dir, "flats"), topic)
    return _read_decoded_messages(topic, REQUEST_SCHEMA)


def _read_decoded_messages(topic: FolderTopic, schema: Fields) -> DataFrame:
    payload_keys = array_join(json_object_keys("payload"), ",").alias("members")
    return decode(topic.read(), schema).select("payload", payload_keys, *schema)
