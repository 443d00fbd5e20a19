"""Publish a DataFrame of flats to a topic as listings or price requests."""

import logging
import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from flatworth.operators.codec import encode
from flatworth.schemas import LISTING_SCHEMA, REQUEST_SCHEMA, Fields
from flatworth.sources.topics import Topic

log = logging.getLogger(__name__)


def send_listings(flats: DataFrame, topic: Topic) -> int:
    """Publish each row as a listing with a new id and return the number sent."""
    return _publish_flats(flats, topic, LISTING_SCHEMA)


def send_requests(flats: DataFrame, topic: Topic) -> int:
    """Publish each row, without its price, as a request with a new id and return the number sent."""
    return _publish_flats(flats, topic, REQUEST_SCHEMA)


def _publish_flats(flats: DataFrame, topic: Topic, schema: Fields) -> int:
    # monotonically_increasing_id restarts on every run. XOR with a random mask keeps ids
    # unique within a run and makes collisions across runs extremely unlikely.
    with_ids_df = flats.withColumn(
        "id", monotonically_increasing_id().bitwiseXOR(secrets.randbits(63))
    )
    n_sent = topic.send(encode(with_ids_df, schema))
    if n_sent:
        log.info("sent %d messages to %s", n_sent, topic.name)
    else:
        log.warning("the input is empty; nothing was sent to %s", topic.name)
    return n_sent
