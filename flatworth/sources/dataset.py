"""Read a dataset directory that contains one ``NAME.parquet`` file or directory per service table."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col

from flatworth.schemas import (
    MESSAGE_SCHEMA,
    STORED_LISTING_SCHEMA,
    STORED_REPLY_SCHEMA,
    ddl,
)
from flatworth.session import new_workspace_path
from flatworth.sources.paths import SharedPath
from flatworth.sources.topics import FILES_PER_BATCH, FolderTopic

_CSV_LINES = {"line_no": "bigint", "line_text": "string"}

TABLES = {
    "flats": STORED_LISTING_SCHEMA,
    "stored_replies": STORED_REPLY_SCHEMA,
    "listing_messages": MESSAGE_SCHEMA,
    "request_messages": MESSAGE_SCHEMA,
    "reply_messages": MESSAGE_SCHEMA,
    "street_feed": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "city_csv": _CSV_LINES,
    "street_csv": _CSV_LINES,
    "saved_models": {
        "model_id": "bigint",
        "saved_at": "timestamp_ntz",
        "reg_param": "double",
        "elastic_net_param": "double",
        "fit_intercept": "boolean",
        "intercept": "double",
        "coef_floor": "double",
        "coef_rooms": "double",
        "coef_city": "double",
        "coef_street": "double",
    },
    "model_labels": {
        "model_id": "bigint",
        "feature": "string",
        "category": "string",
        "category_index": "int",
    },
}
TOPIC_TABLES = {
    "listings": "listing_messages",
    "requests": "request_messages",
    "replies": "reply_messages",
}

_MIN_BYTES_PER_FILE = 256 << 10
_BYTES_PER_OFFSET_RANGE = 256 << 30


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(ddl(TABLES[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the retained messages of ``listings``, ``requests`` or ``replies``."""
    return read_table(spark, data_dir, TOPIC_TABLES[topic])


def replay_topic(
    spark: SparkSession, data_dir: str, topic: str, n_batches: int = 1
) -> FolderTopic:
    """Return a topic that replays retained messages, unordered, in roughly ``n_batches`` or more micro-batches.

    The table's files are streamed in place. If there are too few, the data is first copied into smaller files.
    """
    source_path = SharedPath(spark, table_path(data_dir, TOPIC_TABLES[topic]))
    if n_batches == 1:
        return FolderTopic(spark, topic, source_path.uri)
    messages = read_messages(spark, data_dir, topic)
    n_files = len(messages.inputFiles())
    if n_files < n_batches:
        read_parallelism = min(
            spark.sparkContext.defaultParallelism,
            source_path.size() // (n_batches * _MIN_BYTES_PER_FILE) + 1,
        )
        n_files = n_batches * read_parallelism
        source_path = SharedPath(spark, new_workspace_path(spark, f"replay-{topic}"))
        messages.write.option(
            "maxRecordsPerFile", math.ceil(messages.count() / n_files)
        ).parquet(source_path.uri)
    return FolderTopic(
        spark, topic, source_path.uri, min(n_files // n_batches, FILES_PER_BATCH)
    )


def replay_topic_in_order(
    spark: SparkSession, data_dir: str, topic: str, n_batches: int
) -> Iterator[FolderTopic]:
    """Replay retained messages to a new topic in ``n_batches`` or more offset ranges, yielding the topic after each.

    A stream that catches up between ranges reads each range as one micro-batch, which is the only ordering guarantee.
    Each range is a filter on the scan, so messages are never shuffled.
    """
    messages = read_messages(spark, data_dir, topic)
    offset = col("msg_offset")
    n_ranges = max(
        n_batches,
        SharedPath(spark, table_path(data_dir, TOPIC_TABLES[topic])).size()
        // _BYTES_PER_OFFSET_RANGE,
    )
    percentiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries, start_offset, max_offset = messages.agg(
        approx_percentile(offset, percentiles or [1.0]), F.min(offset), F.max(offset)
    ).first()
    target_topic = FolderTopic(
        spark,
        topic,
        new_workspace_path(spark, f"replay-{topic}"),
        files_per_batch=2**31 - 1,
    )
    for end_offset in sorted({*boundaries, max_offset}) if boundaries else []:
        target_topic.restore(messages.where(offset.between(start_offset, end_offset)))
        start_offset = end_offset + 1
        yield target_topic
