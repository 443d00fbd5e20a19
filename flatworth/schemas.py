"""Message and table schemas, and validation limits."""

from collections.abc import Mapping

# Ordered mapping of column names to Spark types.
Fields = Mapping[str, str]

NAME_COLUMNS = ("city", "street")
# Default features for a listings table with no extra columns. Every model is saved with its own feature list.
FEATURES = ("floor", "rooms", "city_index", "street_index")
# Columns of a listings table that are not attributes of the flat.
METADATA_COLUMNS = ("key", "created_at")
# Optional column in a table's files that stores each listing's training split bucket.
SPLIT_BUCKET_COLUMN = "_split_bucket"

FLAT_SCHEMA = {"city": "string", "street": "string", "floor": "int", "rooms": "int"}
PRICED_FLAT_SCHEMA = {**FLAT_SCHEMA, "price": "bigint"}

# The message envelope shared by all topics, followed by the JSON payload schemas of the three topics.
MESSAGE_SCHEMA = {
    "msg_offset": "bigint",
    "msg_key": "string",
    "payload": "string",
    "sent_at": "timestamp_ntz",
}
LISTING_SCHEMA = {"id": "bigint", **PRICED_FLAT_SCHEMA}
REQUEST_SCHEMA = {"id": "bigint", **FLAT_SCHEMA}
REPLY_SCHEMA = {"id": "bigint", "prediction": "double"}

STORED_LISTING_SCHEMA = {**PRICED_FLAT_SCHEMA, "created_at": "date"}
STORED_REPLY_SCHEMA = {"id": "string", "prediction": "bigint", "created_at": "date"}
TRACED_REPLY_SCHEMA = {
    **STORED_REPLY_SCHEMA,
    "request_offset": "bigint",
    "model_id": "bigint",
    "exact_prediction": "double",
}
QUARANTINE_SCHEMA = {
    "topic": "string",
    "msg_offset": "bigint",
    "field": "string",
    "reason": "string",
    "payload": "string",
}

# Maximum length of text columns in code points, and the expected range (inclusive) of each numeric column.
MAX_NAME_LENGTH = 100
EXPECTED_RANGES = {"floor": (1, 20), "rooms": (1, 5), "price": (1_000_000, 10_000_000)}


def quoted(name: str) -> str:
    """Quote a column name with backticks to escape special characters."""
    return "`" + name.replace("`", "``") + "`"


def ddl(fields: Fields) -> str:
    """Format ``fields`` as a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )
