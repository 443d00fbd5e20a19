"""Schema discovery for JSON payloads, including fields that are not in the declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_entries,
    schema_of_variant,
    try_parse_json,
)

from flatworth.functions.conditions import first_match
from flatworth.scaling.sizing import pin

# Maps each JSON type to the prefix of its Spark variant type name. Decimals and doubles fall back to "number".
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
    "integer": "BIGINT",
}


def profile_json_fields(
    messages: DataFrame, declared_fields: Iterable[str]
) -> DataFrame:
    """Compute the count, share and first offset of parseable messages per top-level ``member`` and ``json_type``."""
    payload_map = try_parse_json("payload").try_cast("map<string, variant>")
    parsed = messages.select(
        "msg_offset", explode(array(payload_map)).alias("members")
    ).where(isnotnull("members"))
    # Append a sentinel entry with a null key to each message so the same pass also counts the messages.
    entries = parsed.select(
        "msg_offset", inline(concat(map_entries("members"), array(lit(None))))
    )
    by_field_and_type = entries.groupBy(
        col("key").alias("member"), _json_type(col("value")).alias("json_type")
    )
    counts = pin(
        by_field_and_type.agg(
            count("*").alias("n_messages"), F.min("msg_offset").alias("first_offset")
        ),
        n_readable=F.max("n_messages"),
    )
    return counts.frame.where(isnotnull("member")).select(
        "member",
        "json_type",
        "n_messages",
        (col("n_messages") / counts.totals["n_readable"]).alias("share"),
        "first_offset",
        col("member").isin(*declared_fields).alias("is_declared"),
    )


def _json_type(value: Column) -> Column:
    spark_type = coalesce(schema_of_variant(value), lit("VOID"))
    return first_match(
        (spark_type.startswith(prefix), json_type)
        for json_type, prefix in _TYPE_NAMES.items()
    ).otherwise("number")
