"""Serialization and deserialization between typed columns and JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)

from flatworth.schemas import Fields, ddl

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_faulty",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode(df: DataFrame, fields: Fields, key: str | None = None) -> DataFrame:
    """Serialize ``fields``, in order, to a JSON ``payload`` with a ``msg_key`` column. Null fields are omitted."""
    return df.select(
        (col(key) if key else lit(None)).cast("string").alias("msg_key"),
        to_json(struct(*fields), {"ignoreNullFields": "true"}).alias("payload"),
    )


def decode(messages_df: DataFrame, fields: Fields) -> DataFrame:
    """Parse payloads into a ``readable`` flag and one column per field, keeping malformed messages. Supports streaming.

    A payload is readable if it is a well-formed JSON object; otherwise all its fields are null.
    A missing field or type mismatch sets only that field to null.
    """
    # The optimizer would inline a plain expression into each downstream filter. A generator is evaluated only once.
    record = explode_outer(
        F.filter(
            array(_parse_json("payload", fields)),
            lambda parsed: _is_parseable(parsed, fields),
        )
    )
    decoded_df = messages_df.withColumn("_record", record).select(
        "*", isnotnull("_record").alias("readable"), "_record.*"
    )
    return decoded_df.drop("_record", "_faulty")


def has_json_field(field: str) -> Column:
    """Check whether a well-formed payload has a non-null value of any type for ``field``."""
    return isnotnull(_parse_json("payload", {field: "string"})[field])


def _parse_json(json_col: Column | str, fields: Fields) -> Column:
    return from_json(json_col, f"{ddl(fields)}, _faulty string", _STRICT_JSON_OPTIONS)


def _is_parseable(parsed: Column, fields: Fields) -> Column:
    """Check JSON syntax by reparsing only corrupt records with string fields, since Spark also flags type mismatches."""
    reparsed = _parse_json(parsed["_faulty"], dict.fromkeys(fields, "string"))
    return isnotnull(parsed) & isnull(reparsed["_faulty"])
