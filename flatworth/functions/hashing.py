"""Deterministic hashes that depend only on a row's values, not on where or when it is read."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    octet_length,
    sha2,
    substring,
    xxhash64,
)


def percent_bucket(columns: Iterable[str]) -> Column:
    """Return a hash bucket from 0 to 99: the first 8 hex digits of the MD5 of the pipe-delimited values, modulo 100."""
    digest = md5(concat_ws("|", *_cast_to_strings(columns)))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def row_digest(columns: Iterable[str]) -> Column:
    """Return the SHA-256 of the values. Each is length-prefixed so that distinct rows never serialize identically."""
    colon, null_marker = lit(":"), lit("-")
    parts = [
        coalesce(concat(octet_length(text), colon, text), null_marker)
        for text in _cast_to_strings(columns)
    ]
    return sha2(concat(*parts), 256)


def key_hash(columns: Iterable[str]) -> Column:
    """Return a fixed-width hash of the key columns. Equal values of different integer types hash identically."""
    return xxhash64(*_cast_to_strings(columns))


def _cast_to_strings(columns: Iterable[str]) -> list[Column]:
    return [col(column).cast("string") for column in columns]
