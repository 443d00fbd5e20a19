"""Skew-aware left joins to lookup tables of any size with one row per join key.

Small tables are broadcast in full. For large tables, only the entries for hot keys are broadcast, and
rows that need no other entries are never shuffled. The remaining rows use a shuffle join in which no
key is hot. Null and unmatched keys can be hot keys like any other.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, struct, when

from flatworth.functions.conditions import filled
from flatworth.functions.hashing import key_hash
from flatworth.scaling.sizing import Measured, pin
from flatworth.scaling.skew import HASHED_KEY_COLUMN, split_by_keys
from flatworth.schemas import quoted
from flatworth.session import get_broadcast_threshold

_BYTES_PER_HOT_KEY = 256


class Lookup(NamedTuple):
    """A lookup table and the join key columns that uniquely identify its rows."""

    table: Measured
    on: list[str]

    @property
    def values(self) -> list[str]:
        """The non-key columns that the lookup adds."""
        return [column for column in self.table.frame.columns if column not in self.on]


def join_lookup(df: DataFrame, table: Measured, on: Sequence[str]) -> DataFrame:
    """Left join ``df`` to a lookup table. The added columns are null for unmatched keys."""
    return join_lookups(df, [Lookup(table, list(on))])


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join several lookups. ``df`` is scanned once if all tables are small, and at most three times otherwise."""
    large_lookups = [lookup for lookup in lookups if not lookup.table.fits_broadcast]
    joined_df = _join_large_lookups(df, large_lookups) if large_lookups else df
    for table, on in lookups:
        if table.fits_broadcast:
            joined_df = joined_df.join(table.for_join(), on, "left")
    return joined_df.select(
        *map(quoted, df.columns),
        *(column for lookup in lookups for column in lookup.values),
    )


def _join_large_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    hashes_df = df.select(
        explode(array(*(key_hash(lookup.on) for lookup in lookups))).alias(
            HASHED_KEY_COLUMN
        )
    )
    key_counts = pin(
        hashes_df.groupBy(HASHED_KEY_COLUMN).count(), n_uses=F.sum("count")
    )
    max_hot_keys = max(
        1, get_broadcast_threshold(df.sparkSession) // _BYTES_PER_HOT_KEY
    )
    if key_counts.n_rows <= max_hot_keys:
        return _join_entries_for_keys(key_counts, df, lookups)

    hot_keys = pin(
        key_counts.frame.where(
            col("count") > key_counts.totals["n_uses"] / max_hot_keys
        ).select(HASHED_KEY_COLUMN)
    )
    joined_df = _join_entries_for_keys(hot_keys, df, lookups)
    hot_flags = [f"_busy_{index}" for index in range(len(lookups))]
    for flag, lookup in zip(hot_flags, lookups):
        joined_df = joined_df.join(
            hot_keys.view(hot_keys.frame.toDF(flag)).for_join(),
            key_hash(lookup.on) == col(flag),
            "left",
        )

    cold_df = joined_df.where(~filled(hot_flags))
    composite_hash = key_hash([column for lookup in lookups for column in lookup.on])
    for flag, lookup in zip(hot_flags, lookups):
        # A row may be hot for this lookup but cold for another. Salt hot keys with a hash of all keys to avoid skew.
        salted_df = cold_df.withColumn(
            "_route", when(isnull(flag), key_hash(lookup.on)).otherwise(composite_hash)
        )
        cold_df = _fill_by_shuffle_join(salted_df, lookup)
    return joined_df.where(filled(hot_flags)).unionByName(cold_df)


def _join_entries_for_keys(
    keys: Measured, df: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    for table, on in lookups:
        entries_df, _ = split_by_keys(table.frame, on, keys)
        df = df.join(pin(entries_df).for_join(), on, "left")
    return df


def _fill_by_shuffle_join(salted_df: DataFrame, lookup: Lookup) -> DataFrame:
    entries_df = lookup.table.frame.select(
        *lookup.on,
        key_hash(lookup.on).alias("_route"),
        struct(*lookup.values).alias("_entry"),
    )
    coalesced = {
        column: coalesce(column, f"_entry.{column}") for column in lookup.values
    }
    return (
        salted_df.join(entries_df, [*lookup.on, "_route"], "left")
        .withColumns(coalesced)
        .drop("_route", "_entry")
    )
