"""Detect skewed keys and isolate their rows.

Keys are represented as 64-bit hashes in ``HASHED_KEY_COLUMN``, so key sets have a known size. A hash collision
only sends a regular-sized group through the code path for oversized groups, which gives the same result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatworth.functions.hashing import key_hash
from flatworth.scaling.sizing import Measured, pin
from flatworth.session import get_max_task_rows

HASHED_KEY_COLUMN = "_key"


class GroupsBySize(NamedTuple):
    """Rows split into groups that fit in one task and oversized groups, if any."""

    ordinary: DataFrame
    oversized: DataFrame | None = None
    n_oversized_rows: int = 0


def split_oversized(frame: DataFrame | Measured, keys: Sequence[str]) -> GroupsBySize:
    """Split rows by group size. This scans the keys once, unless all rows are known to fit in one task."""
    if isinstance(frame, Measured):
        return (
            GroupsBySize(frame.frame)
            if frame.fits_task
            else split_oversized(frame.frame, keys)
        )
    group_sizes_df = frame.groupBy(key_hash(keys).alias(HASHED_KEY_COLUMN)).count()
    skewed_keys = pin(
        group_sizes_df.where(col("count") > get_max_task_rows(frame.sparkSession)),
        n_members=F.sum("count"),
    )
    if skewed_keys.n_rows == 0:
        return GroupsBySize(frame)
    oversized_df, regular_df = split_by_keys(frame, keys, skewed_keys)
    return GroupsBySize(regular_df, oversized_df, skewed_keys.totals["n_members"])


def split_by_keys(
    df: DataFrame, keys: Sequence[str], key_hashes: Measured
) -> tuple[DataFrame, DataFrame]:
    """Return the matched and unmatched rows, comparing hashed keys to ``HASHED_KEY_COLUMN`` in ``key_hashes``."""
    hashes_df = key_hashes.view(key_hashes.frame.select(HASHED_KEY_COLUMN)).for_join()
    join_condition = key_hash(keys) == col(HASHED_KEY_COLUMN)
    return df.join(hashes_df, join_condition, "semi"), df.join(
        hashes_df, join_condition, "anti"
    )
