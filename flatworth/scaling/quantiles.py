"""Exact per-group quantiles that, unlike Spark's ``percentile``, avoid holding a large group in one task's memory.

Regular-sized groups are sorted. Large groups avoid a full shuffle: the first pass builds a histogram
with narrow bins, and the second examines individual values only in bins that contain a target rank.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from flatworth.frames import union_all
from flatworth.functions.hashing import key_hash
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import checkpoint_frame, pin
from flatworth.scaling.skew import HASHED_KEY_COLUMN, split_by_keys, split_oversized
from flatworth.session import get_max_task_rows

_RANK_AGGREGATES = {
    "_n_below": RunningAggregate("sum", "n_rows", "before"),
    "_n_all": RunningAggregate("sum", "n_rows", "all"),
}

# Bins are log-scaled, each about 1.6% wide. Fewer than 100,000 of them cover the entire range of doubles.
_BINS_PER_LOG_UNIT = 64


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Mapping[str, Callable[[str], Column]] | None = None,
    large_groups: bool = False,
) -> DataFrame:
    """Compute ``n_rows``, any ``extra_aggs`` and exact quantiles per group. ``value_col`` must be non-null.

    ``probabilities`` maps each output column to its probability p; the quantile is linearly interpolated at the
    zero-based rank p * (n_rows - 1). ``extra_aggs`` maps additional columns to ``F.sum``, ``F.min`` or ``F.max``.
    Set ``large_groups`` to treat every group as large and skip the passes that detect oversized groups.
    """
    agg_funcs = {"n_rows": F.sum, **(extra_aggs or {})}
    weighted_df = df.withColumn("n_rows", lit(1)).select(*keys, value_col, *agg_funcs)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    summary_exprs = [
        *agg_exprs,
        *(
            _interpolate_quantile(value_col, p).alias(name)
            for name, p in probabilities.items()
        ),
    ]

    ranked_dfs, large_df = [], weighted_df
    if not large_groups:
        regular_df, large_df, _ = split_oversized(weighted_df, keys)
        ranked_dfs.append(_rank_with_window(regular_df, keys, value_col))
    if large_df is not None:
        ranked_dfs.append(
            _rank_with_bins(
                large_df, keys, value_col, probabilities.values(), agg_exprs
            )
        )
    return union_all(
        ranked_df.groupBy(*keys).agg(*summary_exprs) for ranked_df in ranked_dfs
    )


def _rank_with_window(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.withColumns(
        {name: agg.over(keys, [value_col]) for name, agg in _RANK_AGGREGATES.items()}
    )


def _rank_with_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Iterable[float],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Rank values, collapsing each bin without a target rank into one weighted row. Target ranks are unaffected."""
    bin_keys = [*keys, "_cell"]
    binned_df = df.withColumn(
        "_cell",
        floor(
            signum(value_col) * log1p(F.abs(col(value_col) * 1.0)) * _BINS_PER_LOG_UNIT
        ),
    )
    histogram_df = checkpoint_frame(
        binned_df.groupBy(*bin_keys).agg(
            F.min(value_col).alias(value_col),
            F.max(value_col).alias("_top"),
            *agg_exprs
        )
    )

    start_rank = col("_n_below")
    end_rank = col("_n_below") + col("n_rows")
    has_target_rank = exists(
        array(*map(_quantile_rank, probabilities)),
        lambda rank: (rank > start_rank - 1) & (rank < end_rank),
    )
    target_bins_df = _rank_with_window(histogram_df, keys, value_col).where(
        (col(value_col) < col("_top")) & has_target_rank
    )
    target_hashes = pin(
        target_bins_df.select(key_hash(bin_keys).alias(HASHED_KEY_COLUMN), "n_rows"),
        fullest=F.max("n_rows"),
    )

    target_rows_df, _ = split_by_keys(binned_df, bin_keys, target_hashes)
    _, other_bins_df = split_by_keys(histogram_df, bin_keys, target_hashes)
    merged_df = (
        target_rows_df.groupBy(*keys, value_col)
        .agg(*agg_exprs)
        .unionByName(other_bins_df.drop("_cell", "_top"))
    )
    if (target_hashes.totals["fullest"] or 0) <= get_max_task_rows(df.sparkSession):
        return _rank_with_window(merged_df, keys, value_col)
    return with_running(pin(merged_df), keys, [value_col], **_RANK_AGGREGATES)


def _quantile_rank(share: float) -> Column:
    return (col("_n_all") - 1) * float(share)


def _interpolate_quantile(value_col: str, share: float) -> Column:
    rank = _quantile_rank(share)
    n_below = col("_n_below")
    value = col(value_col).cast("double")
    low = F.max(when(n_below <= floor(rank), value))
    high = F.max(when(n_below <= ceil(rank), value))
    return low + (high - low) * (F.max(rank) % 1)
