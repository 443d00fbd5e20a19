"""Running sums, minima and maxima within groups that may be too large for one task.

A window function sorts each group in a single task, so only regular-sized groups use one directly.
Oversized groups are range-partitioned into slices that are processed in parallel, and each slice's
results are then merged with the partial aggregates of the other slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from flatworth.scaling.sizing import Measured, checkpoint_frame
from flatworth.scaling.skew import split_oversized

SortOrder = Sequence[Column | str]

_ROWS_PER_SLICE = 2_000_000
_SLICE_GROUP_KEY = ["_slice", "_group"]
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda left, right: left + right,
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate ``function`` of ``value`` over the rows strictly before or after a row, or over its entire group."""

    function: Literal["sum", "min", "max"]
    value: Column | str
    span: Literal["before", "after", "all"]

    @classmethod
    def count(cls, span: Literal["before", "after", "all"]) -> RunningAggregate:
        """Create a row count aggregate. With span ``before``, this is the zero-based row number."""
        return cls("sum", lit(1), span)

    @property
    def total(self) -> Column:
        """The aggregate expression without a window."""
        return _AGGREGATES[self.function](self.value)

    def over(self, keys: Sequence[str], order: SortOrder) -> Column:
        """Build the window expression. Over an empty window frame, sum is 0 and min and max are null."""
        # Reverse the sort order to aggregate following rows: Spark takes quadratic time on shrinking window frames.
        window = Window.partitionBy(*keys).orderBy(
            *(map(desc, order) if self.span == "after" else order)
        )
        frame_end = Window.unboundedFollowing if self.span == "all" else -1
        result = self.total.over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return coalesce(result, lit(0)) if self.function == "sum" else result


def with_running(
    sized_frame: Measured,
    keys: Sequence[str],
    order: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns. ``order`` lists ascending expressions that must uniquely order each group."""
    return OrderedGroups.of(sized_frame, keys, order).with_running(**aggregates).rows()


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows split by group size and range-partitioned once, for reuse across chained :func:`with_running` steps."""

    keys: Sequence[str]
    order: SortOrder
    whole: DataFrame
    sliced: DataFrame | None = None
    n_slices: int = 0

    @classmethod
    def of(
        cls, sized_frame: Measured, keys: Sequence[str], order: SortOrder
    ) -> OrderedGroups:
        """Detect oversized groups and range-partition them into slices."""
        regular_df, oversized_df, n_rows = split_oversized(sized_frame, keys)
        if oversized_df is None:
            return cls(keys, order, regular_df)
        n_slices = max(
            2 * regular_df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_rows / _ROWS_PER_SLICE),
        )
        partitioned_df = oversized_df.repartitionByRange(n_slices, *keys, *order)
        # Range boundaries are sampled, so checkpoint to ensure both downstream plans see the same slices.
        sliced_df = checkpoint_frame(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        # Structs compare equal even with null fields, so wrapping the keys makes the join null-safe.
        return cls(
            keys,
            order,
            regular_df,
            sliced_df.withColumn("_group", struct(*keys)),
            n_slices,
        )

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregate columns."""
        window_exprs = {
            name: agg.over(self.keys, self.order) for name, agg in aggregates.items()
        }
        sliced_df = None if self.sliced is None else self._run_in_slices(aggregates)
        return replace(
            self, whole=self.whole.withColumns(window_exprs), sliced=sliced_df
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by the condition."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return the rows of all groups as one DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(*_SLICE_GROUP_KEY))
        )

    def _run_in_slices(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        slice_totals_df = self.sliced.groupBy(*_SLICE_GROUP_KEY).agg(
            *(agg.total.alias(name) for name, agg in aggregates.items())
        )
        cross_slice_df = slice_totals_df.withColumns(
            {
                name: replace(agg, value=name).over(["_group"], ["_slice"])
                for name, agg in aggregates.items()
            }
        )
        merge_exprs = {
            name: _MERGE_FUNCTIONS[agg.function](
                col(name), agg.over(_SLICE_GROUP_KEY, self.order)
            )
            for name, agg in aggregates.items()
            if agg.span != "all"
        }
        # Repartition explicitly: a group's rows compress so well that AQE would otherwise coalesce its slices.
        repartitioned_df = self.sliced.repartition(self.n_slices, *_SLICE_GROUP_KEY)
        return repartitioned_df.join(cross_slice_df, _SLICE_GROUP_KEY).withColumns(
            merge_exprs
        )
