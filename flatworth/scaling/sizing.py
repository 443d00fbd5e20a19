"""DataFrames with measured sizes, so that broadcasts and single-task sorts never rely on estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, count, octet_length, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from flatworth.frames import alias_columns
from flatworth.session import (
    get_broadcast_threshold,
    new_workspace_path,
    eager_shuffle_cleanup,
    ensure_checkpoint_dir,
    get_max_task_rows,
)

_BYTES_PER_VALUE = 16
_GROUPS_PER_TASK = 5


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to rescan, with upper bounds on its size and any collected metrics in ``totals``."""

    frame: DataFrame
    n_rows: int
    text_bytes: int = 0
    totals: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast threshold."""
        n_bytes = (
            self.text_bytes + self.n_rows * len(self.frame.columns) * _BYTES_PER_VALUE
        )
        return n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def fits_task(self) -> bool:
        """Whether all rows can be sorted in a single task."""
        return self.n_rows <= get_max_task_rows(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def view(self, frame: DataFrame) -> Measured:
        """Propagate these size bounds to a filter or projection of this DataFrame."""
        return Measured(frame, self.n_rows, self.text_bytes)

    def subset(self, frame: DataFrame) -> Measured:
        """Like :meth:`view`, but measure the subset if its parent is too large to broadcast, as the subset may fit."""
        return self.view(frame) if self.fits_broadcast else measure(frame)

    def derive(self, frame: DataFrame) -> Measured:
        """Attach size bounds to a derived DataFrame that has no more rows or text bytes than this one.

        The result stays lazy if this DataFrame is small. Otherwise it is checkpointed and measured,
        since it is expensive to recompute and may itself be small.
        """
        return (
            self.view(frame) if self.fits_task and self.fits_broadcast else pin(frame)
        )


def observe_metrics(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, Observation]:
    """Collect ``n_rows`` and the given aggregates during the next action, without an extra scan.

    Call this after the last shuffle, where Spark counts each partition once despite retries. The action
    must not be a JDBC or Kafka write, as those do not report observed metrics.
    """
    observation = Observation()
    return (
        frame.observe(observation, *alias_columns({"n_rows": count("*"), **totals})),
        observation,
    )


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint_frame` for large data: materialize as compressed Parquet and clean up shuffle files.

    Iterative jobs also need this. A checkpoint keeps Spark's size estimate, which every join multiplies, so after
    a dozen or so steps the estimate has so many digits that planning stalls. File scans use the actual size.
    """
    spark = frame.sparkSession
    path = new_workspace_path(spark, label)
    with eager_shuffle_cleanup(spark):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def repartition_by_size(frame: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Hash-partition by ``key`` unless the rows fit one task, using one partition per core or more as ``n_rows`` grows."""
    spark = frame.sparkSession
    if n_rows <= get_max_task_rows(spark):
        return frame
    min_partitions = math.ceil(n_rows / (_GROUPS_PER_TASK * get_max_task_rows(spark)))
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, min_partitions), key
    )


def pin(frame: DataFrame, **totals: Column) -> Measured:
    """Checkpoint the DataFrame, collecting its size and any ``totals`` in the same pass."""
    observed_df, observation = observe_metrics(
        frame, text_bytes=_variable_width_bytes(frame), **totals
    )
    return _build_sized_frame(checkpoint_frame(observed_df), observation.get)


def measure(frame: DataFrame, **totals: Column) -> Measured:
    """Measure a DataFrame without checkpointing it. Intended for plain scans of stored data."""
    row = frame.agg(
        *alias_columns(
            {"n_rows": count("*"), "text_bytes": _variable_width_bytes(frame), **totals}
        )
    ).first()
    return _build_sized_frame(frame, row.asDict())


def _build_sized_frame(frame: DataFrame, totals: Mapping[str, Any]) -> Measured:
    return Measured(frame, totals["n_rows"], totals["text_bytes"] or 0, totals)


def _variable_width_bytes(frame: DataFrame) -> Column:
    """Sum the byte lengths of all variable-width values. Nested values are measured as serialized JSON."""
    string_columns = []
    for column in frame.schema:
        if isinstance(column.dataType, StringType):
            string_columns.append(column.name)
        elif isinstance(column.dataType, ArrayType | MapType | StructType):
            string_columns.append(to_json(column.name))
    return F.sum(octet_length(concat_ws("", *string_columns)))
