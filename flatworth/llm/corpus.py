"""The document schema shared by all operators, and helpers for partitioning documents across tasks.

A corpus is a DataFrame with ``doc_id`` and ``text``. Other columns are ignored, regardless of their names.

* Row-wise operators return one row per input row, including rows with null or duplicate ids.
* Cross-document operators require ids. They drop rows with null ids and deduplicate by id, keeping the longest
  text and breaking ties by checksum.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatworth.llm.arrays import numbers, run_offsets
from flatworth.llm.texts import slice_batches
from flatworth.session import add_library_to_worker_path

GROUP_BYTES_CONF = "spark.flatworth.corpusGroupBytes"

Columns = Mapping[str, Any] | pa.Table

_GROUPS_PER_CORE = 8
_MIN_GROUP_BYTES = 1 << 18


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def precedence() -> Column:
    """Return the deduplication priority. Among rows that share an id, the one with the highest value is kept."""
    text_bytes = text_or_empty().cast("binary")
    return shiftleft(octet_length(text_bytes).cast("bigint"), 32) + crc32(text_bytes)


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``precedence`` for rows with a non-null id."""
    return (
        select_texts(docs)
        .where(col("doc_id").isNotNull())
        .withColumn("precedence", precedence())
    )


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id`` and a 0 or 1 ``label``, deterministically by id hash.

    Null ids, other label values and ids with conflicting labels are ignored.
    """
    typed_labels = labels.select(col("doc_id").cast("bigint"), col("label").cast("int"))
    valid_labels = typed_labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.where(col("label") == col("highest")).orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    return consistent_labels.limit(max_examples).select("doc_id", "label")


class DocumentGroups(NamedTuple):
    """Documents with non-null ids, bucketed by id hash so that each ``group`` fits in one task."""

    rows: DataFrame
    count: int


def assign_hash_groups(docs: DataFrame, for_all_cores: bool = True) -> DocumentGroups:
    """Assign hash groups based on corpus size. If ``for_all_cores`` is false, they are independent of the cluster."""
    df = select_docs_with_id(docs)
    n_groups = group_count(
        docs.sparkSession,
        df.agg(F.sum(octet_length("text") + 32)).first()[0] or 0,
        for_all_cores,
    )
    return DocumentGroups(
        df.withColumn("group", pmod(xxhash64("doc_id"), lit(n_groups)).cast("int")),
        n_groups,
    )


def group_count(spark: SparkSession, n_bytes: int, for_all_cores: bool = True) -> int:
    """Return the number of groups needed for each to fit in a task and, optionally, to keep all cores busy."""
    parallelism = min(
        _GROUPS_PER_CORE * spark.sparkContext.defaultParallelism,
        n_bytes // _MIN_GROUP_BYTES,
    )
    return max(
        1, math.ceil(n_bytes / group_bytes(spark)), parallelism if for_all_cores else 0
    )


def group_bytes(spark: SparkSession) -> int:
    """Return the target group size: the bytes of text that a task holds in memory at once."""
    return int(spark.conf.get(GROUP_BYTES_CONF, str(8 << 20)))


def deduplicate_group(group: pa.Table) -> pa.Table:
    """Return the highest-precedence row for each ``doc_id``, sorted by id."""
    ordered = group.sort_by([("doc_id", "ascending"), ("precedence", "descending")])
    first_indices = run_offsets(numbers(ordered["doc_id"]))[:-1]
    return (
        ordered if len(first_indices) == len(ordered) else ordered.take(first_indices)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, casting them to the types in ``ddl``."""
    schema = _ddl_to_arrow_schema(df.sparkSession, ddl)

    def apply_and_cast(batches):
        for columns in func(batches):
            yield from _table(columns, schema).to_batches()

    return df.mapInArrow(apply_and_cast, ddl)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to small batches of rows with a ``text`` column, without a shuffle."""
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    schema = _ddl_to_arrow_schema(df.sparkSession, ddl)
    return df.groupBy(key).applyInArrow(lambda table: _table(func(table), schema), ddl)


def map_cogroups(
    groups: DocumentGroups,
    other_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Cogroup on ``group`` and apply ``func`` to each group's deduplicated documents and ``other_df`` rows."""
    schema = _ddl_to_arrow_schema(other_df.sparkSession, ddl)
    cogrouped = groups.rows.groupBy("group").cogroup(other_df.groupBy("group"))
    return cogrouped.applyInArrow(
        lambda docs, other: _table(func(deduplicate_group(docs), other), schema), ddl
    )


def _ddl_to_arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    add_library_to_worker_path(spark)
    return to_arrow_schema(StructType.fromDDL(ddl))


def _table(columns: Columns, schema: pa.Schema) -> pa.Table:
    def cast_column(field: pa.Field):
        values = columns[field.name]
        is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    return pa.Table.from_arrays([cast_column(field) for field in schema], schema=schema)
