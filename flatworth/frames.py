"""Helpers for building DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatworth.schemas import Fields, ddl


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def conform_to_schema(rows: DataFrame, fields: Fields) -> DataFrame:
    """Select, reorder and cast columns to match ``fields``."""
    return rows.to(StructType.fromDDL(ddl(fields)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, fields: Fields, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from a few rows, such as coefficients. Uses Arrow so that reads need no Python workers."""
    schema = StructType.fromDDL(ddl(fields))
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit, even after an error."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
