"""Helpers for building small inputs and comparing results."""

import contextlib
import importlib
import io
import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flatworth.models.linear import Coefficients, LinearModel
from flatworth.operators.dictionary import LABEL_SCHEMA, Dictionary
from flatworth.schemas import Fields, ddl
from flatworth.session import BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from flatworth.sources.dataset import TABLES

BASE_TIMESTAMP = datetime(2025, 3, 31)

# With these settings, a few hundred rows exceed the broadcast and single-task sort thresholds.
TINY_LIMITS = {BROADCAST_BYTES_CONF: "2048", TASK_ROWS_CONF: "40"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise LookupError(
            "this test needs sample data; set TEST_DATA_DIR to the folder that holds sf0.001"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(fields: Fields, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, fields: Fields, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(fields, rows), ddl(fields))


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in TABLES.items():
        pq.write_table(
            make_arrow_table(fields, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_message(offset: int, payload: dict | str | None, minutes: float = 0) -> tuple:
    """Build a message row timestamped ``minutes`` after ``BASE_TIMESTAMP``."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return offset, None, text, BASE_TIMESTAMP + timedelta(minutes=minutes)


def make_constant_model(spark: SparkSession, price: float) -> LinearModel:
    """Build a model that predicts the same price for every flat."""
    return LinearModel(
        Coefficients.of(price, [0] * 4),
        Dictionary.of(frame(spark, LABEL_SCHEMA, [("city", "a", 0)])),
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each stage that runs during it."""
    context = spark.sparkContext._jsc.sc()

    def get_stages_by_id() -> dict:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        scala_stages = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        java_stages = getattr(
            spark._jvm, "scala.jdk.javaapi.CollectionConverters"
        ).asJava(scala_stages)
        return {stage.stageId(): stage for stage in java_stages}

    stages_before = get_stages_by_id()
    action()
    return [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id not in stages_before
    ]


def get_plan_sql(plan: Callable) -> str | None:
    """Return the reference SQL query for a plan, or None if it has none."""
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    rel: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a relative tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row, rel)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, rel: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-6)
    return actual == expected
