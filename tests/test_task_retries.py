"""Tests that mid-task failures, such as executor loss, do not affect the rows written or the counts reported."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from flatworth.scaling.sizing import pin
from flatworth.sources.tables import ParquetTable, SnapshotTable
from tests.support import collect_rows

N_ROWS = 1000


@pytest.fixture
def unreliable_rows(spark):
    """Return a DataFrame whose tasks fail on their first attempt, after emitting all of their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this failure is made up for the test")

    return spark.range(N_ROWS, numPartitions=2).mapInArrow(fail_once, "id bigint")


def assert_each_row_once(df):
    assert collect_rows(df.agg(count("id"), count_distinct("id"))) == [(N_ROWS, N_ROWS)]


def test_pin_counts_each_row_once_after_task_retry(unreliable_rows):
    materialized = pin(unreliable_rows, total=F.sum("id"))
    assert (materialized.n_rows, materialized.totals["total"]) == (
        N_ROWS,
        sum(range(N_ROWS)),
    )
    assert_each_row_once(materialized.frame)


def test_append_writes_each_row_once_after_task_retry(spark, tmp_path, unreliable_rows):
    table = ParquetTable(spark, str(tmp_path), {"id": "bigint"})
    assert table.append(unreliable_rows) == N_ROWS
    assert_each_row_once(table.read())


def test_snapshot_replace_writes_each_row_once_after_task_retry(
    spark, tmp_path, unreliable_rows
):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.replace(unreliable_rows) == N_ROWS
    assert_each_row_once(table.read())
