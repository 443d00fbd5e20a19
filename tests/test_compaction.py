"""Tests that compaction rewrites a table's files without changing its rows."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from flatworth.errors import ConfigurationError, WriteFailedError
from flatworth.sources.compaction import compact
from flatworth.sources.day_files import DayPartitionFiles
from flatworth.sources.tables import ParquetTable
from tests.support import make_arrow_table, assert_same_rows, frame

FIELDS = {"price": "bigint", "created_at": "date"}
QUIET, BUSY, BUSIER = (date(2025, 4, day) for day in (1, 2, 3))
BATCH_ROWS = [(None, BUSY), (5, BUSIER), (5, BUSIER)]
ROWS = [(1, QUIET), *BATCH_ROWS * 3]


def open_table(spark, path, fields=FIELDS):
    return ParquetTable(spark, str(path), fields, ["created_at"])


def patch_before_commit(monkeypatch, hook):
    original_commit = DayPartitionFiles.hand_over
    monkeypatch.setattr(
        DayPartitionFiles,
        "hand_over",
        lambda self, run: [hook(self), original_commit(self, run)][1],
    )


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with one file in the ``QUIET`` partition and three in each of the others."""
    table = open_table(spark, tmp_path / "the table")
    table.append(frame(spark, FIELDS, ROWS[:1]))
    for batch_id in range(3):
        table.append(frame(spark, FIELDS, BATCH_ROWS).coalesce(1), f"job-{batch_id}")
    return table


def test_rewrites_only_fragmented_partitions_and_is_idempotent(spark, table):
    snapshot_df = table.freeze(QUIET)
    assert compact(table) == (2, 7, 3)
    files = set(table.read().inputFiles())
    assert len(files) == 3 and len(files.intersection(snapshot_df.inputFiles())) == 1
    assert compact(table) == (0, 3, 3) and set(table.read().inputFiles()) == files
    for df in (table.read(), snapshot_df, spark.read.parquet(table.root.uri)):
        assert_same_rows(df, ROWS)
    assert_same_rows(table.freeze(BUSIER), [(5, BUSIER)] * 6)


def test_replayed_batch_is_ignored_and_new_batch_is_compacted(spark, table):
    compact(table)
    reopened_table = open_table(spark, table.root.uri)
    reopened_table.append(frame(spark, FIELDS, BATCH_ROWS), "job-2")
    assert_same_rows(table.read(), ROWS)
    reopened_table.append(frame(spark, FIELDS, [(7, BUSY)]), "job-3")
    assert compact(table) == (1, 4, 3)
    assert_same_rows(table.read(), [*ROWS, (7, BUSY)])


def test_interrupted_compaction_preserves_rows_and_resumes(table, monkeypatch):
    def fail_on_busy_partition(partition):
        if partition.folder.name.endswith(str(BUSY)):
            raise OSError("made up for the test")

    patch_before_commit(monkeypatch, fail_on_busy_partition)
    with pytest.raises(OSError):
        compact(table)
    monkeypatch.undo()
    assert_same_rows(table.read(), ROWS)
    assert compact(table) == (1, 5, 3)
    assert_same_rows(table.read(), ROWS)


def test_preserves_concurrent_appends(spark, table, monkeypatch):
    patch_before_commit(
        monkeypatch,
        lambda partition: table.append(frame(spark, FIELDS, BATCH_ROWS), "job-3"),
    )
    assert compact(table).days_rewritten == 2
    assert_same_rows(table.read(), ROWS + BATCH_ROWS)


@pytest.mark.parametrize("meanwhile", [True, False])
def test_backfill_replaces_compacted_files(spark, table, monkeypatch, meanwhile):
    def backfill():
        table.replace_partitions(frame(spark, FIELDS, [(9, BUSIER)]))

    if meanwhile:
        patch_before_commit(
            monkeypatch,
            lambda partition: partition.folder.name.endswith(str(BUSIER))
            and backfill(),
        )
    assert compact(table).days_rewritten == (1 if meanwhile else 2)
    if not meanwhile:
        backfill()
    assert_same_rows(table.read(), [(1, QUIET), *[(None, BUSY)] * 3, (9, BUSIER)])


def test_preserves_externally_written_rows_and_columns(table):
    external_data = make_arrow_table({"price": "bigint", "area": "double"}, [(8, 41.5)])
    pq.write_table(external_data, f"{table.root.uri}/created_at={QUIET}/areas.parquet")
    assert compact(table) == (3, 8, 3)
    partition_df = table.with_stored_columns().read().where(f"created_at = '{QUIET}'")
    assert_same_rows(partition_df.select("price", "area"), [(1, None), (8, 41.5)])


def test_splits_and_merges_files_to_match_target_size(spark, tmp_path):
    rng = random.Random(1)
    table = open_table(spark, tmp_path)
    rows = [(rng.getrandbits(62), BUSY) for _ in range(10_000)]
    table.append(frame(spark, FIELDS, rows))
    for target_bytes in (3_000, 30_000):
        assert compact(table, target_bytes).days_rewritten == 1
        sizes = table.days()[0].sizes()
        assert all(target_bytes / 2 <= size <= 2 * target_bytes for size in sizes)
    assert_same_rows(table.read(), rows)


def test_invalid_compaction_preserves_rows_and_missing_table_is_noop(
    spark, table, tmp_path
):
    with pytest.raises(ConfigurationError):
        compact(ParquetTable(spark, str(tmp_path / "flat"), FIELDS))
    with pytest.raises(WriteFailedError):
        compact(table, target_bytes=200)
    assert_same_rows(table.read(), ROWS)
    assert compact(open_table(spark, tmp_path / "absent")) == (0, 0, 0)
