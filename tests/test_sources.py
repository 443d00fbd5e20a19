"""Tests for table and topic sources and sinks."""

import os
from datetime import UTC, date, datetime
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from flatworth.errors import EmptyInput, NotSaved
from flatworth.schemas import MESSAGE_SCHEMA, STORED_LISTING_SCHEMA
from flatworth.session import GRACE_SECONDS_CONF
from flatworth.sources.dataset import replay_topic_in_order, replay_topic
from flatworth.sources.merge_table import MergeTable
from flatworth.sources.paths import SharedPath
from flatworth.sources.tables import SnapshotTable, listings_table
from flatworth.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from flatworth.streaming.runner import StreamOptions, start_job
from tests.support import assert_same_rows, frame, make_message, collect_rows

KAFKA_RECORD = (
    "key binary, value binary, `partition` int, `offset` bigint, `timestamp` timestamp"
)
LISTINGS = [
    ("a ", "🏠" * 100, 1, 2, 2**40, date(2025, 3, 1)),
    ("", None, None, 0, -1, date(2025, 3, 2)),
    (None, None, None, None, None, date(2025, 3, 30)),
    (None, None, None, None, None, date(2025, 3, 30)),
]


def inject_failure(df):
    return df.where("raise_error('disk full') IS NULL")


def test_append_is_idempotent_per_delivery_id(spark, tmp_path):
    table = listings_table(spark, str(tmp_path / "with space"))
    df = frame(spark, STORED_LISTING_SCHEMA, LISTINGS)
    assert table.read().isEmpty()
    assert [
        table.append(df, "first"),
        table.append(df, "first"),
        table.append(df.limit(1)),
    ] == [4, 4, 1]
    assert_same_rows(table.read(), LISTINGS + LISTINGS[:1])


def test_retry_completes_interrupted_append(spark, tmp_path, monkeypatch):
    table = listings_table(spark, str(tmp_path))
    df = frame(spark, STORED_LISTING_SCHEMA, LISTINGS)
    with pytest.raises(Exception, match="disk full"):
        table.append(inject_failure(df), "only")
    original_rename = SharedPath._rename

    def fail_on_last_partition(path, source, destination):
        if "2025-03-30" in source.toString():
            raise OSError("connection lost")
        original_rename(path, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "_rename", fail_on_last_partition)
        table.append(df, "only")
    table.append(df, "only")
    assert_same_rows(table.read(), LISTINGS)


def test_bulk_load_uses_spark_commit_and_writes_one_file_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(SharedPath, "_rename")
    df = frame(spark, STORED_LISTING_SCHEMA, LISTINGS * 50).repartition(8)
    assert listings_table(spark, str(tmp_path)).append(df) == 200
    assert (
        len(list(tmp_path.glob("*/part-*"))) == 3
        and not (tmp_path / "_deliveries").exists()
    )


def test_stream_expires_only_delivery_records_from_current_run(spark, tmp_path):
    df = frame(spark, STORED_LISTING_SCHEMA, LISTINGS[:1])
    for batch_ids in (0, 1), (1, 2, 3, 3):
        table = listings_table(spark, str(tmp_path))
        for batch_id in batch_ids:
            table.append(df, f"job-{batch_id}")
    assert sorted(directory.name for directory in tmp_path.glob("_deliveries/*")) == [
        "job-1",
        "job-3",
    ]
    assert table.read().count() == 4


def test_send_reads_topic_only_after_interrupted_write(spark, tmp_path, monkeypatch):
    messages_df = frame(spark, MESSAGE_SCHEMA, [make_message(70, "x")])
    path = f"{tmp_path}/topic"
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        FolderTopic(spark, "replies", path).restore(messages_df)
        for delivery_id in None, "job-0", "job-0", "job-1":
            FolderTopic(spark, "replies", path).send(messages_df, delivery_id)
    topic = FolderTopic(spark, "replies", path)
    with pytest.raises(Exception, match="disk full"):
        topic.send(inject_failure(messages_df))
    topic.send(messages_df)
    offsets = sorted(row.msg_offset for row in topic.read().collect())
    assert (len(set(offsets)), offsets[0], topic.end()) == (5, 70, offsets[-1] + 1)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    table = listings_table(spark, str(tmp_path))
    table.append(frame(spark, STORED_LISTING_SCHEMA, LISTINGS))
    other_partition_files = set(tmp_path.glob("created_at=2025-03-0?/*"))
    replacement_rows = [("b", "c", 1, 1, 1, date(2025, 3, 30))]
    table.replace_partitions(frame(spark, STORED_LISTING_SCHEMA, replacement_rows))
    assert_same_rows(table.read(), LISTINGS[:2] + replacement_rows)
    assert other_partition_files == set(tmp_path.glob("created_at=2025-03-0?/*"))


def test_freeze_prunes_older_partitions(spark, tmp_path):
    table = listings_table(spark, str(tmp_path / "with space"))
    table.append(frame(spark, STORED_LISTING_SCHEMA, LISTINGS))
    recent_df = table.freeze(since=date(2025, 3, 2))
    assert_same_rows(recent_df, LISTINGS[1:])
    assert not [file for file in recent_df.inputFiles() if "2025-03-01" in file]


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(NotSaved):
        table.read()
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"), {"step": 2})
    with pytest.raises(Exception, match="disk full"):
        table.replace(inject_failure(spark.range(5)))
    with pytest.raises(EmptyInput):
        table.replace(spark.range(0), if_empty=EmptyInput())
    assert_same_rows(table.read(), [(10,), (11,)])
    assert table.facts()["step"] == 2


def make_counter_table(spark, path):
    schema = {"id": "bigint", "n": "bigint"}
    return MergeTable(
        spark, str(path), schema, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )


def make_unit_counts_df(spark, n_rows):
    return spark.range(n_rows).withColumn("n", lit(1))


@pytest.fixture
def no_grace(spark):
    spark.conf.set(GRACE_SECONDS_CONF, "0")
    yield
    spark.conf.unset(GRACE_SECONDS_CONF)


def test_writer_deletes_only_its_own_superseded_snapshots(spark, tmp_path, no_grace):
    for run in range(2):
        table = SnapshotTable(spark, str(tmp_path))
        for size in (1, 2):
            table.replace(spark.range(run + size))
    assert sorted(
        int(directory.name.split("-")[1]) for directory in tmp_path.iterdir()
    ) == [2, 4]
    assert table.read().count() == 3


def test_merge_table_retains_parts_until_compaction(
    spark, tmp_path, tiny_limits, no_grace
):
    table = make_counter_table(spark, tmp_path)
    directory_counts = []
    for size in (100, 30, 2):
        table.merge(make_unit_counts_df(spark, size), f"batch-{size}")
        directory_counts.append(len(list(tmp_path.iterdir())))
    assert directory_counts == [1, 2, 1]
    assert collect_rows(table.read().agg(F.sum("n"))) == [(132,)]


def test_merge_table_retains_final_rows_without_rewriting_them(
    spark, tmp_path, no_grace
):
    table = make_counter_table(spark, tmp_path)
    assert [
        table.add_final(make_unit_counts_df(spark, 9).where("id > 1"), "final")
        for _ in range(2)
    ] == [7, 7]
    assert [
        table.merge(make_unit_counts_df(spark, 2), f"batch-{n}") for n in range(2)
    ] == [2, 2]
    assert_same_rows(table.read(), [(key, 1 if key > 1 else 2) for key in range(9)])


def test_small_batch_does_not_rewrite_large_merge_table(
    spark, tmp_path, tiny_limits, monkeypatch
):
    monkeypatch.setattr("flatworth.sources.merge_table._MAX_PARTS", 3)
    table = make_counter_table(spark, tmp_path)
    sizes = [100, 2, 3, 1, 30, 1]
    rows_written = [
        table.merge(make_unit_counts_df(spark, size), f"batch-{n}")
        for n, size in enumerate(sizes[:5])
    ]
    assert_same_rows(
        table.read(),
        [(key, sum(key < size for size in sizes[:5])) for key in range(100)],
    )
    for _ in range(2):
        rows_written.append(table.merge(make_unit_counts_df(spark, 1), "last"))
    assert rows_written == [100, 2, 3, 3, 30, 100, 100]
    assert_same_rows(
        table.read(), [(key, sum(key < size for size in sizes)) for key in range(100)]
    )


@pytest.mark.parametrize(
    ("n_files", "in_order"), [(1, False), (6, False), (1, True), (6, True)]
)
def test_retained_messages_are_replayed_exactly_once_across_batches(
    spark, tmp_path, n_files, in_order
):
    messages_df = frame(
        spark, MESSAGE_SCHEMA, [make_message(offset, "x") for offset in range(60)]
    )
    messages_df.repartition(n_files).write.parquet(
        f"{tmp_path}/listing_messages.parquet"
    )
    batches = []

    def record_offsets(batch):
        batches.append(sorted(row.msg_offset for row in batch.rows.collect()))
        return {}

    replay_args = spark, str(tmp_path), "listings", 3
    for topic in (
        replay_topic_in_order(*replay_args)
        if in_order
        else [replay_topic(*replay_args)]
    ):
        # Modification times are unreliable on object stores. Simulate this by giving later files earlier times.
        for file in topic.read().inputFiles():
            os.utime(urlparse(file).path, (0, 1_700_000_000 - len(batches)))
        start_job(
            "replay",
            topic.stream(),
            StreamOptions(f"{tmp_path}/checkpoint"),
            record_offsets,
        ).awaitTermination()
    offsets = [offset for batch in batches for offset in batch]
    assert len(batches) == 3
    assert (offsets if in_order else sorted(offsets)) == list(range(60))


def test_kafka_records_convert_to_messages_with_unique_offsets(spark):
    sent_at = datetime(2025, 3, 30, 2, 30)
    records_df = spark.createDataFrame(
        [
            (None, "ж".encode(), partition, 5, sent_at.replace(tzinfo=UTC))
            for partition in (0, 1)
        ],
        KAFKA_RECORD,
    )
    assert_same_rows(
        from_kafka_records(records_df),
        [(5, None, "ж", sent_at), (2**48 + 5, None, "ж", sent_at)],
    )


def test_kafka_connector_receives_expected_options_and_columns(spark, monkeypatch):
    calls = []

    def fake_load(reader, **options):
        calls.append(options)
        return spark.createDataFrame([], KAFKA_RECORD)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df.columns, options)),
    )
    topic = KafkaTopic(spark, "replies", "broker.example:9092", messages_per_batch=500)
    assert topic.stream(topic.end()).dtypes == list(MESSAGE_SCHEMA.items())
    assert [
        topic.send(frame(spark, MESSAGE_SCHEMA, rows))
        for rows in ([], [make_message(1, "x")])
    ] == [0, 1]

    broker_opts = {"kafka.bootstrap.servers": "broker.example:9092"}
    read_opts = {
        "subscribe": "replies",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 500,
        "minPartitions": 4,
    }
    assert calls == [
        {**broker_opts, **read_opts},
        (["key", "value"], {**broker_opts, "topic": "replies"}),
    ]
