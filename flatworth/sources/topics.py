"""Message topics backed by Kafka or by a directory of Parquet files.

Both return rows that match ``schemas.MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
)

from flatworth.functions.times import from_instant
from flatworth.schemas import MESSAGE_SCHEMA, ddl
from flatworth.sources.revisions import Revisions
from flatworth.sources.tables import ParquetTable

EARLIEST = "earliest"
LATEST = "latest"
FILES_PER_BATCH = 10_000

Position = str | int

# The Kafka partition ID is packed above this many offset bits, which makes offsets unique across a topic.
_OFFSET_BITS = 48

# Each row group is read by one task. Small row groups let all cores decode messages from a single file.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 << 20}


class Topic(Protocol):
    """A named log of messages."""

    spark: SparkSession
    name: str

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        """Stream messages from ``start``: ``EARLIEST``, an offset, or a position returned by :meth:`end`."""

    def end(self) -> Position:
        """Return the position of the next message to be published."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def send(self, messages: DataFrame, delivery: str | None = None) -> int:
        """Publish rows of ``msg_key`` and ``payload`` and return the message count. Raise on failure."""


class FolderTopic:
    """A single-producer :class:`Topic` backed by Parquet files. Writes are idempotent per ``delivery`` key.

    The end offset is committed after each write. Messages are scanned for it only when no offset is committed, as
    happens when the directory was populated externally or a write was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.name = name
        self.files_per_batch = files_per_batch
        self._log = ParquetTable(
            spark, path, MESSAGE_SCHEMA, **_SMALL_ROW_GROUP_OPTIONS
        )
        self._ends = Revisions(self._log.root / "_end")

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        root = self._log.root
        if not root.exists():
            root.make_folder()
        reader = self.spark.readStream.schema(ddl(MESSAGE_SCHEMA))
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        # Use a glob because the streaming file source rejects a plain path to a single file.
        messages = reader.parquet(
            root.uri.rstrip("/").removesuffix(root.name) + "{" + root.name + "}"
        )
        return (
            messages
            if start == EARLIEST
            else messages.where(col("msg_offset") >= int(start))
        )

    def end(self) -> int:
        if (committed_end := self._noted_end()) is not None:
            return committed_end
        return self.read().agg(greatest(F.max("msg_offset") + 1, lit(0))).first()[0]

    def read(self) -> DataFrame:
        return self._log.read()

    def send(self, messages: DataFrame, delivery: str | None = None) -> int:
        end = self.end()
        now = from_instant(current_timestamp())
        outgoing_df = messages.withColumns(
            {"msg_offset": monotonically_increasing_id() + end, "sent_at": now}
        )
        return self._write(outgoing_df, delivery, end)

    def restore(self, messages: DataFrame, delivery: str | None = None) -> int:
        """Republish archived messages with their original offsets and timestamps."""
        return self._write(messages, delivery, self._noted_end())

    def _write(self, messages: DataFrame, delivery: str | None, end: int | None) -> int:
        self._note_end(None)
        metrics = self._log.append_and_total(
            messages, delivery, end=F.max("msg_offset") + 1
        )
        if end is not None:
            self._note_end(max(end, metrics.get("end") or 0))
        return metrics["n_rows"]

    def _noted_end(self) -> int | None:
        if not self._log.root.exists():
            return 0
        revision = self._ends.latest()
        return revision and revision.facts["end"]

    def _note_end(self, end: int | None) -> None:
        revision = self._ends.add(lambda _: {"end": end})
        self._ends.trim(in_use=[revision.folder.name])


class KafkaTopic:
    """A Kafka-backed :class:`Topic`. Requires Spark's ``spark-sql-kafka`` package.

    Writes are at-least-once: a retried ``delivery`` is published again with the same message keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        bootstrap_servers: str,
        messages_per_batch: int = 50_000_000,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.messages_per_batch = messages_per_batch
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        records = self.spark.readStream.format("kafka").load(
            **self._reader_options(),
            startingOffsets=start if isinstance(start, str) else EARLIEST,
            maxOffsetsPerTrigger=self.messages_per_batch,
        )
        return from_kafka_records(
            records if isinstance(start, str) else records.where(col("offset") >= start)
        )

    def end(self) -> str:
        return LATEST

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").load(**self._reader_options())
        )

    def send(self, messages: DataFrame, delivery: str | None = None) -> int:
        if n_messages := messages.count():
            records = messages.select(
                col("msg_key").alias("key"), col("payload").alias("value")
            )
            records.write.format("kafka").mode("append").save(
                **self.options, topic=self.name
            )
        return n_messages

    def _reader_options(self) -> dict:
        # minPartitions parallelizes decoding across all cores, even if the topic has a single partition.
        return {
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            **self.options,
            "subscribe": self.name,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``."""
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        from_instant("timestamp").alias("sent_at"),
    )
