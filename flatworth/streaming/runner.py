"""Shared setup for streaming jobs: starting offsets, triggers, checkpoints and stable delivery ids for batches."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flatworth.sources.paths import SharedPath
from flatworth.sources.topics import EARLIEST, LATEST, Position, Topic

log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)

# Keep state on disk rather than on the heap, and upload only each batch's changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Hadoop already checksums local files, and its default rename implementation spawns subprocesses.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_QUERY_START_LOCK = threading.Lock()


class BatchReport(NamedTuple):
    """A job's metrics for one batch, such as ``{"stored": 98, "rejected": 2}``."""

    job: str
    batch_id: int
    counts: Mapping[str, int]


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    ``checkpoint`` is a directory on shared storage that must be unique to this job. ``cadence`` is the trigger
    interval, such as ``"1 minute"``; without it, the job processes the available data and stops. ``start`` is
    ``"earliest"``, ``"latest"`` or an offset, and applies only to the first run. ``on_batch`` is called after
    a batch's writes and before its progress is committed.
    """

    checkpoint: str
    cadence: str | None = None
    start: Position = EARLIEST
    on_batch: Callable[[BatchReport], None] | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``delivery`` is its idempotency key: stable across replays and unique across jobs."""

    rows: DataFrame
    batch_id: int
    delivery: str
    checkpoint: SharedPath

    def remember(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Compute a value once and checkpoint it, so that replays of this batch get the same value."""
        return _load_or_persist_choice(
            self.checkpoint / f"choices/{name}-{self.batch_id}.json", compute_value
        )


def subscribe(topic: Topic, options: StreamOptions) -> DataFrame:
    """Stream the topic's messages from the starting position recorded on this job's first run."""
    position_path = (
        SharedPath(topic.spark, options.checkpoint) / f"start-{topic.name}.json"
    )
    return topic.stream(
        _load_or_persist_choice(
            position_path,
            topic.end if options.start == LATEST else lambda: options.start,
        )
    )


def start_job(
    job_name: str,
    stream_df: DataFrame,
    options: StreamOptions,
    batch_handler: Callable[[Batch], Mapping[str, int]],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each batch of ``stream_df`` and reports the returned counts."""
    checkpoint = SharedPath(stream_df.sparkSession, options.checkpoint)
    job_id = _load_or_persist_choice(
        checkpoint / "job-id.json", lambda: uuid.uuid4().hex[:16]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = BatchReport(
            job_name,
            batch_id,
            batch_handler(
                Batch(batch_df, batch_id, f"{job_id}-{batch_id}", checkpoint)
            ),
        )
        log.info("%s, batch %d: %s", *report)
        if options.on_batch:
            options.on_batch(report)

    trigger = (
        {"processingTime": options.cadence}
        if options.cadence
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    defaults = {
        **_STATE_DEFAULTS,
        **(_LOCAL_DISK_DEFAULTS if checkpoint.is_on_local_disk() else {}),
    }
    with _session_defaults(stream_df.sparkSession, defaults):
        return writer.start(
            outputMode=output_mode, checkpointLocation=(checkpoint / "progress").uri
        )


def _load_or_persist_choice(path: SharedPath, compute_value: Callable[[], Any]) -> Any:
    if path.exists():
        return path.read_json()
    value = compute_value()
    path.write_json(value)
    return value


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a query can copy them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
