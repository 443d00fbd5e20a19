"""Spark session setup, library configuration, and the shared directory for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from flatworth.errors import ConfigurationError

BROADCAST_BYTES_CONF = "spark.flatworth.broadcastBytes"
TASK_ROWS_CONF = "spark.flatworth.taskRows"
GRACE_SECONDS_CONF = "spark.flatworth.graceSeconds"

# Spark config used by the CLI. Results don't depend on it, so jobs also work in a user-provided session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parquet compresses a listing to a few bytes, so even small files benefit from being split across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session for one job. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to sort in a single task. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_CONF, "100000"))


def get_retention_seconds(spark: SparkSession) -> float:
    """Return how long replaced table data is retained for in-flight readers."""
    return float(spark.conf.get(GRACE_SECONDS_CONF, "3600"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs locally, so that all executors share this machine's filesystem."""
    return spark.sparkContext.master.startswith("local")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the ``PYTHONPATH`` of local Python workers. On a cluster, use ``--py-files`` instead."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_single_machine(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes a job's shuffle files as soon as the job ends."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, a directory that all executors share and that survives executor loss.

    Also ensures that ``DataFrame.checkpoint`` writes there. Falls back to a temporary directory
    only when none is configured and Spark runs locally.
    """
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not is_single_machine(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="flatworth-")
    if active_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for the outputs of one run."""
    return f"{ensure_checkpoint_dir(spark)}/flatworth/{label}-{uuid.uuid4().hex[:12]}"
