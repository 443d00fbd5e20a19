"""Parquet tables that stay consistent across job retries and partial failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flatworth.errors import ConfigurationError, NotSaved
from flatworth.frames import conform_to_schema, create_small_dataframe, union_all
from flatworth.scaling.sizing import observe_metrics
from flatworth.schemas import (
    QUARANTINE_SCHEMA,
    SPLIT_BUCKET_COLUMN,
    STORED_LISTING_SCHEMA,
    TRACED_REPLY_SCHEMA,
    Fields,
    ddl,
    quoted,
)
from flatworth.sources.day_files import MERGED, DayPartitionFiles
from flatworth.sources.paths import SharedPath
from flatworth.sources.revisions import Revisions


class Table(Protocol):
    """Interface for the file- or database-backed tables used by the loader, trainer and scorer."""

    def append(self, df: DataFrame, delivery: str | None = None) -> int:
        """Append ``df`` and return its row count. Idempotent when a ``delivery`` key is given."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def freeze(self, since: date) -> DataFrame:
        """Return a snapshot of the rows created on or after ``since``, so that repeated reads see the same data."""


class ParquetTable:
    """An appendable table stored as plain, optionally partitioned Parquet that any tool can read.

    ``options`` are passed to Spark's writer on each append.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        partition_by: Sequence[str] = (),
        **options,
    ):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.fields = fields
        self.partition_by = list(partition_by)
        self.options = options
        self._staged_here: dict[str, SharedPath] = {}

    def append(self, df: DataFrame, delivery: str | None = None) -> int:
        """Append ``df`` and return its row count. Idempotent when a ``delivery`` key is given."""
        return self.append_and_total(df, delivery)["n_rows"]

    def append_and_total(
        self, df: DataFrame, delivery: str | None = None, **metrics: Column
    ) -> dict:
        """Like :meth:`append`, but return ``n_rows`` and, for non-empty input, the given aggregate ``metrics``.

        A bulk load has no ``delivery`` key and writes directly through Spark's committer; only one may run at a time.
        A batch with a key is staged in a hidden directory and then moved into the table. A retry reuses the committed
        staging data and moves only the files left by the interrupted attempt.
        """
        df = conform_to_schema(df, self.fields)
        if delivery is None:
            if df.isEmpty():
                return {"n_rows": 0}
            return _write(
                self._clustered(df),
                self.root,
                self.partition_by,
                "append",
                metrics,
                **self.options,
            )

        staging = Revisions(self.root / "_deliveries" / delivery)
        if (revision := staging.latest()) is None:
            is_first_attempt = not staging.root.exists()
            revision = staging.add(
                lambda path: _write(
                    df, path, self.partition_by, "error", metrics, **self.options
                )
            )
            if is_first_attempt:
                self._retire_batch_before(staging.root)
        if revision.facts["n_rows"]:
            revision.folder.move_matches(
                "*=*/" * len(self.partition_by) + "part-*", self.root
            )
        return revision.facts

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ConfigurationError(f"{self.root.uri} has no partitions to replace")
        observed_df, observation = observe_metrics(
            self._clustered(conform_to_schema(df, self.fields))
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.root.uri, partitionBy=self.partition_by)
        return observation.get["n_rows"]

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        if not self.root.exists():
            return create_small_dataframe(self.spark, self.fields)
        if self._has_merged_files():
            return self.read_days(self.days())
        return self._scan([self.root])

    def days(self) -> list[DayPartitionFiles]:
        """List the current files in each partition of a table partitioned by day."""
        return [
            DayPartitionFiles.of(path) for path in self.root.matches_from_last("*=*")
        ]

    def read_days(
        self, partitions: Sequence[DayPartitionFiles], *extra_cols: Column
    ) -> DataFrame:
        """Read the given partition snapshots, adding any ``extra_cols`` derived from the files' ``_metadata``."""
        paths_by_base = {
            self.root: [
                partition.folder / name
                for partition in partitions
                for name in partition.added
            ],
            self.root
            / MERGED: [
                partition.merged for partition in partitions if partition.merged
            ],
        }
        scans = [
            self._scan(paths, *extra_cols, basePath=base.uri)
            for base, paths in paths_by_base.items()
            if paths
        ]
        return (
            union_all(scans)
            if scans
            else create_small_dataframe(self.spark, self.fields)
        )

    def freeze(self, since: date, date_col: str = "created_at") -> DataFrame:
        """Return a snapshot of the rows whose ``date_col`` is on or after ``since``.

        No copy is needed: the DataFrame keeps its current file listing, and appends and compactions only add files.
        If the table is partitioned by ``date_col``, older partitions are pruned without listing their files.
        """
        partition_dirs = self.root.matches_from_last(f"{date_col}=*")
        recent_dirs = [
            path
            for path in partition_dirs
            if not f"{date_col}={date.min}" <= path.name < f"{date_col}={since}"
        ]
        if not recent_dirs:
            df = self.read()
        elif self._has_merged_files():
            df = self.read_days([DayPartitionFiles.of(path) for path in recent_dirs])
        else:
            df = self._scan(recent_dirs, basePath=self.root.uri)
        return df.where(col(date_col) >= lit(since.isoformat()).cast("date"))

    def with_stored_columns(self) -> ParquetTable:
        """Return this table with its schema extended by any undeclared columns found in its files."""
        if not self.read().inputFiles():
            return self
        paths = [path.uri for path in (self.root, self.root / MERGED) if path.exists()]
        stored_df = self.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=self._has_merged_files()
        )
        fields = {**dict(stored_df.drop(SPLIT_BUCKET_COLUMN).dtypes), **self.fields}
        return ParquetTable(
            self.spark, self.root.uri, fields, self.partition_by, **self.options
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Spark splits oversized partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _retire_batch_before(self, staging_dir: SharedPath) -> None:
        """Delete the staging directory of the job's previous batch.

        Streams use JOB-NUMBER delivery keys and never retry a batch once the next one has started.
        """
        job_id, _, batch_id = staging_dir.name.rpartition("-")
        if batch_id.isdigit():
            if previous_dir := self._staged_here.get(job_id):
                previous_dir.remove()
            self._staged_here[job_id] = staging_dir

    def _has_merged_files(self) -> bool:
        return bool(self.partition_by) and (self.root / MERGED).exists()

    def _scan(
        self, paths: Sequence[SharedPath], *extra_cols: Column, **options: str
    ) -> DataFrame:
        reader = self.spark.read.schema(ddl(self.fields)).options(**options)
        return reader.parquet(*(path.uri for path in paths)).select(
            *map(quoted, self.fields), *extra_cols
        )


class SnapshotTable:
    """A single-writer table that is overwritten atomically. Readers see the old snapshot until the new one commits."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.partition_by = list(partition_by)
        self._revisions = Revisions(SharedPath(spark, path))

    def replace(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        if_empty: Exception | None = None,
    ) -> int:
        """Commit ``df``, which may be derived from this table, as a new snapshot with optional ``metadata``.

        If ``df`` is empty and ``if_empty`` is given, raise that exception and leave the table unchanged.
        """

        def write_revision(revision_dir: SharedPath) -> dict:
            n_rows = write_parquet(df, revision_dir, self.partition_by)
            if if_empty and not n_rows:
                raise if_empty
            return {
                **(metadata or {}),
                "n_rows": n_rows,
                "schema": df.schema.jsonValue(),
            }

        revision = self._revisions.add(write_revision)
        self._revisions.trim(in_use=[revision.folder.name])
        return revision.facts["n_rows"]

    def facts(self) -> dict:
        """Return the current snapshot's metadata, or an empty dict before the first write."""
        revision = self._revisions.latest()
        return revision.facts if revision else {}

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        revision = self._revisions.latest()
        if revision is None:
            raise NotSaved(f"no complete table at {self._revisions.root.uri}")
        schema = StructType.fromJson(revision.facts["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(revision.folder.uri)
            .select(*schema.names)
        )


def listings_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the listings table, partitioned by load date so that training reads only the days in its window."""
    return ParquetTable(spark, path, STORED_LISTING_SCHEMA, ["created_at"])


def replies_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the replies table, which records each reply's request offset and the model that priced it."""
    return ParquetTable(spark, path, TRACED_REPLY_SCHEMA, ["created_at"])


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table, which stores each rejected message in full with its failing field and reason."""
    return ParquetTable(spark, path, QUARANTINE_SCHEMA)


def write_parquet(
    df: DataFrame, output_dir: SharedPath, partition_by: Sequence[str] = ()
) -> int:
    """Write ``df`` to a directory that must not already exist, and return the row count observed during the write."""
    return _write(df, output_dir, partition_by, "error", {})["n_rows"]


def _write(
    df: DataFrame,
    output_dir: SharedPath,
    partition_by: Sequence[str],
    mode: str,
    metrics: Mapping[str, Column],
    **options,
) -> dict:
    observed_df, observation = observe_metrics(df, **metrics)
    observed_df.write.options(**options).parquet(
        output_dir.uri, mode, partitionBy=list(partition_by) or None
    )
    return observation.get
