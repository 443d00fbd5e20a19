"""Compact the small files left by batch writes while the loader continues to append.

One Spark job rewrites all daily partitions that need it, and each then switches to its new files atomically. No
existing table file is moved or deleted, so concurrent readers are unaffected, external tools still see every row
exactly once in the partition directories, and the loader's record of committed writes stays valid.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql.functions import col, lit, pmod, split_part, xxhash64

from flatworth.errors import ConfigurationError, WriteFailedError
from flatworth.frames import create_small_dataframe
from flatworth.scaling.sizing import Measured
from flatworth.schemas import quoted
from flatworth.sources.day_files import DATA_FILE_GLOB, MERGED, DayPartitionFiles
from flatworth.sources.paths import SharedPath
from flatworth.sources.tables import ParquetTable

TARGET_FILE_BYTES = 128 << 20

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 8
_FILE_ALLOCATION_SCHEMA = {"_day": "string", "_n_files": "int", "_first_file": "int"}


class CompactionResult(NamedTuple):
    """Statistics for a compaction run, excluding files appended while it ran."""

    days_rewritten: int
    files_before: int
    files_after: int


def compact(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite partitions whose files average under half or over twice ``target_bytes``, allowing one small file each.

    Compacted data compresses better, so a partition's new size is known only after writing. Output outside these
    bounds is discarded and rewritten with an adjusted file count. Run only one compaction per table at a time.
    """
    if [table.fields[column] for column in table.partition_by] != ["date"]:
        raise ConfigurationError(f"{table.root.uri} is not laid out by day")
    if target_bytes < 1:
        raise ConfigurationError("the target size of a file must be positive")
    partitions = {partition.folder.name: partition for partition in table.days()}
    file_sizes = {name: partition.sizes() for name, partition in partitions.items()}
    files_before = sum(map(len, file_sizes.values()))
    days_rewritten = 0
    pending_bytes = {
        name: sum(sizes)
        for name, sizes in file_sizes.items()
        if not _is_near_target_size(sizes, target_bytes)
    }

    full_schema_table = table.with_stored_columns() if pending_bytes else table
    attempts = 0
    while pending_bytes:
        if (attempts := attempts + 1) > _MAX_ATTEMPTS:
            raise WriteFailedError(
                f"no files of about {target_bytes} bytes can be made for {', '.join(sorted(pending_bytes))}"
            )
        n_files = {
            name: max(1, round(n_bytes / target_bytes))
            for name, n_bytes in pending_bytes.items()
        }
        run_dir, pending_bytes = (
            _rewrite_partitions(
                full_schema_table, [partitions[name] for name in n_files], n_files
            ),
            {},
        )
        for name in n_files:
            output_sizes = list((run_dir / name).sizes(DATA_FILE_GLOB).values())
            if not output_sizes or not _is_near_target_size(output_sizes, target_bytes):
                pending_bytes[name] = sum(output_sizes)
                (run_dir / name).remove()
            elif partitions[name].hand_over(run_dir):
                file_sizes[name], days_rewritten = output_sizes, days_rewritten + 1

    result = CompactionResult(
        days_rewritten, files_before, sum(map(len, file_sizes.values()))
    )
    log.info("rewrote %d days: %d files before, %d after", *result)
    return result


def _is_near_target_size(sizes: Sequence[int], target_bytes: int) -> bool:
    return sum(sizes) <= 2 * target_bytes * len(sizes) and (
        len(sizes) - 1
    ) * target_bytes <= 2 * sum(sizes)


def _rewrite_partitions(
    table: ParquetTable,
    partitions: Sequence[DayPartitionFiles],
    n_files: Mapping[str, int],
) -> SharedPath:
    """Write one file per task, hashing rows by source position to spread duplicates and keep retries deterministic."""
    run_dir = table.root / MERGED / f"_run={uuid.uuid4().hex}"
    rows = list(zip(n_files, n_files.values(), accumulate(n_files.values(), initial=0)))
    allocations = Measured(
        create_small_dataframe(table.spark, _FILE_ALLOCATION_SCHEMA, rows),
        len(rows),
        sum(map(len, n_files)),
    )
    partition_name = split_part("_metadata.file_path", lit("/"), lit(-2)).alias("_day")
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "_place"
    )
    joined_df = table.read_days(partitions, partition_name, position_hash).join(
        allocations.for_join(), "_day"
    )
    file_id = (col("_first_file") + pmod("_place", "_n_files")).cast("int")
    assigned_df = joined_df.select(*map(quoted, table.fields), file_id.alias("_file"))
    assigned_df.repartitionById(sum(n_files.values()), "_file").drop(
        "_file"
    ).write.parquet(run_dir.uri, partitionBy=table.partition_by)
    return run_dir
