"""Stable row IDs and deduplication for tables without a primary key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    unix_date,
    xxhash64,
)

from flatworth.frames import union_all
from flatworth.functions.hashing import row_digest
from flatworth.scaling.sizing import Measured, repartition_by_size
from flatworth.scaling.skew import split_oversized
from flatworth.schemas import PRICED_FLAT_SCHEMA
from flatworth.session import get_max_task_rows

_COPIES_PER_CHUNK = 10_000
# A hash bucket averages a quarter of the maximum group size, so only duplicates can push it over the limit.
_BUCKETS_PER_GROUP = 4


def with_stable_ids(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, which numbers duplicate rows from 1, and a unique, deterministic ``row_id``.

    Most rows are numbered within partitions of bounded size. Rows with too many duplicates for one task are
    detected by counting hash buckets, so that no task needs aggregation state for every distinct row it reads.
    """
    n_rows = df.count()
    n_buckets = _BUCKETS_PER_GROUP * (n_rows // get_max_task_rows(df.sparkSession) + 1)
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns)).withColumn(
        "_slot", pmod("_hash", lit(n_buckets))
    )
    regular_df, skewed_df, n_skewed = split_oversized(
        Measured(hashed_df, n_rows), ["_slot"]
    )
    # Putting the hash first lets Spark sort on a single number instead of comparing strings.
    copy_no = (
        row_number()
        .over(Window.partitionBy("_hash", *df.columns).orderBy("_hash"))
        .cast("long")
    )
    numbered_df = repartition_by_size(
        regular_df, n_rows - n_skewed, "_hash"
    ).withColumn("copy_no", copy_no)
    numbered_df = numbered_df.withColumn("_digest", row_digest(df.columns))
    if skewed_df is not None:
        numbered_df = union_all(
            [numbered_df, _number_duplicates_in_chunks(skewed_df.select(*df.columns))]
        )
    row_id = concat_ws("-", "_digest", col("copy_no").cast("string"))
    return numbered_df.select(*df.columns, "copy_no", row_id.alias("row_id"))


def deduplicate_replays(listings: DataFrame) -> DataFrame:
    """Deduplicate identical listings to one row per run of the same or consecutive days (gaps and islands).

    ``created_at`` and ``last_created_at`` give the run's date range and ``n_copies`` its row count. A listing that
    reappears after a gap of a day or more starts a new run. Duplicates are pre-aggregated by day,
    so each window partition has at most one row per date.
    """
    # Putting the hash first lets Spark sort on a single number instead of comparing strings.
    dedup_keys = ["hash", *PRICED_FLAT_SCHEMA]
    daily_df = (
        listings.groupBy(*PRICED_FLAT_SCHEMA, "created_at")
        .count()
        .withColumn("hash", xxhash64(*PRICED_FLAT_SCHEMA))
    )
    day_rank = row_number().over(Window.partitionBy(*dedup_keys).orderBy("created_at"))
    return (
        daily_df.withColumn("run", unix_date("created_at") - day_rank)
        .groupBy(*dedup_keys, "run")
        .agg(
            F.min("created_at").alias("created_at"),
            F.max("created_at").alias("last_created_at"),
            F.sum("count").alias("n_copies"),
        )
        .drop("hash", "run")
    )


def _number_duplicates_in_chunks(df: DataFrame) -> DataFrame:
    """Number duplicates by counting and re-expanding them in parallel chunks, since they are interchangeable."""
    n_copies = col("_n_copies")
    chunk_start = col("_chunk_start")
    chunk_size = lit(_COPIES_PER_CHUNK).cast("long")
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_n_copies"))
    distinct_df = distinct_df.withColumn("_digest", row_digest(df.columns))
    first_chunks_df = distinct_df.withColumn("_chunk_start", lit(1))
    remaining_chunks_df = (
        distinct_df.where(n_copies > chunk_size)
        .withColumn(
            "_chunk_start", explode(sequence(chunk_size + 1, n_copies, chunk_size))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_digest", "_chunk_start"
        )
    )
    copy_numbers = sequence(chunk_start, least(n_copies, chunk_start + chunk_size - 1))
    return first_chunks_df.unionByName(remaining_chunks_df).withColumn(
        "copy_no", explode(copy_numbers)
    )
