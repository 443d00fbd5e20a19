"""Training data selection and deterministic train/validation/test splits."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from flatworth.errors import EmptyInput
from flatworth.frames import conform_to_schema
from flatworth.functions.conditions import filled
from flatworth.functions.hashing import percent_bucket
from flatworth.schemas import (
    METADATA_COLUMNS,
    NAME_COLUMNS,
    PRICED_FLAT_SCHEMA,
    SPLIT_BUCKET_COLUMN,
    STORED_LISTING_SCHEMA,
)
from flatworth.sources.tables import ParquetTable, SnapshotTable, Table

WINDOW_DAYS = 28

# Buckets are split 80/20 into train and test. Training buckets are split 80/20 into fit and validation for model selection.
FIRST_VALIDATION_BUCKET = 64
FIRST_TEST_BUCKET = 80
N_FOLDS = 5


class BucketedListings:
    """A listings table that stores each row's split bucket on write, so training runs do not recompute the hash."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(
            spark,
            path,
            {**STORED_LISTING_SCHEMA, SPLIT_BUCKET_COLUMN: "int"},
            ["created_at"],
        )

    def append(self, listings: DataFrame, delivery_id: str | None = None) -> int:
        """Append the listings and return the row count. Appends with the same ``delivery_id`` are idempotent."""
        bucketed = conform_to_schema(listings, STORED_LISTING_SCHEMA).withColumn(
            SPLIT_BUCKET_COLUMN, percent_bucket(PRICED_FLAT_SCHEMA)
        )
        return self._table.append(bucketed, delivery_id)

    def read(self) -> DataFrame:
        """Return all listings without the split bucket column."""
        return self._table.read().drop(SPLIT_BUCKET_COLUMN)

    def freeze(self, since: date) -> DataFrame:
        """Return a snapshot of the listings from ``since`` onward. Buckets are null in files from other writers."""
        return self._table.freeze(since)


def in_training_window(run_date: date, window_days: int = WINDOW_DAYS) -> Column:
    """Return a predicate for listings loaded on or after ``run_date`` minus ``window_days``, with no upper bound."""
    return col("created_at") >= run_date - timedelta(window_days)


def filter_usable_listings(
    listings: DataFrame, run_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the listings in the training window whose features and price are all non-null."""
    return listings.where(
        in_training_window(run_date, window_days) & filled(PRICED_FLAT_SCHEMA)
    )


def read_pinned_window(
    table: Table, run_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Read a snapshot of the training window, excluding rows with null values. Later appends do not affect it."""
    snapshot = table.freeze(run_date - timedelta(window_days)).drop(*METADATA_COLUMNS)
    return snapshot.where(
        filled(column for column in snapshot.columns if column != SPLIT_BUCKET_COLUMN)
    )


def with_split(
    listings: DataFrame, bucket_column: str = "bucket", split_column: str = "side"
) -> DataFrame:
    """Add ``bucket_column`` (0 to 99) and the corresponding ``split_column`` (fit, validation or test).

    The bucket is a hash of the listing's values, so duplicates share a bucket and cannot leak across splits.
    """
    bucket = col(bucket_column)
    split_name = when(bucket < FIRST_VALIDATION_BUCKET, "fit").when(
        bucket < FIRST_TEST_BUCKET, "validation"
    )
    return listings.withColumn(bucket_column, _get_split_bucket(listings)).withColumn(
        split_column, split_name.otherwise("test")
    )


def split_train_test(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into a training set (fit and validation) and a test set."""
    is_training = _get_split_bucket(listings) < FIRST_TEST_BUCKET
    return listings.where(is_training), listings.where(~is_training)


def with_fold(listings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add the cross-validation ``fold``."""
    return listings.withColumn("fold", percent_bucket(PRICED_FLAT_SCHEMA) % n_folds)


def write_training_snapshot(
    listings: DataFrame, output_dir: str, run_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Write the window's listings with a non-null city and street, so the training run is reproducible.

    The snapshot is stored by run date and overwrites any existing snapshot for that date.
    Raises ``EmptyInput`` if no listings qualify.
    """
    snapshot = SnapshotTable(listings.sparkSession, f"{output_dir}/run_date={run_date}")
    eligible_listings = listings.where(
        in_training_window(run_date, window_days) & filled(NAME_COLUMNS)
    )
    error_message = f"no listing with a city and a street was loaded since {run_date - timedelta(window_days)}"
    snapshot.replace(
        eligible_listings.select(*PRICED_FLAT_SCHEMA),
        if_empty=EmptyInput(error_message),
    )
    return snapshot.read()


def compute_input_funnel(
    listings: DataFrame, run_dates: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the listings remaining after each training filter, for every run date in a single pass."""
    has_address = filled(NAME_COLUMNS)
    is_usable = filled(PRICED_FLAT_SCHEMA)

    def build_funnel_counts(run_date: date) -> Column:
        in_window = in_training_window(run_date, window_days)
        return struct(
            lit(run_date).alias("run_date"),
            count("*").alias("n_table"),
            count_if(in_window).alias("n_window"),
            count_if(in_window & has_address).alias("n_named"),
            count_if(in_window & is_usable).alias("n_usable"),
        )

    funnels = listings.agg(array(*map(build_funnel_counts, run_dates)).alias("funnels"))
    return funnels.select(inline("funnels")).withColumn(
        "can_train", col("n_usable") > 0
    )


def _get_split_bucket(listings: DataFrame) -> Column:
    computed_bucket = percent_bucket(PRICED_FLAT_SCHEMA)
    return (
        coalesce(SPLIT_BUCKET_COLUMN, computed_bucket)
        if SPLIT_BUCKET_COLUMN in listings.columns
        else computed_bucket
    )
