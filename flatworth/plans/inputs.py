"""Shared input loaders and default dates for the plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatworth.functions.conditions import filled
from flatworth.models.store import ModelTables
from flatworth.operators.codec import decode
from flatworth.operators.dictionary import Dictionary
from flatworth.operators.street_feed import extract_fetched_streets
from flatworth.operators.training_data import filter_usable_listings
from flatworth.schemas import FLAT_SCHEMA, PRICED_FLAT_SCHEMA, REQUEST_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_messages, read_table
from flatworth.sources.name_lists import CITY_COLUMN, STREET_COLUMN, read_name_lines
from flatworth.sources.tables import SnapshotTable

# The Monday after the last stored listing, and the Monday after the topics' one-week retention window.
RUN_DATE = date(2025, 3, 31)
LOAD_DATE = date(2025, 4, 7)

# Minimum number of micro-batches when replaying a topic for a stateful job.
REPLAY_BATCHES = 3


def load_recent_listings(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Load the features and price of complete listings in the training window for ``run_date``."""
    return filter_usable_listings(
        read_table(spark, data_dir, "flats"), run_date
    ).select(*PRICED_FLAT_SCHEMA)


def load_encoded_listings(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Fit category dictionaries on :func:`load_recent_listings` and return the index-encoded listings."""
    listings = load_recent_listings(spark, data_dir, run_date)
    return Dictionary.fit(listings).encode(listings)


def load_decoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all request messages and decode their payloads into columns."""
    return decode(read_messages(spark, data_dir, "requests"), REQUEST_SCHEMA)


def load_priceable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests that have no missing features."""
    return (
        load_decoded_requests(spark, data_dir)
        .where(filled(FLAT_SCHEMA))
        .select("msg_offset", "sent_at", *FLAT_SCHEMA)
    )


def saved_models(spark: SparkSession, data_dir: str) -> ModelTables:
    """Load the saved model versions from the data directory."""
    return ModelTables(
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "model_labels"),
    )


def load_official_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the official city list as ``name`` and ``weight`` columns."""
    return read_name_lines(read_table(spark, data_dir, "city_csv"), CITY_COLUMN)


def load_street_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived street list as ``name`` and ``weight`` columns."""
    return read_name_lines(read_table(spark, data_dir, "street_csv"), STREET_COLUMN)


def load_known_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the streets from the name service and the archive as ``name`` and ``weight``, keeping duplicates."""
    fetched_streets = extract_fetched_streets(
        read_table(spark, data_dir, "street_feed")
    )
    weighted_streets = fetched_streets.select(
        col("street").alias("name"), lit(1).alias("weight")
    )
    return weighted_streets.unionByName(load_street_archive(spark, data_dir))


def materialize_as_table(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a table in a new workspace and read it back."""
    table = SnapshotTable(
        df.sparkSession, new_workspace_path(df.sparkSession, name), partition_by
    )
    table.replace(df)
    return table.read()
