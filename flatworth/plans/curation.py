"""Listing curation plans: deduplication, name standardization, outlier detection and data quality."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatworth.operators.city_names import match_official_cities
from flatworth.operators.clipping import clip_until_stable
from flatworth.operators.copies import deduplicate_replays, with_stable_ids
from flatworth.operators.listings import build_clean_layer, build_price_history
from flatworth.operators.name_repair import repair_names
from flatworth.operators.outliers import compute_city_fences, flag_outliers
from flatworth.operators.quality import profile_column_quality
from flatworth.operators.street_names import unify_streets
from flatworth.plans.inputs import (
    materialize_as_table,
    load_official_cities,
    load_known_streets,
)
from flatworth.scaling.sizing import observe_metrics
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_messages, read_table
from flatworth.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def clean_listing_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the clean layer of current listings and the rejected messages table, overwriting any in ``folder``."""
    folder = folder or new_workspace_path(spark, "clean-layer")
    clean_table = SnapshotTable(spark, f"{folder}/listings", ["created_at"])
    build_clean_layer(
        read_messages(spark, data_dir, "listings"),
        clean_table,
        SnapshotTable(spark, f"{folder}/rejected"),
    )
    return clean_table.read()


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's price history as validity intervals (SCD Type 2)."""
    return materialize_as_table(
        build_price_history(read_messages(spark, data_dir, "listings")), "price-history"
    )


def stable_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored listing with a unique, deterministic ID."""
    return with_stable_ids(read_table(spark, data_dir, "flats"))


def remove_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by replayed batches, write the result, and log the number of rows removed."""
    deduplicated = deduplicate_replays(read_table(spark, data_dir, "flats"))
    observed, metrics = observe_metrics(
        deduplicated, n_removed=F.sum(col("n_copies") - 1)
    )
    materialized = materialize_as_table(observed, "listings-without-replays")
    log.info("removed %d replayed rows", metrics.get["n_removed"] or 0)
    return materialized


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mapping from each city spelling to the closest official name."""
    mapping = match_official_cities(
        read_table(spark, data_dir, "flats"), load_official_cities(spark, data_dir)
    )
    return materialize_as_table(mapping, "city-spellings")


def street_name_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mapping from each city's street spellings to canonical names, using the name service as reference data."""
    mapping = unify_streets(
        read_table(spark, data_dir, "flats"), load_known_streets(spark, data_dir)
    )
    return materialize_as_table(mapping, "street-spellings")


def listings_with_repaired_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored listing with standardized city and street names, ready for training."""
    flats = read_table(spark, data_dir, "flats")
    return repair_names(
        flats,
        load_official_cities(spark, data_dir),
        load_known_streets(spark, data_dir),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers using per-city IQR fences and write the listings partitioned by ``verdict``."""
    flats = read_table(spark, data_dir, "flats")
    return materialize_as_table(
        flag_outliers(flats, compute_city_fences(flats)), "price-verdicts", "verdict"
    )


def clip_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's plausible price range by iteratively removing outliers until convergence."""
    return clip_until_stable(read_table(spark, data_dir, "flats"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write null, invalid and distinct value counts for each load date and column."""
    return materialize_as_table(
        profile_column_quality(read_table(spark, data_dir, "flats")), "quality"
    )
