"""Feature engineering plans: training window selection, splits, category dictionaries and feature encoding."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.conditions import filled
from flatworth.models.moments import cross_product_table
from flatworth.operators.codec import decode
from flatworth.operators.dictionary import Dictionary, count_categories, extend_labels
from flatworth.operators.features import (
    assemble_features,
    one_hot_encode,
    target_encode_out_of_fold,
)
from flatworth.operators.training_data import (
    in_training_window,
    compute_input_funnel,
    write_training_snapshot,
    filter_usable_listings,
    with_split,
)
from flatworth.plans.inputs import (
    RUN_DATE,
    materialize_as_table,
    load_decoded_requests,
    load_encoded_listings,
    load_recent_listings,
    saved_models,
)
from flatworth.scaling.sizing import pin
from flatworth.schemas import FEATURES, LISTING_SCHEMA, NAME_COLUMNS, PRICED_FLAT_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_messages, read_table
from flatworth.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


def training_input_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, weeks: int = 6
) -> DataFrame:
    """For each upcoming weekly training run, report the row count after each filter and whether any rows remain."""
    return compute_input_funnel(
        read_table(spark, data_dir, "flats"),
        [run_date + timedelta(weeks=n) for n in range(weeks)],
    )


def training_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write a snapshot of the last four weeks of listings with a non-null city and street."""
    return write_training_snapshot(
        read_table(spark, data_dir, "flats"),
        new_workspace_path(spark, "snapshots"),
        run_date,
    )


def train_test_split(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Assign each usable listing a hash bucket and a split: fit, validation or test."""
    return with_split(
        filter_usable_listings(read_table(spark, data_dir, "flats"), run_date)
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index cities and streets by descending frequency and write both dictionaries."""
    return materialize_as_table(
        Dictionary.fit(read_table(spark, data_dir, "flats")).labels.frame, "dictionary"
    )


def index_categories_keep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Encode every listing with the training window's dictionaries. Unseen categories share one extra index."""
    flats = read_table(spark, data_dir, "flats")
    return Dictionary.fit(
        flats.where(in_training_window(run_date) & filled(NAME_COLUMNS))
    ).encode(flats)


def index_categories_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests whose city and street are in the current model's dictionaries, and log the number skipped."""
    dictionary = saved_models(spark, data_dir).current().dictionary
    encoded = pin(
        dictionary.encode(load_decoded_requests(spark, data_dir), "skip").select(
            "msg_offset", "id", *FEATURES
        )
    )
    log.info(
        "skipped %d requests",
        read_table(spark, data_dir, "request_messages").count() - encoded.n_rows,
    )
    return encoded.frame


def unseen_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return request categories unseen by the current model. With ``strict``, raise on a null or unseen category."""
    dictionary = saved_models(spark, data_dir).current().dictionary
    requests = load_decoded_requests(spark, data_dir)
    if strict:
        dictionary.require_known(requests)
    category_counts = count_categories(
        requests, first_offset=F.min("msg_offset"), last_sent_at=F.max("sent_at")
    )
    return dictionary.unlisted(category_counts).withColumnRenamed(
        "n_rows", "n_requests"
    )


def extend_saved_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge categories from new listings into a stored copy of the current model's dictionaries."""
    dictionary_table = SnapshotTable(spark, new_workspace_path(spark, "dictionary"))
    dictionary_table.replace(
        saved_models(spark, data_dir).current().dictionary.labels.frame
    )
    dictionary_table.replace(
        extend_labels(
            dictionary_table.read(),
            decode(read_messages(spark, data_dir, "listings"), LISTING_SCHEMA),
        )
    )
    return dictionary_table.read()


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Assemble a feature vector for each usable listing and log the number of recent listings dropped for nulls."""
    vectors = assemble_features(
        load_encoded_listings(spark, data_dir, run_date), features
    )
    incomplete_listings = read_table(spark, data_dir, "flats").where(
        in_training_window(run_date) & ~filled(PRICED_FLAT_SCHEMA)
    )
    log.info("left out %d listings with nulls", incomplete_listings.count())
    return vectors.select(*PRICED_FLAT_SCHEMA, "features")


def one_hot_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a sparse feature vector for each usable listing, with city and street one-hot encoded."""
    usable_listings = load_recent_listings(spark, data_dir, run_date)
    return one_hot_encode(usable_listings, Dictionary.fit(usable_listings))


def address_price_encoding(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Target-encode each usable listing's city and address using out-of-fold prices."""
    return target_encode_out_of_fold(load_recent_listings(spark, data_dir, run_date))


def feature_moments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute pairwise sums of products and correlations for the features and the price."""
    return cross_product_table(load_encoded_listings(spark, data_dir, run_date))
