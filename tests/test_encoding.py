"""Tests for dictionary encoding, feature engineering and training snapshots."""

from datetime import date

import pytest
from pyspark.ml.feature import StringIndexer

from flatworth.errors import MissingColumnError, UnknownCategoryError
from flatworth.operators.dictionary import LABEL_SCHEMA, Dictionary, extend_labels
from flatworth.operators.features import assemble_features, target_encode_out_of_fold
from flatworth.operators.training_data import write_training_snapshot
from flatworth.plans.encoding import unseen_categories
from flatworth.schemas import FEATURES, PRICED_FLAT_SCHEMA, STORED_LISTING_SCHEMA
from flatworth.sources.tables import listings_table
from tests.support import assert_same_rows, frame, collect_rows

ADDRESS = {"city": "string", "street": "string"}
TRAINING_ADDRESSES = [("b", "x"), ("b", "x"), ("a", "y"), ("", "y"), ("B", None)]


def test_indexes_match_spark_ml_string_indexer(spark, either_size):
    train_df = frame(
        spark,
        ADDRESS,
        [(f"city {n * n % 97}", f"street {n % 7}") for n in range(300)]
        + TRAINING_ADDRESSES,
    )
    input_df = train_df.union(frame(spark, ADDRESS, [("new", "new"), (None, "x")]))
    indexer = StringIndexer(
        inputCols=list(ADDRESS),
        outputCols=["city_index", "street_index"],
        handleInvalid="keep",
    )
    expected_df = (
        indexer.fit(train_df)
        .transform(input_df)
        .selectExpr(*ADDRESS, "bigint(city_index)", "bigint(street_index)")
    )
    assert_same_rows(
        Dictionary.fit(train_df).encode(input_df), collect_rows(expected_df)
    )


def test_unknown_categories_follow_keep_skip_and_error_modes(spark):
    dictionary = Dictionary.fit(frame(spark, ADDRESS, TRAINING_ADDRESSES))
    input_df = frame(spark, ADDRESS, [("a", "x"), ("a ", "x"), ("b", None)])
    assert_same_rows(
        dictionary.encode(input_df),
        [("a", "x", 3, 0), ("a ", "x", 4, 0), ("b", None, 0, 2)],
    )
    assert_same_rows(dictionary.encode(input_df, "skip"), [("a", "x", 3, 0)])
    assert dictionary.encode(input_df.where("city = 'a'"), "error").count() == 1
    with pytest.raises(
        UnknownCategoryError, match="city 'a ' is not in the dictionary"
    ):
        dictionary.encode(input_df.where("street IS NOT NULL"), "error")
    with pytest.raises(UnknownCategoryError, match="street is null"):
        dictionary.encode(input_df.where("city = 'b'"), "error")


def test_unseen_categories_raises_in_strict_mode(spark, odd_data):
    with pytest.raises(UnknownCategoryError):
        unseen_categories(spark, odd_data, strict=True)


def test_extend_labels_preserves_existing_indexes_and_is_idempotent(spark):
    labels_df = frame(spark, LABEL_SCHEMA, [("city", "a", 7)])
    new_df = frame(spark, ADDRESS, TRAINING_ADDRESSES[:3])
    extended_df = extend_labels(labels_df, new_df)
    expected = [
        ("city", "a", 7),
        ("city", "b", 8),
        ("street", "x", 0),
        ("street", "y", 1),
    ]
    assert_same_rows(extended_df.select(*LABEL_SCHEMA), expected)
    assert_same_rows(
        extend_labels(extended_df, new_df).where("NOT is_new").select(*LABEL_SCHEMA),
        expected,
    )


def test_assemble_features_records_feature_order_and_skips_null_rows(spark):
    encoded_df = frame(
        spark,
        dict.fromkeys([*FEATURES, "price"], "int"),
        [(0, 2, 3, 4, 5), (None, 2, 3, 4, 5)],
    )
    vectors_df = assemble_features(encoded_df)
    assert collect_rows(vectors_df.select("features")) == [([0.0, 2.0, 3.0, 4.0],)]
    assert vectors_df.schema["features"].metadata["feature_names"] == list(FEATURES)
    with pytest.raises(MissingColumnError, match="price"):
        assemble_features(encoded_df, ["floor", "price"])


def test_target_encoding_does_not_leak_from_listing_or_its_duplicates(spark):
    encoded_df = target_encode_out_of_fold(
        frame(spark, PRICED_FLAT_SCHEMA, [("a", "x", 1, 1, 100)] * 3)
    )
    assert (
        collect_rows(encoded_df.select("city_level", "address_level"))
        == [(None, None)] * 3
    )


def test_later_appends_appear_only_in_new_snapshots(spark, tmp_path):
    table = listings_table(spark, f"{tmp_path}/listings")
    run_date = date(2025, 3, 31)
    in_window_row = ("a", "", None, 1, 1, date(2025, 3, 3))
    expired_row = ("a", "x", 1, 1, 1, date(2025, 3, 2))
    listings_df = frame(spark, STORED_LISTING_SCHEMA, [in_window_row, expired_row])
    table.append(listings_df)
    snapshot_df = write_training_snapshot(
        table.read(), f"{tmp_path}/snapshots", run_date
    )
    table.append(listings_df)
    assert (
        write_training_snapshot(table.read(), f"{tmp_path}/snapshots", run_date).count()
        == 2
    )
    assert collect_rows(snapshot_df) == [("a", "", None, 1, 1)]
