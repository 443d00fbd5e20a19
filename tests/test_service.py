"""End-to-end tests for the price service: loader, trainer and scorer."""

from datetime import date, timedelta

import numpy as np
import pytest

from flatworth.plans import inputs_sql, serving
from flatworth.plans.inputs import LOAD_DATE
from flatworth.schemas import MESSAGE_SCHEMA, STORED_LISTING_SCHEMA
from flatworth.sources.dataset import read_messages, replay_topic
from flatworth.sources.tables import listings_table
from flatworth.sources.topics import FolderTopic
from flatworth.streaming.service import PriceService
from tests.by_hand import (
    get_complete_flats,
    build_design_matrix,
    filter_by_bucket_range,
    prices,
    solve,
)
from tests.support import (
    assert_same_rows,
    frame,
    make_message,
    collect_rows,
    run_sql,
    make_constant_model,
    collect_stage_metrics,
)


def compute_expected_prices(
    data_dir, listings_filter="true", requests_filter="true", since=date(2025, 3, 10)
):
    """Return the training rows and least-squares predictions keyed by offset, for messages matching the SQL filters."""
    predicate = f"{inputs_sql.HAS_FEATURES_AND_PRICE} AND {inputs_sql.HAS_VALID_NAME_LENGTHS} AND {listings_filter}"
    train = get_complete_flats(since)
    train += collect_rows(
        run_sql(
            data_dir,
            f"SELECT {inputs_sql.VALUE_COLUMNS} FROM {inputs_sql.LISTINGS} WHERE {predicate}",
        )
    )
    sql = f"SELECT city, street, floor, rooms, msg_offset FROM {inputs_sql.PRICEABLE} WHERE {requests_filter}"
    requests = collect_rows(run_sql(data_dir, sql))
    predictions = build_design_matrix(requests, train) @ solve(
        build_design_matrix(train, train), prices(train)
    )
    return train, dict(zip([row[-1] for row in requests], predictions))


def test_single_run_trains_on_existing_and_new_listings(spark, odd_data):
    train, expected = compute_expected_prices(odd_data)
    replies = serving.price_service_end_to_end(spark, odd_data).collect()
    assert [row.n_train for row in replies] == [len(train)] * len(expected)
    predictions = {row.msg_offset: row.prediction for row in replies}
    assert predictions == pytest.approx(expected, abs=1e-5 * np.std(prices(train)))


def test_run_once_is_idempotent(spark, odd_data, tmp_path):
    topics = (replay_topic(spark, odd_data, name) for name in ("listings", "requests"))
    service = PriceService.in_folder(str(tmp_path), *topics, LOAD_DATE)
    row_counts = []
    for _ in range(2):
        service.run_once()
        outputs = (
            service.listings,
            service.replies,
            service.replies_topic,
            service.quarantine,
        )
        row_counts.append([output.read().count() for output in outputs])
    assert row_counts[0] == row_counts[1]
    assert all(row_counts[0])


def test_streaming_service_starts_from_empty_table(spark, odd_data, tmp_path):
    topics = (replay_topic(spark, odd_data, name) for name in ("listings", "requests"))
    service = PriceService.in_folder(str(tmp_path), *topics, LOAD_DATE)
    with service.running(cadence="100 milliseconds") as queries:
        queries.scorer.processAllAvailable()
    assert service.replies.read().count() == len(compute_expected_prices(odd_data)[1])


class ReferenceTunedModel:
    """Least-squares reference for the near-unregularized model: tunes ``fit_intercept``, then refits on the training set."""

    def __init__(self, flats):
        self.flats = flats
        self.fit_intercept = min(
            (False, True),
            key=lambda fit_intercept: self._fit(fit_intercept, 64).rmse(flats, 64, 80),
        )
        self._fit(self.fit_intercept, 80)

    def _fit(self, fit_intercept, end_bucket):
        rows = filter_by_bucket_range(self.flats, 0, end_bucket)
        self.weights = solve(
            build_design_matrix(rows, self.flats) * [fit_intercept, 1, 1, 1, 1],
            prices(rows),
        )
        return self

    def predict(self, flats):
        return build_design_matrix(flats, self.flats) @ self.weights

    def rmse(self, flats, start_bucket=80, end_bucket=100):
        rows = filter_by_bucket_range(flats, start_bucket, end_bucket)
        return np.sqrt(np.mean((prices(rows) - self.predict(rows)) ** 2))


def test_streaming_service_scores_with_latest_promoted_model(spark, odd_data):
    early_filter = f"sent_at < TIMESTAMP '{serving.MID_WEEK}'"
    model_v1, model_v2 = (
        ReferenceTunedModel(compute_expected_prices(odd_data, predicate)[0])
        for predicate in ("false", early_filter)
    )
    latest_promoted = (
        (2, model_v2)
        if model_v2.rmse(model_v2.flats) <= model_v1.rmse(model_v2.flats)
        else (1, model_v1)
    )
    sql = f"SELECT city, street, floor, rooms, msg_offset, id, {early_filter} FROM {inputs_sql.PRICEABLE}"
    expected = []
    for *flat, offset, request_id, is_early in collect_rows(run_sql(odd_data, sql)):
        model_id, model = (1, model_v1) if is_early else latest_promoted
        expected.append((offset, request_id, model_id, float(model.predict([flat])[0])))
    assert_same_rows(
        serving.continuous_retrain_and_serve(spark, odd_data), expected, rel=1e-5
    )
    assert not spark.streams.active


def test_scheduled_retraining_saves_metrics_and_can_promote_new_model(
    spark, odd_data, tmp_path
):
    listings_topic, requests_topic = (
        FolderTopic(spark, name, f"{tmp_path}/{name}-topic")
        for name in ("listings", "requests")
    )
    service = PriceService.in_folder(
        str(tmp_path), listings_topic, requests_topic, LOAD_DATE
    )
    service.models.add(make_constant_model(spark, -1e9), promote=True)
    with service.running("100 milliseconds", "100 milliseconds") as queries:
        insufficient_df = frame(
            spark, MESSAGE_SCHEMA, [make_message(-99, {"city": "a"})]
        )
        for messages_df, serving_id in (insufficient_df, 1), (
            read_messages(spark, odd_data, "listings"),
            2,
        ):
            listings_topic.restore(messages_df)
            queries.loader.processAllAvailable()
            queries.trainer.processAllAvailable()
            assert service.models.current_id() == serving_id
        requests_topic.restore(read_messages(spark, odd_data, "requests"))
        queries.scorer.processAllAvailable()
    assert collect_rows(service.replies.read().select("model_id").distinct()) == [(2,)]
    flats = collect_rows(service.listings.read().dropna().drop("created_at"))
    test = filter_by_bucket_range(flats, 80, 100)
    residuals = prices(test) - ReferenceTunedModel(flats).predict(test)
    metadata = service.models.notes(2)
    expected = (
        np.sqrt(np.mean(residuals**2)),
        np.abs(residuals).mean(),
        1 - np.mean(residuals**2) / prices(test).var(),
    )
    assert (metadata["rmse"], metadata["mae"], metadata["r2"]) == pytest.approx(
        expected, rel=1e-4
    )


def test_retraining_reuses_stored_split_buckets_and_computes_missing_ones(
    spark, tmp_path
):
    topics = (
        FolderTopic(spark, name, f"{tmp_path}/{name}-topic")
        for name in ("listings", "requests")
    )
    service = PriceService.in_folder(str(tmp_path), *topics, LOAD_DATE)
    flats = get_complete_flats()
    rows = [(*flat, LOAD_DATE) for flat in flats]
    base_table = listings_table(spark, f"{tmp_path}/listings")
    service.listings.append(frame(spark, STORED_LISTING_SCHEMA, rows[::2]))
    base_table.append(frame(spark, STORED_LISTING_SCHEMA, rows[1::2]))
    holdout_df = service.listings.freeze(LOAD_DATE).where("_split_bucket >= 80")
    assert holdout_df.count() == len(filter_by_bucket_range(flats[::2], 80, 100))
    assert (
        service.listings.read().columns
        == base_table.with_stored_columns().read().columns
        == list(STORED_LISTING_SCHEMA)
    )

    service.models.add(make_constant_model(spark, 0), promote=True)
    stages = collect_stage_metrics(spark, lambda: service.retrain("monday"))
    metadata = service.models.notes(2)
    test = filter_by_bucket_range(flats, 80, 100)
    assert (metadata["n_test"], metadata["rmse"]) == (
        len(test),
        pytest.approx(ReferenceTunedModel(flats).rmse(flats), rel=1e-5),
    )
    assert metadata["serving_rmse"] == pytest.approx(
        np.sqrt(np.mean(prices(test) ** 2))
    )
    assert sum(stage.inputRecords() == len(flats) for stage in stages) == 3


def test_messages_written_by_one_task_are_read_in_multiple_partitions(spark, tmp_path):
    columns = (
        "id AS msg_offset",
        "NULL AS msg_key",
        "sha2(string(id), 512) AS payload",
        "localtimestamp() AS sent_at",
    )
    topic = FolderTopic(spark, "listings", f"{tmp_path}/topic")
    topic.restore(spark.range(120_000, numPartitions=1).selectExpr(*columns))
    assert topic.read().selectExpr("spark_partition_id()").distinct().count() >= 3


def test_daily_retraining_never_promotes_a_worse_version(spark, odd_data):
    versions = serving.gated_retraining_stream(
        spark, odd_data, date(2025, 4, 3), days=3
    ).collect()
    serving_model = None
    assert [version.run_date.day for version in versions] == [1, 2, 3]
    for version in versions:
        since = version.run_date - timedelta(28)
        flats, _ = compute_expected_prices(
            odd_data, f"sent_at < DATE '{version.run_date}'", since=since
        )
        model = ReferenceTunedModel(flats)
        serving_rmse = serving_model and serving_model.rmse(flats)
        assert (version.n_train, version.n_test) == (
            len(filter_by_bucket_range(flats, 0, 80)),
            len(filter_by_bucket_range(flats, 80, 100)),
        )
        assert version.rmse == pytest.approx(model.rmse(flats), rel=1e-5)
        assert version.serving_rmse == (
            serving_rmse and pytest.approx(serving_rmse, rel=1e-5)
        )
        assert version.promoted == (
            serving_rmse is None or model.rmse(flats) <= serving_rmse
        )
        serving_model = model if version.promoted else serving_model
