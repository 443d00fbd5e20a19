"""Tests that streaming results are independent of batch boundaries, replays and restarts."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from flatworth.models.store import ModelStore, load_model
from flatworth.operators.codec import decode
from flatworth.operators.validation import (
    build_completeness_rules,
    build_storage_rules,
    build_strict_rules,
)
from flatworth.plans import (
    inputs_sql,
    loading_sql,
    marts_sql,
    monitoring,
    monitoring_sql,
)
from flatworth.plans.drills import (
    PlannedOutage,
    UnreachableTopic,
    await_outage,
    stop_before_progress_is_recorded,
)
from flatworth.plans.inputs import LOAD_DATE, saved_models
from flatworth.schemas import (
    FLAT_SCHEMA,
    LISTING_SCHEMA,
    MESSAGE_SCHEMA,
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    STORED_LISTING_SCHEMA,
)
from flatworth.sources.dataset import TOPIC_TABLES, read_table, replay_topic
from flatworth.sources.tables import (
    ParquetTable,
    listings_table,
    quarantine_table,
    replies_table,
)
from flatworth.sources.topics import FolderTopic
from flatworth.streaming import intake
from flatworth.streaming.intake import IngestSource, ingest_listings
from flatworth.streaming.layers import LayeredListings
from flatworth.streaming.learning import DailyModelError, fit_incrementally
from flatworth.streaming.listings import CurrentListings, HourlyCityPrices
from flatworth.streaming.matching import RequestMatches
from flatworth.streaming.requests import (
    DEMAND_WINDOW,
    TopRequestedAddresses,
    count_demand,
    deduplicate_requests,
)
from flatworth.streaming.runner import StreamOptions
from flatworth.streaming.scoring import (
    score_requests,
    make_current_model_pricer,
    make_point_in_time_pricer,
)
from tests.by_hand import solve
from tests.odd_rows import odd_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    assert_same_rows,
    frame,
    make_message,
    collect_rows,
    run_sql,
    make_constant_model,
    collect_stage_metrics,
)

SAMPLE_REQUEST = {"id": 1, "city": "a", "street": "x", "floor": 0, "rooms": 0}


@pytest.fixture
def topics(spark, tmp_path):
    return {
        name: FolderTopic(spark, name, f"{tmp_path}/topics/{name}")
        for name in TOPIC_TABLES
    }


@pytest.fixture
def quarantine(spark, tmp_path):
    return quarantine_table(spark, f"{tmp_path}/quarantine")


@pytest.fixture
def options(tmp_path):
    return StreamOptions(f"{tmp_path}/checkpoint")


@pytest.fixture
def run_with_a_crash(spark, topics, options):
    """Run a job on half of the edge-case messages, crash it after a write, then publish the rest and restart it.

    The two halves of the replies are published in reverse order so that some arrive before their requests.
    """

    def publish_half(topic_names, half):
        for name in topic_names:
            rows = odd_tables()[TOPIC_TABLES[name]]
            halves = [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
            topics[name].restore(
                frame(
                    spark, MESSAGE_SCHEMA, halves[half != (name == "replies")]
                ).coalesce(1)
            )

    def run(start_query, *topic_names):
        publish_half(topic_names, 0)
        failed_query = start_query(
            replace(options, on_batch=stop_before_progress_is_recorded)
        )
        await_outage(failed_query)
        assert failed_query.exception() is not None
        publish_half(topic_names, 1)
        start_query(options).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("start", "expected"), [("earliest", [1, 2, 3]), (2, [2, 3]), ("latest", [3])]
)
def test_starting_offset_applies_only_to_first_run(
    spark, tmp_path, topics, quarantine, options, start, expected
):
    table = listings_table(spark, f"{tmp_path}/listings")
    reports = []
    for offsets in ([1, 2], [3], []):
        topics["listings"].restore(
            frame(
                spark, MESSAGE_SCHEMA, [make_message(n, {"price": n}) for n in offsets]
            )
        )
        run_options = replace(options, start=start, on_batch=reports.append)
        ingest_listings(
            topics["listings"], table, quarantine, run_options
        ).awaitTermination()
    assert sorted(row.price for row in table.read().collect()) == expected
    assert [report.counts for report in reports] == [
        {"stored": n, "rejected": 0} for n in (len(expected) - 1, 1)
    ]
    assert not list(tmp_path.glob("quarantine/part-*"))


def test_job_with_new_checkpoint_is_not_treated_as_replay(
    spark, tmp_path, topics, quarantine
):
    table = listings_table(spark, f"{tmp_path}/listings")
    topics["listings"].restore(
        frame(spark, MESSAGE_SCHEMA, [make_message(1, SAMPLE_REQUEST)])
    )
    for job in ("first", "second"):
        ingest_listings(
            topics["listings"], table, quarantine, StreamOptions(f"{tmp_path}/{job}")
        ).awaitTermination()
    assert table.read().count() == 2


def test_validation_passes_or_quarantines_each_message(
    spark, odd_data, tmp_path, topics, quarantine, run_with_a_crash
):
    schemas = {"listings": LISTING_SCHEMA, "requests": REQUEST_SCHEMA}
    sources = [
        IngestSource(topics[name], schema, build_strict_rules(schema))
        for name, schema in schemas.items()
    ]
    valid_tables = {
        name: ParquetTable(
            spark, f"{tmp_path}/{name}", {"msg_offset": "bigint", **schema}
        )
        for name, schema in schemas.items()
    }
    run_with_a_crash(
        lambda opts: intake.validate_messages(sources, valid_tables, quarantine, opts),
        *schemas,
    )
    assert_matches_sql(
        quarantine.read(), odd_data, loading_sql.QUARANTINE_MESSAGES_STREAM
    )
    for name, table in valid_tables.items():
        quarantined_df = quarantine.read().where(f"topic = '{name}'")
        all_offsets_df = (
            table.read().select("msg_offset").union(quarantined_df.select("msg_offset"))
        )
        assert_same_rows(
            all_offsets_df, [row[:1] for row in odd_tables()[TOPIC_TABLES[name]]]
        )


def test_raw_archive_recovers_from_crash(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    archive = intake.raw_layer(spark, f"{tmp_path}/raw")
    run_with_a_crash(
        lambda opts: intake.archive_messages(list(topics.values()), archive, opts),
        *topics,
    )
    assert_matches_sql(
        archive.read(), odd_data, loading_sql.ARCHIVE_RAW_MESSAGES_STREAM
    )
    partition_rows = [
        row
        for row in odd_tables()["reply_messages"]
        if row[3].date() == date(2025, 4, 1)
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/raw/topic=replies/sent_date=2025-04-01"),
        partition_rows,
    )


def test_load_log_recovers_from_crash(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    sources = [
        IngestSource(topics["listings"], LISTING_SCHEMA, build_storage_rules()),
        IngestSource(
            topics["requests"], REQUEST_SCHEMA, build_completeness_rules(FLAT_SCHEMA)
        ),
    ]
    load_log = ParquetTable(spark, f"{tmp_path}/log", intake.LOAD_LOG)
    run_with_a_crash(
        lambda opts: intake.log_loads(sources, load_log, opts), "listings", "requests"
    )
    assert_matches_sql(
        intake.summarize_loads(load_log.read(), "hour_start"),
        odd_data,
        loading_sql.LOAD_REPORT_STREAM,
    )
    batches_df = intake.summarize_loads(load_log.read(), "batch_id").where(
        "topic = 'listings'"
    )
    n = len(odd_tables()["listing_messages"])
    assert_same_rows(
        batches_df.select("batch_id", "rows_in"), [(0, n // 2), (1, n - n // 2)]
    )


def test_listing_upsert_recovers_from_crash(
    spark, odd_data, tmp_path, topics, quarantine, run_with_a_crash
):
    listings = CurrentListings(spark, f"{tmp_path}/current")
    run_with_a_crash(
        lambda opts: listings.follow(topics["listings"], quarantine, opts), "listings"
    )
    assert_matches_sql(listings.read(), odd_data, loading_sql.UPSERT_LISTINGS_STREAM)
    n_merged = sum(row.n_messages for row in listings.read().collect())
    assert n_merged + quarantine.read().count() == len(odd_tables()["listing_messages"])


def test_layers_recover_from_failure_between_layer_writes(
    spark, odd_data, tmp_path, options, monkeypatch
):
    flats_df = read_table(spark, odd_data, "flats")
    source = replay_topic(spark, odd_data, "listings")
    failing_layers, restarted_layers = (
        LayeredListings(spark, str(tmp_path)) for _ in range(2)
    )
    original_merge = failing_layers._mart.merge

    def fail_after_initial_load(df, delivery):
        if delivery != "flats":
            raise PlannedOutage("stopped before the mart")
        original_merge(df, delivery)

    monkeypatch.setattr(failing_layers._mart, "merge", fail_after_initial_load)
    await_outage(failing_layers.follow(flats_df, source, options))
    restarted_layers.follow(flats_df, source, options).awaitTermination()
    assert_matches_sql(restarted_layers.mart(), odd_data, marts_sql.RAW_TO_MART_STREAM)
    assert_same_rows(
        restarted_layers.raw_messages.read(), odd_tables()["listing_messages"]
    )
    reasons = set(collect_rows(restarted_layers.rejected().select("source", "reason")))
    assert {
        ("flats", "missing"),
        ("flats", "empty"),
        ("messages", "unreadable"),
    } <= reasons


def test_batch_does_not_shuffle_stored_listings_for_updated_addresses(
    spark, tmp_path, topics, options
):
    stored_rows = [("a", "x", 0, 0, price, LOAD_DATE) for price in range(1, 2001)]
    flats_df = frame(spark, STORED_LISTING_SCHEMA, stored_rows)
    layers = LayeredListings(spark, f"{tmp_path}/layers")
    layers.follow(flats_df, topics["listings"], options).awaitTermination()
    assert_same_rows(layers.mart(), [("a", "x", 2000, 0, 1000.5, 1000.5)])
    topics["listings"].restore(
        frame(
            spark, MESSAGE_SCHEMA, [make_message(0, {**SAMPLE_REQUEST, "price": 2001})]
        )
    )
    stages = collect_stage_metrics(
        spark,
        lambda: layers.follow(flats_df, topics["listings"], options).awaitTermination(),
    )
    assert_same_rows(layers.mart(), [("a", "x", 2001, 1, 1001.0, 1001.0)])
    assert_same_rows(
        layers.cleaned.read().groupBy("source").count(),
        [("flats", 2000), ("messages", 1)],
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_listing_updates_shift_median_in_both_directions(
    spark, tmp_path, topics, options, tiny_limits
):
    sizes = {
        f"{n} and {m}": (n, m)
        for n in (0, 1, 2, 9, 10, 61)
        for m in (0, 1, 2, 7, 44)
        if n + m
    }
    stored_prices = {
        street: [100 + (k * 2 // 3) ** 2 for k in range(n)]
        for street, (n, _) in sizes.items()
    }
    rows = [
        ("a", street, k, 0, price, LOAD_DATE)
        for street in sizes
        for k, price in enumerate(stored_prices[street])
    ]
    flats_df = frame(spark, STORED_LISTING_SCHEMA, rows * 2)
    layers = LayeredListings(spark, f"{tmp_path}/layers")
    for minute, min_price in enumerate([1, 9000]):
        new_prices = {
            street: range(min_price, min_price + m) for street, (_, m) in sizes.items()
        }
        payloads = [
            {**SAMPLE_REQUEST, "id": p - min_price, "street": street, "price": p}
            for street in sizes
            for p in new_prices[street]
        ]
        messages = [
            make_message(1000 * minute + n, payload, minute)
            for n, payload in enumerate(payloads)
        ]
        topics["listings"].restore(frame(spark, MESSAGE_SCHEMA, messages))
        layers.follow(flats_df, topics["listings"], options).awaitTermination()
        prices = {
            street: [*stored_prices[street], *new_prices[street]] for street in sizes
        }
        expected = [
            ("a", s, len(p), len(new_prices[s]), np.mean(p), np.median(p))
            for s, p in prices.items()
        ]
        assert_same_rows(layers.mart(), expected)


def test_hourly_prices_recover_from_crash(
    spark, odd_data, tmp_path, topics, tiny_limits, run_with_a_crash
):
    hourly_prices = HourlyCityPrices(spark, f"{tmp_path}/hours")
    run_with_a_crash(
        lambda opts: hourly_prices.follow(topics["listings"], opts), "listings"
    )
    assert_matches_sql(
        hourly_prices.read(), odd_data, monitoring_sql.HOURLY_CITY_PRICES_STREAM
    )


def test_daily_model_error_recovers_from_crash(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    daily_error = DailyModelError(spark, f"{tmp_path}/days")
    model = saved_models(spark, odd_data).current()
    run_with_a_crash(
        lambda opts: daily_error.follow(topics["listings"], model, opts), "listings"
    )
    assert_matches_sql(
        daily_error.read(), odd_data, monitoring_sql.LIVE_MODEL_ERROR_STREAM
    )


def test_incremental_fit_matches_batch_fit(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    listings_sql = inputs_sql.indexed(inputs_sql.LISTINGS, inputs_sql.CURRENT_LABELS)
    sql = f"SELECT 1, floor, rooms, city_index, street_index, price FROM {listings_sql} WHERE {inputs_sql.HAS_FEATURES_AND_PRICE}"
    samples = np.array(collect_rows(run_sql(odd_data, sql)), float)
    weights = solve(samples[:, :-1], samples[:, -1])
    expected = [
        (
            len(samples),
            *weights,
            np.sqrt(np.mean((samples[:, -1] - samples[:, :-1] @ weights) ** 2)),
        )
    ]
    assert_same_rows(monitoring.incremental_fit_stream(spark, odd_data), expected)

    dictionary = saved_models(spark, odd_data).current().dictionary
    run_with_a_crash(
        lambda opts: fit_incrementally(
            topics["listings"], dictionary, f"{tmp_path}/model", opts
        ),
        "listings",
    )
    model = load_model(spark, f"{tmp_path}/model")
    assert_same_rows(
        [(model.notes["n_rows"], *model.coefficients, model.notes["rmse"])], expected
    )


def test_incremental_fit_on_empty_input_returns_null_coefficients(spark, no_data):
    assert collect_rows(monitoring.incremental_fit_stream(spark, no_data)) == [
        (0, *[None] * 6)
    ]


def test_deduplication_state_survives_restart(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    deduped_table = ParquetTable(spark, f"{tmp_path}/passed", REQUEST_SCHEMA)
    run_with_a_crash(
        lambda opts: deduplicate_requests(topics["requests"], deduped_table, opts),
        "requests",
    )
    assert_matches_sql(
        deduped_table.read(), odd_data, monitoring_sql.DROP_RESENT_REQUESTS_STREAM
    )


def test_matches_requests_to_replies_across_batches(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    matches = RequestMatches(spark, f"{tmp_path}/matches")
    run_with_a_crash(
        lambda opts: matches.follow(topics["requests"], topics["replies"], opts),
        "requests",
        "replies",
    )
    assert_matches_sql(
        matches.read(), odd_data, monitoring_sql.MATCH_REQUESTS_TO_REPLIES_STREAM
    )


def test_matches_late_reply_with_earliest_event_time_across_midnight(
    spark, tmp_path, topics, options
):
    matches = RequestMatches(spark, f"{tmp_path}/matches")
    topics["requests"].restore(
        frame(spark, MESSAGE_SCHEMA, [make_message(1, SAMPLE_REQUEST, -1)])
    )
    for offset, minute in ((5, 9), (6, 0.5), (7, 3)):
        topics["replies"].restore(
            frame(
                spark,
                MESSAGE_SCHEMA,
                [make_message(offset, {"id": 1, "prediction": minute}, minute)],
            )
        )
        matches.follow(
            topics["requests"], topics["replies"], options
        ).awaitTermination()
    assert collect_rows(matches.read()) == [(1, 1, 6, 0.5, 90.0)]


def test_matches_messages_with_min_and_max_timestamps_across_batches(
    spark, tmp_path, topics, options
):
    matches = RequestMatches(spark, f"{tmp_path}/matches")
    for name, payload in ("requests", '{"id": 1}'), (
        "replies",
        '{"id": 1, "prediction": 5}',
    ):
        boundary_messages = [
            (1, None, payload, datetime.min),
            (2, None, payload, datetime.max),
        ]
        topics[name].restore(frame(spark, MESSAGE_SCHEMA, boundary_messages))
        matches.follow(
            topics["requests"], topics["replies"], options
        ).awaitTermination()
    assert_same_rows(matches.read(), [(1, 1, 1, 5.0, 0.0), (2, 1, 2, 5.0, 0.0)])


def test_deduplication_stores_no_state_for_requests_without_id(
    spark, tmp_path, topics, options
):
    deduped_table = ParquetTable(spark, f"{tmp_path}/passed", REQUEST_SCHEMA)
    payloads = [SAMPLE_REQUEST, SAMPLE_REQUEST, {"city": "a"}, {"city": "a"}]
    topics["requests"].restore(
        frame(
            spark, MESSAGE_SCHEMA, [make_message(*args) for args in enumerate(payloads)]
        )
    )
    query = deduplicate_requests(topics["requests"], deduped_table, options)
    query.awaitTermination()
    assert (
        deduped_table.read().count(),
        query.lastProgress["stateOperators"][0]["numRowsTotal"],
    ) == (3, 1)


def test_top_requested_address_counts_are_within_error_bound(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    sql = f"SELECT city, street FROM {inputs_sql.REQUESTS} WHERE city IS NOT NULL AND street IS NOT NULL"
    exact_counts = Counter(collect_rows(run_sql(odd_data, sql)))
    expected = [
        (*address, n, exact_counts.total()) for address, n in exact_counts.items()
    ]
    assert_same_rows(
        monitoring.approx_busiest_addresses_stream(spark, odd_data), expected
    )

    top_addresses = TopRequestedAddresses(spark, f"{tmp_path}/summary", capacity=10)
    run_with_a_crash(
        lambda opts: top_addresses.follow(topics["requests"], opts), "requests"
    )
    ((city, street, estimate, n_total),) = collect_rows(
        top_addresses.read(min_share=0.1)
    )
    assert n_total == exact_counts.total()
    assert (city, street) == exact_counts.most_common(1)[0][0]
    assert 0 <= exact_counts[city, street] - estimate <= n_total / 10


def assert_demand_within_bounds(windows_df, data_dir):
    messages = collect_rows(
        run_sql(
            data_dir,
            f"SELECT city, sent_at FROM {inputs_sql.REQUESTS} ORDER BY msg_offset",
        )
    )
    on_time_counts, total_counts, max_event_time = Counter(), Counter(), messages[0][1]
    slide = timedelta(minutes=15)
    watermark_delay = timedelta(minutes=30)
    for city, sent_at in messages:
        keys = [
            (city, sent_at - (sent_at - BASE_TIMESTAMP) % slide - n * slide)
            for n in range(4)
            if city is not None
        ]
        total_counts.update(keys)
        on_time_counts.update(
            keys if max_event_time - sent_at < watermark_delay else []
        )
        max_event_time = max(max_event_time, sent_at)
    actual_counts = {(city, start): n for city, start, n in collect_rows(windows_df)}
    assert len(actual_counts) == windows_df.count()
    assert all(
        max(on_time_counts[key], 1) <= n <= total_counts[key]
        for key, n in actual_counts.items()
    )
    assert {
        key
        for key in on_time_counts
        if key[1] + 4 * slide + watermark_delay < max_event_time
    } <= set(actual_counts)


def test_demand_windows_are_written_exactly_once(
    spark, odd_data, tmp_path, topics, run_with_a_crash
):
    assert_demand_within_bounds(
        monitoring.request_demand_windows_stream(spark, odd_data), odd_data
    )
    windows_table = ParquetTable(spark, f"{tmp_path}/windows", DEMAND_WINDOW)
    run_with_a_crash(
        lambda opts: count_demand(topics["requests"], windows_table, opts), "requests"
    )
    assert_demand_within_bounds(windows_table.read(), odd_data)


def test_message_without_city_advances_watermark(spark, tmp_path, topics, options):
    windows_table = ParquetTable(spark, f"{tmp_path}/windows", DEMAND_WINDOW)
    topics["requests"].restore(
        frame(
            spark,
            MESSAGE_SCHEMA,
            [make_message(1, SAMPLE_REQUEST), make_message(2, "ping", 91)],
        )
    )
    count_demand(topics["requests"], windows_table, options).awaitTermination()
    assert_same_rows(
        windows_table.read(),
        [("a", BASE_TIMESTAMP - timedelta(minutes=15 * n), 1) for n in range(4)],
    )


def test_replayed_batch_uses_original_model_after_promotion(
    spark, tmp_path, topics, quarantine, options
):
    store = ModelStore(spark, f"{tmp_path}/models")
    table = replies_table(spark, f"{tmp_path}/replies")
    for price, topic in (
        (100, UnreachableTopic(spark, "replies", f"{tmp_path}/down")),
        (200, topics["replies"]),
    ):
        store.promote(store.add(make_constant_model(spark, price)))
        topics["requests"].restore(
            frame(
                spark,
                MESSAGE_SCHEMA,
                [make_message(price, {**SAMPLE_REQUEST, "id": price})],
            )
        )
        await_outage(
            score_requests(
                topics["requests"],
                make_current_model_pricer(store),
                topic,
                table,
                quarantine,
                options,
            )
        )
    assert_same_rows(
        decode(topics["replies"].read(), REPLY_SCHEMA).select(*REPLY_SCHEMA),
        [(100, 100.0), (200, 200.0)],
    )
    assert_same_rows(
        table.read().select(*REPLY_SCHEMA, "model_id"),
        [("100", 100, 1), ("200", 200, 2)],
    )


def test_running_scoring_query_loads_new_model_version(
    spark, tmp_path, topics, quarantine, options
):
    store = ModelStore(spark, f"{tmp_path}/models")
    table = replies_table(spark, f"{tmp_path}/replies")
    pricer = make_point_in_time_pricer(ModelStore(spark, f"{tmp_path}/models"))
    run_options = replace(options, cadence="100 milliseconds")
    query = score_requests(
        topics["requests"], pricer, None, table, quarantine, run_options
    )
    try:
        for saved_minute, sent_minutes in ((10, [9]), (20, [10, 25]), (30, [19, 30])):
            store.add(
                make_constant_model(spark, saved_minute),
                saved_at=BASE_TIMESTAMP + timedelta(minutes=saved_minute),
            )
            topics["requests"].restore(
                frame(
                    spark,
                    MESSAGE_SCHEMA,
                    [
                        make_message(minute, SAMPLE_REQUEST, minute)
                        for minute in sent_minutes
                    ],
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    replies_df = table.read().select("request_offset", "model_id", "prediction")
    assert_same_rows(
        replies_df,
        [(9, None, None), (10, 1, 10), (19, 1, 10), (25, 2, 20), (30, 3, 30)],
    )
