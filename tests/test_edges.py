"""Boundary tests for plans, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

from flatworth.plans import curation, marts, pricing, training
from tests.support import BASE_TIMESTAMP, assert_same_rows, write_data_dir, make_message

FIRST_DAY = date(2025, 3, 3)
FLAT = {"id": 1, "city": "a", "street": "x", "floor": 1, "rooms": 2}


def day(offset):
    return FIRST_DAY + timedelta(offset)


def timestamp_at_minute(minute):
    return BASE_TIMESTAMP + timedelta(minutes=minute)


def test_reverted_price_starts_new_period_and_zero_length_periods_are_kept(
    spark, tmp_path
):
    price_events = [(4, 10, 0), (1, 10, 1), (2, 20, 5), (3, 10, 5), (5, None, 9)]
    messages = [
        make_message(offset, {**FLAT, "price": price}, minute)
        for offset, price, minute in price_events
    ]
    periods_df = curation.listing_price_history(
        spark, write_data_dir(tmp_path, listing_messages=messages)
    ).drop(*FLAT)
    closed_periods = [
        (4, 10, 1, timestamp_at_minute(0), timestamp_at_minute(5), 2),
        (2, 20, 2, timestamp_at_minute(5), timestamp_at_minute(5), 1),
    ]
    assert_same_rows(
        periods_df, [*closed_periods, (3, 10, 3, timestamp_at_minute(5), None, 1)]
    )


def test_comparable_price_requires_five_listings_and_null_keys_never_match(
    spark, tmp_path
):
    flats = [("a", "x", 1, 2, price, day(0)) for price in (1, 2, 3, 4, 5)] + [
        ("a", "y", 1, 2, 90, day(0))
    ] * 4
    flats += [
        ("b", "x", 1, 3, 99, day(0)),
        ("a", "y", 1, 2, 90, day(-1)),
        ("a", "y", None, 2, 90, day(0)),
    ]
    payloads = [
        FLAT,
        {**FLAT, "street": "y"},
        {**FLAT, "city": None},
        {**FLAT, "rooms": 3},
        {},
        "not a request",
    ]
    data_dir = write_data_dir(
        tmp_path,
        flats=flats,
        request_messages=[make_message(*args) for args in enumerate(payloads)],
    )
    expected = [
        (0, 1, "address", 5, 3.0),
        (1, 1, "city", 9, 5.0),
        (2, 1, "rooms", 9, 5.0),
        (3, 1, "all", 10, 47.5),
    ]
    assert_same_rows(
        pricing.comparable_price(spark, data_dir),
        [*expected, (4, None, "all", 10, 47.5)],
    )


def test_drift_ranges_from_identical_to_disjoint_distributions(spark, tmp_path):
    flats = [("a", "X", 1, rooms, 9, day(0)) for rooms in (2, 3, 3, 3)]
    requests = [
        make_message(1, FLAT),
        make_message(2, {**FLAT, "floor": 7}),
        make_message(3, {**FLAT, "rooms": None}, 2000),
    ]
    drift_df = pricing.request_feature_drift(
        spark, write_data_dir(tmp_path, flats=flats, request_messages=requests)
    )
    expected = [
        ("city", 2, 0, 0.0),
        ("street", 2, 2, 1.0),
        ("floor", 2, 1, 0.5),
        ("rooms", 2, 0, 0.75),
    ]
    assert_same_rows(drift_df, [(BASE_TIMESTAMP.date(), *row) for row in expected])


def test_one_day_gap_ends_run_of_replayed_rows(spark, tmp_path):
    flat, null_flat = ("a", "x", 1, 2, 3), (None,) * 5
    flats = [(*flat, day(offset)) for offset in (0, 0, 1, 2, 4)] + [
        (*null_flat, day(0))
    ] * 2
    runs_df = curation.remove_replayed_rows(
        spark, write_data_dir(tmp_path, flats=flats)
    )
    assert_same_rows(
        runs_df,
        [
            (*flat, day(0), day(2), 4),
            (*flat, day(4), day(4), 1),
            (*null_flat, day(0), day(0), 2),
        ],
    )


def test_city_model_requires_thirty_listings_and_non_collinear_features(
    spark, tmp_path
):
    flats = [
        ("exact", "x", n % 7, n % 3, 5 + 10 * (n % 7) + 200 * (n % 3), day(0))
        for n in range(30)
    ]
    flats += [("small", *flat[1:]) for flat in flats[:29]] + [
        ("tied", "x", n, 2 * n, n, day(0)) for n in range(30)
    ]
    models_df = training.per_city_models(spark, write_data_dir(tmp_path, flats=flats))
    assert_same_rows(
        models_df,
        [("exact", 30, 5.0, 10.0, 200.0, 0.0), ("tied", 30, None, None, None, None)],
    )


def test_price_trend_groups_by_calendar_week(spark, tmp_path):
    day_prices = [(0, 10), (6, 30), (7, 40), (21, 80), (28, 60), (28, 0)]
    data_dir = write_data_dir(
        tmp_path,
        flats=[
            ("a", None, None, 2, price, day(offset)) for offset, price in day_prices
        ],
    )
    weeks = [
        (0, 2, 20.0, None, 20.0),
        (7, 1, 40.0, 2.0, 80 / 3),
        (21, 1, 80.0, None, 40.0),
        (28, 1, 60.0, 0.75, 60.0),
    ]
    assert_same_rows(
        marts.city_price_trend(spark, data_dir),
        [("a", 2, day(start), *metrics) for start, *metrics in weeks],
    )


def test_quality_rule_bounds_are_inclusive(spark, tmp_path):
    flats = [("🏠" * 100, "a b", 1, 5, 1_000_000), ("x" * 101, "", 21, 1, 10_000_000)]
    flats += [("X", "a b\u00a0", 20, 0, 999_999)]
    data_dir = write_data_dir(
        tmp_path, flats=[(*flat, day(0)) for flat in [*flats, flats[0], (None,) * 5]]
    )
    n_invalid = {"city": 1, "street": 2, "floor": 1, "rooms": 1, "price": 1}
    expected = [(day(0), column, 5, 1, n, 3, 1) for column, n in n_invalid.items()]
    assert_same_rows(curation.quality_report(spark, data_dir), expected)


def test_imputes_lower_median_from_first_level_with_thirty_listings(spark, tmp_path):
    flats = [("a", "x", n, 1 + n // 15, 9, day(0)) for n in range(30)] + [
        ("a", "y", 50, 3, 9, day(0))
    ] * 29
    flats += [("b", "x", 70, 4, 9, day(0))] * 29
    payloads = [
        {**FLAT, "floor": -4},
        {"city": "a", "street": "x"},
        {"city": "a", "street": "y", "rooms": 9},
    ]
    payloads += [{"city": "b"}]
    messages = [make_message(*args) for args in enumerate(payloads)]
    model_rows = [(1, BASE_TIMESTAMP, 0.1, 0.3, True, 0.5, 1.0, 1000.0, 0.0, 0.0)]
    data_dir = write_data_dir(
        tmp_path, flats=flats, request_messages=messages, saved_models=model_rows
    )
    expected = [
        (-4, 2, None, 1996.5),
        (14, 1, "address", 1014.5),
        (29, 9, "city", 9029.5),
        (50, 3, "all", 3050.5),
    ]
    assert_same_rows(
        pricing.impute_missing_features(spark, data_dir),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_four_week_listing_window_excludes_start_and_includes_end(spark, tmp_path):
    flats = [
        ("a", "x", None, None, 10, day(-1)),
        ("a", "y", 1, 1, 40, day(26)),
        ("a", None, 1, 1, 7, day(5)),
    ]
    requests = [
        make_message(1, FLAT),
        make_message(2, FLAT, 1e-6),
        make_message(3, {**FLAT, "city": "b"}),
        make_message(4, {"city": "a"}),
    ]
    listings = [make_message(1, {**FLAT, "price": 100})]
    data_dir = write_data_dir(
        tmp_path, flats=flats, listing_messages=listings, request_messages=requests
    )
    expected = [(1, 2, 25.0, 1, 10.0), (2, 2, 70.0, 1, 100.0), (3, 0, None, 0, None)]
    assert_same_rows(marts.point_in_time_market_features(spark, data_dir), expected)
