"""Tests for encoding, decoding, validating and publishing messages. The malformed payloads are synthetic."""

import json
import logging

import pytest

from flatworth.operators.codec import decode
from flatworth.operators.validation import screen, build_strict_rules
from flatworth.plans.drills import PlannedOutage, UnreachableTopic
from flatworth.plans.publishing import publish_listings, publish_requests
from flatworth.schemas import (
    LISTING_SCHEMA,
    MESSAGE_SCHEMA,
    PRICED_FLAT_SCHEMA,
    REQUEST_SCHEMA,
)
from flatworth.sources.topics import FolderTopic
from flatworth.streaming.publishing import send_listings
from tests.odd_rows import MALFORMED_PAYLOADS, odd_tables
from tests.support import (
    assert_same_rows,
    frame,
    make_message,
    get_physical_plan,
    collect_rows,
)

VALID_LISTING = {
    "id": 1,
    "city": "Oxbury",
    "street": "Elm Lane",
    "floor": 2,
    "rooms": 3,
    "price": 4_000_000,
}


def decode_payloads(spark, payloads):
    return decode(
        frame(
            spark,
            MESSAGE_SCHEMA,
            [
                make_message(*offset_and_payload)
                for offset_and_payload in enumerate(payloads)
            ],
        ),
        LISTING_SCHEMA,
    )


def test_malformed_payloads_decode_to_null_fields(spark):
    payloads = [
        *MALFORMED_PAYLOADS,
        '{"id": 1,}',
        "{'id': 1}",
        '{"id": 1, "city": "a\\q"}',
        '{"id": "q", "city": "a",',
    ]
    assert set(
        collect_rows(
            decode_payloads(spark, payloads).select("readable", *LISTING_SCHEMA)
        )
    ) == {(False, *[None] * 6)}


def test_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        {**VALID_LISTING, "floor": invalid_value}
        for invalid_value in (
            "3",
            "",
            2.5,
            4.0,
            True,
            [2, {"rooms": 9}],
            {"id": 5},
            2**31,
        )
    ]
    expected = (True, *{**VALID_LISTING, "floor": None}.values())
    assert set(
        collect_rows(
            decode_payloads(spark, payloads).select("readable", *LISTING_SCHEMA)
        )
    ) == {expected}


def test_decode_matches_only_exact_top_level_keys(spark):
    payload = ' {"ID": 1, "seller": {"city": "x"}, "street": 17, "city": "\\u0416\\n", "_faulty": "y"}\n'
    assert collect_rows(
        decode_payloads(spark, [payload]).select("readable", "id", "city", "street")
    ) == [(True, None, "Ж\n", "17")]


def test_filters_do_not_reparse_payloads(spark, odd_data):
    listings_df = decode(
        spark.read.parquet(f"{odd_data}/listing_messages.parquet"), LISTING_SCHEMA
    )
    filtered_df = listings_df.where("city IS NOT NULL AND floor > 1 AND readable")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(listings_df).count("from_json")
        == 2
    )


def test_strict_rules_report_first_invalid_field(spark):
    cases = [
        (VALID_LISTING, None, None),
        (
            {
                **VALID_LISTING,
                "city": "",
                "street": "🏠" * 100,
                "floor": 20,
                "price": 1_000_000,
            },
            None,
            None,
        ),
        ("[]", None, "unreadable"),
        ({**VALID_LISTING, "id": None, "floor": 0}, "id", "missing"),
        ({**VALID_LISTING, "street": "x" * 101, "rooms": "2"}, "street", "too_long"),
        ({**VALID_LISTING, "rooms": "2", "price": 1}, "rooms", "mistyped"),
        ({**VALID_LISTING, "price": 10_000_001}, "price", "out_of_range"),
    ]
    validated_df = screen(
        decode_payloads(spark, [case[0] for case in cases]),
        build_strict_rules(LISTING_SCHEMA),
    ).orderBy("msg_offset")
    assert collect_rows(validated_df.select("field", "reason")) == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize(
    ("plan", "fields"),
    [(publish_listings, LISTING_SCHEMA), (publish_requests, REQUEST_SCHEMA)],
)
def test_published_rows_round_trip_with_unique_ids(spark, odd_data, plan, fields):
    received = collect_rows(plan(spark, odd_data))
    assert_same_rows(
        [row[3:] for row in received],
        [flat[: len(fields) - 1] for flat in odd_tables()["flats"]],
    )
    assert len({row[2] for row in received}) == len(received)
    for payload, json_keys, *values in received:
        expected = {
            name: value for name, value in zip(fields, values) if value is not None
        }
        assert json.loads(payload) == expected
        assert json_keys == ",".join(expected)


def test_ids_and_offsets_are_unique_across_runs(spark, tmp_path):
    topic = FolderTopic(spark, "listings", str(tmp_path))
    flats_df = frame(spark, PRICED_FLAT_SCHEMA, [("a", "b", 1, 2, 3)] * 5)
    assert [send_listings(flats_df, topic), send_listings(flats_df, topic)] == [5, 5]
    counts_df = decode(topic.read(), LISTING_SCHEMA).selectExpr(
        "count(DISTINCT id)", "count(DISTINCT msg_offset)"
    )
    assert collect_rows(counts_df) == [(10, 10)]


def test_empty_input_sends_nothing_and_logs_warning(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        assert (
            send_listings(
                frame(spark, PRICED_FLAT_SCHEMA, []),
                FolderTopic(spark, "listings", str(tmp_path)),
            )
            == 0
        )
    assert "nothing was sent" in caplog.text
    assert not list(tmp_path.glob("part-*"))


def test_send_failure_propagates(spark, tmp_path):
    with pytest.raises(PlannedOutage):
        send_listings(
            frame(spark, PRICED_FLAT_SCHEMA, [("a", "b", 1, 2, 3)]),
            UnreachableTopic(spark, "x", str(tmp_path)),
        )
