"""Tests for column expressions and DataFrame helpers."""

import sys
from datetime import date, datetime

from pyspark.sql.functions import col

from flatworth.frames import conform_to_schema, create_small_dataframe
from flatworth.functions.conditions import first_match
from flatworth.functions.prices import round_price
from flatworth.functions.text import WHITE_SPACE, is_padded, normalize_padding
from flatworth.functions.times import (
    truncate_to_hour,
    from_instant,
    timestamp_literal,
    seconds_between,
    time_bucket_index,
    to_instant,
    week_start,
)
from tests.support import frame, collect_rows

# This hour does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 15, 123456)


def test_create_small_dataframe_preserves_values(spark):
    dtypes = [
        "string",
        "boolean",
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "date",
        "timestamp_ntz",
    ]
    row = (
        None,
        True,
        -(2**63),
        1e-300,
        0.1 + 0.2,
        "it's \\n ${x} 🏠",
        "",
        date(1, 1, 1),
        DST_GAP_TIMESTAMP,
    )
    assert collect_rows(
        create_small_dataframe(
            spark, {f"c{i}": dtype for i, dtype in enumerate(dtypes)}, [row]
        )
    ) == [row]


def test_create_small_dataframe_preserves_schema_when_empty(spark):
    schema = {
        "name": "string",
        "n": "bigint",
        "sent_at": "timestamp_ntz",
        "total": "decimal(38,0)",
    }
    assert create_small_dataframe(spark, schema).dtypes == list(schema.items())


def test_conform_to_schema_selects_reorders_and_casts_columns(spark):
    df = frame(spark, {"extra": "int", "n": "int", "id": "bigint"}, [(1, 2, 3)])
    assert collect_rows(conform_to_schema(df, {"id": "string", "n": "bigint"})) == [
        ("3", 2)
    ]


def test_first_match_returns_value_of_first_true_condition(spark):
    match_expr = first_match([(col("id") < 1, "a"), (col("id") < 2, "b")])
    assert collect_rows(spark.range(3).select(match_expr)) == [("a",), ("b",), (None,)]


def test_round_price_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = {
        2.5: 2,
        3.5: 4,
        -2.5: -2,
        -0.4: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        float("nan"): None,
    }
    prices_df = frame(spark, {"price": "double"}, zip(cases))
    assert collect_rows(prices_df.select(round_price("price"))) == list(
        zip(cases.values())
    )


def test_time_functions_ignore_session_time_zone(spark):
    times_df = spark.range(1).withColumns(
        {
            "earlier": timestamp_literal(datetime(2025, 3, 30, 1, 30, 15)),
            "later": timestamp_literal(DST_GAP_TIMESTAMP),
        }
    )
    result_df = times_df.select(
        "later",
        truncate_to_hour("later"),
        from_instant(to_instant("later")),
        seconds_between("earlier", "later"),
        time_bucket_index("later", 600) - time_bucket_index("earlier", 600),
    )
    assert collect_rows(result_df) == [
        (DST_GAP_TIMESTAMP, datetime(2025, 3, 30, 2), DST_GAP_TIMESTAMP, 3600.123456, 6)
    ]


def test_weeks_start_on_monday(spark):
    days_df = frame(
        spark, {"day": "date"}, [(date(2025, 3, 30),), (date(2025, 3, 31),)]
    )
    assert collect_rows(days_df.select(week_start("day"))) == [
        (date(2025, 3, 24),),
        (date(2025, 3, 31),),
    ]


def test_padding_is_detected_and_normalized(spark):
    names_df = frame(
        spark, {"name": "string"}, [("\t a\N{NO-BREAK SPACE}\r\n b ",), ("a b",)]
    )
    assert collect_rows(
        names_df.select(normalize_padding("name"), is_padded("name"))
    ) == [("a b", True), ("a b", False)]


def test_white_space_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )
