"""Pseudonyms keep formats and links, and can be undone. Every key, address and number is made up for the tests."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from flatworth.errors import ConfigurationError
from flatworth.llm.feistel import KeyedPermutation
from flatworth.llm.private_formats import iban_remainder, luhn_remainder
from flatworth.llm.pseudonyms import pseudonymize
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

KEY = b"made-up key"
PII_KIND_BY_VALUE = {
    "Jörg.example+7@mail.example.com": "email",
    "0123456789abcdef0123456789abcdef01234567": "secret",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111111111111112": "card",
    "192.0.2.41": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "123-45-6789": "ssn",
    "2024/02/29": "date",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "February 29, 2024": "date",
    "1 May 1999": "date",
    "+1 (202) 555-0142": "phone",
    "202-555-0142": "phone",
    "+44 20 7946 0958": "phone",
}
NON_PII_TEXT = "version 4.0, 2023-02-29, 1.2.3.4.5, 300.1.2.3, 666-12-3456, 1234567890123, GB00WEST12345698765432, a@b"


@pytest.mark.parametrize("size", [1, 2, 10, 64, 365])
def test_permutation_is_bijective_and_cycle_has_no_fixed_points(size):
    permutation = KeyedPermutation(KEY, "test", size)
    assert [
        permutation.backward(permutation.forward(value)) for value in range(size)
    ] == list(range(size))
    permuted = [permutation.along_cycle(value, 1) for value in range(size)]
    assert sorted(permuted) == list(range(size)) and (
        size == 1 or all(map(int.__ne__, permuted, range(size)))
    )


def test_pseudonyms_are_valid_and_consistent_for_equal_values(spark):
    pii_text = "; ".join(PII_KIND_BY_VALUE)
    docs = documents(
        spark, [(1, f"🏠 {pii_text}."), (2, f"{generate_text(2, 20_000)} ({pii_text})")]
    )
    first, second = (
        [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in pseudonymize(docs, KEY).collect()
    )
    assert first == second and [kind for kind, _ in first] == list(
        PII_KIND_BY_VALUE.values()
    )
    pseudonyms = {
        value: pseudonym for value, (_, pseudonym) in zip(PII_KIND_BY_VALUE, first)
    }
    for value, pseudonym in pseudonyms.items():
        assert value != pseudonym and re.sub(r"\w+", "x", value) == re.sub(
            r"\w+", "x", pseudonym
        )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert [
        luhn_remainder(pseudonyms[f"411111111111111{check_digit}"])
        for check_digit in (1, 2)
    ] == [0, 1]
    assert (
        iban_remainder(pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")) == 1
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.41"]).version == 4
    assert ipaddress.ip_address(pseudonyms["2001:db8::8a2e:370:7334"]).version == 6
    assert datetime.strptime(
        pseudonyms["February 29, 2024"], "%B %d, %Y"
    ).date() == date.fromisoformat(pseudonyms["2024-02-29"])
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0142"]) == "1" + pseudonyms[
        "202-555-0142"
    ].replace("-", "")
    assert (
        pseudonyms["4111111111111111"]
        not in pseudonymize(docs, b"another made-up key").first().text
    )


@pytest.mark.parametrize(
    ("value", "surroundings"),
    [
        ("BE68 5390 0754 7034", ["{} BANK", "{} 100 EUR", "{} 2024"]),
        ("4111 1111 1111 1111", ["ID12 {}", "卡号{}已"]),
        ("202-555-0142", ["电话{}。", "{}로"]),
        ("made.up@example.com", ["メールは{}です"]),
        ("张三@example.com", ["<{}>"]),
    ],
)
def test_surrounding_text_does_not_affect_detection_or_pseudonym(
    spark, value, surroundings
):
    rows = list(
        enumerate([value, *(template.format(value) for template in surroundings)])
    )
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    pseudonym, *texts = (row.text for row in sorted(pseudonymized_df.collect()))
    assert pseudonym != value and texts == [
        template.format(pseudonym) for template in surroundings
    ]
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, restore=True).select("doc_id", "text"), rows
    )


def test_padded_and_unpadded_dates_get_consistent_pseudonyms(spark):
    rows = [
        (day, f"1985-07-{day:02} 7/{day}/1985 {day}.7.1985") for day in range(1, 32)
    ]
    for row in pseudonymize(documents(spark, rows), KEY).collect():
        new_date = date.fromisoformat(row.text[:10])
        assert (
            row.text
            == f"{new_date} {new_date.month}/{new_date.day}/{new_date.year} {new_date.day}.{new_date.month}.{new_date.year}"
        )
        assert row.n_replaced == 3


def test_pseudonymization_round_trips_with_same_key(spark):
    rows = [
        (doc_id, f"at {value}, or {value}!")
        for doc_id, value in enumerate(PII_KIND_BY_VALUE)
    ] + [(99, "2024-02-29T10:00")]
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    assert pseudonymized_df.where("n_replaced = 0").isEmpty()
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, restore=True).select("doc_id", "text"), rows
    )


def test_texts_without_valid_pii_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, NON_PII_TEXT),
        (51, "2024:02:29 12:30:45, dead::beef, 10.0.1904, 3/4"),
    ]
    assert_same_rows(
        pseudonymize(documents(spark, rows), KEY), [(*row, 0, []) for row in rows]
    )
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ConfigurationError):
        pseudonymize(documents(spark, rows), b"")
