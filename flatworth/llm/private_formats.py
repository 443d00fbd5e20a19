"""Supported PII formats, and how each is matched, validated and enumerated for pseudonymization.

Each format maps its valid values to integer ranks. Its replacement function applies ``permute(rank, size)`` and
formats the result like the original. It returns None for a value that matches the pattern but fails validation.
"""

import ipaddress
import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial
from typing import NamedTuple

Permute = Callable[[int, int], int]

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]
# Country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Thai, Lao, kana, Han and Hangul: scripts whose letters can be adjacent to a value with no space between.
UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u3000-\u30ff\u3400-\u9fff\uac00-\ud7ff"
_UNSPACED_LETTER = rf"(?:(?=\w)[{UNSPACED_SCRIPTS}])"
_WORD_CHAR = rf"[^\W{UNSPACED_SCRIPTS}]"

_MAILBOX_PATTERN = rf"(?=[\w.%+-]{{1,64}}+@)(?:{_WORD_CHAR}(?:{_WORD_CHAR}|[.%+-])*+|{_UNSPACED_LETTER}++)"
_DOMAIN_PATTERN = rf"(?:[\w-]{{1,63}}\.){{1,8}}(?:[^\W\d_{UNSPACED_SCRIPTS}]{{2,24}}|{_UNSPACED_LETTER}{{2,24}})"
# When a number or an uppercase word follows an IBAN with spaces, only the length determines where the IBAN ends.
_KNOWN_LENGTH_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


class PiiFormat(NamedTuple):
    """The regex pattern and replacement function for one format of a PII type."""

    kind: str
    pattern: str
    replace: Callable[[str, Permute], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the checksum modulo 97 of an IBAN without spaces, which is 1 for a valid IBAN."""
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _permute_choices(
    values: Sequence, choices: Sequence[Sequence], permute: Permute
) -> list | None:
    """Encode the values' indices in their choices as a mixed-radix integer, permute it and decode the result."""
    rank = 0
    for value, options in zip(values, choices):
        if value not in options:
            return None
        rank = rank * len(options) + options.index(value)
    rank = permute(rank, math.prod(map(len, choices)))
    result = []
    for options in reversed(choices):
        rank, index = divmod(rank, len(options))
        result.append(options[index])
    return result[::-1]


@cache
def _alphabet(symbol: str) -> str:
    """Return the digits, or the letters of the same case, in the symbol's block of 128 code points."""
    if not symbol.isalnum():
        return symbol
    block_chars = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    return "".join(
        char
        for char in block_chars
        if unicodedata.category(char) == unicodedata.category(symbol)
    )


def _permute_symbols(value: str, permute: Permute) -> str:
    return "".join(
        _permute_choices(value, [_alphabet(symbol) for symbol in value], permute)
    )


def _restore_separators(original: str, symbols: str) -> str:
    remaining = iter(symbols)
    return "".join(
        next(remaining) if symbol.isalnum() else symbol for symbol in original
    )


def _pseudonymize_email(value: str, permute: Permute) -> str:
    local_part, _, domain = value.partition("@")
    return f"{_permute_symbols(local_part, permute)}@{domain}"


def _pseudonymize_secret(value: str, permute: Permute) -> str:
    digits = "".join(
        _permute_choices(value.lower(), [string.hexdigits[:16]] * len(value), permute)
    )
    return digits.upper() if value.isupper() else digits


def _pseudonymize_iban(value: str, permute: Permute) -> str | None:
    compact = value.replace(" ", "")
    if iban_remainder(compact) != 1:
        return None
    country = compact[:2]
    account = _permute_symbols(compact[4:], permute)
    return _restore_separators(
        value, f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    )


def _pseudonymize_card(value: str, permute: Permute) -> str | None:
    """Replace a card number, preserving its Luhn remainder. Invalid 16-digit numbers count too, as they may be typos."""
    digits = re.sub(r"\D", "", value)
    remainder = luhn_remainder(digits)
    if remainder and len(digits) != 16:
        return None
    payload = _permute_symbols(digits[:-1], permute)
    return _restore_separators(
        value, f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"
    )


def _pseudonymize_ssn(value: str, permute: Permute) -> str | None:
    parts = _permute_choices(
        [int(part) for part in value.split("-")], _SSN_PARTS, permute
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _pseudonymize_phone(value: str, permute: Permute) -> str | None:
    """Replace all but the country code, so a number gets the same pseudonym with and without it."""
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    country_code = re.match(r"(\+([17]|\d{1,3}\b|\d\d))?", value).group()
    return country_code + _permute_symbols(value[len(country_code) :], permute)


def _pseudonymize_ipv4(value: str, permute: Permute) -> str | None:
    parts = value.split(".")
    octets = _permute_choices(
        [int(part) for part in parts],
        [_OCTET_RANGES[len(part)] for part in parts],
        permute,
    )
    return octets and ".".join(map(str, octets))


def _pseudonymize_ipv6(value: str, permute: Permute) -> str | None:
    """Replace all but the first group, so a public address stays public."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    alphabets = {
        symbol: alphabet
        for alphabet in (string.digits, "abcdef", "ABCDEF", ":")
        for symbol in alphabet
    }
    return value[:4] + "".join(
        _permute_choices(
            value[4:], [alphabets[symbol] for symbol in value[4:]], permute
        )
    )


def _pseudonymize_date(
    layout: str, value: str, permute: Permute, first_day: int = 1
) -> str | None:
    parts = dict(zip(re.findall(r"{(\w+)", layout), re.findall(r"\w+", value)))
    month = _MONTHS.index(parts["name"]) + 1 if "name" in parts else int(parts["month"])
    try:
        rank = _DATE_ORDINALS.index(
            date(int(parts["year"]), month, int(parts["day"])).toordinal()
        )
    except ValueError:
        return None
    while True:
        rank = permute(rank, len(_DATE_ORDINALS))
        new_date = date.fromordinal(_DATE_ORDINALS[rank])
        if new_date.day >= first_day:
            return layout.format(
                year=new_date.year,
                month=new_date.month,
                name=_MONTHS[new_date.month - 1],
                day=new_date.day,
            )


def _pseudonymize_numeric_date(
    layout: str, value: str, permute: Permute, first_day: int = 1
) -> str | None:
    """Replace a numeric date, zero-padding the day and month unless the original has a single-digit field."""
    is_unpadded = re.search(r"\b[0-9]\b", value)
    return _pseudonymize_date(
        layout.replace(":02", "") if is_unpadded else layout, value, permute, first_day
    )


def _pseudonymize_slashed_date(value: str, permute: Permute) -> str | None:
    """Replace a date, parsing it month-first where possible. A leading day above 12 maps to a day above 12."""
    if int(value.partition("/")[0]) > 12:
        return _pseudonymize_numeric_date(
            "{day:02}/{month:02}/{year}", value, permute, first_day=13
        )
    return _pseudonymize_numeric_date("{month:02}/{day:02}/{year}", value, permute)


# Order matters: when several patterns match at the same position, the first that gives a valid value is used.
PII_FORMATS = [
    PiiFormat("email", f"{_MAILBOX_PATTERN}@{_DOMAIN_PATTERN}", _pseudonymize_email),
    PiiFormat("secret", r"[0-9a-f]{32,128}|[0-9A-F]{32,128}", _pseudonymize_secret),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?:{_KNOWN_LENGTH_IBAN_PATTERN})",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "ipv4",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "ipv6",
        r"[23][0-9a-fA-F]{3}(?:::?[0-9a-fA-F]{1,4}){2,7}(?:::)?",
        _pseudonymize_ipv6,
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    PiiFormat(
        "date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
        partial(_pseudonymize_date, "{year}-{month:02}-{day:02}"),
    ),
    PiiFormat(
        "date",
        r"[0-9]{4}/[0-9]{2}/[0-9]{2}",
        partial(_pseudonymize_date, "{year}/{month:02}/{day:02}"),
    ),
    PiiFormat(
        "date",
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
        partial(_pseudonymize_numeric_date, "{day:02}.{month:02}.{year}"),
    ),
    PiiFormat("date", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", _pseudonymize_slashed_date),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} [1-9][0-9]?, [0-9]{{4}}",
        partial(_pseudonymize_date, "{name} {day}, {year}"),
    ),
    PiiFormat(
        "date",
        rf"[1-9][0-9]? {_MONTH_PATTERN} [0-9]{{4}}",
        partial(_pseudonymize_date, "{day} {name} {year}"),
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone", r"\+[1-9][0-9]{0,2}(?:[ ().-]{0,2}[0-9]){7,12}", _pseudonymize_phone
    ),
]
