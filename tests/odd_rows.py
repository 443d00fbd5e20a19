"""A small data set full of awkward rows. Every name, message and broken payload is made up for the tests."""

import json
import random
from datetime import date, datetime, timedelta
from functools import cache

from tests.support import BASE_TIMESTAMP, make_message

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# The last two sort differently by code point and by UTF-16 code unit.
CITIES = [
    "Oxbury",
    "Лесогорск",
    "Pellé",
    "Pelle\N{COMBINING ACUTE ACCENT}",
    "OXBURY",
    " Oxbury",
    "",
    "🏠",
    "Ｎew",
]
STREETS = [
    *(f"Street {number}" for number in range(50)),
    "улица Мира",
    "",
    f"Elm{NO_BREAK_SPACE}Lane\t",
    'a|b, "c"\nd\\e',
    "🏠" * 100,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "null",
    "42",
    "[]",
    '[{"id": 1}]',
    '{"id": 1, "city": "Oxb',
]
INVALID_INTEGERS = ["3", 2.5, 4.0, True, [1], {"id": 1}, 2**70]
EDGE_CASE_FIELDS = [
    {"street": 17},
    {"city": "y" * 3000},
    {"floor": 2**31},
    {"CITY": "x", "seller": {"id": 1}},
]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    requests = _messages(rng, 150, with_price=False)
    replies = _generate_replies(rng, requests)
    return {
        "flats": _generate_flats(rng),
        "listing_messages": _messages(rng, 200, with_price=True),
        "request_messages": requests,
        "reply_messages": replies,
        "stored_replies": _generate_stored_replies(rng, replies),
        "street_feed": [
            (
                1,
                BASE_TIMESTAMP,
                200,
                "street_name\r\nStreet 1\r\n\r\n  Street 1 \r\nулица Мира",
            ),
            (
                2,
                BASE_TIMESTAMP,
                200,
                f'street_name,district\n{NO_BREAK_SPACE}Elm Lane ,4\n"Quay, East",2\n,9\n',
            ),
            (3, BASE_TIMESTAMP, 200, "street_name"),
            (4, BASE_TIMESTAMP, 200, None),
            (5, BASE_TIMESTAMP, 500, "error\ntry again"),
            (6, BASE_TIMESTAMP, None, None),
        ],
        "city_csv": _make_line_rows(
            "code,city,region",
            "1,Oxbury,a",
            "2,Oxbury,b",
            "",
            "3,,c",
            '4,"Лесогорск","d, e"',
            "5,Pellé",
            "6",
        ),
        "street_csv": _make_line_rows(
            "street_name",
            "Street 2",
            "Street 2",
            "",
            '"""Old"" Yard, East"',
            " Street 3",
        ),
        "saved_models": [
            (
                1,
                BASE_TIMESTAMP + timedelta(hours=9),
                0.1,
                0.3,
                True,
                1000.5,
                20.0,
                300.0,
                -7.5,
                0.25,
            ),
            (
                7,
                BASE_TIMESTAMP + timedelta(days=3),
                0.1,
                0.3,
                True,
                1.5e6,
                50000.5,
                1e6,
                -5000.5,
                14.75,
            ),
            (
                3,
                BASE_TIMESTAMP + timedelta(days=3),
                0.01,
                0.0,
                False,
                0.0,
                1e5,
                1.2e6,
                2.0,
                -3.0,
            ),
        ],
        "model_labels": [
            (model_id, feature, name, index)
            for model_id, step in ((1, 3), (3, -2), (7, 1))
            for feature, names in (("city", CITIES[:-2]), ("street", STREETS[5:]))
            for index, name in enumerate(names[::step])
        ],
    }


def _generate_flat(rng: random.Random) -> dict:
    city = rng.choices(CITIES, [30, 12, 8, 2, 2, 2, 1, 1, 1])[0]
    floor = rng.choice([*range(1, 21), 0, -2, 99])
    rooms = rng.choice([1, 1, 2, 2, 3, 3, 4, 5, 0, 9])
    base_price = (1_500_000 + 900_000 * rooms + 20_000 * floor) * (
        3 if city == "Лесогорск" else 1
    ) + rng.randrange(99_999)
    price = rng.choices(
        [base_price, base_price * 10, base_price // 1000, 0, -1], [95, 2, 1, 1, 1]
    )[0]
    flat = {
        "city": city,
        "street": rng.choice(STREETS),
        "floor": floor,
        "rooms": rooms,
        "price": price,
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in flat.items()
    }


def _generate_flats(rng: random.Random) -> list[tuple]:
    def sample_date() -> date:
        return date(2025, 3, 31) - timedelta(
            rng.choice([rng.randrange(29), rng.randrange(85)])
        )

    return [
        *((*_generate_flat(rng).values(), sample_date()) for _ in range(700)),
        *(("Oxbury", "Street 7", 3, 2, 3_400_000, sample_date()) for _ in range(350)),
        *(
            ("Onefloor", "Street 1", 1, n % 4, 2_000_000 + n, date(2025, 3, 3))
            for n in range(31)
        ),
        *(
            ("Stairs", "Street 1", 2 * (n % 5) + 1, n % 5, 2_000_000, date(2025, 3, 30))
            for n in range(30)
        ),
        *((None, None, None, None, None, sample_date()) for _ in range(5)),
        ("Priceless", "Street 1", 1, 1, None, date(2025, 3, 2)),
        ("Oxbury", "x" * 101, None, None, 8_000_000_000, date(2025, 3, 10)),
    ]


def _messages(rng: random.Random, count: int, with_price: bool) -> list[tuple]:
    payloads = list(MALFORMED_PAYLOADS)
    for i in range(count):
        fields = {"id": rng.choice([i, i, i, 0, 2**33, None]), **_generate_flat(rng)}
        if i % 3 == 0:
            fields = {
                "id": 0,
                "city": "Oxbury",
                "street": "Street 7",
                "floor": 3,
                "rooms": 2,
            }
            fields["price"] = rng.choice([3_000_000, 3_000_000, 3_100_000])
        elif i % 10 == 1:
            fields[rng.choice(["id", "floor", "rooms", "price"])] = rng.choice(
                INVALID_INTEGERS
            )
        elif i % 25 == 2:
            fields |= rng.choice(EDGE_CASE_FIELDS)
        if not with_price:
            del fields["price"]
        payloads += [
            json.dumps(fields, ensure_ascii=rng.random() < 0.5)
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    rng.shuffle(payloads)
    delays = [rng.choice([0, 0, 0, 0, 1.0005, 45, 3000]) for _ in payloads]
    minutes = [
        index * 7000 // len(payloads) // 4 * 4 - delay
        for index, delay in enumerate(delays)
    ]
    minutes[20] = (datetime(2025, 3, 30, 2, 30) - BASE_TIMESTAMP) / timedelta(minutes=1)
    return [
        make_message(7 * index - 30, payload, minute)
        for index, (payload, minute) in enumerate(zip(payloads, minutes))
    ]


def _generate_replies(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    replies = [(payload, 5) for payload in MALFORMED_PAYLOADS]
    for _, _, payload, sent_at in requests:
        for _ in range(
            0 if payload in MALFORMED_PAYLOADS else rng.choice([0, 1, 1, 2])
        ):
            prediction = rng.choice(
                [2.5, 3.5, -2.5, 1.5e7, 7, 1e19, None, "5", rng.uniform(1e6, 9e6)]
            )
            latency_minutes = rng.choice([-0.1, 0, 0, 0.025, 10, 10.001, 600])
            minute = (sent_at - BASE_TIMESTAMP) / timedelta(minutes=1) + latency_minutes
            replies.append(
                ({"id": json.loads(payload)["id"], "prediction": prediction}, minute)
            )
    return [
        make_message(3 * index, payload, minute)
        for index, (payload, minute) in enumerate(replies)
    ]


def _generate_stored_replies(rng: random.Random, replies: list[tuple]) -> list[tuple]:
    rows = [(None, 5, date(2025, 4, 1))] * 2 + [
        ("00", 2, date(2025, 4, 1)),
        ("0", None, date(2025, 4, 2)),
    ]
    for _, _, payload, sent_at in replies[len(MALFORMED_PAYLOADS) :]:
        reply = json.loads(payload)
        if isinstance(reply["prediction"], float) and reply["prediction"] < 1e18:
            for delay_days in range(rng.choice([0, 1, 1, 1, 2])):
                rows.append(
                    (
                        str(reply["id"]),
                        round(reply["prediction"]),
                        sent_at.date() + timedelta(delay_days + 1),
                    )
                )
    return rows


def _make_line_rows(*lines: str) -> list[tuple]:
    return [(10 + 2 * index, line) for index, line in reversed(list(enumerate(lines)))]
