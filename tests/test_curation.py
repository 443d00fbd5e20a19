"""Tests for duplicates, outliers, name normalization, backfills and repairs. All names and typos are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime
from fractions import Fraction
from hashlib import sha256

import pytest

from flatworth.operators import clipping
from flatworth.operators.city_names import match_official_cities
from flatworth.operators.clipping import clip_until_stable
from flatworth.operators.copies import with_stable_ids
from flatworth.operators.listings import backfill_days
from flatworth.operators.name_repair import repair_names
from flatworth.operators.replies import repair_table
from flatworth.operators.street_names import unify_streets
from flatworth.plans import curation
from flatworth.schemas import MESSAGE_SCHEMA, STORED_REPLY_SCHEMA
from flatworth.sources.dataset import read_messages
from flatworth.sources.tables import SnapshotTable, listings_table
from tests.by_hand import edit_distance
from tests.odd_rows import odd_tables
from tests.support import assert_same_rows, frame, make_message, collect_rows

ADDRESS = {"city": "string", "street": "string"}
NAME_LIST = {"name": "string", "weight": "bigint"}


def test_stable_ids_avoid_concatenation_collisions(spark):
    rows = [
        ("a|", "b"),
        ("a", "|b"),
        ("", None),
        (None, ""),
        (None, None),
        ("-", "-"),
        ("1:a", ""),
        ("", ""),
        ("", ""),
    ]
    rows_with_ids = collect_rows(with_stable_ids(frame(spark, ADDRESS, rows)))
    assert len({row[-1] for row in rows_with_ids}) == len(rows)
    extended_df = frame(
        spark, ADDRESS, [("", ""), ("new", "row"), *reversed(rows)]
    ).repartition(3)
    assert set(rows_with_ids) < set(collect_rows(with_stable_ids(extended_df)))


def test_duplicates_are_numbered_consecutively_across_chunks(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr("flatworth.operators.copies._COPIES_PER_CHUNK", 4)
    expected = [
        (*flat, n + 1)
        for flat, count in Counter(odd_tables()["flats"]).items()
        for n in range(count)
    ]
    assert_same_rows(curation.stable_row_ids(spark, odd_data).drop("row_id"), expected)


def test_ids_are_stable_when_duplicates_exceed_task_row_limit(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr("flatworth.operators.copies._COPIES_PER_CHUNK", 4)
    counts = {("a", "x"): 103, **{("b", str(n)): n % 3 + 1 for n in range(200)}}
    digests = {
        (city, street): sha256(f"1:{city}{len(street)}:{street}".encode())
        for city, street in counts
    }
    expected = [
        (*row, n + 1, f"{digests[row].hexdigest()}-{n + 1}")
        for row in counts
        for n in range(counts[row])
    ]
    assert_same_rows(
        with_stable_ids(frame(spark, ADDRESS, Counter(counts).elements())), expected
    )


@pytest.mark.parametrize("n_rows", [2000, 6000])
def test_id_assignment_keeps_partition_size_bounded(spark, tiny_limits, n_rows):
    result_df = with_stable_ids(spark.range(n_rows, numPartitions=1))
    partition_sizes = Counter(
        part_id
        for _, part_id in collect_rows(
            result_df.selectExpr("row_id", "spark_partition_id()")
        )
    )
    assert partition_sizes.total() == n_rows and max(partition_sizes.values()) < 300


def sigma_clip(prices):
    remaining, n_passes = prices, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                len(prices),
                len(remaining),
                n_passes,
                float(mean),
                min(remaining),
                max(remaining),
            )
        remaining, n_passes = inliers, n_passes + 1


def test_clipping_is_exact_at_threshold_and_bigint_limits(spark, either_size):
    prices_by_city = {
        "hidden mistakes": [
            *range(1000, 1060),
            5_000,
            90_000,
            2**40,
            2**63 - 1,
            -(2**63),
        ],
        "exactly three deviations": [1_000_003] * 9 + [7_000_001],
        "just beyond": [1_000_003] * 10 + [7_000_001],
        "even": list(range(2**62, 2**62 + 50)),
        "": [5],
    }
    rows = [
        (city, price) for city, prices in prices_by_city.items() for price in prices
    ] + [(None, 1), ("even", None)]
    result_df = clip_until_stable(
        frame(spark, {"city": "string", "price": "bigint"}, rows)
    )
    assert_same_rows(
        result_df,
        [(city, *sigma_clip(prices)) for city, prices in prices_by_city.items()],
    )


def test_only_cities_with_potential_outliers_are_clipped_individually(
    spark, monkeypatch
):
    prices_by_city = {
        "even": range(1000, 1050),
        "misspelled": [1, 10**12],
        "with a mistake": [*range(1000, 1050), 10**9],
    }
    rows = [
        (city, price) for city, prices in prices_by_city.items() for price in prices
    ]
    captured_dfs = []
    clip_in_tasks = clipping._clip_in_tasks
    monkeypatch.setattr(
        clipping,
        "_clip_in_tasks",
        lambda df: captured_dfs.append(df) or clip_in_tasks(df),
    )
    result_df = clip_until_stable(
        frame(spark, {"city": "string", "price": "bigint"}, rows)
    )
    assert_same_rows(
        result_df,
        [(city, *sigma_clip(list(prices))) for city, prices in prices_by_city.items()],
    )
    assert collect_rows(captured_dfs[0].select("city").distinct()) == [
        ("with a mistake",)
    ]


def test_clipping_plan_covers_every_city(spark, odd_data):
    prices_by_city = defaultdict(list)
    for city, _, _, _, price, _ in odd_tables()["flats"]:
        if city is not None and price is not None:
            prices_by_city[city].append(price)
    expected = [(city, *sigma_clip(prices)) for city, prices in prices_by_city.items()]
    assert_same_rows(curation.clip_outliers_until_stable(spark, odd_data), expected)


def test_cities_match_nearest_official_name_by_edit_distance(spark, either_size):
    official_names = [
        "Oxbury",
        "OXBURY",
        "Oxburn",
        " Ox",
        "Лесогорск",
        "Pellé",
        "aaab",
        "New 🏠 Town",
    ]
    raw_names = [
        *official_names,
        "oxbury ",
        "Oxbur",
        "xObury",
        "Oxbury\t",
        "Oxbuuuury",
        "ЛЕСОГРСК",
    ]
    raw_names += ["Pelle\N{COMBINING ACUTE ACCENT}"]
    raw_names += [
        "",
        "zz",
        "zzz",
        "baaa",
        "New Town",
        "bury",
        "xxOxbury",
        "Oxbury" * 500,
        "Oxbur",
    ]

    def find_best_match(city):
        distances = {
            name: edit_distance(city.strip(" ").lower(), name.strip(" ").lower())
            for name in official_names
        }
        ranked = sorted(
            (name != city, distance, name) for name, distance in distances.items()
        )
        return (ranked[0][2], ranked[0][1]) if ranked[0][1] <= 2 else (None, None)

    listings_df = frame(
        spark, {"city": "string"}, [(city,) for city in [*raw_names, None]]
    )
    result_df = match_official_cities(
        listings_df, frame(spark, NAME_LIST, [(name, 1) for name in official_names])
    )
    assert_same_rows(
        result_df,
        [
            (city, count, *find_best_match(city))
            for city, count in Counter(raw_names).items()
        ],
    )


def test_unifies_street_variants_and_keeps_distinct_streets(spark, either_size):
    canonical_streets = [
        "Tévara Street",
        "улица Мира",
        "Quay, East",
        "1st Elm Lane",
        "Birchim Lane",
    ]
    variants = {
        ("a", " TÉVARA\N{NO-BREAK SPACE}STREET\t"): ("Tévara Street", "form"),
        ("a", "Te\N{COMBINING ACUTE ACCENT}vara St."): ("Tévara Street", "form"),
        ("b", "ул. Мира"): ("улица Мира", "form"),
        ("a", "Quay East"): ("Quay, East", "form"),
        ("a", "Quay, East, wing B\nrear, 🏠"): ("Quay, East", "note"),
        ("a", "Tévraa Street"): ("Tévara Street", "typo"),
        ("a", "улица Мра"): ("улица Мира", "typo"),
        ("b", "Birchi Lane"): ("Birchi Lane", "same"),
        ("a", "Birchin Lane"): ("Birchin Lane", "same"),
        ("a", "21st Elm Lane"): ("21st Elm Lane", "same"),
        ("a", "Quay, West"): ("Quay, West", "same"),
        ("a", ""): ("", "same"),
        ("a", "🏠"): ("🏠", "same"),
    }
    listings_df = frame(
        spark,
        ADDRESS,
        [("a", street) for street in canonical_streets] * 40
        + list(variants)
        + [("a", None)],
    )
    expected = [("a", street, 40, street, "same") for street in canonical_streets]
    expected += [(*address, 1, *outcome) for address, outcome in variants.items()]
    assert_same_rows(
        unify_streets(listings_df, frame(spark, NAME_LIST, [("Birchin Lane", 1)])),
        expected,
    )


def test_frequent_street_name_is_not_treated_as_typo(spark):
    listings_df = frame(
        spark,
        ADDRESS,
        [("a", "Elm Lane")] * 300 + [("a", "Elk Lane")] * 20 + [("a", "Eml Lane")] * 2,
    )
    unified_df = unify_streets(listings_df, frame(spark, NAME_LIST, [])).select(
        "street", "unified_street"
    )
    assert dict(collect_rows(unified_df)) == {
        "Elm Lane": "Elm Lane",
        "Elk Lane": "Elk Lane",
        "Eml Lane": "Elm Lane",
    }


def test_name_repair_preserves_all_listings(spark):
    unchanged_rows = [("Oxbury", "Elm Lane")] * 12 + [
        ("Far Away", "Elm Lane"),
        (None, "Elm Lane"),
        (None, None),
    ]
    listings_df = frame(
        spark,
        ADDRESS,
        [
            *unchanged_rows,
            (" oxbry", "Elm Lnae"),
            ("OXBURY", None),
            ("Far Away", "ELM LN"),
        ],
    )
    repaired_df = repair_names(
        listings_df,
        frame(spark, NAME_LIST, [("Oxbury", 1)]),
        frame(spark, NAME_LIST, []),
    )
    assert_same_rows(
        repaired_df,
        [
            *unchanged_rows,
            ("Oxbury", "Elm Lane"),
            ("Oxbury", None),
            ("Far Away", "Elm Lane"),
        ],
    )


def test_name_repair_preserves_numeric_and_date_columns(spark, odd_data):
    repaired_rows = collect_rows(curation.listings_with_repaired_names(spark, odd_data))
    assert_same_rows(
        [row[2:] for row in repaired_rows], [flat[2:] for flat in odd_tables()["flats"]]
    )
    assert {row[0] for row in repaired_rows} & {"Oxbury", "OXBURY", " Oxbury"} == {
        "Oxbury"
    }


@pytest.mark.parametrize(
    ("plan", "width"),
    [(curation.city_spelling_repair, 1), (curation.street_name_unification, 2)],
)
def test_spelling_map_has_one_row_per_name(spark, odd_data, plan, width):
    counts = Counter(
        flat[:width] for flat in odd_tables()["flats"] if None not in flat[:width]
    )
    assert_same_rows(
        [row[: width + 1] for row in collect_rows(plan(spark, odd_data))],
        [(*k, n) for k, n in counts.items()],
    )


def test_clean_layer_is_idempotent_and_records_rejection_reasons(
    spark, odd_data, tmp_path
):
    first_run_rows = collect_rows(
        curation.clean_listing_layer(spark, odd_data, str(tmp_path))
    )
    assert_same_rows(
        curation.clean_listing_layer(spark, odd_data, str(tmp_path)), first_run_rows
    )
    assert list(tmp_path.glob("listings/*/created_at=2025-04-01"))
    rejected_by_reason = defaultdict(set)
    for offset, _, reason, payload in collect_rows(
        SnapshotTable(spark, f"{tmp_path}/rejected").read()
    ):
        rejected_by_reason[reason].add((offset, payload))
    assert {"unreadable", "missing", "mistyped", "empty"} <= set(rejected_by_reason)
    assert set.union(*rejected_by_reason.values()) <= {
        (row[0], row[2]) for row in odd_tables()["listing_messages"]
    }


def test_backfill_is_idempotent(spark, odd_data, tmp_path):
    table = listings_table(spark, str(tmp_path))
    messages_df = read_messages(spark, odd_data, "listings")
    written_counts = [
        backfill_days(messages_df, table, datetime(2025, 4, 1), datetime(2025, 4, 3))
        for _ in range(2)
    ]
    assert written_counts == [table.read().count()] * 2
    assert_same_rows(
        table.read().select("created_at").distinct(),
        [(date(2025, 4, 1),), (date(2025, 4, 2),)],
    )


def test_table_repair_reports_changes_and_is_idempotent(spark, tmp_path):
    day = date(2025, 4, 1)
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(
        frame(spark, STORED_REPLY_SCHEMA, [("1", 2, day)] * 3 + [(None, 2, day)] * 2)
    )
    replies = [
        make_message(n, {"id": 1, "prediction": price})
        for n, price in enumerate([2.5, 3.5, 4.4])
    ]
    messages_df = frame(spark, MESSAGE_SCHEMA, replies)
    assert [repair_table(messages_df, table), repair_table(messages_df, table)] == [
        (1, 2),
        (0, 0),
    ]
    assert_same_rows(
        table.read(),
        [("1", 2, day), ("1", 4, date(2025, 3, 31)), (None, 2, day), (None, 2, day)],
    )
