"""Tests that the scaling utilities return the same results for small, large and skewed data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from flatworth.plans.encoding import train_test_split
from flatworth.plans.pricing import most_underpriced_listings
from flatworth.scaling.lookup import Lookup, join_lookup, join_lookups
from flatworth.scaling.quantiles import compute_exact_quantiles
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import measure, pin
from flatworth.session import ensure_checkpoint_dir
from tests.support import assert_same_rows, frame, get_physical_plan, collect_rows

KEYED_FIELDS = {"key": "string", "place": "int", "value": "bigint"}
QUANTILES = {"lowest": 0, "p05": 0.05, "median": 0.5, "p95": 0.95, "highest": 1}


def make_skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{rng.randrange(90)}" for _ in range(200)]
    shuffled = rng.sample(keys, len(keys))
    return [
        (key, position, rng.choice([5, 5, rng.randrange(-999, 999)]))
        for position, key in enumerate(shuffled)
    ]


def groups():
    rows_by_key = defaultdict(list)
    for key, position, value in make_skewed_rows():
        rows_by_key[key].append((position, value))
    return rows_by_key


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def by_key(spark):
    rows = [("hot", -1), (None, -2), *((f"k{n}", n) for n in range(20, 200))]
    return frame(spark, {"key": "string", "found": "int"}, rows)


@pytest.mark.parametrize("size_of", [pin, measure])
def test_broadcast_eligibility_accounts_for_byte_size(spark, tiny_limits, size_of):
    assert size_of(frame(spark, {"name": "string"}, [("ж",), (None,)])).fits_broadcast
    measured = size_of(
        frame(spark, {"name": "string"}, [("ж" * 1500,)]), longest=F.max(length("name"))
    )
    assert (measured.n_rows, measured.text_bytes, measured.totals["longest"]) == (
        1,
        3000,
        1500,
    )
    assert not measured.fits_broadcast


def test_checkpoints_use_shared_directory(spark):
    pin(spark.range(3))
    assert (
        ensure_checkpoint_dir(spark).removeprefix("file://")
        in spark.sparkContext.getCheckpointDir()
    )


def test_lookup_matches_left_join(spark, either_size, by_key):
    df = frame(spark, KEYED_FIELDS, make_skewed_rows())
    assert_same_rows(
        join_lookup(df, measure(by_key), ["key"]),
        collect_rows(df.join(by_key, "key", "left")),
    )


def test_multiple_lookups_match_left_joins_with_skewed_keys(spark, either_size, by_key):
    df = frame(spark, KEYED_FIELDS, make_skewed_rows())
    value_lookup_df = spark.range(-500, 999).select(
        col("id").alias("value"), (-col("id")).alias("negated")
    )
    expected_df = (
        df.join(by_key, "key", "left")
        .join(value_lookup_df, "value", "left")
        .select(*KEYED_FIELDS, "found", "negated")
    )
    lookups = [
        Lookup(measure(by_key), ["key"]),
        Lookup(measure(value_lookup_df), ["value"]),
    ]
    assert_same_rows(join_lookups(df, lookups), collect_rows(expected_df))


def test_multiple_large_lookups_scan_input_only_twice(spark, odd_data, tiny_limits):
    flats_df = spark.read.parquet(f"{odd_data}/flats.parquet")
    lookup_dfs = {
        key: spark.range(500).select("id", "id").toDF(key, f"same_{key}")
        for key in ("floor", "price")
    }
    joined_df = join_lookups(
        flats_df,
        [Lookup(measure(lookup_df), [key]) for key, lookup_df in lookup_dfs.items()],
    )
    assert get_physical_plan(joined_df).count("FileScan parquet") == 2


def test_lookup_matches_keys_of_different_integer_types(spark, tiny_limits):
    df = frame(spark, {"key": "int"}, [(1,)] * 50 + [(n,) for n in range(2, 30)])
    lookup_table = measure(spark.range(500).select("id", "id").toDF("key", "found"))
    assert join_lookup(df, lookup_table, ["key"]).where("key = found").count() == 78


def test_large_lookup_is_broadcast_only_for_hot_keys(
    spark, tiny_limits, no_automatic_broadcasts, by_key
):
    df = frame(spark, KEYED_FIELDS, make_skewed_rows())
    plan = get_physical_plan(join_lookup(df, measure(by_key), ["key"]))
    assert plan.count("SortMergeJoin") == 1
    assert "Filter isnull(_busy_0" in plan
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(df.where("place < 5"), measure(by_key), ["key"])
    )


def test_running_aggregates(spark, either_size):
    result_df = with_running(
        pin(frame(spark, KEYED_FIELDS, make_skewed_rows())),
        ["key"],
        ["place"],
        position=RunningAggregate.count("before"),
        size=RunningAggregate.count("all"),
        total=RunningAggregate("sum", "value", "before"),
        peak=RunningAggregate("max", "value", "before"),
        trough=RunningAggregate("min", "value", "after"),
    )
    expected = []
    for key, group_rows in groups().items():
        values = [value for _, value in group_rows]
        for i, (position, value) in enumerate(group_rows):
            preceding_max = max(values[:i], default=None)
            following_min = min(values[i + 1 :], default=None)
            expected.append(
                (
                    key,
                    position,
                    value,
                    i,
                    len(values),
                    sum(values[:i]),
                    preceding_max,
                    following_min,
                )
            )
    assert_same_rows(result_df, expected)


def test_oversized_group_is_split_across_partitions(spark, tiny_limits):
    single_group = pin(spark.range(400).withColumn("key", lit("hot")))
    numbered_df = with_running(
        single_group, ["key"], ["id"], position=RunningAggregate.count("before")
    )
    partition_sizes = Counter(
        row[-1]
        for row in collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    )
    assert max(partition_sizes.values()) <= 200
    assert numbered_df.where("position = id").count() == 400


@pytest.mark.parametrize("large_groups", [False, True])
def test_exact_quantiles(spark, either_size, large_groups):
    df = frame(spark, KEYED_FIELDS, make_skewed_rows())
    result_df = compute_exact_quantiles(
        df, ["key"], "value", QUANTILES, {"place": F.max}, large_groups
    )
    expected = []
    for key, group_rows in groups().items():
        positions, values = zip(*group_rows)
        expected.append(
            (
                key,
                len(group_rows),
                max(positions),
                *np.quantile(np.array(values, float), [*QUANTILES.values()]),
            )
        )
    assert_same_rows(result_df, expected)


def test_large_group_quantiles_are_exact_across_distributions(spark, tiny_limits):
    rng = random.Random(5)
    values = {
        "all in one cell": [1e9 + n for n in range(150)],
        "all equal": [7.0] * 100,
        "a gap at the median": [-1e12] * 50 + [1e12] * 50,
        "many in each cell": [rng.uniform(5e6, 5.2e6) for _ in range(400)],
        "around zero": [0.0, -0.0, *(rng.gauss(0, 1e-3) for _ in range(99))],
    }
    df = frame(
        spark,
        {"key": "string", "value": "double"},
        [(key, v) for key in values for v in values[key]],
    )
    expected = [
        (key, len(group), *np.quantile(group, [*QUANTILES.values()]))
        for key, group in values.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", QUANTILES), expected, rel=1e-13
    )


def test_training_window_filter_is_pushed_down(spark, odd_data):
    assert "GreaterThanOrEqual(created_at,2025-03-03)" in get_physical_plan(
        train_test_split(spark, odd_data), "formatted"
    )


def test_most_underpriced_listings_applies_group_limit_before_shuffle(spark, odd_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        most_underpriced_listings(spark, odd_data)
    )
