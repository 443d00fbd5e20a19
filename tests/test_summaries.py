"""Tests for the rolling price mart and sketch-based approximate aggregations."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from flatworth.operators.marts import RollingPriceMart
from flatworth.operators.sketches import summarize_frequent_items
from flatworth.plans import marts
from flatworth.sources.dataset import read_table
from flatworth.sources.tables import SnapshotTable
from tests.support import (
    assert_matches_sql,
    frame,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)


def build_full_refresh_sql(run_date):
    return f"""
        SELECT city, street, count(*) AS n_listings, avg(price) AS mean_price, min(price) AS min_price,
            max(price) AS max_price
        FROM flats WHERE city IS NOT NULL AND street IS NOT NULL AND price IS NOT NULL
            AND DATE '{run_date}' - created_at BETWEEN 1 AND 28
        GROUP BY ALL"""


def test_incremental_refresh_matches_full_refresh(spark, odd_data, tmp_path):
    mart = RollingPriceMart(SnapshotTable(spark, str(tmp_path)))
    flats_df = read_table(spark, odd_data, "flats")
    for day_offset in (0, 1, 1, 9, 50, 45):
        run_date = date(2025, 2, 10) + timedelta(day_offset)
        mart.refresh(flats_df, run_date)
        assert_matches_sql(mart.read(), odd_data, build_full_refresh_sql(run_date))
    assert len(list(tmp_path.iterdir())) == 5
    with pytest.raises(Exception, match="disk full"):
        mart.refresh(
            flats_df.where("raise_error('disk full') IS NULL"), run_date + timedelta(1)
        )
    assert_matches_sql(mart.read(), odd_data, build_full_refresh_sql(run_date))


@pytest.mark.parametrize("scale", [None, "sf0.01"], ids=["odd rows", "sample data"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, odd_data, scale):
    data_dir = get_sample_data_dir(scale) if scale else odd_data
    prices_by_group = defaultdict(list)
    prices_sql = (
        "SELECT city, price FROM flats WHERE city IS NOT NULL AND price IS NOT NULL"
    )
    for city, price in collect_rows(run_sql(data_dir, prices_sql)):
        prices_by_group["city", city].append(price)
        prices_by_group["all", None].append(price)
    result = collect_rows(marts.approx_price_quantiles(spark, data_dir))
    assert len({row[:3] for row in result}) == len(result) == 5 * len(prices_by_group)
    for segment, city, percentile, n, estimate in result:
        prices = prices_by_group[segment, city]
        assert n == len(prices) and estimate in prices
        assert (
            sum(price < estimate for price in prices)
            <= (percentile / 100 + 0.002) * n + 1
        )
        assert (
            sum(price <= estimate for price in prices)
            >= (percentile / 100 - 0.002) * n - 1
        )


def test_approximate_dictionary_sizes_are_within_tolerance(spark, odd_data):
    exact_sql = """
        WITH named AS (SELECT * FROM flats WHERE city IS NOT NULL AND street IS NOT NULL)
        SELECT window_end, unnest(['city', 'street', 'address']), count(*),
            unnest([count(DISTINCT city), count(DISTINCT street), count(DISTINCT (city, street))])
        FROM (SELECT DISTINCT created_at AS window_end FROM named)
        JOIN named ON window_end - created_at BETWEEN 0 AND 27
        GROUP BY window_end"""
    for data_dir in (odd_data, get_sample_data_dir("sf0.01")):
        approx_rows = sorted(
            collect_rows(marts.approx_dictionary_sizes(spark, data_dir))
        )
        exact_rows = sorted(collect_rows(run_sql(data_dir, exact_sql)))
        for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
            assert approx_row[:3] == exact_row[:3]
            assert approx_row[3] == pytest.approx(exact_row[3], rel=0.04)


def test_frequent_items_sketch_respects_capacity_and_undercount_bound(spark):
    schema, exact_counts, sketch = {"key": "int", "n": "bigint"}, Counter(), []
    for step in range(4):
        batch = [
            (0, 30),
            (1, 90 * (step == 0)),
            *((100 * step + key, key % 5) for key in range(2, 40)),
        ]
        exact_counts.update(dict(batch))
        sketch = collect_rows(
            summarize_frequent_items(
                frame(spark, schema, sketch + batch), ["key"], capacity=9
            )
        )
        assert len(sketch) <= 9
        assert all(
            0 <= n - dict(sketch).get(key, 0) <= exact_counts.total() / 10
            for key, n in exact_counts.items()
        )
