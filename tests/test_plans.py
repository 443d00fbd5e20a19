"""Tests that each plan with a SQL equivalent returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from flatworth.errors import EmptyInput
from flatworth.plans.catalog import PLANS
from tests.support import (
    TINY_LIMITS,
    assert_matches_sql,
    get_sample_data_dir,
    get_plan_sql,
)

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_plan_sql(plan)]
PLANS_REQUIRING_ROWS = ["training_snapshot"]
SIZE_DEPENDENT_PLANS = [
    "address_price_encoding",
    "category_dictionary",
    "city_price_trend",
    "comparable_price",
    "evaluate_saved_models",
    "extend_saved_dictionary",
    "impute_missing_features",
    "index_categories_keep",
    "listing_price_history",
    "match_requests_to_replies_stream",
    "most_underpriced_listings",
    "point_in_time_market_features",
    "price_outliers",
    "price_range_for_requests",
    "request_feature_drift",
    "score_requests_batch_refit",
    "score_requests_stream",
    "spark_ml_model_export",
    "street_price_mart",
]
CASES = [
    *((name, "odd rows") for name in PLANS_WITH_SQL),
    *((name, "odd rows as if large") for name in SIZE_DEPENDENT_PLANS),
    *((name, "sample data") for name in PLANS_WITH_SQL),
    *(
        (name, "empty tables")
        for name in PLANS_WITH_SQL
        if name not in PLANS_REQUIRING_ROWS
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data, no_data):
    """Submit the selected comparisons to a thread pool, since jobs this small mostly wait on other threads."""
    tiny_limits_session = spark.newSession()
    for key, value in TINY_LIMITS.items():
        tiny_limits_session.conf.set(key, value)
    inputs = {
        "odd rows": (spark, odd_data),
        "odd rows as if large": (tiny_limits_session, odd_data),
        "empty tables": (spark, no_data),
    }

    def compare(name, data):
        session, data_dir = (
            (spark, get_sample_data_dir("sf0.001"))
            if data == "sample data"
            else inputs[data]
        )
        assert_matches_sql(
            PLANS[name](session, data_dir), data_dir, get_plan_sql(PLANS[name])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_REQUIRING_ROWS)
def test_plan_raises_on_empty_input(spark, no_data, name):
    with pytest.raises(EmptyInput):
        PLANS[name](spark, no_data)


def test_every_plan_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(encoding="utf-8")
    assert [name for name in PLANS if f"`{name}`" not in docs] == []
