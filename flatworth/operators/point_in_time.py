"""Point-in-time price features as of each request's send time, without joining requests to listings.

Listings produce a positive delta on entering the lookback window and a negative one on expiry. Requests and deltas
are unioned and ordered by time per location, so a running sum gives each request's window totals, even for hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from flatworth.frames import union_all
from flatworth.functions.conditions import filled
from flatworth.functions.prices import decimal_sum
from flatworth.functions.times import interval_literal
from flatworth.operators.training_data import WINDOW_DAYS
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import pin
from flatworth.schemas import NAME_COLUMNS


def compute_point_in_time_features(
    requests: DataFrame, listings: DataFrame, lookback_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute city and address listing counts and mean prices, by ``msg_offset``, for requests with a city and street.

    A listing is included if its ``known_at`` is strictly before the request's ``sent_at``, by at most ``lookback_days``.
    """
    priced = _expand_to_address_and_city(
        listings.where(filled([*NAME_COLUMNS, "price"]))
    )
    listing_totals = priced.groupBy(*NAME_COLUMNS, "known_at").agg(
        count("*").alias("n"), decimal_sum("price").alias("total")
    )
    expires_at = col("known_at") + interval_literal(lookback_days * 24 * 3600)
    deltas = listing_totals.select(
        *NAME_COLUMNS,
        inline(
            array(
                _build_delta_event(col("known_at"), 1),
                _build_delta_event(expires_at, -1),
            )
        ),
    )
    request_events = _expand_to_address_and_city(
        requests.where(filled(NAME_COLUMNS))
    ).select(*NAME_COLUMNS, col("sent_at").alias("time"), "msg_offset")

    # Requests have direction 0, so they sort before deltas with the same timestamp.
    order_by = ["time", F.abs("direction"), "direction", "msg_offset"]
    events = pin(union_all([deltas, request_events.withColumn("direction", lit(0))]))
    running_sums = {
        "n_known": RunningAggregate("sum", "n", "before"),
        "total_known": RunningAggregate("sum", "total", "before"),
    }
    window_totals = with_running(
        events, list(NAME_COLUMNS), order_by, **running_sums
    ).where(col("direction") == 0)

    mean_price = try_divide(col("total_known").cast("double"), "n_known")
    aggregates = []
    for level, condition in {
        "city": isnull("street"),
        "address": isnotnull("street"),
    }.items():
        aggregates.append(F.max(when(condition, col("n_known"))).alias(f"n_{level}"))
        aggregates.append(
            F.max(when(condition, mean_price)).alias(f"{level}_mean_price")
        )
    return window_totals.groupBy("msg_offset").agg(*aggregates)


def _expand_to_address_and_city(df: DataFrame) -> DataFrame:
    """Explode each row into an address-level row and a city-level row with a null street."""
    return df.withColumn("street", explode(array("street", lit(None))))


def _build_delta_event(event_time: Column, direction: int) -> Column:
    deltas = ((col(name) * direction).alias(name) for name in ("n", "total"))
    return struct(event_time.alias("time"), lit(direction).alias("direction"), *deltas)
