"""Price aggregates by address and by week, and recommendations from comparable listings."""

import logging
from datetime import date, timedelta
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from flatworth.functions.conditions import filled
from flatworth.functions.prices import decimal_sum
from flatworth.functions.times import week_start
from flatworth.operators.training_data import WINDOW_DAYS
from flatworth.scaling.lookup import Lookup, join_lookups
from flatworth.scaling.quantiles import compute_exact_quantiles
from flatworth.scaling.sizing import pin
from flatworth.schemas import NAME_COLUMNS
from flatworth.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

# Join keys that match a request to comparable listings, from most to least specific.
COMPARISON_GROUP_KEYS = {
    "address": ["city", "street", "rooms"],
    "city": ["city", "rooms"],
    "rooms": ["rooms"],
}

_MEDIAN_QUANTILE = {"median_price": 0.5}


def aggregate_address_prices(listings: DataFrame) -> DataFrame:
    """Compute the listing count, mean price, exact median price and latest load date per city and street."""
    priced = listings.where(filled([*NAME_COLUMNS, "price"])).withColumn(
        "total", col("price").cast("double")
    )
    return compute_exact_quantiles(
        priced,
        NAME_COLUMNS,
        "price",
        _MEDIAN_QUANTILE,
        {"total": F.sum, "created_at": F.max},
    ).select(
        *NAME_COLUMNS,
        col("n_rows").alias("n_listings"),
        (col("total") / col("n_rows")).alias("mean_price"),
        "median_price",
        col("created_at").alias("last_created_at"),
    )


def aggregate_weekly_prices(listings: DataFrame) -> DataFrame:
    """Compute the median price, its week-over-week ratio and a four-week rolling mean per city, rooms and week."""
    keys = ["city", "rooms", "week_start"]
    priced = listings.where(filled(["city", "rooms"]) & (col("price") > 0))
    priced = priced.withColumns(
        {"week_start": week_start("created_at"), "total": col("price").cast("double")}
    )
    window = Window.partitionBy("city", "rooms").orderBy(unix_date("week_start"))
    previous_week = window.rangeBetween(-7, -7)
    trailing_four_weeks = window.rangeBetween(-21, 0)
    return compute_exact_quantiles(
        priced, keys, "price", _MEDIAN_QUANTILE, {"total": F.sum}
    ).select(
        *keys,
        col("n_rows").alias("n_listings"),
        "median_price",
        (col("median_price") / F.max("median_price").over(previous_week)).alias(
            "week_ratio"
        ),
        (
            F.sum("total").over(trailing_four_weeks)
            / F.sum("n_rows").over(trailing_four_weeks)
        ).alias("mean_price_4w"),
    )


def add_comparable_prices(
    requests: DataFrame, listings: DataFrame, min_listings: int = 5
) -> DataFrame:
    """Add the median price of each request's most specific comparison group with enough complete listings.

    ``basis`` is the group's level, or ``all`` if no group is large enough; ``n_comparables`` is its size.
    """
    key_columns = COMPARISON_GROUP_KEYS["address"]
    basis = col("basis")

    def build_group_key(level: str, keys: list[str]) -> Column:
        values = (
            column if column in keys else lit(None).alias(column)
            for column in key_columns
        )
        return struct(lit(level).alias("basis"), *values)

    def build_stats_struct(level: str, n_comparables: Column, median: Column) -> Column:
        return struct(
            lit(level).alias("basis"),
            n_comparables.alias("n_comparables"),
            median.alias("median_price"),
        )

    grouping_sets = array(
        *(
            build_group_key(level, keys)
            for level, keys in {**COMPARISON_GROUP_KEYS, "all": []}.items()
        )
    )
    medians = compute_exact_quantiles(
        listings.select(inline(grouping_sets), "price"),
        ["basis", *key_columns],
        "price",
        _MEDIAN_QUANTILE,
    )
    medians = pin(
        medians.where((col("n_rows") >= min_listings) | (basis == "all")),
        n_all=F.max("n_rows"),
        overall=F.max(when(basis == "all", col("median_price"))),
    )
    lookups = []
    for level, keys in COMPARISON_GROUP_KEYS.items():
        group_stats = build_stats_struct(
            level, col("n_rows"), col("median_price")
        ).alias(f"_by_{level}")
        lookups.append(
            Lookup(
                medians.subset(
                    medians.frame.where(basis == level).select(*keys, group_stats)
                ),
                keys,
            )
        )
    global_stats = build_stats_struct(
        "all", lit(medians.totals["n_all"] or 0), lit(medians.totals["overall"])
    )
    best_match = coalesce(
        *(f"_by_{level}" for level in COMPARISON_GROUP_KEYS), global_stats
    )
    return (
        join_lookups(requests, lookups)
        .withColumn("_chosen", best_match)
        .select(*requests.columns, "_chosen.*")
    )


class RollingPriceMart:
    """An incrementally refreshed mart of price statistics per address over the ``days`` before a run date.

    A minimum cannot be updated by subtracting an expired day, so each row also stores up to ``days``
    daily summaries. An incremental refresh reads only the mart and the listings for the new days.
    """

    def __init__(self, table: SnapshotTable, days: int = WINDOW_DAYS):
        self.table = table
        self.days = days

    def refresh(self, listings: DataFrame, run_date: date) -> None:
        """Upsert and delete addresses for ``run_date``; a no-op if the mart already covers that window.

        A day's data must be complete before it is merged. An earlier run date triggers a full rebuild.
        """
        window_start = run_date - timedelta(self.days)
        stored_window = [
            date.fromisoformat(day) for day in self.table.facts().get("window", [])
        ]
        if stored_window == [window_start, run_date]:
            return
        if (
            stored_window
            and stored_window[0] <= window_start < stored_window[1] <= run_date
        ):
            summaries = self._merged_with(
                _build_daily_summaries(listings, stored_window[1], run_date),
                window_start,
            )
        else:
            summaries = _build_daily_summaries(listings, window_start, run_date)

        n_listings = aggregate("days.n", lit(0).cast("bigint"), add)
        mart = summaries.select(
            *NAME_COLUMNS,
            n_listings.alias("n_listings"),
            (aggregate("days.total", lit(0.0), add) / n_listings).alias("mean_price"),
            array_min("days.low").alias("min_price"),
            array_max("days.high").alias("max_price"),
            "days",
        )
        n_addresses = self.table.replace(
            mart, {"window": [window_start.isoformat(), run_date.isoformat()]}
        )
        log.info("price mart for %s: %d addresses", run_date, n_addresses)

    def read(self) -> DataFrame:
        """Return the listing count and the mean, minimum and maximum price per address."""
        return self.table.read().drop("days")

    def _merged_with(self, new_summaries: DataFrame, window_start: date) -> DataFrame:
        active_addresses = self.table.read().where(
            array_max("days.created_at") >= window_start
        )
        retained = active_addresses.select(
            *NAME_COLUMNS,
            F.filter("days", lambda day: day["created_at"] >= window_start).alias(
                "kept"
            ),
        )
        merged_days = coalesce(concat("kept", "days"), "kept", "days")
        return retained.join(new_summaries, list(NAME_COLUMNS), "full").select(
            *NAME_COLUMNS, merged_days.alias("days")
        )


def _build_daily_summaries(listings: DataFrame, start: date, end: date) -> DataFrame:
    daily_stats = (
        listings.where(
            col("created_at").between(start, end - timedelta(1))
            & filled([*NAME_COLUMNS, "price"])
        )
        .groupBy(*NAME_COLUMNS, "created_at")
        .agg(
            count("*").alias("n"),
            decimal_sum("price").cast("double").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    return daily_stats.groupBy(*NAME_COLUMNS).agg(
        collect_list(struct("created_at", "n", "total", "low", "high")).alias("days")
    )
