"""Data quality reports for the listings table and the message topics."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    shiftright,
    stack,
    struct,
    when,
)

from flatworth.frames import create_small_dataframe, union_all
from flatworth.functions.conditions import all_of, first_match
from flatworth.functions.text import is_padded
from flatworth.functions.times import to_calendar_date, interval_literal
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import pin
from flatworth.schemas import (
    FLAT_SCHEMA,
    MAX_NAME_LENGTH,
    NAME_COLUMNS,
    PRICED_FLAT_SCHEMA,
    EXPECTED_RANGES,
)
from flatworth.session import get_max_task_rows

ALLOWED_LATENESS_SECONDS = (0, 60, 600, 3600, 86400)

_VALUE_KEY = ["column_name", "text", "number"]


def profile_column_quality(listings: DataFrame) -> DataFrame:
    """Count null, invalid and distinct values per load date and column.

    Values are counted first, so each rule runs once per distinct value rather than once per row.
    """
    unpivoted = listings.select(
        "created_at",
        all_of(map(isnull, PRICED_FLAT_SCHEMA)).alias("all_null"),
        _unpivot_columns(PRICED_FLAT_SCHEMA),
    )
    value_counts = unpivoted.groupBy("created_at", *_VALUE_KEY).agg(
        count("*").alias("n"), count_if("all_null").alias("n_void")
    )

    column = col("column_name")
    number = col("number")
    n = col("n")
    is_valid_name = length("text").between(1, MAX_NAME_LENGTH) & ~is_padded("text")
    is_valid = first_match(
        (column == name, number.between(*bounds))
        for name, bounds in EXPECTED_RANGES.items()
    )
    return value_counts.groupBy("created_at", "column_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(isnull("text") & isnull(number), n).otherwise(0)).alias("n_null"),
        F.sum(when(~is_valid.otherwise(is_valid_name), n).otherwise(0)).alias(
            "n_invalid"
        ),
        (count("text") + count(number)).alias("n_distinct"),
        F.sum("n_void").alias("n_all_null"),
    )


def compute_feature_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the total variation distance between complete requests and a baseline, per day and feature.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of the positive ones.
    Only the values requested on each day need to be compared, avoiding a cross join of days and values.
    """
    value = struct(*_VALUE_KEY).alias("value")
    n = col("count")
    baseline_counts = (
        baseline.select(_unpivot_columns(FLAT_SCHEMA))
        .groupBy(*_VALUE_KEY)
        .count()
        .select(value, n.alias("n_known"))
    )
    baseline_counts = pin(baseline_counts, n_cells=F.sum("n_known"))
    unpivoted = requests.select(
        to_calendar_date("sent_at").alias("sent_date"), _unpivot_columns(FLAT_SCHEMA)
    )
    request_counts = pin(unpivoted.groupBy("sent_date", *_VALUE_KEY).count())
    daily_totals = request_counts.frame.groupBy("sent_date").agg(
        (F.sum(n) / len(FLAT_SCHEMA)).alias("n_day")
    )
    counts_with_totals = join_lookup(
        request_counts.frame, request_counts.derive(daily_totals), ["sent_date"]
    ).select("*", value)

    distance = lit(None).cast("double")
    if baseline_counts.n_rows:
        baseline_share = coalesce("n_known", lit(0)) / (
            baseline_counts.totals["n_cells"] // len(FLAT_SCHEMA)
        )
        distance = least(
            F.sum(greatest(n / col("n_day") - baseline_share, lit(0))), lit(1)
        )
    return (
        counts_with_totals.join(baseline_counts.for_join(), "value", "left")
        .groupBy("sent_date", col("column_name").alias("feature"))
        .agg(
            F.sum(n).alias("n_requests"),
            F.sum(when(isnull("n_known"), n).otherwise(0)).alias("n_unseen"),
            distance.alias("distance"),
        )
    )


def count_late_messages(
    topics: Mapping[str, DataFrame],
    allowed_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Count messages whose event time lags an earlier arrival by more than each lateness threshold, per topic."""
    topic_dfs = (
        df.select(lit(name).alias("topic"), "msg_offset", "sent_at")
        for name, df in topics.items()
    )
    messages = _with_delay(union_all(topic_dfs))
    all_topics = create_small_dataframe(
        messages.sparkSession, {"topic": "string"}, [(name,) for name in topics]
    )
    n_late = array(
        *(
            count_if(col("delay") > interval_literal(seconds))
            for seconds in allowed_seconds
        )
    )
    return (
        union_all([messages, all_topics])
        .groupBy("topic")
        .agg(
            count("msg_offset").alias("n_messages"),
            map_from_arrays(lit(list(allowed_seconds)), n_late).alias("late"),
        )
        .select("*", explode("late").alias("allowed_seconds", "n_late"))
        .select("topic", "allowed_seconds", "n_messages", "n_late")
    )


def _with_delay(messages: DataFrame) -> DataFrame:
    """Add ``delay``, the time by which a message lags the maximum preceding ``sent_at`` in its topic.

    This needs a running maximum over the whole topic. It is computed within blocks of offsets and
    carried forward across blocks. Block sizes are bounded because offsets are unique.
    """
    block_keys = ["topic", "block"]
    running_max = RunningAggregate("max", "sent_at", "before")
    block_bits = get_max_task_rows(messages.sparkSession).bit_length() - 1
    messages = messages.withColumn("block", shiftright("msg_offset", block_bits))
    block_maxima = pin(
        messages.groupBy(*block_keys).agg(running_max.total.alias("sent_at"))
    )
    preceding_maxima = block_maxima.derive(
        with_running(block_maxima, ["topic"], ["block"], carried=running_max).drop(
            "sent_at"
        )
    )
    delay = greatest("carried", running_max.over(block_keys, ["msg_offset"])) - col(
        "sent_at"
    )
    return messages.join(preceding_maxima.for_join(), block_keys).withColumn(
        "delay", delay
    )


def _unpivot_columns(columns: Iterable[str]) -> Column:
    """Build a ``stack`` expression that emits one row per column, with names in ``text`` and numbers in ``number``."""
    null = lit(None)
    rows = [
        (
            (lit(column), column, null)
            if column in NAME_COLUMNS
            else (lit(column), null, col(column).cast("bigint"))
        )
        for column in columns
    ]
    return stack(lit(len(rows)), *(cell for row in rows for cell in row)).alias(
        *_VALUE_KEY
    )
