"""Date and time arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``lit`` and casts to ``TIMESTAMP`` apply a time zone conversion, which shifts values that
fall into a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    expr,
    hour,
    lit,
    timestamp_micros,
    unix_micros,
    weekday,
)

_EPOCH = datetime(1970, 1, 1)


def utc_today() -> date:
    """Return the current UTC date, used as the load date and as the reference date for training windows."""
    return datetime.now(UTC).date()


def clamped_date_from_unix_day(unix_day: int) -> date:
    """Convert days since 1970-01-01 to a date, clamped to the range that Python supports."""
    return date.fromordinal(
        min(max(unix_day + _EPOCH.toordinal(), 1), date.max.toordinal())
    )


def timestamp_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return lit(seconds).cast("interval second")


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast the timestamp to a date."""
    return col(timestamp_col).cast("date")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the start of its hour."""
    return to_calendar_date(timestamp_col).cast("timestamp_ntz") + hour(
        timestamp_col
    ).cast("interval hour")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))


def time_bucket_index(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return call_function(
        "div",
        col(timestamp_col) - timestamp_literal(datetime.min),
        interval_literal(bucket_seconds),
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return _to_microseconds(col(end_col) - col(start_col)) / 1e6


def to_instant(timestamp_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, the only type that watermarks accept."""
    return timestamp_micros(
        _to_microseconds(col(timestamp_col) - timestamp_literal(_EPOCH))
    )


def from_instant(instant: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``. Inverse of :func:`to_instant`."""
    return timestamp_literal(_EPOCH) + _microsecond() * unix_micros(instant)


def _to_microseconds(interval: Column) -> Column:
    return call_function("div", interval, _microsecond())


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
