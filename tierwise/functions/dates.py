"""Calendar arithmetic on wall-clock timestamps.

These functions do not use the session time zone, so daylight saving never shifts a timestamp.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    extract,
    get,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    trunc,
)

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Build a timestamp literal without a time zone."""
    text = (
        timestamp.isoformat(sep=" ") if isinstance(timestamp, datetime) else timestamp
    )
    return lit(text).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Build an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding towards negative infinity."""
    elapsed = end - start
    truncated = extract(lit("DAY"), elapsed)
    return (truncated - (elapsed < make_dt_interval(truncated)).cast("int")).cast(
        "long"
    )


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def month_label(month_col: str) -> Column:
    """Format a month start date as ``yyyy-MM``."""
    return substring_index(col(month_col).cast("string"), "-", 2)


def hour_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp_col))


def day_name(weekday: Column) -> Column:
    """Return the abbreviated English name of a weekday number, where Monday is 0."""
    return get(lit(list(DAY_NAMES)), weekday)
