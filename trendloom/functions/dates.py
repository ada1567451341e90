"""Date helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default lookback for a date range with no start date.
LOOK_BACK_DAYS = 365

# Upper bound on the row count of any table with one row per day.
CALENDAR_DAYS = date.max.toordinal()

_SECONDS_PER_DAY = 24 * 60 * 60


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def format_year_month(date_col: str) -> Column:
    """Format a date as a ``yyyy-MM`` string."""
    return F.date_format(date_col, "yyyy-MM")


def in_date_range(date_col: Column, start: Column | date, end: Column | date) -> Column:
    """Check whether a date is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (date_col >= start) & (date_col < end)
