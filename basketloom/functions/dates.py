"""Conversions for transaction times, which are stored as fractional days since 1970-01-01 UTC.

Columns are passed by name. Converting a day value outside the valid range returns null.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger values are seconds or milliseconds mistakenly stored as days.
DAY_LIMIT = 100_000
MILLIS_PER_DAY = 86_400_000


def _is_valid_time_sql(days_col: str) -> str:
    return f"({days_col} >= 0 AND {days_col} < {DAY_LIMIT})"


def _to_millis_sql(days_col: str) -> str:
    # Multiply in steps: a single multiplication by 86,400,000 gives a different millisecond for many values.
    return f"IF({_is_valid_time_sql(days_col)}, CAST((({days_col} * 24) * 3600) * 1000 AS bigint), NULL)"


def is_valid_time(days_col: str) -> Column:
    """Return whether the time is in [0, 100000). NaN returns false and null returns null."""
    return F.expr(_is_valid_time_sql(days_col))


def days_to_timestamp(days_col: str) -> Column:
    """Convert epoch days to a timestamp, truncated to milliseconds."""
    return F.expr(f"timestamp_millis({_to_millis_sql(days_col)})")


def days_to_timestamp_ntz(days_col: str) -> Column:
    """Convert epoch days to a TIMESTAMP_NTZ holding the UTC time."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * {_to_millis_sql(days_col)}"
    )


def days_to_utc_date(days_col: str) -> Column:
    """Convert epoch days to a UTC date."""
    return F.expr(
        f"date_from_unix_date(CAST({_to_millis_sql(days_col)} DIV {MILLIS_PER_DAY} AS int))"
    )


def month_start(days_col: str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(days_to_utc_date(days_col), "month")


def month_index(days_col: str) -> Column:
    """Return the zero-based UTC month, from 0 for January to 11 for December."""
    return F.month(days_to_utc_date(days_col)) - 1


def month_label(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def timestamp_to_days(timestamp_col: str) -> Column:
    """Convert a timestamp column to fractional epoch days."""
    return F.unix_millis(timestamp_col) / MILLIS_PER_DAY


def datetime_to_days(dt: datetime) -> float:
    """Convert a timezone-aware Python datetime to fractional epoch days."""
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(days=1)
