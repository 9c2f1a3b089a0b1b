"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def is_next_day(end: Column | str, start: Column | str) -> Column:
    """Check whether ``end`` is the day after ``start``. Returns false if either is null."""
    return datediff(end, start).eqNullSafe(1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def in_period(column: str, date_from: date | None, date_to: date | None) -> Column:
    """Check whether a date is within an inclusive range. ``None`` leaves that side unbounded."""
    start_filter = col(column) >= date_from if date_from else lit(True)
    return start_filter & (col(column) <= date_to) if date_to else start_filter
