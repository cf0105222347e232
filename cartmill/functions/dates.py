"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert these values to the session time zone, giving incorrect
results around daylight saving time transitions. These expressions are time zone independent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for the given wall-clock time."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp to the start of its calendar month."""
    return F.trunc(truncate_to_day(column), "month").cast("timestamp_ntz")


def month_index(column: str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(truncate_to_day(column)) * 12 + F.month(truncate_to_day(column))


def add_days(timestamp: Column, days: Column | int) -> Column:
    return timestamp + F.make_dt_interval(F.lit(days).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def epoch_micros(column: str) -> Column:
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), F.col(column))


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY
