"""Calendar arithmetic on wall-clock times, independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month, as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(month: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(month) * 12 + F.month(month)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    # The fast bigint cast truncates toward zero, so negative intervals use a slower decimal cast.
    interval = end - start
    return F.when(end >= start, interval.cast("bigint")).otherwise(
        F.floor(interval.cast("decimal(18,6)")).cast("bigint")
    )


def epoch_second(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def shift_month(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    year, index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, index + 1, 1)


def months_up_to(last_month: date, num_months: int) -> list[date]:
    """Return the start dates of ``num_months`` months, counting back from ``last_month``."""
    return [shift_month(last_month, -offset) for offset in range(num_months)]
