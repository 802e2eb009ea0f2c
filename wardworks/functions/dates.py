"""Date arithmetic on local wall-clock timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    month,
    quarter,
    unix_date,
    year,
)

HOURS_PER_DAY = 24


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would interpret the value in the system time zone."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(timestamp.cast("date"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01."""
    return epoch_day(timestamp).cast("long") * HOURS_PER_DAY + hour(timestamp)


def quarter_key(timestamp: Column) -> Column:
    """Return the quarter as a yyyyQ integer."""
    date = timestamp.cast("date")
    return year(date) * 10 + quarter(date)


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that is lower for later timestamps, for descending order inside a struct."""
    return timestamp_ntz_lit(datetime(1970, 1, 1)) - timestamp


def days_between(start: Column, end: Column) -> Column:
    """Count the day boundaries crossed from start to end."""
    return datediff(end.cast("date"), start.cast("date")).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed from start to end: 23:59 to 00:01 is 1, and 10:00 to 10:59 is 0."""
    return epoch_hour(end) - epoch_hour(start)


def date_key(timestamp: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    date = timestamp.cast("date")
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from Sunday = 0 to Saturday = 6."""
    return dayofweek(timestamp.cast("date")) - 1


def is_weekend(weekday: Column) -> Column:
    """Check whether a `day_of_week` value is Saturday or Sunday."""
    return weekday.isin(0, 6)
