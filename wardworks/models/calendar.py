"""The date dimension."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    year,
)

from wardworks.functions.dates import date_key, day_of_week, is_weekend

# The calendar spans fifteen years of 365 days.
FIRST_DAY = date(2018, 1, 1)
CALENDAR_DAYS = 15 * 365
LAST_DAY = FIRST_DAY + timedelta(days=CALENDAR_DAYS - 1)


def in_calendar(timestamp: Column) -> Column:
    """Return whether the timestamp falls within the default calendar's date range."""
    return timestamp.cast("date").between(FIRST_DAY, LAST_DAY)


def build_calendar(
    spark: SparkSession, first_day: date = FIRST_DAY, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension: one row per day, with its date key, date parts and English month and day names."""
    day = date_add(lit(first_day), col("id").cast("int"))
    return spark.range(0, days, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("date_day"),
        year(day).cast("long").alias("date_year"),
        quarter(day).cast("long").alias("date_quarter"),
        month(day).cast("long").alias("date_month"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "MMM").alias("month_name_short"),
        dayofmonth(day).cast("long").alias("day_of_month"),
        day_of_week(day).cast("long").alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        is_weekend(day_of_week(day)).alias("is_weekend"),
    )
