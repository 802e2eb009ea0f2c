"""Backlog metrics for open service requests."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from wardworks.functions.dates import days_between
from wardworks.functions.logic import present
from wardworks.models.calendar import FIRST_DAY, LAST_DAY
from wardworks.schemas import OPEN, REQUEST_KEY


def daily_backlog(requests: DataFrame, report_day: date) -> DataFrame:
    """Return opened, closed and backlog counts per department and calendar day, up to the report day.

    Counts use dates only and ignore status. A request whose closed date precedes its created date is treated as
    closed on its creation day.
    """
    opened_day = col("created_date").cast("date")
    closed_day = when(
        present("closed_date"), greatest(opened_day, col("closed_date").cast("date"))
    )
    daily_activity = (
        requests.filter(present("created_date"))
        .select(
            "owner_department",
            posexplode(array(opened_day, closed_day)).alias("is_closing", "day"),
        )
        .filter(present("day"))
        .groupBy("owner_department", "day")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )

    # Fill date gaps: each row's range covers the inactive days after it. The first also covers the days before it.
    department_window = Window.partitionBy("owner_department").orderBy("day")
    date_ranges = daily_activity.withColumns(
        {
            "backlog": F.sum(col("opened") - col("closed")).over(department_window),
            "since": greatest(
                when(row_number().over(department_window) > 1, col("day")),
                lit(FIRST_DAY),
            ),
            "until": least(
                lead("day").over(department_window) - 1, lit(min(report_day, LAST_DAY))
            ),
        }
    )
    date_spine = date_ranges.filter("since <= until").withColumn(
        "date_day", explode(sequence("since", "until"))
    )
    is_activity_day = col("date_day") == col("day")
    is_on_or_after_activity = col("date_day") >= col("day")
    return date_spine.select(
        "owner_department",
        "date_day",
        when(is_activity_day, col("opened")).otherwise(0).alias("opened"),
        when(is_activity_day, col("closed")).otherwise(0).alias("closed"),
        when(is_on_or_after_activity, col("backlog")).otherwise(0).alias("backlog"),
    )


def backlog_aging(requests: DataFrame, report_day: date) -> DataFrame:
    """Bucket open requests by age in days as of the report day and find the oldest, per ward and department."""
    age_days = days_between(col("created_date"), lit(report_day))
    return (
        requests.filter((col("status") == OPEN) & (age_days >= 0))
        .groupBy("ward_id", "owner_department")
        .agg(
            count("*").alias("open_requests"),
            count_if(age_days <= 7).alias("age_0_7"),
            count_if(age_days.between(8, 30)).alias("age_8_30"),
            count_if(age_days.between(31, 365)).alias("age_31_365"),
            count_if(age_days > 365).alias("age_over_365"),
            F.min(struct("created_date", REQUEST_KEY))[REQUEST_KEY].alias(
                "oldest_sr_number"
            ),
            F.max(age_days).alias("oldest_age_days"),
        )
    )


def open_backlog(requests: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Summarize open requests by department, service type and `extra_group_columns`.

    Each row has the request count, the flagged duplicate count and the earliest created date.
    """
    return (
        requests.filter(col("status") == OPEN)
        .groupBy("owner_department", "sr_type", *extra_group_columns)
        .agg(
            count("*").alias("open_requests"),
            count_if("is_duplicate").alias("flagged_duplicates"),
            F.min("created_date").alias("oldest_created"),
        )
    )
