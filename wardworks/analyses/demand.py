"""Request volume by time, location and channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hour,
    lit,
    month,
    nullif,
    posexplode,
    year,
)

from wardworks.functions.dates import date_key, epoch_day, day_of_week, is_weekend
from wardworks.functions.logic import present
from wardworks.functions.numbers import safe_divide
from wardworks.operators.frames import literal_rows
from wardworks.operators.joins import with_prior_period
from wardworks.schemas import COMPLETED


def calendar_activity(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every calendar day with the number of requests created and closed on it."""
    date_keys = array(date_key(col("created_date")), date_key(col("closed_date")))
    daily_counts = (
        requests.select(posexplode(date_keys).alias("is_closing", "date_key"))
        .groupBy("date_key")
        .agg(
            F.sum(1 - col("is_closing")).alias("created_requests"),
            F.sum("is_closing").alias("closed_requests"),
        )
    )
    return calendar.join(daily_counts, "date_key", "left").fillna(
        0, ["created_requests", "closed_requests"]
    )


def volume_rollup(requests: DataFrame) -> DataFrame:
    """Roll up request and distinct address counts by year, department and service type, with all subtotals.

    `detail_level` is the number of grouping columns for a row, from 3 down to 0 for the grand total.
    """
    rollup_columns = ("created_year", "owner_department", "sr_type")
    aggregations = {
        "requests": count("*"),
        "completed_requests": count_if(col("status") == COMPLETED),
        "duplicate_requests": count_if("is_duplicate"),
    }
    address_counts = (
        requests.withColumns(
            {
                "created_year": year("created_date"),
                "address": nullif("street_address", lit("")),
            }
        )
        .groupBy(*rollup_columns, "address")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    # A rollup of an empty DataFrame has no grand total, so add a zero-count row to guarantee one.
    zero_row = literal_rows(
        requests.sparkSession,
        [(0, 0, 0)],
        ", ".join(f"{name} long" for name in aggregations),
    )
    return (
        address_counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("detail_level"),
            *(F.sum(name).alias(name) for name in aggregations),
            count_distinct("address").alias("addresses"),
        )
        .select("detail_level", *rollup_columns, *aggregations, "addresses")
        .filter((col("requests") > 0) | (col("detail_level") == 0))
    )


def weekday_hour_demand(requests: DataFrame) -> DataFrame:
    """Count requests by channel, weekday and hour of creation.

    `mismatched_requests` counts those whose source hour, weekday or month does not match `created_date`.
    """
    created_date = col("created_date")
    has_date_part_mismatch = (
        (col("created_hour") != hour(created_date))
        | (col("created_day_of_week") != day_of_week(created_date) + 1)
        | (col("created_month") != month(created_date))
    )
    return (
        requests.filter(present("created_date"))
        .groupBy(
            "origin",
            day_of_week(created_date).alias("day_of_week"),
            hour(created_date).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("requests"),
            count_if(has_date_part_mismatch).alias("mismatched_requests"),
        )
        .select(
            "origin",
            "day_of_week",
            "hour_of_day",
            is_weekend(col("day_of_week")).alias("is_weekend"),
            "requests",
            (
                col("requests") / F.sum("requests").over(Window.partitionBy("origin"))
            ).alias("share_of_origin"),
            "mismatched_requests",
        )
    )


def origin_mix(requests: DataFrame) -> DataFrame:
    """Return each channel's share of requests per community area and year, with a year-over-year comparison."""
    area_year_window = Window.partitionBy("community_area_id", "created_year")
    yearly_shares = (
        requests.filter(present("community_area_id", "origin", "created_date"))
        .groupBy(
            "community_area_id", "origin", year("created_date").alias("created_year")
        )
        .agg(count("*").alias("requests"))
        .withColumn(
            "origin_share", col("requests") / F.sum("requests").over(area_year_window)
        )
    )
    year_over_year = with_prior_period(
        yearly_shares,
        ["community_area_id", "origin"],
        "created_year",
        previous_requests="requests",
        previous_share="origin_share",
    )
    return year_over_year.withColumn(
        "request_change", col("requests") - col("previous_requests")
    )


def volume_spikes(
    requests: DataFrame, lookback_days: int = 28, factor: int = 3, min_requests: int = 5
) -> DataFrame:
    """Return the days on which a service type's volume exceeds `factor` times its trailing daily mean."""
    lookback_window = (
        Window.partitionBy("sr_type")
        .orderBy(epoch_day(col("date_day")))
        .rangeBetween(-lookback_days, -1)
    )
    daily_count = col("requests")
    prior_count = col("prior_requests")
    return (
        requests.filter(present("sr_type", "created_date"))
        .groupBy("sr_type", col("created_date").cast("date").alias("date_day"))
        .agg(count("*").alias("requests"), count_distinct("ward_id").alias("wards"))
        .withColumn(
            "prior_requests", coalesce(F.sum("requests").over(lookback_window), lit(0))
        )
        .filter(
            (daily_count >= min_requests)
            & (daily_count * lookback_days > prior_count * factor)
        )
        .select(
            "sr_type",
            "date_day",
            daily_count,
            prior_count,
            safe_divide(daily_count * lookback_days, prior_count).alias("surge_ratio"),
            "wards",
        )
    )
