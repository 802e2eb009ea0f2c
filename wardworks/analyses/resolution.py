"""Request resolution time metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    product,
    when,
    year,
)

from wardworks.functions.dates import HOURS_PER_DAY, days_between
from wardworks.functions.logic import present
from wardworks.functions.numbers import round_scaled, sum_where
from wardworks.functions.text import contains_any
from wardworks.models.calendar import in_calendar
from wardworks.models.staging import resolution_hours
from wardworks.operators.dedup import top_per_key
from wardworks.operators.joins import with_prior_period
from wardworks.operators.numbering import ranked_report
from wardworks.operators.percentiles import exact_percentiles
from wardworks.schemas import COMPLETED

# Keywords for service types whose progress is visible to residents at street level.
STREET_KEYWORDS = ("pothole", "graffiti")

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
HORIZON_DAYS = (1, 7, 30, 90, 365)


def completion_hours() -> Column:
    """Return the hours to completion, or null if the request is not completed or its duration is negative."""
    return when(
        (col("status") == COMPLETED) & (resolution_hours() >= 0), resolution_hours()
    )


def get_completed_requests(requests: DataFrame) -> DataFrame:
    """Add `completion_hours` as `hours` and keep the requests where it is not null."""
    return requests.withColumn("hours", completion_hours()).filter(present("hours"))


def resolution_trend(
    requests: DataFrame, keywords: Sequence[str] = STREET_KEYWORDS
) -> DataFrame:
    """Compare median completion days per area and creation year with the prior year, for types matching `keywords`.

    Rows are ranked slowest first. The change and the trend use unrounded medians; without a prior year the trend is
    'Unchanged'.
    """
    created = col("created_date")
    is_eligible = (
        (col("status") == COMPLETED)
        & contains_any(col("sr_type"), keywords)
        & in_calendar(created)
    )
    durations = requests.filter(is_eligible & present("community_area_id")).select(
        "community_area_id",
        year(created).cast("long").alias("current_year"),
        resolution_hours().alias("hours"),
    )
    medians = exact_percentiles(
        durations, ["community_area_id", "current_year"], "hours", {"median": 0.5}
    )
    change = col("median") - col("previous")

    def hours_to_days(hours: Column) -> Column:
        return round_scaled(hours, 2, unit=HOURS_PER_DAY)

    report = with_prior_period(
        medians, ["community_area_id"], "current_year", previous="median"
    ).select(
        "community_area_id",
        "current_year",
        hours_to_days(col("median")).alias("current_year_median_days"),
        hours_to_days(col("previous")).alias("previous_year_median_days"),
        hours_to_days(change).alias("yoy_change_days"),
        when(change < 0, "Improved")
        .when(change > 0, "Worsened")
        .otherwise("Unchanged")
        .alias("trend"),
    )
    return ranked_report(report, desc("current_year_median_days"))


def resolution_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact mean, median, tail and maximum completion times per service type and creation year."""
    durations = get_completed_requests(requests).withColumn(
        "created_year", year("created_date")
    )
    return exact_percentiles(
        durations, ["sr_type", "created_year"], "hours", PERCENTILES
    ).select(
        "sr_type",
        "created_year",
        col("count").alias("requests"),
        col("mean").alias("mean_hours"),
        *PERCENTILES,
        col("max").alias("max_hours"),
    )


def slowest_areas(
    requests: DataFrame, top_n: int = 5, min_requests: int = 3
) -> DataFrame:
    """Return the `top_n` areas with the longest median completion time per service type, plus the town-wide median."""
    area_col = "community_area_id"
    rollup_area = explode(array(area_col, lit(None)))
    durations = (
        get_completed_requests(requests)
        .filter(present("sr_type", area_col))
        .withColumn(area_col, rollup_area)
    )
    medians = exact_percentiles(
        durations, ["sr_type", area_col], "hours", {"median_hours": 0.5}
    )
    town_median = F.max(when(~present(area_col), col("median_hours"))).over(
        Window.partitionBy("sr_type")
    )
    eligible_areas = medians.withColumn("town_median_hours", town_median).filter(
        present(area_col) & (col("count") >= min_requests)
    )
    return top_per_key(
        eligible_areas,
        ["sr_type"],
        [desc("median_hours"), asc(area_col)],
        top_n,
        "area_rank",
    ).select(
        "sr_type",
        "area_rank",
        area_col,
        col("count").alias("requests"),
        "median_hours",
        "town_median_hours",
        (col("median_hours") - col("town_median_hours")).alias("excess_hours"),
    )


def closure_survival(
    requests: DataFrame, report_day: date, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still open after each horizon, per service type.

    Requests that are not closed are right-censored at the report day. Excluding them would make slow types look faster.
    """
    observed_until = coalesce(col("closed_date").cast("date"), lit(report_day))
    days = col("days")
    life_table = (
        requests.filter(present("sr_type"))
        .groupBy(
            "sr_type", days_between(col("created_date"), observed_until).alias("days")
        )
        .agg(count("closed_date").alias("closings"), count("*").alias("exits"))
        .filter(days >= 0)
        .withColumn(
            "exposed",
            F.sum("exits").over(Window.partitionBy("sr_type").orderBy(days.desc())),
        )
    )
    within_horizon = days <= col("horizon_days")
    daily_survival_rate = 1 - col("closings") / col("exposed")
    return (
        life_table.withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("sr_type", "horizon_days")
        .agg(
            sum_where(within_horizon, "closings").alias("closed_by_then"),
            sum_where(~within_horizon, "exits").alias("at_risk"),
            product(when(within_horizon, daily_survival_rate).otherwise(1.0)).alias(
                "still_open"
            ),
        )
    )
