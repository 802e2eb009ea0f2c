"""Forecast next year's monthly demand per service type.

Demand is modeled as level * linear trend * seasonality. Most types are rare and their history is mostly noise,
so estimates are shrunk according to sample size: the trend towards the global trend, and each seasonal harmonic
towards zero. All estimates are derived from a few sums per type.
"""

import math
from statistics import fmean, pvariance

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    make_date,
    when,
    zip_with,
)

from wardworks.functions.logic import present
from wardworks.functions.numbers import safe_divide, sum_where
from wardworks.operators.frames import literal_array, scalar
from wardworks.storage.scratch import checkpoint

_MONTHS = range(1, 13)

# Fourier harmonics (cycles per year) and their weights. Together they can represent any monthly pattern.
_HARMONICS = {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1}

# Request count at which a type's own trend and the global trend are weighted equally.
_TREND_SHRINKAGE = 5000

# Overdispersion: requests come in bursts, so counts have about this many times the Poisson variance.
_DISPERSION = 2


def _seasonal_factors() -> Column:
    """Compute a type's twelve monthly factors: 1 plus its harmonics, each shrunk by its estimated noise fraction."""
    phases = {
        frequency: [math.tau * frequency * month / len(_MONTHS) for month in _MONTHS]
        for frequency in _HARMONICS
    }
    harmonics = literal_array(
        [
            (_HARMONICS[frequency], [*map(math.cos, angles)], [*map(math.sin, angles)])
            for frequency, angles in phases.items()
        ],
        "weight double, cos array<double>, sin array<double>",
    )

    def add_harmonic(factors: Column, harmonic: Column) -> Column:
        def compute_coefficient(basis: Column) -> Column:
            products = zip_with("by_month", basis, lambda count, value: count * value)
            return (
                harmonic["weight"]
                * aggregate(products, lit(0.0), lambda acc, x: acc + x)
                / col("requests")
            )

        cos_coef = compute_coefficient(harmonic["cos"])
        sin_coef = compute_coefficient(harmonic["sin"])
        noise_power = _DISPERSION * harmonic["weight"] ** 2 / col("requests")
        shrinkage_factor = greatest(
            1 - safe_divide(noise_power, cos_coef**2 + sin_coef**2), lit(0.0)
        )
        adjustments = zip_with(
            harmonic["cos"],
            harmonic["sin"],
            lambda cos, sin: shrinkage_factor * (cos_coef * cos + sin_coef * sin),
        )
        return zip_with(
            factors, adjustments, lambda factor, adjustment: factor + adjustment
        )

    return aggregate(harmonics, array_repeat(lit(1.0), len(_MONTHS)), add_harmonic)


def _aggregate_by_type(requests_df: DataFrame, years: range) -> DataFrame:
    """Aggregate monthly counts per type, plus `lateness`: the sum of centered request years, used to fit the trend."""
    year = F.year("created_date")
    month = F.month("created_date")
    is_training_year = year < years.stop

    def sum_by_month(count_col: str) -> Column:
        return array(
            *(
                sum_where(col("month") == month_number, count_col)
                for month_number in _MONTHS
            )
        )

    return (
        requests_df.filter(present("sr_type") & year.between(years.start, years.stop))
        .groupBy("sr_type", month.alias("month"))
        .agg(
            count_if(is_training_year).alias("past"),
            F.sum(when(is_training_year, year - fmean(years))).alias("lateness"),
            count_if(year == years.stop).alias("actual"),
            count_if(year == years.stop - 1).alias("last_year"),
        )
        .groupBy("sr_type")
        .agg(
            F.sum("past").alias("requests"),
            F.sum("lateness").alias("lateness"),
            sum_by_month("past").alias("by_month"),
            sum_by_month("actual").alias("actual"),
            sum_by_month("last_year").alias("last_year"),
        )
        .filter(col("requests") > 0)
    )


def forecast_year(requests_df: DataFrame, first_year: int, year: int) -> DataFrame:
    """Forecast each month of `year` from the history since `first_year`, alongside actual and prior-year counts."""
    years = range(first_year, year)
    totals_df = checkpoint(_aggregate_by_type(requests_df, years))
    global_year_offset = (
        scalar(totals_df, safe_divide(F.sum("lateness"), F.sum("requests"))) or 0.0
    )
    shrunk_year_offset = (col("lateness") + _TREND_SHRINKAGE * global_year_offset) / (
        col("requests") + _TREND_SHRINKAGE
    )
    yearly_growth = shrunk_year_offset / (pvariance(years) or 1)
    monthly_mean = col("requests") / (len(years) * len(_MONTHS))
    level = monthly_mean * greatest(1 + yearly_growth * (year - fmean(years)), lit(0.0))
    month = col("month")
    return (
        totals_df.withColumn("season", _seasonal_factors())
        .withColumn("month", explode(lit(list(_MONTHS))))
        .select(
            "sr_type",
            make_date(lit(year), month, lit(1)).alias("month_start"),
            (level * greatest(element_at("season", month), lit(0.0))).alias(
                "forecast_requests"
            ),
            element_at("actual", month).alias("actual_requests"),
            element_at("last_year", month).alias("last_year_requests"),
        )
    )


def evaluate(forecast_df: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a seasonal naive (prior-year) baseline."""
    actual = col("actual_requests")
    return forecast_df.agg(
        F.sum(F.abs(col("forecast_requests") - actual)).alias("model_error"),
        F.sum(F.abs(col("last_year_requests") - actual)).alias("baseline_error"),
    )
