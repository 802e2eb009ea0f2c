"""Analyses that require the lifecycle history, which has at most one version per request and run."""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from wardworks.functions.dates import timestamp_ntz_lit, days_between
from wardworks.functions.logic import present
from wardworks.operators.history import valid_at
from wardworks.schemas import CANCELED, COMPLETED, OPEN, REQUEST_KEY


def _version_window() -> WindowSpec:
    return Window.partitionBy(REQUEST_KEY).orderBy("valid_from")


def requests_as_of(history: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return each request's recorded state at `as_of_time` alongside its current state."""
    version = struct("valid_from", "sr_type", "ward_id", "status", "closed_date")
    return (
        history.groupBy(REQUEST_KEY)
        .agg(
            F.max(when(valid_at(timestamp_ntz_lit(as_of_time)), version)).alias("past"),
            F.max(version).alias("now"),
            count_if(col("valid_from") > timestamp_ntz_lit(as_of_time)).alias(
                "later_versions"
            ),
        )
        .filter(present("past"))
        .select(
            REQUEST_KEY,
            "past.sr_type",
            "past.ward_id",
            "past.valid_from",
            col("past.status").alias("status_then"),
            col("past.closed_date").alias("closed_date_then"),
            col("now.status").alias("status_now"),
            col("now.closed_date").alias("closed_date_now"),
            "later_versions",
        )
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count each status transition per service type, with the mean and maximum days spent in the previous status."""
    status = struct("status")
    status_changes = history.withColumn(
        "is_new", ~status.eqNullSafe(lag(status).over(_version_window()))
    ).filter("is_new")
    wait_days = days_between(col("before.valid_from"), col("valid_from"))
    return (
        status_changes.withColumn(
            "before", lag(struct("status", "valid_from")).over(_version_window())
        )
        .filter(present("before"))
        .groupBy(
            "sr_type",
            col("before.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(REQUEST_KEY).alias("requests"),
            avg(wait_days).alias("mean_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
        )
    )


def reopened_requests(history: DataFrame) -> DataFrame:
    """Find requests that went from completed or canceled back to open. Versions without a status are skipped."""
    earlier_versions = _version_window().rowsBetween(Window.unboundedPreceding, -1)
    known_state = when(col("status") != "", struct("status", "closed_date"))
    is_reopened = (col("status") == OPEN) & col("before.status").isin(
        COMPLETED, CANCELED
    )
    return (
        history.withColumn(
            "before", last(known_state, ignorenulls=True).over(earlier_versions)
        )
        .withColumn("reopened_at", when(is_reopened, col("valid_from")))
        .groupBy(REQUEST_KEY)
        .agg(
            max_by("sr_type", "valid_from").alias("sr_type"),
            count("reopened_at").alias("reopenings"),
            min_by("before.closed_date", "reopened_at").alias("first_closed_date"),
            F.min("reopened_at").alias("first_reopened_at"),
            F.max("reopened_at").alias("last_reopened_at"),
            max_by("status", "valid_from").alias("current_status"),
        )
        .filter(col("reopenings") > 0)
    )
