"""Repeat complaint detection.

A request is a repeat if the previous request of the same type at exactly the same address was created at most
`REPEAT_DAYS` calendar days earlier. Some types are all logged at one central address, which skews the data. To avoid
sorting an address's requests in a single task, they are pre-aggregated by day or sorted in slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    struct,
    when,
)

from wardworks.functions.dates import days_between
from wardworks.functions.logic import holds, present
from wardworks.functions.numbers import safe_divide, round_scaled
from wardworks.operators.dedup import top_per_key
from wardworks.operators.numbering import ranked_report
from wardworks.operators.sequences import (
    first_other_after,
    with_predecessor,
    with_session_start,
)
from wardworks.schemas import COMPLETED, OPEN, REQUEST_KEY

REPEAT_DAYS = 3
RECURRENCE_DAYS = 30

# Requests that match on these columns report the same problem.
COMPLAINT_KEYS = ("sr_type", "street_address")


def creation_day() -> Column:
    """Return `created_date` cast to a date and aliased as `day`."""
    return col("created_date").cast("date").alias("day")


def count_repeats(requests: DataFrame, max_gap_days: int = REPEAT_DAYS) -> DataFrame:
    """Count the `requests` that have an address and the `repeats` among them, per service type."""
    daily = (
        requests.filter(present(*COMPLAINT_KEYS))
        .groupBy(*COMPLAINT_KEYS, creation_day())
        .count()
    )
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*COMPLAINT_KEYS).orderBy("day"))
    )
    # A day's first request is a repeat only if the gap is within the limit; the rest always are.
    repeats = (
        when(~present("day"), 0)
        .when(gap <= max_gap_days, col("count"))
        .otherwise(col("count") - 1)
    )
    per_type = daily.withColumn("repeats", repeats).groupBy("sr_type")
    return per_type.agg(
        F.sum("count").alias("requests"), F.sum("repeats").alias("repeats")
    )


def repeat_complaints(
    requests: DataFrame, max_gap_days: int = REPEAT_DAYS, min_requests: int = 100
) -> DataFrame:
    """Rank service types by repeat rate, requiring at least `min_requests` requests at known addresses."""
    total = col("requests")
    repeats = col("repeats")
    eligible_types = count_repeats(requests, max_gap_days).filter(total >= min_requests)
    report = eligible_types.select(
        "sr_type",
        total.alias("total_requests"),
        repeats.alias("duplicate_requests"),
        round_scaled(safe_divide(repeats, total), 4).alias("duplicate_ratio"),
    )
    return ranked_report(report, desc("duplicate_ratio"))


def flag_repeats(requests: DataFrame, max_gap_days: int = REPEAT_DAYS) -> DataFrame:
    """Add each request's predecessor and `is_repeat`, dropping rows without a type, address or creation time."""
    valid_requests = requests.filter(present(*COMPLAINT_KEYS, "created_date"))
    previous = col("previous")
    gap = days_between(previous["created_date"], col("created_date"))
    repeat_columns = {
        "prev_sr_number": previous[REQUEST_KEY],
        "prev_created_date": previous["created_date"],
        "gap_days": gap,
        "is_repeat": holds(gap <= max_gap_days),
    }
    with_previous = with_predecessor(
        valid_requests, COMPLAINT_KEYS, "created_date", REQUEST_KEY, "previous"
    )
    return with_previous.withColumns(repeat_columns).drop("previous")


def repeat_episodes(requests: DataFrame, max_gap_days: int = REPEAT_DAYS) -> DataFrame:
    """Sessionize requests into one episode per underlying problem, including single-request episodes."""
    daily = (
        requests.filter(present(*COMPLAINT_KEYS, "created_date"))
        .groupBy(*COMPLAINT_KEYS, creation_day())
        .agg(
            F.min(struct("created_date", REQUEST_KEY)).alias("first"),
            F.max("created_date").alias("last"),
            count("*").alias("requests"),
            count_if(col("status") == OPEN).alias("open_requests"),
            F.max("closed_date").alias("closed"),
        )
    )
    return (
        with_session_start(daily, COMPLAINT_KEYS, "day", max_gap_days, "episode")
        .groupBy(*COMPLAINT_KEYS, "episode")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last_request_at"),
            F.sum("requests").alias("requests"),
            F.sum("open_requests").alias("open_requests"),
            F.max("closed").alias("last_closed_date"),
        )
        .select(
            col("first")[REQUEST_KEY].alias("first_sr_number"),
            *COMPLAINT_KEYS,
            col("first.created_date").alias("started_at"),
            "last_request_at",
            "requests",
            "open_requests",
            "last_closed_date",
        )
    )


def flag_agreement(flagged_requests: DataFrame) -> DataFrame:
    """Build a confusion matrix of `flag_repeats` output against the source's duplicate flag, per service type."""
    source_flag = col("is_duplicate")
    rule_flag = col("is_repeat")
    true_positives = count_if(source_flag & rule_flag)
    return flagged_requests.groupBy("sr_type").agg(
        true_positives.alias("both_flagged"),
        count_if(source_flag & ~rule_flag).alias("source_only"),
        count_if(~source_flag & rule_flag).alias("rule_only"),
        count_if(~source_flag & ~rule_flag).alias("neither"),
        safe_divide(true_positives, count_if(rule_flag)).alias("rule_precision"),
        safe_divide(true_positives, count_if(source_flag)).alias("rule_recall"),
    )


def top_repeat_addresses(flagged_requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` addresses with the most repeats per ward, given the output of `flag_repeats`."""
    per_address = (
        flagged_requests.filter(present("ward_id") & (col("street_address") != ""))
        .groupBy("ward_id", "street_address")
        .agg(
            count("*").alias("requests"),
            count_if("is_repeat").alias("repeat_requests"),
            count_distinct("sr_type").alias("service_types"),
            F.max("created_date").alias("last_created"),
        )
        .filter(col("repeat_requests") > 0)
    )
    rank_order = [desc("repeat_requests"), desc("requests"), asc("street_address")]
    ranked = top_per_key(per_address, ["ward_id"], rank_order, top_n, "address_rank")
    return ranked.select("ward_id", "address_rank", *per_address.columns[1:])


def find_recurrences(
    requests: DataFrame, max_gap_days: int = RECURRENCE_DAYS
) -> DataFrame:
    """Match each completed request to the first complaint of the same type and address after it was closed."""
    completed_at = when(col("status") == COMPLETED, col("closed_date"))
    complaints = requests.filter(present(*COMPLAINT_KEYS)).withColumn(
        "closed_date", completed_at
    )
    days_to_next = days_between(col("closed_date"), col("next_time"))
    return first_other_after(
        complaints, COMPLAINT_KEYS, "created_date", REQUEST_KEY, "closed_date"
    ).select(
        REQUEST_KEY,
        *COMPLAINT_KEYS,
        "closed_date",
        col("next_id").alias("next_sr_number"),
        days_to_next.alias("days_to_next"),
        holds(days_to_next <= max_gap_days).alias("recurred"),
    )
