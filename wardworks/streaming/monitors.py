"""Incrementally maintained metrics. Each micro-batch upserts only the groups it changed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from wardworks.analyses.backlog import open_backlog
from wardworks.analyses.repeats import COMPLAINT_KEYS, REPEAT_DAYS, creation_day
from wardworks.functions.dates import days_between, quarter_key
from wardworks.functions.logic import holds, present
from wardworks.models.staging import KEY_AND_TIMES, recency_key
from wardworks.models.wards import WardMap, with_ward_map
from wardworks.operators.frames import (
    distinct_values,
    scalar,
    shuffles_sized_for,
    union_all,
)
from wardworks.operators.joins import hint_by_size, join_null_safe
from wardworks.quality.checks import Check, outcome
from wardworks.quality.suite import ROW_RULES
from wardworks.schemas import OPEN, REQUEST_KEY
from wardworks.storage.partitioned import PartitionedTable, Partitioning
from wardworks.storage.tables import KeyedTable, Table
from wardworks.streaming.distinct import deduplicate_stream
from wardworks.streaming.landing import Landing, catch_up


def ward_daily_volume(
    landing: Landing, folder: str, maps: Sequence[WardMap]
) -> DataFrame:
    """Update and return distinct request counts and delivery counts per ward, map and creation day.

    Requests already counted are tracked in a table, and each batch reads only its own quarter partitions. Unlike the
    state store, whose partition count is fixed at the first run, this lets parallelism scale with the batch size.
    """
    spark = landing.spark
    group_cols = ["ward_map_key", "date_day"]
    valid_df = landing.staged([REQUEST_KEY, "created_date", "ward_id"]).filter(
        present(REQUEST_KEY, "created_date")
    )
    deliveries_df = with_ward_map(valid_df, maps).select(
        "ward_map_key", creation_day().alias("date_day"), REQUEST_KEY
    )
    by_quarter = Partitioning("quarter", quarter_key(col("date_day")))
    counted_table = PartitionedTable(
        spark, f"{folder}/counted_requests", [], by_quarter
    )
    volume_table = KeyedTable(spark, f"{folder}/volume", group_cols)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        counted_df = batch_df.limit(0)
        if counted_table.exists():
            counted_df = counted_table.read().filter(
                col("quarter").isin(distinct_values(batch_df, by_quarter.value))
            )
        with shuffles_sized_for(spark, batch_df.count() + counted_df.count()):
            counted_table.upsert(
                join_null_safe(
                    batch_df.distinct(), counted_df, batch_df.columns, "left_anti"
                ),
                label,
            )
        # Read the new requests back by label so that a replayed batch gets the same rows.
        new_requests_df = counted_table.read_labelled(label)
        count_dfs = [
            new_requests_df.select(
                *group_cols, lit(1).alias("requests"), lit(0).alias("deliveries")
            ),
            batch_df.select(
                *group_cols, lit(0).alias("requests"), lit(1).alias("deliveries")
            ),
        ]
        if volume_table.exists():
            count_dfs.append(
                join_null_safe(
                    volume_table.read(),
                    batch_df.select(*group_cols).distinct(),
                    group_cols,
                    "left_semi",
                )
            )
        sum_exprs = (F.sum(name).alias(name) for name in ("requests", "deliveries"))
        volume_table.upsert(
            union_all(count_dfs).groupBy(*group_cols).agg(*sum_exprs), label
        )

    catch_up(deliveries_df, folder, write_batch)
    return volume_table.read()


def live_backlog(landing: Landing, folder: str) -> DataFrame:
    """Update and return the backlog of open requests per department and type.

    The oldest open request cannot be derived from running totals, so open requests are stored and aggregated by
    creation quarter. Each request's state tracks every quarter partition it has been open in, so a batch reads and
    rewrites only the partitions affected by its own requests.
    """
    spark = landing.spark
    is_open = col("status") == OPEN
    by_quarter = Partitioning(
        "quarter", coalesce(quarter_key(col("created_date")), lit(0))
    )
    latest_state = max_by(
        struct("status", "owner_department", "sr_type", "is_duplicate", "created_date"),
        recency_key(),
    )
    states_df = (
        landing.staged(
            [*KEY_AND_TIMES, "status", "owner_department", "sr_type", "is_duplicate"]
        )
        .filter(present(REQUEST_KEY))
        .groupBy(REQUEST_KEY)
        .agg(
            latest_state.alias("state"),
            collect_set(when(is_open, by_quarter.value)).alias("open_in"),
        )
        .select(REQUEST_KEY, "state.*", "open_in")
    )
    open_requests_table = PartitionedTable(
        spark, f"{folder}/open_requests", [REQUEST_KEY], by_quarter
    )
    backlog_table = Table(spark, f"{folder}/backlog_by_quarter")

    def write_batch(changes_df: DataFrame, label: str) -> None:
        # A request that was never open has no stored row to replace.
        changes_df = changes_df.filter(size("open_in") > 0)
        quarters = distinct_values(changes_df, explode("open_in"))
        open_requests_table.restate(
            changes_df,
            changes_df.filter(is_open).drop("open_in"),
            label,
            within=quarters,
        )
        is_affected = col("quarter").isin(quarters)
        totals_df = open_backlog(
            open_requests_table.read().filter(is_affected), "quarter"
        )
        backlog_table.replace(
            (
                totals_df.unionByName(backlog_table.read().filter(~is_affected))
                if backlog_table.exists()
                else totals_df
            ),
            label,
        )

    catch_up(states_df, folder, write_batch)
    return (
        backlog_table.read()
        .groupBy("owner_department", "sr_type")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("open_requests", "flagged_duplicates")
            ),
            F.min("oldest_created").alias("oldest_created"),
        )
    )


def repeat_sessions(
    landing: Landing, folder: str, days: int = REPEAT_DAYS
) -> DataFrame:
    """Update and return sessions of two or more complaints of the same type at the same address.

    New events are pre-aggregated by day to avoid sorting every event of a high-volume address. They are then merged
    with the address's stored sessions, so a late request can bridge two sessions. Quarter partitions before the
    batch's lookback window are not read.
    """
    event_cols = [REQUEST_KEY, *COMPLAINT_KEYS, "created_date"]
    created_date = col("created_date")
    by_end_quarter = Partitioning("last_quarter", quarter_key(col("last_request_at")))
    sessions_table = PartitionedTable(
        landing.spark,
        f"{folder}/sessions",
        [*COMPLAINT_KEYS, "started_at"],
        by_end_quarter,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        intervals_df = batch_df.groupBy(*COMPLAINT_KEYS, creation_day()).agg(
            F.min(created_date).alias("started_at"),
            F.max(created_date).alias("last_request_at"),
            count("*").alias("session_events"),
        )
        if sessions_table.exists():
            min_quarter = scalar(
                batch_df, F.min(quarter_key(date_sub(created_date, days)))
            )
            recent_df = sessions_table.read().filter(
                (col("last_quarter") >= lit(min_quarter)) & (col("session_events") > 0)
            )
            candidates_df = recent_df.join(
                hint_by_size(batch_df.select(*COMPLAINT_KEYS)),
                list(COMPLAINT_KEYS),
                "left_semi",
            )
            intervals_df = intervals_df.unionByName(
                candidates_df, allowMissingColumns=True
            )
        sessions_table.upsert(_get_changed_sessions(intervals_df, days), label)

    catch_up(
        deduplicate_stream(
            landing.staged(event_cols).filter(present(*event_cols)), event_cols
        ),
        folder,
        write_batch,
    )
    return sessions_table.read().filter(col("session_events") > 1).drop("last_quarter")


def _get_changed_sessions(intervals_df: DataFrame, days: int) -> DataFrame:
    """Return sessions that gained a new `day`, plus zero-event tombstones for stored ones that now start earlier."""
    started_at = col("started_at")
    is_new = present("day")
    window = Window.partitionBy(*COMPLAINT_KEYS).orderBy(started_at)
    prev_max_end = F.max("last_request_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = intervals_df.withColumn(
        "opens", ~holds(days_between(prev_max_end, started_at) <= days)
    ).withColumn("session", F.max(when(col("opens"), started_at)).over(window))
    # In a single pass, add a stored session's events to the merged session and emit a tombstone under its old start.
    start_times = when(is_new, array("session")).otherwise(
        array_distinct(array("session", started_at))
    )
    is_tombstone = started_at != col("session")
    merged_df = (
        sessionized_df.withColumn("started_at", explode(start_times))
        .groupBy(*COMPLAINT_KEYS, started_at)
        .agg(
            F.max("last_request_at").alias("last_request_at"),
            F.sum(when(is_tombstone, 0).otherwise(col("session_events"))).alias(
                "session_events"
            ),
            bool_or(is_new | is_tombstone).alias("changed"),
        )
    )
    return merged_df.filter("changed").drop("changed")


def quality_monitor(
    landing: Landing, folder: str, rules: Mapping[str, Check] = ROW_RULES
) -> DataFrame:
    """Update and return failure counts and rates per load and row-level rule."""
    rule_metrics = (
        struct(
            lit(name).alias("rule_name"),
            lit(rule.severity).alias("severity"),
            count_if(rule.fails()).alias("failures"),
        )
        for name, rule in rules.items()
    )
    failure_rates_df = (
        landing.staged()
        .groupBy("loaded_at")
        .agg(count("*").alias("deliveries"), array(*rule_metrics).alias("tallies"))
        .select("loaded_at", "deliveries", inline("tallies"))
        .select(
            "loaded_at",
            "rule_name",
            "deliveries",
            "failures",
            (col("failures") / col("deliveries")).alias("failure_rate"),
            outcome(col("failures"), col("severity")).alias("outcome"),
        )
    )
    report_table = KeyedTable(
        landing.spark, f"{folder}/report", ["loaded_at", "rule_name"]
    )
    catch_up(failure_rates_df, folder, report_table.upsert)
    return report_table.read()
