"""Append-only feeds that write each row exactly once, as soon as it is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
)

from wardworks.functions.dates import epoch_day, quarter_key
from wardworks.functions.logic import present
from wardworks.models.lifecycle import TRACKED_COLUMNS
from wardworks.operators.frames import distinct_values, shuffles_sized_for
from wardworks.operators.joins import hint_by_size
from wardworks.operators.key_filter import split_by_keys
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.partitioned import PartitionedTable, Partitioning
from wardworks.storage.scratch import materialize, scratch_space
from wardworks.storage.tables import Table
from wardworks.streaming.distinct import deduplicate_stream
from wardworks.streaming.landing import Landing, catch_up

PARENT_LOOKBACK_DAYS = 30

_PARENT_KEY = "parent_sr_number"


def change_feed(landing: Landing, folder: str) -> DataFrame:
    """Update and return the feed of distinct request states, deduplicating repeated deliveries."""
    state_cols = [REQUEST_KEY, *TRACKED_COLUMNS]
    feed_table = Table(landing.spark, f"{folder}/states")
    valid_df = landing.staged(state_cols).filter(present(REQUEST_KEY))
    catch_up(
        deduplicate_stream(
            valid_df, state_cols, F.min("delivery_id").alias("delivery_id")
        ),
        folder,
        feed_table.append,
    )
    return feed_table.read()


def parent_matches(
    landing: Landing, folder: str, days: int = PARENT_LOOKBACK_DAYS
) -> DataFrame:
    """Update and return the feed of duplicate requests created within `days` days after their parent request.

    Whichever side arrives first is buffered in a history table, and each batch reads only the quarter partitions near
    its own requests. A stream-stream join would send all children of a hot parent key to a single task, whereas a
    per-batch join can spread the skew. The stream is stateless, and only children and their candidate parents are
    shuffled.
    """
    spark = landing.spark
    event_cols = [REQUEST_KEY, _PARENT_KEY, "created_date"]
    by_quarter = Partitioning("quarter", quarter_key(col("created_date")))
    history_table = PartitionedTable(spark, f"{folder}/sightings", [], by_quarter)
    feed_table = Table(spark, f"{folder}/matches")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Applying this filter to the stream would parse each timestamp an extra time.
        batch_df = batch_df.filter(present(REQUEST_KEY, "created_date"))
        events_df = batch_df.withColumn("is_new", lit(True))
        if history_table.exists():
            dates_df = batch_df.select(
                col("created_date").cast("date").alias("day")
            ).distinct()
            nearby_dates_df = dates_df.select(
                explode(sequence(date_sub("day", days), date_add("day", days))).alias(
                    "day"
                )
            )
            history_df = history_table.read().filter(
                col("quarter").isin(
                    distinct_values(nearby_dates_df, quarter_key(col("day")))
                )
            )
            events_df = events_df.union(
                history_df.select(*batch_df.columns, lit(False))
            )
        # Write matches first, so a batch replayed before they are committed does not find its own rows in the history.
        with scratch_space(spark, "matches") as space:
            feed_table.append(_find_new_parent_matches(events_df, days, space), label)
        history_table.upsert(batch_df, label)

    catch_up(landing.staged(event_cols).select(*event_cols), folder, write_batch)
    return feed_table.read()


def _find_new_parent_matches(events_df: DataFrame, days: int, space: str) -> DataFrame:
    """Return the child-parent matches where either side appears only in rows flagged `is_new`."""

    def deduplicate(df: DataFrame, max_rows: int) -> DataFrame:
        deduped_df = df.groupBy(*df.drop("is_new").columns).agg(
            bool_and("is_new").alias("is_new")
        )
        with shuffles_sized_for(df.sparkSession, max_rows):
            return materialize(deduped_df, space)

    linked_df = events_df.filter(col(_PARENT_KEY) != col(REQUEST_KEY))
    link_count = linked_df.count()
    children_df = deduplicate(linked_df, link_count)
    parent_keys_df = children_df.select(col(_PARENT_KEY).alias(REQUEST_KEY))
    parents_df = deduplicate(
        split_by_keys(
            events_df.drop(_PARENT_KEY), parent_keys_df, [REQUEST_KEY], link_count
        )[0],
        link_count,
    )
    is_new = col("is_new")
    new_child_matches_df = _join_children_to_parents(
        children_df.filter(is_new), hint_by_size(parents_df), days
    )
    return new_child_matches_df.union(
        _join_children_to_parents(
            children_df.filter(~is_new), hint_by_size(parents_df.filter(is_new)), days
        )
    )


def _join_children_to_parents(
    children_df: DataFrame, parents_df: DataFrame, days: int
) -> DataFrame:
    def time_bucket(day: Column) -> Column:
        return floor(day / max(days, 1))

    # Adding a time bucket to the join key avoids pairing a child with parent records too far away in time to match.
    created_day = epoch_day(col("created_date"))
    bucketed_parents_df = parents_df.select(
        col(REQUEST_KEY).alias(_PARENT_KEY),
        time_bucket(created_day).alias("period"),
        col("created_date").alias("parent_created_date"),
    )
    lag = col("created_date") - col("parent_created_date")
    return (
        children_df.withColumn(
            "period",
            explode(
                sequence(time_bucket(created_day - days), time_bucket(created_day))
            ),
        )
        .join(bucketed_parents_df, [_PARENT_KEY, "period"])
        .filter(lag.between(make_dt_interval(), make_dt_interval(lit(days))))
        .select(
            REQUEST_KEY,
            _PARENT_KEY,
            "created_date",
            "parent_created_date",
            lag.cast("long").alias("lag_seconds"),
        )
    )
