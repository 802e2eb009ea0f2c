"""Ordered window operations for skewed groups that may be too large for one task.

A plain window sorts each group in a single task. These operators first range-partition the rows into slices by their
full sort key, which keeps slices balanced even if a third of all rows share a group and timestamp. Each slice gets
copies of the one or two boundary rows it needs from other slices, and the window then runs per group and slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    datediff,
    desc,
    explode,
    inline,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wardworks.functions.logic import holds, present
from wardworks.operators.dedup import top_per_key
from wardworks.operators.numbering import row_in_partition
from wardworks.storage.scratch import checkpoint


def with_predecessor(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add a struct of `time_col` and `id_col` from the previous row in the group, or null for the first row."""
    order_by = [*keys, time_col, id_col]
    desc_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *map(desc, order_by)
    )
    sliced_df = desc_df.withColumns(
        {"_home": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    # Range boundaries are sampled rows, so no empty slice separates a slice's last row from the slice that needs it.
    is_last = row_in_partition(col("_place")) == 0
    target_slices = sequence("_home", col("_home") + is_last.cast("int"))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, id_col)
    return (
        _repartition_by_slice(sliced_df.withColumn("_slice", explode(target_slices)))
        .withColumn(output_col, lag(struct(time_col, id_col)).over(slice_window))
        .filter("_slice = _home")
        .select(*df.columns, output_col)
    )


def first_other_after(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, as_of_col: str
) -> DataFrame:
    """For each row with a non-null `as_of_col`, find the first other row in its group with a strictly later `time_col`.

    Returns the keys, `id_col`, `as_of_col`, `next_id` and `next_time`. Ties are broken by the lowest ID.
    """
    # Each row appears twice in one timeline: as an event at `time_col` and as a probe at `as_of_col`.
    entries = array(
        struct(col(time_col).alias("_at"), lit(False).alias("_asks")),
        struct(col(as_of_col).alias("_at"), lit(True).alias("_asks")),
    )
    order_by = ["_at", "_asks", id_col]
    timeline_df = df.select(*keys, id_col, inline(entries)).filter(present("_at"))
    sliced_df = checkpoint(
        timeline_df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    desc_window = Window.partitionBy(*keys, "_slice").orderBy(*map(desc, order_by))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_next_value(value: Column) -> Column:
        return last(when(~col("_asks"), value), ignorenulls=True).over(lookahead_window)

    # If a row matches its own event, use the following event instead.
    candidate = col("_next")
    next_event = when(
        candidate["next_id"] == col(id_col), get_next_value(candidate)
    ).otherwise(candidate)
    boundary_df = _next_two_per_slice(sliced_df.filter("NOT _asks"), [*keys, *order_by])
    return (
        _repartition_by_slice(sliced_df.unionByName(boundary_df))
        .withColumn(
            "_next",
            get_next_value(
                struct(col(id_col).alias("next_id"), col("_at").alias("next_time"))
            ),
        )
        .withColumn("_next", next_event)
        .filter("_asks")
        .select(*keys, id_col, col("_at").alias(as_of_col), "_next.*")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    value: Column,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add the running sum, max or min of `value` over the preceding rows in the group, or null for the first row."""
    partitioned_df = df.withColumn("_value", value).repartitionByRange(*keys, *order_by)
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_agg_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"), lit(True).alias("_carried"))
        .withColumn(
            "_value",
            agg_func("_value").over(
                preceding_window.partitionBy(*keys).orderBy("_slice")
            ),
        )
    )
    slice_window = preceding_window.partitionBy(*keys, "_slice").orderBy(
        desc("_carried"), *order_by
    )
    return (
        _repartition_by_slice(
            sliced_df.unionByName(prefix_agg_df, allowMissingColumns=True)
        )
        .withColumn(output_col, agg_func("_value").over(slice_window))
        .filter(~present("_carried"))
        .select(*df.columns, output_col)
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice ID. Hash partitioning would put several slices of a large group into one task."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )


def _next_two_per_slice(events_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """For each slice, return copies of the first two events that follow it."""
    first_two_df = top_per_key(
        events_df, ["_slice"], [asc(name) for name in order_by], 2, "_rank"
    ).drop("_rank")
    # This window is unpartitioned, but its input is only two rows per slice.
    first_target_slice = lag("_slice", 2, 0).over(Window.orderBy(*order_by))
    boundary_df = first_two_df.withColumn("_from", first_target_slice).filter(
        "_from < _slice"
    )
    return boundary_df.withColumn(
        "_slice", explode(sequence("_from", col("_slice") - 1))
    ).drop("_from")


def with_session_start(
    df: DataFrame, keys: Sequence[str], day_col: str, max_gap_days: int, output_col: str
) -> DataFrame:
    """Add each row's session start date. A gap of more than `max_gap_days` starts a new session.

    `df` must already be aggregated by key and day, which bounds the window size regardless of the event count.
    """
    window = Window.partitionBy(*keys).orderBy(day_col)
    is_same_session = holds(
        datediff(day_col, lag(day_col).over(window)) <= max_gap_days
    )
    return df.withColumn(
        output_col, F.max(when(~is_same_session, col(day_col))).over(window)
    )
