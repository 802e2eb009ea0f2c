"""Globally ordered IDs, row numbers and ranks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    rank,
    shiftright,
    xxhash64,
)

from wardworks.operators.key_filter import split_by_keys
from wardworks.storage.scratch import checkpoint, materialize

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


def row_in_partition(increasing_id: Column) -> Column:
    """Extract a row's zero-based index within its partition from its `monotonically_increasing_id`."""
    return increasing_id.bitwiseAND((1 << _ROW_BITS) - 1)


def with_ascending_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    group_key: Column | None = None,
) -> DataFrame:
    """Add unique IDs above `after` that increase with `order_by`. They have gaps and are stable only once written.

    With `group_key`, IDs increase only within each group, and most rows with a unique key avoid the shuffle.
    """
    sorted_df = (
        df.orderBy(*order_by)
        if group_key is None
        else _sort_rows_with_shared_value(df, order_by, group_key)
    )
    return sorted_df.withColumn(
        output_col, monotonically_increasing_id() + lit(after + 1)
    )


def _sort_rows_with_shared_value(
    df: DataFrame, order_by: Sequence[Column | str], group_key: Column
) -> DataFrame:
    hashed_df = df.withColumn("_digest", xxhash64(group_key))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_digest").count().filter(col("count") > 1)
    )
    candidates_df, unique_df = split_by_keys(
        hashed_df, duplicate_hashes_df, ["_digest"], duplicate_hashes_df.count()
    )
    return unique_df.drop("_digest").union(
        materialize(candidates_df.drop("_digest")).orderBy(*order_by)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_by`, starting at `after` + 1.

    Rows are range-partitioned and numbered within each partition. Only the per-partition row counts are
    collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = checkpoint(with_ascending_id(df, order_by, output_col, after=-1))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))),
        initial=after + 1,
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(
        output_col, get(offset_array, partition_id) + row_in_partition(col(output_col))
    )


def ranked_report(df: DataFrame, order_by: Column) -> DataFrame:
    """Sort an aggregated report and add `sort_rank`. Tied rows share a rank.

    This runs in a single task, which is fine for one row per ward, type or area. Use `with_row_number` for full tables.
    """
    return df.withColumn(
        "sort_rank", rank().over(Window.orderBy(order_by)).cast("long")
    ).orderBy(order_by)
