"""Size-aware, null-safe and point-in-time joins, and prior-period lookups."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from wardworks.functions.logic import all_of
from wardworks.operators.frames import run_concurrently, scalar
from wardworks.operators.key_filter import MAX_USEFUL_KEYS, split_by_keys
from wardworks.storage.scratch import checkpoint, materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_KEEPS_UNMATCHED = {"inner": False, "left_semi": False, "left": True, "left_anti": True}


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan the DataFrame to estimate its uncompressed size in bytes."""
    sizes = (
        _value_size_bytes(rows[index], field.dataType)
        for index, field in enumerate(rows.schema)
    )
    return scalar(rows, F.sum(sum(sizes, lit(_BYTES_PER_ROW)))) or 0


def _value_size_bytes(value: Column, kind: DataType) -> Column:
    slot = lit(_BYTES_PER_FIELD).cast("long")
    match kind:
        case StringType() | BinaryType():
            data_size = octet_length(value)
        case StructType():
            data_size = sum(
                (
                    _value_size_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                slot,
            )
        case ArrayType():
            data_size = aggregate(
                value,
                slot,
                lambda acc, item: acc + _value_size_bytes(item, kind.elementType),
            )
        case AtomicType():
            return slot
        case _:
            data_size = octet_length(value.cast("string")) * slot
    return slot + coalesce(data_size, lit(0))


def hint_by_size(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, otherwise a sort-merge hint."""
    return stored.hint(
        "broadcast" if measure_size_bytes(stored) <= BROADCAST_LIMIT_BYTES else "merge"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and broadcast it if it is within the size limit.

    Larger inputs use a sort-merge join. The checkpoint makes the input a plain scan, so adaptive query execution
    can split skewed keys on the other side, which it cannot do when the join reads directly from an aggregation.
    """
    return hint_by_size(checkpoint(rows))


def join_lookups(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join `rows` to several lookup tables, as in a star schema. `lookups` maps each join key to its table."""
    hinted = run_concurrently(
        rows.sparkSession,
        *(partial(broadcast_if_small, table) for table in lookups.values()),
    )
    for key, lookup_df in zip(lookups, hinted, strict=True):
        rows = rows.join(lookup_df, key, how)
    return rows


def join_sparse(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_share: float = 1,
) -> DataFrame:
    """Join a large or wide DataFrame to a materialized one with few matches, shuffling only candidate rows.

    `stored` is broadcast if it is small enough. Otherwise a Bloom filter of its keys is broadcast, and rows that
    fail it bypass the join. All rows are shuffled only when a filter would not help. Every strategy gives the same
    result. If `rows` is cheap to shuffle, set `broadcast_share` below 1 to lower the broadcast limit and save memory.
    """
    if how not in _KEEPS_UNMATCHED:
        raise ValueError(f"how must be one of {', '.join(_KEEPS_UNMATCHED)}")
    if measure_size_bytes(stored) <= BROADCAST_LIMIT_BYTES * broadcast_share:
        return rows.join(broadcast(stored), list(keys), how)

    stored_count = stored.count()
    # The Bloom filter needs matching key types, because equal values of different types hash differently.
    if (
        stored_count > MAX_USEFUL_KEYS
        or rows.select(*keys).dtypes != stored.select(*keys).dtypes
    ):
        return rows.join(stored.hint("merge"), list(keys), how)
    candidates_df, unmatched_df = split_by_keys(rows, stored, keys, stored_count)
    joined_df = candidates_df.join(stored.hint("merge"), list(keys), how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if _KEEPS_UNMATCHED[how]
        else joined_df
    )


def restrict_to_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using a `join_sparse` semi-join."""
    return join_sparse(
        rows, checkpoint(keys_df.select(*keys).distinct()), keys, "left_semi"
    )


def exclude_known_keys(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Anti-join wide rows against `existing_df`, shuffling only the keys of matched rows. Null keys are kept."""
    new_keys_df = materialize(
        rows.select(key).dropna().join(existing_df, key, "left_anti")
    )
    new_rows_df = join_sparse(rows, new_keys_df, [key], "left_semi")
    return new_rows_df.unionByName(rows.filter(col(key).isNull()))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class PlaceholderLookup:
    """A lookup of the minimum `value_col` per join key, broadcast if it is small enough.

    `placeholders` maps each join column to the value that replaces its nulls on both sides. The lookup is
    aggregated to one row per key, so the join cannot fan out.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        placeholders: Mapping[str, int | str],
        value_col: str,
        name: str,
    ) -> None:
        self._filled = {
            f"_member_{key}": coalesce(key, lit(default))
            for key, default in placeholders.items()
        }
        grouped = lookup_df.groupBy(
            *(key.alias(alias) for alias, key in self._filled.items())
        )
        self._lowest = broadcast_if_small(grouped.agg(F.min(value_col).alias(name)))

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the lookup value as column `name`, or null for unmatched rows."""
        condition = all_of(key == col(alias) for alias, key in self._filled.items())
        return rows.join(self._lowest, condition, "left").drop(*self._filled)


def join_point_in_time(
    rows: DataFrame, versions_df: DataFrame, key: str, time: str, start: str, end: str
) -> DataFrame:
    """Left-join each row to every version of its key that is effective at its `time`.

    Both bounds are inclusive and a null `end` is open-ended. Overlapping versions each produce an output row.
    """
    lookup_df = broadcast_if_small(versions_df.withColumnRenamed(key, "_version_key"))
    is_effective = (col(time) >= col(start)) & (
        col(end).isNull() | (col(time) <= col(end))
    )
    return rows.join(
        lookup_df, (col(key) == col("_version_key")) & is_effective, "left"
    ).drop("_version_key")


def with_prior_period(
    rows: DataFrame, keys: Sequence[str], period_col: str, **lag_cols: str
) -> DataFrame:
    """Add each key's values from the immediately preceding period, or null if that period is missing.

    `rows` must have one row per key and integer period. `lag_cols` maps each new column to its source column.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    is_consecutive = lag(period_col).over(window) == col(period_col) - 1
    return rows.withColumns(
        {
            name: when(is_consecutive, lag(source_col).over(window))
            for name, source_col in lag_cols.items()
        }
    )
